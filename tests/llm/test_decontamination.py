"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import re

import pytest

from hearthline.llm import queries
from hearthline.llm.decontamination import find_benchmark_items
from hearthline.operators.frames import literal_frame
from hearthline.sources.tables import read_table
from tests.builders import index_by_key
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_containment(text, items):
    doc_shingles = shingles(text)
    shingled_items = sorted((item_id, shingles(item)) for item_id, item in set(items))
    return [
        (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for item_id, item_shingles in shingled_items
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles) > 0
    ]


def benchmark(spark, items):
    return with_conflicting_columns(
        literal_frame(spark, items, "item_id long, text string")
    )


def test_contamination_query_matches_brute_force(spark, data_dir):
    items = read_table(spark, data_dir, "benchmark").collect()
    texts = index_by_key(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id: ",".join(str(item[0]) for item in brute_force_containment(text, items))
        for doc_id, text in texts.items()
    }

    actual = index_by_key(
        queries.benchmark_contamination(spark, data_dir),
        "doc_id",
        "contaminated",
        "item_ids",
    )

    assert any(expected.values()) and actual == {
        doc_id: (bool(ids), ids) for doc_id, ids in expected.items()
    }


@pytest.mark.parametrize("limits", [None, "as_if_huge"])
def test_finds_items_of_all_sizes_at_or_above_threshold(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    items = [
        (size, f"which of the following is {generate_text(size, size)}")
        for size in (1, 4, 9, 15, 16, 39, 400)
    ]
    texts = [
        " ".join(item.split()[start:])
        for _, item in items
        for start in (0, 1, 2, 3, 8, 9, 80, 81)
    ]
    texts += [
        replace_words(item, 2, size).upper().replace(" ", ",\n") for size, item in items
    ]
    rows = [
        (doc_id, f"{generate_text(50, doc_id + 0.5)} {text} end")
        for doc_id, text in enumerate(texts)
    ]

    result_df = find_benchmark_items(documents(spark, rows), benchmark(spark, items))

    assert index_by_key(result_df, "doc_id", "benchmark_items") == {
        doc_id: brute_force_containment(text, items) for doc_id, text in rows
    }


def test_handles_edge_case_rows(spark):
    item = generate_text(6, "item")
    items_df = benchmark(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too short")],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, item),
        (None, item),
        (5, f"{generate_text(100_000, 5)} {item}"),
    ]

    actual = (
        find_benchmark_items(documents(spark, rows), items_df)
        .orderBy("doc_id")
        .collect()
    )

    expected_matches = [(None, 1.0), (1, 1.0)]
    assert [row.benchmark_items for row in actual] == [
        expected_matches,
        expected_matches,
        [],
        [],
        [],
        expected_matches,
    ]
    assert {row.text_key for row in actual} == {"text_key"}


def test_handles_empty_tables(spark):
    assert (
        find_benchmark_items(
            documents(spark, []), benchmark(spark, [(1, generate_text(9, 1))])
        ).collect()
        == []
    )
    result_df = find_benchmark_items(
        documents(spark, [(1, generate_text(9, 1))]), benchmark(spark, [])
    )
    assert result_df.first().benchmark_items == []
