"""Test repeated passage removal against a brute-force sliding-window implementation."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import queries
from hearthline.llm.repeated_passages import remove_repeated_passages
from hearthline.llm.run_length_index import RunLengthIndex
from hearthline.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, replace_words, generate_text


def brute_force_passage_removal(rows, window_size):
    """Map each document ID to its original byte count, removed ranges and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        remaining_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        result[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            remaining_bytes,
        )
    return result


def removed(docs_df, **options):
    result = remove_repeated_passages(docs_df, **options).collect()
    assert len({row.doc_id for row in result}) == len(result)
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    }


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(ranges),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (size, ranges, remaining_bytes) in brute_force_passage_removal(
            rows, 100
        ).items()
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir).collect(), expected)


def test_handles_edge_case_rows(spark):
    line = generate_text(40, "line")
    long_text = generate_text(30_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, line[:99]),
        (4, line[:99]),
        (5, line[:100]),
        (6, "<" + line[:100] + ">"),
    ]
    rows += [
        (7, line[100:160]),
        (8, line[160:220]),
        (9, line[100:220]),
        (10, "a" * 5000),
        (11, "é漢😀" * 300),
    ]
    rows += [
        (12, long_text + long_text[70_000:140_000]),
        (-5, replace_words(long_text, 300, 1)),
    ]
    result = removed(
        documents(spark, [*rows, (5, line[:100]), (6, None), (None, "a" * 200)])
    )
    assert result == brute_force_passage_removal(rows, 100) | {
        None: (200, [], b"a" * 200)
    }


@pytest.mark.parametrize(("width", "anchor_segments"), [(8, 2048), (21, 1), (100, 4)])
def test_matches_brute_force_with_skewed_anchors(
    spark, as_if_huge, width, anchor_segments
):
    rng = random.Random(width)
    passage = generate_text(14, "passage")
    texts = [
        f"{generate_text(n % 9, n % 5)} {passage} {generate_text(n % 7, n % 3)}"
        for n in range(80)
    ]
    rows = list(
        enumerate(
            texts
            + ["".join(rng.choices(["ab", "a", "b" * 9], k=150)) for _ in range(20)]
        )
    )
    result = removed(
        documents(spark, rows), min_bytes=width, anchor_segments=anchor_segments
    )
    assert result == brute_force_passage_removal(rows, width)


def test_empty_input_returns_no_rows(spark):
    assert removed(documents(spark, [])) == {}


@settings(max_examples=100)
@given(st.lists(st.text("ab\0", max_size=12).map(str.encode), min_size=1, max_size=5))
def test_matching_statistics_agree_with_naive_suffix_array(strings):
    index = RunLengthIndex.build(b"".join(strings), np.array(list(map(len, strings))))
    suffixes = [
        (*text[start:], string_id - 99)
        for string_id, text in enumerate(strings)
        for start in range(len(text) + 1)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    expected = {
        (
            position,
            predecessor,
            len(os.path.commonprefix([suffixes[position], suffixes[predecessor]])),
        )
        for predecessor, position in zip(suffix_array, suffix_array[1:], strict=False)
        if len(suffixes[position]) > 1
    }
    assert {
        row for batch in index.matching_statistics() for row in zip(*batch, strict=True)
    } == expected


def test_index_compresses_repetitive_text():
    text = generate_text(300, "repeated").encode()
    assert (
        len(RunLengthIndex.build(text * 50, np.full(50, len(text))).run_rows)
        < len(text) + 100
    )
