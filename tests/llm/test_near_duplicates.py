"""Test the chosen-path similarity join against a brute-force comparison of all pairs."""

import re
from itertools import combinations

import pytest

from hearthline.llm import queries
from hearthline.llm.chosen_path import trees_for_recall
from hearthline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hearthline.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, replace_words, generate_text, words


def brute_force_duplicate_groups(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, a), (right_id, b) in combinations(shingles.items(), 2):
        if (
            a
            and components[left_id] is not components[right_id]
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingles
    ]


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        queries.near_duplicates(spark, data_dir).collect(),
        brute_force_duplicate_groups(rows, 2),
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    tokens = words(40, "chain")
    rows = [
        (5, tokens[0:10]),
        (3, tokens[1:11]),
        (4, tokens[2:12]),
        (9, tokens[20:29]),
        (8, tokens[21:30]),
    ]
    groups_df = find_near_duplicate_groups(
        documents(
            spark, [(doc_id, " ".join(doc_tokens)) for doc_id, doc_tokens in rows]
        ),
        SimilarityConfig(2),
    )
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        5: 3,
        3: 3,
        4: 3,
        9: 9,
        8: 8,
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text(60_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, " oNE\r"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
    ]
    rows += [(9, replace_words(long_text, 500, 9)), (-1, "a b a b a"), (10, "b a b")]
    groups_df = find_near_duplicate_groups(
        documents(spark, [*rows, (4, "One"), (5, None), (None, "one")]),
        SimilarityConfig(2),
    )
    assert_same_rows(
        groups_df.collect(),
        [*brute_force_duplicate_groups(rows, 2), (None, 1, None, True)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("limits", [None, "as_if_huge"])
def test_oversized_nodes_preserve_connected_components(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    dense_base = generate_text(120, "tight")
    sparse_base = generate_text(120, "loose")
    passage = generate_text(80, "passage")
    texts = [replace_words(dense_base, 1 + n % 6, n) for n in range(70)] + [
        replace_words(sparse_base, 3 + n % 5, -n) for n in range(50)
    ]
    texts += [f"{passage} {generate_text(8 + n, n)}" for n in range(40)] + [
        dense_base
    ] * 30
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(2, leaf_weight=16 if limits else 2)
    )
    assert_same_rows(groups_df.collect(), brute_force_duplicate_groups(rows, 2))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(100, "kept")
    docs_df = documents(
        spark,
        [
            (2, text),
            (2, text),
            (3, replace_words(text, 1, 3)),
            (4, None),
            (5, generate_text(100, "other")),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5]


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        trees_for_recall(0.8, 0.9)
        < trees_for_recall(0.8, 0.9999)
        < trees_for_recall(0.6, 0.9999)
    )
