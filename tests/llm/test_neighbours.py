"""Test the projection forest search against a brute-force inner product search."""

import numpy as np
import pytest

from hearthline.llm import queries
from hearthline.llm.neighbours import ForestSearchConfig, find_nearest_neighbours
from hearthline.llm.projection_forest import ProjectionForest
from hearthline.operators.frames import literal_frame
from hearthline.sources.tables import read_table
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "vec_id long, embedding array<double>")
    )


def recall(neighbours, vectors, query_ids, k):
    """Validate every score and return recall@k. IDs are row indices into ``vectors``."""
    inner_products = vectors @ vectors.T
    np.fill_diagonal(inner_products, -np.inf)
    expected_scores = [inner_products[row.query_id, row.vec_id] for row in neighbours]
    assert [row.score for row in neighbours] == pytest.approx(
        expected_scores, abs=1e-12
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-inner_products[query_id], kind="stable")[:k]
    }
    assert len(neighbours) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        ground_truth
    )


def test_embedding_neighbours_query_meets_recall_target(spark, data_dir):
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, data_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    neighbours = queries.embedding_neighbours(spark, data_dir).collect()
    assert recall(neighbours, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_recall_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))

    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id < 150"),
        10,
        ForestSearchConfig(shard_rows=1000, block_rows=100),
    )

    assert recall(neighbours_df.collect(), vectors, range(150), 10) >= 0.93


def test_clustered_vectors_require_few_search_rounds():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(200, 32)), 40, axis=0) + rng.normal(
        0, 0.2, (8000, 32)
    )
    forest = ProjectionForest(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 16, 16, rng
    )
    assert forest.rounds_for_recall(vectors[::100], 10, 0.97) <= 2


def test_search_returns_all_vectors_when_k_exceeds_shard_size():
    vectors = np.arange(1.0, 21.0)[:, None]
    [indices] = ProjectionForest(vectors, 4, 4, np.random.default_rng(3)).search(
        vectors[:1], 21, rounds=1
    )
    assert indices.tolist() == list(range(20))


def test_candidate_fetches_are_shared_across_queries():
    fetch_sizes = []

    class FetchCountingArray(np.ndarray):
        def take(self, indices, axis):
            fetch_sizes.append(len(indices))
            return np.asarray(self).take(indices, axis)

    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2000, 32))
    forest = ProjectionForest(vectors, 16, 16, rng)
    forest.points = forest.points.view(FetchCountingArray)

    assert len(list(forest.search(vectors[:100], 10, rounds=4))) == 100
    assert 0 < sum(fetch_sizes) <= len(vectors)


@pytest.mark.parametrize("size", [1, 3, 17, 500])
def test_search_is_independent_of_batching_and_exact_with_enough_rounds(size):
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(size, 16))
    query_vectors = np.repeat(rng.normal(size=(20, 16)), 2, axis=0)
    forest = ProjectionForest(vectors, 3, 4, rng)

    def search(batch, rounds):
        return [indices.tolist() for indices in forest.search(batch, 2, rounds)]

    assert search(query_vectors, 2) == [
        search(query[None], 2)[0] for query in query_vectors
    ]
    assert search(query_vectors, forest.width + 1) == [
        sorted(np.argsort(-vectors @ query)[:2]) for query in query_vectors
    ]


def test_handles_ties_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 2),
    ]
    rows += [(8, [1.0]), (9, [-2.0]), *((n, [2.0, 1.0]) for n in range(500, 10, -1))]
    embeddings_df = embeddings(spark, rows)

    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id < 9 OR vec_id = 12"),
        2,
        ForestSearchConfig(shard_rows=100),
    )

    assert sorted(neighbours_df.collect()) == [
        (0, 1, 11, 2),
        (0, 2, 12, 2),
        (1, 1, 0, -1),
        (1, 2, 11, -2),
        (8, 1, 9, -2),
        (12, 1, 11, 5),
        (12, 2, 13, 5),
    ]
    assert (
        find_nearest_neighbours(embeddings(spark, []), embeddings_df, 2).collect() == []
    )
