"""Approximate nearest neighbour search by inner product, using sharded random projection forests.

Vectors are hash-partitioned into shards by id, so dense clusters and heavily duplicated vectors do not cause skew.
Queries are partitioned into blocks. Each task indexes one shard, calibrates its search effort against brute force to
reach the target recall on that shard, and runs one block of queries. The per-shard results are then merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthline.llm.batches import concatenated_ranges
from hearthline.llm.projection_forest import ProjectionForest
from hearthline.operators.joins import Lookup
from hearthline.operators.ranking import deduplicate_by_key, top_per_group

_TASK_KEYS = ("dimensions", "shard", "block")


@dataclass(frozen=True)
class ForestSearchConfig:
    """Settings for forest size, target recall (calibrated on `probes` sample queries) and rows per task."""

    trees: int = 32
    leaf_size: int = 16
    recall: float = 0.97
    probes: int = 128
    shard_rows: int = 8192
    block_rows: int = 32_768


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top `k` inner products found per query, lowest id first on ties.

    Both inputs require ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id or a
    vector of a different dimension. Scores are exact, in double precision. Rows are skipped if the id is null or the
    vector is null, empty, all zeros or has a non-finite component. Rows are deduplicated by id, keeping the vector
    that sorts last.
    """
    vectors = _usable(vectors)
    queries = _usable(queries)

    def count_partitions(
        df: DataFrame, rows_per_partition: int, output_col: str
    ) -> DataFrame:
        return df.groupBy("dimensions").agg(
            F.ceil(F.count("*") / rows_per_partition).alias(output_col)
        )

    shards = count_partitions(vectors, config.shard_rows, "shards")
    blocks = count_partitions(queries, config.block_rows, "blocks")
    partition_counts = Lookup(shards.join(blocks, "dimensions"), ["dimensions"])

    def group_by_task(df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        partitioned = partition_counts.join(df, "inner").withColumn(
            hash_col, F.pmod(F.xxhash64("vec_id"), f"{hash_col}s")
        )
        replicated = partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        # Re-alias the columns to avoid self-join ambiguity when the queries are derived from the vectors.
        return replicated.select(
            *(F.col(name).alias(name) for name in (*_TASK_KEYS, "vec_id", "embedding"))
        ).groupBy(*_TASK_KEYS)

    def run_search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(
            shard.sort_by("vec_id"), query_block.sort_by("vec_id"), k, config
        )

    tasks = group_by_task(vectors, "shard", "block").cogroup(
        group_by_task(queries, "block", "shard")
    )
    shard_results = tasks.applyInArrow(
        run_search, "query_id long, vec_id long, score double"
    )
    ranked = top_per_group(
        shard_results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _usable(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    valid_vectors = df.filter(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dimensions"
    )
    return deduplicate_by_key(valid_vectors, "vec_id", ["embedding"])


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, config: ForestSearchConfig
) -> pa.Table:
    # Index duplicate vectors once, so that each hit expands to the duplicates with the lowest ids.
    unique_vectors, inverse, counts = np.unique(
        _to_embedding_matrix(shard), axis=0, return_inverse=True, return_counts=True
    )
    ids = shard["vec_id"].to_numpy()[inverse.argsort(kind="stable")]
    id_offsets = np.cumsum(counts) - counts

    rng = np.random.default_rng(0)
    queries = _to_embedding_matrix(query_block)
    k_with_self = k + 1
    forest = ProjectionForest(unique_vectors, config.trees, config.leaf_size, rng)
    rounds = forest.rounds_for_recall(
        rng.permutation(queries)[: config.probes], k_with_self, config.recall
    )

    query_ids = query_block["vec_id"].to_numpy()
    result_ids = []
    result_scores = []
    for query_id, query, hits in zip(
        query_ids, queries, forest.search(queries, k_with_self, rounds), strict=True
    ):
        ids_per_hit = np.minimum(counts[hits], k_with_self)
        candidate_ids = ids[concatenated_ranges(id_offsets[hits], ids_per_hit)]
        # Sum from left to right so that identical vectors get identical scores in every shard.
        scores = np.repeat(
            np.cumsum(unique_vectors[hits] * query, axis=1)[:, -1], ids_per_hit
        )
        order = np.lexsort((candidate_ids, -scores))
        order = order[candidate_ids[order] != query_id][:k]
        result_ids.append(candidate_ids[order])
        result_scores.append(scores[order])
    repeated_query_ids = np.repeat(query_ids, list(map(len, result_ids)))
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.hstack(result_ids),
            "score": np.hstack(result_scores),
        }
    )
