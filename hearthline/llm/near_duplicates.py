"""Group near-duplicate documents using a Chosen Path set similarity join.

1. Sketch every document in one pass. Documents with identical shingle sets are reduced to one representative.
2. `chosen_path` assigns the sketches to the leaves of enough trees to reach the target recall.
3. Compare all signatures within each leaf to find small batches of candidate duplicates.
4. Fetch text for the candidates only and verify their similarity on the full shingle sets.

Pairs are only materialized inside a task, as a matrix over one leaf. The task emits one edge per connected document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm import chosen_path
from hearthline.llm.batches import (
    group_sorted_rows,
    to_record_batches,
    label_connected_components,
    map_texts,
    split_batches,
)
from hearthline.llm.expressions import pack_row_struct
from hearthline.llm.shingle_sets import (
    count_signature_agreements,
    intersection_sizes,
    shingle_set,
    signature,
)
from hearthline.operators.components import add_connected_component_id
from hearthline.operators.joins import lookup_join
from hearthline.operators.ranking import deduplicate_by_key
from hearthline.runtime.limits import GROUP_ROWS
from hearthline.runtime.scratch import materialize, prompt_shuffle_cleanup

# Shingles per unit of document weight. Weighting bounds a leaf's size in bytes as well as its row count.
SHINGLES_PER_WEIGHT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `shingle_words`-word shingles have a Jaccard similarity of at least `percent` percent.

    `recall` is the probability of finding a pair exactly at that threshold; it is higher for more similar pairs. There
    are no false positives. `leaf_weight` is the maximum weight of a leaf node, where a typical document has weight 1.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.9999
    leaf_weight: int = 256

    @property
    def trees(self) -> int:
        """The number of trees, chosen to use at most 90% of the false negative budget that `recall` allows."""
        return chosen_path.trees_for_recall(
            self.percent / 100, 1 - 0.9 * (1 - self.recall)
        )

    @property
    def least_agreement(self) -> int:
        """The minimum matching signature tokens for a candidate pair. Uses at most 10% of the false negative budget."""
        cdf = accumulate(chosen_path.agreement_probabilities(self.percent / 100))
        return sum(probability <= 0.1 * (1 - self.recall) for probability in cdf)


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` per document.

    Text that is null or has no words produces no shingles or matches. Rows are deduplicated by ``doc_id``, keeping the
    text that sorts last. Rows with a null id are never matched and are kept. Other columns are ignored.
    """
    texts = deduplicate_by_key(
        documents.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text"),
        "doc_id",
        ["text"],
    )
    sketches = materialize(_compute_sketches(texts, config))
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    by_digest = (
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("count"))
    )
    with_canonical_id = lookup_join(
        sketches, by_digest.filter("count > 1").drop("count"), ["digest"]
    )
    with_canonical_id = with_canonical_id.withColumn(
        "first", F.coalesce(F.when(is_eligible, F.col("first")), "doc_id")
    )

    weight = F.least(
        F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT), F.lit(config.leaf_weight)
    )
    unique_sketches = with_canonical_id.filter(
        is_eligible & (F.col("first") == F.col("doc_id"))
    )
    with prompt_shuffle_cleanup(documents.sparkSession):
        labels = _label_groups(
            unique_sketches.select("doc_id", "signature", weight.alias("weight")),
            texts,
            config,
        )

    members = with_canonical_id.select("doc_id", "n_shingles", "first")
    component_id = F.coalesce("label", "first")
    return lookup_join(
        members, labels.withColumnRenamed("doc_id", "first"), ["first"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `find_near_duplicate_groups`, one row per ``doc_id``, with all their columns."""
    documents = deduplicate_by_key(
        documents.select("doc_id", "text", pack_row_struct(documents)),
        "doc_id",
        ["text"],
    )
    duplicate_ids = (
        find_near_duplicate_groups(documents, config)
        .filter("NOT kept")
        .select("doc_id")
    )
    return lookup_join(
        documents.drop("text"), duplicate_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    shingle_words = config.shingle_words

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [
                shingle_set(text or b"", shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "signature": list(map(signature, shingle_sets)),
                }
            )

    return map_texts(
        texts,
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _label_groups(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, label`` for each document connected to a smaller id. The label is the component's minimum id."""

    def find_verified_edges(leaves: DataFrame, labelled: DataFrame) -> DataFrame:
        candidates = chosen_path.merge_candidate_batches(
            _find_candidate_batches(leaves, labelled, config), leaf_weight
        )
        return _verify_candidates(candidates, texts, config)

    leaf_weight = config.leaf_weight
    roots = F.array(*(F.xxhash64(F.lit(tree)) for tree in range(config.trees)))
    members = chosen_path.expand_nodes(sketches, roots)
    is_leaf = F.col("node_weight") <= leaf_weight
    leaves, oversized = members.filter(is_leaf).selectExpr(
        "node AS leaf", "doc_id"
    ), members.filter(~is_leaf)
    self_labelled = sketches.withColumn("label", F.col("doc_id"))
    if oversized.isEmpty():
        return _resolve_components(find_verified_edges(leaves, self_labelled))

    seeds = _find_candidate_batches(
        chosen_path.build_representative_leaves(oversized, leaf_weight),
        self_labelled,
        config,
    )
    seed_labels = _resolve_components(_verify_candidates(seeds, texts, config))
    labelled = lookup_join(sketches, seed_labels, ["doc_id"]).withColumn(
        "label", F.coalesce("label", "doc_id")
    )
    leaves = leaves.union(
        chosen_path.split_oversized_nodes(oversized, labelled, leaf_weight)
    )
    return _resolve_components(find_verified_edges(leaves, labelled).union(seed_labels))


def _find_candidate_batches(
    leaves: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Group the members of a leaf connected by candidate pairs into a ``batch``. Identical batches get the same id."""
    min_agreement = config.least_agreement
    columns = ("batch", "least", "doc_id", "label", "weight")

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, ...]]:
        for doc_ids, labels, weights, signatures in group_sorted_rows(batches):
            is_candidate = (
                count_signature_agreements(signatures) >= min_agreement
            ) & np.less.outer(labels, labels)
            if not is_candidate.any():
                continue
            groups = label_connected_components(len(doc_ids), *np.nonzero(is_candidate))
            rows = np.array([doc_ids, labels, weights]).T
            for group in np.flatnonzero(np.bincount(groups) > 1):
                members = rows[groups == group]
                batch_id, min_label = (
                    xxhash.xxh3_64_intdigest(members.tobytes()) >> 1,
                    members[:, 1].min(),
                )
                yield from (
                    (batch_id, min_label, *member) for member in members.tolist()
                )

    memberships = leaves.groupBy("doc_id").agg(F.collect_set("leaf").alias("leaves"))
    members = lookup_join(sketches, memberships, ["doc_id"], "inner")
    members = members.selectExpr("explode(leaves) AS leaf", *columns[2:], "signature")
    by_leaf = members.repartition("leaf").sortWithinPartitions("leaf", "doc_id")
    schema = ", ".join(f"{name} long" for name in columns)
    return by_leaf.mapInArrow(
        lambda batches: to_record_batches(find_candidates(batches), *columns), schema
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, label`` edges between documents connected within a batch by exact Jaccard similarity."""
    shingle_words = config.shingle_words
    threshold_percent = config.percent

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for doc_ids, batch_texts in group_sorted_rows(split_batches(batches)):
            shingle_sets = [shingle_set(text, shingle_words) for text in batch_texts]
            sizes = np.array(list(map(len, shingle_sets)))
            intersections = intersection_sizes(shingle_sets)
            is_match = np.triu(
                100 * intersections
                >= threshold_percent * (sizes[:, None] + sizes - intersections),
                1,
            )
            groups = label_connected_components(
                len(shingle_sets), *np.nonzero(is_match)
            ).tolist()
            yield from (
                (doc_ids[index], doc_ids[group])
                for index, group in enumerate(groups)
                if index != group
            )

    memberships = candidates.groupBy("doc_id").agg(
        F.collect_set("batch").alias("batches")
    )
    members = lookup_join(texts, memberships, ["doc_id"], "inner")
    members = members.selectExpr("explode(batches) AS batch", "doc_id", "text")
    by_batch = members.repartition("batch").sortWithinPartitions("batch")
    return map_texts(
        by_batch,
        lambda batches: to_record_batches(verify(batches), "doc_id", "label"),
        "doc_id long, label long",
    )


def _resolve_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of ``doc_id, label`` edges, labelling each with its minimum id."""

    def label_in_memory(edge_table: pa.Table) -> pa.Table:
        ids, endpoints = np.unique(
            [edge_table["doc_id"].to_numpy(), edge_table["label"].to_numpy()],
            return_inverse=True,
        )
        return pa.table(
            {
                "doc_id": ids,
                "label": ids[
                    label_connected_components(len(ids), *endpoints.reshape(2, -1))
                ],
            }
        )

    edges = materialize(edges.distinct())
    if edges.count() <= GROUP_ROWS.of(edges.sparkSession):
        labels = edges.groupBy().applyInArrow(label_in_memory, edges.schema)
    else:
        grouped = add_connected_component_id(
            edges.withColumn("ends", F.array("doc_id", "label")), "ends", "group"
        )
        vertices = materialize(
            grouped.select(
                F.explode(F.array("doc_id", "label")).alias("doc_id"), "group"
            ).distinct()
        )
        labels = lookup_join(
            vertices,
            vertices.groupBy("group").agg(F.min("doc_id").alias("label")),
            ["group"],
        )
    return materialize(labels.filter("doc_id != label").select("doc_id", "label"))
