"""Build the trees of a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018) with DataFrame operations.

A node is identified by the hash of its path. That hash selects a position in the MinHash signature, and the node's
documents are partitioned by their token at that position, so two documents collide with probability equal to their
similarity. Each document's nodes are computed independently, and only the node sizes require a shuffle. Nodes that are
too large for all-pairs comparison are split again. No node is ever dropped or sampled: those that branching cannot
split are tiled into pairs of blocks.

Membership DataFrames have the columns ``node, doc_id, weight``, where the weight is the leaf capacity a document uses.
"""

from itertools import count
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.llm.shingle_sets import TOKEN_BYTES, TOKENS
from hearthline.operators.frames import stack
from hearthline.operators.joins import Lookup, lookup_join
from hearthline.runtime.scratch import materialize

# Number of tokens added to a path before node sizes are computed.
STRIDE = 3
# Number of independent paths from an oversized node, which keeps recall from decaying with depth.
BRANCHES = 3
# Maximum number of additional strides. Documents that still share a node are too similar to separate by branching.
DEEPER_LEVELS = 2
# A node is tiled if the members outside its highest-weight cluster fill at most this many leaves.
MAX_OUTER_BLOCKS = 8


def trees_for_recall(threshold: float, recall: float) -> int:
    """Return the number of trees needed to find a pair of exactly `threshold` similarity with probability `recall`."""

    def tree_miss_probability(matches: int) -> float:
        p_collision = (matches / TOKENS) ** STRIDE
        p_found = 1.0
        for _ in range(DEEPER_LEVELS):
            p_found = 1 - (1 - p_collision * p_found) ** BRANCHES
        return 1 - p_collision * p_found

    cases = [
        (prob, tree_miss_probability(matches))
        for matches, prob in enumerate(agreement_probabilities(threshold))
    ]
    return next(
        trees
        for trees in count(1)
        if sum(prob * p_miss**trees for prob, p_miss in cases) <= 1 - recall
    )


def agreement_probabilities(similarity: float) -> list[float]:
    """Return the probabilities that a pair with this similarity has 0, 1, ... `TOKENS` matching signature tokens."""
    return [
        comb(TOKENS, n) * similarity**n * (1 - similarity) ** (TOKENS - n)
        for n in range(TOKENS + 1)
    ]


def expand_nodes(documents: DataFrame, parents: Column) -> DataFrame:
    """Extend a path from each of a document's `parents` and return the members of nodes with multiple documents.

    Nodes are re-keyed by a hash of their members, which deduplicates sets of documents reached by several paths. Each
    row also includes the ``node_weight``.
    """
    members = documents.select(
        F.explode(parents).alias("node"), "doc_id", "weight", "signature"
    )
    for _ in range(STRIDE):
        token = F.substring(
            "signature",
            (F.pmod("node", TOKENS) * TOKEN_BYTES + 1).cast("int"),
            TOKEN_BYTES,
        )
        members = members.withColumn("node", F.xxhash64("node", token))
    members = members.drop("signature")
    node_stats = members.groupBy("node").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("node_weight"),
        F.bit_xor(F.xxhash64("doc_id")).alias("name"),
    )
    collisions = lookup_join(
        members, node_stats.filter("size > 1").drop("size"), ["node"], "inner"
    )
    return materialize(
        collisions.select(
            F.col("name").alias("node"), "doc_id", "weight", "node_weight"
        ).distinct()
    )


def build_representative_leaves(oversized: DataFrame, leaf_weight: int) -> DataFrame:
    """Build ``leaf, doc_id`` rows that connect a large near-duplicate cluster using only two leaves per member.

    Each document is assigned to a hub: the most central document that it shares a node with. A hub's members are
    hash-partitioned into leaves twice, with different salts, and the hub is replicated to all of those leaves.
    """
    centrality = oversized.groupBy("doc_id").agg(
        F.sum("node_weight").alias("reach"), F.collect_list("node").alias("nodes")
    )
    pivots = (
        centrality.select(
            F.explode("nodes").alias("node"), F.struct("reach", "doc_id").alias("pivot")
        )
        .groupBy("node")
        .agg(F.max("pivot").alias("pivot"))
    )
    hub_members = materialize(
        lookup_join(oversized, pivots, ["node"])
        .groupBy("doc_id", "weight")
        .agg(F.max("pivot")["doc_id"].alias("hub"))
    )
    leaf_counts = hub_members.groupBy("hub").agg(
        F.ceil(F.sum("weight") / leaf_weight).alias("leaves")
    )
    salt = F.explode(F.array(F.lit(0), F.lit(1)))
    salted = lookup_join(hub_members, leaf_counts, ["hub"]).withColumn("deal", salt)
    salted = salted.select(
        "hub",
        "deal",
        F.pmod(F.xxhash64("doc_id", "deal"), "leaves").alias("place"),
        "doc_id",
    )
    hubs = leaf_counts.withColumn("deal", salt).selectExpr(
        "hub", "deal", "explode(sequence(0L, leaves - 1))", "hub"
    )
    return salted.union(hubs).select(
        F.xxhash64("hub", "deal", "place").alias("leaf"), "doc_id"
    )


def split_oversized_nodes(
    oversized: DataFrame, documents: DataFrame, leaf_weight: int
) -> DataFrame:
    """Split oversized nodes into ``leaf, doc_id`` rows, skipping pairs that are already known to be connected.

    `documents` provides the ``signature`` and current cluster ``label`` for each ``doc_id``. Each node is either tiled
    or expanded by another level.
    """
    leaves = []
    for level in range(DEEPER_LEVELS + 1):
        memberships = oversized.groupBy("doc_id").agg(
            F.collect_list("node").alias("nodes")
        )
        members = lookup_join(documents, memberships, ["doc_id"], "inner")
        members = members.withColumn("node", F.explode("nodes")).drop("nodes")
        layouts = Lookup(_compute_block_layouts(members, leaf_weight), ["node"])
        members = layouts.join(members, "inner")
        should_tile = (F.col("outer_blocks") <= MAX_OUTER_BLOCKS) | F.lit(
            level == DEEPER_LEVELS
        )
        leaves.append(_build_block_pair_leaves(members.filter(should_tile)))
        if layouts.rows.filter(~should_tile).isEmpty():
            break
        oversized = expand_nodes(
            members.filter(~should_tile),
            F.array(*(F.xxhash64("node", F.lit(n)) for n in range(BRANCHES))),
        )
    return stack(leaves)


def merge_candidate_batches(candidates: DataFrame, leaf_weight: int) -> DataFrame:
    """Return ``batch, doc_id`` rows that cover every pair in `candidates` with far fewer copies of each document.

    Each tree finds a slightly different subset of the same cluster, so documents are grouped by the minimum ``least``
    label across their batches. Batches that fall entirely within one tiled group are replaced by that group's tiles.
    """
    assignments = candidates.groupBy("doc_id", "label", "weight").agg(
        F.min("least").alias("node"), F.collect_set("batch").alias("batches")
    )
    assignments = materialize(assignments)
    layouts = _compute_block_layouts(assignments, leaf_weight).filter(
        F.col("outer_blocks") <= MAX_OUTER_BLOCKS
    )
    members = lookup_join(assignments, layouts, ["node"])
    is_tiled = F.col("inner").isNotNull()
    window = Window.partitionBy("batch")
    is_covered = F.bool_and(is_tiled).over(window) & (
        F.min("node").over(window) == F.max("node").over(window)
    )
    exploded = members.withColumn("batch", F.explode("batches")).withColumn(
        "is_covered", is_covered
    )
    return (
        exploded.filter("NOT is_covered")
        .select("batch", "doc_id")
        .union(_build_block_pair_leaves(members.filter(is_tiled)))
    )


def _compute_block_layouts(members: DataFrame, leaf_weight: int) -> DataFrame:
    """Find each multi-cluster node's highest-weight (``inner``) cluster and the block counts for it and the rest."""
    cluster_weights = members.groupBy("node", "label").agg(
        F.sum("weight").alias("weight")
    )
    return (
        cluster_weights.groupBy("node")
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("inner"),
            F.ceil(F.max("weight") / leaf_weight).alias("inner_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / leaf_weight).alias(
                "outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )


def _build_block_pair_leaves(members: DataFrame) -> DataFrame:
    """Build a leaf for each pair of blocks in a node, unless both belong to its inner cluster."""
    is_inner = F.col("label") == F.col("inner")
    doc_hash = F.xxhash64("doc_id")
    num_outer = F.col("outer_blocks")
    num_inner = F.col("inner_blocks")
    block = F.when(is_inner, num_outer + F.pmod(doc_hash, num_inner)).otherwise(
        F.pmod(doc_hash, num_outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1
    )
    block_pairs = members.select(
        "node",
        "doc_id",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    leaf_id = F.xxhash64(
        "node", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return block_pairs.filter("block != partner").select(
        leaf_id.alias("leaf"), "doc_id"
    )
