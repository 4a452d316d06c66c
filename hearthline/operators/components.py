"""Connected components of rows linked by shared values.

Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration rehashes the node IDs and maps every
node to the minimum ID in its neighbourhood. This merges a constant fraction of the nodes regardless of graph shape,
so even a long chain converges in a logarithmic number of iterations. A value shared by many nodes takes one row per
node; it is never expanded into pairwise edges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.joins import Lookup
from hearthline.runtime.scratch import materialize, release


def add_connected_component_id(
    df: DataFrame, links_col: str, output_col: str
) -> DataFrame:
    """Replace the array column `links_col` with a connected component ID in `output_col`.

    Rows that share a non-null value in `links_col` are connected. IDs are arbitrary and not stable across runs.
    """
    nodes = materialize(
        df.withColumns(
            {
                "_node": F.monotonically_increasing_id(),
                links_col: F.array_compact(links_col),
            }
        )
    )
    mappings = _contract_graph(
        nodes.select("_node", F.explode(links_col).alias("_link"))
    )
    return _apply_node_mappings(nodes.drop(links_col), mappings).withColumnRenamed(
        "_node", output_col
    )


def _rehash(node_id: Column, times: int = 1) -> Column:
    # This hash is one-to-one on 64-bit integers, so distinct node IDs never collide.
    return _rehash(F.xxhash64(node_id), times - 1) if times else node_id


def _contract_graph(edges: DataFrame) -> list[Lookup]:
    """Merge nodes until no two share a link, and return each iteration's ``_node, _new_node`` mapping."""
    hashed_id = _rehash(F.col("_node"))
    mappings = []
    while True:
        id_ranges = edges.groupBy("_link").agg(
            F.min(hashed_id).alias("least"), F.max(hashed_id).alias("greatest")
        )
        shared_links = Lookup(
            id_ranges.filter("least < greatest").drop("greatest"), ["_link"]
        )
        if shared_links.is_empty:
            return mappings
        neighbours = shared_links.join(edges, "inner")
        mappings.append(
            Lookup(
                neighbours.groupBy("_node").agg(F.min("least").alias("_new_node")),
                ["_node"],
            )
        )
        # Links with the same minimum node are connected through it, so merge them into one link.
        remapped_edges = (
            mappings[-1]
            .join(neighbours, "inner")
            .selectExpr("_new_node AS _node", "least AS _link")
        )
        previous_edges = edges
        edges = materialize(remapped_edges.distinct())
        release(previous_edges)


def _apply_node_mappings(df: DataFrame, mappings: Sequence[Lookup]) -> DataFrame:
    """Apply the mappings to ``_node`` in order. The later, smaller mappings are composed first."""
    if not mappings:
        return df
    mapping, *remaining = mappings
    if remaining:
        composed_df = _apply_node_mappings(
            mapping.rows.selectExpr("_node AS _origin", "_new_node AS _node"), remaining
        )
        mapping = Lookup(
            composed_df.selectExpr("_origin AS _node", "_node AS _new_node"), ["_node"]
        )
    # Rehash isolated nodes once per iteration so that their IDs cannot collide with other components.
    component_id = F.coalesce("_new_node", _rehash(F.col("_node"), len(mappings)))
    return mapping.join(df).withColumn("_node", component_id).drop("_new_node")
