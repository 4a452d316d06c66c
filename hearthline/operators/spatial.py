"""Spatial joins between points and polygons.

Both indexes partition the shapes on a grid (Patel and DeWitt, 1996), with one row per cell holding only the edges
relevant to points in that cell. Matching a point then takes one many-to-one equi-join and a few edge tests. The index
is a `Lookup`, so for a typical boundary layer it is broadcast and the points are never shuffled.

`shapes` must have a ``feature_id`` and ``polygons`` in degrees. Any other columns are passed on to the matching points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.geometry import (
    INSIDE,
    OUTSIDE,
    edge_distance,
    classify_point_in_ring,
    is_valid_point,
)
from hearthline.operators.frames import with_columns_evaluated_once
from hearthline.operators.joins import Lookup

_CELL = ["_column", "_band"]
_EDGE = ["x1", "y1", "x2", "y2"]


def _edges(shapes: DataFrame) -> DataFrame:
    """Explode shapes to one row per edge, oriented so that y1 <= y2: ``feature, polygon_no, ring_no, x1, y1, x2, y2``."""
    attributes = [
        name for name in shapes.columns if name not in ("feature_id", "polygons")
    ]
    rings_df = shapes.select(
        F.struct("feature_id", *attributes).alias("feature"),
        F.posexplode("polygons").alias("polygon_no", "rings"),
    ).select("feature", "polygon_no", F.posexplode("rings").alias("ring_no", "ring"))
    # Pair the last vertex with the first to close any unclosed ring.
    endpoints_df = rings_df.selectExpr(
        "feature",
        "polygon_no",
        "ring_no",
        "inline(arrays_zip(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)))) AS (a, b)",
    )
    return endpoints_df.selectExpr(
        "feature",
        "polygon_no",
        "ring_no",
        "IF(a[1] <= b[1], a[0], b[0]) AS x1",
        "least(a[1], b[1]) AS y1",
        "IF(a[1] <= b[1], b[0], a[0]) AS x2",
        "greatest(a[1], b[1]) AS y2",
    )


def _explode_cell_range(
    low: Column, high: Column, cells_per_degree: int, max_degrees: int
) -> Column:
    """Explode the coordinate range from `low` to `high` into cell indices, clipping it to +/- `max_degrees`."""
    low = F.greatest(low, F.lit(-max_degrees))
    high = F.least(high, F.lit(max_degrees))
    return F.explode(
        F.when(
            low <= high,
            F.sequence(
                F.floor(low * cells_per_degree), F.floor(high * cells_per_degree)
            ),
        )
    )


class _GridIndex:
    """Base spatial index, backed by a lookup table with an ``_entries`` array per grid cell."""

    def __init__(
        self, cells_df: DataFrame, columns_per_degree: int, bands_per_degree: int
    ) -> None:
        self._lookup = Lookup(cells_df, _CELL)
        self._per_degree = (columns_per_degree, bands_per_degree)

    def _probe(
        self, points: DataFrame, output_col: str, result_expr: Column
    ) -> DataFrame:
        is_valid = is_valid_point()
        cell_keys = {
            key: F.when(is_valid, F.floor(F.col(coordinate) * cells_per_degree))
            for key, coordinate, cells_per_degree in zip(
                _CELL, ("Longitude", "Latitude"), self._per_degree, strict=True
            )
        }
        joined_df = self._lookup.join(points.withColumns(cell_keys))
        return with_columns_evaluated_once(joined_df, {output_col: result_expr}).drop(
            *_CELL, "_entries"
        )


class PolygonIndex(_GridIndex):
    """Spatial index for point-in-polygon lookups.

    Cells are wide and short because a ray cast east from a point only crosses edges in the same latitude band.
    """

    def __init__(
        self, shapes: DataFrame, columns_per_degree: int = 4, bands_per_degree: int = 64
    ) -> None:
        west = F.least("x1", "x2")
        east = F.greatest("x1", "x2")
        ring_cells_df = (
            _edges(shapes)
            .withColumn(
                "_band",
                _explode_cell_range(F.col("y1"), F.col("y2"), bands_per_degree, 90),
            )
            # Every groupBy below includes the band, so they all share this one shuffle.
            .repartition("_band")
            .groupBy("_band", "feature", "polygon_no", "ring_no")
            .agg(
                F.collect_list(F.struct(*_EDGE)).alias("edges"),
                F.min(west).alias("west"),
                F.max(east).alias("east"),
            )
            .withColumn(
                "_column",
                _explode_cell_range(
                    F.col("west"), F.col("east"), columns_per_degree, 180
                ),
            )
        )
        candidates = F.filter(
            "edges",
            lambda edge: F.greatest(edge["x1"], edge["x2"]) * columns_per_degree
            >= F.col("_column"),
        )
        expected_side = F.when(F.col("ring_no") == 0, INSIDE).otherwise(OUTSIDE)
        cells_df = (
            ring_cells_df.groupBy(*_CELL, "feature", "polygon_no")
            .agg(
                F.collect_list(
                    F.struct(
                        expected_side.alias("wanted_side"), candidates.alias("edges")
                    )
                ).alias("rings"),
                F.min("ring_no").alias("first_ring"),
            )
            .filter(F.col("first_ring") == 0)
            .groupBy(*_CELL)
            .agg(F.collect_list(F.struct("feature", "rings")).alias("_entries"))
        )
        super().__init__(cells_df, columns_per_degree, bands_per_degree)

    def add_containing(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add an array of the features that contain each row's ``Longitude, Latitude``, sorted by ``feature_id``.

        A point on an edge or in a hole is not contained. The array is null or empty if no feature matches.
        """
        x, y = F.col("Longitude"), F.col("Latitude")

        def contains_point(polygon: Column) -> Column:
            return F.forall(
                polygon["rings"],
                lambda ring: classify_point_in_ring(x, y, ring["edges"])
                == ring["wanted_side"],
            )

        features = F.filter("_entries", contains_point)["feature"]
        return self._probe(points, output_col, F.array_distinct(F.sort_array(features)))


class BorderIndex(_GridIndex):
    """Spatial index for finding the feature with the nearest border, within a planar distance of `reach` degrees."""

    # Round distances to this many decimals (about a centimetre) so that features sharing a border tie.
    DECIMALS = 7

    def __init__(
        self, shapes: DataFrame, reach: float, cells_per_degree: int = 8
    ) -> None:
        self._reach = reach
        self._margin = margin = reach + 10**-self.DECIMALS
        west = F.least("x1", "x2") - margin
        east = F.greatest("x1", "x2") + margin
        cells_df = (
            _edges(shapes)
            .withColumn(
                "_band",
                _explode_cell_range(
                    F.col("y1") - margin, F.col("y2") + margin, cells_per_degree, 90
                ),
            )
            .repartition("_band")
            .withColumn(
                "_column", _explode_cell_range(west, east, cells_per_degree, 180)
            )
            .groupBy(*_CELL, "feature")
            .agg(F.collect_list(F.struct(*_EDGE)).alias("edges"))
            .groupBy(*_CELL)
            .agg(F.collect_list(F.struct("feature", "edges")).alias("_entries"))
        )
        super().__init__(cells_df, cells_per_degree, cells_per_degree)

    def add_nearest(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add a ``distance, feature`` struct for the nearest border, or null if none is within `reach`.

        Ties are broken by the lowest ``feature_id``.
        """
        x, y = F.col("Longitude"), F.col("Latitude")

        def add_distance(entry: Column) -> Column:
            margin = self._margin
            nearby_edges = F.filter(
                entry["edges"],
                lambda edge: y.between(edge["y1"] - margin, edge["y2"] + margin),
            )
            distance = F.array_min(
                F.transform(nearby_edges, lambda edge: edge_distance(x, y, edge))
            )
            return F.struct(
                F.round(distance, self.DECIMALS).alias("distance"),
                entry["feature"].alias("feature"),
            )

        candidates = F.filter(
            F.transform("_entries", add_distance),
            lambda border: border["distance"] <= self._reach,
        )
        return self._probe(points, output_col, F.array_min(candidates))
