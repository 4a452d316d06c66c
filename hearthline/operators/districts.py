"""Spatial join of homes to unified school districts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import COORDINATES, DISTRICT, DISTRICT_COUNTY, UNASSIGNED
from hearthline.errors import require_columns
from hearthline.functions.geometry import is_valid_point
from hearthline.functions.text import fill_null
from hearthline.operators.casting import cast_fields
from hearthline.operators.ranking import top_per_group
from hearthline.operators.spatial import PolygonIndex

TOP_DISTRICTS = 25


def district_label(alias: str = DISTRICT) -> Column:
    """Return the district as a grouping key named `alias`, replacing null with ``Unassigned``."""
    return fill_null(DISTRICT, UNASSIGNED).alias(alias)


def add_district(df: DataFrame, district_index: PolygonIndex) -> DataFrame:
    """Add the name and county of the district containing each row's coordinates, without dropping or duplicating rows.

    Where districts overlap, the name and county each take the first non-null value in layer order.
    """
    require_columns(df, COORDINATES, "the table to place in districts")
    joined_df = district_index.add_containing(
        cast_fields(df, dates=(), numbers=COORDINATES), "_districts"
    )
    return joined_df.withColumns(
        {
            DISTRICT: F.get(F.array_compact("_districts.DistrictName"), 0),
            DISTRICT_COUNTY: F.get(F.array_compact("_districts.CountyName"), 0),
        }
    ).drop("_districts")


def coverage_report(df: DataFrame) -> DataFrame:
    """Return a one-row summary of coordinate validity, district assignment and the number of distinct districts."""
    counts_df = df.groupBy(DISTRICT, is_valid_point().alias("is_usable")).count()
    has_valid_coordinates = F.col("is_usable")
    is_assigned = F.col(DISTRICT).isNotNull()
    conditions = {
        "input_rows": F.lit(True),
        "valid_coordinate_rows": has_valid_coordinates,
        "invalid_or_missing_coordinate_rows": ~has_valid_coordinates,
        "assigned_unified_school_district_rows": is_assigned,
        "unassigned_valid_coordinate_rows": has_valid_coordinates & ~is_assigned,
    }
    return counts_df.agg(
        *(
            F.coalesce(F.sum(F.when(cond, F.col("count"))), F.lit(0)).alias(name)
            for name, cond in conditions.items()
        ),
        F.count(DISTRICT).alias("unique_unified_school_districts_assigned"),
    )


def top_districts_by_count(df: DataFrame, top_n: int = TOP_DISTRICTS) -> DataFrame:
    """Return the `top_n` district names by row count. ``Unassigned`` is included in the ranking."""
    counts_df = df.groupBy(district_label()).agg(F.count("*").alias("row_count"))
    ranked_df = top_per_group(
        counts_df, [], [F.desc("row_count"), DISTRICT], top_n, "count_rank"
    )
    return ranked_df.select("count_rank", DISTRICT, "row_count")
