"""Market summaries by month, county, city and school district."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import DISTRICT, MISSING, RATE, Dataset
from hearthline.functions.arithmetic import fraction_where
from hearthline.functions.text import fill_null
from hearthline.months import MonthRange
from hearthline.operators.frames import with_absent_as_null
from hearthline.operators.quantiles import Quantile, median, summarize

type Levels = Mapping[str, Sequence[str]]

# Grouping columns for each summary level. Districts with the same name are grouped together, even across counties.
MARKET_LEVELS: Levels = {
    "monthly": ("year_month",),
    "county": ("CountyOrParish",),
    "city": ("CountyOrParish", "City"),
    "school_district": (DISTRICT,),
}
PREVIEW_MONTHS = 12

# Approximate medians have a rank error of at most 0.1%.
MEDIAN_SKETCH_ACCURACY = 1_000
# The sketch for distinct counts is exact up to 2 ** 13 values and has a standard error of 1.1% above that.
DISTINCT_SKETCH_BITS = 13

_SUMMARY_NUMBERS = (
    "ClosePrice",
    "ListPrice",
    "DaysOnMarket",
    RATE,
    "close_price_per_sqft",
    "list_price_per_sqft",
    "close_to_list_ratio",
)
SUMMARY_INPUTS = (
    "year_month",
    "CountyOrParish",
    "City",
    DISTRICT,
    "ListingKey",
    *_SUMMARY_NUMBERS,
)


def county() -> Column:
    """Return the county grouping key, with nulls replaced by ``Missing``."""
    return fill_null("CountyOrParish", MISSING).alias("CountyOrParish")


def county_calendar(df: DataFrame, months: MonthRange) -> DataFrame:
    """Return one ``CountyOrParish, month, year_month`` row per county in `df` and month in the range."""
    return (
        df.select("CountyOrParish")
        .distinct()
        .select(
            "CountyOrParish",
            F.posexplode(F.lit(list(months))).alias("month", "year_month"),
        )
        .withColumn("month", F.col("month") + months.numbers[0])
    )


def level_keys(levels: Levels) -> list[str]:
    """Return the key columns of a multi-level summary."""
    return [
        "summary_level",
        *dict.fromkeys(key for keys in levels.values() for key in keys),
    ]


def expand_grouping_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Replicate each row per level so that one aggregation covers all levels, as with ``GROUPING SETS``.

    A level's own keys become ``Missing`` if null or absent; all other keys are set to null.
    """
    keys = level_keys(levels)[1:]
    filled_keys = {
        key: fill_null(F.col(key).cast("string"), MISSING).alias(key) for key in keys
    }
    null_keys = {key: F.lit(None).cast("string").alias(key) for key in keys}
    level_structs = [
        F.struct(
            F.lit(level).alias("summary_level"),
            *((filled_keys if key in group_keys else null_keys)[key] for key in keys),
        )
        for level, group_keys in levels.items()
    ]
    exploded_df = with_absent_as_null(df, keys).withColumn(
        "_level", F.explode(F.array(*level_structs))
    )
    return exploded_df.drop(*keys).select("_level.*", "*").drop("_level")


def _sold_measures() -> dict[str, Column | Quantile]:
    return {
        "sales_count": F.count("ListingKey"),
        "median_close_price": median("ClosePrice"),
        "average_close_price": F.avg("ClosePrice"),
        "median_price_per_sqft": median("close_price_per_sqft"),
        "median_days_on_market": median("DaysOnMarket"),
        "average_days_on_market": F.avg("DaysOnMarket"),
        "median_close_to_list_ratio": median("close_to_list_ratio"),
        "average_mortgage_rate": F.avg(RATE),
        "pct_sold_above_list": fraction_where(F.col("ClosePrice") > F.col("ListPrice")),
        "pct_sold_below_list": fraction_where(F.col("ClosePrice") < F.col("ListPrice")),
    }


def _listing_measures() -> dict[str, Column | Quantile]:
    return {
        "listing_count": F.count("ListingKey"),
        "median_list_price": median("ListPrice"),
        "average_list_price": F.avg("ListPrice"),
        "median_list_price_per_sqft": median("list_price_per_sqft"),
        "median_days_on_market": median("DaysOnMarket"),
        "average_days_on_market": F.avg("DaysOnMarket"),
        "average_mortgage_rate": F.avg(RATE),
        "closed_listing_count": F.count("ClosePrice"),
    }


def market_summaries(
    featured: DataFrame, dataset: Dataset, levels: Levels = MARKET_LEVELS
) -> DataFrame:
    """Aggregate volume, prices and days on market per level. Medians are exact; absent columns give null statistics."""
    df = with_absent_as_null(
        with_absent_as_null(featured, _SUMMARY_NUMBERS, "double"), ["ListingKey"]
    )
    measures = _sold_measures() if dataset.closed_deals else _listing_measures()
    return summarize(expand_grouping_levels(df, levels), level_keys(levels), measures)


def level_summary(
    summaries_df: DataFrame, level: str, levels: Levels = MARKET_LEVELS
) -> DataFrame:
    """Filter the summaries to one level, drop unused key columns and sort by the level's keys."""
    other_keys = [key for key in level_keys(levels)[1:] if key not in levels[level]]
    return (
        summaries_df.filter(F.col("summary_level") == level)
        .drop(*other_keys)
        .orderBy(*levels[level])
    )


def monthly_preview(
    summaries_df: DataFrame, levels: Levels = MARKET_LEVELS
) -> DataFrame:
    """Return the earliest twelve months of the monthly summary."""
    return level_summary(summaries_df, "monthly", levels).limit(PREVIEW_MONTHS)


def approximate_medians(
    sales_df: DataFrame, columns: Mapping[str, str], levels: Levels
) -> DataFrame:
    """Compute sales counts and approximate medians per level in one pass. `columns` maps output names to inputs."""
    medians = [
        F.percentile_approx(column, 0.5, MEDIAN_SKETCH_ACCURACY).alias(name)
        for name, column in columns.items()
    ]
    grouped = expand_grouping_levels(sales_df, levels).groupBy(*level_keys(levels))
    return grouped.agg(F.count("ListingKey").alias("sales_count"), *medians)


def approximate_distinct_counts(
    df: DataFrame, columns: Mapping[str, str], levels: Levels
) -> DataFrame:
    """Compute row counts and approximate distinct counts per level. `columns` maps output names to inputs.

    Theta sketches are built once at the finest grain and then merged for each level. A merged sketch retains the
    smallest hashes of its input values, so estimates do not depend on row order or duplicates.
    """

    def build_sketch(column: str) -> Column:
        # Hash the value first so that the empty string counts as a distinct value.
        return F.theta_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), DISTINCT_SKETCH_BITS
        )

    sketches_df = df.groupBy(*level_keys(levels)[1:]).agg(
        F.count("*").alias("row_count"),
        *(build_sketch(column).alias(name) for name, column in columns.items()),
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(
            name
        )
        for name in columns
    ]
    return (
        expand_grouping_levels(sketches_df, levels)
        .groupBy(*level_keys(levels))
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )
