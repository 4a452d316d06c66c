"""Distributions of the numeric fields: percentiles, extreme values, box plots and histograms.

All exact reports are computed from `value_counts`. Prices, areas and days repeat heavily, so that table is far smaller
than the source data, which is read and parsed only once for all the reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import MEASURES
from hearthline.functions.arithmetic import percent
from hearthline.functions.text import quoted, sql_text
from hearthline.operators.casting import cast_fields
from hearthline.operators.frames import select_present, with_absent_as_null
from hearthline.operators.outliers import SKETCH_ACCURACY, fence_bounds
from hearthline.operators.quantiles import Quantile, summarize
from hearthline.runtime.scratch import checkpoint

PERCENTILES = {
    "p01": 0.01,
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}
EXTREME_IQR_MULTIPLIER = 3.0
HISTOGRAM_BINS = 50


def _unpivot_fields(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot to ``field, value, was_null`` rows. Unparseable strings have a null value but ``was_null`` is false."""
    selected_df = select_present(with_absent_as_null(raw, fields), fields)
    flagged_df = selected_df.selectExpr(
        "*", *(f"{quoted(name)} IS NULL AS _null_{i}" for i, name in enumerate(fields))
    )
    structs_sql = ", ".join(
        f"struct({sql_text(name)} AS field, {quoted(name)} AS value, _null_{i} AS was_null)"
        for i, name in enumerate(fields)
    )
    return cast_fields(flagged_df, dates=(), numbers=fields).selectExpr(
        f"inline(array({structs_sql}))"
    )


def value_counts(raw: DataFrame, fields: Sequence[str] = MEASURES) -> DataFrame:
    """Count each value's occurrences per field and checkpoint the result: ``field, value, was_null, weight``."""
    unpivoted_df = _unpivot_fields(raw, fields)
    return checkpoint(
        unpivoted_df.groupBy("field", "value", "was_null").agg(
            F.count("*").alias("weight")
        )
    )


def _weighted_count_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def numeric_profile(counts: DataFrame) -> DataFrame:
    """Compute counts, range, mean and exact percentiles for each field that has numeric values.

    Unparseable strings count as neither non-null nor missing.
    """
    non_null_count = _weighted_count_if(F.col("value").isNotNull())
    metrics = {
        "non_null_count": non_null_count,
        "missing_count": _weighted_count_if(F.col("was_null")),
        "min": F.min("value"),
        "max": F.max("value"),
        "mean": F.try_divide(F.sum(F.col("value") * F.col("weight")), non_null_count),
        "median": Quantile("value", 0.5),
        **{name: Quantile("value", fraction) for name, fraction in PERCENTILES.items()},
    }
    return summarize(counts, ["field"], metrics, weight="weight").filter(
        F.col("non_null_count") > 0
    )


def approximate_profile(raw: DataFrame, fields: Sequence[str] = MEASURES) -> DataFrame:
    """Like `numeric_profile`, but with approximate percentiles, in one pass that shuffles only the sketches."""
    approx_percentiles = F.percentile_approx(
        "value", list(PERCENTILES.values()), SKETCH_ACCURACY
    )
    return (
        _unpivot_fields(raw, fields)
        .filter(F.col("value").isNotNull())
        .groupBy("field")
        .agg(
            F.count("*").alias("non_null_count"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.avg("value").alias("mean"),
            *(approx_percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def _join_profile(counts: DataFrame, profile: DataFrame) -> DataFrame:
    # Safe to broadcast: the profile has one row per field, regardless of data size.
    return counts.filter(F.col("value").isNotNull()).join(F.broadcast(profile), "field")


def extreme_outlier_report(
    counts: DataFrame,
    profile: DataFrame,
    iqr_multiplier: float = EXTREME_IQR_MULTIPLIER,
) -> DataFrame:
    """Count each field's values that lie more than `iqr_multiplier` interquartile ranges below Q1 or above Q3."""
    q1, q3 = F.col("p25"), F.col("p75")
    lower, upper = fence_bounds(q1, q3, iqr_multiplier)
    low_count = _weighted_count_if(F.col("value") < lower)
    high_count = _weighted_count_if(F.col("value") > upper)
    return (
        _join_profile(counts, profile)
        .groupBy(
            "field",
            "non_null_count",
            q1.alias("q1"),
            q3.alias("q3"),
            (q3 - q1).alias("iqr"),
            lower.alias("extreme_lower_bound"),
            upper.alias("extreme_upper_bound"),
        )
        .agg(
            low_count.alias("low_extreme_outlier_count"),
            high_count.alias("high_extreme_outlier_count"),
            (low_count + high_count).alias("total_extreme_outlier_count"),
            percent(low_count + high_count, F.col("non_null_count")).alias(
                "extreme_outlier_pct"
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def box_plot_stats(counts: DataFrame, profile: DataFrame) -> DataFrame:
    """Compute each field's quartiles, whiskers (the most extreme values within the IQR fences) and outlier counts."""
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    lower, upper = fence_bounds(q1, q3)
    quartiles_df = profile.selectExpr(
        "field", "non_null_count AS value_count", "p25 AS q1", "median", "p75 AS q3"
    )
    # No value lies between a whisker and its fence, so either threshold gives the same outlier count.
    return (
        _join_profile(counts, quartiles_df)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.least(F.min(F.when(value >= lower, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(value <= upper, value)), q3).alias("whisker_high"),
            _weighted_count_if(value < lower).alias("low_points"),
            _weighted_count_if(value > upper).alias("high_points"),
        )
    )


def histograms(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute a histogram for each field, with `bins` equal-width bins between its minimum and maximum.

    Empty bins are included, the last bin includes its upper edge, and a constant field spans its value +/- 0.5.
    """
    non_null_df = counts.filter(F.col("value").isNotNull())
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = non_null_df.groupBy("field").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    bin_counts_df = (
        _join_profile(counts, ranges_df)
        .groupBy(
            "field",
            F.least(F.width_bucket("value", low, high, bins), F.lit(bins))
            .cast("int")
            .alias("bin_no"),
        )
        .agg(F.sum("weight").alias("row_count"))
    )
    return (
        ranges_df.withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(bin_counts_df, ["field", "bin_no"], "left")
        .select(
            "field",
            "bin_no",
            (low + (high - low) * (bin_no - 1) / bins).alias("bin_start"),
            F.when(bin_no == bins, high)
            .otherwise(low + (high - low) * bin_no / bins)
            .alias("bin_end"),
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
        )
    )
