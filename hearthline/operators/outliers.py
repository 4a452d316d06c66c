"""Outlier detection and removal based on the interquartile range (Tukey's fences)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.arithmetic import (
    any_of,
    clipped,
    null_as_false,
    rounded_percent,
)
from hearthline.operators.frames import (
    count_conditions,
    literal_frame,
    aggregate_per_label,
    with_absent_as_null,
)
from hearthline.operators.joins import lookup_join
from hearthline.operators.quantiles import Quantile, median, summarize
from hearthline.runtime.scratch import checkpoint, materialize

# The fields checked for outliers, and how many IQRs below Q1 or above Q3 a value may lie.
OUTLIER_FIELDS = ("ClosePrice", "LivingArea", "DaysOnMarket")
OUTLIER_IQR_MULTIPLIER = 1.5

ANY_OUTLIER_FLAG = "any_iqr_outlier_flag"

# Spark's quantile sketch has a relative rank error of at most 1 / accuracy.
SKETCH_ACCURACY = 2_000


def outlier_flag(field: str) -> str:
    """Return the name of a field's outlier flag column."""
    return f"{field}_iqr_outlier_flag"


def fence_bounds[Value: (float, Column)](
    q1: Value, q3: Value, reach: float = OUTLIER_IQR_MULTIPLIER
) -> tuple[Value, Value]:
    """Return the inclusive lower and upper bounds for non-outliers. `reach` is the IQR multiplier."""
    margin = reach * (q3 - q1)
    return q1 - margin, q3 + margin


@dataclass(frozen=True)
class Fence:
    """One field's quartiles and outlier bounds. All are None for an all-null field, which has no outliers."""

    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    def excludes(self, field: str) -> Column:
        """Return whether the value is strictly outside the bounds; false for null."""
        if self.q1 is None:
            return F.lit(False)
        return null_as_false(~F.col(field).between(self.lower, self.upper))

    def clip(self, field: str) -> Column:
        """Clip the value to the lower and upper bounds."""
        return (
            F.col(field)
            if self.q1 is None
            else clipped(F.col(field), self.lower, self.upper)
        )


def fit_fences(
    rows: DataFrame,
    fields: Sequence[str] = OUTLIER_FIELDS,
    reach: float = OUTLIER_IQR_MULTIPLIER,
    approximate: bool = False,
) -> dict[str, Fence]:
    """Fit a fence for each of `fields` present in the typed input, in a single scan.

    With `approximate`, the quartiles come from a sketch (Greenwald and Khanna, 2001) instead of exact value counts.
    """
    fields = [field for field in fields if field in rows.columns]
    if not fields:
        return {}
    if approximate:
        quartiles = rows.agg(
            *(
                F.percentile_approx(field, [0.25, 0.75], SKETCH_ACCURACY)
                for field in fields
            )
        ).first()
        return {
            field: _build_fence(*(pair or (None, None)), reach)
            for field, pair in zip(fields, quartiles, strict=True)
        }
    counts_df = checkpoint(_value_counts(rows, fields))
    _, fences = _compute_row_count_and_fences(
        counts_df, fields, reach, most_values=_max_distinct_values(counts_df)
    )
    return fences


def _value_counts(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count each value per field, including null. Low cardinality leaves far fewer rows to rank after this pass."""
    return (
        rows.unpivot([], list(fields), "field", "value")
        .groupBy("field", "value")
        .agg(F.count("*").alias("weight"))
    )


def _max_distinct_values(counts_df: DataFrame) -> int:
    return max(
        (row["count"] for row in counts_df.groupBy("field").count().collect()),
        default=0,
    )


def _build_fence(q1: float | None, q3: float | None, reach: float) -> Fence:
    return Fence() if q1 is None else Fence(q1, q3, *fence_bounds(q1, q3, reach))


def _compute_row_count_and_fences(
    counts_df: DataFrame, fields: Sequence[str], reach: float, most_values: int
) -> tuple[int, dict[str, Fence]]:
    measures = {
        "rows": F.sum("weight"),
        "q1": Quantile("value", 0.25),
        "q3": Quantile("value", 0.75),
    }
    field_stats = summarize(
        counts_df, ["field"], measures, weight="weight", largest_group=most_values
    ).collect()
    fences = dict.fromkeys(fields, Fence()) | {
        row.field: _build_fence(row.q1, row.q3, reach) for row in field_stats
    }
    return (field_stats[0].rows if field_stats else 0), fences


def is_outlier(fences: Mapping[str, Fence]) -> Column:
    """Return whether any field is outside its fence."""
    return any_of(fence.excludes(field) for field, fence in fences.items())


def add_outlier_flags(rows: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Add an outlier flag column for each field in `fences`, plus `ANY_OUTLIER_FLAG`."""
    flags = {
        outlier_flag(field): fence.excludes(field) for field, fence in fences.items()
    }
    return rows.withColumns({**flags, ANY_OUTLIER_FLAG: any_of(flags.values())})


def remove_outliers(rows: DataFrame) -> DataFrame:
    """Fit the fences once on the full input and filter out the outliers."""
    return rows.filter(~is_outlier(fit_fences(rows)))


def threshold_report(
    rows: DataFrame, fences: Mapping[str, Fence], fields: Sequence[str] = OUTLIER_FIELDS
) -> DataFrame:
    """Report each field's fence and its non-null, null and outlier counts. An absent field is treated as all null."""

    def build_measures(field: str) -> dict[str, Column]:
        fence = fences.get(field, Fence())
        q1, q3, lower, upper = (
            F.lit(value).cast("double")
            for value in (fence.q1, fence.q3, fence.lower, fence.upper)
        )
        outlier_count = F.count_if(fence.excludes(field))
        return {
            "field_exists": F.lit(field in rows.columns),
            "q1": q1,
            "q3": q3,
            "iqr": q3 - q1,
            "lower_bound": lower,
            "upper_bound": upper,
            "non_missing_count": F.count(field),
            "missing_count": F.count("*") - F.count(field),
            "outlier_count": outlier_count,
            "outlier_percent_of_rows": rounded_percent(outlier_count, F.count("*")),
        }

    return aggregate_per_label(
        with_absent_as_null(rows, fields),
        "field",
        {field: build_measures(field) for field in fields},
    )


def impact_report(
    flagged_df: DataFrame, fields: Sequence[str] = OUTLIER_FIELDS
) -> DataFrame:
    """Report the row count and each field's median before and after removing the flagged rows."""
    is_inlier = ~F.col(ANY_OUTLIER_FLAG)
    df = with_absent_as_null(flagged_df, fields, "double")
    df = df.withColumns(
        {f"{field}_kept": F.when(is_inlier, F.col(field)) for field in fields}
    )
    medians = {
        name: median(name) for field in fields for name in (field, f"{field}_kept")
    }
    totals_df = summarize(
        df,
        [],
        {"rows_before": F.count("*"), "rows_after": F.count_if(is_inlier), **medians},
    )

    median_structs = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("before"),
            F.col(f"{field}_kept").alias("after"),
        )
        for field in fields
    ]
    removed_count = F.col("rows_before") - F.col("rows_after")
    return totals_df.select(
        "rows_before", "rows_after", F.inline(F.array(*median_structs))
    ).select(
        "field",
        "rows_before",
        "rows_after",
        removed_count.alias("rows_removed"),
        rounded_percent(removed_count, F.col("rows_before")).alias("percent_removed"),
        F.col("before").alias("median_before"),
        F.col("after").alias("median_after"),
        (F.col("after") - F.col("before")).alias("median_change"),
    )


def flag_counts(
    flagged_df: DataFrame, fields: Sequence[str] = OUTLIER_FIELDS
) -> DataFrame:
    """Report the count and percentage of flagged rows for each outlier flag."""
    flags = [
        flag
        for flag in (*map(outlier_flag, fields), ANY_OUTLIER_FLAG)
        if flag in flagged_df.columns
    ]
    return count_conditions(flagged_df, {flag: flag for flag in flags}).select(
        F.col("name").alias("flag"),
        F.col("matches").alias("flagged_rows"),
        rounded_percent(F.col("matches"), F.col("total")).alias(
            "flagged_percent_of_rows"
        ),
    )


def add_peer_outlier_flags(
    rows: DataFrame,
    peer_keys: Sequence[str],
    fallback_fences: Mapping[str, Fence],
    flag_names: Mapping[str, str],
    min_values: int,
) -> DataFrame:
    """Flag outliers using the quartiles of each peer group. Rows are grouped by `peer_keys`, including null keys.

    If a group has fewer than `min_values` non-null values for a field, `fallback_fences` applies instead. `flag_names`
    maps each field to its output flag column.
    """
    fields = list(flag_names)
    keyed_df = rows.withColumn("_peers", F.struct(*peer_keys))
    measures = {
        f"{field}_q{quartile}": Quantile(field, quartile / 4)
        for field in fields
        for quartile in (1, 3)
    }
    measures |= {f"{field}_values": F.count(field) for field in fields}

    def build_flag(field: str) -> Column:
        lower, upper = fence_bounds(F.col(f"{field}_q1"), F.col(f"{field}_q3"))
        is_peer_outlier = null_as_false(~F.col(field).between(lower, upper))
        return F.when(
            F.col(f"{field}_values") >= min_values, is_peer_outlier
        ).otherwise(fallback_fences[field].excludes(field))

    joined_df = lookup_join(
        keyed_df, summarize(keyed_df, ["_peers"], measures), ["_peers"]
    )
    return joined_df.withColumns(
        {flag: build_flag(field) for field, flag in flag_names.items()}
    ).drop("_peers", *measures)


def trim_until_stable(rows: DataFrame, bound_names: Mapping[str, str]) -> DataFrame:
    """Refit the fences and remove outliers until convergence, returning one log row per iteration.

    `bound_names` maps each field to the output column for its upper bound. Value counts are computed once; each
    iteration only subtracts the counts of the removed rows, which it finds with one range filter per field.
    """
    fields = list(bound_names)
    values_df = materialize(rows.select(*fields))
    all_counts_df = checkpoint(_value_counts(values_df, fields))
    max_cardinality = _max_distinct_values(all_counts_df)

    def fit_on_inliers(
        active_fences: Mapping[str, Fence],
    ) -> tuple[int, dict[str, Fence]]:
        removed_df = _value_counts(
            values_df.filter(is_outlier(active_fences)), fields
        ).withColumn("weight", -F.col("weight"))
        remaining_df = (
            all_counts_df.union(removed_df)
            .groupBy("field", "value")
            .agg(F.sum("weight").alias("weight"))
        )
        return _compute_row_count_and_fences(
            remaining_df.filter(F.col("weight") > 0),
            fields,
            OUTLIER_IQR_MULTIPLIER,
            max_cardinality,
        )

    history = []
    rows_before, fences = fit_on_inliers({})
    tightest_fences = fences
    for iteration in count(1):
        rows_after, next_fences = fit_on_inliers(tightest_fences)
        history.append(
            (
                iteration,
                rows_before,
                rows_before - rows_after,
                *(fences[field].upper for field in fields),
            )
        )
        if rows_after == rows_before:
            break
        rows_before, fences = rows_after, next_fences
        tightest_fences = {
            field: _intersect_fences(tightest_fences[field], fences[field])
            for field in fields
        }

    bounds_ddl = ", ".join(f"{name} DOUBLE" for name in bound_names.values())
    return literal_frame(
        rows.sparkSession,
        history,
        f"round_no INT, rows_before BIGINT, rows_removed BIGINT, {bounds_ddl}",
    )


def _intersect_fences(previous: Fence, current: Fence) -> Fence:
    """Intersect the current fence's bounds with the previous ones so that removed values stay excluded."""
    if current.q1 is None:
        return previous
    return Fence(
        current.q1,
        current.q3,
        max(previous.lower, current.lower),
        min(previous.upper, current.upper),
    )
