"""Grouped aggregation with exact quantiles, for groups of any size.

Spark's ``percentile`` buffers a group's values in one task, so it is used only for groups with a small row count.
Larger groups use distributed selection to find the target ranks: count the values per bin, keep only the bins that
contain a target rank, and repeat within those. Bin counts are partially aggregated before the shuffle, so even a
group with a third of all rows causes no task skew. Both strategies return the same results.
"""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.operators.frames import stack
from hearthline.operators.joins import Lookup
from hearthline.runtime.limits import GROUP_ROWS
from hearthline.runtime.scratch import materialize

BINS_PER_PASS = 1024


@dataclass(frozen=True)
class Quantile:
    """The value at position ``fraction * (n - 1)`` of a column's n sorted values, interpolated linearly.

    Nulls are ignored. The column must not contain NaN.
    """

    column: str
    fraction: float


def median(column: str) -> Quantile:
    """Return a `summarize` measure for the exact median of a column."""
    return Quantile(column, 0.5)


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column | Quantile],
    *,
    weight: str | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Aggregate like ``df.groupBy(keys).agg(measures)``, with support for exact `Quantile` measures.

    Args:
        df: The input. It is scanned more than once, so prefer a stored or materialized table.
        keys: The grouping columns. If empty, the result has exactly one row.
        measures: The aggregates, keyed by output column name.
        weight: A column of positive counts used as row frequencies when computing quantiles.
        largest_group: A known upper bound on rows per group. If within `GROUP_ROWS`, group sizes are not counted.
    """
    aggregator = _SummaryAggregator(
        keys, measures, F.col(weight) if weight else F.lit(1)
    )
    max_group_rows = GROUP_ROWS.of(df.sparkSession)
    if not aggregator.fractions or (
        largest_group is not None and largest_group <= max_group_rows
    ):
        return aggregator.of_small_groups(df)
    if not keys:
        if df.count() <= max_group_rows:
            return aggregator.of_small_groups(df)
        return aggregator.of_large_groups(df.withColumn("_group_no", F.lit(0)))

    # Wrap the keys in a struct to make the join null-safe.
    keyed_df = df.withColumn("_group", F.struct(*keys))
    sizes_df = keyed_df.groupBy("_group").agg(F.count("*").alias("_rows"))
    group_ids_df = sizes_df.filter(F.col("_rows") > max_group_rows).select(
        "_group", F.monotonically_increasing_id().alias("_group_no")
    )
    large_groups = Lookup(group_ids_df, ["_group"])
    if large_groups.is_empty:
        return aggregator.of_small_groups(df)
    small_groups_df = aggregator.of_small_groups(
        large_groups.join(keyed_df, "left_anti")
    )
    return small_groups_df.unionByName(
        aggregator.of_large_groups(large_groups.join(keyed_df, "inner"))
    )


class _SummaryAggregator:
    """Computes a set of measures, with separate strategies for small and large groups."""

    def __init__(
        self,
        keys: Sequence[str],
        measures: Mapping[str, Column | Quantile],
        weight: Column,
    ) -> None:
        self.keys = list(keys)
        self.names = list(measures)
        self.weight = weight
        self.quantiles = {
            name: measure
            for name, measure in measures.items()
            if isinstance(measure, Quantile)
        }
        self.others = [
            measure.alias(name)
            for name, measure in measures.items()
            if name not in self.quantiles
        ]
        self.fractions: dict[str, dict[str, float]] = {}
        for name, quantile in self.quantiles.items():
            self.fractions.setdefault(quantile.column, {})[name] = float(
                quantile.fraction
            )

    def of_small_groups(self, df: DataFrame) -> DataFrame:
        quantile_exprs = []
        for column, fractions in self.fractions.items():
            # Compute all quantiles of a column in one aggregate so that its values are buffered only once.
            percentiles = F.percentile(column, list(fractions.values()), self.weight)
            quantile_exprs += [
                percentiles[index].alias(name) for index, name in enumerate(fractions)
            ]
        return (
            df.groupBy(*self.keys)
            .agg(*self.others, *quantile_exprs)
            .select(*self.keys, *self.names)
        )

    def of_large_groups(self, df: DataFrame) -> DataFrame:
        """Aggregate rows that have a ``_group_no`` group ID. Each (group, column) pair is one ``series``."""
        numeric_columns = [F.col(column).cast("double") for column in self.fractions]
        extents = F.array(*map(self._extent, numeric_columns)).alias("_extents")
        totals_df = materialize(
            df.groupBy(*self.keys, "_group_no").agg(*self.others, extents)
        )

        series_id = (
            F.col("_group_no") * len(numeric_columns) + F.col("column_no")
        ).alias("series")
        exploded_values = F.posexplode(F.array(*numeric_columns)).alias(
            "column_no", "value"
        )
        # Prices and days repeat often, so value counts are much smaller than the input. Later passes read only these.
        counts_df = materialize(
            df.select("_group_no", exploded_values, self.weight.alias("weight"))
            .filter(F.col("value").isNotNull())
            .groupBy(series_id, "value")
            .agg(F.sum("weight").alias("weight"))
        )
        targets = F.array(*map(_target_ranks, self.fractions.values()))[
            F.col("column_no")
        ]
        brackets_df = (
            totals_df.select(
                "_group_no", F.posexplode("_extents").alias("column_no", "extent")
            )
            .select(series_id, "column_no", "extent.*")
            .filter(F.col("size") > 0)
            .select(
                "series",
                "size",
                "low",
                "high",
                F.lit(0).cast("bigint").alias("before"),
                targets.alias("targets"),
            )
        )
        ranks_by_group = _select_ranks(counts_df, brackets_df).groupBy(
            F.expr(f"series DIV {len(numeric_columns)} AS _group_no")
        )
        quantiles_df = ranks_by_group.agg(
            *(_interpolate(name).alias(name) for name in self.quantiles)
        )
        return totals_df.join(quantiles_df, "_group_no", "left").select(
            *self.keys, *self.names
        )

    def _extent(self, column: Column) -> Column:
        size = F.sum(F.when(column.isNotNull(), self.weight))
        return F.struct(
            size.alias("size"), F.min(column).alias("low"), F.max(column).alias("high")
        )


def _target_ranks(fractions: Mapping[str, float]) -> Column:
    """Return the target ranks among ``size`` values: the floor and ceiling of each named quantile's position."""
    positions = {
        name: (F.col("size") - 1) * fraction for name, fraction in fractions.items()
    }
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("measure"),
                position.alias("place"),
                round_fn(position).alias("rank"),
            )
            for name, position in positions.items()
            for round_fn in (F.floor, F.ceil)
        )
    )


def _select_ranks(counts_df: DataFrame, brackets_df: DataFrame) -> DataFrame:
    """Narrow each bracket until it converges to one value, returning ``series, value, measure, place, rank``.

    A bracket is the range ``low`` to ``high`` of a series. ``size`` counts the values in the range, ``before`` counts
    the values below it, and ``targets`` lists the target ranks that fall within it.
    """
    is_converged = F.col("low") == F.col("high")
    converged_dfs = [brackets_df.filter(is_converged)]
    scale_columns = {
        "origin": _log_scale("low"),
        "width": _log_scale("high") - _log_scale("low"),
    }
    while not (
        pending_brackets := Lookup(
            brackets_df.filter(~is_converged).withColumns(scale_columns), ["series"]
        )
    ).is_empty:
        candidates_df = pending_brackets.join(counts_df, "inner").filter(
            F.col("value").between(F.col("low"), F.col("high"))
        )
        if len(converged_dfs) > 1:
            # Few values remain after the first pass. Materialize them to avoid rescanning the input.
            grouped = candidates_df.groupBy(
                "series", "low", "size", *scale_columns, "value"
            )
            candidates_df = materialize(grouped.agg(F.sum("weight").alias("weight")))
            counts_df = candidates_df.select("series", "value", "weight")
        brackets_df = materialize(
            _narrow_brackets(candidates_df, pending_brackets.rows)
        )
        converged_dfs.append(brackets_df.filter(is_converged))
    return stack(converged_dfs).select(
        "series", F.col("low").alias("value"), F.inline("targets")
    )


def _log_scale(column: str) -> Column:
    """Apply a signed log transform for binning, so that an outlier such as a mistyped price cannot widen every bin."""
    return F.signum(column) * F.log1p(F.least(F.abs(column), F.lit(sys.float_info.max)))


def _narrow_brackets(candidates_df: DataFrame, brackets_df: DataFrame) -> DataFrame:
    """Split each bracket into bins and return those containing a target rank as the next brackets."""
    width = F.col("width")
    has_few_values = (F.col("size") <= GROUP_ROWS.of(candidates_df.sparkSession)) | (
        width == 0
    )
    bin_index = F.floor(
        F.try_divide(_log_scale("value") - F.col("origin"), width) * BINS_PER_PASS
    )
    bracket_keys = ["series", "low"]
    bins_df = candidates_df.groupBy(
        *bracket_keys,
        F.when(has_few_values, F.col("value")).otherwise(bin_index).alias("bin"),
    ).agg(
        F.sum("weight").alias("size"),
        F.min("value").alias("lowest"),
        F.max("value").alias("high"),
    )
    cumulative_window = (
        Window.partitionBy(*bracket_keys)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_rank, size = F.col("before"), F.col("size")
    return (
        bins_df.join(
            brackets_df.select(*bracket_keys, "before", "targets"), bracket_keys
        )
        .withColumn("before", first_rank + F.sum("size").over(cumulative_window) - size)
        .withColumn(
            "targets",
            F.filter(
                "targets",
                lambda target: target["rank"].between(
                    first_rank, first_rank + size - 1
                ),
            ),
        )
        .filter(F.array_size("targets") > 0)
        .select(
            "series", "size", F.col("lowest").alias("low"), "high", "before", "targets"
        )
    )


def _interpolate(measure: str) -> Column:
    matches_measure = F.col("measure") == measure
    lower = F.min(F.when(matches_measure, F.col("value")))
    upper = F.max(F.when(matches_measure, F.col("value")))
    position = F.max(F.when(matches_measure, F.col("place")))
    return F.when(lower == upper, lower).otherwise(
        (F.ceil(position) - position) * lower + (position - F.floor(position)) * upper
    )
