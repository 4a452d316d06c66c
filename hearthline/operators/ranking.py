"""Ranking, deduplication and window operators that avoid sending all rows of a skewed key to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.text import quoted
from hearthline.operators.frames import stack
from hearthline.operators.joins import Lookup, lookup_join
from hearthline.runtime.scratch import materialize

# Sort key for the versions of a listing, from oldest to newest.
RECENCY_COLUMNS = ("extracted_at", "record_id")


def last_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row by `order_by` for each non-null key.

    Partial aggregation means each task shuffles only one row per key. `aggregates` are additional output columns,
    computed over all rows of the key.
    """
    row_fields = ", ".join(
        quoted(name) for name in df.columns if name not in aggregates
    )
    last_row = F.expr(
        f"max_by(struct({row_fields}), struct({', '.join(map(quoted, order_by))}))"
    )
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            last_row.alias("_last"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select("_last.*", *aggregates)
    )


def deduplicate_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `key`, keeping the last row by `order_by`. All rows with a null key are retained.

    Prefer this to `last_per_key` for wide rows with few duplicates. Duplicate keys are detected from the key column
    alone, and only their rows are shuffled.
    """
    key_counts = (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    )
    duplicate_keys = Lookup(key_counts.filter("_rows > 1").select(key), [key])
    if duplicate_keys.is_empty:
        return df
    deduplicated_df = last_per_key(duplicate_keys.join(df, "left_semi"), key, order_by)
    return (
        duplicate_keys.join(df, "left_anti")
        .unionByName(deduplicated_df)
        .select(*map(quoted, df.columns))
    )


def latest_per_listing(df: DataFrame) -> DataFrame:
    """Return the most recently extracted version of each listing."""
    return last_per_key(df, "ListingKey", RECENCY_COLUMNS)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `rank_col`.

    Spark also applies a ``row_number`` filter before the shuffle, so each task shuffles at most `n` rows per group.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_lag(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the previous row's `value_col` within each key, or null for the key's first row.

    A plain ``lag`` would sort all rows of a key in one task. Instead, the rows are range-partitioned, ``lag`` runs
    within each partition, and only its last row is carried over to the next. `order_by` must be unique within a key.
    """
    ranged_df = materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    last_row = F.max_by(F.struct(key, value_col), F.struct(key, *order_by))
    carry_df = (
        ranged_df.groupBy("_slice")
        .agg(last_row.alias("_handed"), F.min(key).alias("_first_key"))
        .select(
            "_slice",
            F.explode(F.array_distinct(F.array("_first_key", f"_handed.{key}"))).alias(
                key
            ),
            "_handed",
        )
        .withColumn(
            "_handed",
            F.lag(f"_handed.{value_col}").over(
                Window.partitionBy(key).orderBy("_slice")
            ),
        )
    )
    window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    lag = F.when(F.row_number().over(window) == 1, F.col("_handed")).otherwise(
        F.lag(value_col).over(window)
    )
    return (
        lookup_join(ranged_df, carry_df, [key, "_slice"])
        .withColumn(output_col, lag)
        .select(*df.columns, output_col)
    )


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with `agg_func` of `value` over the preceding rows of each key, or null if there are none.

    `agg_func` must be able to merge its own partial results, like ``F.sum`` or ``F.max``. The rows are
    range-partitioned, and each partition is seeded with an extra row holding the key's aggregate over the earlier
    partitions, so no task has to sort an entire key. `order_by` must be unique within a key.
    """
    repartitioned_df = df.withColumn(output_col, value).repartitionByRange(
        *keys, *order_by
    )
    ranged_df = materialize(
        repartitioned_df.withColumns(
            {"_slice": F.spark_partition_id(), "_is_row": F.lit(True)}
        )
    )

    def agg_preceding(
        partition_cols: Sequence[str], *sort_cols: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return agg_func(output_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partials_df = ranged_df.groupBy(*keys, "_slice").agg(
        agg_func(output_col).alias(output_col)
    )
    carry_df = partials_df.withColumn(output_col, agg_preceding(keys, "_slice")).filter(
        F.col(output_col).isNotNull()
    )
    running_agg = agg_preceding(
        [*keys, "_slice"], F.asc_nulls_first("_is_row"), *order_by
    )
    return (
        stack([ranged_df, carry_df])
        .withColumn(output_col, running_agg)
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )
