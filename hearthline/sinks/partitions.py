"""Overwrite individual partitions of a plain Parquet table, leaving the others unchanged."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthline.operators.frames import literal_frame
from hearthline.runtime.concurrency import map_concurrently
from hearthline.runtime.filesystem import exists
from hearthline.sinks.outputs import CSV_WRITE_OPTIONS

_PLAIN_VALUE = re.compile(r"[\w.-]+")


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame with `schema` if `path` does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else literal_frame(spark, [], schema)
    )


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    emptied: Collection[str] = (),
    file_format: str = "parquet",
) -> None:
    """Overwrite the partitions present in `rows`, and replace each partition in `emptied` with a zero-row file."""

    def overwrite(df: DataFrame, target_path: str, *partition_by: str) -> None:
        writer = (
            df.write.mode("overwrite")
            .format(file_format)
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.options(
            **(CSV_WRITE_OPTIONS if file_format == "csv" else {})
        ).partitionBy(*partition_by).save(target_path)

    if invalid_values := [
        value for value in emptied if not _PLAIN_VALUE.fullmatch(value)
    ]:
        raise ValueError(f"not usable as partition names: {invalid_values}")
    # Rebalancing coalesces a small partition into one file while still splitting a large one across tasks.
    overwrite(rows.hint("rebalance", column), path, column)
    empty_df = literal_frame(rows.sparkSession, [], rows.drop(column).schema)
    map_concurrently(
        rows.sparkSession,
        lambda value: overwrite(empty_df, f"{path}/{column}={value}"),
        emptied,
    )


def append_batch(
    rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch idempotently. A replayed batch overwrites its own partitions, giving exactly-once output."""
    writer = rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by, "batch_id"
    ).parquet(path)
