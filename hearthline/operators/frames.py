"""Helpers for creating, unioning and reshaping DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.datasets import DATASETS, Dataset
from hearthline.functions.text import quoted, sql_text
from hearthline.runtime.concurrency import map_concurrently


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def select_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, ignoring duplicate names and columns that do not exist."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(quoted(name) for name in dict.fromkeys(names) if name in existing_columns)
    )


def with_absent_as_null(
    df: DataFrame, names: Iterable[str], data_type: str = "string"
) -> DataFrame:
    """Add an all-null column for each of `names` that does not exist."""
    existing_columns = set(df.columns)
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name in names
        if name not in existing_columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Spark inlines a column's expression into every filter that references it. That is harmless for arithmetic but
    would repeat expensive string parsing. Generator output is never inlined, so the expressions go through ``explode``.
    """
    if not columns:
        return df
    generator = F.explode(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
    unpacked = {name: F.expr(f"_once.{quoted(name)}") for name in columns}
    return df.withColumn("_once", generator).withColumns(unpacked).drop("_once")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend string literal columns, such as the name of the dataset that a report describes."""
    return df.selectExpr(
        *(f"{sql_text(value)} AS {name}" for name, value in literals.items()), "*"
    )


def union_datasets(
    spark: SparkSession,
    build_df: Callable[[Dataset], DataFrame],
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Build one DataFrame per dataset concurrently and union them with a leading ``dataset`` column."""
    return stack(
        map_concurrently(
            spark,
            lambda dataset: prepend_literal_columns(
                build_df(dataset), dataset=dataset.name
            ),
            datasets,
        )
    )


def count_conditions(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Count the rows matching each named SQL condition in one pass, returning ``name, matches, total``."""
    names_sql = ", ".join(map(sql_text, conditions))
    counts_sql = ", ".join(
        f"count(IF({condition}, 1, NULL))" for condition in conditions.values()
    )
    return df.selectExpr(
        f"CAST(array({counts_sql}) AS ARRAY<BIGINT>) AS counts", "count(*) AS total"
    ).selectExpr(
        f"inline(arrays_zip(CAST(array({names_sql}) AS ARRAY<STRING>), counts)) AS (name, matches)",
        "total",
    )


def aggregate_per_label(
    df: DataFrame, label_column: str, measures: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Evaluate every label's aggregates in one pass and return one row per label."""
    entries = [
        F.struct(
            F.lit(label).alias(label_column),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        for label, agg_exprs in measures.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def unpivot_metrics(report_df: DataFrame) -> DataFrame:
    """Unpivot a single-row report into one ``metric, value`` row per column."""
    return report_df.unpivot([], report_df.columns, "metric", "value")
