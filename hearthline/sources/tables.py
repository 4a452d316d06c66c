"""Readers for landed Parquet tables and plain CSV tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.datasets import Dataset
from hearthline.functions.text import quoted, sql_text
from hearthline.runtime.filesystem import require_path

# Strings that spreadsheet and DataFrame exports use for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_token(expr: str, tokens: tuple[str, ...] = NULL_TOKENS) -> str:
    """Build SQL that returns null if the string expression `expr` is a null token, and its value otherwise."""
    return f"IF({expr} IN ({', '.join(map(sql_text, tokens))}), NULL, {expr})"


def record_schema(dataset: Dataset) -> str:
    """Return the DDL schema of a landed record table: lineage columns, then the dataset's fields as raw strings."""
    fields = ", ".join(f"{name} STRING" for name in dataset.fields)
    return f"record_id BIGINT, source_file STRING, extracted_at TIMESTAMP_NTZ, {fields}"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the landed table `name`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, description: str = "table"
) -> DataFrame:
    """Read a Parquet file or directory, raising a descriptive error if it does not exist."""
    require_path(spark, path, description)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed table `name`."""
    return read_parquet(spark, table_path(data_dir, name), f"table '{name}'")


def read_csv(
    spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Read CSV files with a common header, such as an exported report, as string columns.

    Each file is read by a single task. For large files or differing headers, use `hearthline.sources.monthly_files`.
    """
    require_path(spark, path, "CSV table")
    df = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
        recursiveFileLookup=True,
    )
    return df.selectExpr(
        *(
            f"{null_if_token(name, null_tokens)} AS {name}"
            for name in map(quoted, df.columns)
        )
    )
