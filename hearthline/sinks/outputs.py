"""Read and write a dataset's tables and reports in a job's output directory."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthline.datasets import Dataset
from hearthline.errors import MissingInputError
from hearthline.operators.frames import prepend_literal_columns
from hearthline.runtime.concurrency import map_concurrently
from hearthline.runtime.filesystem import exists
from hearthline.sources.tables import read_csv

# RFC 4180 CSV that preserves leading and trailing whitespace and fractional seconds, so values round-trip unchanged.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting `path`. Sort order is preserved across the part files."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting `path`, and return a DataFrame backed by the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


@dataclass(frozen=True)
class Output:
    """The output location for one dataset.

    Tables are stored as Parquet under ``<root>/tables/<dataset>/<name>``. Reports are stored as CSV under
    ``<root>/reports/<name>/<dataset>`` with a leading ``dataset`` column, so reading ``<root>/reports/<name>/*``
    unions the datasets. Writing to an existing name overwrites that output and affects nothing else under `root`.
    """

    spark: SparkSession
    root: str
    dataset: Dataset

    def table_path(self, name: str) -> str:
        """Return the directory for a table."""
        return f"{self.root}/tables/{self.dataset.name}/{name}"

    def report_path(self, name: str) -> str:
        """Return the directory for a report."""
        return f"{self.root}/reports/{name}/{self.dataset.name}"

    def model_path(self, name: str) -> str:
        """Return the directory for a fitted model."""
        return f"{self.root}/models/{name}"

    def has_table(self, name: str) -> bool:
        """Return whether the table has been completely written."""
        return is_write_complete(self.spark, self.table_path(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so downstream steps scan the files instead of recomputing it."""
        return write_parquet(df, self.table_path(name))

    def append_table(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table with matching columns and return the full table."""
        df.write.mode("append").parquet(self.table_path(name))
        return self.read_table(name)

    def read_table(self, name: str) -> DataFrame:
        """Read a table. A partially written table is treated as missing."""
        if not self.has_table(name):
            raise MissingInputError(
                f"no finished {self.dataset.name} table '{name}' at {self.table_path(name)}"
            )
        return self.spark.read.parquet(self.table_path(name))

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write a CSV report, prepending the ``dataset`` column if it is missing."""
        report_df = (
            df
            if "dataset" in df.columns
            else prepend_literal_columns(df, dataset=self.dataset.name)
        )
        write_csv(report_df, self.report_path(name))

    def read_report(self, name: str) -> DataFrame:
        """Read a report with all columns as strings."""
        return read_csv(self.spark, self.report_path(name), null_tokens=("",))

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Write multiple reports concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write_report(name, reports[name]), reports
        )
