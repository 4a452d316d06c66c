"""Sources of monthly CSV extracts. Each provides file names, headers and unparsed records."""

import re
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.operators.frames import literal_frame
from hearthline.runtime.filesystem import (
    is_directory,
    list_directory,
    read_first_line,
    require_path,
)
from hearthline.sources.csv_records import read_csv_records

# Spark writes an extract as a folder of part files with headers, named with this prefix plus the extract's file name.
PARTS_PREFIX = "file_name="


class ExtractSource(Protocol):
    """A set of named CSV files."""

    spark: SparkSession

    def names(self) -> DataFrame:
        """Return the ``file_name`` of every landed file."""

    def headers(self, file_names: Sequence[str]) -> dict[str, str]:
        """Return the header line of each given file, keyed by file name."""

    def lines(self, file_names: Sequence[str]) -> DataFrame:
        """Return the unparsed data records of the given files as ``file_name, line``. The result is cheap to re-read."""


class ExtractTables:
    """Extracts already loaded into two tables: ``file_name, header`` and ``file_name, line``."""

    def __init__(self, files: DataFrame, lines: DataFrame) -> None:
        self.spark = files.sparkSession
        self._files = files
        self._lines = lines

    def names(self) -> DataFrame:
        return self._files.select("file_name")

    def headers(self, file_names: Sequence[str]) -> dict[str, str]:
        return dict(
            self._files.filter(F.col("file_name").isin(*file_names))
            .select("file_name", "header")
            .collect()
        )

    def lines(self, file_names: Sequence[str]) -> DataFrame:
        return self._lines.filter(F.col("file_name").isin(*file_names)).select(
            "file_name", "line"
        )


class ExtractFolder:
    """Extracts in a folder, each either a single CSV file or a folder of part files with the same header."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def names(self) -> DataFrame:
        return literal_frame(
            self.spark, [(name,) for name in self._paths()], "file_name STRING"
        )

    def headers(self, file_names: Sequence[str]) -> dict[str, str]:
        paths = self._paths()
        return {name: self._header(paths[name]) for name in file_names}

    def lines(self, file_names: Sequence[str]) -> DataFrame:
        if not file_names:
            return literal_frame(self.spark, [], "file_name STRING, line STRING")
        paths = self._paths()
        name_pattern = "|".join(map(re.escape, file_names))
        records = read_csv_records(
            self.spark, [paths[name] for name in file_names]
        ).withColumn(
            "file_name",
            F.regexp_extract(
                F.url_decode("path"), rf"[/=]({name_pattern})(?:/[^/]+)?\z", 1
            ),
        )
        headers = literal_frame(
            self.spark,
            self.headers(file_names).items(),
            "file_name STRING, header STRING",
        )
        is_record = (
            F.when(~F.col("is_header"), True)
            .when(F.col("line") == F.col("header"), False)
            .otherwise(
                F.raise_error(
                    F.concat(
                        F.lit("the parts of an extract differ in their header: "),
                        "path",
                    )
                )
            )
        )
        # Safe to broadcast: there is one row per file, so the size is bounded by `file_names`.
        return (
            records.join(F.broadcast(headers), "file_name")
            .filter(is_record)
            .select("file_name", "line")
        )

    def _paths(self) -> dict[str, str]:
        require_path(self.spark, self.folder, "extract folder")
        entries = sorted(list_directory(self.spark, self.folder))
        return {
            entry.removeprefix(PARTS_PREFIX): f"{self.folder}/{entry}"
            for entry in entries
        }

    def _header(self, path: str) -> str:
        if not is_directory(self.spark, path):
            return read_first_line(self.spark, path)
        part_file = next(list_directory(self.spark, path), None)
        return read_first_line(self.spark, f"{path}/{part_file}") if part_file else ""
