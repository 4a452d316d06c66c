"""Incrementally update the combined tables as monthly files arrive."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import DATASETS, Dataset
from hearthline.months import STUDY_MONTHS, MonthRange
from hearthline.operators.casting import cast_fields
from hearthline.operators.cleaning import residential
from hearthline.operators.frames import (
    literal_frame,
    union_datasets,
    with_absent_as_null,
)
from hearthline.runtime.concurrency import map_concurrently, run_concurrently
from hearthline.sinks.partitions import (
    append_batch,
    overwrite_partitions,
    read_or_empty,
)
from hearthline.sources.extracts import ExtractFolder, ExtractSource
from hearthline.sources.file_audits import count_lines_by_status, malformed_lines
from hearthline.sources.monthly_files import MonthlyFiles
from hearthline.streaming.runner import create_file_stream_reader, process_batches

ARRIVAL_SCHEMA = "file_name STRING, landed_at TIMESTAMP_NTZ"


def watch_folder(folder: ExtractFolder) -> DataFrame:
    """Stream a folder's CSV file arrivals as ``file_name, landed_at``, without reading file contents.

    Part files are reported under their extract's name, so re-extracting a month also reloads it.
    """
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    files = (
        create_file_stream_reader(folder.spark, schema)
        .format("binaryFile")
        .load(f"{folder.folder}/*.csv")
    )
    return files.select(
        F.regexp_extract("path", r"([^/=]+\.csv)(?:/[^/]+)?\z", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
    )


@dataclass(frozen=True)
class FileIngest:
    """Maintains the ``<root>/<dataset>/combined`` tables, loading each month from the preferred file received so far."""

    source: ExtractSource
    root: str
    months: MonthRange = STUDY_MONTHS
    datasets: Sequence[Dataset] = DATASETS

    def catch_up(self, arrivals: DataFrame) -> None:
        """Load the files listed in the `arrivals` stream. Malformed lines are written to ``malformed_lines``."""
        process_batches(arrivals, self._load_batch, f"{self.root}/checkpoint")

    def combined(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's combined table, merging the schemas of all its files."""
        return self.source.spark.read.parquet(
            self._path(dataset, "combined"), mergeSchema=True
        )

    def summary(self) -> DataFrame:
        """Return the active file, stored row count and price totals per dataset and month."""
        return union_datasets(self.source.spark, self._summarize, self.datasets)

    def _path(self, dataset: Dataset, table: str) -> str:
        return f"{self.root}/{dataset.name}/{table}"

    def _arrivals(self) -> DataFrame:
        return read_or_empty(
            self.source.spark,
            f"{self.root}/arrivals",
            f"{ARRIVAL_SCHEMA}, batch_id BIGINT",
        )

    def _in_force(self, dataset: Dataset) -> MonthlyFiles:
        return MonthlyFiles.choose(
            self.source,
            dataset,
            self.months,
            self._arrivals().select("file_name").distinct(),
        )

    def _file_months(self, files: MonthlyFiles) -> DataFrame:
        rows = [(layout.year_month, layout.file_name) for layout in files.layouts]
        return literal_frame(
            self.source.spark, rows, "file_month STRING, file_name STRING"
        )

    def _load_batch(self, batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{self.root}/arrivals", batch_id)
        map_concurrently(
            self.source.spark,
            lambda dataset: self._load_new_files(dataset, batch_id),
            self.datasets,
        )

    def _load_new_files(self, dataset: Dataset, batch_id: int) -> None:
        """Overwrite the month partitions whose active file arrived in this batch."""
        active = self._in_force(dataset)
        arrivals = self._arrivals().filter(F.col("batch_id") == batch_id)
        new_names = {
            row.file_name
            for row in self._file_months(active)
            .join(arrivals, "file_name", "semi")
            .collect()
        }
        if not new_names:
            return
        files = replace(
            active,
            layouts=tuple(
                layout for layout in active.layouts if layout.file_name in new_names
            ),
        )

        line_counts = count_lines_by_status(files)
        residential_counts = line_counts.filter("status = 'record' AND is_residential")
        empty_months = [
            row.file_month
            for row in self._file_months(files)
            .join(residential_counts, "file_name", "anti")
            .collect()
        ]
        residential_records = residential(
            with_absent_as_null(files.records(), ["PropertyType"])
        )
        monthly_records = residential_records.join(
            F.broadcast(self._file_months(files)), "file_name"
        )
        run_concurrently(
            self.source.spark,
            lambda: overwrite_partitions(
                monthly_records,
                self._path(dataset, "combined"),
                "file_month",
                empty_months,
            ),
            lambda: append_batch(
                malformed_lines(line_counts),
                self._path(dataset, "malformed_lines"),
                batch_id,
            ),
        )

    def _summarize(self, dataset: Dataset) -> DataFrame:
        price_schema = "ListPrice STRING, ClosePrice STRING, file_month STRING"
        records = cast_fields(
            read_or_empty(
                self.source.spark, self._path(dataset, "combined"), price_schema
            )
        )
        totals = records.groupBy("file_month").agg(
            F.count("*").alias("row_count"),
            F.sum("ListPrice").alias("total_list_price"),
            F.sum("ClosePrice").alias("total_close_price"),
        )
        return (
            self._file_months(self._in_force(dataset))
            .join(totals, "file_month", "left")
            .fillna({"row_count": 0})
        )
