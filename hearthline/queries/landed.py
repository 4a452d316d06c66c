"""Readers and common preprocessing steps for the landing zone tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthline.datasets import Dataset
from hearthline.months import STUDY_MONTHS, MonthRange
from hearthline.operators.cleaning import clean_rows, residential
from hearthline.operators.outliers import (
    OUTLIER_FIELDS,
    Fence,
    fit_fences,
    remove_outliers,
)
from hearthline.operators.ranking import latest_per_listing
from hearthline.operators.rates import monthly_rates
from hearthline.operators.spatial import PolygonIndex
from hearthline.runtime.scratch import materialize, new_scratch_path
from hearthline.sinks.outputs import Output
from hearthline.sources.boundaries import extract_unified_shapes
from hearthline.sources.extracts import ExtractTables
from hearthline.sources.feed import read_pages
from hearthline.sources.monthly_files import MonthlyFiles
from hearthline.sources.rates import rate_observations, read_weekly_rates
from hearthline.sources.tables import read_table, table_path

VERSION_COLUMNS = ("ListingKey", "extracted_at", "record_id")


class Landed:
    """Access to the source tables under `data_dir`. Queries write to `root`, which defaults to a new scratch path."""

    def __init__(
        self, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.root = root or new_scratch_path(spark, "query")

    def output(self, dataset: Dataset) -> Output:
        """Return the output sink for a dataset's tables and reports."""
        return Output(self.spark, self.root, dataset)

    def table(self, name: str) -> DataFrame:
        """Read a raw table from the landing zone."""
        return read_table(self.spark, self.data_dir, name)

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read all records of a dataset, with source fields as strings."""
        return self.table(dataset.table)

    def residential(self, dataset: Dataset) -> DataFrame:
        """Return the residential records, with source fields as strings."""
        return residential(self.raw(dataset))

    def clean(
        self, dataset: Dataset, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the valid residential records with typed columns."""
        return clean_rows(self.raw(dataset), dataset, columns)

    def fences(self, dataset: Dataset) -> dict[str, Fence]:
        """Compute the IQR outlier fences from the clean records."""
        return fit_fences(self.clean(dataset, OUTLIER_FIELDS))

    def filtered(self, dataset: Dataset, columns: Sequence[str]) -> DataFrame:
        """Materialize the clean records for reuse, with `columns` and `OUTLIER_FIELDS`, then filter out outliers."""
        return remove_outliers(
            materialize(self.clean(dataset, [*columns, *OUTLIER_FIELDS]))
        )

    def newest(self, dataset: Dataset, columns: Sequence[str]) -> DataFrame:
        """Return the latest clean record for each listing key."""
        return latest_per_listing(self.clean(dataset, [*VERSION_COLUMNS, *columns]))

    def pages(self) -> DataFrame:
        """Read the listing feed pages."""
        return read_pages(self.spark, table_path(self.data_dir, "feed_pages"))

    def weekly_rates(self) -> DataFrame:
        """Read the weekly mortgage rate series as strings."""
        return read_weekly_rates(self.spark, table_path(self.data_dir, "weekly_rates"))

    def rate_observations(self) -> DataFrame:
        """Return the weekly rate observations that parse successfully."""
        return rate_observations(self.weekly_rates())

    def monthly_rates(self) -> DataFrame:
        """Compute the mean mortgage rate for each month."""
        return monthly_rates(self.rate_observations())

    def unified_districts(self, layer: str = "district_areas") -> PolygonIndex:
        """Build a spatial index of a boundary layer's unified districts."""
        return PolygonIndex(extract_unified_shapes(self.table(layer), required=False))

    @cached_property
    def extracts(self) -> ExtractTables:
        """All CSV extracts in the landing zone."""
        return ExtractTables(self.table("extract_files"), self.table("extract_lines"))

    def monthly_files(
        self, dataset: Dataset, months: MonthRange = STUDY_MONTHS
    ) -> MonthlyFiles:
        """Select the monthly files to load for a dataset."""
        return MonthlyFiles.choose(self.extracts, dataset, months)
