"""Queries over the monthly CSV files."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.datasets import LISTINGS, SOLD, Dataset
from hearthline.months import MonthRange
from hearthline.operators import profiling
from hearthline.operators.frames import union_datasets, with_absent_as_null
from hearthline.plans.combine import combine_monthly_files
from hearthline.queries.landed import Landed
from hearthline.sources import file_audits
from hearthline.sources.monthly_files import file_manifest

# Extend the study period by a quarter on each side to include files just outside it.
COVERAGE_MONTHS = MonthRange("2023-10", "2026-09")

# Columns returned by the combine queries; the saved tables retain all columns.
LISTING_OUTPUT_COLUMNS = (
    "ListingKey",
    "PropertyType",
    "ListingContractDate",
    "CloseDate",
    "ListPrice",
    "OriginalListPrice",
    "ClosePrice",
    "LivingArea",
    "YearBuilt",
    "Latitude",
    "UnparsedAddress",
    "City",
    "CountyOrParish",
    "ListOfficeName",
    "ConcessionKind",
)
SOLD_OUTPUT_COLUMNS = (
    "ListingKey",
    "PropertyType",
    "CloseDate",
    "ClosePrice",
    "OriginalListPrice",
    "YearBuilt",
    "Latitude",
    "Longitude",
    "UnparsedAddress",
    "City",
    "CountyOrParish",
    "Flooring",
    "OriginatingSystemName",
    "ConcessionAmount",
)


def _load_combined(
    landing: Landed, dataset: Dataset, columns: tuple[str, ...]
) -> DataFrame:
    combined = combine_monthly_files(
        landing.monthly_files(dataset), landing.output(dataset)
    )
    return with_absent_as_null(combined, columns).select("file_name", *columns)


def combine_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine residential listings from the monthly files, handling schema drift and duplicate columns."""
    return _load_combined(Landed(spark, data_dir), LISTINGS, LISTING_OUTPUT_COLUMNS)


def combine_sold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine residential sales from one sold file per month, preferring the normal variant over the filled one."""
    return _load_combined(Landed(spark, data_dir), SOLD, SOLD_OUTPUT_COLUMNS)


def extract_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each extract file is selected for loading, or why it is skipped."""
    return file_manifest(Landed(spark, data_dir).table("extract_files"))


def month_coverage(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report each coverage month's file as present, empty or missing. If `strict` is set, raise on a coverage gap."""
    landing = Landed(spark, data_dir)
    return union_datasets(
        spark,
        lambda dataset: file_audits.build_coverage_calendar(
            landing.monthly_files(dataset, COVERAGE_MONTHS), strict
        ),
    )


def repeated_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records where a duplicate column differs from its first occurrence, per listing file and column."""
    files = Landed(spark, data_dir).monthly_files(LISTINGS)
    return file_audits.header_conflicts(files, file_audits.count_lines_by_status(files))


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column and line counts per selected file, with totals, before and after the residential filter."""
    landing = Landed(spark, data_dir)

    def audit_dataset(dataset: Dataset) -> DataFrame:
        files = landing.monthly_files(dataset)
        return file_audits.ingest_audit(files, file_audits.count_lines_by_status(files))

    return union_datasets(spark, audit_dataset)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across the monthly files and the number of nulls caused by missing columns."""
    landing = Landed(spark, data_dir)
    return union_datasets(
        spark,
        lambda dataset: file_audits.report_schema_drift(landing.monthly_files(dataset)),
    )


def property_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property type's share of the monthly records to show what the residential filter excludes."""
    landing = Landed(spark, data_dir)
    return union_datasets(
        spark,
        lambda dataset: profiling.property_type_share(
            landing.monthly_files(dataset).records(["PropertyType"])
        ),
    )
