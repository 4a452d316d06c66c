"""Queries over the raw pages of the listing feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.datasets import LISTINGS, SOLD, Dataset
from hearthline.months import STUDY_MONTHS
from hearthline.operators.casting import cast_fields
from hearthline.operators.joins import Lookup
from hearthline.plans.combine import combine_monthly_files
from hearthline.plans.extract import export_monthly_extracts, pulled_months
from hearthline.plans.incremental import CurrentListings
from hearthline.queries.landed import Landed
from hearthline.sources.extracts import ExtractFolder
from hearthline.sources.feed import (
    REQUEST_KEYS,
    decode_pages,
    deduplicate_pages,
    page_records,
    audit_pulls,
)
from hearthline.sources.monthly_files import MonthlyFiles


def _export_typed_records(landing: Landed, dataset: Dataset, *fields: str) -> DataFrame:
    records = export_monthly_extracts(
        landing.pages(), f"{landing.root}/extracts", landing.output(dataset)
    )
    return cast_fields(
        records.select(
            "page_id", "record_no", "board_id", "request_month", "ListingKey", *fields
        )
    )


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid pages of all pulls into unfiltered records, with every source field as a string."""
    return page_records(
        decode_pages(deduplicate_pages(Landed(spark, data_dir).pages()), SOLD.fields)
    )


def extract_listing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV extract of listings per month from each board's latest pull, and return the exported records."""
    fields = (
        "MlsStatus",
        "PropertyType",
        "City",
        "UnparsedAddress",
        "ListingContractDate",
        "ListPrice",
    )
    return _export_typed_records(Landed(spark, data_dir), LISTINGS, *fields)


def extract_sold_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV extract of closed sales per month from each board's latest pull, and return the exported records."""
    fields = (
        "PropertyType",
        "ListOfficeName",
        "Flooring",
        "CloseDate",
        "ClosePrice",
        "PoolPrivateYN",
    )
    return _export_typed_records(Landed(spark, data_dir), SOLD, *fields)


def sold_feed_to_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the closed sales of every pulled month to CSV files, then combine the files into one table."""
    landing = Landed(spark, data_dir)
    folder = ExtractFolder(spark, f"{landing.root}/extracts")
    output = landing.output(SOLD)
    export_monthly_extracts(landing.pages(), folder.folder, output)
    files = MonthlyFiles.choose(
        folder, SOLD, pulled_months(landing.pages(), SOLD) or STUDY_MONTHS
    )
    columns = [
        "ListingKey",
        "UnparsedAddress",
        "ListOfficeName",
        "CloseDate",
        "ClosePrice",
        "PoolPrivateYN",
    ]
    # If no months were pulled, there are no files to combine, so return an empty DataFrame.
    combined = (
        combine_monthly_files(files, output)
        if files.layouts
        else files.records(columns)
    )
    return cast_fields(combined.select("file_name", *columns))


def feed_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page and record counts per pull, flagging incomplete and superseded pulls."""
    return audit_pulls(Landed(spark, data_dir).pages())


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first pull of every request, upsert the reruns, and return the current row for each listing."""
    landing = Landed(spark, data_dir)
    pages = landing.pages()
    first_pulls = Lookup(
        pages.groupBy(*REQUEST_KEYS).agg(F.min("pull_id").alias("pull_id")),
        [*REQUEST_KEYS, "pull_id"],
    )
    store = CurrentListings(spark, landing.root)
    store.merge(first_pulls.join(pages, "left_semi"), load_id=1)
    store.merge(first_pulls.join(pages, "left_anti"), load_id=2)
    columns = (
        "ListingKey",
        "page_id",
        "MlsStatus",
        "ListPrice",
        "ClosePrice",
        "first_seen_at",
        "last_seen_at",
    )
    return cast_fields(store.listings().select(*columns))
