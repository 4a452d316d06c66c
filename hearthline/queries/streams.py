"""Queries that run a streaming job over all available landing zone data and return its output table.

Each query starts from scratch unless given the `root` directory of a previous run, in which case it resumes that run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.datasets import DATASETS, SOLD, Dataset
from hearthline.functions.dates import start_of_day
from hearthline.queries.landed import Landed
from hearthline.runtime.scratch import checkpoint
from hearthline.sources.feed import PAGE_SCHEMA
from hearthline.sources.tables import record_schema, table_path
from hearthline.streaming import feed, records
from hearthline.streaming.files import ARRIVAL_SCHEMA, FileIngest
from hearthline.streaming.runner import stream_table

# The outlier fences used for alerts are fitted on sales extracted before this date.
ALERTS_START_DATE = date(2025, 1, 1)


def _read_stream(landing_zone: Landed, table: str, schema: str) -> DataFrame:
    return stream_table(
        landing_zone.spark, table_path(landing_zone.data_dir, table), schema
    )


def _read_record_stream(landing_zone: Landed, dataset: Dataset) -> DataFrame:
    return _read_stream(landing_zone, dataset.table, record_schema(dataset))


def stream_feed_landing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest feed pages into a records table exactly once, quarantine bad pages, and return the counts."""
    landing_zone = Landed(spark, data_dir, root)
    return feed.land_feed_pages(
        _read_stream(landing_zone, "feed_pages", PAGE_SCHEMA), landing_zone.root
    )


def stream_listing_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build a change log of each listing's status and list price from incoming feed pages."""
    landing_zone = Landed(spark, data_dir, root)
    return feed.track_listing_changes(
        _read_stream(landing_zone, "feed_pages", PAGE_SCHEMA), landing_zone.root
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally ingest monthly files into the combined tables and return monthly totals of the stored records."""
    landing_zone = Landed(spark, data_dir, root)
    ingest = FileIngest(landing_zone.extracts, landing_zone.root)
    ingest.catch_up(_read_stream(landing_zone, "extract_files", ARRIVAL_SCHEMA))
    return ingest.summary()


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain monthly sales aggregates per county, handling late, duplicate and corrected records."""
    landing_zone = Landed(spark, data_dir, root)
    return records.track_monthly_sales(
        _read_record_stream(landing_zone, SOLD), landing_zone.root
    )


def stream_district_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean incoming sales, add district and mortgage rate, and aggregate by district in sliding four-week windows."""
    landing_zone = Landed(spark, data_dir, root)
    monthly_rates = checkpoint(landing_zone.monthly_rates())
    return records.track_district_sales(
        _read_record_stream(landing_zone, SOLD),
        landing_zone.unified_districts(),
        monthly_rates,
        landing_zone.root,
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track daily data quality and late-arrival metrics for incoming sales and listings."""
    landing_zone = Landed(spark, data_dir, root)
    return records.monitor_quality(
        {dataset: _read_record_stream(landing_zone, dataset) for dataset in DATASETS},
        landing_zone.root,
    )


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming sale outside the outlier fences fitted on historical sales."""
    landing_zone = Landed(spark, data_dir, root)
    is_new = F.col("extracted_at") >= start_of_day(ALERTS_START_DATE)
    history = landing_zone.raw(SOLD).filter(~is_new)
    return records.alert_on_outliers(
        _read_record_stream(landing_zone, SOLD).filter(is_new),
        history,
        landing_zone.root,
    )
