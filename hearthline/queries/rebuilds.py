"""Queries that run end-to-end jobs: full rebuilds, preflight checks and incremental refreshes."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.datasets import CORE_FIELDS, DATASETS, DISTRICT, LISTINGS, SOLD, Dataset
from hearthline.functions.dates import start_of_day
from hearthline.months import STUDY_MONTHS, MonthRange
from hearthline.operators.frames import union_datasets
from hearthline.operators.market import level_keys
from hearthline.plans.incremental import SalesStore
from hearthline.plans.new_month import add_month_to_rebuild
from hearthline.plans.preflight import preflight
from hearthline.plans.rebuild import Rebuild
from hearthline.plans.stages import AnalysisConfig
from hearthline.queries.landed import Landed

# Sales extracted on or after this date form the incremental batch that is merged into the initial load.
SECOND_LOAD_START_DATE = date(2026, 4, 1)

# Analyst overrides: spreadsheet date formats, fewer columns, wider IQR fences and custom aggregation levels.
SPREADSHEET_DATE_FORMATS = ("M/d/yyyy", "d/M/yyyy")
ANALYST_CONFIG = AnalysisConfig(
    sparse_pct=50,
    outlier_fields=("ListPrice", "LivingArea"),
    outlier_reach=3,
    levels={
        "county_month": ("CountyOrParish", "year_month"),
        "district_subtype": (DISTRICT, "PropertySubType"),
    },
)


def _rebuild_summaries(landing: Landed, dataset: Dataset) -> DataFrame:
    districts = landing.table("district_areas")
    rebuild = Rebuild(
        landing.spark,
        landing.root,
        landing.extracts,
        landing.weekly_rates(),
        districts,
        datasets=[dataset],
    )
    rebuild.run()
    return rebuild.output(dataset).read_table("summaries")


def sold_files_to_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the monthly sold files, write their tables and reports, and return the summaries."""
    return _rebuild_summaries(Landed(spark, data_dir), SOLD)


def listing_files_to_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the monthly listing files, write their tables and reports, and return the summaries."""
    return _rebuild_summaries(Landed(spark, data_dir), LISTINGS)


def rebuild_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both datasets with custom date formats and config, write combined reports, and return key metrics."""
    landing = Landed(spark, data_dir)
    datasets = [
        replace(dataset, date_formats=SPREADSHEET_DATE_FORMATS) for dataset in DATASETS
    ]
    inputs = (landing.extracts, landing.weekly_rates(), landing.table("district_areas"))
    rebuild = Rebuild(
        spark, landing.root, *inputs, datasets=datasets, rules=ANALYST_CONFIG
    )
    rebuild.run()

    def select_key_metrics(dataset: Dataset) -> DataFrame:
        output = rebuild.output(dataset)
        extra_fields = (
            set(output.read_table("cleaned").columns)
            .intersection(dataset.fields)
            .difference(CORE_FIELDS)
        )
        return output.read_table("summaries").select(
            *level_keys(ANALYST_CONFIG.levels),
            F.col("sales_count" if dataset.closed_deals else "listing_count").alias(
                "keyed_rows"
            ),
            F.col(
                "median_close_price" if dataset.closed_deals else "median_list_price"
            ).alias("median_price"),
            "median_days_on_market",
            "average_mortgage_rate",
            F.lit(len(extra_fields)).alias("kept_fields"),
        )

    return union_datasets(spark, select_key_metrics, datasets)


def add_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all but the last month, add it, and report how it and the refitted IQR fences change the summaries."""
    landing = Landed(spark, data_dir)
    inputs = (landing.extracts, landing.weekly_rates(), landing.table("district_areas"))
    first_month, *_, previous_month, new_month = STUDY_MONTHS
    Rebuild(
        spark, landing.root, *inputs, months=MonthRange(first_month, previous_month)
    ).run()
    return add_month_to_rebuild(landing.root, new_month, *inputs)


def resume_stopped_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a rebuild (without districts) after cleaning, resume it, and report each table's size and reuse status."""
    landing = Landed(spark, data_dir)

    def create_rebuild() -> Rebuild:
        return Rebuild(spark, landing.root, landing.extracts, landing.weekly_rates())

    create_rebuild().run(until="clean")
    return create_rebuild().run(resume=True)


def preflight_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks that can fail a strict rebuild, and log the offending months and files."""
    landing = Landed(spark, data_dir)
    files = [landing.monthly_files(dataset) for dataset in DATASETS]
    return preflight(
        spark, files, landing.monthly_rates(), landing.table("district_areas")
    ).drop("offenders")


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected sales, then refresh and reconcile only the affected months."""
    landing = Landed(spark, data_dir)
    sales = landing.raw(SOLD)
    is_late = F.col("extracted_at") >= start_of_day(SECOND_LOAD_START_DATE)
    store = SalesStore(spark, landing.root)
    store.merge(sales.filter(~is_late))
    return store.merge_and_reconcile(sales.filter(is_late))
