"""Queries that aggregate mortgage rates and join them to sales and listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.datasets import LISTINGS, RATE, SOLD, Dataset
from hearthline.operators import rates
from hearthline.operators.frames import union_datasets
from hearthline.plans.stages import enrich_with_rates
from hearthline.queries.landed import Landed
from hearthline.runtime.scratch import checkpoint


def _required_rate_months(landing: Landed) -> DataFrame:
    datasets = {"sold_rows": SOLD, "listing_rows": LISTINGS}
    keyed_dfs = {
        name: rates.add_month(landing.residential(dataset), dataset)
        for name, dataset in datasets.items()
    }
    return rates.monthly_rate_coverage(keyed_dfs, landing.monthly_rates()).dropna(
        subset="year_month"
    )


def monthly_mortgage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the weekly mortgage rates by calendar month."""
    return Landed(spark, data_dir).monthly_rates()


def enrich_mortgage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write residential sales and listings enriched with monthly mortgage rates, and return the added columns."""
    landing = Landed(spark, data_dir)
    monthly_rates = checkpoint(landing.monthly_rates())

    def enrich_dataset(dataset: Dataset) -> DataFrame:
        enriched_df = enrich_with_rates(
            landing.residential(dataset), monthly_rates, landing.output(dataset)
        )
        return enriched_df.select("record_id", "year_month", *rates.RATE_COLUMNS)

    return union_datasets(spark, enrich_dataset)


def rate_month_coverage(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the months with sales or listings, flagging those without a rate. If `strict`, raise on any gap."""
    coverage_df = checkpoint(_required_rate_months(Landed(spark, data_dir)))
    rates.check_rate_coverage(coverage_df, "sales and listings", strict)
    return coverage_df.withColumn("is_gap", F.col(RATE).isNull())


def rates_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly rates used by at least one sale or listing, with their weekly observation details."""
    landing = Landed(spark, data_dir)
    return rates.rates_in_use(landing.monthly_rates(), _required_rate_months(landing))


def rate_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each dataset's rate join: row and column counts before and after, month range and rate statistics."""
    landing = Landed(spark, data_dir)
    monthly_rates = landing.monthly_rates()

    def audit_dataset(dataset: Dataset) -> DataFrame:
        df = landing.residential(dataset)
        return rates.merge_audit(
            df, df.count(), rates.add_monthly_rate(df, monthly_rates, dataset), dataset
        )

    return union_datasets(spark, audit_dataset)
