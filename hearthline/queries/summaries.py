"""Queries that produce the dashboard tables: derived features and market summaries."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.datasets import COORDINATES, DISTRICT, LISTINGS, SOLD, Dataset
from hearthline.operators import market
from hearthline.operators.districts import add_district
from hearthline.operators.features import (
    FEATURE_INPUTS,
    FEATURES,
    add_features,
    completeness_report,
    with_features,
)
from hearthline.operators.frames import union_datasets
from hearthline.operators.outliers import is_outlier
from hearthline.operators.rates import add_month, add_monthly_rate
from hearthline.plans.stages import derive_features, publish_summaries
from hearthline.queries.landed import Landed
from hearthline.runtime.concurrency import run_concurrently
from hearthline.runtime.scratch import materialize

SUMMARY_FIELDS = (
    "ListingKey",
    "CountyOrParish",
    "City",
    "ClosePrice",
    "ListPrice",
    "LivingArea",
)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filtered sales and listings with date, price, timeline and band features, and return the features."""
    landing_zone = Landed(spark, data_dir)

    def build_features(dataset: Dataset) -> DataFrame:
        filtered_df = landing_zone.clean(dataset).filter(
            ~is_outlier(landing_zone.fences(dataset))
        )
        features_df = derive_features(filtered_df, landing_zone.output(dataset))
        return features_df.select(
            "record_id",
            "analysis_date",
            *(name for name in FEATURES if name != DISTRICT)
        )

    return union_datasets(spark, build_features)


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of the twelve key features across the filtered rows."""
    landing_zone = Landed(spark, data_dir)
    return union_datasets(
        spark,
        lambda dataset: completeness_report(
            add_features(landing_zone.filtered(dataset, FEATURE_INPUTS), dataset)
        ),
    )


def _market_summaries(landing_zone: Landed, dataset: Dataset) -> DataFrame:
    filtered_df, unified_districts = run_concurrently(
        landing_zone.spark,
        lambda: landing_zone.filtered(
            dataset, [dataset.key_date, *SUMMARY_FIELDS, *COORDINATES]
        ),
        landing_zone.unified_districts,
    )
    features_df = add_features(
        add_monthly_rate(
            add_district(filtered_df, unified_districts),
            landing_zone.monthly_rates(),
            dataset,
        ),
        dataset,
    )
    return publish_summaries(
        materialize(features_df.select(*market.SUMMARY_INPUTS)),
        landing_zone.output(dataset),
    )


def sold_market_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sales volume, price, days-on-market and sale-to-list metrics by month, county, city and district."""
    return _market_summaries(Landed(spark, data_dir), SOLD)


def listing_market_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return listing volume, list price and days-on-market metrics by month, county, city and district."""
    return _market_summaries(Landed(spark, data_dir), LISTINGS)


def monthly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twelve months of the sold market summary without computing the other aggregation levels."""
    landing_zone = Landed(spark, data_dir)
    sales_with_rates = add_monthly_rate(
        landing_zone.filtered(SOLD, [SOLD.key_date, *SUMMARY_FIELDS]),
        landing_zone.monthly_rates(),
        SOLD,
    )
    monthly_level = {"monthly": market.MARKET_LEVELS["monthly"]}
    return market.monthly_preview(
        market.market_summaries(
            add_features(sales_with_rates, SOLD), SOLD, monthly_level
        )
    )


def approx_market_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median prices, prices per square foot and sale-to-list ratios by month, county and city."""
    sales = add_month(
        Landed(spark, data_dir).clean(SOLD, ["CloseDate", *SUMMARY_FIELDS]), SOLD
    )
    return market.approximate_medians(
        with_features(sales, "close_price_per_sqft", "close_to_list_ratio"),
        columns={
            "median_close_price": "ClosePrice",
            "median_price_per_sqft": "close_price_per_sqft",
            "median_close_to_list_ratio": "close_to_list_ratio",
        },
        levels={
            level: market.MARKET_LEVELS[level]
            for level in ("monthly", "county", "city")
        },
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of listings, agents and offices by county and month, by county and overall."""
    listings = add_month(
        Landed(spark, data_dir).residential(LISTINGS), LISTINGS
    ).dropna(subset="year_month")
    return market.approximate_distinct_counts(
        listings,
        columns={
            "distinct_listings": "ListingKey",
            "distinct_agents": "ListAgentFullName",
            "distinct_offices": "ListOfficeName",
        },
        levels={
            "county_month": ("CountyOrParish", "year_month"),
            "county": ("CountyOrParish",),
            "total": (),
        },
    )
