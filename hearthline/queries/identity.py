"""Duplicate detection and entity resolution queries for listings, homes and brokerages."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.analysis import identity, offices, relistings
from hearthline.datasets import DATASETS, LISTINGS, SOLD
from hearthline.operators.frames import union_datasets
from hearthline.queries.landed import Landed


def duplicate_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listing keys that inflate counts, distinguishing exact duplicates from changed versions."""
    landing = Landed(spark, data_dir)
    return union_datasets(
        spark,
        lambda dataset: identity.find_duplicate_keys(landing.raw(dataset), dataset),
    )


def listing_sale_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings to sales by key, and find stale listings, missing sales and conflicting close prices or dates."""
    landing = Landed(spark, data_dir)
    return identity.reconcile_listings_with_sales(
        landing.raw(LISTINGS), landing.raw(SOLD)
    )


def home_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sales and listings that describe the same home across relistings, new keys and changed addresses."""
    landing = Landed(spark, data_dir)
    return identity.group_by_home(
        {dataset: landing.raw(dataset) for dataset in DATASETS}
    )


def relisting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative days on market and total price cut across relistings, per home and selling attempt."""
    landing = Landed(spark, data_dir)
    listings, sales = (
        landing.clean(dataset, relistings.INPUT_FIELDS) for dataset in (LISTINGS, SOLD)
    )
    return relistings.build_selling_attempts(listings, sales)


def resolve_office_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map listing and buyer office name variants to a canonical brokerage so that market shares are not split."""
    return offices.resolve_brokerages(map(Landed(spark, data_dir).raw, DATASETS))
