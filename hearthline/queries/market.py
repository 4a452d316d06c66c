"""Market analysis queries: trends, supply, office market share and comparable sales."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.analysis import (
    brokerages,
    comparables,
    offices,
    revisions,
    supply,
    trends,
)
from hearthline.datasets import COORDINATES, LISTINGS, SOLD
from hearthline.queries.landed import Landed
from hearthline.runtime.scratch import materialize


def county_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and median prices per county, with MoM and YoY ratios and a rolling three-month median."""
    sales = Landed(spark, data_dir).filtered(
        SOLD, ["CountyOrParish", "ListingKey", "CloseDate"]
    )
    return trends.county_price_trends(sales)


def market_speed_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by quarter, price band and days-on-market band."""
    return trends.summarise_speed_by_price_band(
        Landed(spark, data_dir).filtered(SOLD, ["CloseDate", "ListPrice"])
    )


def price_cut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency of list price changes and their sale outcomes per county."""
    sales = Landed(spark, data_dir).filtered(
        SOLD, ["CountyOrParish", "ListPrice", "OriginalListPrice"]
    )
    return trends.price_cut_outcomes(sales)


def mortgage_payment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median mortgage payment per county and month, using the rate as of each purchase contract date."""
    landing = Landed(spark, data_dir)
    sales = landing.filtered(SOLD, ["CountyOrParish", "PurchaseContractDate"])
    return trends.mortgage_payment_trend(sales, landing.rate_observations())


def price_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales into grid cells at three resolutions for heat maps of price and days on market."""
    return trends.price_heat_grid(Landed(spark, data_dir).filtered(SOLD, COORDINATES))


def county_supply_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new listings, active inventory, closed sales and months of supply per county and month."""
    landing = Landed(spark, data_dir)
    return supply.summarise_supply_and_sales(
        landing.newest(
            LISTINGS, ["CountyOrParish", "ListingContractDate", "DaysOnMarket"]
        ),
        landing.newest(SOLD, ["CountyOrParish", "CloseDate"]),
    )


def time_to_contract_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of listings per county not yet under contract after 7 to 90 days on market."""
    listings = Landed(spark, data_dir).newest(
        LISTINGS, ["CountyOrParish", "MlsStatus", "DaysOnMarket"]
    )
    return supply.compute_time_to_contract_curve(listings)


def office_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten listing offices by sales volume per county and year."""
    sales = Landed(spark, data_dir).newest(
        SOLD, ["CountyOrParish", "CloseDate", "ClosePrice", "ListOfficeName"]
    )
    return offices.compute_market_share(sales)


def brokerage_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brokerages per county and year by listing-side plus buyer-side volume, after merging name variants."""
    return brokerages.compute_brokerage_shares(
        Landed(spark, data_dir).newest(SOLD, brokerages.INPUT_FIELDS)
    )


def sales_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales metrics per county as of each month end, showing revisions from late-arriving records."""
    return revisions.build_revision_history(
        Landed(spark, data_dir).clean(SOLD, revisions.INPUT_FIELDS)
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest sales from the preceding 365 days, within 2 km and 20% of its living area."""
    landing = Landed(spark, data_dir)
    listings = landing.newest(LISTINGS, comparables.LISTING_FIELDS)
    return comparables.find_comparable_sales(
        listings, landing.newest(SOLD, comparables.SALE_FIELDS)
    )


def asking_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asking price with the price implied by comparable sales to identify overpriced listings."""
    landing = Landed(spark, data_dir)
    listings = materialize(
        landing.newest(LISTINGS, ["ListPrice", *comparables.LISTING_FIELDS])
    )
    comps = comparables.find_comparable_sales(
        listings, landing.newest(SOLD, comparables.SALE_FIELDS)
    )
    return comparables.check_asking_prices(listings, comps)
