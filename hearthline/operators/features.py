"""Fields derived for dashboards: calendar parts, price ratios, durations and bands."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import DISTRICT, UNASSIGNED, Dataset
from hearthline.functions.arithmetic import band, null_as_false, ratio, rounded_percent
from hearthline.functions.dates import elapsed_days, month_key
from hearthline.functions.text import fill_null
from hearthline.operators.casting import cast_fields
from hearthline.operators.frames import count_conditions

# Band labels mapped to their inclusive lower bounds.
PRICE_BANDS = {
    "Under $500K": 0,
    "$500K-$750K": 500_000,
    "$750K-$1M": 750_000,
    "$1M-$1.5M": 1_000_000,
    "$1.5M-$2M": 1_500_000,
    "$2M+": 2_000_000,
}
DAYS_ON_MARKET_BANDS = {
    "0-7": 0,
    "8-14": 8,
    "15-30": 15,
    "31-60": 31,
    "61-90": 61,
    "91+": 91,
}


@dataclass(frozen=True)
class Feature:
    """A derived column, computed by applying `derive` to the typed `inputs` columns."""

    derive: Callable[..., Column]
    inputs: tuple[str, ...]

    def column(self) -> Column:
        """Build the feature's column expression."""
        return self.derive(*map(F.col, self.inputs))


_CLOSE_AND_LIST = ("ClosePrice", "ListPrice")
_LIST_AND_ORIGINAL = ("ListPrice", "OriginalListPrice")

FEATURES = {
    "analysis_year": Feature(F.year, ("analysis_date",)),
    "analysis_month": Feature(F.month, ("analysis_date",)),
    "analysis_quarter": Feature(F.quarter, ("analysis_date",)),
    "year_month": Feature(month_key, ("analysis_date",)),
    "close_price_per_sqft": Feature(ratio, ("ClosePrice", "LivingArea")),
    "list_price_per_sqft": Feature(ratio, ("ListPrice", "LivingArea")),
    "close_to_list_ratio": Feature(ratio, _CLOSE_AND_LIST),
    "close_minus_list_price": Feature(operator.sub, _CLOSE_AND_LIST),
    "sold_above_list_flag": Feature(
        lambda price, list_price: null_as_false(price > list_price), _CLOSE_AND_LIST
    ),
    "sold_below_list_flag": Feature(
        lambda price, list_price: null_as_false(price < list_price), _CLOSE_AND_LIST
    ),
    "sold_at_list_flag": Feature(
        lambda price, list_price: null_as_false(price == list_price), _CLOSE_AND_LIST
    ),
    "list_to_original_list_ratio": Feature(ratio, _LIST_AND_ORIGINAL),
    "list_minus_original_list_price": Feature(operator.sub, _LIST_AND_ORIGINAL),
    "listing_to_contract_days": Feature(
        elapsed_days, ("ListingContractDate", "PurchaseContractDate")
    ),
    "contract_to_close_days": Feature(
        elapsed_days, ("PurchaseContractDate", "CloseDate")
    ),
    "listing_to_close_days": Feature(
        elapsed_days, ("ListingContractDate", "CloseDate")
    ),
    "close_price_band": Feature(
        lambda price: band(price, PRICE_BANDS), ("ClosePrice",)
    ),
    "days_on_market_band": Feature(
        lambda days: band(days, DAYS_ON_MARKET_BANDS), ("DaysOnMarket",)
    ),
    DISTRICT: Feature(lambda district: fill_null(district, UNASSIGNED), (DISTRICT,)),
}

# The source fields that the features read.
FEATURE_INPUTS = (
    "CloseDate",
    "PurchaseContractDate",
    "ListingContractDate",
    "ClosePrice",
    "ListPrice",
    "OriginalListPrice",
    "LivingArea",
    "DaysOnMarket",
)

# The features whose completeness is reported.
KEY_FEATURES = (
    "close_price_per_sqft",
    "list_price_per_sqft",
    "close_to_list_ratio",
    "close_minus_list_price",
    "listing_to_contract_days",
    "contract_to_close_days",
    "listing_to_close_days",
    "analysis_year",
    "analysis_month",
    "year_month",
    "close_price_band",
    "days_on_market_band",
)


def with_features(typed_df: DataFrame, *names: str) -> DataFrame:
    """Add only the named features."""
    return typed_df.withColumns({name: FEATURES[name].column() for name in names})


def add_features(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast the fields, then add ``analysis_date`` and every feature whose input columns exist."""
    typed_df = cast_fields(rows)
    dated_df = typed_df.withColumn("analysis_date", _analysis_date(typed_df, dataset))
    columns = set(dated_df.columns)
    return with_features(
        dated_df,
        *(
            name
            for name, feature in FEATURES.items()
            if columns.issuperset(feature.inputs)
        ),
    )


def _analysis_date(typed_df: DataFrame, dataset: Dataset) -> Column:
    """Return the key date column, or the other dataset's if it is missing. The fallback is per table, not per row."""
    for name in (dataset.key_date, "CloseDate", "ListingContractDate"):
        if name in typed_df.columns:
            return F.col(name)
    return F.lit(None).cast("timestamp_ntz")


def completeness_report(
    features_df: DataFrame, features: Sequence[str] = KEY_FEATURES
) -> DataFrame:
    """Report non-null and null counts for each feature present in the DataFrame."""
    conditions = {
        name: f"{name} IS NOT NULL" for name in features if name in features_df.columns
    }
    non_null_count = F.col("matches")
    total = F.col("total")
    return count_conditions(features_df, conditions).select(
        F.col("name").alias("feature"),
        non_null_count.alias("non_missing_count"),
        (total - non_null_count).alias("missing_count"),
        rounded_percent(non_null_count, total).alias("non_missing_percent"),
    )
