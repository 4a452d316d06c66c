"""Cumulative days on market and price cuts across relistings of the same home."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.analysis.identity import (
    HOME_MATCH_FIELDS,
    hash_match_keys,
    home_address_key,
    home_site_key,
)
from hearthline.functions.arithmetic import null_as_false
from hearthline.functions.dates import elapsed_seconds, start_of_day
from hearthline.operators.components import add_connected_component_id
from hearthline.operators.frames import stack
from hearthline.operators.joins import lookup_join
from hearthline.operators.ranking import (
    RECENCY_COLUMNS,
    last_per_key,
    with_preceding_aggregate,
)
from hearthline.runtime.scratch import materialize

_HISTORY_FIELDS = (
    "ListingKey",
    "ListingContractDate",
    "DaysOnMarket",
    "OriginalListPrice",
    "ListPrice",
)
INPUT_FIELDS = (*_HISTORY_FIELDS, "MlsStatus", *HOME_MATCH_FIELDS, *RECENCY_COLUMNS)

_LISTING_ORDER = ("ListingContractDate", "ListingKey")


def build_selling_attempts(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per home and selling attempt, which covers its listings up to and including the next sale.

    Both inputs are cleaned rows with `INPUT_FIELDS`. Each key is deduplicated to its latest sold row, or else its latest
    listing. Listings are matched transitively to one home by address, or by coordinates and living area.

    ``home_key`` is the key of the home's earliest listing. ``days_on_market`` is the time during which any listing of
    the attempt was active, so overlaps count once and gaps are excluded. ``total_price_cut`` is the first positive
    original price minus the last positive list price. Each is null if no listing has the required values.
    """
    homes = add_connected_component_id(
        _get_latest_listings(listings, sales), "links", "home"
    )
    history = with_preceding_aggregate(
        homes,
        ["home"],
        _LISTING_ORDER,
        F.sum,
        F.col("is_sale").cast("bigint"),
        "earlier_sales",
    )
    numbered = history.withColumn(
        "attempt_no", F.coalesce("earlier_sales", F.lit(0)).cast("int") + 1
    )

    start = (
        elapsed_seconds(
            start_of_day(date(1970, 1, 1)), F.col("ListingContractDate")
        ).cast("double")
        / 86_400
    )
    days = F.col("DaysOnMarket")
    intervals = with_preceding_aggregate(
        numbered,
        ["home", "attempt_no"],
        _LISTING_ORDER,
        F.max,
        start + days,
        "covered_until",
    )
    overlap = F.least(days, F.greatest(F.col("covered_until") - start, F.lit(0.0)))
    first_price = F.min_by(
        "OriginalListPrice", _sort_key_if_positive("OriginalListPrice")
    )
    last_price = F.max_by("ListPrice", _sort_key_if_positive("ListPrice"))
    measures = {
        "listing_count": F.count("*"),
        "ended_in_sale": F.bool_or("is_sale"),
        "days_on_market": F.sum(days - overlap),
        "total_price_cut": first_price - last_price,
    }
    attempts = materialize(
        intervals.groupBy("home", "attempt_no").agg(
            F.min(F.struct(*_LISTING_ORDER))["ListingKey"].alias("first_key"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    home_keys = attempts.filter("attempt_no = 1").selectExpr(
        "home", "first_key AS home_key"
    )
    return lookup_join(attempts, home_keys, ["home"]).select(
        "home_key", "attempt_no", *measures
    )


def _get_latest_listings(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Deduplicate to one row per key with the history fields, an ``is_sale`` flag and the home match keys in ``links``."""
    versions = stack(
        [
            listings.withColumn("is_sold", F.lit(False)),
            sales.withColumn("is_sold", F.lit(True)),
        ]
    ).select(
        *_HISTORY_FIELDS,
        *RECENCY_COLUMNS,
        "is_sold",
        (F.col("is_sold") | null_as_false(F.col("MlsStatus") == "Closed")).alias(
            "is_sale"
        ),
        hash_match_keys(home_address_key(), home_site_key()).alias("links"),
    )
    return last_per_key(versions, "ListingKey", ["is_sold", *RECENCY_COLUMNS]).drop(
        "is_sold", *RECENCY_COLUMNS
    )


def _sort_key_if_positive(price_column: str) -> Column:
    return F.when(F.col(price_column) > 0, F.struct(*_LISTING_ORDER))
