"""Entity resolution: identify rows that refer to the same listing or the same home."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import COORDINATES, Dataset, data_fields
from hearthline.functions.arithmetic import null_as_false
from hearthline.functions.geometry import is_valid_point
from hearthline.functions.text import postal_area, quoted, normalise_text
from hearthline.operators.casting import cast_fields
from hearthline.operators.cleaning import residential
from hearthline.operators.components import add_connected_component_id
from hearthline.operators.frames import stack, prepend_literal_columns
from hearthline.operators.joins import lookup_join
from hearthline.operators.ranking import latest_per_listing
from hearthline.operators.rates import add_month

# The fields used to match rows to the same home.
HOME_MATCH_FIELDS = ("UnparsedAddress", "PostalCode", *COORDINATES, "LivingArea")


def home_address_key() -> Column:
    """Return a struct of the normalised street address and postal area, or null if either is missing."""
    street = normalise_text("UnparsedAddress")
    area = postal_area("PostalCode")
    return F.when(
        (street != "") & (area != ""),
        F.struct(street.alias("street"), area.alias("area")),
    )


def home_site_key() -> Column:
    """Return a struct of the coordinates and living area, or null unless the point is valid and the area positive."""
    return F.when(
        is_valid_point() & (F.col("LivingArea") > 0),
        F.struct(*COORDINATES, "LivingArea"),
    )


def hash_match_keys(*match_keys: Column) -> Column:
    """Return an array with a 128-bit hash of each key struct, or a null element for a null struct.

    Field names are included in the hash, so different key types do not collide.
    """
    return F.array(*(F.unhex(F.md5(F.to_json(key))) for key in match_keys))


def find_duplicate_keys(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the row, version, file and month counts and the latest record id for each duplicated listing key."""
    # Compare rows by a 256-bit hash of their fields to avoid shuffling wide rows.
    row_hash = F.expr(
        f"unhex(sha2(to_json(array({', '.join(map(quoted, data_fields(raw.columns)))})), 256))"
    )
    latest_record = F.max(F.struct("extracted_at", "record_id"))
    versions = (
        add_month(raw.filter(F.col("ListingKey").isNotNull()), dataset)
        .groupBy("ListingKey", row_hash.alias("version"), "source_file", "year_month")
        .agg(F.count("*").alias("copies"), latest_record.alias("newest"))
    )
    return (
        versions.groupBy("ListingKey")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count_distinct("version").alias("version_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.count_distinct("year_month").alias("month_count"),
            F.max("newest")["record_id"].alias("newest_record_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def reconcile_listings_with_sales(
    raw_listings: DataFrame, raw_sales: DataFrame
) -> DataFrame:
    """Compare the latest listing and sale records for each listing key and classify the outcome."""

    def get_latest_records(raw: DataFrame, alias: str) -> DataFrame:
        columns = [
            "ListingKey",
            "record_id",
            "extracted_at",
            "MlsStatus",
            "ClosePrice",
            "CloseDate",
        ]
        records = residential(raw).select(*columns)
        return cast_fields(latest_per_listing(records)).select(
            "ListingKey", F.struct("*").alias(alias)
        )

    listing, sale = F.col("listing"), F.col("sale")
    is_closed = null_as_false(listing["MlsStatus"] == "Closed")
    same_price = listing["ClosePrice"].eqNullSafe(sale["ClosePrice"])
    same_day = F.to_date(listing["CloseDate"]).eqNullSafe(F.to_date(sale["CloseDate"]))
    outcome = (
        F.when(listing.isNull(), "sale_only")
        .when(sale.isNull() & is_closed, "sale_missing")
        .when(sale.isNull(), "unsold")
        .when(~is_closed, "listing_stale")
        .when(same_price & same_day, "agree")
        .otherwise("conflict")
    )
    return (
        get_latest_records(raw_listings, "listing")
        .join(get_latest_records(raw_sales, "sale"), "ListingKey", "full")
        .select(
            "ListingKey",
            listing["record_id"].alias("listing_record_id"),
            sale["record_id"].alias("sold_record_id"),
            outcome.alias("outcome"),
            (sale["ClosePrice"] - listing["ClosePrice"]).alias(
                "close_price_difference"
            ),
        )
    )


def group_by_home(raw: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Cluster residential rows by home, labelling each with its cluster's first record and row count.

    Two rows belong to the same home if they share a listing key, an address, or both coordinates and living area.
    Matches are transitive, so each home is a connected component.
    """
    fields = ["record_id", "ListingKey", *HOME_MATCH_FIELDS]
    records = cast_fields(
        stack(
            prepend_literal_columns(
                residential(raw[dataset]).select(*fields), dataset=dataset.name
            )
            for dataset in raw
        )
    )
    listing_key = F.when(F.col("ListingKey").isNotNull(), F.struct("ListingKey"))
    key_hashes = hash_match_keys(listing_key, home_address_key(), home_site_key())
    clustered = add_connected_component_id(
        records.select("dataset", "record_id", key_hashes.alias("links")),
        "links",
        "home",
    )

    row_key = F.struct("dataset", "record_id")
    homes = clustered.groupBy("home").agg(
        F.min(row_key).alias("first_row"), F.count("*").alias("home_rows")
    )
    canonical_key = F.coalesce("first_row", row_key)
    return lookup_join(
        clustered, homes.filter(F.col("home_rows") > 1), ["home"]
    ).select(
        "dataset",
        "record_id",
        canonical_key["dataset"].alias("home_dataset"),
        canonical_key["record_id"].alias("home_record_id"),
        F.coalesce("home_rows", F.lit(1)).alias("home_rows"),
    )
