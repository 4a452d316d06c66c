"""School district analyses: scorecards, boundary changes and district inference for unassigned homes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.datasets import DISTRICT, UNASSIGNED
from hearthline.functions.arithmetic import fraction_where, percent
from hearthline.functions.geometry import is_valid_point
from hearthline.functions.text import null_if_empty, postal_area
from hearthline.operators.districts import add_district, district_label
from hearthline.operators.features import with_features
from hearthline.operators.joins import lookup_join
from hearthline.operators.quantiles import median, summarize
from hearthline.operators.spatial import BorderIndex, PolygonIndex
from hearthline.runtime.scratch import materialize

MIN_SALES_FOR_RANK = 10
MAX_BORDER_DISTANCE_DEGREES = 0.05


def find_containing_features(points: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return one row per valid point and containing feature. Unmatched points get one row with a null feature."""
    joined = index.add_containing(points.filter(is_valid_point()), "_features")
    return joined.select(*points.columns, F.inline_outer("_features"))


def build_district_scorecard(
    sales: DataFrame, listings: DataFrame, unified: PolygonIndex
) -> DataFrame:
    """Compute each district's listing and sales counts, prices, days on market, relative price index and price rank."""
    enriched_sales = with_features(sales, "close_price_per_sqft")
    district_sales = materialize(
        add_district(enriched_sales, unified).withColumn(DISTRICT, district_label())
    )
    sales_metrics = {
        "median_close_price": median("ClosePrice"),
        "median_price_per_sqft": median("close_price_per_sqft"),
        "median_days_on_market": median("DaysOnMarket"),
        "pct_sold_above_list": fraction_where(F.col("ClosePrice") > F.col("ListPrice")),
    }
    sales_summary = summarize(
        district_sales,
        [DISTRICT],
        {"sales_count": F.count("ListingKey"), **sales_metrics},
    )
    listing_count = F.count("ListingKey").alias("listing_count")
    listing_summary = (
        add_district(listings, unified).groupBy(district_label()).agg(listing_count)
    )
    market_median = summarize(
        district_sales, [], {"overall": median("close_price_per_sqft")}
    ).first()["overall"]

    price = F.col("median_close_price")
    is_ranked = (
        (F.col(DISTRICT) != UNASSIGNED)
        & (F.col("sales_count") >= MIN_SALES_FOR_RANK)
        & price.isNotNull()
    )
    # The window holds one row per district name, regardless of the number of sales.
    price_desc_window = Window.partitionBy(is_ranked).orderBy(price.desc())
    return (
        sales_summary.join(listing_summary, DISTRICT, "full")
        .fillna(0, ["sales_count", "listing_count"])
        .select(
            DISTRICT,
            "sales_count",
            "listing_count",
            *sales_metrics,
            percent(
                F.col("median_price_per_sqft"), F.lit(market_median).cast("double")
            ).alias("price_index"),
            F.when(is_ranked, F.rank().over(price_desc_window)).alias("price_rank"),
        )
    )


def summarise_boundary_changes(
    sales: DataFrame, prior: PolygonIndex, current: PolygonIndex
) -> DataFrame:
    """Return the sales count and median price for each (prior district, current district) pair."""
    with_prior = add_district(sales, prior).withColumn(
        "prior_district", district_label()
    )
    with_current = add_district(with_prior, current)
    district_pairs = materialize(
        with_current.select(
            "prior_district", district_label("current_district"), "ClosePrice"
        )
    )
    keys = ["prior_district", "current_district"]
    metrics = {"row_count": F.count("*"), "median_close_price": median("ClosePrice")}
    changed = F.col("prior_district") != F.col("current_district")
    return summarize(district_pairs, keys, metrics).select(
        *keys, changed.alias("changed"), *metrics
    )


def index_named_borders(
    unified_shapes: DataFrame, max_distance: float = MAX_BORDER_DISTANCE_DEGREES
) -> BorderIndex:
    """Build a spatial index of the borders of named districts."""
    return BorderIndex(
        unified_shapes.select("feature_id", "DistrictName", "polygons").dropna(),
        max_distance,
    )


def find_nearest_district_for_unassigned(
    df: DataFrame, unified: PolygonIndex, borders: BorderIndex
) -> DataFrame:
    """Find the nearest district within the search radius for each row with valid coordinates but no district."""
    unassigned = add_district(df.filter(is_valid_point()), unified).filter(
        F.col(DISTRICT).isNull()
    )
    return borders.add_nearest(unassigned, "nearest").selectExpr(
        "record_id", "nearest.feature.*", "nearest.distance AS distance_degrees"
    )


def infer_district_from_postal_code(df: DataFrame, unified: PolygonIndex) -> DataFrame:
    """Assign each row without valid coordinates the most common district among geocoded rows in its postal code."""
    with_postal_code = df.withColumn(
        "postal_code",
        null_if_empty(F.regexp_extract(postal_area("PostalCode"), "[0-9]{5}", 0)),
    )
    district_counts = (
        add_district(with_postal_code.filter(is_valid_point()), unified)
        .groupBy("postal_code", district_label("district"))
        .agg(F.count("*").alias("votes"))
    )
    top_districts = district_counts.groupBy("postal_code").agg(
        F.min_by("district", F.struct(-F.col("votes"), "district")).alias(
            "inferred_district"
        ),
        F.sum("votes").alias("vote_count"),
        (F.max("votes") / F.sum("votes")).alias("vote_share"),
    )
    ungeocoded = with_postal_code.filter(~is_valid_point()).select(
        "record_id", "postal_code"
    )
    inferred = lookup_join(ungeocoded, top_districts, ["postal_code"])
    return inferred.select("record_id", *top_districts.columns).fillna(
        {"vote_count": 0}
    )
