"""School district queries."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.analysis import districts as studies
from hearthline.datasets import (
    COORDINATES,
    DISTRICT,
    DISTRICT_COUNTY,
    LISTINGS,
    SOLD,
    Dataset,
)
from hearthline.functions.geometry import is_valid_point
from hearthline.operators.casting import cast_fields
from hearthline.operators.districts import (
    add_district,
    top_districts_by_count,
    coverage_report,
)
from hearthline.operators.frames import stack, union_datasets, prepend_literal_columns
from hearthline.operators.spatial import PolygonIndex
from hearthline.plans.stages import map_districts
from hearthline.queries.landed import Landed
from hearthline.runtime.concurrency import map_concurrently, run_concurrently
from hearthline.sinks.outputs import write_csv
from hearthline.sources import boundaries

LAYERS = {"prior": "district_areas_prior", "current": "district_areas"}


def _load_with_districts(
    landing: Landed, dataset: Dataset, unified: PolygonIndex
) -> DataFrame:
    return add_district(landing.clean(dataset, COORDINATES), unified)


def load_district_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both layers' unified district geometries in degrees, and report features with no geometry."""
    landing = Landed(spark, data_dir)

    def summarize_layer(name: str) -> DataFrame:
        layer_df = landing.table(LAYERS[name])
        write_csv(
            boundaries.shapeless_features(layer_df),
            f"{landing.root}/reports/shapeless_features/{name}",
        )
        return prepend_literal_columns(
            boundaries.summarize_shapes(boundaries.extract_unified_shapes(layer_df)),
            layer=name,
        )

    return stack(map_concurrently(spark, summarize_layer, LAYERS))


def map_school_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cleaned sale and listing with the unified district that contains it, and return the assignments."""
    landing = Landed(spark, data_dir)
    unified_index = PolygonIndex(
        boundaries.extract_unified_shapes(landing.table(LAYERS["current"]))
    )

    def assign_districts(dataset: Dataset) -> DataFrame:
        mapped_df = map_districts(
            landing.clean(dataset), unified_index, landing.output(dataset)
        )
        return mapped_df.select(
            "record_id",
            is_valid_point().alias("valid_coordinates"),
            DISTRICT,
            DISTRICT_COUNTY,
        )

    return union_datasets(spark, assign_districts)


def point_district_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each sold record to all districts, of any type, that contain its location."""
    landing = Landed(spark, data_dir)
    district_index = PolygonIndex(
        boundaries.extract_shapes(landing.table(LAYERS["current"])).drop("CountyName")
    )
    points_df = cast_fields(landing.raw(SOLD).select("record_id", *COORDINATES))
    return studies.find_containing_features(points_df, district_index).drop(
        *COORDINATES
    )


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows with valid coordinates, and how many of those fall within a unified district."""
    landing = Landed(spark, data_dir)
    unified_index = landing.unified_districts()
    return union_datasets(
        spark,
        lambda dataset: coverage_report(
            _load_with_districts(landing, dataset, unified_index)
        ),
    )


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 districts by sales count and the top 25 by listing count."""
    landing = Landed(spark, data_dir)
    unified_index = landing.unified_districts()
    return union_datasets(
        spark,
        lambda dataset: top_districts_by_count(
            _load_with_districts(landing, dataset, unified_index)
        ),
    )


def district_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare districts with each other and the overall market on supply, sales, prices and time on market."""
    landing = Landed(spark, data_dir)
    sales_df, listings_df, unified_index = run_concurrently(
        spark,
        lambda: landing.filtered(SOLD, ["ListingKey", "ListPrice", *COORDINATES]),
        lambda: landing.filtered(LISTINGS, ["ListingKey", *COORDINATES]),
        landing.unified_districts,
    )
    return studies.build_district_scorecard(sales_df, listings_df, unified_index)


def district_boundary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales whose district differs between the prior and current year's boundaries."""
    landing = Landed(spark, data_dir)
    prior_index, current_index = map_concurrently(
        spark, landing.unified_districts, [LAYERS["prior"], LAYERS["current"]]
    )
    return studies.summarise_boundary_changes(
        landing.clean(SOLD, ["ClosePrice", *COORDINATES]), prior_index, current_index
    )


def nearest_district_for_unassigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest unified district for sales on a boundary or just outside all districts."""
    landing = Landed(spark, data_dir)
    shapes_df = boundaries.extract_unified_shapes(
        landing.table(LAYERS["current"]), required=False
    )
    unified_index, border_index = run_concurrently(
        spark,
        lambda: PolygonIndex(shapes_df),
        lambda: studies.index_named_borders(shapes_df),
    )
    return studies.find_nearest_district_for_unassigned(
        landing.clean(SOLD, ["record_id", *COORDINATES]), unified_index, border_index
    )


def district_from_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a district for listings without valid coordinates.

    Uses the most common district among geolocated listings with the same postal code.
    """
    landing = Landed(spark, data_dir)
    listings_df = landing.clean(LISTINGS, ["record_id", "PostalCode", *COORDINATES])
    return studies.infer_district_from_postal_code(
        listings_df, landing.unified_districts()
    )
