"""Read and parse school district boundary layers.

A layer has one row per feature: ``feature_id, DistrictType, DistrictName, CountyName, crs, geometry``, where
``geometry`` is a GeoJSON string. A shape is the parsed geometry in degrees: a list of polygons, each a list of rings
(exterior ring first), each ring a list of ``[longitude, latitude]`` positions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.errors import DataQualityError, SchemaError, require_columns
from hearthline.functions.arithmetic import null_as_false
from hearthline.functions.geometry import web_mercator_to_degrees
from hearthline.functions.text import equals_trimmed
from hearthline.operators.frames import with_absent_as_null, with_columns_evaluated_once
from hearthline.runtime.filesystem import require_path
from hearthline.sources.tables import read_parquet

PROPERTY_COLUMNS = ("DistrictType", "DistrictName", "CountyName")
DEGREES, WEB_MERCATOR = "EPSG:4326", "EPSG:3857"

_COLLECTION_SCHEMA = (
    "crs STRUCT<properties: STRUCT<name: STRING>>, "
    "features ARRAY<STRUCT<properties: MAP<STRING, STRING>, geometry: STRING>>"
)
_POLYGON_SCHEMA = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer from Parquet if `path` ends in ``.parquet``, otherwise from a GeoJSON FeatureCollection."""
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, "boundary layer")
    return read_geojson(spark, path)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON FeatureCollection as a layer. ``feature_id`` is the feature's zero-based index."""
    require_path(spark, path, "boundary layer")
    features = spark.read.json(path, schema=_COLLECTION_SCHEMA, multiLine=True).select(
        F.col("crs.properties.name").alias("crs"),
        F.posexplode("features").alias("feature_id", "feature"),
    )
    properties = F.col("feature.properties")
    geometry = F.col("feature.geometry")
    presence = {
        name: F.map_contains_key(properties, name) for name in PROPERTY_COLUMNS
    } | {"geometry": geometry.isNotNull()}
    found = features.agg(
        *(F.bool_or(is_present).alias(name) for name, is_present in presence.items())
    ).first()
    if missing := [name for name in presence if not found[name]]:
        raise SchemaError(
            f"the boundary layer lacks the required columns {', '.join(missing)}"
        )

    # The CRS may be given as a URN, such as urn:ogc:def:crs:EPSG::3857 or ...:OGC:1.3:CRS84.
    epsg_code = F.regexp_replace("crs", r"\Aurn:.*EPSG:.*:", "EPSG:")
    crs = F.when(F.col("crs").endswith("CRS84"), DEGREES).otherwise(epsg_code)
    return features.select(
        F.col("feature_id").cast("bigint"),
        *(properties[name].alias(name) for name in PROPERTY_COLUMNS),
        crs.alias("crs"),
        geometry,
    )


def is_unified() -> Column:
    """Return whether a feature is a unified district, one that runs both elementary and high schools."""
    return equals_trimmed("DistrictType", "Unified")


def extract_shapes(layer: DataFrame) -> DataFrame:
    """Return ``feature_id``, the property columns and ``polygons`` for features with usable geometry."""
    return (
        _parse_geometry(layer)
        .filter(F.col("problem").isNull())
        .select("feature_id", *PROPERTY_COLUMNS, "polygons")
    )


def shapeless_features(layer: DataFrame) -> DataFrame:
    """Return the features without usable geometry, with the reason in ``problem``."""
    return (
        _parse_geometry(layer)
        .filter(F.col("problem").isNotNull())
        .select("feature_id", *PROPERTY_COLUMNS, "crs", "problem")
    )


def extract_unified_shapes(layer: DataFrame, required: bool = True) -> DataFrame:
    """Return the shapes of unified districts. If `required`, raise `DataQualityError` when there are none."""
    _require_layer_columns(layer)
    unified = extract_shapes(layer.filter(is_unified()))
    if required and unified.isEmpty():
        raise DataQualityError(
            "the boundary layer has no unified district with a usable shape"
        )
    return unified


def summarize_shapes(shapes: DataFrame) -> DataFrame:
    """Return the polygon, hole and vertex counts and the bounding box of each shape."""
    rings = F.flatten("polygons")
    positions = F.flatten(rings)
    longitudes = F.transform(positions, lambda pos: pos[0])
    latitudes = F.transform(positions, lambda pos: pos[1])
    exterior_ring_count = F.array_size(
        F.filter("polygons", lambda polygon: F.array_size(polygon) > 0)
    )
    return shapes.select(
        "feature_id",
        "DistrictName",
        "CountyName",
        F.array_size("polygons").alias("polygon_count"),
        (F.array_size(rings) - exterior_ring_count).alias("hole_count"),
        F.array_size(positions).alias("vertex_count"),
        F.array_min(longitudes).alias("min_longitude"),
        F.array_max(longitudes).alias("max_longitude"),
        F.array_min(latitudes).alias("min_latitude"),
        F.array_max(latitudes).alias("max_latitude"),
    )


def _require_layer_columns(layer: DataFrame) -> None:
    require_columns(
        layer, ["feature_id", *PROPERTY_COLUMNS, "geometry"], "the boundary layer"
    )


def _parse_geometry(layer: DataFrame) -> DataFrame:
    _require_layer_columns(layer)
    geom_type = F.get_json_object("geometry", "$.type")
    polygon = F.from_json("geometry", f"coordinates {_POLYGON_SCHEMA}")["coordinates"]
    multipolygon = F.from_json("geometry", f"coordinates ARRAY<{_POLYGON_SCHEMA}>")[
        "coordinates"
    ]
    parsed = with_columns_evaluated_once(
        with_absent_as_null(layer, ["crs"]),
        {
            "polygons": F.when(geom_type == "Polygon", F.array(polygon)).when(
                geom_type == "MultiPolygon", multipolygon
            )
        },
    )

    positions = F.flatten(F.flatten("polygons"))
    all_finite = F.forall(
        positions,
        lambda pos: null_as_false(
            F.abs(F.get(pos, 0)) + F.abs(F.get(pos, 1)) < float("inf")
        ),
    )
    crs = F.coalesce("crs", F.lit(DEGREES))
    problem = F.when(
        ~crs.isin(DEGREES, WEB_MERCATOR), "unsupported coordinate system"
    ).when(
        ~null_as_false((F.array_size(positions) > 0) & all_finite), "no usable geometry"
    )
    reprojected = F.transform(
        "polygons",
        lambda rings: F.transform(
            rings, lambda ring: F.transform(ring, web_mercator_to_degrees)
        ),
    )
    return parsed.withColumns(
        {
            "problem": problem,
            "polygons": F.when(crs == WEB_MERCATOR, reprojected).otherwise(
                F.col("polygons")
            ),
        }
    )
