"""Tests for boundary layers and point-in-polygon spatial joins."""

import json
import math
import random

import pytest

from hearthline.analysis.districts import (
    index_named_borders,
    find_nearest_district_for_unassigned,
)
from hearthline.datasets import DISTRICT, DISTRICT_COUNTY
from hearthline.errors import DataQualityError, SchemaError
from hearthline.operators.districts import add_district
from hearthline.operators.frames import literal_frame
from hearthline.operators.spatial import PolygonIndex
from hearthline.sources import boundaries
from tests.builders import index_by_key, layer, make_polygon, make_square


def points(spark, locations):
    rows = [(record_id, *location) for record_id, location in enumerate(locations)]
    return literal_frame(
        spark, rows, "record_id INT, Longitude DOUBLE, Latitude DOUBLE"
    )


def classify_point_in_ring(x, y, ring):
    """Return 1 if the point is inside the ring, 0 on its boundary or -1 outside, using the winding number method."""
    winding_angle = 0.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:], strict=False):
        cross = (x1 - x) * (y2 - y) - (x2 - x) * (y1 - y)
        dot = (x1 - x) * (x2 - x) + (y1 - y) * (y2 - y)
        if cross == 0 and dot <= 0:
            return 0
        winding_angle += math.atan2(cross, dot)
    return 1 if abs(winding_angle) > math.pi else -1


def star_rings(rng, x, y, radius):
    """Generate a star-shaped ring snapped to a 1/16-degree grid, so many grid points lie exactly on its boundary."""
    polar_coords = [
        (radius * rng.uniform(0.5, 1), step * math.pi / 6) for step in range(12)
    ]
    vertices = [
        (x + r * math.cos(angle), y + r * math.sin(angle)) for r, angle in polar_coords
    ]
    ring = [
        [round(16 * coordinate) / 16 for coordinate in vertex] for vertex in vertices
    ]
    return [*ring, ring[0]][:: rng.choice([1, -1])]


@pytest.mark.parametrize("grid", [(4, 64), (1, 1), (16, 3)])
def test_containment_matches_brute_force_on_any_grid(spark, grid):
    rng = random.Random(4)
    centres = [
        [(rng.uniform(-119, -117), rng.uniform(34, 36)) for _ in range(2)]
        for _ in range(5)
    ]
    features = [
        [[star_rings(rng, x, y, 1), star_rings(rng, x, y, 0.45)] for x, y in parts]
        for parts in centres
    ]
    locations = [
        (-119.5 + x_step / 16, 33.5 + y_step / 16)
        for x_step in range(48)
        for y_step in range(48)
    ]
    layer_df = layer(
        spark,
        *(
            {"geometry": json.dumps({"type": "MultiPolygon", "coordinates": coords})}
            for coords in features
        ),
    )

    joined_df = PolygonIndex(boundaries.extract_shapes(layer_df), *grid).add_containing(
        points(spark, locations), "features"
    )

    def contains(polygons, location):
        return any(
            classify_point_in_ring(*location, outer) == 1
            and classify_point_in_ring(*location, hole) == -1
            for outer, hole in polygons
        )

    matches = {
        row.record_id: [feature.feature_id for feature in row.features or []]
        for row in joined_df.collect()
    }
    assert matches == {
        record_id: [
            feature_id
            for feature_id, polygons in enumerate(features, start=1)
            if contains(polygons, location)
        ]
        for record_id, location in enumerate(locations)
    }


def test_district_name_and_county_each_use_first_non_null_match(spark):
    districts_df = layer(
        spark,
        {
            "DistrictType": "High",
            "DistrictName": "High",
            "geometry": make_polygon(make_square(1, 1, 8)),
        },
        {
            "CountyName": "First County",
            "geometry": make_polygon(make_square(1, 1, 4), make_square(2, 2, 1)),
        },
        {
            "DistrictType": " Unified\t",
            "DistrictName": "Second",
            "CountyName": "Other",
            "geometry": make_polygon(make_square(4, 4, 4)),
        },
        {
            "DistrictName": "Around zero",
            "geometry": make_polygon(make_square(-0.5, -0.5, 1)),
        },
    )
    expected = {
        (4.5, 4.5): ("Second", "First County"),
        (6, 6): ("Second", "Other"),
        (1.5, 1.5): (None, "First County"),
        **dict.fromkeys(
            [(8, 6), (8, 8), (2.5, 2.5), (2, 2.5), (0, 0.1), (None, 6), (1e300, 6)],
            (None, None),
        ),
    }

    joined_df = add_district(
        points(spark, expected),
        PolygonIndex(boundaries.extract_unified_shapes(districts_df)),
    )

    assert index_by_key(joined_df, "record_id", DISTRICT, DISTRICT_COUNTY) == dict(
        enumerate(expected.values())
    )


def test_unassigned_point_gets_nearest_named_district_within_max_distance(spark):
    shapes_df = boundaries.extract_unified_shapes(
        layer(
            spark,
            {"DistrictName": "West", "geometry": make_polygon(make_square(1, 1, 1))},
            {
                "DistrictName": "East",
                "geometry": make_polygon(
                    make_square(2, 1, 1), make_square(2.4, 1.4, 0.2)
                ),
            },
            {"geometry": make_polygon(make_square(3.05, 1, 1))},
        )
    )
    locations = [
        (2, 1.5),
        (3.04, 1.5),
        (3.03, 2.04),
        (2.41, 1.5),
        (0.94, 1.5),
        (1.5, 1.5),
    ]

    nearest_df = find_nearest_district_for_unassigned(
        points(spark, locations),
        PolygonIndex(shapes_df),
        index_named_borders(shapes_df),
    )

    expected = [
        ("West", 0.0),
        ("East", 0.04),
        ("East", 0.05),
        ("East", 0.01),
        (None, None),
    ]
    assert index_by_key(
        nearest_df, "record_id", "DistrictName", "distance_degrees"
    ) == dict(enumerate(expected))


def test_reports_features_with_invalid_geometry_or_unsupported_crs(spark):
    # Synthetic, deliberately malformed geometries.
    invalid_geometries = [
        None,
        "x",
        make_polygon(),
        make_polygon([]),
        '{"type":"Point","coordinates":[1,2]}',
        make_polygon(make_square(1, 1, 1))[:-9],
    ]
    unsupported_crs_feature = {
        "crs": "LOCAL",
        "geometry": make_polygon(make_square(1, 1, 1)),
    }
    features_df = layer(
        spark,
        unsupported_crs_feature,
        *({"geometry": geometry} for geometry in invalid_geometries),
    )

    problems = index_by_key(
        boundaries.shapeless_features(features_df), "feature_id", "problem"
    )

    assert list(problems.values()) == ["unsupported coordinate system"] + [
        "no usable geometry"
    ] * len(invalid_geometries)
    with pytest.raises(DataQualityError, match="no unified district"):
        boundaries.extract_unified_shapes(features_df)


def write_feature_collection(path, properties, ring, **members):
    feature = {
        "type": "Feature",
        "properties": properties,
        "geometry": json.loads(make_polygon(ring)),
    }
    path.write_text(
        json.dumps(
            {"type": "FeatureCollection", **members, "features": [feature]}, indent=1
        )
    )
    return str(path)


def test_web_mercator_geojson_is_reprojected_to_degrees(spark, tmp_path):
    properties = {
        "DistrictType": "Unified",
        "DistrictName": "Alder",
        "CountyName": None,
        "Pupils": 12,
    }
    crs = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::3857"}}
    path = write_feature_collection(
        tmp_path / "layer.geojson",
        properties,
        make_square(0, 0, 5_621_521.486),
        crs=crs,
    )

    summary = boundaries.summarize_shapes(
        boundaries.extract_unified_shapes(boundaries.read_layer(spark, path))
    ).first()

    assert (
        summary.vertex_count,
        summary.max_longitude,
        summary.max_latitude,
    ) == pytest.approx((5, 50.498987, 45.0))


def test_layer_missing_required_fields_raises_schema_error(spark, tmp_path):
    path = write_feature_collection(
        tmp_path / "layer.geojson", {"DistrictName": "Alder"}, make_square(1, 1, 1)
    )

    with pytest.raises(SchemaError, match="DistrictType, CountyName"):
        boundaries.read_geojson(spark, path)
    with pytest.raises(SchemaError, match="geometry"):
        boundaries.extract_unified_shapes(layer(spark).drop("geometry"))
