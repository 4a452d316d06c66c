"""Planar and spherical geometry on coordinate columns.

An edge is a struct of ``x1, y1, x2, y2``, oriented so that ``y1 <= y2``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.arithmetic import null_as_false

WEB_MERCATOR_RADIUS_M = 6_378_137.0
EARTH_RADIUS_M = 6_371_000.0

# Location of a point relative to a ring. The values are multiplicative: each edge crossing flips the sign.
INSIDE, ON_BORDER, OUTSIDE = -1, 0, 1

# Number of times the globe is subdivided, giving 4 cm grid cells.
_HILBERT_ORDER = 30
# State transitions indexed by orientation and quadrant. Each is 4 * the quadrant's curve position + its orientation.
_HILBERT_TRANSITIONS = (1, 4, 15, 8, 0, 14, 5, 9, 10, 13, 6, 3, 11, 7, 12, 2)


def is_valid_point(latitude: str = "Latitude", longitude: str = "Longitude") -> Column:
    """Check that both coordinates are in range and nonzero. Zero usually indicates a failed geocode."""
    y, x = F.col(latitude), F.col(longitude)
    return null_as_false((F.abs(y) <= 90) & (F.abs(x) <= 180) & (y != 0) & (x != 0))


def web_mercator_to_degrees(position: Column) -> Column:
    """Convert an EPSG:3857 position ``[x, y]`` to ``[longitude, latitude]``."""
    x = position[0] / WEB_MERCATOR_RADIUS_M
    y = position[1] / WEB_MERCATOR_RADIUS_M
    return F.array(F.degrees(x), F.degrees(F.atan(F.sinh(y))))


def classify_point_in_ring(x: Column, y: Column, edges: Column) -> Column:
    """Classify a point as `INSIDE`, `OUTSIDE` or `ON_BORDER` of a ring by casting a ray eastwards.

    `edges` only needs to include the edges that the ray could intersect. A crossing includes an edge's lower endpoint
    but not its upper one, so a ray through a vertex is counted correctly (Hormann and Agathos, 2001).
    """

    def update_location(location: Column, edge: Column) -> Column:
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        cross_product = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        return (
            F.when((y < y1) | (y > y2), location)
            .when(
                (cross_product == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2)),
                ON_BORDER,
            )
            .when((cross_product > 0) & (y < y2), -location)
            .otherwise(location)
        )

    return F.aggregate(edges, F.lit(OUTSIDE), update_location)


def edge_distance(x: Column, y: Column, edge: Column) -> Column:
    """Return the shortest Euclidean distance from a point to an edge."""
    edge_dx = edge["x2"] - edge["x1"]
    edge_dy = edge["y2"] - edge["y1"]
    point_dx = x - edge["x1"]
    point_dy = y - edge["y1"]
    projection = F.try_divide(
        point_dx * edge_dx + point_dy * edge_dy, edge_dx * edge_dx + edge_dy * edge_dy
    )
    clamped = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(point_dx - clamped * edge_dx, point_dy - clamped * edge_dy)


def great_circle_metres(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Return the distance between two points on a spherical earth, using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(to_latitude - latitude) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(to_longitude - longitude) / 2), 2)
    haversine = (
        lat_term + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * lon_term
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def min_metres_to_box(
    latitude: Column, longitude: Column, southwest: Column, northeast: Column
) -> Column:
    """Return a lower bound on the distance from a point to a bounding box.

    The corners are structs of ``Latitude`` and ``Longitude``. The box extends eastwards from `southwest` to
    `northeast` without crossing the antimeridian, although the shortest path to the box may cross it.
    """
    y, x = latitude, longitude
    south = southwest["Latitude"]
    west = southwest["Longitude"]
    north = northeast["Latitude"]
    east = northeast["Longitude"]
    lat_gap = F.greatest(south - y, y - north, F.lit(0.0))
    lon_gap = F.least(
        F.greatest(west - x, x - east, F.lit(0.0)), 360 - F.greatest(east - x, x - west)
    )
    lon_scale = F.cos(F.radians(y)) * F.cos(F.radians(F.greatest(-south, north)))
    haversine = (
        F.sin(F.radians(lat_gap) * 0.5) ** 2
        + lon_scale * F.sin(F.radians(lon_gap) * 0.5) ** 2
    )
    # The chord length never exceeds the great-circle distance.
    return 2 * EARTH_RADIUS_M * F.sqrt(haversine)


def hilbert_index(latitude: Column, longitude: Column) -> Column:
    """Return a point's index on a global Hilbert curve. Any contiguous index range covers a compact area."""
    x, y = (
        F.floor((degrees + 180) / 360 * (2**_HILBERT_ORDER - 1))
        for degrees in (longitude, latitude)
    )

    # The two lowest bits of `state` hold the orientation; the rest hold the accumulated index.
    def update_state(state: Column, mask: Column) -> Column:
        quadrant = 2 * (x.bitwiseAND(mask) != 0).cast("int") + (
            y.bitwiseAND(mask) != 0
        ).cast("int")
        orientation = state.bitwiseAND(3).cast("int")
        return (
            4 * (state - orientation)
            + F.lit(list(_HILBERT_TRANSITIONS))[4 * orientation + quadrant]
        )

    bit_masks = F.lit([2**power for power in reversed(range(_HILBERT_ORDER))])
    return F.shiftright(
        F.aggregate(bit_masks, F.lit(0).cast("bigint"), update_state), 2
    )
