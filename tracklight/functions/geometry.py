"""Points, segments and polygons as plain structs and arrays. ``x`` is longitude and ``y`` is latitude."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    cos,
    element_at,
    forall,
    format_string,
    get,
    greatest,
    least,
    lit,
    radians,
    regexp_extract,
    regexp_extract_all,
    sin,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tracklight.functions.columns import as_column, is_finite

WGS84 = 4326
EARTH_RADIUS_M = 6371000.0

# Polygon well-known text (WKT). The quantifiers are possessive, so long rings cannot overflow the stack.
_NUMBER = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
_VERTEX = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_RING = rf"\s*+\({_VERTEX}(?:,{_VERTEX})*+\)\s*+"
_POLYGON = rf"(?i)\A\s*+POLYGON\s*+\({_RING}(?:,{_RING})*+\)\s*+\z"


def make_point(lon: Column | str, lat: Column | str, srid: int = WGS84) -> Column:
    return struct(
        as_column(lon).alias("x"), as_column(lat).alias("y"), lit(srid).alias("srid")
    )


def from_ewkt(text: Column | str) -> Column:
    """Parse a point from the EWKT produced by ``to_ewkt``."""
    return make_point(
        *(
            regexp_extract(text, r"POINT\((\S+) (\S+)\)", group).try_cast("double")
            for group in (1, 2)
        )
    )


def to_ewkt(point: Column | str) -> Column:
    """Format a point as EWKT, which a spatial database can cast to a geometry."""
    point = as_column(point)
    return format_string("SRID=%d;POINT(%s %s)", point["srid"], point["x"], point["y"])


def is_valid_coordinate(lon: Column | str, lat: Column | str) -> Column:
    """Filter condition for in-range longitude and latitude. Null and NaN are rejected."""
    return as_column(lon).between(-180.0, 180.0) & as_column(lat).between(-90.0, 90.0)


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Return the Euclidean distance in degrees."""
    dx, dy = x1 - x2, y1 - y2
    return sqrt(dx * dx + dy * dy)


def within_distance(a: Column, b: Column, radius: float) -> Column:
    """Check whether two points are at most ``radius`` planar degrees apart."""
    return planar_distance(a["x"], a["y"], b["x"], b["y"]) <= radius


def great_circle_metres(
    lon1: Column, lat1: Column, lon2: Column, lat2: Column
) -> Column:
    """Return the haversine distance in metres, assuming a spherical Earth."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1.0, 1.0).otherwise(haversine)))
    )


def unit_vector(lon: Column | str, lat: Column | str) -> tuple[Column, Column, Column]:
    """Convert coordinates to a 3D unit vector, which avoids special cases at the poles and the antimeridian."""
    lon, lat = radians(lon), radians(lat)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def chord_length(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(metres / (2 * EARTH_RADIUS_M))


def closest_on_segment(x: Column, y: Column, segment: Column) -> tuple[Column, Column]:
    """Return the point on ``segment`` (fields x1, y1, x2, y2) nearest to (x, y). Endpoints are returned exactly."""
    x1, y1, x2, y2 = (segment[name] for name in ("x1", "y1", "x2", "y2"))
    dx, dy = x2 - x1, y2 - y1
    dot = (x - x1) * dx + (y - y1) * dy
    length_sq = dx * dx + dy * dy
    at_start = dot <= 0
    at_end = dot >= length_sq
    fraction = try_divide(dot, length_sq)
    return (
        when(at_start, x1).when(at_end, x2).otherwise(x1 + fraction * dx),
        when(at_start, y1).when(at_end, y2).otherwise(y1 + fraction * dy),
    )


def polygon_from_wkt(text: Column | str) -> Column:
    """Parse ``POLYGON((x y, ...), ...)`` into rings, exterior first, as ``array<array<struct<x, y>>>``.

    Return null unless the text is a WKT polygon whose rings are all closed and have at least four vertices, all finite.
    """
    text = as_column(text)

    def parse_vertices(ring: Column) -> Column:
        pairs = transform(
            split(ring, ","), lambda vertex: regexp_extract_all(vertex, lit(r"\S+"), 0)
        )
        return transform(
            pairs,
            lambda xy: struct(
                xy[0].cast("double").alias("x"), xy[1].cast("double").alias("y")
            ),
        )

    def is_valid_ring(ring: Column) -> Column:
        all_finite = forall(
            ring, lambda vertex: is_finite(vertex["x"]) & is_finite(vertex["y"])
        )
        return (size(ring) >= 4) & (ring[0] == element_at(ring, -1)) & all_finite

    ring_texts = regexp_extract_all(
        when(text.rlike(_POLYGON), text), lit(r"\(([^()]++)\)"), 1
    )
    return get(
        F.filter(
            array(transform(ring_texts, parse_vertices)),
            lambda rings: forall(rings, is_valid_ring),
        ),
        0,
    )


def ring_edges(ring: Column) -> Column:
    """Return a ring's edges as ``struct<x1, y1, x2, y2>`` with ``y1 <= y2``, regardless of winding order."""

    def make_upward_edge(a: Column, b: Column) -> Column:
        def make_edge(start: Column, end: Column) -> Column:
            return struct(
                start["x"].alias("x1"),
                start["y"].alias("y1"),
                end["x"].alias("x2"),
                end["y"].alias("y2"),
            )

        return when(a["y"] <= b["y"], make_edge(a, b)).otherwise(make_edge(b, a))

    num_edges = size(ring) - 1
    return zip_with(
        F.slice(ring, 1, num_edges), F.slice(ring, 2, num_edges), make_upward_edge
    )


def rings_contain_point(rings: Column, x: Column, y: Column) -> Column:
    """Check by ray casting that (x, y) is inside the first ring, outside all others, and not on an edge.

    Each ring is a ``ring_edges`` array. Edges that do not reach latitude ``y``, or lie entirely west of ``x``,
    do not affect the result and may be omitted.
    """

    def count_crossing(crossings: Column, edge: Column) -> Column:
        x1, y1, x2, y2 = (edge[name] for name in ("x1", "y1", "x2", "y2"))
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return (
            when((y < y1) | (y > y2), crossings)
            .when(cross_product > 0, crossings + (y < y2).cast("int"))
            .when(
                (cross_product < 0) | ~x.between(least(x1, x2), greatest(x1, x2)),
                crossings,
            )
        )

    def has_expected_parity(edges: Column, ring_index: Column) -> Column:
        """Require an odd crossing count for the exterior and an even one for holes. The count is null on an edge."""
        return (aggregate(edges, lit(0), count_crossing) % 2 == 1) == (ring_index == 0)

    return size(F.filter(rings, has_expected_parity)) == size(rings)


def polygon_contains(polygon: Column, x: Column, y: Column) -> Column:
    """Check whether (x, y) is strictly inside a polygon from ``polygon_from_wkt``, excluding edges and holes."""
    return rings_contain_point(transform(polygon, ring_edges), x, y)
