from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.frames import evaluate, make_df, collect_rows
from tracklight.functions.geometry import (
    closest_on_segment,
    great_circle_metres,
    make_point,
    polygon_contains,
    polygon_from_wkt,
    to_ewkt,
    within_distance,
)
from tracklight.operators.zones import ZoneIndex

SQUARE_WITH_HOLE = "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"


def test_polygon_from_wkt_parses_only_closed_polygons(spark):
    is_valid_by_wkt = {
        SQUARE_WITH_HOLE: True,
        "  polygon\n( (0 0,1e0 0 , +1. .5,0.0   -0) ) ": True,
        "POLYGON((0 0, 1 0, 1 1, 0 1))": False,
        "POLYGON((0 0, 1 0, 0 0))": False,
        "POLYGON((0 0, 1 0, 1 1, 0 0), (0 0, 1 1))": False,
        "POLYGON((0 0 0, 1 0 0, 1 1 0, 0 0 0))": False,
        "POLYGON((0 0, 1e999 0, 1 1, 0 0))": False,
        "POLYGON((0 0, 1 0, 1 1, 0 0)) and more": False,
        "MULTIPOLYGON(((0 0, 1 0, 1 1, 0 0)))": False,
        "POLYGON EMPTY": False,
        "": False,
        None: False,
    }
    assert evaluate(
        spark, polygon_from_wkt("input").isNotNull(), list(is_valid_by_wkt)
    ) == list(is_valid_by_wkt.values())


def test_polygon_from_wkt_handles_many_vertices(spark):
    coords = ", ".join(f"{n} {n % 2}" for n in range(50_000))
    assert evaluate(
        spark, F.size(polygon_from_wkt("input")[0]), [f"POLYGON(({coords}, 0 0))"]
    ) == [50_001]


def test_polygon_contains_excludes_boundary_and_holes(spark):
    inside = {(1, 1), (1, 4), (7, 6), (5, 3.999)}
    outside = {
        (5, 5),
        (0, 0),
        (10, 10),
        (5, 0),
        (0, 5),
        (10, 5),
        (4, 4),
        (4, 5),
        (5, 6),
        (-1, 0),
        (-1, 10),
        (11, 5),
    }
    points_df = make_df(spark, inside | outside, "x double, y double")
    contained_df = points_df.filter(
        polygon_contains(polygon_from_wkt(lit(SQUARE_WITH_HOLE)), col("x"), col("y"))
    )
    assert set(collect_rows(contained_df)) == inside


def _locate_point_in_ring(ring, x, y):
    """Locate a point by ray casting in exact arithmetic. The ray points north, whereas the library's points east."""
    crossings = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return "edge"
        crossings += (x1 > x) != (x2 > x) and y < y1 + Fraction(y2 - y1, x2 - x1) * (
            x - x1
        )
    return "inside" if crossings % 2 else "outside"


def test_zone_index_agrees_with_exact_geometry(either_session):
    rng = random.Random(3)

    def make_random_ring(x, y, size):
        vertices = [
            (x + rng.randint(-size, size), y + rng.randint(-size, size))
            for _ in range(rng.randint(3, 7))
        ]
        return [*vertices, vertices[0]]

    ring_specs = [
        (rng.randint(-20, 20), rng.randint(-20, 20), size)
        for size in [2, 5, 12, 60] * 6
    ]
    polygons = [
        [make_random_ring(*spec) for _ in range(rng.choice([1, 1, 2, 3]))]
        for spec in ring_specs
    ]
    polygons.append(
        [
            [(-25, -25), (25, -25), (25, 25), (-25, 25), (-25, -25)],
            [(-9, -9), (9, -9), (0, 9), (-9, -9)],
        ]
    )
    wkt_bodies = [
        ", ".join("(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings)
        for rings in polygons
    ]
    zone_rows = [(n, None, n, f"POLYGON({body})") for n, body in enumerate(wkt_bodies)]
    zones_df = make_df(either_session, zone_rows, "multiplier_zones")
    points = [(x, y) for x in range(-30, 31) for y in range(-30, 31)]
    expected = [
        (x, y, zone_id)
        for x, y in points
        for zone_id, (shell, *holes) in enumerate(polygons)
        if _locate_point_in_ring(shell, x, y) == "inside"
        and all(_locate_point_in_ring(hole, x, y) == "outside" for hole in holes)
    ]
    index = ZoneIndex(zones_df)
    positions_df = make_df(either_session, points, "lon double, lat double")
    assert (
        collect_rows(index.containments(positions_df), "lon", "lat", "zone_id")
        == expected
    )
    max_multipliers = {(x, y): zone_id for x, y, zone_id in expected}
    assert collect_rows(index.with_multiplier(positions_df)) == [
        (*point, max_multipliers.get(point, 1)) for point in points
    ]


@pytest.mark.parametrize(
    "multipliers, expected", [([0], 0), ([None], 1), ([-3, None, -2], -2), ([2, 5], 5)]
)
def test_uses_max_multiplier_even_if_not_positive(spark, multipliers, expected):
    zones_df = make_df(
        spark,
        [(n, "z", value, SQUARE_WITH_HOLE) for n, value in enumerate(multipliers)],
        "multiplier_zones",
    )
    points = [(0, 1.0, 1.0), (1, 5.0, 5.0), (2, math.nan, 1.0), (3, 1e300, None)]
    result_df = ZoneIndex(zones_df).with_multiplier(
        make_df(spark, points, "seq long, lon double, lat double")
    )
    assert collect_rows(result_df, "seq", "multiplier") == [
        (0, expected),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_large_zone_adds_only_one_candidate_per_point(spark):
    squares = [(x / 100, y / 100, 0.008) for x in range(12) for y in range(12)] + [
        (-20, -20, 40)
    ]
    zone_wkts = [
        f"POLYGON(({x} {y}, {x + d} {y}, {x + d} {y + d}, {x} {y + d}, {x} {y}))"
        for x, y, d in squares
    ]
    index = ZoneIndex(
        make_df(
            spark,
            [(n, None, 1, wkt) for n, wkt in enumerate(zone_wkts)],
            "multiplier_zones",
        )
    )
    points = [(n, x + 0.004, y + 0.004) for n, (x, y, _) in enumerate(squares)]
    positions_df = make_df(spark, points, "seq long, lon double, lat double")
    assert (
        index.with_candidates(positions_df).agg(F.max(F.size("_candidates"))).first()[0]
        == 2
    )
    expected = {(n, zone_id) for n in range(145) for zone_id in (n, 144)}
    assert collect_rows(index.containments(positions_df), "seq", "zone_id") == sorted(
        expected
    )


def _make_spiral_with_long_segments(spark):
    """Build a spiral of short segments, then diagonal, vertical and horizontal ones spanning hundreds of grid cells."""
    vertices = [
        (n / 2000 * math.cos(n / 50), n / 2000 * math.sin(n / 50)) for n in range(1000)
    ]
    vertices += [(3.0, 2.0), (3.0, -1.0), (1.0, -1.0)]
    segments = np.hstack([vertices[:-1], vertices[1:]])
    rows = [(n, *segment) for n, segment in enumerate(segments)]
    return segments, make_df(
        spark, rows, "target long, x1 double, y1 double, x2 double, y2 double"
    )


def _make_scattered_points(spark):
    rng = random.Random(5)
    points = [
        (rng.uniform(-r, r), rng.uniform(-r, r))
        for r in (0.5, 4, 90)
        for _ in range(100)
    ]
    points += [(3.001, 0.5), (2.0, -1.01), (1.7, 1.2), (180.0, -90.0)]
    return sorted(points), make_df(spark, points, "lon double, lat double")


def test_distances(spark):
    origin = make_point(lit(0.0), lit(0.0))
    point = make_point(lit(3.0), lit(4.0))
    antimeridian_distance = great_circle_metres(
        lit(179.5), lit(0.0), lit(-179.5), lit(0.0)
    )
    result_df = spark.range(1).select(
        within_distance(origin, point, 5), within_distance(origin, point, 4.999)
    )
    assert tuple(result_df.first()) == (True, False)
    assert spark.range(1).select(antimeridian_distance).first()[0] == pytest.approx(
        2 * math.pi * 6371000 / 360
    )


def test_closest_point_is_clamped_to_segment(spark):
    segment = expr("named_struct('x1', 0d, 'y1', 0d, 'x2', 4d, 'y2', 0d)")
    x, _ = closest_on_segment(col("input"), lit(2.0), segment)
    assert evaluate(spark, x, [-1.0, 0.0, 1.5, 9.0], "double") == [0.0, 0.0, 1.5, 4.0]


def test_to_ewkt_preserves_full_precision(spark):
    ewkt_values = evaluate(
        spark, to_ewkt(make_point("input", lit(41.5))), [0.1 + 0.2], "double"
    )
    assert ewkt_values == ["SRID=4326;POINT(0.30000000000000004 41.5)"]
