"""End-to-end scoring tests, from topic messages to the live map, with hand-computed expected values."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from tests.frames import at, make_df, make_report, collect_rows, staging, collect_values
from tracklight.functions.time import MICROS
from tracklight.operators.messages import StopLocator
from tracklight.operators.scoring import (
    is_retained,
    get_latest_per_train,
    build_leaderboard,
    score_reports,
    to_facts,
)
from tracklight.operators.validation import get_rejected_rows, get_valid_reports
from tracklight.rules import ScoringRules
from tracklight.sources.folders import checkpoint

STOPS = [
    ("A", 40.755, -73.987),
    ("B", 40.757, -73.987),
    ("EDGE", 40.75, -73.98),
    ("OUT", 40.7, -74.01),
]
ZONE = "POLYGON((-73.99 40.75, -73.97 40.75, -73.97 40.76, -73.99 40.76, -73.99 40.75))"

# seq, train ID, latitude, longitude, stop ID, event time, arrival time
MESSAGES = [
    (1, "T1", 0.0, 0.0, "A", 0, 0),
    (2, "T1", 0.0, 0.0, "A", 0, 2),
    (3, "T2", 0.0, 0.0, "B", 5, 5),
    (4, "T3", 0.0, 0.0, "EDGE", 10, 10),
    (5, "T4", 0.0, 0.0, "UNKNOWN", 12, 12),
    (6, "T4", None, -73.987, "A", 14, 14),
    (7, "T5", 0.0, -74.009, "OUT", 20, 20),
    (8, "T6", 40.7, -74.01, "UNKNOWN", 30, 30),
    (9, "T7", 0.0, 0.0, "A", 120, 120),
    (10, "T8", 0.0, 0.0, "A", -600, 125),
    (11, "T2", 0.0, 0.0, "OUT", 3, 130),
]


def _epoch_seconds(seconds):
    return int(at(seconds).timestamp())


@pytest.fixture(scope="module")
def scored(spark):
    messages_df = make_df(
        spark,
        [
            (*fields, _epoch_seconds(event_time), at(arrival), "R", "STOPPED_AT")
            for *fields, event_time, arrival in MESSAGES
        ],
        "seq long, train_id string, latitude double, longitude double, current_stop_id string, timestamp long, "
        "arrived_at timestamp, route_id string, current_status string",
    )
    locator = StopLocator(
        make_df(spark, STOPS, "stop_id string, stop_lat double, stop_lon double")
    )
    zones_df = make_df(spark, [(1, "centre", 3, ZONE)], "multiplier_zones")
    return checkpoint(
        score_reports(
            get_valid_reports(locator.to_staging(messages_df, "seq", "arrived_at")),
            zones_df,
        )
    )


def test_scores(scored):
    assert collect_rows(
        scored, "seq", "proximity_count", "multiplier", "current_score", "in_zone"
    ) == [
        (1, 0, 3, 30, False),
        (2, 0, 3, 30, False),  # Reports from the same train are excluded.
        (3, 2, 3, 330, True),  # Counts rows, not distinct trains.
        (4, 0, 1, 10, False),  # A point on the boundary is outside the zone.
        (7, 0, 1, 10, False),
        (8, 1, 1, 60, False),
        (9, 1, 3, 180, False),  # Rows exactly two minutes old are excluded.
        (10, 1, 3, 180, False),  # Late reports are scored regardless of the delay.
        (
            11,
            2,
            1,
            110,
            True,
        ),  # The proximity count sets in_zone, even outside any multiplier zone.
    ]


def test_coordinate_fallback_applies_per_axis(scored):
    assert collect_rows(scored.filter("seq = 7"), "lat", "lon") == [(40.7, -74.009)]


def test_tracker_selects_latest_report_by_event_time(scored):
    tracker_df = get_latest_per_train(
        scored.filter(is_retained(_epoch_seconds(130) * MICROS))
    )
    assert collect_values(tracker_df, "seq") == [2, 3, 4, 7, 8, 9]
    standings = collect_rows(
        build_leaderboard(tracker_df, size=5), "standing", "train_id"
    )
    assert standings == list(enumerate(["T2", "T7", "T6", "T1", "T3"], 1))


def test_retention_cutoff_is_inclusive(scored):
    assert collect_values(
        scored.filter(is_retained(_epoch_seconds(605) * MICROS)), "seq"
    ) == [3, 4, 7, 8, 9]


def test_unscored_facts_use_default_values(spark):
    facts_df = to_facts(get_valid_reports(staging(spark, [make_report(7, 3)])))
    assert collect_rows(
        facts_df,
        "id",
        "processed_at",
        "coordinates",
        "potato_status",
        "current_score",
        "in_zone",
    ) == [(7, at(3), {"x": -38.4, "y": 41.2, "srid": 4326}, "SAFE", 0, False)]


def test_reject_reason_is_first_failed_rule(spark):
    rows = [
        make_report(1, 0, None, final_lat=None, final_lon=float("nan")),
        make_report(2, 0, None, final_lon=float("inf")),
        make_report(3, 0, None, event_timestamp=None),
        make_report(4, 0, "x" * 101, event_timestamp=None),
        make_report(5, 0, route_id="x" * 11, current_stop_id="x" * 51),
        make_report(
            6, 0, "", route_id="\U0001f687" * 10, current_status=None, final_lat=500.0
        ),
    ]
    reasons = [
        "unlocated",
        "not_finite",
        "missing_train",
        "missing_time",
        "route_too_long",
    ]
    assert collect_rows(
        get_rejected_rows(staging(spark, rows)), "seq", "reason"
    ) == list(enumerate(reasons, 1))
    assert collect_values(get_valid_reports(staging(spark, rows)), "seq") == [6]


@pytest.mark.parametrize(
    "rule",
    [
        {"radius": 0},
        {"radius": float("nan")},
        {"lookback_seconds": 0},
        {"retention_seconds": 119},
    ],
)
def test_invalid_scoring_rules_raise_value_error(rule):
    with pytest.raises(ValueError):
        ScoringRules(**rule)
