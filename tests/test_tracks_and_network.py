"""Test the track and graph queries against reference implementations of their algorithms."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import run_sql
from tests.frames import make_df, in_order, collect_rows, staging, collect_values
from tracklight.operators.network import compute_stop_pagerank
from tracklight.plans import maps, service, service_sql
from tracklight.session import ROWS_PER_TASK_KEY


@pytest.fixture(scope="module", params=[200_000, 16], ids=["within_tasks", "by_joins"])
def session(request, spark):
    """Return a session whose row limit either fits any track or graph in one task or forces distributed iteration."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_KEY, request.param)
    return session


@pytest.fixture(scope="module")
def tracks(metro):
    points_by_train = defaultdict(dict)
    for row in sorted(metro.staged_positions):
        if (
            row.train_id
            and None not in row[6:]
            and abs(row.final_lat) <= 90
            and abs(row.final_lon) <= 180
        ):
            points_by_train[row.train_id][row.event_timestamp] = row
    return {
        train_id: [row for _, row in sorted(points_by_time.items())]
        for train_id, points_by_time in points_by_train.items()
    }


def _offset(row, start_row, end_row):
    point, start, end = (
        complex(report.final_lon, report.final_lat)
        for report in (row, start_row, end_row)
    )
    fraction = (
        0 if start == end else min(1, max(0, ((point - start) / (end - start)).real))
    )
    return round(abs(point - start - fraction * (end - start)), 12)


def _simplify(track):
    farthest = max(
        track[1:-1], key=lambda row: _offset(row, track[0], track[-1]), default=None
    )
    if farthest is None or _offset(farthest, track[0], track[-1]) <= 0.0005:
        return {track[0].seq, track[-1].seq}
    split_index = track.index(farthest)
    return _simplify(track[: split_index + 1]) | _simplify(track[split_index:])


def test_simplified_tracks_match_douglas_peucker(session, tracks, odd_dir):
    expected = sorted(seq for track in tracks.values() for seq in _simplify(track))
    assert collect_values(maps.track_simplify(session, odd_dir), "seq") == expected


def _distance_metres(a, b):
    def to_unit_vector(row):
        lat = math.radians(row.final_lat)
        lon = math.radians(row.final_lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371000 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)


def test_geojson_features_preserve_all_points_exactly(either_session, tracks, odd_dir):
    rows = maps.train_tracks_geojson(either_session, odd_dir).toArrow().to_pylist()
    features = {row["train_id"]: row for row in rows}
    assert features.keys() == {
        train_id for train_id, track in tracks.items() if len(track) > 1
    }
    for train_id, row in features.items():
        track = tracks[train_id]
        geometry = {
            "type": "LineString",
            "coordinates": [[point.final_lon, point.final_lat] for point in track],
        }
        assert json.loads(row["feature"]) == {
            "type": "Feature",
            "properties": {"train_id": train_id},
            "geometry": geometry,
        }
        assert row["point_count"] == len(track)
        assert (row["started_at"], row["ended_at"]) == (
            track[0].event_timestamp,
            track[-1].event_timestamp,
        )
        assert row["length_m"] == pytest.approx(
            sum(map(_distance_metres, track, track[1:])), abs=1e-4
        )


@pytest.fixture(scope="module")
def segments(odd_dir):
    rows = run_sql(service_sql.SEGMENT_TRAVEL_TIMES, odd_dir).to_pylist()
    return {(row["from_stop_id"], row["to_stop_id"]): row for row in rows}


def test_shortest_paths_match_floyd_warshall(session, segments, odd_dir):
    min_costs = {
        pair: (row["median_seconds"], 1)
        for pair, row in segments.items()
        if row["hop_count"] >= 2
    }
    stops = {stop for pair in min_costs for stop in pair}
    for via in stops:
        for start, end in [
            (a, b)
            for a in stops
            for b in stops
            if a != b and (a, via) in min_costs and (via, b) in min_costs
        ]:
            via_cost = tuple(
                a + b for a, b in zip(min_costs[start, via], min_costs[via, end])
            )
            min_costs[start, end] = min(min_costs.get((start, end), via_cost), via_cost)
    expected = in_order((*pair, *cost) for pair, cost in min_costs.items())
    assert collect_rows(service.network_travel_times(session, odd_dir)) == expected


def _page_rank(hop_counts):
    """Compute reference PageRank values by solving the linear system for the stationary distribution."""
    stops = sorted({stop for edge in hop_counts for stop in edge})
    weights = np.array(
        [[hop_counts.get((start, end), 0) for end in stops] for start in stops],
        dtype=float,
    )
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(stops)) - 0.85 * transition_matrix.T,
        np.full(len(stops), 0.15 / len(stops)),
    )
    return list(
        zip(
            stops,
            weights.sum(axis=0),
            weights.sum(axis=1),
            (pytest.approx(rank, rel=1e-9) for rank in ranks),
        )
    )


def test_pagerank_matches_stationary_distribution(spark, segments, odd_dir):
    expected = _page_rank({edge: row["hop_count"] for edge, row in segments.items()})
    assert collect_rows(service.stop_flow_rank(spark, odd_dir)) == expected


def test_pagerank_handles_dangling_nodes_and_disconnected_components(session):
    hop_counts = {(f"feeder{n}", "hub"): n + 1 for n in range(16)}
    hop_counts |= {("hub", "left"): 3, ("hub", "right"): 1, ("x", "y"): 2}
    hops_df = make_df(
        session,
        Counter(hop_counts).elements(),
        "from_stop_id string, to_stop_id string",
    )
    assert collect_rows(compute_stop_pagerank(hops_df)) == _page_rank(hop_counts)
