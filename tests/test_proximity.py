"""Test the proximity operators against a brute-force pairwise matrix on edge-case traffic scenarios."""

from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, datetime
from itertools import compress, groupby

import numpy as np
import pytest
from tests.frames import at, make_report, collect_rows, staging
from tracklight.operators.components import find_component_roots
from tracklight.operators.proximity.counts import with_proximity_estimate
from tracklight.operators.validation import get_valid_reports
from tracklight.rules import ScoringRules

RULES = ScoringRules(radius=0.004, lookback_seconds=90)
ROWS = 700


def _generate_traffic(
    train_ids, time_spread, coord_spread, clock_errors=(0,), pitch=1e-9
):
    """Generate random reports around the origin, where four tiles meet, and across a period boundary."""
    rng = random.Random(11)
    for seq in rng.sample(range(10 * ROWS), ROWS):
        arrival = 2400 + rng.randint(-time_spread, time_spread)
        lat, lon = (
            round(rng.uniform(-coord_spread, coord_spread) / pitch) * pitch
            for _ in range(2)
        )
        event_time = at(arrival + rng.choice(clock_errors))
        yield make_report(
            seq,
            arrival,
            f"T{rng.choice(train_ids)}",
            event_timestamp=event_time,
            final_lat=lat,
            final_lon=lon,
        )


TRAFFIC_SCENARIOS = {
    "one_point": list(_generate_traffic(range(200), 200, 0.0)),
    "one_instant": list(_generate_traffic(range(50), 0, 0.005)),
    "one_train_mostly": list(_generate_traffic([0] * 40 + [1, 2], 100, 0.004)),
    "a_lattice_of_the_radius": list(
        _generate_traffic(range(9), 300, 0.008, pitch=0.004)
    ),
    "wrong_clocks": list(
        _generate_traffic(
            range(30), 20_000, 0.006, clock_errors=(-90, -89, 0, 5000, 10**9)
        )
    ),
}


def _brute_force_neighbours(reports, radius, lookback):
    """Return the reports in arrival order, their adjacency matrix and their pairwise distance matrix."""
    reports = sorted(reports, key=lambda row: (row.arrived_at, row.seq))
    x, y, train_ids = (
        np.array([getattr(row, name) for row in reports])
        for name in ("final_lon", "final_lat", "train_id")
    )
    arrival_times = np.array([row.arrived_at.timestamp() for row in reports])
    event_times = np.array([row.event_timestamp.timestamp() for row in reports])
    with np.errstate(over="ignore"):
        distances = np.sqrt((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2)
    is_neighbour = np.tril(
        (distances <= radius)
        & (train_ids[:, None] != train_ids)
        & (event_times > arrival_times[:, None] - lookback),
        -1,
    )
    return reports, is_neighbour, distances


def _expected_neighbour_counts(reports, is_neighbour, _):
    return zip((row.seq for row in reports), is_neighbour.sum(axis=1))


def _expected_train_counts(reports, is_neighbour, _):
    for row, mask in zip(reports, is_neighbour):
        yield row.seq, mask.sum(), len(
            {neighbour.train_id for neighbour in compress(reports, mask)}
        )


def _expected_nearest(reports, is_neighbour, distances):
    for row, mask, row_distances in zip(reports, is_neighbour, distances):
        nearest_index = min(
            reversed(np.flatnonzero(mask)), key=row_distances.__getitem__, default=None
        )
        yield row.seq, None if nearest_index is None else reports[nearest_index].seq


def _expected_contact_pairs(reports, is_neighbour, _):
    contact_counts = Counter(
        tuple(sorted(reports[index].train_id for index in edge))
        for edge in np.argwhere(is_neighbour)
    )
    return [(*pair, count) for pair, count in contact_counts.items()]


def _expected_catches(reports, is_neighbour, _):
    for _, game_reports in groupby(
        enumerate(reports), key=lambda entry: entry[1].arrived_at.timestamp() // 3600
    ):
        holders = set()
        holder_mask = np.zeros(len(reports), dtype=bool)
        for index, row in game_reports:
            starts_game = not holders and is_neighbour[index].sum() >= 2
            if row.train_id not in holders and (
                starts_game or (is_neighbour[index] & holder_mask).any()
            ):
                holders.add(row.train_id)
                yield row.seq, starts_game
            holder_mask[index] = row.train_id in holders


def _expected_clusters(reports, is_neighbour, _):
    train_ids = sorted({row.train_id for row in reports})
    train_indices = np.searchsorted(train_ids, [row.train_id for row in reports])
    window_starts = np.array(
        [row.arrived_at.timestamp() // 600 * 600 for row in reports]
    )
    for start in np.unique(window_starts):
        edges = train_indices[
            np.array(np.nonzero(is_neighbour & (window_starts == start)[:, None]))
        ]
        roots = find_component_roots(len(train_ids), *edges)
        yield from (
            (datetime.fromtimestamp(start, UTC), train_ids[n], train_ids[roots[n]])
            for n in np.unique(edges)
        )


def _assert_within_bounds(reports, estimates):
    sorted_reports, inner_neighbours, _ = _brute_force_neighbours(reports, 0.0022, 120)
    _, outer_neighbours, _ = _brute_force_neighbours(reports, 0.0032, 120)
    assert len(estimates) == len(sorted_reports)
    estimated_counts = np.array([estimates[row.seq] for row in sorted_reports])
    assert (inner_neighbours.sum(axis=1) <= estimated_counts).all() and (
        estimated_counts <= outer_neighbours.sum(axis=1)
    ).all()


def test_estimates_are_within_bounds_in_dense_traffic(spark):
    estimates_df = with_proximity_estimate(
        get_valid_reports(staging(spark, TRAFFIC_SCENARIOS["one_instant"]))
    )
    _assert_within_bounds(
        TRAFFIC_SCENARIOS["one_instant"],
        dict(collect_rows(estimates_df, "seq", "proximity_estimate")),
    )
