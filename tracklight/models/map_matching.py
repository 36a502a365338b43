"""Map-matches train positions to the track network with a hidden Markov model (Newson and Krumm, 2009).

A point's hidden state is the line it lies on. Emission probability decreases with distance from the line, and
transition probability decreases as the distance along the line diverges from the distance between the two points.
This distinguishes the two directions of a route, and lines that share a trunk. Changing lines has a fixed cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    log1p,
    pmod,
    row_number,
    struct,
    unix_micros,
    xxhash64,
)

from tracklight.functions.geometry import (
    EARTH_RADIUS_M,
    great_circle_metres,
    unit_vector,
)
from tracklight.functions.time import MICROS
from tracklight.operators.grouped import encode, expand_ranges, map_groups, run_starts
from tracklight.operators.lookup import Lookup
from tracklight.operators.ordered import KeyedOrder
from tracklight.operators.shapes import build_line_segments
from tracklight.operators.snapping import (
    CELL,
    distinct_points,
    segments_by_cell,
    with_cell,
    with_closest_point,
)
from tracklight.operators.tracks import POINT_COLUMNS, Tracks
from tracklight.session import run_in_parallel
from tracklight.sources.folders import checkpoint

# Costs are negative log-likelihoods.
_POSITION_NOISE_M = 40.0
_PROGRESS_NOISE_M = 300.0
_LINE_CHANGE_COST = 12.0
# Cap same-line transition costs, so a point that jumps to its stop cannot force a line change.
_MAX_TRANSITION_COST = 4.0
# After a longer gap between reports, the previous position no longer constrains the next one.
_MAX_TRANSITION_SECONDS = 600

# Costs are summed as fixed-point integers, so results do not depend on summation order. Where lines overlap,
# ties are broken by a small penalty based on the rank of the line's id, then by an even smaller hash term.
_COST_UNITS = 1 << 35
_TIE_BREAK_UNITS = 1 << 14
_INFINITE_COST = 1 << 61

_MATCH_COLUMNS = ("seq", "shape_id", "snap_lon", "snap_lat", "along_m", "offset_m")
# The columns needed to compute a transition cost.
_TRANSITION_COLUMNS = ("time", "x", "y", "z", "shape_id", "along_m")
_SLICE_KEYS = ["train_id", "_slice"]


def filter_unscheduled_reports(staging: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the reports of trains that are not in the timetable."""
    return Lookup(trips.select(col("trip_id").alias("train_id")).distinct()).join(
        staging, ["train_id"], "left_anti"
    )


def match_tracks(
    staging: DataFrame, shapes: DataFrame, search_radius: float = 0.003
) -> DataFrame:
    """Return each track point with its most likely line, its snapped position, and its ``offset_m`` from there.

    Points with no line within ``search_radius`` degrees stay unmatched and are skipped during decoding. A track
    too long for one task is decoded in slices, which gives the same path as decoding it whole.
    """
    segments = build_line_segments(shapes).withColumn("cell_size", lit(search_radius))
    points, segment_index = run_in_parallel(
        staging.sparkSession,
        lambda: checkpoint(Tracks(staging).points.select(*POINT_COLUMNS)),
        lambda: Lookup(segments_by_cell(segments)),
    )
    states = _find_candidate_states(points, segment_index, search_radius)
    order = KeyedOrder(states, ["train_id"], ["time"])
    sliced = order.reusable(order.with_slices(states, _slice=["time"]))
    if order.is_sliced:
        sliced = _resolve_slice_boundaries(sliced)

    def decode_paths(table: pa.Table, track_ids: np.ndarray) -> Iterator[pa.Table]:
        yield table.select(_MATCH_COLUMNS).take(
            _Trellis(table, track_ids).cheapest_path()
        )

    schema = states.select(*_MATCH_COLUMNS).schema
    matches = map_groups(
        sliced.fillna(0, ["_slice"]),
        _SLICE_KEYS,
        ["time", "shape_id"],
        decode_paths,
        schema,
    )
    return points.join(matches, "seq", "left").withColumn(
        "matched", col("shape_id").isNotNull()
    )


def _find_candidate_states(
    points: DataFrame, segment_index: Lookup, search_radius: float
) -> DataFrame:
    """Project each point onto every line within the search radius and compute the emission cost."""
    lon, lat, x, y, distance = map(col, ("lon", "lat", "x", "y", "distance"))

    def join_nearby_segments(df: DataFrame, *extra_keys: str) -> DataFrame:
        return with_closest_point(
            segment_index.join(
                with_cell(df, lit(search_radius)), [*extra_keys, *CELL], "inner"
            )
        )

    per_line = join_nearby_segments(distinct_points(points, ["lon", "lat"])).groupBy(
        lon, lat, "shape_id"
    )
    within_radius = per_line.agg(F.min(distance).alias("least")).filter(
        col("least") <= search_radius
    )
    projections = (
        join_nearby_segments(within_radius, "shape_id")
        .filter(distance == col("least"))
        .groupBy(lon, lat, "shape_id")
        .agg(F.min(struct("start_m", "x1", "y1", x, y)).alias("place"))
        .select("*", "place.*")
        .select(
            lon,
            lat,
            "shape_id",
            x.alias("snap_lon"),
            y.alias("snap_lat"),
            (col("start_m") + great_circle_metres(col("x1"), col("y1"), x, y)).alias(
                "along_m"
            ),
            great_circle_metres(lon, lat, x, y).alias("offset_m"),
            row_number()
            .over(Window.partitionBy(lon, lat).orderBy("shape_id"))
            .cast("long")
            .alias("line_no"),
        )
    )
    xyz_cols = [
        (axis * EARTH_RADIUS_M).alias(name)
        for name, axis in zip("xyz", unit_vector(lon, lat))
    ]
    states = Lookup(projections).join(points, ["lon", "lat"], "inner")
    cost = F.round(
        log1p((col("offset_m") / _POSITION_NOISE_M) ** 2) * _COST_UNITS
    ).cast("long")
    tie_break = col("line_no") * _TIE_BREAK_UNITS + pmod(
        xxhash64("seq", "shape_id"), _TIE_BREAK_UNITS
    )
    cost = (cost + tie_break).alias("cost")
    return states.select(
        "train_id",
        unix_micros("event_timestamp").alias("time"),
        *xyz_cols,
        cost,
        *_MATCH_COLUMNS,
    )


def _resolve_slice_boundaries(states: DataFrame) -> DataFrame:
    """Keep only the state on the track's optimal path at the first and last point of every slice.

    Computes the minimum cost of each (entry, exit) state pair per slice, then finds the best path through these few
    pairs for each track. With both boundary states fixed, each slice can be decoded independently.
    """

    def compute_slice_costs(
        table: pa.Table, track_ids: np.ndarray
    ) -> Iterator[pa.Table]:
        entry_rows, exit_rows, cost = _Trellis(table, track_ids).crossings()
        structs = table.select(_TRANSITION_COLUMNS).to_struct_array()
        keys = {name: table[name].take(exit_rows) for name in _SLICE_KEYS}
        yield pa.table(
            keys
            | {
                "entry": structs.take(entry_rows),
                "exit": structs.take(exit_rows),
                "cost": cost,
            }
        )

    def select_boundaries(table: pa.Table, track_ids: np.ndarray) -> Iterator[pa.Table]:
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(track_ids)), len(table)]
        ):
            yield _find_min_cost_path(table[start:stop])

    boundary_cols = (
        struct(*_TRANSITION_COLUMNS).alias(name) for name in ("entry", "exit")
    )
    schema = states.select(*_SLICE_KEYS, *boundary_cols, "cost").schema.toNullable()
    costs = map_groups(
        states.dropna(subset="_slice"),
        _SLICE_KEYS,
        ["time", "shape_id"],
        compute_slice_costs,
        schema,
    )
    optimal = Lookup(
        map_groups(
            costs, ["train_id"], ["_slice", "entry", "exit"], select_boundaries, schema
        ).drop("cost")
    )

    def is_excluded(end: str) -> Column:
        return (
            (col("time") == col(end)["time"])
            & (col("shape_id") != col(end)["shape_id"])
        ).eqNullSafe(True)

    return (
        optimal.join(states, _SLICE_KEYS)
        .filter(~is_excluded("entry") & ~is_excluded("exit"))
        .select(*states.columns)
    )


class _TransitionCosts:
    """Computes transition costs between states, identified by row index."""

    def __init__(self, states: pa.Table) -> None:
        self._time = states["time"].to_numpy()
        self._along = states["along_m"].to_numpy()
        self._place = [states[axis].to_numpy() for axis in "xyz"]
        self._line = encode(states["shape_id"])[0]

    def follows_silence(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        return self._time[dst] - self._time[src] > _MAX_TRANSITION_SECONDS * MICROS

    def cost(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        distance = np.sqrt(sum((axis[dst] - axis[src]) ** 2 for axis in self._place))
        progress_error = (
            np.abs(self._along[dst] - self._along[src] - distance) / _PROGRESS_NOISE_M
        )
        is_same_line = self._line[dst] == self._line[src]
        cost = np.where(
            is_same_line,
            np.fmin(progress_error, _MAX_TRANSITION_COST),
            _LINE_CHANGE_COST,
        )
        return np.rint(cost * _COST_UNITS).astype(np.int64) * ~self.follows_silence(
            src, dst
        )


class _Trellis:
    """Viterbi trellis for a batch of tracks. Each step is vectorised across all tracks."""

    def __init__(self, states: pa.Table, track_ids: np.ndarray) -> None:
        self._steps = _TransitionCosts(states)
        self._own_cost = states["cost"].to_numpy()
        self._first = np.flatnonzero(run_starts(states["seq"].to_numpy()))
        self._stop = np.append(self._first[1:], len(states))
        self._starts_track = run_starts(track_ids[self._first])

    def cheapest_path(self) -> np.ndarray:
        """Return the row index of each point's state on the Viterbi path."""
        is_leg_start = self._starts_track | self._steps.follows_silence(
            np.roll(self._first, 1), self._first
        )
        cost = self._own_cost.copy()
        backpointers = np.full(len(self._own_cost), -1)
        for dst, dst_idx, src, transition_cost in self._walk(is_leg_start):
            total = cost[src] + transition_cost
            best = _argmin_per_group(total, dst_idx)
            cost[dst] += total[best]
            backpointers[dst] = src[best]
        leg_idx, final_rows = self._states_of(np.append(is_leg_start[1:], True))
        path = [final_rows[_argmin_per_group(cost[final_rows], leg_idx)]]
        while len(path[-1]):
            predecessors = backpointers[path[-1]]
            path.append(predecessors[predecessors >= 0])
        return np.concatenate(path)

    def crossings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (entry row, exit row, minimum path cost) for each pair of a track's first and last states."""
        entry_start = self._first[self._starts_track]
        entry_stop = self._stop[self._starts_track]
        track_idx, entry_rows = self._states_of(self._starts_track)
        cost = np.full(
            (len(self._own_cost), (entry_stop - entry_start).max()), _INFINITE_COST
        )
        cost[entry_rows, entry_rows - entry_start[track_idx]] = self._own_cost[
            entry_rows
        ]
        for dst, dst_idx, src, transition_cost in self._walk(self._starts_track):
            min_cost = np.minimum.reduceat(
                cost[src] + transition_cost[:, None],
                np.flatnonzero(run_starts(dst_idx)),
            )
            cost[dst] = min_cost + self._own_cost[dst, None]
        track_idx, exit_rows = self._states_of(np.append(self._starts_track[1:], True))
        exit_idx, entry_rows = expand_ranges(
            entry_start[track_idx], entry_stop[track_idx]
        )
        return (
            entry_rows,
            exit_rows[exit_idx],
            cost[exit_rows[exit_idx], entry_rows - entry_start[track_idx[exit_idx]]],
        )

    def _states_of(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return expand_ranges(self._first[points], self._stop[points])

    def _walk(
        self, is_start: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Iterate forward through the trellis from the points flagged in ``is_start``.

        Each step yields the destination rows and, per transition, its index into them, its source row and its cost.
        """
        points = np.flatnonzero(is_start)
        is_end = np.append(is_start[1:], True)
        while len(points := points[~is_end[points]] + 1):
            point_idx, dst = self._states_of(points)
            dst_idx, src = self._states_of(points[point_idx] - 1)
            yield dst, dst_idx, src, self._steps.cost(src, dst[dst_idx])


def _find_min_cost_path(slice_costs: pa.Table) -> pa.Table:
    """Select one (entry, exit) pair per slice of a track, minimising the total cost within and between slices."""
    boundary_states = pa.concat_tables(
        pa.Table.from_struct_array(slice_costs[end]) for end in ("entry", "exit")
    )
    transitions = _TransitionCosts(boundary_states)
    cost = slice_costs["cost"].to_numpy().copy()
    slices = np.split(
        np.arange(len(cost)),
        np.flatnonzero(run_starts(slice_costs["_slice"].to_numpy()))[1:],
    )
    backpointers = np.full(len(cost), -1)
    for src, dst in pairwise(slices):
        total = (
            cost[src]
            - cost[src].min()
            + transitions.cost(len(cost) + src, dst[:, None])
        )
        cost[dst] += total.min(axis=1)
        backpointers[dst] = src[total.argmin(axis=1)]
    path = [slices[-1][cost[slices[-1]].argmin()]]
    while backpointers[path[-1]] >= 0:
        path.append(backpointers[path[-1]])
    return slice_costs.take(path)


def _argmin_per_group(cost: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost in each contiguous group, taking the first on ties."""
    min_cost = np.minimum.reduceat(cost, np.flatnonzero(run_starts(group_ids)))
    min_indices = np.flatnonzero(cost == min_cost[group_ids])
    return min_indices[run_starts(group_ids[min_indices])]
