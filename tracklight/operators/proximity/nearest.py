"""Nearest-neighbour search for each report."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructType

from tracklight.operators.proximity.blocks import (
    BlockPartitioner,
    SearchRadius,
    BlockBatch,
)
from tracklight.operators.proximity.tree import TreeLevel
from tracklight.rules import DEFAULT_RULES, ScoringRules


def with_nearest_neighbour(
    reports: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``nearest_seq``, ``nearest_train_id`` and ``distance``, all null for a report without neighbours.

    Ties on distance are broken by the latest arrival.
    """
    search_radius = SearchRadius(rules.radius)
    columns = reports.columns

    def process_batch(batch: BlockBatch) -> Iterator[pa.Table]:
        nearest, distance = (
            values[batch.probes] for values in _find_nearest(batch, search_radius)
        )
        match_indexes = pa.array(nearest, mask=nearest < 0)
        yield (
            batch.rows.select(columns)
            .take(batch.probes)
            .append_column("nearest_seq", batch.rows["seq"].take(match_indexes))
            .append_column(
                "nearest_train_id", batch.rows["train_id"].take(match_indexes)
            )
            .append_column("distance", pa.array(distance, mask=nearest < 0))
        )

    schema = (
        StructType(reports.schema.toNullable().fields)
        .add("nearest_seq", reports.schema["seq"].dataType)
        .add("nearest_train_id", StringType())
        .add("distance", DoubleType())
    )
    # Two representatives per point suffice: the latest train, and the previous one if the latest is the probe's own.
    return (
        BlockPartitioner(search_radius, rules.lookback_seconds, stand_ins=2)
        .layout(reports)
        .map(process_batch, schema)
    )


class _VisibilityIndex:
    """Sources encoded as time-ordered +1/-1 events, so a prefix sum counts those visible to a probe in a node."""

    def __init__(
        self, batch: BlockBatch, search_radius: SearchRadius, group_ids: np.ndarray
    ) -> None:
        sources = batch.sources()
        self.row = np.concatenate([sources, sources])
        self._step = np.repeat([1, -1], len(sources))
        stride = len(batch.probes) + 1
        event_keys = group_ids[self.row] * stride + np.concatenate(
            [batch.start[sources], batch.stop[sources]]
        )
        order = np.argsort(event_keys, kind="stable")
        # Event indexes follow the row indexes, so probes and events can share one set of coordinate arrays.
        self._first_event = len(batch.rows)
        row_indexes = np.concatenate([np.arange(len(batch.rows)), self.row])
        points = [axis[row_indexes] for axis in batch.points(search_radius)]
        self.level = TreeLevel(
            points,
            self._first_event + order,
            batch.block[self.row[order]],
            tiebreak=row_indexes,
        )
        probe_keys = group_ids[batch.probes] * stride + np.arange(len(batch.probes))
        self.position = np.searchsorted(event_keys[order], probe_keys, side="right")

    def visible(self) -> np.ndarray:
        deltas = self._step[self.level.rows - self._first_event]
        return np.concatenate([[0], np.cumsum(deltas)])[self.position]

    def source(self) -> np.ndarray:
        return self.row[self.level.rows[self.position] - self._first_event]

    def keep(self, entries: np.ndarray) -> None:
        self.position = self.position[entries]

    def descend(self) -> None:
        """Replace the entries with their children: all lower children first, then all upper children."""
        self.position = np.concatenate(self.level.positions_below(self.position))
        self.level = self.level.below


def _find_nearest(
    batch: BlockBatch, search_radius: SearchRadius
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's nearest row index (or -1) and distance, using branch and bound over source bounding boxes."""
    nearest = np.full(len(batch.rows), -1)
    bound = np.full(len(batch.rows), search_radius.radius)
    if len(batch.sources()) == 0:
        return nearest, bound
    all_trains = _VisibilityIndex(batch, search_radius, batch.block)
    same_train = _VisibilityIndex(batch, search_radius, batch.train)
    probe = batch.probes
    is_active = all_trains.visible() > same_train.visible()
    matches = []
    while is_active.any():
        entries = np.flatnonzero(is_active)
        all_trains.keep(entries)
        probe = probe[entries]
        level = all_trains.level
        node = level.node[all_trains.position]
        min_dist, max_dist = level.distance_range(probe, all_trains.position)
        np.minimum.at(bound, probe, max_dist)
        is_candidate = min_dist <= bound[probe]
        is_match = is_candidate & level.is_leaf[node]
        matches.append(
            (probe[is_match], all_trains.source()[is_match], min_dist[is_match])
        )

        to_expand = np.flatnonzero(is_candidate & ~is_match)
        all_trains.keep(to_expand)
        same_train.keep(entries[to_expand])
        all_trains.descend()
        same_train.descend()
        probe = np.tile(probe[to_expand], 2)
        is_active = all_trains.visible() > same_train.visible()
        # Sources at the same point are split by arrival, so prune the earlier half if the later half has a candidate.
        lower, upper = np.split(is_active, 2)
        lower &= ~(upper & level.is_point[node[to_expand]])
    for probe, source, distance in matches:
        is_nearest = distance == bound[probe]
        np.maximum.at(nearest, probe[is_nearest], source[is_nearest])
    return nearest, bound
