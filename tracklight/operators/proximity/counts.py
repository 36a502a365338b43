"""Counts of neighbouring reports and distinct nearby trains for each report."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when
from pyspark.sql.types import LongType, StructField, StructType

from tracklight.functions.geometry import chord_length, is_valid_coordinate, unit_vector
from tracklight.operators.proximity.blocks import (
    BlockPartitioner,
    SkewStats,
    Extent,
    BlockLayout,
    SearchRadius,
    BlockBatch,
)
from tracklight.operators.proximity.tree import (
    DepthFirstTraversal,
    TreeLevel,
    Spans,
    coverage,
    spans_within,
)
from tracklight.rules import DEFAULT_RULES, ScoringRules

# Upper bound on the ground distance spanned by one planar degree.
_METRES_PER_DEGREE = 111_200


def with_proximity_count(
    reports: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
    asks: Column | None = None,
    source_filter: Column | None = None,
    extent: Extent | None = None,
    census: SkewStats | None = None,
) -> DataFrame:
    """Add ``proximity_count``, the exact number of neighbouring reports (not distinct trains).

    Only reports matching ``asks`` are returned, and only those matching ``source_filter`` are counted.
    """
    radii = {"proximity_count": SearchRadius(rules.radius)}
    return with_counts_by_radius(
        reports,
        radii,
        rules.lookback_seconds,
        asks,
        source_filter,
        extent=extent,
        census=census,
    )


def census_measures(
    asks: Column, rules: ScoringRules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return the aggregates for the ``SkewStats`` passed to ``with_proximity_count`` under the same rules."""
    return BlockPartitioner(
        SearchRadius(rules.radius), rules.lookback_seconds
    ).census_measures(asks)


def with_counts_by_radius(
    reports: DataFrame,
    radii: Mapping[str, SearchRadius],
    lookback_seconds: int,
    asks: Column | None = None,
    source_filter: Column | None = None,
    widest: SearchRadius | None = None,
    extent: Extent | None = None,
    census: SkewStats | None = None,
) -> DataFrame:
    """Add a count column per named radius in a single shuffle. ``widest`` must cover all radii if their axes differ."""
    widest = widest or max(
        radii.values(), key=lambda search_radius: search_radius.radius
    )

    def compute_counts(batch: BlockBatch) -> list[np.ndarray]:
        return [
            count_neighbours(batch, search_radius) for search_radius in radii.values()
        ]

    other_axes = {
        axis for search_radius in radii.values() for axis in search_radius.axes
    } - set(widest.axes)
    partitioner = BlockPartitioner(
        widest, lookback_seconds, traits=tuple(sorted(other_axes)), pool_trains=True
    )
    return _with_measures(
        reports,
        partitioner.layout(reports, asks, source_filter, extent, census),
        list(radii),
        compute_counts,
    )


def with_nearby_trains(
    reports: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``proximity_count`` and ``nearby_trains``, the exact number of distinct trains among the neighbours."""
    search_radius = SearchRadius(rules.radius)

    def compute_counts(batch: BlockBatch) -> list[np.ndarray]:
        same_train = _count_same_train(batch, search_radius)
        return [
            _count_all(batch, search_radius) - same_train,
            _count_distinct_trains(batch, search_radius) - (same_train > 0),
        ]

    layout = BlockPartitioner(search_radius, rules.lookback_seconds).layout(reports)
    return _with_measures(
        reports, layout, ["proximity_count", "nearby_trains"], compute_counts
    )


def with_great_circle_count(
    reports: DataFrame, metres: float, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``metre_count`` (great-circle distance) and ``degree_count`` (planar distance).

    Reports with out-of-range coordinates cannot be projected onto the sphere and are dropped.
    """
    axes = ("_sphere_x", "_sphere_y", "_sphere_z")
    projected = reports.filter(is_valid_coordinate("lon", "lat")).withColumns(
        dict(zip(axes, unit_vector("lon", "lat")))
    )
    radii = {
        "degree_count": SearchRadius(rules.radius),
        "metre_count": SearchRadius(chord_length(metres), axes),
    }
    widest = SearchRadius(
        chord_length(max(metres, rules.radius * _METRES_PER_DEGREE)), axes
    )
    return with_counts_by_radius(
        projected, radii, rules.lookback_seconds, widest=widest
    ).drop(*axes)


def with_proximity_estimate(
    reports: DataFrame, tolerance: float = 0.0005, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``proximity_estimate``, bounded by the exact counts at ``radius - tolerance`` and ``radius + tolerance``.

    Positions are snapped to a grid whose cell diagonal is less than the tolerance. This bounds the number of
    distinct points within the radius, so the cost per report is independent of traffic density.
    """
    cell_size = tolerance / 1.5

    def snap_to_grid(name: str) -> Column:
        value = col(name)
        return when(F.abs(value) < 1e9, rint(value / cell_size) * cell_size).otherwise(
            value
        )

    axes = ("_lattice_lon", "_lattice_lat")
    snapped = reports.withColumns(
        {axes[0]: snap_to_grid("lon"), axes[1]: snap_to_grid("lat")}
    )
    radii = {"proximity_estimate": SearchRadius(rules.radius, axes)}
    return with_counts_by_radius(snapped, radii, rules.lookback_seconds).drop(*axes)


def count_neighbours(batch: BlockBatch, search_radius: SearchRadius) -> np.ndarray:
    """Return the neighbour count for each row in the batch, or 0 for non-probe rows."""
    return _count_all(batch, search_radius) - _count_same_train(batch, search_radius)


def get_visible_spans(
    batch: BlockBatch, search_radius: SearchRadius
) -> tuple[TreeLevel, Spans]:
    """Return the root level, with one node of probes per block, and the span of probes each source is visible to."""
    sources = batch.sources()
    root = TreeLevel(
        batch.points(search_radius), batch.probes, batch.block[batch.probes]
    )
    return root, Spans(sources, batch.start[sources], batch.stop[sources])


def sum_span_weights(
    batch: BlockBatch,
    level_spans: Iterable[tuple[TreeLevel, Spans]],
    weight: np.ndarray | None = None,
) -> np.ndarray:
    """Return the total weight of the spans covering each row in the batch."""
    total = np.zeros(len(batch.rows), dtype=np.int64)
    for level, spans in level_spans:
        total[level.rows] += coverage(level, spans, weight)
    return total


def _with_measures(
    reports: DataFrame,
    layout: BlockLayout,
    names: list[str],
    compute_measures: Callable[[BlockBatch], list[np.ndarray]],
) -> DataFrame:
    """Append measure columns, summed across shards. Probe columns pass through the task to avoid a join back."""
    columns = reports.columns

    def process_batch(batch: BlockBatch) -> Iterator[pa.Table]:
        for chunk, _ in batch.parts():
            result = chunk.rows.select(columns).take(chunk.probes)
            for name, values in zip(names, compute_measures(chunk)):
                result = result.append_column(name, pa.array(values[chunk.probes]))
            yield result

    schema = StructType(
        [
            *reports.schema.toNullable(),
            *(StructField(name, LongType()) for name in names),
        ]
    )
    measured = layout.map(process_batch, schema)
    if layout.is_sharded:
        return measured.groupBy(*columns).agg(
            *(F.sum(name).alias(name) for name in names)
        )
    return measured


def _count_all(batch: BlockBatch, search_radius: SearchRadius) -> np.ndarray:
    return sum_span_weights(
        batch,
        spans_within(*get_visible_spans(batch, search_radius), search_radius.radius),
        batch.column("_weight"),
    )


def _count_same_train(batch: BlockBatch, search_radius: SearchRadius) -> np.ndarray:
    """Return the contribution of each probe's own train to ``_count_all``, using one root node per train."""
    train_order = np.argsort(batch.train[batch.probes], kind="stable")
    probes = batch.probes[train_order]
    stride = len(probes) + 1
    probe_keys = batch.train[probes] * stride + train_order
    sources = batch.sources("_own_weight")
    train_offset = batch.train[sources] * stride
    start, stop = (
        np.searchsorted(probe_keys, train_offset + bound[sources])
        for bound in (batch.start, batch.stop)
    )
    root = TreeLevel(batch.points(search_radius), probes, batch.train[probes])
    return sum_span_weights(
        batch,
        spans_within(root, Spans(sources, start, stop), search_radius.radius),
        batch.column("_own_weight"),
    )


def _count_distinct_trains(
    batch: BlockBatch, search_radius: SearchRadius
) -> np.ndarray:
    """Count the distinct visible trains within the radius of each probe, including its own train.

    A train is counted over the union of its spans at the first node that none of its reports only partially covers.
    """

    def iter_resolved_spans() -> Iterator[tuple[TreeLevel, Spans]]:
        traversal = DepthFirstTraversal(*get_visible_spans(batch, search_radius))
        for level, spans in traversal:
            min_dist, max_dist = level.distance_range(spans.source, spans.start)
            partial = spans.where(
                (min_dist <= search_radius.radius) & (max_dist > search_radius.radius)
            )
            covering = _merge_spans_by_train(
                spans.where(max_dist <= search_radius.radius),
                batch.train,
                len(level.rows) + 1,
            )
            covering_keys, partial_keys = (
                level.node[subset.start] * len(batch.rows) + batch.train[subset.source]
                for subset in (covering, partial)
            )
            is_unresolved = np.isin(covering_keys, partial_keys)
            yield level, covering.where(~is_unresolved)
            traversal.split(level, partial.plus(covering.where(is_unresolved)))

    return sum_span_weights(batch, iter_resolved_spans())


def _merge_spans_by_train(spans: Spans, train: np.ndarray, stride: int) -> Spans:
    """Merge the overlapping spans of each train. Each merged span keeps the source of its first span."""
    if len(spans.source) == 0:
        return spans
    spans = spans.where(np.argsort(train[spans.source] * stride + spans.start))
    offset = train[spans.source] * stride
    running_max_stop = np.maximum.accumulate(offset + spans.stop)
    first = np.flatnonzero(
        np.concatenate([[True], (offset + spans.start)[1:] >= running_max_stop[:-1]])
    )
    return Spans(
        spans.source[first], spans.start[first], np.maximum.reduceat(spans.stop, first)
    )
