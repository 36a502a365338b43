"""A bounding-box tree that preserves the time order of the points in each node.

The points of all nodes share one array. A split stably partitions it, moving the lower half of every node to the
front and the upper half to the back, as in a wavelet matrix (Claude, Navarro and Ordonez, 2015). A time range
within a node therefore stays contiguous in both children and can be located with one prefix sum. A node whose
box is entirely inside or outside the search radius is accepted or pruned in one step, regardless of its size.

Every rounding step in the distance calculation is monotonic, so box tests agree exactly with per-point tests.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tracklight.operators.grouped import expand_ranges, run_starts

# Spans up to this length are cheaper to test point by point than to split further.
SHORT_SPAN = 8
# Limits memory use: every span in a batch may be short, and each of its points is then stored in about a dozen arrays.
_MAX_POINTS_PER_BATCH = 500_000


class Spans(NamedTuple):
    """For each ``source`` row, an index range ``[start, stop)`` over the points of one node."""

    source: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def where(self, selector: np.ndarray) -> Spans:
        selector = np.flatnonzero(selector) if selector.dtype == bool else selector
        return Spans(self.source[selector], self.start[selector], self.stop[selector])

    def plus(self, other: Spans) -> Spans:
        return Spans(*(np.concatenate(pair) for pair in zip(self, other)))

    def singles(self) -> Spans:
        """Expand into one span per point."""
        span_index, position = expand_ranges(self.start, self.stop)
        return Spans(self.source[span_index], position, position + 1)


def euclidean_norm(offsets: Sequence[np.ndarray]) -> np.ndarray:
    return np.sqrt(sum(offset * offset for offset in offsets))


class TreeLevel:
    """All nodes at one depth. ``rows`` holds the point indices in this level's order; equal ``labels`` form a node.

    Nodes split along their widest axis. A node whose points coincide splits on ``tiebreak``, if provided.
    """

    def __init__(
        self,
        points: Sequence[np.ndarray],
        rows: np.ndarray,
        labels: np.ndarray,
        tiebreak: np.ndarray | None = None,
    ) -> None:
        self.rows = rows
        self._points = points
        self._tiebreak = tiebreak
        is_node_start = run_starts(labels)
        self.node = np.cumsum(is_node_start) - 1
        node_offsets = np.flatnonzero(is_node_start)
        self._values = [
            axis[rows] for axis in (points if tiebreak is None else [*points, tiebreak])
        ]
        self._low = np.array(
            [np.minimum.reduceat(axis, node_offsets) for axis in self._values],
            dtype=float,
        )
        self._high = np.array(
            [np.maximum.reduceat(axis, node_offsets) for axis in self._values],
            dtype=float,
        )
        self.is_point = (self._low == self._high)[: len(points)].all(axis=0)
        self.is_leaf = (self._low == self._high).all(axis=0)

    def distance_range(
        self, row: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max distance from each ``row`` to the bounding box of the node containing ``position``."""
        node = self.node[position]
        near_offsets, far_offsets = [], []
        for axis, low, high in zip(self._points, self._low, self._high):
            value = axis[row]
            below = low[node] - value
            above = value - high[node]
            near_offsets.append(np.maximum(np.maximum(below, above), 0.0))
            far_offsets.append(np.minimum(below, above))
        return euclidean_norm(near_offsets), euclidean_norm(far_offsets)

    def distance(self, row: np.ndarray, position: np.ndarray) -> np.ndarray:
        return euclidean_norm(
            [
                axis[row] - values[position]
                for axis, values in zip(self._points, self._values)
            ]
        )

    @cached_property
    def _is_lower(self) -> np.ndarray:
        extent = (self._high - self._low)[: len(self._points)]
        split_axis = np.where(
            self.is_point, len(self._values) - 1, extent.argmax(axis=0)
        )
        low, high = (
            np.take_along_axis(bound, split_axis[None], 0)[0]
            for bound in (self._low, self._high)
        )
        midpoint = np.minimum(low / 2 + high / 2, np.nextafter(high, -np.inf))
        return (
            np.choose(split_axis[self.node], self._values)
            <= np.maximum(midpoint, low)[self.node]
        )

    @cached_property
    def _lower_before(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self._is_lower)])

    @cached_property
    def below(self) -> TreeLevel:
        """The level containing the children of this level's nodes."""
        order = np.concatenate(
            [np.flatnonzero(self._is_lower), np.flatnonzero(~self._is_lower)]
        )
        return TreeLevel(
            self._points,
            self.rows[order],
            (2 * self.node + self._is_lower)[order],
            self._tiebreak,
        )

    def positions_below(self, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map a position in this level to its positions in the node's lower and upper children."""
        lower = self._lower_before[position]
        return lower, self._lower_before[-1] + position - lower


class DepthFirstTraversal:
    """A depth-first tree traversal that processes spans in batches of bounded size."""

    def __init__(self, root: TreeLevel, spans: Spans) -> None:
        self._pending = [(root, spans.where(spans.start < spans.stop))]

    def __iter__(self) -> Iterator[tuple[TreeLevel, Spans]]:
        while self._pending:
            yield self._pending.pop()

    def split(self, level: TreeLevel, spans: Spans) -> None:
        """Schedule both halves of ``spans`` for the next level. Spans of the same node always share a batch."""
        if len(spans.source) == 0:
            return
        starts = level.positions_below(spans.start)
        stops = level.positions_below(spans.stop)
        lower, upper = (
            Spans(spans.source, start, stop).where(start < stop)
            for start, stop in zip(starts, stops)
        )
        fits_one_batch = (
            len(lower.source) + len(upper.source)
        ) * SHORT_SPAN <= _MAX_POINTS_PER_BATCH
        self._pending += [
            (level.below, batch)
            for batch in ([lower.plus(upper)] if fits_one_batch else [lower, upper])
        ]


def spans_within(
    root: TreeLevel, spans: Spans, radius: float
) -> Iterator[tuple[TreeLevel, Spans]]:
    """Narrow each span to the points within ``radius`` of its source, covering each matching point exactly once."""
    traversal = DepthFirstTraversal(root, spans)
    for level, spans in traversal:
        min_distance, max_distance = level.distance_range(spans.source, spans.start)
        is_inside = max_distance <= radius
        crosses_boundary = ~is_inside & (min_distance <= radius)
        is_short = spans.stop - spans.start <= SHORT_SPAN
        points = spans.where(crosses_boundary & is_short).singles()
        yield level, spans.where(is_inside).plus(
            points.where(level.distance(points.source, points.start) <= radius)
        )
        traversal.split(level, spans.where(crosses_boundary & ~is_short))


def coverage(
    level: TreeLevel, spans: Spans, source_weights: np.ndarray | None = None
) -> np.ndarray:
    """Count the spans covering each position of a level, or sum their ``source_weights`` if provided."""
    span_weights = None if source_weights is None else source_weights[spans.source]
    num_bins = len(level.rows) + 1
    deltas = np.bincount(spans.start, span_weights, num_bins) - np.bincount(
        spans.stop, span_weights, num_bins
    )
    return np.cumsum(deltas[:-1]).astype(np.int64)
