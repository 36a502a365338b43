"""Partitioning of reports into self-contained space-time blocks.

A block is a map tile during one period of arrival time. Each report is a *probe* (a neighbour query) in exactly one
block. It is a *source* (a candidate neighbour) in every block where it could match: the tiles within the radius and
the periods until it expires. A single shuffle therefore co-locates every probe with all of its neighbours, with a
replication factor of about 1.3.

When sustained traffic makes blocks too large for one task, the periods are shortened.

A block that would still be too large is split into slices, each with a bounded number of arrivals and expiries.
Ordering is irrelevant for sources that span a whole slice or period, so, depending on the query, they are
pre-aggregated into one weight per point, reduced to a few representatives, or sharded by train. If the distinct
points alone exceed a task's capacity, the tile size is reduced.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_max,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tracklight.functions.columns import floor_div
from tracklight.functions.time import HOUR, MICROS, period_index
from tracklight.operators.grouped import ROWS_PER_CALL, encode, map_groups
from tracklight.operators.lookup import Lookup
from tracklight.operators.ordered import KeyedOrder
from tracklight.session import estimate_num_partitions, get_rows_per_task
from tracklight.sources.folders import stored

# Tile indexes wrap around at this value on each axis. Distant tiles may then share a block, which is harmless.
_TILES_PER_AXIS = 1 << 20

# Minimum tile side, in radii. Smaller tiles mostly increase replication.
_MIN_TILE_RADII = 3

# Minimum period length, in lookback windows. Shorter periods mostly increase replication.
_MIN_PERIOD_LOOKBACKS = 1.5

# Search trees over this many arrivals use tens of megabytes of memory.
_ARRIVALS_PER_PART = 20_000

# A sketch that tracks this many blocks can only miss those with less than this fraction of the reports.
_SKETCHED_BLOCKS = 10_000
_MAX_UNDETECTED_FRACTION = 5 / _SKETCHED_BLOCKS

# Sentinel in epoch microseconds. Every report timestamp lies between -_MAX_TIME and _MAX_TIME.
_MAX_TIME = 1 << 62

_SLICE_KEYS = ("_tile", "_period", "_slice")


@dataclass(frozen=True)
class SearchRadius:
    """A Euclidean radius over a set of coordinate columns."""

    radius: float
    axes: tuple[str, ...] = ("lon", "lat")


class Extent(NamedTuple):
    """An upper bound on the report count, and the first and last arrival times of the probes."""

    rows: int
    first_arrival: int | None
    last_arrival: int | None


class SkewStats(NamedTuple):
    """Statistics from a single pass over the reports, used to choose skew mitigations."""

    rows: int
    rows_near_probes: int
    largest_block: int
    long_lived: int
    first_period: int
    last_period: int

    @classmethod
    def of(cls, metrics: Mapping[str, int | None]) -> SkewStats:
        return cls(*(metrics[name] or 0 for name in cls._fields))

    def with_sources(self, source_stats: SkewStats) -> SkewStats:
        """Merge in the statistics of non-probe reports, assuming that the largest blocks of both sets coincide."""
        return self._replace(
            rows=self.rows + source_stats.rows,
            largest_block=self.largest_block + source_stats.largest_block,
            long_lived=self.long_lived + source_stats.long_lived,
        )


class BlockBatch:
    """A batch of blocks within a task, or a chunk of such a batch, with each block's rows in arrival order.

    Probes are indexed in that order, and row ``i`` is visible to the probes in ``[start[i], stop[i])``: those in
    its block that arrive after it and before it expires. Only the distance and train predicates remain to be checked.
    """

    def __init__(
        self,
        rows: pa.Table,
        block: np.ndarray,
        period_seconds: int,
        asks: np.ndarray | None = None,
    ) -> None:
        self.rows = rows
        self.block = block
        self._period_seconds = period_seconds
        self._is_probe = self.column("_probe") if asks is None else asks
        self.probes = np.flatnonzero(self._is_probe)

    @cached_property
    def start(self) -> np.ndarray:
        return np.cumsum(self._is_probe)

    @cached_property
    def stop(self) -> np.ndarray:
        period_micros = self._period_seconds * MICROS
        period_start = self.column("_period") * period_micros

        def to_sort_key(name: str) -> np.ndarray:
            return self.block * (period_micros + 1) + np.clip(
                self.column(name) - period_start, 0, period_micros
            )

        return np.searchsorted(
            to_sort_key("_arrival")[self.probes], to_sort_key("_expiry")
        )

    def parts(
        self, settled: np.ndarray | None = None
    ) -> Iterator[tuple[BlockBatch, np.ndarray]]:
        """Yield successive chunks, each with the indexes of its rows in this batch.

        Each probe is evaluated in one chunk, which also holds the earlier, unexpired sources. Rows that the caller
        marks as ``settled`` before their chunk is built are not probed, and chunks without probes are skipped.
        """
        arrival = self.column("_arrival")
        expiry = self.column("_expiry")
        indexes, begin = np.arange(0), 0
        while begin < len(self.rows):
            unexpired = indexes[
                (self.block[indexes] == self.block[begin])
                & (expiry[indexes] > arrival[begin])
            ]
            # Adding at least as many new rows as are carried over keeps the total work linear.
            end = min(begin + max(_ARRIVALS_PER_PART, len(unexpired)), len(self.rows))
            indexes = np.concatenate([unexpired, np.arange(begin, end)])
            is_probe = self._is_probe[indexes] & (indexes >= begin)
            if settled is not None:
                is_probe &= ~settled[indexes]
            if is_probe.any():
                yield BlockBatch(
                    self.rows.take(indexes),
                    self.block[indexes],
                    self._period_seconds,
                    is_probe,
                ), indexes
            begin = end

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def points(self, search_radius: SearchRadius) -> list[np.ndarray]:
        return [self.column(axis) for axis in search_radius.axes]

    def sources(self, weight_col: str = "_weight") -> np.ndarray:
        """Return the indexes of rows that have a positive weight and are visible to at least one probe."""
        return np.flatnonzero((self.start < self.stop) & (self.column(weight_col) > 0))

    @cached_property
    def train(self) -> np.ndarray:
        """A dense integer code for each row's (block, train) pair."""
        codes, train_ids = encode(self.rows["train_id"])
        return encode(pa.chunked_array([self.block * len(train_ids) + codes]))[0]


@dataclass(frozen=True)
class BlockLayout:
    """Reports replicated to every block in which they are a probe or a source.

    When sources are reduced to representatives, ``members`` lists all trains in each ``_cohort``.
    """

    copies: DataFrame
    period_seconds: int
    members: DataFrame | None = None
    is_tiny: bool = False
    partitions: int | None = None

    @property
    def is_sharded(self) -> bool:
        """Whether some probes are replicated across shards, each holding the sources for a subset of the trains."""
        return "_shard" in self.copies.columns

    @property
    def keys(self) -> list[str]:
        return [*_SLICE_KEYS, "_shard"] if self.is_sharded else list(_SLICE_KEYS)

    def map(
        self, func: Callable[[BlockBatch], Iterable[pa.Table]], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each batch of blocks."""
        period_seconds = self.period_seconds

        def process_batch(table: pa.Table, block: np.ndarray) -> Iterator[pa.Table]:
            return _run_batch(func, BlockBatch(table, block, period_seconds))

        return map_groups(
            self.copies,
            self.keys,
            ["_arrival", "seq"],
            process_batch,
            schema,
            self.is_tiny,
            self.partitions,
        )


@dataclass(frozen=True)
class BlockPartitioner:
    """Partitions reports into space-time blocks.

    ``tile_radii`` is the side of a tile in radii. With ``None`` every period is one block that is never sliced,
    so the caller must have checked its size. Aggregated sources keep their train, their position and the ``traits``
    columns. Many trains at one point could still overload a task, which is prevented in one of three ways:

    - With ``pool_trains``, sources that span a whole slice keep their train only if it has a probe in that slice.
      This is sufficient for counting, and reduces a hot point to one row per slice.
    - With ``stand_ins``, only that many of the latest trains are carried forward for each of a few cohorts per point.
    - Otherwise the sources of an oversized slice are sharded by train, and its probes are replicated to every shard.

    Callers that depend on ``_period`` should set ``fixed_periods`` so that periods are never shortened.
    """

    reach: SearchRadius
    lookback_seconds: int
    period_seconds: int = HOUR
    tile_radii: int | None = 32
    traits: tuple[str, ...] = ()
    pool_trains: bool = False
    stand_ins: int = 0
    fixed_periods: bool = False

    def census_measures(self, is_probe: Column) -> dict[str, Column]:
        """Return aggregates for the probes' ``SkewStats``, to be collected as observed metrics on an existing pass.

        Observed metrics cannot be grouped, so a sketch estimates the largest block. This affects only task sizing.
        """
        first = when(is_probe, period_index("arrived_at", self.period_seconds))
        last = when(
            is_probe, floor_div(self._expiry() - 1, self.period_seconds * MICROS)
        )
        block_hash = when(is_probe, xxhash64(self._home_tile(), first))
        # Take the top two because non-probe rows share the null block, which may be the most frequent one.
        top_two = call_function(
            "approx_top_k", block_hash, lit(2), lit(_SKETCHED_BLOCKS)
        )
        return {
            "rows": count_if(is_probe),
            "rows_near_probes": count_if(is_probe),
            "largest_block": array_max(
                F.filter(top_two, lambda entry: entry["item"].isNotNull())["count"]
            ),
            "long_lived": count_if(last - first > 1),
            "first_period": F.min(first),
            "last_period": F.max(first),
        }

    def layout(
        self,
        reports: DataFrame,
        asks: Column | None = None,
        source_filter: Column | None = None,
        extent: Extent | None = None,
        census: SkewStats | None = None,
    ) -> BlockLayout:
        """Assign reports to blocks, with ``asks`` selecting the probes and ``source_filter`` the sources.

        No statistics are collected if ``extent`` shows that skew mitigation is unnecessary. If ``census`` provides
        the probe statistics from ``census_measures``, only the non-probe reports are profiled.
        """
        all_are_probes = asks is None
        asks = lit(True) if all_are_probes else asks
        rows = self._with_lifetimes(reports, asks, source_filter)
        rows_per_task = get_rows_per_task(reports.sparkSession)
        if extent is not None and extent.rows <= rows_per_task:
            first, last = (
                (arrival or 0) // (self.period_seconds * MICROS)
                for arrival in extent[1:]
            )
            if last - first <= 1:
                layout = self._copies(
                    rows,
                    SkewStats(extent.rows, extent.rows, extent.rows, 0, first, last),
                    False,
                )
                return replace(layout, is_tiny=extent.rows <= ROWS_PER_CALL)
        if census is None or census.rows * _MAX_UNDETECTED_FRACTION > rows_per_task:
            census = self._census(rows)
        elif not all_are_probes:
            census = census.with_sources(self._census(rows.filter(~col("_probe"))))
        is_skewed = census.largest_block > rows_per_task
        if is_skewed and (shortened := self._with_shorter_periods(rows, census)):
            partitioner, census = shortened
            layout = partitioner._copies(
                partitioner._with_lifetimes(reports, asks, source_filter), census, False
            )
        else:
            layout = (self._with_smaller_tiles(rows) if is_skewed else self)._copies(
                rows, census, is_skewed
            )
        row_count = layout.copies.count() if layout.is_sharded else census.rows
        return replace(
            layout, partitions=estimate_num_partitions(reports.sparkSession, row_count)
        )

    def _expiry(self) -> Column:
        return unix_micros("event_timestamp") + self.lookback_seconds * MICROS

    def _with_lifetimes(
        self, reports: DataFrame, asks: Column, source_filter: Column | None
    ) -> DataFrame:
        arrival = unix_micros("arrived_at")
        expiry = self._expiry()
        is_source = (
            expiry > arrival
            if source_filter is None
            else source_filter & (expiry > arrival)
        )
        last_instant = when(is_source, expiry - 1).otherwise(arrival)
        return reports.withColumns(
            {
                "_probe": asks,
                "_arrival": arrival,
                "_expiry": last_instant + 1,
                # _weight is added to every matching probe's count; _own_weight is subtracted for same-train probes.
                "_weight": is_source.cast("long"),
                "_own_weight": is_source.cast("long"),
                "_first": period_index("arrived_at", self.period_seconds),
                "_last": floor_div(last_instant, self.period_seconds * MICROS),
            }
        )

    def _tile_index(self, coordinate: Column) -> Column:
        return floor(coordinate / (self.tile_radii * self.reach.radius))

    def _home_tile(self) -> Column:
        if self.tile_radii is None:
            return lit(0)
        return _tile_id([self._tile_index(col(axis)) for axis in self.reach.axes])

    def _census(self, rows: DataFrame) -> SkewStats:
        block_stats = rows.groupBy(self._home_tile().alias("_tile"), "_first").agg(
            count("*").alias("rows"),
            count_if(col("_last") - col("_first") > 1).alias("long_lived"),
            bool_or("_probe").alias("asks"),
        )
        probe_period = when(col("asks"), col("_first"))
        totals = block_stats.agg(
            F.sum("rows").alias("rows"),
            F.sum(when(col("asks"), col("rows"))).alias("rows_near_probes"),
            F.max("rows").alias("largest_block"),
            F.sum("long_lived").alias("long_lived"),
            F.min(probe_period).alias("first_period"),
            F.max(probe_period).alias("last_period"),
        ).first()
        return SkewStats.of(totals.asDict())

    def _with_shorter_periods(
        self, rows: DataFrame, census: SkewStats
    ) -> tuple[BlockPartitioner, SkewStats] | None:
        """Return a partitioner with periods short enough for every block to fit a task, and its statistics, or None."""
        rows_per_task = get_rows_per_task(rows.sparkSession)
        # Reserve half of a task's capacity for uneven traffic and for sources from earlier periods.
        target_seconds = (
            self.period_seconds * rows_per_task // (2 * census.largest_block)
        )
        seconds = max(
            target_seconds, math.ceil(_MIN_PERIOD_LOOKBACKS * self.lookback_seconds)
        )
        ratio = self.period_seconds / seconds
        if (
            self.fixed_periods
            or self.tile_radii is None
            or census.largest_block > ratio * rows_per_task
        ):
            return None
        first, last = (
            floor_div(instant, seconds * MICROS)
            for instant in (col("_arrival"), col("_expiry") - 1)
        )
        # Sources that expire beyond this cap are already counted in census.long_lived.
        periods = explode(sequence(first, least(last, first + math.ceil(2 * ratio))))
        blocks = rows.select(
            self._home_tile().alias("_tile"), periods.alias("_period")
        ).groupBy("_tile", "_period")
        max_block_size = blocks.count().agg(F.max("count")).first()[0] or 0
        if max_block_size > rows_per_task:
            return None
        return replace(self, period_seconds=seconds), census._replace(
            largest_block=max_block_size,
            first_period=census.first_period * self.period_seconds // seconds,
            last_period=((census.last_period + 1) * self.period_seconds - 1) // seconds,
        )

    def _with_smaller_tiles(self, rows: DataFrame) -> BlockPartitioner:
        """Return a partitioner with tiles sized so that their distinct points per lookback roughly fit one task."""
        if self.tile_radii is None:
            return self
        tile_windows = rows.groupBy(
            self._home_tile(), period_index("arrived_at", self.lookback_seconds)
        )
        point_counts = tile_windows.agg(
            approx_count_distinct(xxhash64(*self.reach.axes), rsd=0.2).alias("points")
        )
        target_radii = (
            self.tile_radii
            * get_rows_per_task(rows.sparkSession)
            // point_counts.agg(F.max("points")).first()[0]
        )
        return replace(
            self, tile_radii=max(_MIN_TILE_RADII, min(self.tile_radii, target_radii))
        )

    def _copies(
        self, rows: DataFrame, census: SkewStats, is_skewed: bool
    ) -> BlockLayout:
        """Replicate each row to every (``_tile``, ``_period``, ``_slice``) in which it is a probe or a source."""
        clamped_bounds = {
            "_first": greatest("_first", lit(census.first_period - 1)),
            "_last": least("_last", lit(census.last_period + 1)),
        }
        # A few far-future reports can be replicated to every period; many must be pre-aggregated.
        needs_preaggregation = (
            census.long_lived * (census.last_period - census.first_period + 2)
            > census.rows
        )
        copies = (
            self._copy_to_tiles(rows)
            .filter(col("_probe") | (col("_weight") > 0))
            .withColumns(clamped_bounds)
        )
        if needs_preaggregation:
            copies = self._sum_into_steps(
                copies, self._carried(copies, ["_tile"]), ["_tile"], "_period"
            )
        else:
            copies = _replicate_to_steps(copies, "_period")
        copies = copies.filter(
            col("_period").between(census.first_period, census.last_period)
        )
        if census.rows > max(
            2 * census.rows_near_probes, get_rows_per_task(rows.sparkSession)
        ):
            probe_blocks = rows.filter("_probe").select(
                self._home_tile().alias("_tile"), col("_first").alias("_period")
            )
            copies = Lookup(probe_blocks.distinct()).join(
                copies, ["_tile", "_period"], "left_semi"
            )
        if self.tile_radii is not None and (is_skewed or needs_preaggregation):
            return self._copy_to_slices(copies)
        return BlockLayout(copies.withColumn("_slice", lit(0)), self.period_seconds)

    def _copy_to_tiles(self, rows: DataFrame) -> DataFrame:
        if self.tile_radii is None:
            return rows.withColumn("_tile", self._home_tile())
        halo = self.reach.radius * 1.000001
        indexes = [f"_tile_{axis}" for axis in self.reach.axes]
        for axis, index in zip(self.reach.axes, indexes):
            tile_range = sequence(
                self._tile_index(col(axis) - halo), self._tile_index(col(axis) + halo)
            )
            rows = rows.withColumn(index, explode(tile_range))
        tile = _tile_id([col(index) for index in indexes])
        return rows.withColumns(
            {"_tile": tile, "_probe": col("_probe") & (tile == self._home_tile())}
        ).drop(*indexes)

    def _copy_to_slices(self, copies: DataFrame) -> BlockLayout:
        """Split blocks into slices. At equal times expiries sort first; a hash orders sources without a ``seq``."""
        block_keys = ["_tile", "_period"]

        def build_sort_key(is_arrival: Column) -> dict[str, Column]:
            time = when(is_arrival, col("_arrival")).otherwise(col("_expiry"))
            return {
                "_time": time,
                "_is_arrival": is_arrival,
                "seq": col("seq"),
                "_hash": F.hash(*copies.columns),
            }

        sort_key = build_sort_key(col("_is_arrival"))
        events = copies.withColumn(
            "_is_arrival", explode(lit([True, False]))
        ).withColumns(sort_key)
        order = KeyedOrder(events, block_keys, list(sort_key))
        arrival_key, expiry_key = (
            list(build_sort_key(lit(is_arrival)).values())
            for is_arrival in (True, False)
        )
        sliced = order.with_slices(copies, _first=arrival_key, _last=expiry_key).fillna(
            0, ["_first", "_last"]
        )
        if not order.is_sliced:
            return BlockLayout(
                _replicate_to_steps(sliced, "_slice"), self.period_seconds
            )
        carryover = self._carried(sliced, block_keys)
        if self.stand_ins:
            members = _assign_cohorts(carryover, self._site(block_keys))
            copies = _carry_sources_forward(
                sliced,
                carryover,
                [_select_cohort_representatives(members, self.stand_ins)],
                "_slice",
            )
            return BlockLayout(copies, self.period_seconds, members)
        copies = self._sum_into_steps(sliced, carryover, block_keys, "_slice")
        return BlockLayout(
            copies if self.pool_trains else _shard_by_train(copies), self.period_seconds
        )

    def _site(self, keys: Sequence[str]) -> list[str]:
        return [*keys, *self.reach.axes, *self.traits]

    def _carried(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate and materialize the sources that remain active beyond their arrival period or slice."""
        carryover = rows.filter(col("_first") < col("_last"))
        return stored(
            _sum_sources(
                carryover, [*self._site(keys), "train_id", "_first", "_last", "_expiry"]
            )
        )

    def _sum_into_steps(
        self, rows: DataFrame, carryover: DataFrame, keys: Sequence[str], step_col: str
    ) -> DataFrame:
        """Replicate rows like ``_replicate_to_steps``, pre-aggregating sources in each step that they fully span."""
        first = col("_first")
        last = col("_last")
        site_keys = self._site(keys)
        long_lived = carryover.filter(last - first > 1)
        intermediate = []
        if not self.pool_trains:
            exploded = long_lived.withColumn(
                step_col, explode(sequence(first + 1, last - 1))
            )
            intermediate.append(
                _sum_sources(exploded, [*site_keys, "train_id", step_col])
            )
        elif not long_lived.isEmpty():
            probe_steps = (
                rows.filter("_probe").select(*keys, "train_id", first).distinct()
            )
            probe_lookup = Lookup(
                probe_steps.groupBy(*keys, "train_id").agg(
                    collect_list(first).alias("_probed")
                )
            )
            spanned_steps = F.filter(
                "_probed", lambda step: (first < step) & (step < last)
            )
            same_train = probe_lookup.join(
                long_lived, [*keys, "train_id"], "inner"
            ).withColumn(step_col, explode(spanned_steps))
            intermediate.append(
                _sum_sources(
                    same_train.withColumn("_weight", lit(0)),
                    [*site_keys, "train_id", step_col],
                )
            )
            intermediate.append(_pool_sources(long_lived, site_keys, step_col))
        return _carry_sources_forward(rows, carryover, intermediate, step_col)


def _replicate_to_steps(rows: DataFrame, step_col: str) -> DataFrame:
    """Replicate each row to the periods or slices ``_first`` to ``_last``. It remains a probe only in the first."""
    first, last = col("_first"), col("_last")
    copies = rows.filter(first <= last).withColumn(
        step_col, explode(sequence(first, last))
    )
    return copies.withColumn("_probe", col("_probe") & (col(step_col) == first)).drop(
        "_first", "_last"
    )


def _carry_sources_forward(
    rows: DataFrame,
    carryover: DataFrame,
    intermediate: Sequence[DataFrame],
    step_col: str,
) -> DataFrame:
    """Union the rows in their first step, the carryover sources in their last, and the intermediate-step sources."""
    copies = rows.filter(col("_first") <= col("_last")).withColumn(
        step_col, col("_first")
    )
    for sources in (carryover.withColumn(step_col, col("_last")), *intermediate):
        copies = copies.unionByName(
            sources.withColumn("_probe", lit(False)), allowMissingColumns=True
        )
    return copies.drop("_first", "_last")


def _assign_cohorts(carryover: DataFrame, site_keys: Sequence[str]) -> DataFrame:
    """Decompose the slices that each source fully spans into dyadic intervals (aligned, with power-of-two lengths).

    Sources that share a site and interval form a cohort. Per length, a source is in at most two, and a slice in one.
    """
    begin = col("_first") + 1
    end = col("_last")
    length = col("_length")
    low = ceil(begin / length)
    high = floor(end / length)
    intervals = array_compact(
        array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    )
    members = (
        carryover.filter(begin < end)
        .withColumn(
            "_length", explode(sequence(lit(0), F.length(F.bin(end - begin)) - 1))
        )
        .withColumn("_length", F.pow(2, length).cast("int"))
        .withColumn("_from", explode(when(low < high, intervals)))
        .withColumn("_from", (col("_from") * length).cast("int"))
    )
    cohort_keys = [*site_keys, "_from", "_length"]
    return _sum_sources(members, [*cohort_keys, "train_id"]).withColumn(
        "_cohort", struct(*cohort_keys)
    )


def _select_cohort_representatives(members: DataFrame, limit: int) -> DataFrame:
    """Select the latest ``limit`` trains in each cohort and replicate them to every slice in its interval."""
    rank = row_number().over(
        Window.partitionBy("_cohort").orderBy(desc("_arrival"), desc("seq"))
    )
    latest = members.withColumn("_place", rank).filter(col("_place") <= limit)
    slices = sequence("_from", col("_from") + col("_length") - 1)
    return latest.withColumn("_slice", explode(slices)).drop(
        "_place", "_from", "_length"
    )


def _shard_by_train(copies: DataFrame) -> DataFrame:
    """Hash-partition the sources of each oversized slice by train, and replicate its probes to every shard."""
    copies = stored(copies)
    required_shards = ceil(
        count_if(~col("_probe")) / get_rows_per_task(copies.sparkSession)
    )
    oversized = Lookup(
        copies.groupBy(*_SLICE_KEYS)
        .agg(required_shards.alias("_shards"))
        .filter(col("_shards") > 1)
    )
    if oversized.table.isEmpty():
        return copies
    num_shards = coalesce("_shards", lit(1))
    train_shard = pmod(xxhash64("train_id"), num_shards)
    shard_ids = when(col("_probe"), sequence(lit(0), num_shards - 1)).otherwise(
        array(train_shard)
    )
    weights = {
        name: when(col("_shard") == train_shard, col(name)).otherwise(0)
        for name in ("_weight", "_own_weight")
    }
    return (
        oversized.join(copies, _SLICE_KEYS)
        .withColumn("_shard", explode(shard_ids))
        .withColumns(weights)
        .drop("_shards")
    )


def _run_batch(
    func: Callable[[BlockBatch], Iterable[pa.Table]], batch: BlockBatch
) -> Iterator[pa.Table]:
    if len(batch.probes) == 0:
        return
    # Extreme but finite coordinates overflow to an infinite distance, which gives the correct result.
    with np.errstate(over="ignore"):
        yield from func(batch)


def _tile_id(indexes: Sequence[Column]) -> Column:
    tile_id = lit(0)
    for index in indexes:
        tile_id = tile_id * _TILES_PER_AXIS + pmod(index, lit(_TILES_PER_AXIS))
    return tile_id


def _sum_sources(sources: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group into one weighted source with the arrival time and ``seq`` of its latest report."""
    aggregates = {
        "_weight": F.sum("_weight"),
        "_own_weight": F.sum("_own_weight"),
        "_expiry": F.max("_expiry"),
        "_latest": F.max(struct("_arrival", "seq")),
    }
    summed = sources.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items() if name not in keys)
    )
    return summed.select("*", "_latest.*").drop("_latest")


def _pool_sources(
    long_lived: DataFrame, site_keys: Sequence[str], step_col: str
) -> DataFrame:
    """Aggregate across trains into one source per site and step, using a running sum of weight deltas."""

    def make_delta(step: Column, amount: Column) -> Column:
        return struct(step.alias("_from"), amount.alias("_change"))

    weight = col("_weight")
    endpoints = array(
        make_delta(col("_first") + 1, weight), make_delta(col("_last"), -weight)
    )
    deltas = (
        long_lived.select(*site_keys, inline(endpoints))
        .groupBy(*site_keys, "_from")
        .agg(F.sum("_change").alias("_change"))
    )
    window = Window.partitionBy(*site_keys).orderBy("_from")
    totals = deltas.withColumns(
        {"_weight": F.sum("_change").over(window), "_until": lead("_from").over(window)}
    )
    return totals.filter(weight > 0).select(
        *site_keys,
        weight,
        explode(sequence("_from", col("_until") - 1)).alias(step_col),
        lit(0).alias("_own_weight"),
        lit(-_MAX_TIME).alias("_arrival"),
        lit(_MAX_TIME).alias("_expiry"),
    )
