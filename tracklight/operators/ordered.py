"""Window functions that stay parallel when partition keys are skewed.

A standard window sends all rows of a key to one task. ``KeyedOrder`` samples the rows first and range-partitions
each skewed key into slices. Windows then run per slice, and one summary row per slice propagates the previous
row or the running total across slice boundaries. Results are exact regardless of the sample, and when no key is
skewed the plan is a standard window.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lag,
    lit,
    max_by,
    rand,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tracklight.functions.columns import as_column, evaluate_once
from tracklight.functions.time import seconds_between
from tracklight.operators.lookup import Lookup
from tracklight.session import get_rows_per_task
from tracklight.sources.folders import checkpoint, checkpoint_with_metrics

_SAMPLES_PER_SLICE = 32
_MAX_SLICES_PER_KEY = 32768
# Smaller slices do not justify the overhead of a separate task.
_MIN_SLICE_ROWS = 5000

_instance_counter = itertools.count()


class RunningAggregate(NamedTuple):
    """A cumulative aggregate up to and including the current row, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b))


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max, greatest)


def with_bucket_index(
    rows: DataFrame, name: str, value: Column, bounds: Column, max_bound_count: int
) -> DataFrame:
    """Add the number of elements <= ``value`` in the sorted array ``bounds``, using binary search in generated code."""
    rows = rows.withColumn(name, lit(0))
    for bit in reversed(range(max_bound_count.bit_length())):
        probe = col(name) + (1 << bit)
        rows = rows.withColumn(
            name,
            when(try_element_at(bounds, probe) <= value, probe).otherwise(col(name)),
        )
    return rows.withColumn(name, evaluate_once(col(name)))


def _sort_key(columns: Sequence[Column | str]) -> Column:
    return struct(
        *(as_column(column).alias(f"by{index}") for index, column in enumerate(columns))
    )


class KeyedOrder:
    """Skew-aware window operations, partitioned by ``keys`` and sorted ascending by the ``order`` columns.

    ``sample_source`` only needs to approximate the distribution of the rows passed to the methods, so it can be a
    cheaper upstream DataFrame. Without ``keys``, all rows form one sequence, which is sliced to use every core.
    Sampling is skipped when ``row_count`` is known and small. Chained method calls share one shuffle; their
    results may include a helper column whose name starts with an underscore.
    """

    def __init__(
        self,
        sample_source: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        self._slice = f"_slice{next(_instance_counter)}"
        self._cuts: Lookup | None = None
        self._most_cuts = 0
        spark = sample_source.sparkSession
        rows_per_slice = get_rows_per_task(spark)
        if not keys:
            row_count = sample_source.count() if row_count is None else row_count
            rows_per_core = row_count // spark.sparkContext.defaultParallelism
            rows_per_slice = min(rows_per_slice, max(rows_per_core, _MIN_SLICE_ROWS))
        if row_count is None or row_count > rows_per_slice:
            self._find_cuts(sample_source, rows_per_slice)

    @property
    def is_sliced(self) -> bool:
        return self._cuts is not None

    def reusable(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` to avoid expensive recomputation if the other methods will read them more than once."""
        return checkpoint(rows) if self.is_sliced else rows

    def with_previous(
        self, rows: DataFrame, columns: Sequence[str], name: str = "previous"
    ) -> DataFrame:
        """Add a struct of the preceding row's ``columns``, which is null for the first row of a key."""
        value = struct(*columns)
        rows = self._sliced(rows)
        lagged = rows.withColumn(name, lag(value).over(self._within_slice()))
        if not self.is_sliced:
            return lagged
        last_rows = self._per_slice(
            rows, max_by(value, _sort_key(self._order)).alias("_carried")
        )
        carryover = last_rows.withColumn(
            "_carried", lag("_carried").over(self._across_slices())
        )
        return (
            self._carry(lagged, carryover)
            .withColumn(name, coalesce(name, "_carried"))
            .drop("_carried")
        )

    def with_running(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates over the current row and all preceding rows with the same key."""
        rows = self._sliced(rows)
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partials = rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in aggregates.items()
            }
        )
        if not self.is_sliced:
            return partials
        prior_slices = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        subtotals = self._per_slice(
            rows,
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()),
        )
        prior_totals = struct(
            *(
                agg.aggregate(col(name)).over(prior_slices).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carryover = subtotals.select(
            "_key", self._slice, prior_totals.alias("_carried")
        )
        combined = {
            name: agg.combine(col("_carried")[name], col(name))
            for name, agg in aggregates.items()
        }
        return self._carry(partials, carryover).withColumns(combined).drop("_carried")

    def with_run_starts(
        self, rows: DataFrame, same: Sequence[str], max_gap_seconds: int | None = None
    ) -> DataFrame:
        """Add ``starts_run``, true on a key's first row, on a change in any ``same`` column, or after a time gap.

        A gap must exceed ``max_gap_seconds`` and is measured on the first order column, which must then be a timestamp.
        """
        time_col = self._order[0]
        rows = self.with_previous(rows, [time_col, *same], "_last")
        previous = col("_last")
        continues_run = previous.isNotNull()
        for name in same:
            continues_run &= previous[name].eqNullSafe(col(name))
        if max_gap_seconds is not None:
            continues_run &= (
                seconds_between(previous[time_col], time_col) <= max_gap_seconds
            )
        return rows.withColumn("starts_run", ~continues_run).drop("_last")

    def with_runs(
        self, rows: DataFrame, same: Sequence[str], max_gap_seconds: int | None = None
    ) -> DataFrame:
        """Add ``starts_run`` and ``run_no``, which numbers the runs of each key from 1."""
        flagged = self.with_run_starts(rows, same, max_gap_seconds)
        return self.with_running(
            flagged, run_no=running_sum(col("starts_run").cast("long"))
        )

    def with_slices(
        self, rows: DataFrame, **sort_keys: Sequence[Column | str]
    ) -> DataFrame:
        """Add a slice index column for each entry in ``sort_keys``. The index is null for unsliced keys."""
        if self._cuts is None:
            return rows.withColumns({name: lit(None).cast("int") for name in sort_keys})
        # Without keys the hash is a constant, which Catalyst would fold, leaving a nested-loop join.
        key_hash = self._key_hash() if self._keys else evaluate_once(self._key_hash())
        rows = self._cuts.join(rows.withColumn("_key_hash", key_hash), ["_key_hash"])
        for name, sort_cols in sort_keys.items():
            rows = with_bucket_index(
                rows, name, _sort_key(sort_cols), col("_cuts"), self._most_cuts
            )
            rows = rows.withColumn(name, when(col("_cuts").isNotNull(), col(name)))
        return rows.drop("_key_hash", "_cuts")

    def _find_cuts(self, rows: DataFrame, rows_per_slice: int) -> None:
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sort_keys = rows.select(
            self._key_hash().alias("_key_hash"), _sort_key(self._order).alias("place")
        )
        sample, metrics = checkpoint_with_metrics(
            sort_keys.sample(samples_per_slice / rows_per_slice, seed=1),
            rows=count("*"),
        )
        skewed_keys = (
            sample.groupBy("_key_hash").count().filter(col("count") > samples_per_slice)
        )
        largest_group = (
            skewed_keys.orderBy(desc("count")).first()
            if metrics["rows"] > samples_per_slice
            else None
        )
        if largest_group is None:
            return
        # Downsample to cap the samples collected per key. Beyond the cap, slices grow in size rather than in number.
        downsampled = sample.join(skewed_keys, "_key_hash").filter(
            rand(seed=2) * col("count") < samples_per_slice * _MAX_SLICES_PER_KEY
        )
        bounds = F.filter(
            sort_array(collect_list("place")),
            lambda _, index: index % samples_per_slice == samples_per_slice - 1,
        )
        self._cuts = Lookup(downsampled.groupBy("_key_hash").agg(bounds.alias("_cuts")))
        self._most_cuts = min(
            math.ceil(largest_group["count"] / samples_per_slice), _MAX_SLICES_PER_KEY
        )

    def _key_hash(self) -> Column:
        """Hash the key columns. Collisions are harmless: colliding keys only share slice boundaries."""
        return xxhash64(lit(0), *self._keys)

    def _key(self) -> Column:
        """Pack the key columns into a struct to use as a null-safe join key."""
        return struct(lit(0).alias("_any"), *self._keys)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        if not self.is_sliced or self._slice in rows.columns:
            return rows
        return self.with_slices(rows, **{self._slice: self._order})

    def _within_slice(self) -> WindowSpec:
        partition_cols = [*self._keys, self._slice] if self.is_sliced else self._keys
        return Window.partitionBy(*partition_cols).orderBy(*self._order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy("_key").orderBy(self._slice)

    def _per_slice(self, rows: DataFrame, *agg_exprs: Column) -> DataFrame:
        sliced = rows.filter(col(self._slice).isNotNull())
        summary = sliced.groupBy(*self._keys, self._slice).agg(*agg_exprs)
        return summary.withColumn("_key", self._key()).drop(*self._keys)

    def _carry(self, rows: DataFrame, carryover: DataFrame) -> DataFrame:
        return (
            Lookup(carryover)
            .join(rows.withColumn("_key", self._key()), ["_key", self._slice])
            .drop("_key")
        )


def with_global_rank(rows: DataFrame, order_col: str) -> DataFrame:
    """Add ``standing``, the SQL ``RANK`` by descending ``order_col``, without sorting all rows in one task."""
    rows = checkpoint(rows.withColumn("_deficit", -col(order_col)))
    value_counts, metrics = checkpoint_with_metrics(
        rows.groupBy("_deficit").agg(count("*").alias("_tied")), rows=count("*")
    )
    running_counts = KeyedOrder(
        value_counts, [], ["_deficit"], metrics["rows"]
    ).with_running(value_counts, _through=running_sum("_tied"))
    ranks = running_counts.select(
        "_deficit", (col("_through") - col("_tied") + 1).alias("standing")
    )
    return Lookup(ranks).join(rows, ["_deficit"]).drop("_deficit")
