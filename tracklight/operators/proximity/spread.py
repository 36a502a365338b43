"""Simulate how the potato propagates between trains through successive contacts.

Each UTC hour is one game, started by its first crowded report. A train catches the potato at its first report
that has a neighbouring report sent by a holder at or after that holder's own catch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    when,
)

from tracklight.functions.scores import is_crowded
from tracklight.functions.time import HOUR, period_index, seconds_between
from tracklight.operators.grouped import run_starts
from tracklight.operators.lookup import Lookup
from tracklight.operators.proximity.blocks import (
    BlockPartitioner,
    BlockLayout,
    SearchRadius,
    BlockBatch,
)
from tracklight.operators.proximity.counts import (
    count_neighbours,
    sum_span_weights,
    get_visible_spans,
    with_proximity_count,
)
from tracklight.operators.proximity.tree import spans_within
from tracklight.rules import MIN_CROWD_SIZE, DEFAULT_RULES, ScoringRules
from tracklight.schemas import ARRIVAL_ORDER, PROXIMITY_FIELDS
from tracklight.session import run_in_parallel, get_rows_per_task
from tracklight.sources.folders import IterationCheckpointer, stored

_CATCH_FIELDS = ["game", "train_id", "arrived_at", "seq"]
_CATCH_SCHEMA = (
    "game long, train_id string, arrived_at timestamp, seq long, starter boolean"
)


def simulate_potato_spread(
    reports: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per hour and train that catches the potato, identifying the report at which it does.

    If the largest game plus all reports dated over an hour ahead fits in one task, each game runs in a single task.
    """
    reports = reports.select(*PROXIMITY_FIELDS).withColumn(
        "game", period_index("arrived_at", HOUR)
    )
    is_far_future = seconds_between("arrived_at", "event_timestamp") > HOUR
    game_sizes = reports.groupBy("game").agg(
        count("*").alias("own"), count_if(is_far_future).alias("far_ahead")
    )
    max_game_rows = game_sizes.agg(F.max("own") + F.sum("far_ahead")).first()[0] or 0
    simulate = (
        _simulate_within_tasks
        if max_game_rows <= get_rows_per_task(reports.sparkSession)
        else _simulate_in_passes
    )
    return simulate(reports, rules).select(
        timestamp_seconds(col("game") * HOUR).alias("hour_start"),
        "train_id",
        col("seq").alias("caught_seq"),
        col("arrived_at").alias("caught_at"),
        "starter",
    )


def _simulate_within_tasks(reports: DataFrame, rules: ScoringRules) -> DataFrame:
    search_radius = SearchRadius(rules.radius)

    def simulate(batch: BlockBatch) -> Iterator[pa.Table]:
        start_rows = _find_first_crowded_rows(batch, search_radius)
        yield _build_catch_table(batch, start_rows, starter=True)
        yield _build_catch_table(
            batch,
            _propagate(batch, search_radius, _mask_rows_onward(batch, start_rows)),
            starter=False,
        )

    return (
        BlockPartitioner(search_radius, rules.lookback_seconds, tile_radii=None)
        .layout(reports)
        .map(simulate, _CATCH_SCHEMA)
    )


def _simulate_in_passes(reports: DataFrame, rules: ScoringRules) -> DataFrame:
    """Iterate to convergence, propagating fully within each block and then keeping each train's earliest catch.

    Blocks are materialised once. A pass reprocesses only those where an updated catch has made a source a holder.
    """
    spark = reports.sparkSession
    search_radius = SearchRadius(rules.radius)

    def propagate_batch(batch: BlockBatch) -> Iterator[pa.Table]:
        yield _build_catch_table(
            batch,
            _propagate(batch, search_radius, batch.column("holding")),
            starter=False,
        )

    checkpointer = IterationCheckpointer(spark, "potato")
    updated_game = when(col("moved"), col("game"))
    range_metrics = {"first": F.min(updated_game), "last": F.max(updated_game)}
    (holders, active_range), (layout, source_bounds) = run_in_parallel(
        spark,
        lambda: checkpointer.advance(
            _find_initial_holders(reports, rules), **range_metrics
        ),
        lambda: _materialise_blocks(reports, rules),
    )
    join_keys = ["_period", "train_id"]
    catch = col("catch")
    while active_range["first"] is not None:
        is_active = col("_period").between(active_range["first"], active_range["last"])
        catch_lookup = Lookup(
            holders.withColumnRenamed("game", "_period").filter(is_active)
        )
        already_propagated = (col("earliest") >= col("former")).eqNullSafe(True)
        affected = catch_lookup.join(
            source_bounds.filter(is_active), join_keys, "inner"
        )
        affected = affected.filter(
            col("moved") & (col("latest") >= catch) & ~already_propagated
        )
        rows = Lookup(affected.select(layout.keys).distinct()).join(
            layout.copies.filter(is_active), layout.keys, "semi"
        )
        is_holding = (_arrival_key() >= catch).eqNullSafe(True)
        rows = catch_lookup.join(rows, join_keys).select(
            *rows.columns, is_holding.alias("holding")
        )
        rows = rows.withColumn("_probe", col("_probe") & ~col("holding"))
        new_catches = replace(layout, copies=rows).map(propagate_batch, _CATCH_SCHEMA)
        holders, active_range = checkpointer.advance(
            _merge_earliest_catches(holders, new_catches), **range_metrics
        )
    return holders.select("*", "catch.*")


def _arrival_key() -> Column:
    """Build the arrival-order sort key of a replicated row, comparable with the ``catch`` struct."""
    return struct(timestamp_micros("_arrival").alias("arrived_at"), "seq")


def _materialise_blocks(
    reports: DataFrame, rules: ScoringRules
) -> tuple[BlockLayout, DataFrame]:
    """Materialise the blocks of all games and each train's earliest and latest source row per block.

    Event timestamps are capped so that no source remains visible after its game ends.
    """
    max_event_time = timestamp_seconds(
        (col("game") + 1) * HOUR - rules.lookback_seconds
    )
    capped = reports.withColumn(
        "event_timestamp", least("event_timestamp", max_event_time)
    )
    layout = BlockPartitioner(
        SearchRadius(rules.radius), rules.lookback_seconds, fixed_periods=True
    ).layout(capped)
    layout = replace(layout, copies=stored(layout.copies))
    sources = layout.copies.filter(col("_weight") > 0).groupBy(*layout.keys, "train_id")
    return layout, stored(
        sources.agg(
            F.min(_arrival_key()).alias("earliest"),
            F.max(_arrival_key()).alias("latest"),
        )
    )


def _find_initial_holders(reports: DataFrame, rules: ScoringRules) -> DataFrame:
    crowded = with_proximity_count(reports, rules).filter(is_crowded("proximity_count"))
    catch = struct(*ARRIVAL_ORDER).alias("catch")
    starters = crowded.groupBy("game").agg(
        F.min(struct(catch, "train_id")).alias("first")
    )
    null_catch = when(lit(False), col("catch"))
    return starters.select("game", "first.*").withColumns(
        {"starter": lit(True), "moved": lit(True), "former": null_catch}
    )


def _merge_earliest_catches(holders: DataFrame, new_catches: DataFrame) -> DataFrame:
    """Merge new catches into ``holders``, keeping the earliest per game and train.

    Blocks emit only catches that precede any known (``former``) catch, so every new catch is flagged as ``moved``.
    """
    updates = new_catches.withColumns(
        {"catch": struct(*ARRIVAL_ORDER), "moved": lit(True)}
    ).drop(*ARRIVAL_ORDER)
    return (
        holders.withColumns({"moved": lit(False), "former": col("catch")})
        .unionByName(updates, allowMissingColumns=True)
        .groupBy("game", "train_id")
        .agg(
            *(F.min(name).alias(name) for name in ("catch", "former")),
            *(bool_or(name).alias(name) for name in ("starter", "moved")),
        )
    )


def _find_first_crowded_rows(
    batch: BlockBatch, search_radius: SearchRadius
) -> np.ndarray:
    """Return the index of the first crowded row in each block that has one."""
    start_rows = np.arange(0)
    has_started = np.zeros(len(batch.rows), dtype=bool)
    for part, row_indices in batch.parts(settled=has_started):
        crowded_rows = row_indices[
            count_neighbours(part, search_radius) >= MIN_CROWD_SIZE
        ]
        start_rows = np.concatenate(
            [start_rows, crowded_rows[run_starts(batch.block[crowded_rows])]]
        )
        has_started |= np.isin(batch.block, batch.block[start_rows])
    return start_rows


def _propagate(
    batch: BlockBatch, search_radius: SearchRadius, is_holding: np.ndarray
) -> np.ndarray:
    """Return the row indices of new catches, given a mask of the rows sent while holding the potato."""
    catch_rows = np.arange(0)
    is_holding = is_holding.copy()
    for part, row_indices in batch.parts(settled=is_holding):
        new_catch_rows = row_indices[
            _propagate_in_part(part, search_radius, is_holding[row_indices])
        ]
        catch_rows = np.concatenate([catch_rows, new_catch_rows])
        is_holding |= _mask_rows_onward(batch, new_catch_rows)
    return catch_rows


def _propagate_in_part(
    batch: BlockBatch, search_radius: SearchRadius, is_holding: np.ndarray
) -> np.ndarray:
    """Propagate breadth-first within one part of a batch and return the row indices of new catches.

    Each source is searched for contacts once, when it enters the frontier, so contacts never need to be stored.
    """
    root, visible_spans = get_visible_spans(batch, search_radius)
    was_holding, frontier = is_holding, is_holding
    while frontier.any():
        contacts = spans_within(
            root,
            visible_spans.where(frontier[visible_spans.source]),
            search_radius.radius,
        )
        is_reached = (
            sum_span_weights(
                batch,
                [(level, spans) for level, spans in contacts if len(spans.source)],
            )
            > 0
        )
        frontier = (
            _mask_rows_onward(batch, np.flatnonzero(is_reached & ~is_holding))
            & ~is_holding
        )
        is_holding = is_holding | frontier
    new_holder_rows = np.flatnonzero(is_holding & ~was_holding)
    return new_holder_rows[
        np.unique(batch.train[new_holder_rows], return_index=True)[1]
    ]


def _mask_rows_onward(batch: BlockBatch, indices: np.ndarray) -> np.ndarray:
    """Return a mask of the given rows and all later rows of the same trains."""
    first_row_by_train = np.full(batch.train.max() + 1, len(batch.rows))
    np.minimum.at(first_row_by_train, batch.train[indices], indices)
    return np.arange(len(batch.rows)) >= first_row_by_train[batch.train]


def _build_catch_table(
    batch: BlockBatch, indices: np.ndarray, starter: bool
) -> pa.Table:
    return (
        batch.rows.select(_CATCH_FIELDS)
        .take(indices)
        .append_column("starter", pa.array(np.full(len(indices), starter)))
    )
