"""Mix data sources according to target weights that vary over training.

A source's *schedule* lists its weight at evenly spaced points from the start (0) to the end (1) of training, with
linear interpolation in between. The full integral determines the source's share of the budget; the integral up to a
point is the cumulative demand for its words. Each source's documents are read in a seeded random order that repeats
every epoch. A document's *position* is the point in training at which cumulative demand reaches its middle word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    count,
    count_if,
    element_at,
    every,
    forall,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tracklight.llm.frames import PassthroughColumns
from tracklight.llm.texts import let, word_count
from tracklight.operators.lookup import Lookup
from tracklight.operators.ordered import KeyedOrder, running_sum
from tracklight.session import get_shuffle_partitions
from tracklight.sources.folders import checkpoint, checkpoint_with_metrics


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign a ``schedule`` to each ``source`` round-robin, ordering sources by code point with nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("is_null", col("source").isNull())
    )
    sources, metrics = checkpoint_with_metrics(sources, rows=count("*"))
    ranked = KeyedOrder(
        sources, [], ["is_null", "source"], metrics["rows"]
    ).with_running(sources, rank=running_sum(lit(1)))
    schedule_array = lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    return ranked.select(
        "source", schedule_array[(col("rank") - 1) % len(schedules)].alias("schedule")
    )


def plan_mixture(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    size: Callable[[Column], Column] = word_count,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each row to sample and where it falls in the training order.

    ``schedules`` has one ``schedule`` of two or more weights per ``source``. The total budget is ``budget_share``
    times the corpus size. Each source is capped at ``max_epochs`` times its own size, and any shortfall is
    redistributed to the others by weight. ``size`` measures a text: words by default, or pass a token counter.

    Adds ``size``, ``source_size``, the source's ``target``, ``taken`` (words sampled, including repeats) and ``uses``
    (the ``epoch``, ``words`` and ``position`` of each occurrence of the row). Only a source's last occurrence is
    truncated, to meet its target exactly. Rows with no words, including null texts, and sources with no schedule are
    never sampled. A null source is treated like any other, and duplicate rows are counted separately. Other columns
    pass through. The result does not depend on partitioning.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be positive"
        )
    passthrough = PassthroughColumns(docs)
    sort_hash = xxhash64(lit(seed), passthrough["doc_id"], passthrough["text"])
    # Bucket by hash range so that even the largest source splits into blocks that fit in one task.
    block = shiftright(
        sort_hash, 64 - get_shuffle_partitions(docs.sparkSession).bit_length()
    )
    bucketed = passthrough.rows.withColumns(
        {
            "origin": _origin(passthrough["source"]),
            "size": size(passthrough["text"]),
            "draw": sort_hash,
            "block": block,
        }
    )
    block_sizes = checkpoint(
        bucketed.groupBy("origin", "block").agg(F.sum("size").alias("size"))
    )
    block_offsets = block_sizes.select(
        "origin",
        "block",
        _cumulative_size_before(["origin"], "block").alias("block_start"),
    )
    source_sizes = block_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        source_sizes.join(_integrate_schedules(schedules), "origin", "left"),
        budget_share,
        max_epochs,
    )

    with_offsets = Lookup(block_offsets).join(bucketed, ["origin", "block"])
    with_offsets = with_offsets.withColumn(
        "start",
        col("block_start") + _cumulative_size_before(["origin", "block"], "draw"),
    )
    planned = (
        Lookup(targets)
        .join(with_offsets, ["origin"])
        .withColumn("uses", _row_occurrences(math.ceil(max_epochs)))
    )
    return passthrough.restore(
        planned,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        taken=aggregate(
            "uses",
            lit(0).cast("long"),
            lambda acc, occurrence: acc + occurrence["words"],
        ),
        uses=col("uses"),
    )


def training_order(planned: DataFrame) -> DataFrame:
    """Explode a mixture plan into one row per occurrence (``epoch``, ``words``, ``position``), sorted by position.

    Ties are broken by ``doc_id``. The sort is range-partitioned, so output files are in training order.
    """
    passthrough = PassthroughColumns(planned)
    exploded = passthrough.rows.select("*", inline(passthrough["uses"]))
    occurrences = passthrough.restore(
        exploded, epoch=col("epoch"), words=col("words"), position=col("position")
    )
    return occurrences.drop("uses").orderBy("position", "doc_id")


def _origin(source: Column) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(source.cast("string").alias("source"))


def _cumulative_size_before(partition_cols: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each schedule, then add its cumulative integral at each point (``areas``) and its mean ``weight``."""
    schedule = col("schedule").cast("array<double>")
    is_valid = (F.size(schedule) > 1) & forall(
        schedule, lambda weight: (weight >= 0) & (weight < math.inf)
    )
    by_source = schedules.groupBy(_origin(col("source")).alias("origin")).agg(
        F.min(schedule).alias("schedule"),
        ((count("*") == 1) & every(is_valid.eqNullSafe(True))).alias("is_sound"),
    )
    by_source, metrics = checkpoint_with_metrics(
        by_source, unsound=count_if(~col("is_sound"))
    )
    if metrics["unsound"]:
        raise ValueError(
            "each source needs one schedule of two or more finite weights that are not negative"
        )

    def accumulate_area(areas: Column, i: Column) -> Column:
        return array_append(
            areas, element_at(areas, -1) + (schedule[i - 1] + schedule[i]) / 2
        )

    num_segments = F.size(schedule) - 1
    integrated = by_source.withColumn(
        "areas", aggregate(sequence(lit(1), num_segments), lit([0.0]), accumulate_area)
    )
    return integrated.select(
        "origin",
        "schedule",
        "areas",
        (element_at("areas", -1) / num_segments).alias("weight"),
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget in proportion to weight, capped at each source's capacity.

    Sources are exhausted in order of capacity per unit of weight. Assuming that all sources before a given one are
    exhausted gives a lower bound on the words per unit of weight required from the rest. The largest bound is exact.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    sources = sources.fillna({"weight": 0.0}).withColumn(
        "scarcity", -try_divide(capacity, weight)
    )
    sources, totals = checkpoint_with_metrics(
        sources,
        rows=count("*"),
        size=F.sum("source_size"),
        supply=F.sum(when(weight > 0, capacity)),
    )
    active_sources = sources.filter(weight > 0)
    running_totals = KeyedOrder(
        active_sources, [], ["scarcity", "origin"], totals["rows"]
    ).with_running(
        active_sources,
        lasting_supply=running_sum(capacity),
        lasting_weight=running_sum(weight),
    )
    shortfall = budget_share * (totals["size"] or 0) - (totals["supply"] or 0)
    size_per_weight = (
        running_totals.agg(
            F.max((col("lasting_supply") + shortfall) / col("lasting_weight"))
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "origin",
        "source_size",
        "schedule",
        "areas",
        least(capacity, weight * size_per_weight).alias("target"),
    )


def _row_occurrences(num_epochs: int) -> Column:
    """Build the array of occurrences for a row at word offset ``start`` in each epoch of its source."""
    quota = F.round("target").cast("long")

    def start_offset(epoch: Column) -> Column:
        return epoch * col("source_size") + col("start")

    def sampled_words(epoch: Column) -> Column:
        return least(col("size"), quota - start_offset(epoch))

    def build_occurrence(epoch: Column) -> Column:
        area = (
            (start_offset(epoch) + sampled_words(epoch) / 2)
            / quota
            * element_at("areas", -1)
        )
        return struct(
            epoch.alias("epoch"),
            sampled_words(epoch).alias("words"),
            let(area, _invert_schedule_integral).alias("position"),
        )

    return transform(
        F.filter(
            sequence(lit(0), lit(num_epochs - 1)),
            lambda epoch: sampled_words(epoch) > 0,
        ),
        build_occurrence,
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Return the position at which the schedule's piecewise quadratic integral reaches a positive ``area``."""

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = area - col("areas")[segment]
        start_weight = col("schedule")[segment]
        end_weight = col("schedule")[segment + 1]
        weight_at_position = sqrt(
            greatest(
                start_weight * start_weight
                + 2 * (end_weight - start_weight) * remaining_area,
                lit(0.0),
            )
        )
        return (segment + 2 * remaining_area / (start_weight + weight_at_position)) / (
            F.size("schedule") - 1
        )

    return let(
        F.size(F.filter("areas", lambda cumulative_area: cumulative_area < area)) - 1,
        solve_in_segment,
    )
