"""Game standings and summary statistics derived from scored reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    inline,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tracklight.functions.scores import is_crowded, score
from tracklight.functions.time import HOUR, period_start, utc_date
from tracklight.operators.ordered import KeyedOrder
from tracklight.operators.proximity.blocks import SearchRadius
from tracklight.operators.proximity.counts import (
    with_counts_by_radius,
    with_proximity_count,
)
from tracklight.rules import DEFAULT_RULES, ScoringRules
from tracklight.schemas import ARRIVAL_ORDER, PROXIMITY_FIELDS
from tracklight.session import run_in_parallel


def rank_hourly_leaders(scored: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` trains by total score for each route and arrival hour."""
    totals = scored.groupBy(
        period_start("arrived_at", HOUR).alias("hour_start"), "route_id", "train_id"
    ).agg(F.sum("current_score").alias("total_score"), count("*").alias("report_count"))
    # Spark keeps only the top rows of each group on the map side, so a busy route does not cause skew.
    rank_window = Window.partitionBy("hour_start", "route_id").orderBy(
        desc("total_score"), "train_id"
    )
    return totals.select(
        "hour_start",
        "route_id",
        row_number().over(rank_window).alias("standing"),
        "train_id",
        "total_score",
        "report_count",
    ).filter(col("standing") <= top_n)


def roll_up_points(scored: DataFrame) -> DataFrame:
    """Aggregate scores by day and route with all subtotals. The cube expands per-train totals, not raw reports."""
    aggregations = {
        "report_count": count("*"),
        "crowded_count": count_if("in_zone"),
        "total_score": F.sum("current_score"),
        "zone_bonus": F.sum(col("current_score") - score("proximity_count", lit(1))),
    }
    per_train = scored.groupBy(
        utc_date("arrived_at").alias("day"), "route_id", "train_id"
    ).agg(*(expr.alias(name) for name, expr in aggregations.items()))
    level = array(*map(lit, ("day_route", "day", "route", "all")))[
        grouping_id().cast("int")
    ]
    return (
        per_train.cube("day", "route_id")
        .agg(
            level.alias("level"),
            count_distinct("train_id").alias("train_count"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
        .select(
            "level",
            "day",
            "route_id",
            "report_count",
            "train_count",
            "crowded_count",
            "total_score",
            "zone_bonus",
        )
    )


def find_crowded_periods(
    reports: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Find each train's runs of consecutive crowded reports. A gap longer than the retention period ends a run."""
    order = KeyedOrder(reports, ["train_id"], ARRIVAL_ORDER)
    with_counts = with_proximity_count(reports.select(*PROXIMITY_FIELDS), rules).select(
        "train_id",
        *ARRIVAL_ORDER,
        "proximity_count",
        is_crowded("proximity_count").alias("crowded"),
    )
    return (
        order.with_runs(
            order.reusable(with_counts), ["crowded"], rules.retention_seconds
        )
        .filter("crowded")
        .groupBy("train_id", "run_no")
        .agg(
            F.min(when(col("starts_run"), col("seq"))).alias("first_seq"),
            F.min("arrived_at").alias("started_at"),
            F.max("arrived_at").alias("ended_at"),
            count("*").alias("report_count"),
            F.max("proximity_count").alias("peak_count"),
        )
        .select(
            "first_seq",
            "train_id",
            "started_at",
            "ended_at",
            "report_count",
            "peak_count",
        )
    )


def sweep_proximity_parameters(
    reports: DataFrame,
    radii_microdegrees: tuple[int, ...] = (1350, 2700, 5400),
    lookbacks_seconds: tuple[int, ...] = (60, 120, 300),
) -> DataFrame:
    """Summarise neighbour counts over the full history for each combination of radius and lookback.

    All radii for a given lookback share one shuffle.
    """
    reports = reports.select(*PROXIMITY_FIELDS)
    radii_by_column = {
        f"within_{radius}": SearchRadius(radius / 1e6) for radius in radii_microdegrees
    }

    def summarise(lookback: int) -> DataFrame:
        per_radius = [
            struct(
                lit(radius).alias("radius_microdegrees"),
                lit(lookback).alias("lookback_seconds"),
                zeroifnull(F.sum(name)).alias("total_count"),
                zeroifnull(F.max(name)).alias("max_count"),
                count_if(col(name) == 0).alias("alone_count"),
                count_if(is_crowded(name)).alias("crowded_count"),
            )
            for radius, name in zip(radii_microdegrees, radii_by_column)
        ]
        with_counts = with_counts_by_radius(reports, radii_by_column, lookback)
        return with_counts.agg(array(*per_radius).alias("rows")).select(inline("rows"))

    results = run_in_parallel(
        reports.sparkSession,
        *(partial(summarise, lookback) for lookback in lookbacks_seconds),
    )
    return reduce(DataFrame.union, results)
