"""Compact, mergeable sketches for metrics that are needed after the facts expire or are costly to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tracklight.functions.columns import non_empty
from tracklight.functions.time import DAY, HOUR, period_start
from tracklight.operators.traffic import lateness

# A theta sketch keeps the 2^13 smallest hashes (at most 64 KB): exact below that cardinality, about 1% error above.
# Unlike HyperLogLog, its estimate depends only on the set of trains and not on row order.
_SKETCH_BITS = 13

# The rank error of percentile_approx is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000


def build_hourly_train_sketches(staging: DataFrame) -> DataFrame:
    """Return the report count and a theta sketch of train IDs per stop and arrival hour."""
    return (
        staging.filter(non_empty("train_id") & non_empty("current_stop_id"))
        .groupBy(
            "current_stop_id", period_start("arrived_at", HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("report_count"),
            theta_sketch_agg("train_id", _SKETCH_BITS).alias("trains"),
        )
    )


def estimate_distinct_trains(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct trains per stop by hour, by day and overall, using only the hourly sketches."""
    hour = col("hour_start")
    periods = {
        "hour": hour,
        "day": period_start(hour, DAY),
        "all": lit(None).cast("timestamp"),
    }
    levels = array(
        *(
            struct(lit(name).alias("level"), start.alias("period_start"))
            for name, start in periods.items()
        )
    )
    return (
        hourly_sketches.select("*", inline(levels))
        .groupBy("level", "period_start", "current_stop_id")
        .agg(
            F.sum("report_count").alias("report_count"),
            theta_sketch_estimate(theta_union_agg("trains", _SKETCH_BITS)).alias(
                "train_estimate"
            ),
        )
    )


def estimate_lateness_quantiles(staging: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 lateness per route and overall. Every estimate is an observed value."""
    quantiles = percentile_approx("seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        staging.select("route_id", lateness().alias("seconds"))
        .filter(col("seconds").isNotNull())
        .rollup("route_id")
        .agg(
            when(grouping("route_id") == 1, "all").otherwise("route").alias("level"),
            count("*").alias("report_count"),
            quantiles.alias("quantiles"),
        )
        .select(
            "level",
            "route_id",
            "report_count",
            *(
                col("quantiles")[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate((50, 90, 99))
            ),
        )
    )
