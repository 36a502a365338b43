"""Remove the duplicates caused by polling a feed every two seconds, and measure how they inflate scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct

from tracklight.functions.time import period_index, seconds_between
from tracklight.operators.scoring import score_reports
from tracklight.operators.validation import get_valid_reports
from tracklight.operators.zones import ZoneIndex
from tracklight.rules import DEFAULT_RULES, ScoringRules
from tracklight.schemas import PROXIMITY_FIELDS, STAGING_FIELDS
from tracklight.sources.folders import stored


def deduplicate_reports(staging: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Drop rows that arrive at most ``within_seconds`` after an identical report, even one that was itself dropped.

    Only the first duplicate in each period of that length can be kept. An aggregation with a map-side combine
    removes the rest, however many there are, so the window processes one row per report and period.
    """
    arrival = struct("arrived_at", "seq", "final_lat", "final_lon")
    per_period = staging.groupBy(
        *STAGING_FIELDS, period_index("arrived_at", within_seconds).alias("period")
    ).agg(F.min(arrival).alias("first"), F.max("arrived_at").alias("last_seen"))
    previous_arrival = lag("last_seen").over(
        Window.partitionBy(*STAGING_FIELDS).orderBy("period")
    )
    return (
        per_period.withColumn(
            "pause", seconds_between(previous_arrival, "first.arrived_at")
        )
        .filter(col("pause").isNull() | (col("pause") > within_seconds))
        .select(
            "first.seq",
            "first.arrived_at",
            *STAGING_FIELDS[:-2],
            "first.final_lat",
            "first.final_lon",
        )
    )


def measure_score_inflation(
    staging: DataFrame, zones: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return each route's report count, crowded count and total score before and after ``deduplicate_reports``."""
    zone_index = ZoneIndex(zones)

    def aggregate(df: DataFrame, prefix: str) -> DataFrame:
        scored = score_reports(
            get_valid_reports(df).select(*PROXIMITY_FIELDS, "route_id"),
            zone_index,
            rules,
        )
        return scored.groupBy("route_id").agg(
            count("*").alias(f"{prefix}report_count"),
            count_if("in_zone").alias(f"{prefix}crowded_count"),
            F.sum("current_score").alias(f"{prefix}total_score"),
        )

    totals = aggregate(staging, "").unionByName(
        aggregate(stored(deduplicate_reports(staging)), "kept_"),
        allowMissingColumns=True,
    )
    return totals.groupBy("route_id").agg(
        *(F.sum(name).alias(name) for name in totals.columns[1:])
    )
