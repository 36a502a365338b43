"""Score reports and derive the fact rows and live tracker from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_micros,
)

from tracklight.functions.geometry import make_point
from tracklight.functions.scores import is_crowded, score
from tracklight.functions.time import not_older_than
from tracklight.operators.proximity.blocks import SkewStats, Extent
from tracklight.operators.proximity.counts import with_proximity_count
from tracklight.operators.zones import ZoneIndex
from tracklight.rules import DEFAULT_MULTIPLIER, DEFAULT_RULES, ScoringRules
from tracklight.schemas import REPORT_FIELDS
from tracklight.session import run_in_parallel

TRACKER_COLUMNS = (*REPORT_FIELDS, "current_score", "in_zone")

# Sort order for a train's latest report. Coordinates only break ties between rows produced by a duplicated stop.
RECENCY_ORDER = ("event_timestamp", "arrived_at", "seq", "lat", "lon")


def fact_defaults() -> dict[str, Column]:
    """Return the default values for fact columns that a writer omits."""
    return {
        "potato_status": lit("SAFE"),
        "current_score": lit(0).cast("long"),
        "in_zone": lit(False),
    }


def with_score(df: DataFrame) -> DataFrame:
    """Derive ``current_score`` and the crowd flag ``in_zone`` from ``proximity_count`` and ``multiplier``."""
    return df.withColumns(
        {
            "current_score": score("proximity_count", "multiplier"),
            "in_zone": is_crowded("proximity_count"),
        }
    )


def score_reports(
    reports: DataFrame,
    zones: ZoneIndex | DataFrame | None,
    rules: ScoringRules = DEFAULT_RULES,
    only: Column | None = None,
    extent: Extent | None = None,
    skew_stats: SkewStats | None = None,
) -> DataFrame:
    """Add ``proximity_count``, ``multiplier``, ``current_score`` and ``in_zone`` to valid reports.

    A score depends on earlier reports but never on their scores, so a single pass is equivalent to scoring the
    reports sequentially in arrival order. If ``only`` is given, non-matching reports are used only as neighbours.
    Providing the ``extent`` of a small set of reports, or the ``skew_stats`` of those to score, saves a pass.
    """
    with_counts, zone_index = run_in_parallel(
        reports.sparkSession,
        lambda: with_proximity_count(
            reports, rules, asks=only, extent=extent, census=skew_stats
        ),
        lambda: ZoneIndex(zones) if isinstance(zones, DataFrame) else zones,
    )
    if zone_index is None:
        return with_score(with_counts.withColumn("multiplier", lit(DEFAULT_MULTIPLIER)))
    return with_score(zone_index.with_multiplier(with_counts))


def score_retained(
    reports: DataFrame,
    zones: ZoneIndex | DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
) -> tuple[DataFrame, int | None]:
    """Score only the reports retained as of the latest arrival, and return them with that arrival time."""
    as_of = latest_arrival(reports)
    first_arrival = (
        reports.filter(is_retained(as_of, rules))
        .agg(F.min(unix_micros("arrived_at")))
        .first()[0]
    )
    # Both predicates are pushed down to the scan, which skips history too old to be displayed or to be a neighbour.
    recent = reports.filter(
        is_retained(as_of, rules)
        | not_older_than("event_timestamp", rules.lookback_seconds, first_arrival)
    )
    return score_reports(recent, zones, rules, only=is_retained(as_of, rules)), as_of


def latest_arrival(reports: DataFrame) -> int | None:
    """Return the latest arrival time in epoch microseconds. Event times are ignored because they may be wrong."""
    return reports.agg(F.max(unix_micros("arrived_at"))).first()[0]


def is_retained(as_of: int | None, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Check whether a report is within the retention period at ``as_of``. Future-dated reports are retained."""
    return not_older_than("event_timestamp", rules.retention_seconds, as_of)


def get_latest_per_train(
    reports: DataFrame, order_by: Sequence[str] = RECENCY_ORDER
) -> DataFrame:
    """Return each train's latest report. Spark keeps one row per group before the shuffle, so skew is harmless."""
    window = Window.partitionBy("train_id").orderBy(*(desc(name) for name in order_by))
    return (
        reports.withColumn("_place", row_number().over(window))
        .filter(col("_place") == 1)
        .drop("_place")
    )


def build_leaderboard(tracker: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` trains by current score, with their 1-based rank in ``standing``."""
    top_trains = tracker.orderBy(desc("current_score"), "train_id").limit(size)
    entry = struct(
        (-col("current_score")).alias("deficit"),
        "train_id",
        "route_id",
        "current_score",
    )
    ranked = top_trains.agg(sort_array(collect_list(entry)).alias("entries")).select(
        posexplode("entries")
    )
    return ranked.select(
        (col("pos") + 1).alias("standing"),
        "col.train_id",
        "col.route_id",
        "col.current_score",
    )


def to_facts(reports: DataFrame) -> DataFrame:
    """Convert reports to the fact table schema, using ``seq`` as the ``id`` if that column is missing.

    ``processed_at`` is the arrival time rather than the wall-clock time, so retries produce identical facts.
    """
    defaults = {"id": col("seq"), **fact_defaults()}
    missing_columns = {
        name: value for name, value in defaults.items() if name not in reports.columns
    }
    facts = reports.withColumns(
        {"coordinates": make_point("lon", "lat"), **missing_columns}
    ).drop("lon", "lat")
    return facts.withColumnRenamed("arrived_at", "processed_at")


def from_facts(facts: DataFrame) -> DataFrame:
    """Restore the report columns ``arrived_at``, ``lon`` and ``lat`` on stored facts."""
    return facts.withColumns(
        {
            "arrived_at": col("processed_at"),
            "lon": col("coordinates.x"),
            "lat": col("coordinates.y"),
        }
    )
