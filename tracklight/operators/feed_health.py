"""Health metrics for the polled feeds: volumes, failures, stale periods and train changes between snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    unix_seconds,
    when,
)

from tracklight.functions.columns import non_empty
from tracklight.functions.time import HOUR, period_start, seconds_between
from tracklight.operators.messages import extract_vehicle_messages
from tracklight.operators.ordered import KeyedOrder
from tracklight.rules import DEFAULT_RULES, ScoringRules
from tracklight.schemas import MESSAGE_FIELDS
from tracklight.sources.feeds import HTTP_OK, decode_snapshots
from tracklight.sources.inputs import repartition_small_scan

_POLL_ORDER = ("fetched_at", "snapshot_id")


def _is_decoded() -> Column:
    return col("outcome") == "decoded"


def _order_by_feed(snapshots: DataFrame) -> KeyedOrder:
    return KeyedOrder(snapshots, ["feed_name"], _POLL_ORDER)


def audit_snapshots(
    decoded_snapshots: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return the decoding outcome and the entity and vehicle counts of each snapshot."""
    vehicles = col("feed.vehicles")
    positioned = F.filter(
        vehicles, lambda v: (v["latitude"] != 0) & (v["longitude"] != 0)
    )
    return decoded_snapshots.select(
        "snapshot_id",
        "feed_name",
        "outcome",
        "feed.entity_count",
        array_size(vehicles).alias("vehicle_count"),
        array_size(positioned).alias("positioned_count"),
        array_size(F.filter(vehicles, lambda v: v["timestamp"] == 0)).alias(
            "untimed_count"
        ),
        "feed.header_timestamp",
        *extra_cols,
    )


def summarise_polls(snapshots: DataFrame) -> DataFrame:
    """Count skipped snapshots, published reports and distinct trains per poll, across all its feeds."""
    decoded = decode_snapshots(repartition_small_scan(snapshots))
    train_ids = array_distinct(array_remove("feed.vehicles.trip_id", ""))
    exploded = decoded.select(
        "poll_id",
        "fetched_at",
        _is_decoded().alias("good"),
        coalesce(array_size("feed.vehicles"), lit(0)).alias("vehicles"),
        posexplode_outer(train_ids).alias("place", "train_id"),
    )
    is_first_in_snapshot = coalesce("place", lit(0)) == 0
    return exploded.groupBy("poll_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("finished_at"),
        count_if(is_first_in_snapshot).alias("feed_count"),
        count_if(is_first_in_snapshot & ~col("good")).alias("skipped_count"),
        F.sum(when(is_first_in_snapshot, col("vehicles"))).alias("published_count"),
        count_distinct("train_id").alias("train_count"),
    )


def find_failure_streaks(snapshots: DataFrame) -> DataFrame:
    """Find each feed's runs of consecutive failed snapshots, with their recovery times."""
    order = _order_by_feed(snapshots)
    decoded = decode_snapshots(repartition_small_scan(snapshots))
    outcomes = decoded.select(
        "feed_name", *_POLL_ORDER, "status_code", _is_decoded().alias("good")
    )
    runs = order.with_runs(order.reusable(outcomes), same=["good"])
    is_success = col("good")
    status = col("status_code")
    # Success and failure runs alternate, so a run's first successful snapshot closes the preceding failure streak.
    streak_id = col("run_no") - is_success.cast("long")
    return (
        runs.filter(~is_success | col("starts_run"))
        .groupBy("feed_name", streak_id.alias("streak"))
        .agg(
            F.min(when(~is_success & col("starts_run"), col("snapshot_id"))).alias(
                "first_snapshot_id"
            ),
            F.min("fetched_at").alias("failed_at"),
            count_if(~is_success).alias("failure_count"),
            count_if(status.isNull()).alias("timeout_count"),
            count_if(~is_success & (status == HTTP_OK)).alias("undecodable_count"),
            F.min(when(is_success, col("fetched_at"))).alias("recovered_at"),
        )
        .filter(col("failure_count") > 0)
        .drop("streak")
    )


def find_stale_periods(snapshots: DataFrame, min_seconds: int = 30) -> DataFrame:
    """Find periods in which a feed kept returning identical content. Only a digest of each body is shuffled."""
    ok_responses = snapshots.filter(col("status_code") == HTTP_OK)
    digests = ok_responses.filter(col("content").isNotNull()).select(
        "feed_name",
        *_POLL_ORDER,
        sha2("content", 256).alias("digest"),
        length("content").alias("bytes"),
    )
    order = _order_by_feed(ok_responses)
    return (
        order.with_runs(order.reusable(digests), same=["digest"])
        .groupBy("feed_name", "run_no")
        .agg(
            F.min(when(col("starts_run"), col("snapshot_id"))).alias(
                "first_snapshot_id"
            ),
            F.min("fetched_at").alias("frozen_from"),
            F.max("fetched_at").alias("frozen_until"),
            count("*").alias("snapshot_count"),
            F.max("bytes").cast("long").alias("content_bytes"),
        )
        .filter(seconds_between("frozen_from", "frozen_until") >= min_seconds)
        .drop("run_no")
    )


def detect_train_changes(snapshots: DataFrame) -> DataFrame:
    """Find trains that appeared, moved to another stop or vanished between a feed's consecutive decoded snapshots."""
    vehicles = F.filter("feed.vehicles", lambda v: non_empty(v["trip_id"]))
    trains = transform(
        vehicles,
        lambda v: struct(v["trip_id"].alias("train_id"), v["stop_id"].alias("stop_id")),
    )
    decoded = decode_snapshots(repartition_small_scan(snapshots)).filter(_is_decoded())
    order = _order_by_feed(snapshots)
    snapshot_trains = order.reusable(
        decoded.select("feed_name", *_POLL_ORDER, trains.alias("trains"))
    )
    lagged = order.with_previous(snapshot_trains, ["trains"])

    previous_trains = coalesce("previous.trains", array())
    exploded = lagged.filter(previous_trains != col("trains")).select(
        "snapshot_id",
        "feed_name",
        size(previous_trains).alias("old_entries"),
        posexplode(concat(previous_trains, "trains")).alias("place", "train"),
    )
    pos = col("place")
    old_stop = col("old_stop_id")
    new_stop = col("new_stop_id")
    is_old = pos < col("old_entries")
    change = (
        when(old_stop.isNull(), "appeared")
        .when(new_stop.isNull(), "vanished")
        .otherwise("moved")
    )
    return (
        exploded.groupBy("feed_name", "snapshot_id", "train.train_id")
        .agg(
            max_by("train.stop_id", when(is_old, pos)).alias("old_stop_id"),
            max_by("train.stop_id", when(~is_old, pos)).alias("new_stop_id"),
        )
        .filter(~old_stop.eqNullSafe(new_stop))
        .select(
            "snapshot_id",
            "train_id",
            "feed_name",
            change.alias("change"),
            old_stop,
            new_stop,
        )
    )


def compute_polling_yield(
    snapshots: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count the total, distinct and fresh reports per feed and hour.

    A report is fresh if it was first fetched within the lookback window, so it can still count as a neighbour.
    """
    decoded = decode_snapshots(repartition_small_scan(snapshots)).withColumn(
        "hour_start", period_start("fetched_at", HOUR)
    )
    group_keys = ("feed_name", "hour_start")
    distinct_reports = (
        extract_vehicle_messages(decoded, *group_keys)
        .groupBy(*group_keys, *MESSAGE_FIELDS)
        .agg(count("*").alias("copies"), F.min("fetched_at").alias("first_seen"))
    )
    return distinct_reports.groupBy(*group_keys).agg(
        F.sum("copies").alias("report_count"),
        count("*").alias("distinct_count"),
        count_if(
            col("timestamp") > unix_seconds("first_seen") - rules.lookback_seconds
        ).alias("fresh_count"),
        F.max("copies").alias("most_copies"),
    )
