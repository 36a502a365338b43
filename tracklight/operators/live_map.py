"""Converts the tracker to a GeoJSON map layer and detects trains that it displays incorrectly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count_if, lit, struct, unix_micros

from tracklight.functions.json_records import encode_record
from tracklight.functions.time import not_older_than, to_iso
from tracklight.operators.lookup import Lookup
from tracklight.operators.scoring import latest_arrival, get_latest_per_train
from tracklight.rules import DEFAULT_RULES, ScoringRules
from tracklight.schemas import ARRIVAL_ORDER, REPORT_STRING_FIELDS


def with_geojson_feature(tracker: DataFrame) -> DataFrame:
    """Return a GeoJSON point ``feature`` for each train, with the other tracker columns as properties."""
    iso_timestamp = concat(to_iso("event_timestamp"), lit("Z")).alias("event_timestamp")
    feature = encode_record(
        lit("Feature").alias("type"),
        struct(
            lit("Point").alias("type"), array("lon", "lat").alias("coordinates")
        ).alias("geometry"),
        struct(*REPORT_STRING_FIELDS, iso_timestamp, "current_score", "in_zone").alias(
            "properties"
        ),
    )
    return tracker.select("train_id", feature.alias("feature"))


def find_ghost_trains(
    reports: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Find trains stuck on the map because of a future-dated report, relative to the latest arrival time.

    ``hidden_count`` is the number of later-arriving reports masked by that report. ``silent`` is true if the
    train has not reported within the retention period and should have expired from the map.
    """
    as_of = latest_arrival(reports)
    future_dated = reports.filter(unix_micros("event_timestamp") > lit(as_of))
    shown = get_latest_per_train(future_dated).select(
        "train_id", "event_timestamp", struct(*ARRIVAL_ORDER).alias("shown")
    )
    return (
        Lookup(shown)
        .join(reports.select("train_id", *ARRIVAL_ORDER), ["train_id"], "inner")
        .groupBy(
            "train_id",
            col("shown.seq").alias("shown_seq"),
            col("event_timestamp").alias("shown_event"),
        )
        .agg(
            F.max("arrived_at").alias("last_heard"),
            count_if(struct(*ARRIVAL_ORDER) > col("shown")).alias("hidden_count"),
        )
        .withColumn(
            "silent", ~not_older_than("last_heard", rules.retention_seconds, as_of)
        )
    )
