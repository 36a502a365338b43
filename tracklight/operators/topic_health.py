"""Data quality checks for the message topic: offset gaps, coordinate sources and unknown stops."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    translate,
    trim,
    when,
)

from tracklight.operators.lookup import Lookup
from tracklight.operators.ordered import KeyedOrder


def find_offset_gaps(topic: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each partition."""
    order = KeyedOrder(topic, ["topic_partition"], ["topic_offset", "message_id"])
    offsets = topic.select(
        "topic_partition", "topic_offset", "message_id", "published_at"
    )
    offset = col("topic_offset")
    previous_offset = col("previous.topic_offset")
    return (
        order.with_previous(offsets, ["topic_offset", "published_at"])
        .filter(offset - previous_offset > 1)
        .select(
            "topic_partition",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing_count"),
            col("previous.published_at").alias("published_before"),
            col("published_at").alias("published_after"),
        )
    )


def _needs_stop_lookup() -> Column:
    """Check whether a message needs its stop's position: both coordinates are non-null and at least one is 0."""
    lat, lon = col("latitude"), col("longitude")
    return lat.isNotNull() & lon.isNotNull() & ((lat == 0) | (lon == 0))


def count_coordinate_sources(messages: DataFrame, stops: DataFrame) -> DataFrame:
    """Count readable messages per route by coordinate source: the message itself, its stop, or none."""
    has_lat = col("stop_lat").isNotNull()
    has_lon = col("stop_lon").isNotNull()
    stop_coordinate_flags = stops.groupBy(col("stop_id").alias("current_stop_id")).agg(
        bool_or(has_lat).alias("offers_lat"),
        bool_or(has_lon).alias("offers_lon"),
        bool_or(has_lat & has_lon).alias("offers_both"),
    )
    has_own_lat = col("latitude") != 0
    has_own_lon = col("longitude") != 0
    can_fill = (
        when(has_own_lat, col("offers_lon"))
        .when(has_own_lon, col("offers_lat"))
        .otherwise(col("offers_both"))
    )
    is_filled = _needs_stop_lookup() & can_fill
    return (
        Lookup(stop_coordinate_flags)
        .join(messages.filter("readable"), ["current_stop_id"])
        .groupBy("route_id")
        .agg(
            count("*").alias("message_count"),
            count_if(has_own_lat & has_own_lon).alias("own_count"),
            count_if(is_filled).alias("filled_count"),
            count_if(is_filled & (has_own_lat | has_own_lon)).alias("one_axis_count"),
        )
        .withColumn(
            "unlocated_count",
            col("message_count") - col("own_count") - col("filled_count"),
        )
    )


def find_unknown_stops(messages: DataFrame, stops: DataFrame) -> DataFrame:
    """Return reported stop IDs missing from ``stops``, suggesting a match that ignores padding and ASCII case."""

    def normalise_id(column: str) -> Column:
        return translate(
            trim(column), string.ascii_uppercase, string.ascii_lowercase
        ).alias("loose_id")

    known_stops = Lookup(
        stops.select(col("stop_id").alias("current_stop_id")).distinct()
    )
    suggestions = Lookup(
        stops.groupBy(normalise_id("stop_id")).agg(
            F.min("stop_id").alias("suggested_stop_id")
        )
    )
    unknown_stops = (
        known_stops.join(
            messages.filter(col("current_stop_id").isNotNull()),
            ["current_stop_id"],
            "left_anti",
        )
        .groupBy("current_stop_id")
        .agg(
            count("*").alias("message_count"),
            count_if(_needs_stop_lookup()).alias("lost_count"),
            count_distinct("train_id").alias("train_count"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )
    return suggestions.join(
        unknown_stops.select("*", normalise_id("current_stop_id")), ["loose_id"]
    ).drop("loose_id")
