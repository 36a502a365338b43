"""Validate rows against the fact table's constraints before writing, so that one bad row never fails a batch."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, octet_length, when

from tracklight.functions.columns import is_finite

UNLOCATED = "unlocated"

# Fact table string limits, as (column, maximum length in characters, rejection reason).
LENGTH_LIMITS = (
    ("train_id", 100, "train_too_long"),
    ("route_id", 10, "route_too_long"),
    ("current_status", 50, "status_too_long"),
    ("current_stop_id", 50, "stop_too_long"),
)


@cache
def reject_reason() -> Column:
    """Return the first rule a staging row violates, or null. Empty strings and out-of-range coordinates are valid."""
    reason = (
        when(col("final_lat").isNull() | col("final_lon").isNull(), UNLOCATED)
        .when(~(is_finite("final_lat") & is_finite("final_lon")), "not_finite")
        .when(col("train_id").isNull(), "missing_train")
        .when(col("event_timestamp").isNull(), "missing_time")
    )
    for column, max_length, reason_code in LENGTH_LIMITS:
        # Check the byte length first: it needs no string scan and short-circuits for nearly every row.
        reason = reason.when(
            (octet_length(column) > max_length) & (length(column) > max_length),
            reason_code,
        )
    return reason


def with_lon_lat(staging: DataFrame) -> DataFrame:
    """Rename the staging coordinate columns to ``lon`` and ``lat``, as the spatial operators expect."""
    return staging.withColumnsRenamed({"final_lon": "lon", "final_lat": "lat"})


def filter_located_rows(staging: DataFrame) -> DataFrame:
    """Keep rows that have both coordinates. Rows missing a coordinate are expected and dropped silently."""
    return staging.filter(col("final_lat").isNotNull() & col("final_lon").isNotNull())


def filter_valid_rows(staging: DataFrame) -> DataFrame:
    """Keep the staging rows that satisfy the fact table's constraints."""
    return filter_located_rows(staging).filter(reject_reason().isNull())


def get_valid_reports(staging: DataFrame) -> DataFrame:
    """Return the valid rows with ``lon`` and ``lat`` columns, ready for scoring."""
    return with_lon_lat(filter_valid_rows(staging))


def get_rejected_rows(staging: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with all original columns and a rejection ``reason``."""
    return staging.withColumn("reason", reject_reason()).filter(
        col("reason").isNotNull()
    )
