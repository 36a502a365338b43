"""Transform reports from decoded feeds into topic messages, backlog records and staging rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    nullifzero,
    unix_seconds,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tracklight.functions.columns import is_finite
from tracklight.functions.json_records import decode_records, encode_record
from tracklight.functions.time import from_epoch_seconds, from_iso, to_iso
from tracklight.operators.lookup import Lookup
from tracklight.schemas import (
    IN_TRANSIT_TO,
    INCOMING_AT,
    MESSAGE_SCHEMA,
    MESSAGE_FIELDS,
    LINEAGE_FIELDS,
    REPORT_STRING_FIELDS,
    STAGING_SCHEMA,
    STAGING_FIELDS,
    STOPPED_AT,
)

# Backlog records use the staging schema, with event_timestamp stored as an ISO 8601 string.
BACKLOG_RECORD_SCHEMA = StructType(
    [
        (
            StructField(field.name, StringType())
            if field.name == "event_timestamp"
            else field
        )
        for field in STAGING_SCHEMA
    ]
)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union the snapshots of several batch or streaming feeds by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, feeds)


def status_name(code: Column) -> Column:
    """Map a status code to its name. Null and unknown codes default to ``IN_TRANSIT_TO``."""
    return (
        when(code == 0, INCOMING_AT)
        .when(code == 1, STOPPED_AT)
        .otherwise(IN_TRANSIT_TO)
    )


def extract_vehicle_messages(
    decoded_snapshots: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Flatten snapshots into one message per vehicle entity. Null or zero timestamps default to the fetch time."""
    vehicle = col("vehicle")
    return decoded_snapshots.withColumn("vehicle", explode("feed.vehicles")).select(
        *passthrough_cols,
        "snapshot_id",
        "fetched_at",
        "vehicle.entity_index",
        vehicle["trip_id"].alias("train_id"),
        "vehicle.route_id",
        "vehicle.latitude",
        "vehicle.longitude",
        status_name(vehicle["status_code"]).alias("current_status"),
        vehicle["stop_id"].alias("current_stop_id"),
        coalesce(nullifzero(vehicle["timestamp"]), unix_seconds("fetched_at")).alias(
            "timestamp"
        ),
    )


def encode_message_value() -> Column:
    """Serialize a row's message fields as UTF-8 JSON."""
    return encode_record(*MESSAGE_FIELDS).cast("binary")


def decode_messages(records: DataFrame) -> DataFrame:
    """Parse the ``value`` column, adding the message fields and a ``readable`` flag."""
    return decode_records(records, "value", MESSAGE_SCHEMA)


class StopLocator:
    """Fill in missing message positions with stop coordinates from a snapshot of the stops table."""

    def __init__(self, stops: DataFrame) -> None:
        self._stops = Lookup(
            stops.filter(col("stop_id").isNotNull()).select(
                col("stop_id").cast("string").alias("current_stop_id"),
                col("stop_lat").try_cast("double").alias("stop_lat"),
                col("stop_lon").try_cast("double").alias("stop_lon"),
            )
        )

    def to_staging(
        self, messages: DataFrame, *passthrough_cols: Column | str
    ) -> DataFrame:
        """Join messages to stops and return ``passthrough_cols`` and the staging fields.

        A message that matches several rows of the stops table produces one row per match. Latitude and longitude
        fall back to the stop's coordinates independently, and only when 0; a null coordinate stays null.
        """

        def resolve_coordinate(msg_col: str, stop_col: str) -> Column:
            return when(col(msg_col) != 0, col(msg_col)).when(
                col(msg_col) == 0, col(stop_col)
            )

        return self._stops.join(messages, ["current_stop_id"]).select(
            *passthrough_cols,
            *REPORT_STRING_FIELDS,
            from_epoch_seconds("timestamp").alias("event_timestamp"),
            resolve_coordinate("latitude", "stop_lat").alias("final_lat"),
            resolve_coordinate("longitude", "stop_lon").alias("final_lon"),
        )


def to_output_schema(staging: DataFrame) -> DataFrame:
    """Project to the output schema shared by all jobs: lineage fields (null if absent), then staging fields."""
    lineage = {
        name: col(name) if name in staging.columns else lit(None)
        for name in LINEAGE_FIELDS
    }
    return staging.select(
        *(value.cast("long").alias(name) for name, value in lineage.items()),
        *STAGING_FIELDS,
    )


def encode_backlog_payload(*leading_cols: str) -> Column:
    """Serialize ``leading_cols`` and the staging fields as one JSON line. NaN and infinite coordinates become null."""
    coordinates = [
        when(is_finite(name), col(name)).alias(name)
        for name in ("final_lat", "final_lon")
    ]
    return encode_record(
        *leading_cols,
        *REPORT_STRING_FIELDS,
        to_iso("event_timestamp").alias("event_timestamp"),
        *coordinates,
    )


def decode_backlog(records: DataFrame) -> DataFrame:
    """Parse ``payload``, adding the typed staging fields, ``readable`` and ``iso_time`` (the raw timestamp string)."""
    decoded = decode_records(records, "payload", BACKLOG_RECORD_SCHEMA)
    return decoded.withColumns(
        {
            "iso_time": col("event_timestamp"),
            "event_timestamp": from_iso("event_timestamp"),
        }
    )
