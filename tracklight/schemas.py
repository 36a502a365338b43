"""Vehicle report schemas for each pipeline stage, from the topic to the fact table."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# GTFS-realtime stop statuses.
INCOMING_AT = "INCOMING_AT"
STOPPED_AT = "STOPPED_AT"
IN_TRANSIT_TO = "IN_TRANSIT_TO"

# JSON payload of a topic message. A coordinate of 0 means the vehicle did not report it.
MESSAGE_SCHEMA = (
    StructType()
    .add("train_id", StringType())
    .add("route_id", StringType())
    .add("latitude", DoubleType())
    .add("longitude", DoubleType())
    .add("current_status", StringType())
    .add("current_stop_id", StringType())
    .add("timestamp", LongType())
)

# A report with resolved coordinates. Scoring also needs its arrival order; see ARRIVAL_ORDER.
STAGING_SCHEMA = (
    StructType()
    .add("train_id", StringType())
    .add("route_id", StringType())
    .add("current_status", StringType())
    .add("current_stop_id", StringType())
    .add("event_timestamp", TimestampType())
    .add("final_lat", DoubleType())
    .add("final_lon", DoubleType())
)

MESSAGE_FIELDS = tuple(MESSAGE_SCHEMA.names)
STAGING_FIELDS = tuple(STAGING_SCHEMA.names)

# Columns that trace a delivered staging row to its source: a topic message, a backlog record or an archive.
LINEAGE_FIELDS = ("message_id", "record_id", "batch_id", "delivery_position", "seq")

# Report columns passed through unchanged by every stage.
REPORT_STRING_FIELDS = ("train_id", "route_id", "current_status", "current_stop_id")

# Columns of a validated report.
REPORT_FIELDS = (*REPORT_STRING_FIELDS, "event_timestamp", "lon", "lat")

# Sort key: ingestion time, with a unique sequence number as the tiebreaker.
ARRIVAL_ORDER = ("arrived_at", "seq")

# The only report columns read by the proximity operators.
PROXIMITY_FIELDS = (*ARRIVAL_ORDER, "train_id", "event_timestamp", "lon", "lat")

# Source labels for the jobs that write facts: batch scoring, the live stream and the backfill.
STAGED = "staged"
LIVE = "live"
ARCHIVE = "archive"

# Fact table schema. ``seq`` is the source key of a staging row, a message, or a snapshot (with ``entity_index``).
FACT_SCHEMA = (
    "id long, source string, seq long, entity_index int, processed_at timestamp, train_id string, route_id string, "
    "current_status string, current_stop_id string, event_timestamp timestamp, "
    "coordinates struct<x: double, y: double, srid: int>, potato_status string, proximity_count long, "
    "backlog_count long, multiplier int, current_score long, in_zone boolean"
)
