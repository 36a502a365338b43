"""Archival and data quality queries for the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tracklight.jobs.archives import archive_topic
from tracklight.operators.backlog_health import summarise_backlog_by_outage
from tracklight.operators.messages import decode_messages
from tracklight.operators.topic_health import (
    count_coordinate_sources,
    find_offset_gaps,
    find_unknown_stops,
)
from tracklight.schemas import MESSAGE_FIELDS
from tracklight.sources.folders import create_scratch_folder
from tracklight.sources.inputs import read_input, read_inputs, repartition_small_scan


def topic_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic and return every message, with typed fields if parsed and null fields if dead-lettered."""
    archive_table, dead_letter_table = archive_topic(
        read_input(spark, data_dir, "topic_messages"),
        create_scratch_folder(spark, "topic"),
    )
    parsed_df = archive_table.read().select(
        "message_id", lit(True).alias("readable"), *MESSAGE_FIELDS
    )
    malformed_df = dead_letter_table.read().select(
        "message_id", lit(False).alias("readable")
    )
    return parsed_df.unionByName(malformed_df, allowMissingColumns=True)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that a consumer silently skipped."""
    return find_offset_gaps(read_input(spark, data_dir, "topic_messages"))


def coordinate_source_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per route by coordinate source: vehicle-reported, filled from the stop, or missing."""
    messages_df, stops_df = read_inputs(spark, data_dir, "topic_messages", "stops")
    return count_coordinate_sources(
        decode_messages(repartition_small_scan(messages_df)), stops_df
    )


def unknown_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported stop ids missing from the stops table, with lost report counts and suggested corrections."""
    messages_df, stops_df = read_inputs(spark, data_dir, "topic_messages", "stops")
    return find_unknown_stops(
        decode_messages(repartition_small_scan(messages_df)), stops_df
    )


def backlog_depth_by_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of messages diverted to the backlog and their wait times for each sink outage."""
    return summarise_backlog_by_outage(
        *read_inputs(spark, data_dir, "topic_messages", "sink_outages")
    )
