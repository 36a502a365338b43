"""Health checks for the polled real-time feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklight.jobs.archives import audit_snapshots
from tracklight.operators.feed_health import (
    find_failure_streaks,
    find_stale_periods,
    summarise_polls,
    compute_polling_yield,
    detect_train_changes,
)
from tracklight.sources.folders import create_scratch_folder
from tracklight.sources.inputs import read_input


def feed_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each polled snapshot was usable and summarise its contents."""
    return audit_snapshots(
        read_input(spark, data_dir, "feed_snapshots"),
        create_scratch_folder(spark, "undecodable"),
    )


def poll_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports published by each poll across all its feeds."""
    return summarise_polls(read_input(spark, data_dir, "feed_snapshots"))


def feed_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive polls in which a feed returned no usable data, and when it recovered."""
    return find_failure_streaks(read_input(spark, data_dir, "feed_snapshots"))


def feed_frozen_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale periods in which a feed kept returning the same payload, flooding the topic with duplicates."""
    return find_stale_periods(read_input(spark, data_dir, "feed_snapshots"))


def feed_train_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full snapshots into a change log of added, updated and removed trains."""
    return detect_train_changes(read_input(spark, data_dir, "feed_snapshots"))


def feed_polling_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each feed's hourly data is new, to help tune its polling interval."""
    return compute_polling_yield(read_input(spark, data_dir, "feed_snapshots"))
