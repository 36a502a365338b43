"""Queries that write, replay and reconcile the backlog of staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklight.jobs.backlog import (
    BacklogReplay,
    read_json_lines,
    reconcile,
    repair_proximity,
    write_json_lines,
)
from tracklight.jobs.facts import load_scored_facts
from tracklight.operators.backlog_health import audit_batches
from tracklight.operators.messages import decode_backlog
from tracklight.schemas import STAGING_FIELDS
from tracklight.session import get_rows_per_task
from tracklight.sources.folders import create_scratch_folder
from tracklight.sources.inputs import read_input, read_inputs, repartition_small_scan
from tracklight.sources.sinks import FolderSink
from tracklight.sources.tables import Table

_MIN_WRITES = 3


def backlog_record_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every staging row as a JSON backlog record and read the records back."""
    folder = create_scratch_folder(spark, "backlog")
    write_json_lines(read_input(spark, data_dir, "staged_positions"), folder)
    return read_json_lines(spark, folder).select(
        "seq", "iso_time", "payload", *STAGING_FIELDS
    )


def backlog_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending records in each backlog batch, including malformed, invalid and duplicate records."""
    return audit_batches(
        decode_backlog(
            repartition_small_scan(read_input(spark, data_dir, "backlog_records"))
        )
    )


def backlog_bulk_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole backlog in a single write and return the resulting staging table."""
    folder = create_scratch_folder(spark, "replay")
    sink = FolderSink(spark, folder / "staging")
    BacklogReplay(spark, folder, sink).in_bulk(
        read_input(spark, data_dir, "backlog_records")
    )
    return sink.read().select("record_id", *STAGING_FIELDS)


def backlog_ordered_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records delivered by a FIFO replay, with each write capped at one task's rows per core."""
    records = read_input(spark, data_dir, "backlog_records")
    folder = create_scratch_folder(spark, "replay")
    sink = FolderSink(spark, folder / "staging")
    max_rows_per_write = (
        get_rows_per_task(spark) * spark.sparkContext.defaultParallelism
    )
    rows_per_write = min(records.count() // _MIN_WRITES + 1, max_rows_per_write)
    delivered_count = BacklogReplay(spark, folder, sink).in_order(
        records, rows_per_write
    )
    pending = (delivered_count - col("delivery_position")).alias("pending_after")
    return sink.read().select(
        "record_id",
        "batch_id",
        "delivery_position",
        pending,
        "train_id",
        "event_timestamp",
    )


def backlog_reconcile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog into a copy of staging and return each record's outcome. The input table is not modified."""
    records, staging = read_inputs(
        spark, data_dir, "backlog_records", "staged_positions"
    )
    folder = create_scratch_folder(spark, "reconcile")
    target = Table(spark, folder / "staging")
    target.append(staging)
    return reconcile(records, target, Table(spark, folder / "quarantine"))


def backlog_proximity_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows whose proximity count was too low because some neighbours were still in the backlog."""
    records, staging = read_inputs(
        spark, data_dir, "backlog_records", "staged_positions"
    )
    repaired = repair_proximity(
        load_scored_facts(staging, None, create_scratch_folder(spark, "repair")),
        records,
    )
    return repaired.select(
        "seq",
        "train_id",
        "old_count",
        col("proximity_count").alias("new_count"),
        "newly_crowded",
    )
