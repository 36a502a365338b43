"""Helpers for building small test DataFrames and collecting their rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# 40 minutes before midnight UTC, so short time ranges cross both an hour and a date boundary.
START = datetime(2026, 3, 28, 23, 20, tzinfo=UTC)

SCHEMAS = {
    "staged_positions": "seq long, arrived_at timestamp, train_id string, route_id string, current_status string, "
    "current_stop_id string, event_timestamp timestamp, final_lat double, final_lon double",
    "topic_messages": "message_id long, topic_partition int, topic_offset long, published_at timestamp, value binary",
    "feed_snapshots": "snapshot_id long, poll_id long, feed_name string, fetched_at timestamp, status_code int, "
    "content binary",
    "backlog_records": "record_id long, batch_id long, diverted_at timestamp, payload string",
    "schedule_files": "file_id long, publisher string, release_id long, file_name string, content string",
    "trips": "trip_id string, route_id string, service_id string, trip_headsign string, direction_id int, "
    "shape_id string",
    "stops": "stop_id string, stop_name string, stop_lat double, stop_lon double, location_type int, "
    "parent_station string",
    "routes": "route_id string, route_long_name string, route_color string",
    "shapes": "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double",
    "transfers": "from_stop_id string, to_stop_id string, transfer_type int, min_transfer_time int",
    "multiplier_zones": "zone_id long, zone_name string, multiplier int, wkt string",
    "sink_outages": "outage_id long, down_from timestamp, down_until timestamp",
}

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Report(NamedTuple):
    """A row of the ``staged_positions`` table."""

    seq: int
    arrived_at: datetime
    train_id: str | None
    route_id: str | None
    current_status: str | None
    current_stop_id: str | None
    event_timestamp: datetime | None
    final_lat: float | None
    final_lon: float | None


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_report(
    seq: int, arrival: float, train_id: str | None = "T1", **overrides: Any
) -> Report:
    """Build a report for a train stopped at stop A with no ingestion delay, then apply ``overrides``."""
    return Report(
        seq, at(arrival), train_id, "R1", "STOPPED_AT", "A", at(arrival), 41.2, -38.4
    )._replace(**overrides)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string with primitive types."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def staging(spark: SparkSession, reports: Iterable[Report]) -> DataFrame:
    return make_df(spark, reports, "staged_positions")


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_rows(df: DataFrame, *columns: Any) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps in UTC."""
    result = df.select(*columns or ["*"]).toArrow()
    return in_order(zip(*(column.to_pylist() for column in result.columns)))


def collect_values(df: DataFrame, column: Any) -> list:
    return [value for (value,) in collect_rows(df, column)]


def evaluate(
    spark: SparkSession, expression: Any, inputs: Sequence, data_type: str = "string"
) -> list:
    """Evaluate an expression on the ``input`` column for each value in ``inputs``, preserving their order."""
    # Force a shuffle so the expression runs in tasks, as on real tables, instead of being folded by the optimizer.
    indexed_df = make_df(
        spark, enumerate(inputs), f"place int, input {data_type}"
    ).repartition(2)
    return [value for _, value in collect_rows(indexed_df, "place", expression)]
