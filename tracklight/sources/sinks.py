"""Idempotent sinks that use sequential write IDs to store each write exactly once across retries."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple, Protocol
from zlib import crc32

from py4j.java_gateway import is_instance_of
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, isnull, length, lit, when
from pyspark.sql.types import DoubleType, StringType, StructType

from tracklight.functions.columns import is_finite
from tracklight.functions.geometry import to_ewkt
from tracklight.schemas import LINEAGE_FIELDS
from tracklight.sources.database import Database, Transaction
from tracklight.sources.folders import Folder, checkpoint, checkpoint_with_metrics
from tracklight.sources.tables import JobProgress, Table, create_empty_df

log = logging.getLogger(__name__)

# SQLSTATE prefixes for lost connections, rollbacks, exhausted resources, shutdowns, I/O errors and timeouts.
_TRANSIENT_SQLSTATE_PREFIXES = ("08", "40", "53", "57", "58", "HYT", "XCL52")
# SQLSTATE for a connection rejected by the server, e.g. because of a wrong password.
_CONNECTION_REJECTED_SQLSTATE = "08004"


class WriteId(NamedTuple):
    """Identifies a write by its ``writer`` and a sequence ``number`` that increases for each writer."""

    writer: int
    number: int


class Sink(Protocol):
    def write(self, df: DataFrame, write_id: WriteId) -> None:
        """Write ``df`` idempotently. A retry with the same data and ID writes only the missing rows."""


class Mirror(Protocol):
    def publish(self, df: DataFrame) -> Any:
        """Replace all previously published rows with ``df``."""


def is_transient_error(error: Exception) -> bool:
    """Return whether a failed write may succeed on retry. Schema and authentication errors are permanent."""
    if isinstance(error, OSError):
        return not isinstance(error, PermissionError)
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if (
            is_instance_of(SparkContext._gateway, cause, "java.sql.SQLException")
            and cause.getSQLState()
        ):
            return (
                cause.getSQLState().startswith(_TRANSIENT_SQLSTATE_PREFIXES)
                and cause.getSQLState() != _CONNECTION_REJECTED_SQLSTATE
            )
        if is_instance_of(SparkContext._gateway, cause, "java.io.IOException"):
            return not cause.getClass().getSimpleName().startswith("Access")
        cause = cause.getCause()
    return False


def write_with_retries(
    sink: Sink, df: DataFrame, write_id: WriteId, max_attempts: int
) -> None:
    """Write to ``sink``, retrying transient errors and re-raising after ``max_attempts`` attempts."""
    for attempt in range(1, max_attempts + 1):
        try:
            return sink.write(df, write_id)
        except Exception as error:
            if attempt == max_attempts or not is_transient_error(error):
                raise
            log.warning(
                "attempt %d at write %d failed: %s", attempt, write_id.number, error
            )


class FolderSink:
    """Writes plain Parquet files under ``writer=<w>/write_id=<n>/attempt=<k>``, readable as one table by any engine.

    It does not require atomic renames, so it also suits object stores, where a failed write can leave partial output.
    """

    def __init__(self, spark: SparkSession, path: str | Folder) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(self, df: DataFrame, write_id: WriteId) -> None:
        folder = self._folder / f"writer={write_id.writer}/write_id={write_id.number}"
        attempts = folder.numbered("attempt")
        if attempts:
            # Use exceptAll to preserve legitimate duplicates. Checkpoint before writing, otherwise a recomputed
            # task would also subtract the rows that other tasks have written.
            existing_df = self._spark.read.schema(df.schema).parquet(folder.path)
            df = checkpoint(df.exceptAll(existing_df.select(*df.columns)))
        df.write.parquet((folder / f"attempt={max(attempts, default=0) + 1}").path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all written rows. If ``schema`` is given, a sink with no writes yet returns an empty DataFrame."""
        if schema is not None and not self._folder.exists():
            return create_empty_df(self._spark, schema)
        reader = self._spark.read if schema is None else self._spark.read.schema(schema)
        return reader.parquet(self._folder.path).drop("writer", "write_id", "attempt")


class _LoadPlan(NamedTuple):
    """The columns to load, their landing table, and the INSERT statement that copies them to the target table."""

    columns: list[str]
    landing: str
    move: str


class DatabaseSink:
    """Writes to a database table with any schema, without requiring tracking columns or scanning the table.

    Partitions commit independently, so they write in parallel to a landing table. A single transaction then moves
    the rows to the target and records the write in the commit log ``<table>_writes``, which has one row per writer.
    Writes are atomic for readers, and a retry only needs to check the commit log.

    The first write creates the table if needed, with ``id`` as its primary key if present. An existing table must
    contain all input columns except the staging lineage fields. A ``coordinates`` point is written as
    extended well-known text (EWKT).
    """

    def __init__(self, spark: SparkSession, database: Database, table: str) -> None:
        self._spark = spark
        self._database = database
        self._table = table
        self._ledger = f"{table}_writes"
        self._routes: dict[str, _LoadPlan] = {}

    def write(self, df: DataFrame, write_id: WriteId) -> None:
        writer, number = write_id
        self._database.create(
            self._spark, self._ledger, StructType.fromDDL("writer long, finished long")
        )
        with self._database.transaction(self._spark) as transaction:
            last_committed = transaction.value(
                f'SELECT "finished" FROM {self._ledger} WHERE "writer" = {writer:d}'
            )
            if last_committed is None:
                transaction.update(
                    f"INSERT INTO {self._ledger} VALUES ({writer:d}, -1)"
                )
        if last_committed is not None and last_committed >= number:
            return
        with self._moving(df, writer) as transaction:
            predicate = f'"writer" = {writer:d} AND "finished" < {number:d}'
            if not transaction.update(
                f'UPDATE {self._ledger} SET "finished" = {number:d} WHERE {predicate}'
            ):
                raise InterruptedError(
                    f"another process has finished write {number} meanwhile"
                )

    def publish(self, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df`` in a single transaction."""
        with self._moving(df, writer=0) as transaction:
            transaction.update(f"DELETE FROM {self._table}")

    def expire(self, column: str, cutoff: int) -> int:
        """Delete rows where ``column`` is before ``cutoff`` (epoch microseconds). The column should be indexed."""
        with self._database.transaction(self._spark) as transaction:
            name = transaction.columns(self._table)[column.lower()].name
            return transaction.update(
                f'DELETE FROM {self._table} WHERE "{name}" < ?',
                transaction.instant(cutoff),
            )

    def text_limits(self, schema: StructType) -> dict[str, int]:
        """Return the target table's maximum character length for each string column in ``schema``."""
        load_columns = self._route(schema).columns
        with self._database.transaction(self._spark) as transaction:
            columns = transaction.columns(self._table)
        string_columns = [
            name
            for name in load_columns
            if isinstance(schema[name].dataType, StringType)
        ]
        return {
            name: columns[name.lower()].size
            for name in string_columns
            if columns[name.lower()].size > 0
        }

    def read(self, partition_column: str | None = None) -> DataFrame:
        return self._database.read(self._spark, self._table, partition_column)

    @contextmanager
    def _moving(self, df: DataFrame, writer: int) -> Iterator[Transaction]:
        """Write ``df`` to the landing table, then yield a transaction that moves the rows to the target on exit."""
        if "coordinates" in df.columns:
            df = df.withColumn("coordinates", to_ewkt("coordinates"))
        plan = self._route(df.schema)
        attempt_id = secrets.randbits(63)
        tracking_columns = lit(writer).cast("long").alias("_writer"), lit(
            attempt_id
        ).cast("long").alias("_attempt")
        self._database.append(df.select(*plan.columns, *tracking_columns), plan.landing)
        row_count = df.count()
        with self._database.transaction(self._spark) as transaction:
            yield transaction
            if (
                transaction.update(f'{plan.move} WHERE "_attempt" = {attempt_id}')
                != row_count
            ):
                raise InterruptedError(
                    "a task was run again after it had committed, so the write must be repeated"
                )
            transaction.update(
                f'DELETE FROM {plan.landing} WHERE "_writer" = {writer:d}'
            )

    def _route(self, schema: StructType) -> _LoadPlan:
        if schema.simpleString() in self._routes:
            return self._routes[schema.simpleString()]
        self._database.create(
            self._spark, self._table, schema, "id" if "id" in schema.names else None
        )
        with self._database.transaction(self._spark) as transaction:
            target_columns = transaction.columns(self._table)
        if missing := [
            name
            for name in schema.names
            if name.lower() not in target_columns and name not in LINEAGE_FIELDS
        ]:
            raise ValueError(f"the table {self._table} lacks the columns {missing}")
        load_schema = StructType(
            [
                field
                for field in schema.toNullable()
                if field.name.lower() in target_columns
            ]
        )
        landing = (
            f"{self._table}_landing_{crc32(load_schema.simpleString().encode()):08x}"
        )
        landing_schema = StructType(
            [*load_schema, *StructType.fromDDL("_writer long, _attempt long")]
        )
        self._database.create(self._spark, landing, landing_schema)
        with self._database.transaction(self._spark) as transaction:
            source_columns = transaction.columns(landing)
        column_pairs = [
            (source_columns[name.lower()], target_columns[name.lower()])
            for name in load_schema.names
        ]
        insert_list = ", ".join(f'"{target.name}"' for _, target in column_pairs)
        select_list = ", ".join(
            source.assignable_to(target) for source, target in column_pairs
        )
        plan = _LoadPlan(
            load_schema.names,
            landing,
            f"INSERT INTO {self._table} ({insert_list}) SELECT {select_list} FROM {landing}",
        )
        return self._routes.setdefault(schema.simpleString(), plan)


class ValidatingSink:
    """Wraps a database sink for one job, quarantining invalid rows in ``set_aside`` with a ``reason``.

    A row is invalid if it contains NaN, infinity, or a string longer than ``max_lengths`` allows (by default, the
    table's column sizes). Values are never truncated.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink: DatabaseSink,
        folder: str | Folder,
        max_lengths: Mapping[str, int] | None = None,
    ) -> None:
        self._sink = sink
        self._limits = max_lengths
        self._stored = JobProgress(spark, Folder(spark, folder) / "stored")
        self.set_aside = Table(spark, Folder(spark, folder) / "set_aside")

    def write(self, df: DataFrame, write_id: WriteId) -> None:
        if write_id.number <= self._stored.step:
            return
        if self._limits is None:
            self._limits = self._sink.text_limits(df.schema)
        double_columns = [
            field.name for field in df.schema if isinstance(field.dataType, DoubleType)
        ]
        reasons = [
            when(length(name) > limit, f"{name}_too_long")
            for name, limit in self._limits.items()
        ]
        reasons += [
            when(~is_finite(name), f"{name}_not_finite") for name in double_columns
        ]
        validated_df = df.withColumn(
            "reason", coalesce(*reasons, lit(None).cast("string"))
        )
        validated_df, metrics = checkpoint_with_metrics(
            validated_df, all=count("*"), misfits=count("reason")
        )
        if metrics["misfits"]:
            self.set_aside.append_merging(
                validated_df.dropna(subset="reason"), write_id.number
            )
        self._sink.write(validated_df.filter(isnull("reason")).drop("reason"), write_id)
        self._stored.record(write_id.number, metrics["all"] - metrics["misfits"])

    def counts(self) -> dict[str, int]:
        """Return the number of rows this job has stored and quarantined since its folder was created."""
        quarantined_count = sum(
            self.set_aside.notes(part)["row_count"]
            for part in self.set_aside.current_parts()
        )
        return {"stored": self._stored.rows, "set_aside": quarantined_count}
