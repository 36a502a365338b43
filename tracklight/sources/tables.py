"""Parquet output tables with idempotent writes.

A table is a folder of numbered parts, ``part=<n>``. Spark writes each part to a hidden staging folder, which is
committed with a single atomic rename. Streams number their parts by micro-batch, which makes a
retried write a no-op. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import secrets
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, try_add
from pyspark.sql.types import StructType

from tracklight.functions.time import MICROS, not_older_than
from tracklight.session import get_rows_per_task
from tracklight.sources.folders import Folder

_METADATA_FILE = "_notes.json"
# The rename commits a part, so no _SUCCESS marker is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def next_free_id(first_id: int) -> Column:
    """Return an aggregate for part metadata that computes ``max(id) + 1``, with a minimum of ``first_id``."""
    return greatest(
        try_add(F.max("id"), lit(1)), F.max("id"), lit(first_id).cast("long")
    )


class Table:
    """A Parquet table that is appended to or overwritten one part at a time."""

    def __init__(
        self, spark: SparkSession, path: str | Folder, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._small_parts: list[tuple[int, int, int]] = []

    def part_folder(self, part: int) -> Folder:
        return self.folder / f"part={part}"

    def has(self, part: int) -> bool:
        return self.part_folder(part).exists()

    def parts(self, before: int | None = None) -> list[int]:
        """Return the stored part numbers, optionally limited to those below ``before``."""
        return [
            part
            for part in self.folder.numbered("part")
            if before is None or part < before
        ]

    def notes(self, part: int) -> dict[str, Any]:
        """Return a part's metadata: ``row_count``, ``schema`` and any custom entries."""
        return json.loads(self.part_folder(part).read_text(_METADATA_FILE))

    def latest_notes(self, before: int | None = None) -> dict[str, Any]:
        parts = self.parts(before)
        return self.notes(parts[-1]) if parts else {}

    def current_parts(self, before: int | None = None) -> list[int]:
        """Return ``parts(before)``, excluding any superseded by a later part in that range."""
        parts = self.parts(before)
        latest = self.notes(parts[-1]) if parts else {}
        return [
            part
            for part in parts
            if part >= latest.get("first_part", 0)
            and part not in latest.get("merged", ())
        ]

    def schema(self) -> StructType:
        return StructType.fromJson(self.latest_notes()["schema"])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before part ``before`` was written."""
        parts = self.current_parts(before)
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return self.read_parts(parts)

    def read_parts(self, parts: Sequence[int]) -> DataFrame:
        schema = StructType.fromJson(self.notes(parts[-1])["schema"])
        return self.scan_parts(parts, schema).to(schema)

    def scan_parts(self, parts: Sequence[int], schema: StructType) -> DataFrame:
        """Return a raw scan of ``parts``, including the ``part`` column and file metadata."""
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(self.part_folder(part).path for part in parts))

    def read_or_empty(
        self, schema: StructType | str, before: int | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table has not been written yet."""
        parts = self.current_parts(before)
        return self.read_parts(parts) if parts else create_empty_df(self.spark, schema)

    def append(self, rows: DataFrame, part: int | None = None, **metadata: Any) -> int:
        """Write a part (by default, the next one) unless it already exists, and return its row count.

        ``Column`` values in ``metadata`` are aggregates computed over the rows during the write.
        """
        part = self._next_part() if part is None else part
        if self.has(part):
            return self.notes(part)["row_count"]
        staging = self.folder.fresh("_pending")
        observation = Observation()
        metrics = [
            value.alias(name)
            for name, value in metadata.items()
            if isinstance(value, Column)
        ]
        observed_df = rows.observe(observation, count("*").alias("row_count"), *metrics)
        observed_df.write.options(**_WRITE_OPTIONS).partitionBy(
            self._partition_by
        ).parquet(staging.path)
        self.adopt(staging, rows.schema, part, **metadata | observation.get)
        return observation.get["row_count"]

    def adopt(
        self,
        folder: Folder,
        schema: StructType,
        /,
        part: int | None = None,
        **metadata: Any,
    ) -> None:
        """Commit a fully written folder as a part (by default, the next). ``metadata`` must include ``row_count``."""
        folder.write_text(
            _METADATA_FILE,
            json.dumps(metadata | {"schema": schema.toNullable().jsonValue()}),
        )
        folder.rename_to(self.part_folder(self._next_part() if part is None else part))

    def append_merging(self, rows: DataFrame, part: int, fan_in: int = 32) -> None:
        """Append with tiered compaction, so that a stream does not accumulate small parts indefinitely.

        Every ``fan_in``-th part compacts the small parts this run has written since the last compaction. This repeats
        in tiers until a part is large enough to fill a task. Earlier snapshots are unreadable after compaction.
        """
        self.withdraw(self.latest_notes().get("merged", ()))
        if self.has(part):
            return
        # The most recent consecutive small parts, as (part number, tier, row count) tuples.
        small_parts, tier, to_merge = self._small_parts, 0, []
        while len(small_parts) >= fan_in - 1 and small_parts[1 - fan_in][1] == tier:
            small_parts, tier, to_merge = (
                small_parts[: 1 - fan_in],
                tier + 1,
                small_parts[1 - fan_in :] + to_merge,
            )
        part_numbers = [number for number, _, _ in to_merge]
        if to_merge:
            num_partitions = 1 + sum(
                row_count for _, _, row_count in to_merge
            ) // get_rows_per_task(self.spark)
            rows = rows.unionByName(
                self.read_parts(part_numbers).coalesce(num_partitions)
            )
        row_count = self.append(rows, part, merged=part_numbers)
        self._small_parts = (
            [*small_parts, (part, tier, row_count)]
            if row_count < get_rows_per_task(self.spark)
            else []
        )
        self.withdraw(part_numbers)

    def append_new(self, rows: DataFrame, key_columns: Sequence[str]) -> int:
        """Append only the rows whose key is not already in the table, making reruns idempotent."""
        if self.parts():
            rows = rows.join(
                self.read().select(*key_columns), list(key_columns), "left_anti"
            ).select(*rows.columns)
        return self.append(rows)

    def replace(self, rows: DataFrame, part: int | None = None, **metadata: Any) -> int:
        """Write a part that supersedes all earlier ones. The previous version is retained for active readers."""
        part = self._next_part() if part is None else part
        first_retained_part = self.latest_notes(before=part).get("first_part", 0)
        row_count = self.append(rows, part, first_part=part, **metadata)
        for superseded in self.parts(before=first_retained_part):
            self.part_folder(superseded).discard()
        return row_count

    def publish(self, rows: DataFrame, part: int | None = None, **metadata: Any) -> int:
        """Like ``replace``, but leave only the new version visible, for consumers that read plain Parquet."""
        part = self._next_part() if part is None else part
        row_count = self.append(rows, part, first_part=part, **metadata)
        self.withdraw(self.parts(before=part))
        return row_count

    def withdraw(self, parts: Sequence[int], partition: str = "") -> None:
        """Remove superseded parts, or one partition of each, from the table.

        Data written by this run is deleted. Data from earlier runs is moved to ``_superseded``, which readers skip.
        """
        for folder in (self.part_folder(part) / partition for part in parts):
            if folder.exists() and not folder.discard():
                folder.rename_to(
                    self.folder / f"_superseded/{uuid.uuid4().hex}/{folder.name}"
                )

    def _next_part(self) -> int:
        return max(self.parts(), default=-1) + 1


def split_and_append(
    rows: DataFrame,
    flag: str,
    if_true: tuple[Table, Sequence[str]],
    if_false: tuple[Table, Sequence[str]],
) -> None:
    """Split ``rows`` on the non-null ``flag`` column and append to two ``(table, columns)`` targets in one pass."""
    staging = if_true[0].folder.fresh("_pending")
    observation = Observation()
    observed_df = rows.observe(
        observation, count_if(flag).alias("true"), count_if(~col(flag)).alias("false")
    )
    observed_df.write.options(**_WRITE_OPTIONS).partitionBy(flag).parquet(staging.path)
    for value, (table, columns) in {"true": if_true, "false": if_false}.items():
        table.adopt(
            staging / f"{flag}={value}",
            rows.select(*columns).schema,
            row_count=observation.get[value],
        )
    staging.discard()


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    ``combine`` reduces rows to one per key and must be associative (e.g. sum or latest row). An upsert
    writes only the affected keys, and reads merge the parts. The parts are compacted into one every
    ``compact_after`` upserts, so read and write costs do not grow with the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Folder,
        combine: Callable[[DataFrame], DataFrame],
        compact_after: int = 32,
    ) -> None:
        self.changes = Table(spark, path)
        self._combine = combine
        self._compact_after = compact_after

    def upsert(self, rows: DataFrame, part: int | None = None, **metadata: Any) -> int:
        """Merge ``rows`` into the table. Retrying the same ``part`` is a no-op."""
        latest_metadata = self.changes.latest_notes(before=part)
        upsert_count = latest_metadata.get("upserts", 0) + 1
        if upsert_count > self._compact_after:
            union_df = self.changes.read(before=part).unionByName(rows)
            return self.changes.replace(
                self._combine(union_df), part, upserts=1, **metadata
            )
        first_part = latest_metadata.get("first_part", 0)
        return self.changes.append(
            self._combine(rows),
            part,
            first_part=first_part,
            upserts=upsert_count,
            **metadata,
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self._combine(self.changes.read(before))

    def read_or_empty(
        self, schema: StructType | str, before: int | None = None
    ) -> DataFrame:
        return self._combine(self.changes.read_or_empty(schema, before))


class JobProgress:
    """Persists a job's last completed ``step`` and cumulative row count (``rows``) across restarts."""

    def __init__(self, spark: SparkSession, path: str | Folder) -> None:
        self._folder = Folder(spark, path)
        self.step = max(self._folder.numbered("step"), default=-1)
        self.rows = (
            int(self._folder.read_text(f"step={self.step}")) if self.step >= 0 else 0
        )

    @cached_property
    def writer(self) -> int:
        """A stable writer ID that distinguishes this job's writes from other jobs' in a shared sink."""
        if not self._folder.numbered("writer"):
            self._folder.write_text(f"writer={1 + secrets.randbits(62)}", "")
        return self._folder.numbered("writer")[0]

    def record(self, step: int, rows: int = 0) -> None:
        """Mark ``step`` as completed and add ``rows`` to the cumulative row count."""
        temp_file = self._folder.fresh("_pending")
        self._folder.write_text(temp_file.name, str(self.rows + rows))
        temp_file.rename_to(self._folder / f"step={step}")
        (self._folder / f"step={self.step}").discard()
        self.step, self.rows = step, self.rows + rows


def get_latest_clock(*clocks: int | None) -> int | None:
    """Return the latest of ``clocks`` in epoch microseconds, ignoring any that are None (no rows seen yet)."""
    return max((clock for clock in clocks if clock is not None), default=None)


class RollingTable:
    """A table whose rows expire once ``time_column`` is more than ``retention_seconds`` behind the clock.

    A part expires once the clock value it was written at leaves the retention window. Any future-dated rows that are
    still valid move to the newest part, so the table only holds parts written within the last ``retention_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Folder,
        time_column: str,
        retention_seconds: int,
    ) -> None:
        self._table = Table(spark, path)
        self._time_column = time_column
        self._keep_seconds = retention_seconds

    def has(self, part: int) -> bool:
        return self._table.has(part)

    def clock(self, before: int | None = None) -> int | None:
        return self._table.latest_notes(before).get("clock")

    def append(
        self, rows: DataFrame, clock: int | None, part: int | None = None
    ) -> None:
        """Advance the clock and append the unexpired rows."""
        if part is not None and self.has(part):
            return
        clock = get_latest_clock(clock, self.clock(before=part))

        def is_expired(part_number: int) -> bool:
            written_at = self._table.notes(part_number)["clock"]
            return (
                written_at is None or written_at < clock - self._keep_seconds * MICROS
            )

        parts = self._table.current_parts(before=part)
        expired_parts = list(takewhile(is_expired, parts))
        if expired_parts:
            rows = rows.unionByName(self._table.read_parts(expired_parts))
        first_part = expired_parts[-1] + 1 if expired_parts else min(parts, default=0)
        self._table.append(
            self._unexpired(rows, clock), part, clock=clock, first_part=first_part
        )

    def expire(self) -> None:
        """Delete the expired parts written by this run. Call only when earlier snapshots are no longer needed."""
        for folder in self.expired_folders():
            folder.discard()

    def expired_folders(self) -> list[Folder]:
        """Return the folders of expired parts. Those from earlier runs remain listed until removed externally."""
        expired_parts = self._table.parts(
            before=self._table.latest_notes().get("first_part", 0)
        )
        return [self._table.part_folder(part) for part in expired_parts]

    def read(self) -> DataFrame:
        """Read the unexpired rows, including those exactly ``retention_seconds`` old."""
        return self._unexpired(self._table.read(), self.clock())

    def read_or_empty(
        self, schema: StructType | str, before: int | None = None
    ) -> DataFrame:
        return self._unexpired(
            self._table.read_or_empty(schema, before), self.clock(before)
        )

    def _unexpired(self, rows: DataFrame, clock: int | None) -> DataFrame:
        return rows.filter(not_older_than(self._time_column, self._keep_seconds, clock))
