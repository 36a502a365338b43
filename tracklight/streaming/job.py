"""Base classes and helpers for streaming jobs: checkpoint and table storage, triggers, and archive replay."""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    from_json,
    isnull,
    lit,
    percentile_approx,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tracklight.functions.time import MICROS
from tracklight.operators.grouped import ROWS_PER_CALL
from tracklight.operators.ordered import with_bucket_index
from tracklight.session import get_rows_per_task, settings
from tracklight.sources.folders import Folder, temporary_scratch
from tracklight.sources.inputs import repartition_small_scan
from tracklight.sources.tables import Table, get_latest_clock

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "1 second"

# Processes all data currently available in the source, then stops.
AVAILABLE_NOW_TRIGGER = "available-now"

_ZERO_INTERVAL_TRIGGER = "0 seconds"

# Maximum size of a replayed micro-batch, in tasks per core.
_REPLAY_TASKS_PER_CORE = 8


def apply_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    return (
        writer.trigger(availableNow=True)
        if trigger == AVAILABLE_NOW_TRIGGER
        else writer.trigger(processingTime=trigger)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame reused within a micro-batch. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_micro_batch_settings(rows: int) -> dict[str, str]:
    """Return Spark settings for a micro-batch's row count. AQE and codegen cost more than they save on small ones."""
    if rows > ROWS_PER_CALL:
        return {"spark.sql.adaptive.enabled": "true"}
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one folder and resumes from there.

    Most jobs store their state in tables with one part per micro-batch. A micro-batch reads only earlier parts and
    writes its own once, so retries are idempotent. This lets streams reuse the batch operators unchanged, including
    hot-key splitting, which a per-key state function could not do.
    """

    query_settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str | Folder) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.checkpoint = self.folder / "checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch. Must be idempotent, since a batch may be retried."""

    def start(
        self, stream: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        return self._start(stream, trigger, self.process)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream, AVAILABLE_NOW_TRIGGER).awaitTermination()

    def replay(
        self,
        archive_df: DataFrame,
        time_column: str = "arrived_at",
        min_batches: int = 2,
    ) -> None:
        """Replay an archived table as micro-batches of similar size, ordered by ``time_column``.

        The file source does not order rows within a table, so the archive is first staged with one partition per
        time range. Each micro-batch ends by moving the next partition into the stream's input directory.
        """
        boundaries = _compute_batch_boundaries(archive_df, time_column, min_batches)
        staging_dir = self.folder.fresh("_stretches")
        input_dir = self.folder.fresh("inbox")
        boundary_array = from_json(lit(str(boundaries)), "array<long>")
        bucketed_df = with_bucket_index(
            repartition_small_scan(archive_df),
            "stretch",
            unix_micros(time_column),
            boundary_array,
            len(boundaries),
        )
        bucketed_df.write.partitionBy("stretch").parquet(staging_dir.path)
        if not staging_dir.numbered("stretch"):
            archive_df.write.parquet((staging_dir / "stretch=0").path)
        pending_partitions = deque(staging_dir.numbered("stretch"))

        def publish_next_partition() -> None:
            if pending_partitions:
                partition_id = pending_partitions.popleft()
                (staging_dir / f"stretch={partition_id}").rename_to(
                    input_dir / str(partition_id)
                )

        def process_and_publish_next(batch_df: DataFrame, batch_id: int) -> None:
            self.process(batch_df, batch_id)
            publish_next_partition()

        publish_next_partition()
        stream = self.spark.readStream.schema(archive_df.schema).parquet(
            input_dir.path, recursiveFileLookup=True
        )
        query = self._start(stream, _ZERO_INTERVAL_TRIGGER, process_and_publish_next)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        staging_dir.discard()
        input_dir.discard()

    def _start(
        self, stream: DataFrame, trigger: str, process: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch():
                process(batch_df, batch_id)

        writer = self.prepare(stream).writeStream.foreachBatch(process_with_cleanup)
        # A query copies the session's settings when it starts.
        with settings(self.spark, self.query_settings):
            return apply_trigger(
                writer.option("checkpointLocation", self.checkpoint.path), trigger
            ).start()


class WatermarkJob(StreamJob):
    """A windowed aggregation that appends windows to the ``closed`` table once the watermark has passed them.

    A row that is ``watermark_delay_seconds`` or more behind the latest timestamp of earlier micro-batches may belong
    to closed windows, from which Spark would silently drop it. Such rows are saved to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        table: str,
        time_column: str,
        watermark_delay_seconds: float,
    ) -> None:
        super().__init__(spark, folder)
        self.closed = Table(spark, self.folder / table)
        self.late = Table(spark, self.folder / "late")
        self._time_column = time_column
        # Watermarks have millisecond precision, and a row exactly at the watermark counts as late.
        self._disorder_millis = max(1, math.ceil(watermark_delay_seconds * 1000))

    @abstractmethod
    def taken(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to the rows to aggregate and select the required columns."""

    @abstractmethod
    def windows(self, rows: DataFrame) -> DataFrame:
        """Apply the windowed aggregation to the rows returned by ``taken``."""

    @abstractmethod
    def finished(self, windows_df: DataFrame) -> DataFrame:
        """Convert aggregated windows to the schema of the ``closed`` table."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        input_df = self.taken(stream)
        windows_df = self.windows(
            input_df.withWatermark(
                self._time_column, f"{self._disorder_millis} milliseconds"
            )
        )
        return windows_df.unionByName(
            input_df.select(struct("*").alias("_row")), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_metadata = self.closed.latest_notes(before=batch_id)
        row_micros = unix_micros(col("_row")[self._time_column])
        prev_max_micros = prev_metadata.get("clock")
        is_late = (
            lit(False)
            if prev_max_micros is None
            else row_micros <= prev_max_micros - self._disorder_millis * MICROS // 1000
        )
        with cached(batch_df):
            # Evaluate the micro-batch even on a retry, because that is what updates Spark's state store.
            batch_max_micros, late_count = batch_df.agg(
                F.max(row_micros), count_if(is_late)
            ).first()
            if late_count:
                self.late.append(batch_df.filter(is_late).select("_row.*"), batch_id)
                log.warning(
                    "%d rows of batch %d came behind the watermark; see %s",
                    late_count,
                    batch_id,
                    self.late.folder,
                )
            metadata = {
                "clock": get_latest_clock(prev_max_micros, batch_max_micros),
                "late": prev_metadata.get("late", 0) + late_count,
            }
            self.closed.append(
                self.finished(batch_df.filter(isnull("_row"))), batch_id, **metadata
            )

    def late_count(self) -> int:
        """Return the total number of late rows since the job's folder was created."""
        return self.closed.latest_notes().get("late", 0)

    def next_batch_id(self) -> int:
        """Return the ID of the first micro-batch that is not yet reflected in ``open_state``."""
        state_metadata_df = self.spark.read.format("state-metadata").load(
            self.checkpoint.path
        )
        return state_metadata_df.first()["maxBatchId"] + 1

    def open_state(self) -> DataFrame:
        """Read open windows from the state store: their keys, plus aggregates named after their functions."""
        state_df = self.spark.read.format("statestore").load(self.checkpoint.path)
        value_fields = state_df.schema["value"].dataType.names
        key_fields = [
            name
            for name in state_df.schema["key"].dataType.names
            if name not in value_fields
        ]
        return state_df.select(
            *(col("key")[name].alias(name) for name in key_fields), "value.*"
        )


def _compute_batch_boundaries(
    archive_df: DataFrame, time_column: str, min_batches: int
) -> list[int]:
    spark = archive_df.sparkSession
    rows_per_batch = (
        get_rows_per_task(spark)
        * _REPLAY_TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism
    )
    num_batches = max(min_batches, math.ceil(archive_df.count() / rows_per_batch))
    if num_batches == 1:
        return []
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return (
        archive_df.agg(
            percentile_approx(unix_micros(time_column), quantiles, 20 * num_batches)
        ).first()[0]
        or []
    )
