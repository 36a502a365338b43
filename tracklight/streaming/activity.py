"""Streaming traffic aggregations by route and by stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tracklight.functions.columns import non_empty
from tracklight.functions.time import not_older_than, period_start, seconds_between
from tracklight.operators.messages import decode_messages
from tracklight.operators.scoring import latest_arrival
from tracklight.operators.traffic import lateness
from tracklight.schemas import STOPPED_AT
from tracklight.session import run_in_parallel
from tracklight.sources.folders import Folder
from tracklight.sources.tables import KeyedTable, Table
from tracklight.streaming.job import StreamJob, WatermarkJob, cached

_ROUTE_WINDOW_KEYS = ("window_start", "route_id")
_ROUTE_COUNT_COLUMNS = ("report_count", "stopped_count", "late_count")


class RouteActivityStream(StreamJob):
    """Upserts report and distinct train counts per route and event-time window into the ``windows`` table.

    A single report dated years ahead would advance an event-time watermark and cause all others to be dropped.
    Lateness is therefore measured against each report's own arrival time, and a window's per-train state is evicted
    once the window can no longer receive reports within the allowed lateness.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        window_seconds: int = 300,
        lateness_seconds: int = 600,
    ) -> None:
        super().__init__(spark, folder)
        self._window_seconds = window_seconds
        self._lateness_seconds = lateness_seconds
        self.windows = KeyedTable(
            spark, self.folder / "windows", _merge_window_versions
        )
        self.open_windows = Table(spark, self.folder / "open_windows")

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = period_start("event_timestamp", self._window_seconds)
        return stream.filter(
            col("train_id").isNotNull() & (lateness() <= self._lateness_seconds)
        ).select(
            window_start.alias("window_start"),
            "route_id",
            "train_id",
            "arrived_at",
            lit(1).alias("report_count"),
            col("current_status")
            .eqNullSafe(STOPPED_AT)
            .cast("int")
            .alias("stopped_count"),
            (seconds_between(window_start, "arrived_at") >= self._window_seconds)
            .cast("int")
            .alias("late_count"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = [F.sum(name).alias(name) for name in _ROUTE_COUNT_COLUMNS]
        combined_df = batch_df.unionByName(
            self.open_windows.read_or_empty(batch_df.schema, before=batch_id)
        )
        per_train_df = combined_df.groupBy(*_ROUTE_WINDOW_KEYS, "train_id").agg(
            F.max("arrived_at").alias("arrived_at"), *sum_exprs
        )
        with cached(per_train_df):
            ttl_seconds = self._window_seconds + self._lateness_seconds
            open_df = per_train_df.filter(
                not_older_than(
                    "window_start", ttl_seconds, latest_arrival(per_train_df)
                )
            )
            totals_df = per_train_df.groupBy(*_ROUTE_WINDOW_KEYS).agg(
                count("*").alias("train_count"), *sum_exprs
            )
            run_in_parallel(
                self.spark,
                lambda: self.windows.upsert(totals_df, batch_id),
                lambda: self.open_windows.replace(open_df, batch_id),
            )


def _merge_window_versions(versions: DataFrame) -> DataFrame:
    """Return the latest counts for each route and window. Counts never decrease, so the maximum is the latest."""
    count_columns = ("report_count", "train_count", "stopped_count", "late_count")
    return versions.groupBy(*_ROUTE_WINDOW_KEYS).agg(
        *(F.max(name).alias(name) for name in count_columns)
    )


class StopOccupancyStream(WatermarkJob):
    """Reads topic messages and finds sliding windows in which at least ``min_trains`` trains report the same stop.

    State is keyed by window, stop and train. That makes the distinct count exact and spreads a busy stop over
    all state partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        min_trains: int = 3,
        window: str = "120 seconds",
        slide: str = "30 seconds",
        watermark_delay_seconds: float = 10,
    ) -> None:
        super().__init__(
            spark, folder, "crowded_windows", "published_at", watermark_delay_seconds
        )
        self._min_trains = min_trains
        self._window = F.window("published_at", window, slide)

    def taken(self, stream: DataFrame) -> DataFrame:
        messages_df = decode_messages(stream.select("published_at", "value"))
        valid_df = messages_df.filter(
            non_empty("train_id") & non_empty("current_stop_id")
        )
        return valid_df.select("published_at", "current_stop_id", "train_id")

    def windows(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self._window, "current_stop_id", "train_id").count()

    def crowded_windows(self) -> DataFrame:
        """Return the windows that have reached ``min_trains``, whether closed or still open."""
        return self.closed.read(before=self.next_batch_id()).unionByName(
            self.finished(self.open_state())
        )

    def finished(self, windows_df: DataFrame) -> DataFrame:
        return (
            windows_df.groupBy(
                col("window.start").alias("window_start"), "current_stop_id"
            )
            .agg(count("*").alias("train_count"), F.sum("count").alias("message_count"))
            .filter(col("train_count") >= self._min_trains)
        )


class BusiestStopsStream(StreamJob):
    """Finds the heavy-hitter stops in topic messages, using at most ``max_counters`` rows of state.

    Implements the mergeable Misra-Gries summary (Agarwal et al., 2012): add a micro-batch's exact counts, then
    subtract the count ranked ``max_counters + 1`` from every counter. Each count is underestimated by at most
    ``1 / max_counters`` of the total.
    """

    def __init__(
        self, spark: SparkSession, folder: str | Folder, max_counters: int = 2000
    ) -> None:
        super().__init__(spark, folder)
        self._counters = max_counters
        self.summary = Table(spark, self.folder / "summary")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            decode_messages(stream.select("value"))
            .filter(non_empty("current_stop_id"))
            .select("current_stop_id")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        estimate = col("count_estimate")
        increments_df = batch_df.withColumns(
            {"count_estimate": lit(1).cast("long"), "messages": lit(1)}
        )
        summary_df = self.summary.read_or_empty(increments_df.schema, before=batch_id)
        by_stop = increments_df.unionByName(
            summary_df, allowMissingColumns=True
        ).groupBy("current_stop_id")
        merged_df = by_stop.agg(
            F.sum(estimate).alias("count_estimate"), count("messages").alias("messages")
        )
        with cached(merged_df):
            message_count = merged_df.agg(F.sum("messages")).first()[0] or 0
            top_counts = (
                merged_df.select(estimate)
                .orderBy(estimate.desc())
                .take(self._counters + 1)
            )
            decrement = top_counts[-1][0] if len(top_counts) > self._counters else 0
            pruned_df = (
                merged_df.filter(estimate > decrement)
                .withColumn("count_estimate", estimate - decrement)
                .drop("messages")
            )
            self.summary.replace(
                pruned_df.repartition(1),
                batch_id,
                messages=self._total(batch_id) + message_count,
            )

    def busiest(self, min_share: float = 0.005) -> DataFrame:
        """Return the stops with at least ``min_share`` of all messages. Approximate, with no false negatives."""
        total = self._total()
        busiest_df = self.summary.read().filter(
            col("count_estimate") >= (min_share - 1 / self._counters) * total
        )
        return busiest_df.withColumn("message_total", lit(total).cast("long"))

    def _total(self, before: int | None = None) -> int:
        return self.summary.latest_notes(before).get("messages", 0)
