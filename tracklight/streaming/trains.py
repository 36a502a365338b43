"""Per-train streaming jobs: service sessions, stall alerts, and zone crossings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    session_window,
    struct,
    unix_micros,
    when,
)

from tracklight.functions.columns import non_empty
from tracklight.functions.time import not_older_than, seconds_between
from tracklight.operators.crossings import (
    get_train_positions,
    with_zone_ids,
    detect_zone_crossings,
)
from tracklight.operators.ordered import KeyedOrder, running_max, running_sum
from tracklight.operators.scoring import latest_arrival, get_latest_per_train
from tracklight.operators.zones import ZoneIndex
from tracklight.schemas import ARRIVAL_ORDER
from tracklight.session import run_in_parallel
from tracklight.sources.folders import Folder
from tracklight.sources.tables import KeyedTable, Table
from tracklight.streaming.job import StreamJob, WatermarkJob, cached

INACTIVITY_TIMEOUT_SECONDS = 600


def _get_latest_arrivals(rows: DataFrame) -> DataFrame:
    return get_latest_per_train(rows, ARRIVAL_ORDER)


class SessionStream(WatermarkJob):
    """Tracks service sessions with session windows. The watermark closes them even if a train never reports again."""

    # Merge sessions before the shuffle so that a high-volume train does not overload a single task.
    query_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        inactivity_timeout_seconds: int = INACTIVITY_TIMEOUT_SECONDS,
        watermark_delay_seconds: float = 0.001,
    ) -> None:
        super().__init__(
            spark, folder, "sessions", "arrived_at", watermark_delay_seconds
        )
        self._silence_seconds = inactivity_timeout_seconds

    def taken(self, stream: DataFrame) -> DataFrame:
        return stream.filter(non_empty("train_id")).select(
            *ARRIVAL_ORDER, "train_id", "current_stop_id"
        )

    def windows(self, rows: DataFrame) -> DataFrame:
        report = struct(*ARRIVAL_ORDER, "current_stop_id")
        by_session = rows.groupBy(
            "train_id", session_window("arrived_at", f"{self._silence_seconds} seconds")
        )
        return by_session.agg(
            F.min(report).alias("min"),
            F.max(report).alias("max"),
            count("*").alias("count"),
        )

    def sessions(self) -> DataFrame:
        """Return all sessions, with a ``closed`` flag for those that have exceeded the inactivity timeout."""
        state_df = self.finished(self.open_state())
        max_end_micros = state_df.agg(F.max(unix_micros("ended_at"))).first()[0]
        sessions_df = self.closed.read(before=self.next_batch_id()).unionByName(
            state_df
        )
        return sessions_df.withColumn(
            "closed", ~not_older_than("ended_at", self._silence_seconds, max_end_micros)
        )

    def finished(self, windows_df: DataFrame) -> DataFrame:
        return windows_df.select(
            "train_id",
            col("min.arrived_at").alias("started_at"),
            col("max.arrived_at").alias("ended_at"),
            col("count").alias("report_count"),
            col("min.current_stop_id").alias("first_stop_id"),
            col("max.current_stop_id").alias("last_stop_id"),
        )


class StallAlertStream(StreamJob):
    """Appends one row to ``alerts`` when a train has kept reporting the same stop for ``stall_seconds``.

    A stay is a run of consecutive reports at one stop. Each train's open stay is carried into the next micro-batch
    as a single row holding its cumulative report count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        stall_seconds: int = 300,
        inactivity_timeout_seconds: int = INACTIVITY_TIMEOUT_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        self._stall_seconds = stall_seconds
        self._silence_seconds = inactivity_timeout_seconds
        self.alerts = Table(spark, self.folder / "alerts")
        self.open_stays = Table(spark, self.folder / "open_stays")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            non_empty("train_id") & non_empty("current_stop_id")
        ).select(
            "train_id",
            "current_stop_id",
            *ARRIVAL_ORDER,
            col("arrived_at").alias("since"),
            lit(1).cast("long").alias("reports"),
            lit(True).alias("is_new"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df.unionByName(
            self.open_stays.read_or_empty(batch_df.schema, before=batch_id)
        )
        with cached(self._stays(combined_df)) as stays_df:
            alerts_df = stays_df.filter("due.is_new").select(
                "due.seq",
                "train_id",
                "current_stop_id",
                col("since").alias("stalled_since"),
                col("due.arrived_at").alias("alerted_at"),
                (col("reports_until_due") + 1).alias("report_count"),
            )
            active_df = stays_df.filter(
                not_older_than(
                    "arrived_at", self._silence_seconds, latest_arrival(stays_df)
                )
            )
            open_df = (
                _get_latest_arrivals(active_df)
                .withColumn("is_new", lit(False))
                .select(*batch_df.columns)
            )
            run_in_parallel(
                self.spark,
                lambda: self.alerts.append_merging(alerts_df, batch_id),
                lambda: self.open_stays.replace(open_df, batch_id),
            )

    def _stays(self, rows: DataFrame) -> DataFrame:
        """Return one row per stay, with its last report and the first to reach the stall threshold (``due``)."""
        order = KeyedOrder(rows, ["train_id"], ARRIVAL_ORDER)
        is_run_start = col("starts_run")
        numbered_df = order.with_running(
            order.with_run_starts(rows, ["current_stop_id"], self._silence_seconds),
            stay=running_sum(is_run_start.cast("long")),
            began=running_max(when(is_run_start, col("since"))),
        )
        is_stalled = seconds_between("began", "arrived_at") >= self._stall_seconds
        return (
            numbered_df.groupBy(
                "train_id", "stay", "current_stop_id", col("began").alias("since")
            )
            .agg(
                F.max(struct(*ARRIVAL_ORDER)).alias("last"),
                F.min(when(is_stalled, struct(*ARRIVAL_ORDER, "is_new"))).alias("due"),
                F.sum("reports").alias("reports"),
                F.sum(when(~is_stalled, col("reports"))).alias("reports_until_due"),
            )
            .select("*", "last.*")
        )


class ZoneCrossingStream(StreamJob):
    """Appends a row to ``crossings`` whenever a train enters or leaves a zone. Inactivity does not count as an exit."""

    def __init__(
        self, spark: SparkSession, folder: str | Folder, zones: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._zones = ZoneIndex(zones)
        self._whereabouts = KeyedTable(
            spark, self.folder / "whereabouts", _get_latest_arrivals
        )
        self.crossings = Table(spark, self.folder / "crossings")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_train_positions(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = with_zone_ids(_get_latest_arrivals(batch_df), self._zones)
        previous_df = self._whereabouts.read_or_empty(latest_df.schema, before=batch_id)
        run_in_parallel(
            self.spark,
            lambda: self.crossings.append_merging(
                detect_zone_crossings(batch_df, self._zones, previous_df), batch_id
            ),
            lambda: self._whereabouts.upsert(latest_df, batch_id),
        )
