"""Streaming removal of the duplicate reports caused by polling a feed every two seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tracklight.functions.time import not_older_than
from tracklight.operators.repeats import deduplicate_reports
from tracklight.operators.scoring import latest_arrival
from tracklight.schemas import STAGING_FIELDS
from tracklight.session import run_in_parallel
from tracklight.sources.folders import Folder
from tracklight.sources.tables import RollingTable, Table
from tracklight.streaming.job import StreamJob


class DeduplicationStream(StreamJob):
    """Deduplicates staging rows with ``deduplicate_reports`` and appends them to the ``reports`` table.

    ``dropDuplicatesWithinWatermark`` is not sufficient: every duplicate must refresh its report's state TTL, and a
    report that reappears after the TTL must be emitted again, even when both copies are in the same micro-batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str | Folder, within_seconds: int = 600
    ) -> None:
        super().__init__(spark, folder)
        self._within_seconds = within_seconds
        self.reports = Table(spark, self.folder / "reports")
        self.sightings = RollingTable(
            spark, self.folder / "sightings", "arrived_at", within_seconds
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_df = self.sightings.read_or_empty(
            batch_df.select(*STAGING_FIELDS, "arrived_at").schema, before=batch_id
        )
        deduped_df = deduplicate_reports(
            batch_df.unionByName(seen_df, allowMissingColumns=True),
            self._within_seconds,
        )
        run_in_parallel(
            self.spark,
            lambda: self.reports.append_merging(
                deduped_df.filter(col("seq").isNotNull()), batch_id
            ),
            lambda: self._remember(batch_df, batch_id),
        )
        self.sightings.expire()

    def _remember(self, batch_df: DataFrame, batch_id: int) -> None:
        max_arrival_time = latest_arrival(batch_df)
        recent_df = batch_df.filter(
            not_older_than("arrived_at", self._within_seconds, max_arrival_time)
        )
        last_seen_df = recent_df.groupBy(*STAGING_FIELDS).agg(
            F.max("arrived_at").alias("arrived_at")
        )
        self.sightings.append(last_seen_df, max_arrival_time, batch_id)
