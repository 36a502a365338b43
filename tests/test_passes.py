"""Test how many times a job scans its input, and that sharing a scan preserves results for edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import greatest, lit

from tests.frames import at, make_report, staging
from tracklight.operators.proximity.blocks import (
    BlockPartitioner,
    SkewStats,
    SearchRadius,
)
from tracklight.operators.validation import get_valid_reports
from tracklight.session import ROWS_PER_TASK_KEY
from tracklight.sources.tables import Table


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def _with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("crowd, task_rows", [(1000, 100), (3, 2)])
def test_detects_skewed_block_when_block_count_exceeds_sketch_capacity(
    spark, monkeypatch, crowd, task_rows
):
    session = spark.newSession()
    partitioner = BlockPartitioner(SearchRadius(0.0027), 120)
    max_block_sizes = []
    session.conf.set(ROWS_PER_TASK_KEY, task_rows)
    # Synthetic skew: the first reports share a point, and each remaining report is in its own tile.
    longitudes_df = session.range(0, 100_000, numPartitions=2).select(
        greatest("id", lit(crowd - 1.0)).alias("lon")
    )
    reports_df = longitudes_df.crossJoin(
        get_valid_reports(staging(session, [make_report(1, 0)])).drop("lon")
    )
    stats_df = reports_df.agg(
        *(
            expr.alias(name)
            for name, expr in partitioner.census_measures(lit(True)).items()
        )
    )

    def record_max_block_size(self, df, skew_stats):
        max_block_sizes.append(skew_stats.largest_block)
        return self, skew_stats

    monkeypatch.setattr(
        BlockPartitioner, "_with_shorter_periods", record_max_block_size
    )
    partitioner.layout(reports_df, census=SkewStats.of(stats_df.first().asDict()))
    assert crowd <= max_block_sizes[0] <= crowd + task_rows / 2
