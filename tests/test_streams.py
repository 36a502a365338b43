"""Test that streaming results are unaffected by micro-batch boundaries, empty batches, restarts and retries."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.frames import at, make_report, collect_rows, staging, collect_values
from tracklight.sources.database import Database
from tracklight.streaming.repeats import DeduplicationStream
from tracklight.streaming.trains import SessionStream, StallAlertStream


class StreamCase(NamedTuple):
    """A streaming test case: the reference SQL, a function that reads the result, and extra job arguments."""

    sql: str
    result: Callable
    needs: tuple[str, ...] = ()
    source: str = "staged_positions"


def _make_edge_case_batches(metro, source):
    """Split the table into arrival-ordered batches, with an empty batch between rows that share a timestamp."""
    arrival_index = {"staged_positions": 1, "topic_messages": 3}[source]
    rows = sorted(getattr(metro, source), key=lambda row: (row[arrival_index], row[0]))
    split_index = [row[arrival_index] for row in rows].index(at(2390)) + 20
    return [rows[:200], rows[200:split_index], [], rows[split_index:]]


def _crash_before_commit(job, stream):
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("a crash that the test makes up")

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="a crash that the test makes up"):
        job.catch_up(stream)


def _process_batches(job, *batches):
    for batch_id, reports in enumerate(batches):
        job.process(job.prepare(staging(job.spark, reports)), batch_id)
    return job


def _stored(folder: Path, column: str) -> list:
    """Return a column's sorted values from all Parquet files under a folder, even those a table no longer reads."""
    tables = [pq.ParquetFile(path).read() for path in folder.rglob("*.parquet")]
    return sorted(value for table in tables for value in table[column].to_pylist())


def make_message(offset, arrival, **fields):
    default_fields = {
        "latitude": 41.2,
        "longitude": -38.4,
        "timestamp": int(at(arrival).timestamp()),
    }
    return offset, 0, offset, at(arrival), json.dumps(default_fields | fields).encode()


def test_each_duplicate_extends_deduplication_state_ttl(spark, tmp_path):
    duplicate_batches = [
        [make_report(seq, arrival, event_timestamp=at(0))]
        for seq, arrival in enumerate([0, 600, 1200, 1801])
    ]
    job = _process_batches(
        DeduplicationStream(spark, str(tmp_path)), *duplicate_batches
    )
    assert collect_values(job.reports.read(), "seq") == [0, 3]
    assert _stored(tmp_path / "sightings", "arrived_at") == [at(1801)]


def test_stall_alerts_once_and_inactive_trains_are_evicted(spark, tmp_path):
    batches = (
        [make_report(1, 0), make_report(2, 5, "GONE"), make_report(3, 299)],
        [make_report(4, 300)],
        [make_report(5, 700)],
    )
    job = _process_batches(StallAlertStream(spark, str(tmp_path)), *batches)
    assert collect_rows(job.alerts.read(), "seq", "stalled_since", "report_count") == [
        (4, at(0), 3)
    ]
    assert collect_values(job.open_stays.read(), "train_id") == ["T1"]


def test_inactive_session_is_written_on_timeout(spark, tmp_path):
    job = SessionStream(spark, str(tmp_path))
    job.replay(
        staging(
            spark, [make_report(1, 0, "GONE"), make_report(2, 50), make_report(3, 650)]
        ),
        min_batches=1,
    )
    assert collect_values(job.closed.read(), "train_id") == ["GONE"]
    assert collect_rows(job.sessions(), "train_id", "report_count", "closed") == [
        ("GONE", 1, True),
        ("T1", 2, False),
    ]


def test_rows_behind_watermark_are_counted_and_stored(spark, tmp_path):
    for archive in (
        [make_report(1, 0), make_report(2, 5000)],
        [make_report(3, 10, "LATE"), make_report(4, 5000)],
    ):
        job = SessionStream(spark, str(tmp_path))
        job.replay(staging(spark, archive), min_batches=1)
    assert (job.late_count(), collect_values(job.late.read(), "seq")) == (1, [3])
    assert collect_values(job.sessions(), "report_count") == [1, 2]


def test_second_archive_replay_resumes_from_saved_state(spark, tmp_path):
    for archive in ([make_report(1, 0), make_report(2, 100)], [make_report(3, 300)]):
        job = StallAlertStream(spark, str(tmp_path))
        job.replay(staging(spark, archive))
    assert collect_rows(job.alerts.read(), "seq", "report_count") == [(3, 3)]
