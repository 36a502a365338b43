"""Tests for exactly-once delivery across outages, partial writes and restarts."""

from __future__ import annotations

import json

import pytest
from py4j.protocol import Py4JJavaError

from tests.flaky import FlakyDatabase
from tests.frames import at, make_df, make_report, collect_rows, staging, collect_values
from tracklight.operators.scoring import to_facts
from tracklight.operators.validation import get_valid_reports
from tracklight.sources.database import (
    PASSWORD_ENV_VAR,
    SETTINGS_PREFIX,
    Database,
    Transaction,
)
from tracklight.sources.sinks import (
    DatabaseSink,
    FolderSink,
    ValidatingSink,
    WriteId,
    is_transient_error,
)
from tracklight.sources.tables import Table

# Some rows are legitimate duplicates and must all be delivered.
BATCHES = [[1, 2, 3], [4, 4], [5, 6], [7, None]]


@pytest.fixture
def folder_sink(spark, tmp_path):
    return FolderSink(spark, str(tmp_path / "sink"))


@pytest.fixture
def database_sink(spark):
    return DatabaseSink(spark, Database.embedded(spark), "delivered")


def _make_numbers_df(spark, values):
    return make_df(spark, [(value,) for value in values], "n long")


def test_folder_sink_retry_appends_only_missing_rows(spark, folder_sink):
    writes = [
        ((1, 0), [4]),
        ((1, 0), [4, 4, None]),
        ((1, 0), [4, 4, None]),
        ((1, 1), [4]),
        ((2, 0), [4]),
    ]
    for write_id, values in writes:
        folder_sink.write(_make_numbers_df(spark, values), WriteId(*write_id))
    assert collect_values(folder_sink.read(), "n") == [None, 4, 4, 4, 4]


def test_database_writes_are_atomic_and_idempotent_without_table_scan(
    spark, monkeypatch
):
    statements, prepare = [], Transaction._statement
    monkeypatch.setattr(
        Transaction,
        "_statement",
        lambda self, sql: statements.append(sql) or prepare(self, sql),
    )
    database = Database.embedded(spark)
    sink = DatabaseSink(
        spark, FlakyDatabase.like(database, ["up", "torn", "doubled"]), "delivered"
    )
    sink.write(_make_numbers_df(spark, [4]), WriteId(1, 0))
    for _ in range(2):
        with pytest.raises(OSError):
            sink.write(_make_numbers_df(spark, [4, 4, None]), WriteId(1, 1))
        assert collect_values(sink.read(), "n") == [4]
    for write_id, values in [
        ((1, 1), [4, 4, None]),
        ((1, 1), [4, 4, None]),
        ((2, 0), [4]),
    ]:
        sink.write(_make_numbers_df(spark, values), WriteId(*write_id))
    assert collect_values(sink.read(), "n") == [None, 4, 4, 4, 4]
    assert collect_rows(database.read(spark, "delivered_writes")) == [(1, 1), (2, 0)]
    assert {sql for sql in statements if "FROM delivered " in sql} == {
        "SELECT * FROM delivered WHERE 1 = 0"
    }


@pytest.mark.parametrize(
    "state, heals",
    [("08001", True), ("57014", True), ("28P01", False), ("42703", False)],
)
def test_connection_errors_and_timeouts_are_transient_but_auth_and_schema_errors_are_not(
    spark, state, heals
):
    java_error = spark._jvm.java.lang.RuntimeException(
        spark._jvm.java.sql.SQLException("made-up failure", state)
    )
    assert is_transient_error(Py4JJavaError("made-up failure", java_error)) == heals


def test_rows_violating_table_schema_are_quarantined_not_truncated(spark, tmp_path):
    database = Database.embedded(spark)
    with database.transaction(spark) as transaction:
        transaction.update("CREATE TABLE delivered (name VARCHAR(3), height DOUBLE)")
    sink = ValidatingSink(
        spark, DatabaseSink(spark, database, "delivered"), str(tmp_path)
    )
    df = make_df(
        spark,
        [("abc", 1.0), (None, None), ("abc ", 1.0), ("a", float("nan"))],
        "name string, height double",
    )
    for _ in range(2):
        sink.write(df, WriteId(1, 0))
    assert collect_rows(database.read(spark, "delivered")) == [
        (None, None),
        ("abc", 1.0),
    ]
    assert collect_values(sink.set_aside.read(), "reason") == [
        "height_not_finite",
        "name_too_long",
    ]
    assert sink.counts() == {"stored": 2, "set_aside": 2}


def test_database_sink_writes_points_as_ewkt(spark, database_sink):
    database_sink.write(
        to_facts(get_valid_reports(staging(spark, [make_report(1, 0)]))), WriteId(1, 0)
    )
    assert collect_rows(database_sink.read(), "coordinates", "event_timestamp") == [
        ("SRID=4326;POINT(-38.4 41.2)", at(0))
    ]


def test_reads_connection_settings_from_spark_conf_and_environment(spark, monkeypatch):
    # The URL and password are dummy values.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-real-password")
    session = spark.newSession()
    session.conf.set(
        SETTINGS_PREFIX + "url", "jdbc:postgresql://database.invalid/metro"
    )
    session.conf.set(SETTINGS_PREFIX + "queryTimeout", "5")
    database = Database.from_settings(session)
    assert database.url == "jdbc:postgresql://database.invalid/metro"
    assert database.options == {"queryTimeout": "5", "password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(database)


def _make_backlog_records(spark, record_ids):
    """Create backlog records diverted in reverse ID order. Record 3 has an intentionally truncated payload."""
    records = [
        (n, 0, at(-n), '{"train_id": "T' + ('"}' if n != 3 else "")) for n in record_ids
    ]
    return make_df(spark, records, "backlog_records")
