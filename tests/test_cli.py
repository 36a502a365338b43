"""End-to-end tests that run the CLI commands in the order an operator would."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.feed_bytes import Vehicle, encode_feed_message
from tests.frames import make_arrow_table, at, make_report, collect_rows, collect_values
from tracklight.cli import main
from tracklight.schemas import REPORT_STRING_FIELDS
from tracklight.session import settings
from tracklight.sources.addresses import open_table, open_topic
from tracklight.sources.database import SETTINGS_PREFIX, Database
from tracklight.sources.topics import KafkaTopic


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner that expands ``@`` to a directory with minimal schedule, zone, feed and staging data."""
    vehicles = [Vehicle(train_id, "R", stop_id="A") for train_id in ("T1", "T2")]
    zone = (1, "centre", 3, "POLYGON((-39 41, -38 41, -38 42, -39 42, -39 41))")
    inputs = {
        "feed": make_arrow_table(
            [(1, 1, "feed", at(0), 200, encode_feed_message(vehicles))],
            "feed_snapshots",
        ),
        "outlines": make_arrow_table([zone], "multiplier_zones"),
        "no_outlines": make_arrow_table([], "multiplier_zones"),
        "staged": make_arrow_table(
            [make_report(1, 0, "A"), make_report(2, 200, "B", final_lat=41.3)],
            "staged_positions",
        ),
        "backlog": make_arrow_table(
            [(1, 0, at(0), '{"train_id": "T9"}')], "backlog_records"
        ),
    }
    for name, table in inputs.items():
        (tmp_path / name).mkdir()
        pq.write_table(table, tmp_path / name / "rows.parquet")
    release_dir = tmp_path / "releases" / "metro" / "1"
    release_dir.mkdir(parents=True)
    (release_dir / "stops.txt").write_text("stop_id,stop_lat,stop_lon\nA,41.2,-38.4\n")
    with settings(spark, {SETTINGS_PREFIX + "url": Database.embedded(spark).url}):
        yield lambda command: main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        )


@pytest.fixture
def table(spark, tmp_path):
    return lambda address: open_table(spark, address.replace("@", f"{tmp_path}/"))


def test_streaming_pipeline_end_to_end(run, table):
    run("load-gtfs --source @releases/metro/1 --destination @static --publish")
    run("import-zones --zones @outlines --destination @static")
    run(
        "publish --source @feed --topic @topic --folder @publishing --trigger available-now"
    )
    consumer_args = "--topic @topic --stops jdbc:stops --trigger available-now"
    run(f"stage {consumer_args} --sink @staging --folder @stager")
    run(
        f"track {consumer_args} --zones @static/zones --sink jdbc:facts --tracker jdbc:tracker --expire-sink --folder @live"
    )
    assert collect_rows(table("@staging"), "train_id", "final_lat") == [
        ("T1", 41.2),
        ("T2", 41.2),
    ]
    for address in ("jdbc:facts", "jdbc:tracker", "@live/tracker"):
        assert collect_rows(table(address), "train_id", "current_score") == [
            ("T1", 30),
            ("T2", 180),
        ]


def test_stage_and_replay_write_to_same_existing_staging_table(spark, run, table):
    string_columns_ddl = ", ".join(
        f"{name} VARCHAR(100)" for name in REPORT_STRING_FIELDS
    )
    other_columns_ddl = "event_timestamp TIMESTAMP, final_lat DOUBLE, final_lon DOUBLE"
    with Database.from_settings(spark).transaction(spark) as transaction:
        transaction.update(
            f"CREATE TABLE staging ({string_columns_ddl}, {other_columns_ddl})"
        )
    run("load-gtfs --source @releases/metro/1 --destination @static")
    run(
        "publish --source @feed --topic @topic --folder @publishing --trigger available-now"
    )
    for index, sink in 2 * list(enumerate(["jdbc:staging", "@staging"])):
        run(
            f"stage --topic @topic --stops @static/stops --sink {sink} --folder @stage{index} --trigger available-now"
        )
        run(f"replay --backlog @backlog --sink {sink} --folder @replay{index}")
        assert collect_values(table(sink), "train_id") == ["T1", "T2", "T9"]
    assert len(table("jdbc:staging").columns) == 7
    assert collect_rows(table("@staging"), "message_id", "record_id") == [
        (None, 1),
        (0, None),
        (1, None),
    ]


def test_streaming_facts_can_be_upgraded_and_rescored(run, table):
    run("load-gtfs --source @releases/metro/1 --destination @static")
    run(
        "publish --source @feed --topic @topic --folder @publishing --trigger available-now"
    )
    consumer_args = "--topic @topic --stops @static/stops --trigger available-now"
    run(
        f"track {consumer_args} --zones @no_outlines --sink facts:@history --folder @live"
    )
    run("upgrade --source @history --destination @upgraded")
    for facts_path in ("@history", "@upgraded"):
        run(f"rescore --facts {facts_path} --zones @outlines")
        assert collect_values(table(facts_path), "current_score") == [30, 180]


def test_batch_commands(run, table):
    run(
        "load-schedule --source @releases --destination @static --manifest stops.txt=platforms --publish"
    )
    run(
        "backfill --archive @feed --stops jdbc:platforms --zones @outlines --destination @past"
    )
    assert collect_values(table("@past/facts"), "current_score") == [30, 180]
    run("rescore --facts @past/facts --zones @no_outlines")
    assert collect_values(table("@past/facts"), "current_score") == [10, 60]
    run(
        "score --staging @staged --zones @outlines --destination @scored --radius 0.2 --lookback 300"
    )
    assert collect_values(table("@scored/facts"), "current_score") == [30, 180]
    run("repair --facts @scored/facts --backlog @backlog")
    run("rescore --facts @scored/facts --zones @no_outlines")
    assert collect_values(table("@scored/facts"), "current_score") == [10, 60]
    run("compact --facts @scored/facts")
    run("upgrade --source @staged --destination @upgraded")
    assert collect_values(table("@upgraded"), "in_zone") == [False, False]
    run(
        "replay --backlog @backlog --sink @replayed --folder @replay --rows-per-write 10"
    )
    assert collect_values(table("@replayed"), "train_id") == ["T9"]


def test_query_command_runs_named_query(run, table, odd_dir):
    run(f"query trip_coverage_by_route --data {odd_dir} --output @coverage")
    assert "ghost route" in collect_values(table("@coverage"), "route_id")
    with pytest.raises(SystemExit):
        run(f"query no_such_query --data {odd_dir}")


def test_open_topic_parses_kafka_uri():
    assert open_topic("kafka://a.invalid:9092,b.invalid:9092/raw") == KafkaTopic(
        "a.invalid:9092,b.invalid:9092", "raw"
    )
