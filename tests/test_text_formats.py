"""Tests for JSON, CSV and ISO timestamp handling. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_seconds

from tests.frames import evaluate, make_df, collect_rows, staging
from tracklight.functions.csv_text import (
    CSV_TYPES,
    parse_decimal,
    narrowest_type,
    split_fields,
    split_lines,
)
from tracklight.functions.time import (
    from_epoch_seconds,
    from_iso,
    period_start,
    to_iso,
    utc_date,
)
from tracklight.operators.messages import decode_messages
from tracklight.plans.backlog import backlog_record_encode
from tracklight.schemas import MESSAGE_FIELDS, STAGING_FIELDS


def _decode(spark, payloads):
    """Decode each payload to a dict of its non-null fields, or None if it cannot be parsed."""
    topic_df = make_df(
        spark, enumerate(payloads), "place int, value binary"
    ).repartition(2)
    rows = collect_rows(decode_messages(topic_df), "place", "readable", *MESSAGE_FIELDS)
    assert all(readable or set(fields) == {None} for _, readable, *fields in rows)
    return [
        (
            {
                name: value
                for name, value in zip(MESSAGE_FIELDS, fields)
                if value is not None
            }
            if readable
            else None
        )
        for _, readable, *fields in rows
    ]


def test_decode_requires_single_valid_json_object(spark):
    payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b'[{"train_id": "a"}]',
        b'{"train_id": "a"',
    ]
    payloads += [
        b"{} {}",
        b"{},{}",
        b"{}]",
        b"{}}",
        b"{} x",
        b"{'train_id': 'a'}",
        b'{train_id: "a"}',
        b'{"a": 1,}',
    ]
    payloads += [
        b'{"latitude": NaN}',
        b'{"latitude": 01}',
        b'{"train_id": "\xff"}',
        b'{"train_id": "a\nb"}',
        b"{/**/}",
    ]
    assert _decode(spark, payloads) == [None] * len(payloads)


def test_type_mismatch_nulls_only_affected_field(spark):
    cases = {
        b" {\n} ": {},
        b'{"latitude": "41.2", "longitude": -38, "train_id": "a"}': {
            "longitude": -38.0,
            "train_id": "a",
        },
        b'{"latitude": "NaN", "longitude": "Infinity", "timestamp": ""}': {},
        b'{"latitude": [1, {"latitude": 2}], "longitude": true, "timestamp": 5}': {
            "timestamp": 5
        },
        b'{"latitude": {"longitude": 2}, "route_id": "r"}': {"route_id": "r"},
        b'{"timestamp": 1.5, "latitude": 1e2}': {"latitude": 100.0},
        b'{"timestamp": 9223372036854775808, "route_id": null}': {},
        b'{"timestamp": -9223372036854775808}': {"timestamp": -(2**63)},
        b'{"train_id": 7, "route_id": true, "current_status": [1]}': {
            "train_id": "7",
            "route_id": "true",
            "current_status": "[1]",
        },
        b'{"train_id": 1.50, "route_id": 1e3}': {"train_id": "1.50", "route_id": "1e3"},
        b'{"train_id": 1.50, "train_id": "1.5"}': {"train_id": "1.5"},
        b'{"Train_ID": "a", "other": {"train_id": "b"}}': {},
        b'{"train_id": "a", "train_id": "b", "route_id": "r", "route_id": null}': {
            "train_id": "b"
        },
        b'{"latitude": 1, "latitude": "x", "longitude": "x", "longitude": 2}': {
            "longitude": 2.0
        },
        json.dumps({"train_id": '\N{METRO} "\\'}).encode(): {
            "train_id": '\N{METRO} "\\'
        },
    }
    assert _decode(spark, list(cases)) == list(cases.values())


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.fixed_dictionaries(
            {},
            optional={
                "train_id": st.text(),
                "latitude": st.floats(allow_nan=False, allow_infinity=False),
                "timestamp": st.integers(-(2**63), 2**63 - 1),
            },
        ),
        min_size=30,
    )
)
def test_valid_messages_are_decoded_losslessly(spark, messages):
    assert (
        _decode(spark, [json.dumps(message).encode() for message in messages])
        == messages
    )


def test_staging_rows_round_trip_through_backlog_records(spark, metro, odd_dir):
    restored_by_seq = {
        row["seq"]: row
        for row in backlog_record_encode(spark, odd_dir).toArrow().to_pylist()
    }
    assert len(restored_by_seq) == len(metro.staged_positions)
    for original in metro.staged_positions:
        cleaned_values = [
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in original[2:]
        ]
        expected, row, event_time = (
            dict(zip(STAGING_FIELDS, cleaned_values)),
            restored_by_seq[original.seq],
            original.event_timestamp,
        )
        assert {name: row[name] for name in STAGING_FIELDS} == expected
        assert row["iso_time"] == (
            event_time and event_time.replace(tzinfo=None).isoformat()
        )
        assert json.loads(row["payload"]) == expected | {
            "event_timestamp": row["iso_time"]
        }


def test_iso_timestamps_are_parsed_strictly(spark):
    noon = datetime(2026, 3, 8, 12, tzinfo=UTC)
    valid = [
        "2026-03-08T12:00:00",
        "2026-03-08T12:00:00Z",
        "2026-03-08T17:30:00+05:30",
        "2026-03-08T11:00:00.0-01:00",
    ]
    invalid = [
        "2026-03-08 12:00:00",
        "2026-03-08",
        "2026-02-30T12:00:00",
        "2026-03-08T12:00:00 ",
        "soon",
        "",
        None,
    ]
    assert evaluate(spark, from_iso("input"), valid + invalid) == [noon] * len(
        valid
    ) + [None] * len(invalid)


def test_iso_timestamps_round_trip_across_dst_transitions(spark):
    timestamps = [datetime(2026, 11, 1, hour, 45, tzinfo=UTC) for hour in range(8)]
    timestamps += [
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        datetime(2026, 3, 8, 2, 30, 0, 1, UTC),
    ]
    assert (
        evaluate(spark, from_iso(to_iso("input")), timestamps, "timestamp")
        == timestamps
    )


def test_epoch_seconds_out_of_range_are_null(spark):
    seconds = [-1, 0, 253402300799, 253402300800, 2**62]
    actual = evaluate(spark, unix_seconds(from_epoch_seconds("input")), seconds, "long")
    assert actual == [None, 0, 253402300799, None, None]


def test_periods_are_utc_and_round_down_before_the_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        datetime(2026, 1, 1, 0, 10, tzinfo=UTC),
    ]
    hours = [timestamp.replace(minute=0, second=0) for timestamp in timestamps]
    assert (
        evaluate(spark, period_start("input", 3600), timestamps, "timestamp") == hours
    )
    assert evaluate(spark, utc_date("input"), timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2026, 1, 1),
    ]


def test_split_lines_removes_bom_and_blank_lines(spark):
    assert evaluate(
        spark, split_lines("input"), ["\N{BOM}a\r\n\r\n b \nc", "", "\n"]
    ) == [["a", " b ", "c"], [], []]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text('a ,"é\\'), min_size=1, max_size=5), min_size=30),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_parses_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        evaluate(spark, split_fields("input"), buffer.getvalue().splitlines())
        == records
    )


def test_csv_type_inference_and_decimal_parsing(spark):
    expected_types = {
        "+7": "int",
        "007": "int",
        "-2147483649": "bigint",
        "9223372036854775808": "double",
        "-1.50": "double",
    }
    expected_types |= dict.fromkeys(
        ["1e3", "1.", ".5", " 1", "NaN", "\N{ARABIC-INDIC DIGIT THREE}"], "string"
    )
    type_indices = evaluate(spark, narrowest_type(col("input")), list(expected_types))
    assert [CSV_TYPES[index] for index in type_indices] == list(expected_types.values())
    expected_numbers = [
        None if data_type == "string" else float(text)
        for text, data_type in expected_types.items()
    ]
    assert (
        evaluate(spark, parse_decimal(col("input")), list(expected_types))
        == expected_numbers
    )
