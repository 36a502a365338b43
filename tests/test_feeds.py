"""Tests that compare feed query results with the source data of the synthetic snapshots."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from tests.feed_bytes import as_float32
from tests.frames import at, make_df, in_order, collect_rows
from tracklight.plans import feeds
from tracklight.sources.topics import convert_kafka_records


def _get_vehicles(snapshot):
    return [entity for entity in snapshot.entities or [] if entity is not None]


def _sort_by_fetch_time(snapshots):
    return sorted(
        snapshots, key=lambda snapshot: (snapshot.fetched_at, snapshot.snapshot_id)
    )


def _group_by_feed(snapshots):
    for feed_name in {snapshot.feed_name for snapshot in snapshots}:
        yield feed_name, _sort_by_fetch_time(
            snapshot for snapshot in snapshots if snapshot.feed_name == feed_name
        )


def _expected_messages(snapshot):
    for index, vehicle in enumerate(snapshot.entities or []):
        if vehicle is not None:
            yield (
                snapshot.snapshot_id,
                index,
                vehicle.trip_id or "",
                vehicle.route_id or "",
                as_float32(vehicle.latitude or 0.0),
                as_float32(vehicle.longitude or 0.0),
                {0: "INCOMING_AT", 1: "STOPPED_AT"}.get(
                    vehicle.status, "IN_TRANSIT_TO"
                ),
                vehicle.stop_id or "",
                vehicle.timestamp or int(snapshot.fetched_at.timestamp()),
            )


def test_kafka_records_get_unique_ids_from_partition_and_offset(spark):
    partition_offsets = [(0, 5), (1, 5), (0, 6), (1, 2**40)]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    messages_df = convert_kafka_records(
        make_df(spark, [(*pair, at(0), b"{}") for pair in partition_offsets], schema)
    )
    rows = collect_rows(messages_df, "message_id", "topic_partition", "topic_offset")
    assert [row[1:] for row in rows] == partition_offsets
    assert len({row[0] for row in rows}) == len(partition_offsets)
    with pytest.raises(Exception, match="no message id"):
        convert_kafka_records(
            make_df(spark, [(0, 2**47, at(0), b"{}")], schema)
        ).collect()


def test_decode_audit(spark, metro, odd_dir):
    def get_expected_audit(snapshot):
        if snapshot.entities is None:
            return {None: "no_response", 200: "undecodable"}.get(
                snapshot.status_code, "http_error"
            ), *[None] * 5
        vehicles = _get_vehicles(snapshot)
        num_with_position = sum(
            bool(vehicle.latitude and vehicle.longitude) for vehicle in vehicles
        )
        num_missing_timestamp = sum(not vehicle.timestamp for vehicle in vehicles)
        return (
            "decoded",
            len(snapshot.entities),
            len(vehicles),
            num_with_position,
            num_missing_timestamp,
            snapshot.header_time,
        )

    expected = in_order(
        (snapshot.snapshot_id, snapshot.feed_name, *get_expected_audit(snapshot))
        for snapshot in metro.snapshots
    )
    assert collect_rows(feeds.feed_decode_audit(spark, odd_dir)) == expected


def test_poll_counts(spark, metro, odd_dir):
    expected = []
    for poll_id, group in groupby(
        metro.snapshots, key=lambda snapshot: snapshot.poll_id
    ):
        snapshots = list(group)
        fetch_times = [snapshot.fetched_at for snapshot in snapshots]
        train_ids = [
            vehicle.trip_id
            for snapshot in snapshots
            for vehicle in _get_vehicles(snapshot)
        ]
        num_skipped = sum(snapshot.entities is None for snapshot in snapshots)
        expected.append(
            (
                poll_id,
                min(fetch_times),
                max(fetch_times),
                len(snapshots),
                num_skipped,
                len(train_ids),
                len(set(train_ids) - {None}),
            )
        )
    assert collect_rows(feeds.poll_ingest_counts(spark, odd_dir)) == expected


def test_polling_yield(spark, metro, odd_dir):
    fetches_by_feed_hour = defaultdict(lambda: defaultdict(list))
    for snapshot in metro.snapshots:
        hour = snapshot.fetched_at.replace(minute=0, second=0, microsecond=0)
        for message in _expected_messages(snapshot):
            fetches_by_feed_hour[snapshot.feed_name, hour][message[2:]].append(
                snapshot.fetched_at.timestamp()
            )
    expected = []
    for feed_hour, reports in fetches_by_feed_hour.items():
        fetch_counts = [len(fetch_times) for fetch_times in reports.values()]
        num_fresh = sum(
            message[-1] > min(fetch_times) - 120
            for message, fetch_times in reports.items()
        )
        expected.append(
            (
                *feed_hour,
                sum(fetch_counts),
                len(fetch_counts),
                num_fresh,
                max(fetch_counts),
            )
        )
    assert collect_rows(feeds.feed_polling_yield(spark, odd_dir)) == in_order(expected)


def test_failure_streaks(either_session, metro, odd_dir):
    expected = []
    for feed_name, snapshots in _group_by_feed(metro.snapshots):
        streaks = [
            list(streak)
            for _, streak in groupby(
                snapshots, key=lambda snapshot: snapshot.entities is None
            )
        ]
        for streak, next_streak in zip(streaks, [*streaks[1:], None]):
            if streak[0].entities is None:
                status_codes = [snapshot.status_code for snapshot in streak]
                counts = len(streak), status_codes.count(None), status_codes.count(200)
                recovered_at = next_streak and next_streak[0].fetched_at
                expected.append(
                    (
                        feed_name,
                        streak[0].snapshot_id,
                        streak[0].fetched_at,
                        *counts,
                        recovered_at,
                    )
                )
    assert collect_rows(
        feeds.feed_failure_streaks(either_session, odd_dir)
    ) == in_order(expected)


def test_train_changes(either_session, metro, odd_dir):
    expected = []
    for feed_name, snapshots in _group_by_feed(
        [snapshot for snapshot in metro.snapshots if snapshot.entities is not None]
    ):
        prev_stops = {}
        for snapshot in snapshots:
            curr_stops = {
                vehicle.trip_id: vehicle.stop_id or ""
                for vehicle in _get_vehicles(snapshot)
                if vehicle.trip_id
            }
            for train_id in prev_stops.keys() | curr_stops.keys():
                if prev_stops.get(train_id) != curr_stops.get(train_id):
                    change = (
                        "appeared"
                        if train_id not in prev_stops
                        else "vanished" if train_id not in curr_stops else "moved"
                    )
                    expected.append(
                        (
                            snapshot.snapshot_id,
                            train_id,
                            feed_name,
                            change,
                            prev_stops.get(train_id),
                            curr_stops.get(train_id),
                        )
                    )
            prev_stops = curr_stops
    assert collect_rows(feeds.feed_train_changes(either_session, odd_dir)) == in_order(
        expected
    )
