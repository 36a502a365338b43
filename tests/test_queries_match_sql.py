"""Compare every query expressible in SQL with its brute-force reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from tests.comparing import assert_tables_equal, run_sql
from tests.concurrently import started_cases
from tracklight.plans import (
    backlog,
    backlog_sql,
    feeds,
    feeds_sql,
    maps,
    maps_sql,
    service,
    service_sql,
    topic,
    topic_sql,
    zones,
    zones_sql,
)

SQL_OF_QUERY = {
    zones.zone_table_load: zones_sql.ZONE_TABLE_LOAD,
    zones.zone_containment_pairs: zones_sql.ZONE_CONTAINMENT_PAIRS,
    zones.zone_hourly_activity: zones_sql.ZONE_HOURLY_ACTIVITY,
    zones.zone_stays: zones_sql.ZONE_STAYS,
    feeds.feed_frozen_spells: feeds_sql.FEED_FROZEN_SPELLS,
    topic.topic_message_decode: topic_sql.TOPIC_MESSAGE_DECODE,
    topic.topic_offset_gaps: topic_sql.TOPIC_OFFSET_GAPS,
    topic.coordinate_source_by_route: topic_sql.COORDINATE_SOURCE_BY_ROUTE,
    topic.unknown_stop_report: topic_sql.UNKNOWN_STOP_REPORT,
    topic.backlog_depth_by_outage: topic_sql.BACKLOG_DEPTH_BY_OUTAGE,
    backlog.backlog_bulk_replay: backlog_sql.BACKLOG_BULK_REPLAY,
    backlog.backlog_ordered_replay: backlog_sql.BACKLOG_ORDERED_REPLAY,
    backlog.backlog_reconcile_merge: backlog_sql.BACKLOG_RECONCILE_MERGE,
    backlog.backlog_proximity_repair: backlog_sql.BACKLOG_PROXIMITY_REPAIR,
    backlog.backlog_batch_audit: backlog_sql.BACKLOG_BATCH_AUDIT,
    service.stop_visits: service_sql.STOP_VISITS,
    service.stop_headways: service_sql.STOP_HEADWAYS,
    service.segment_travel_times: service_sql.SEGMENT_TRAVEL_TIMES,
    service.transfer_connection_waits: service_sql.TRANSFER_CONNECTION_WAITS,
    service.peak_trains_in_service: service_sql.PEAK_TRAINS_IN_SERVICE,
    service.report_lateness_profile: service_sql.REPORT_LATENESS_PROFILE,
    maps.tracker_playback: maps_sql.TRACKER_PLAYBACK,
    maps.density_grid: maps_sql.DENSITY_GRID,
    maps.position_hotspots: maps_sql.POSITION_HOTSPOTS,
    maps.nearest_station_snap: maps_sql.NEAREST_STATION_SNAP,
    maps.shape_snap: maps_sql.SHAPE_SNAP,
    maps.track_resample: maps_sql.TRACK_RESAMPLE,
    maps.position_jumps: maps_sql.POSITION_JUMPS,
}


@pytest.fixture(
    scope="module",
    params=[
        ("spark", "sample_dir"),
        ("spark", "odd_dir"),
        ("cramped", "odd_dir"),
        ("spark", "empty_dir"),
    ],
    ids=["sample", "odd", "odd_and_split", "empty"],
)
def results(request):
    session, data_dir = map(request.getfixturevalue, request.param)

    def compute_actual_and_expected(query):
        return query(session, data_dir).toArrow(), run_sql(
            SQL_OF_QUERY[query], data_dir
        )

    with started_cases(request, "query", compute_actual_and_expected) as futures:
        yield futures


@pytest.mark.parametrize("query", SQL_OF_QUERY)
def test_query_matches_reference_sql(results, query):
    assert_tables_equal(*results[query].result())
