"""Tests for physical plan structure, which results on small tables do not reveal, and for queries on empty input."""

from __future__ import annotations

import re

import pytest

from tests.concurrently import started_cases
from tracklight.operators.messages import StopLocator, decode_messages
from tracklight.operators.scoring import (
    get_latest_per_train,
    score_reports,
    score_retained,
)
from tracklight.operators.validation import get_valid_reports
from tracklight.plans import maps, service
from tracklight.sources.inputs import read_input


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def _read_valid_reports(spark, data_dir):
    return get_valid_reports(read_input(spark, data_dir, "staged_positions"))


def test_scoring_uses_one_shuffle_and_no_self_join(spark, sample_dir, plan_of):
    plan = plan_of(
        score_reports(
            _read_valid_reports(spark, sample_dir),
            read_input(spark, sample_dir, "multiplier_zones"),
        )
    )
    assert [
        _count_operators(plan, name)
        for name in ("Scan parquet", "Exchange", r"\w*Join", "BroadcastHashJoin")
    ] == [1] * 4
    assert "IsNotNull(final_lat)" in plan


def test_tracker_pushes_down_time_filter_to_neighbour_scan(spark, sample_dir, plan_of):
    scored_df, _ = score_retained(
        _read_valid_reports(spark, sample_dir),
        read_input(spark, sample_dir, "multiplier_zones"),
    )
    [pushed_filters] = re.findall("PushedFilters: .*", plan_of(scored_df))
    assert "GreaterThanOrEqual(event_timestamp" in pushed_filters


def test_split_scoring_has_only_equi_joins_and_hash_shuffles(cramped, odd_dir, plan_of):
    plan = plan_of(
        score_reports(
            _read_valid_reports(cramped, odd_dir),
            read_input(cramped, odd_dir, "multiplier_zones"),
        )
    )
    assert not re.search("CartesianProduct|NestedLoop", plan)
    # The only subqueries are Spark's runtime Bloom filters, whose fixed-size sketches are merged in a single task.
    main_plan = plan.split("===== Subqueries")[0]
    assert set(re.findall(r"\) Exchange\n.*\nArguments: (\w+)", main_plan)) == {
        "hashpartitioning"
    }


def test_staging_has_no_python_udfs_or_shuffle(spark, sample_dir, plan_of):
    messages_df = decode_messages(read_input(spark, sample_dir, "topic_messages"))
    plan = plan_of(
        StopLocator(read_input(spark, sample_dir, "stops")).to_staging(messages_df)
    )
    assert _count_operators(plan, "Exchange") == 0 and not re.search(
        "Python|Arrow", plan
    )
    assert "ReadSchema: struct<value:binary>" in plan


def test_latest_per_train_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert (
        _count_operators(
            plan_of(get_latest_per_train(_read_valid_reports(spark, sample_dir))),
            "WindowGroupLimit",
        )
        == 2
    )


def test_stop_visits_pushes_down_filter_and_shuffles_once(spark, sample_dir, plan_of):
    plan = plan_of(service.stop_visits(spark, sample_dir))
    assert "EqualTo(current_status,STOPPED_AT)" in plan and "final_lat" not in plan
    assert _count_operators(plan, "Exchange") == 1


def test_track_resample_uses_one_shuffle_and_one_sort(spark, sample_dir, plan_of):
    plan = plan_of(maps.track_resample(spark, sample_dir))
    assert (_count_operators(plan, "Exchange"), _count_operators(plan, "Sort")) == (
        1,
        1,
    )


@pytest.fixture(scope="module")
def row_counts(request, spark, empty_dir):
    with started_cases(
        request, "query", lambda query: query(spark, empty_dir).count()
    ) as running_cases:
        yield running_cases
