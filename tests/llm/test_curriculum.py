from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.frames import make_df, collect_rows
from tests.llm.brute_force import capped_shares
from tracklight.llm.curriculum import (
    plan_mixture,
    assign_schedules_round_robin,
    training_order,
)
from tracklight.session import settings

SCHEDULES = {
    "hot": [1.0, 3.0],
    "late": [0.0, 0.0, 8.0],
    "scarce": [9.0, 9.0],
    None: [2.0, 0.0],
    "muted": [0.0, 0.0],
}
WEIGHTS = {"hot": 2, "late": 2, "scarce": 9, None: 1}


def _make_corpus():
    rng = random.Random(1)
    sources = (
        ["hot"] * 1200
        + ["late"] * 500
        + ["scarce"] * 40
        + [None] * 400
        + ["muted", "unscheduled"] * 20
    )
    return [
        (n, "word " * rng.randrange(12), source) for n, source in enumerate(sources)
    ]


def _build_mixture_plan(
    spark, budget_share=1.2, max_epochs=2.5, schedules=SCHEDULES, partitions=3
):
    docs = make_df(
        spark, _make_corpus(), "doc_id long, text string, source string"
    ).repartition(partitions)
    schedules_df = spark.createDataFrame(
        list(schedules.items()), "source string, schedule array<double>"
    )
    return plan_mixture(docs, schedules_df, budget_share, max_epochs)


@pytest.mark.parametrize("budget_share, max_epochs", [(0.1, 1), (1.2, 2.5), (9, 2)])
def test_sampled_word_count_matches_capped_share_per_source(
    spark, budget_share, max_epochs
):
    rows = collect_rows(
        _build_mixture_plan(spark, budget_share, max_epochs),
        "source",
        "size",
        "source_size",
        "target",
        "taken",
    )
    sizes, sampled_words = Counter(), Counter()
    for source, size, _, _, num_words in rows:
        sizes[source] += size
        sampled_words[source] += num_words
        assert num_words <= np.ceil(max_epochs) * size
    targets = capped_shares(sizes, WEIGHTS, budget_share * sizes.total(), max_epochs)
    assert {row[0]: row[2] for row in rows} == dict(sizes)
    assert {row[0]: row[3] for row in rows} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5001)


def test_training_order_follows_source_schedules(spark):
    ordered_rows = (
        training_order(_build_mixture_plan(spark))
        .select("source", "words", "position", "epoch")
        .collect()
    )
    positions = [row.position for row in ordered_rows]
    assert positions == sorted(positions) and 0 < positions[0] and positions[-1] < 1
    cdfs = {
        "hot": lambda t: (t + t * t) / 2,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
        None: lambda t: 2 * t - t * t,
    }
    for source, cdf in cdfs.items():
        source_rows = [row for row in ordered_rows if row.source == source]
        counts = np.array([row.words for row in source_rows])
        assert (counts.cumsum() - counts / 2) / counts.sum() == pytest.approx(
            [cdf(row.position) for row in source_rows]
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )


def test_plan_is_independent_of_partitioning_and_broadcasts(spark, cramped):
    with settings(cramped, {"spark.sql.shuffle.partitions": 3}):
        actual = collect_rows(
            _build_mixture_plan(cramped, partitions=7),
            "doc_id",
            "taken",
            "uses.position",
        )
    assert actual == collect_rows(
        _build_mixture_plan(spark), "doc_id", "taken", "uses.position"
    )


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, zip([None, "b", "B", "é", "b", "\N{METRO}", "\uffff"]), "source string"
    )
    schedules = assign_schedules_round_robin(docs, [(5, 5), (2, 2), (1, 1)])
    first_weights = dict(collect_rows(schedules.selectExpr("source", "schedule[0]")))
    assert first_weights == {
        "B": 5,
        "b": 2,
        "é": 1,
        "\uffff": 5,
        "\N{METRO}": 2,
        None: 1,
    }


@pytest.mark.parametrize("schedule", [[1.0], [1.0, -1.0], [1.0, None], None])
def test_rejects_invalid_schedule(spark, schedule):
    with pytest.raises(ValueError, match="schedule"):
        _build_mixture_plan(spark, schedules={"hot": schedule})
