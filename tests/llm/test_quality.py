from __future__ import annotations

import random

import numpy as np
import pytest

from tests.frames import make_df, collect_rows, collect_values
from tests.llm.corpora import documents, generate_junk, generate_prose
from tracklight.llm.ordinal import (
    FEATURES_SCHEMA,
    fit_cumulative_link,
    sample_graded_documents,
)
from tracklight.llm.quality import QualityModel


def _generate_graded_texts(rng, count):
    """Return (text, grade) pairs with grades 0 to 3. Lower grades contain more junk text."""
    return [
        (
            f"{generate_prose(rng, n % 4 * 40)} {generate_junk(rng, 120 - n % 4 * 40)}",
            n % 4,
        )
        for n in range(count)
    ]


def _make_grades_df(spark, grades):
    return make_df(spark, enumerate(grades), "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = zip(*_generate_graded_texts(random.Random(1), 400))
    return QualityModel.fit(
        documents(spark, [*texts, None, "unrated"]),
        _make_grades_df(spark, [*grades, 3, None]),
        grades=4,
    )


def test_fit_recovers_known_weights_and_thresholds(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(5000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-2.0, 0.5, 1.0]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = [
        (n, int(grade), ([0, 1, 3], row.tolist()))
        for n, (grade, row) in enumerate(zip(grades, features))
    ]
    examples_df = spark.createDataFrame(
        rows, f"draw long, grade int, features {FEATURES_SCHEMA}"
    )
    link = fit_cumulative_link(examples_df, dimension=5, grades=4, ridge=0.1)
    assert link.weights == pytest.approx([2, -1, 0, 0, 0], abs=0.12)
    assert link.thresholds == pytest.approx(thresholds, abs=0.12)


def test_fit_uses_all_examples_with_large_feature_vectors(spark):
    # Each example has one unique feature and 4000 shared features.
    indices = "array(int(id)) || sequence(1200, 5199)"
    values = "array(1F) || array_repeat(0.001F, 4000)"
    features_expr = (
        f"named_struct('indices', {indices}, 'values', {values}) AS features"
    )
    examples_df = spark.range(1200).selectExpr(
        "xxhash64(id) AS draw", "int(id % 2) AS grade", features_expr
    )
    unique_feature_weights = fit_cumulative_link(
        examples_df, dimension=5200, grades=2, ridge=0.1
    ).weights[:1200]
    assert np.count_nonzero(unique_feature_weights) == 1200
    assert np.sign(unique_feature_weights).tolist() == [-1, 1] * 600


def test_predicts_held_out_grades_and_selects_by_tail_probability(spark, model):
    texts, grades = zip(*_generate_graded_texts(random.Random(2), 200))
    docs_df = documents(spark, texts)
    scored = collect_rows(
        model.score(docs_df, min_grade=2),
        "doc_id",
        "expected_grade",
        "tail_probability",
        "selected",
    )
    _, expected_grades, tail_probs, selected = map(np.array, zip(*scored))
    assert (expected_grades.round() == grades).mean() > 0.9 and (
        selected == (np.array(grades) >= 2)
    ).mean() > 0.95
    assert (selected == (tail_probs >= 0.5)).all() and list(
        model.link.thresholds
    ) == sorted(model.link.thresholds)
    assert (
        collect_values(model.select(docs_df, min_grade=2), "doc_id")
        == np.flatnonzero(selected).tolist()
    )


def test_blank_texts_score_zero_and_long_texts_are_not_truncated(spark, model):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        f"{generate_prose(rng, 2000)} {generate_junk(rng, 60_000)}",
        generate_prose(rng, 60_000),
    ]
    scored = collect_rows(
        model.score(documents(spark, texts), min_grade=2),
        "doc_id",
        "selected",
        "expected_grade",
    )
    assert [row[1] for row in scored] == [False] * 4 + [True] and [
        row[2] for row in scored[:3]
    ] == [0, 0, 0]


def test_grade_distribution_is_uniform_without_labels(spark):
    docs_df = documents(spark, ["any text"])
    scored_df = QualityModel.fit(docs_df, _make_grades_df(spark, []), grades=3).score(
        docs_df
    )
    assert collect_rows(scored_df, "expected_grade", "tail_probability")[
        0
    ] == pytest.approx((1, 2 / 3), abs=0.01)


def test_fit_rejects_out_of_range_grade(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        QualityModel.fit(
            documents(spark, ["any text"]), _make_grades_df(spark, [2]), grades=2
        )


def test_sample_respects_max_examples_with_skewed_doc_ids(spark):
    rows = [(0, None), (1, "rare"), *((0, f"text {n % 9}") for n in range(900))]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    sample_df = sample_graded_documents(
        docs_df, _make_grades_df(spark, [0, 1]), max_examples=2
    )
    assert collect_rows(sample_df, "grade", "text") == [(0, "text 8"), (1, "rare")]
