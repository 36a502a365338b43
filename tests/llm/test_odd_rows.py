"""Edge-case tests for every operator and pipeline stage.

Covers nulls, empty and long texts, duplicates, column name collisions and empty input.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.sql.functions import col, concat, expr, lit

import corpus_pipeline
from tests.concurrently import started_cases
from tests.frames import make_df
from tests.llm.corpora import generate_prose, write_tables
from tracklight.llm import recipe
from tracklight.llm.decontamination import with_contamination
from tracklight.llm.minhash import with_fingerprints
from tracklight.llm.pages import with_main_text
from tracklight.llm.personal_data import with_personal_data
from tracklight.llm.sharding import shard_by_bytes
from tracklight.llm.simhash import near_duplicate_groups
from tracklight.llm.token_lengths import LengthHistogram, make_token_counter
from tracklight.llm.toxicity import ToxicityModel
from tracklight.sources.inputs import read_input

ROWS = [
    (None, None, None),
    (None, "a text without an id", "a"),
    (1, "", "a"),
    (2, " \n", None),
    (3, "a row that occurs twice", "b"),
    (3, "a row that occurs twice", "b"),
    (3, "another text under the same id", "b"),
    (-(2**63), "\x00\N{METRO}\ufffd", ""),
    (2**63 - 1, generate_prose(random.Random(1), 60_000), None),
]
# Names that collide with the operators' intermediate or output columns, or that need quoting.
EXTRA_COLUMNS = [
    *"key size count range rank draw block origin start latent leads host wrapper words position uses epoch".split(),
    *"fingerprint spans score selected contaminated equal shard Slot taken target schedule grade toxic".split(),
    *["carried_0", "carried_1", "_salt", "_hot_hash", "a.b", "with space"],
]


class OperatorCase(NamedTuple):
    """An operator with its expected row count and added columns. ``adds`` is None if it has its own output schema."""

    apply: Callable
    rows: int
    adds: tuple[str, ...] | None = ()


def _make_stage_case(stage, row_count, *added_columns):
    return OperatorCase(
        lambda docs, data_dir: stage(docs.sparkSession, docs, data_dir),
        row_count,
        added_columns,
    )


def _bind_input_table(table, operator):
    return lambda docs, data_dir: operator(
        docs, read_input(docs.sparkSession, data_dir, table)
    )


CASES = {
    "fingerprints": OperatorCase(
        lambda docs, _: with_fingerprints(docs), 9, ("fingerprint",)
    ),
    "personal_data": OperatorCase(
        lambda docs, _: with_personal_data(docs), 9, ("spans",)
    ),
    "token_lengths": OperatorCase(
        lambda docs, _: LengthHistogram(docs, make_token_counter()).table().limit(1),
        1,
        None,
    ),
    "near_duplicates": OperatorCase(
        lambda docs, _: near_duplicate_groups(docs), 9, None
    ),
    "shards": OperatorCase(
        lambda docs, _: shard_by_bytes(docs, 4), 9, ("size", "shard", "slot")
    ),
    "quality": OperatorCase(
        _bind_input_table(
            "labels",
            lambda docs, labels: recipe.train_quality_model(docs, labels).score(docs),
        ),
        9,
        ("expected_grade", "tail_probability", "selected"),
    ),
    "main_text": OperatorCase(lambda docs, _: with_main_text(docs), 9, ("text",)),
    "contamination": OperatorCase(
        _bind_input_table("benchmark", with_contamination),
        9,
        ("contaminated", "item_ids", "equal_words"),
    ),
    "mixture": OperatorCase(
        lambda docs, _: recipe.build_mixture_plan(docs),
        9,
        ("size", "source_size", "target", "taken", "uses"),
    ),
    "toxicity": OperatorCase(
        _bind_input_table(
            "labels", lambda docs, labels: ToxicityModel.fit(docs, labels).score(docs)
        ),
        9,
        ("score", "predicted"),
    ),
    "selecting_stage": _make_stage_case(corpus_pipeline.select_by_quality, 6),
    "deduplicating_stage": _make_stage_case(corpus_pipeline.deduplicate, 6),
    "decontaminating_stage": _make_stage_case(corpus_pipeline.decontaminate, 8),
    "mixing_stage": _make_stage_case(corpus_pipeline.mix_sources, 11),
    "sharding_stage": _make_stage_case(
        corpus_pipeline.shard, 9, "size", "shard", "slot"
    ),
}


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def results(request, cramped, tmp_path_factory):
    labels = [
        (None, 1, 0),
        (1, None, None),
        (3, 1, None),
        (3, 1, 0),
        (3, 1, 0),
        (99, 0, 1),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("corpus"),
        labels=labels,
        benchmark=[(None, ROWS[-1][1][-200:])],
    )
    docs = make_df(
        cramped, request.param, "doc_id long, text string, source string"
    ).repartition(2)
    docs = docs.withColumns({"url": concat(lit("//"), "source"), "html": col("text")})
    docs = docs.select(
        "*",
        *(lit("extra").alias(name) for name in EXTRA_COLUMNS),
        expr("map(1, 2) AS nested"),
    )
    with started_cases(
        request, "name", lambda name: CASES[name].apply(docs, data_dir).toArrow()
    ) as futures:
        yield docs.columns, bool(request.param), futures


@pytest.mark.parametrize("name", CASES)
def test_returns_expected_row_count_and_preserves_passthrough_columns(results, name):
    columns, has_rows, futures = results
    case, result = CASES[name], futures[name].result()
    assert len(result) == case.rows * has_rows
    if case.adds is not None:
        passthrough = [column for column in columns if column.lower() not in case.adds]
        assert sorted(result.column_names) == sorted([*passthrough, *case.adds])
        assert all(result[column].null_count == 0 for column in case.adds)
        assert all(
            set(result[column].to_pylist()) <= {"extra"}
            for column in passthrough
            if column in EXTRA_COLUMNS
        )
