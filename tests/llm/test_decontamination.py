from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.frames import make_df, collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.corpora import SCHEMAS, documents, generate_prose, replace_words
from tracklight.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    with_contamination,
)

PASSAGE = " ".join(f"word{n}" for n in range(13))


def _make_benchmark_df(spark, items):
    return make_df(spark, enumerate(items), SCHEMAS["benchmark"])


def test_detects_passage_with_three_substitutions_but_not_four(spark):
    texts = [
        replace_words(PASSAGE, positions)
        for count in (3, 4)
        for positions in combinations(range(13), count)
    ]
    clean_df = drop_contaminated(
        documents(spark, texts), _make_benchmark_df(spark, [PASSAGE])
    )
    assert collect_values(clean_df, "text") == sorted(
        text for text in texts if text.count("other") == 4
    )


def test_contamination_matches_brute_force(either_session):
    rng = random.Random(1)
    items = [generate_prose(rng, num_words) for num_words in (8, 12, 20, 40, 40)] + [
        "ba " * 15
    ]
    texts = ["ba " * 30]
    for _ in range(80):
        words = rng.choice(items).split()[rng.randrange(4) :][: rng.randint(8, 30)]
        edited = replace_words(
            " ".join(words),
            rng.sample(range(len(words)), rng.randrange(len(words) // 2)),
        )
        texts.append(
            f"{generate_prose(rng, rng.choice([0, 15]))} {edited} {generate_prose(rng, rng.choice([0, 15]))}"
        )
    expected = [
        [n for n, item in enumerate(items) if brute_force.has_overlap(text, item)]
        for text in texts
    ]
    result_df = with_contamination(
        documents(either_session, texts), _make_benchmark_df(either_session, items)
    )
    assert collect_rows(result_df, "doc_id", "contaminated", "item_ids") == [
        (n, bool(ids), ids) for n, ids in enumerate(expected)
    ]
    assert 20 < sum(map(bool, expected)) < 60


def test_locates_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    perturbed = replace_words(PASSAGE, [5]).upper().replace(" ", ",\n")
    docs = documents(spark, ["filler " * 200_000 + perturbed])
    items = _make_benchmark_df(spark, [f"two more {PASSAGE} and on"])
    assert collect_rows(find_overlaps(docs, items).drop("key")) == [
        (0, 200_000, 2, 13, 12)
    ]


def test_handles_empty_short_duplicate_and_null_id_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "just three words"),
        (None, PASSAGE),
        (None, PASSAGE),
    ]
    docs = documents(spark, [None, "", "just three words", PASSAGE])
    result_df = with_contamination(docs, make_df(spark, items, SCHEMAS["benchmark"]))
    assert collect_rows(result_df, "doc_id", "contaminated") == [
        (0, False),
        (1, False),
        (2, True),
        (3, True),
    ]
    assert drop_contaminated(docs, _make_benchmark_df(spark, [])).count() == 4


def test_substitution_tolerance_scales_with_length_for_short_items(either_session):
    tolerance_by_length = {
        1: 0,
        2: 0,
        3: 0,
        4: 0,
        5: 0,
        6: 0,
        7: 1,
        8: 1,
        9: 2,
        10: 2,
        11: 2,
        12: 2,
    }
    items = [
        " ".join(f"item{length}word{n}" for n in range(length))
        for length in tolerance_by_length
    ]
    cases = [
        (f"before {replace_words(item, positions)} after", count <= max_substitutions)
        for item, (length, max_substitutions) in zip(items, tolerance_by_length.items())
        for count in range(max_substitutions + 2)
        for positions in combinations(range(length), count)
    ]
    docs = documents(either_session, [text for text, _ in cases])
    actual = collect_rows(
        with_contamination(docs, _make_benchmark_df(either_session, items)),
        "doc_id",
        "contaminated",
    )
    assert sum(is_contaminated for _, is_contaminated in actual) == sum(
        expected for _, expected in cases
    )
    assert actual == [(n, expected) for n, (_, expected) in enumerate(cases)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=SpacedSeeds().masks[1:])
    assert SpacedSeeds(window=8, substitutions=0, masks=("11111111",)).picks == [
        list(range(8))
    ]
