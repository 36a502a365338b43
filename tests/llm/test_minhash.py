from __future__ import annotations

import random

import numpy as np
import pytest

from tests.frames import make_df, collect_rows
from tests.llm.brute_force import jaccard
from tests.llm.corpora import documents, generate_prose, replace_words
from tracklight.llm.minhash import MinHash, fingerprint_hex, with_fingerprints


def _estimate_similarities(spark, minhash, pairs):
    df = make_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, one string, other string",
    ).repartition(2)
    similarity = minhash.similarity(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    return np.array([value for _, value in collect_rows(df, "n", similarity)])


@pytest.mark.parametrize(
    "minhash",
    [MinHash(), MinHash(bins=1024, bits=1), MinHash(bins=128, bits=32)],
    ids=str,
)
@pytest.mark.parametrize("words", [24, 2000], ids=["mostly_empty_bins", "full_bins"])
def test_estimates_are_close_to_jaccard_and_unbiased(spark, minhash, words):
    rng = random.Random(1)
    texts = [generate_prose(rng, words) for _ in range(60)]
    pairs = [
        (
            text,
            replace_words(text, rng.sample(range(words), rng.randint(1, words // 8))),
        )
        for text in texts
    ]
    errors = _estimate_similarities(spark, minhash, pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.15


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        _estimate_similarities(
            spark, MinHash(), [(f"a{n}", f"b{n}") for n in range(100)]
        ).max()
        < 0.1
    )


def test_ignores_case_and_whitespace_and_treats_null_as_empty(spark):
    pairs = [
        ("One two\tthree\nfour five SIX", " one two three four five six "),
        (None, ""),
        ("", " \n"),
        ("", "a"),
    ]
    assert _estimate_similarities(spark, MinHash(), pairs).round(0).tolist() == [
        1,
        1,
        1,
        0,
    ]


def test_does_not_truncate_long_texts(spark):
    rng = random.Random(2)
    prefix = generate_prose(rng, 30_000)
    [estimate] = _estimate_similarities(
        spark,
        MinHash(),
        [
            (
                f"{prefix} {generate_prose(rng, 30_000)}",
                f"{prefix} {generate_prose(rng, 30_000)}",
            )
        ],
    )
    assert estimate == pytest.approx(1 / 3, abs=0.1)


def test_stores_only_low_bits(spark):
    fingerprints_df = with_fingerprints(
        documents(spark, ["some words"]), MinHash(bins=64, bits=2)
    )
    [(packed, hex_string)] = collect_rows(
        fingerprints_df, "fingerprint", fingerprint_hex("fingerprint")
    )
    assert len(packed) == 2 and hex_string == "".join(
        f"{word % 2**64:016x}" for word in packed
    )


@pytest.mark.parametrize(
    "settings",
    [{"bins": 100}, {"bits": 3}, {"bins": 8, "bits": 4}, {"shingle_words": 0}],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
