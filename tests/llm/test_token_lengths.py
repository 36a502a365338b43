from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.frames import evaluate, collect_rows
from tests.llm.corpora import documents, generate_prose
from tracklight.llm.texts import word_count
from tracklight.llm.token_lengths import LengthHistogram, make_token_counter

TEXTS = [
    None,
    "",
    " ",
    "It's 2026!\n\n  Ünïcödé \N{METRO} <|endoftext|> <s>",
    generate_prose(random.Random(1), 3000),
]


@pytest.fixture(scope="module")
def vocabularies():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def byte_level_count(vocabularies):
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_token_counts_match_across_vocabulary_formats(
    spark, vocabularies, byte_level_count, name
):
    assert evaluate(
        spark, make_token_counter(vocabularies / name)("input"), TEXTS
    ) == list(map(byte_level_count, TEXTS))


def test_token_counts_match_sentencepiece(spark, vocabularies):
    path = vocabularies / "piece_bpe_32k.model"
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    assert evaluate(spark, make_token_counter(path)("input"), TEXTS) == [
        len(processor.encode(text or "")) for text in TEXTS
    ]


def test_token_count_is_exact_for_long_whitespace_run(spark, byte_level_count):
    text = "It's a start" + " " * 1_100_000 + "and an end."
    assert evaluate(spark, make_token_counter()("input"), [text]) == [
        byte_level_count(text)
    ]


def test_histogram_computes_totals_quantiles_and_truncated_totals(either_session):
    rng = random.Random(2)
    lengths = np.array([0, 0, *(rng.randrange(400) for _ in range(998))])
    histogram = LengthHistogram(
        documents(either_session, ["w " * length for length in lengths]), word_count
    )
    assert (histogram.documents, histogram.tokens) == (1000, lengths.sum())
    assert collect_rows(
        histogram.table(),
        "n_tokens",
        "documents",
        "quantile",
        "documents_cut",
        "tokens_kept",
    ) == [
        (
            n,
            (lengths == n).sum(),
            (lengths <= n).mean(),
            (lengths > n).sum(),
            np.minimum(lengths, n).sum(),
        )
        for n in np.unique(lengths)
    ]
    limits = [0, 1, 128, 399, 10**10]
    ranks = {0: 1, 0.07: 70, 0.5: 500, 0.9995: 1000, 1: 1000}
    assert histogram.truncated_totals(limits) == {
        limit: np.minimum(lengths, limit).sum() for limit in limits
    }
    assert histogram.quantiles(list(ranks)) == {
        quantile: np.sort(lengths)[rank - 1] for quantile, rank in ranks.items()
    }


def test_empty_input_has_no_tokens_or_quantiles(spark):
    histogram = LengthHistogram(documents(spark, []), word_count)
    assert (
        histogram.tokens,
        histogram.quantiles([0.5]),
        histogram.truncated_totals([8]),
    ) == (0, {0.5: None}, {8: 0})
