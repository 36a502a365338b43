"""A character 4-gram language model, trained on an entire corpus."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklight.llm.texts import sanitise_utf8

# The model's alphabet: a word boundary (GAP), the letters a to z without accents, any other letter, and any digit.
GAP, OTHER_LETTER, _DIGIT = 0, 27, 28
NUM_SYMBOLS = 29
NGRAM_ORDER = 4
NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)

_CHARACTERS_PER_BATCH = 1 << 20


@cache
def symbol_of(character: str) -> int:
    if not character.isalpha():
        return _DIGIT if character.isdigit() else GAP
    return (
        string.ascii_lowercase.find(unicodedata.normalize("NFKD", character).lower()[0])
        + 1
        or OTHER_LETTER
    )


@dataclass(frozen=True)
class CharacterModel:
    """``costs[context * NUM_SYMBOLS + symbol]`` is the negative log probability of a symbol given its context.

    A context is the three preceding symbols, encoded as an integer in base ``NUM_SYMBOLS``. Words are modelled
    independently: each starts in context 0 and ends with ``GAP``.
    """

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit on ``text``. Counts are pre-aggregated per partition, and the alphabet size bounds the collect."""
        partial_counts = docs.select(sanitise_utf8("text")).mapInArrow(
            _count_ngrams, "gram int, count long"
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(NUM_SYMBOLS**NGRAM_ORDER)
        counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        return cls(
            -np.log(
                _smooth_witten_bell(
                    _restrict_context_to_words(
                        counts.reshape((NUM_SYMBOLS,) * NGRAM_ORDER)
                    )
                )
            )
            .astype(np.float32)
            .ravel()
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_SYMBOLS**NGRAM_ORDER, dtype=np.int64)
    symbols_by_codepoint = np.full(0x110000, -1, dtype=np.int8)
    for text in (value.as_py() for batch in batches for value in batch.column(0)):
        padded = " " * (NGRAM_ORDER - 1) + text + " "
        for start in range(0, len(text) + 1, _CHARACTERS_PER_BATCH):
            codepoints = np.frombuffer(
                padded[start : start + _CHARACTERS_PER_BATCH + NGRAM_ORDER - 1].encode(
                    "utf-32-le"
                ),
                "<u4",
            )
            for codepoint in set(
                codepoints[symbols_by_codepoint.take(codepoints) < 0].tolist()
            ):
                symbols_by_codepoint[codepoint] = symbol_of(chr(codepoint))
            symbols = symbols_by_codepoint.take(codepoints)
            ngram_ids = symbols.astype(np.intp)
            for offset in range(1, NGRAM_ORDER):
                ngram_ids = ngram_ids[:-1] * NUM_SYMBOLS + symbols[offset:]
            np.add.at(counts, ngram_ids, 1)
    observed_ids = np.flatnonzero(counts)
    yield pa.record_batch(
        {"gram": observed_ids.astype(np.int32), "count": counts[observed_ids]}
    )


def _restrict_context_to_words(counts: np.ndarray) -> np.ndarray:
    """Marginalise out the context before a word boundary, and drop the counts of consecutive boundaries."""
    for position in range(1, NGRAM_ORDER - 1):
        boundary_counts = counts[(slice(None),) * position + (GAP,)]
        marginal_counts = boundary_counts.sum(axis=tuple(range(position)))
        boundary_counts[...] = 0
        boundary_counts[(GAP,) * position] = marginal_counts
    counts[(GAP,) * NGRAM_ORDER] = 0
    return counts


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing, weighting the lower-order model by each context's number of distinct successors."""
    lower_order_probs = (
        _smooth_witten_bell(counts.sum(axis=0))
        if counts.ndim > 1
        else np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    )
    num_successors = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + num_successors * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_successors
    )
