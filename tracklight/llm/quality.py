"""A quality classifier for graded ratings: ordinal regression on hashed features of the whole text."""

from __future__ import annotations

import operator
import string
import struct
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit

from tracklight.llm.frames import PassthroughColumns
from tracklight.llm.ordinal import (
    FEATURES_SCHEMA,
    CumulativeLink,
    Features,
    fit_cumulative_link,
    sample_graded_documents,
)
from tracklight.llm.texts import sanitise_utf8
from tracklight.llm.udfs import make_scalar_udf

_TOKEN_CACHE_SIZE = 1 << 17


@dataclass(frozen=True)
class QualityModel:
    """Predicts text quality grades starting at 0. Null and blank texts get grade 0 with probability 1."""

    link: CumulativeLink

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        grades: int,
        max_examples: int = 10_000,
        dimension: int = 1 << 18,
        ridge: float = 0.02,
    ) -> QualityModel:
        """Fit on at most ``max_examples`` documents that have a grade in ``ratings`` (``doc_id``, ``grade``).

        Null ratings are ignored. With no ratings, all ``grades`` are equally likely for every text.
        """
        sample = sample_graded_documents(docs, ratings, max_examples).filter(
            col("text").rlike(r"\S")
        )
        features = make_scalar_udf(
            partial(_make_featuriser, dimension), FEATURES_SCHEMA
        )(col("text"))
        return cls(
            fit_cumulative_link(
                sample.withColumn("features", features), dimension, grades, ridge
            )
        )

    def score(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` (of a grade of at least ``min_grade``) and a ``selected`` flag.

        A row is selected if ``tail_probability >= min_probability``. Rows are scored independently without a shuffle,
        so duplicate rows get the same scores and empty input gives empty output. Other columns pass through.
        """
        passthrough = PassthroughColumns(docs)
        latent = col("latent")
        tail_probability = self._at_least(latent, min_grade)
        return passthrough.restore(
            passthrough.rows.withColumn("latent", self._latent(passthrough["text"])),
            expected_grade=sum(
                self._at_least(latent, grade + 1)
                for grade in range(len(self.link.thresholds))
            ),
            tail_probability=tail_probability,
            selected=tail_probability >= min_probability,
        )

    def select(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that ``score`` would select, preserving the input schema."""
        return docs.filter(
            self._at_least(self._latent(col("text")), min_grade) >= min_probability
        )

    def _latent(self, text: Column) -> Column:
        link = self.link

        def make_scorer() -> Callable[[str], float | None]:
            featurise = _make_featuriser(len(link.weights))
            return lambda text: link.latent(featurise(text)) if text.strip() else None

        return make_scalar_udf(make_scorer, "double")(sanitise_utf8(text))

    def _at_least(self, latent: Column, grade: int) -> Column:
        if not 1 <= grade <= len(self.link.thresholds):
            raise ValueError(f"min_grade must be from 1 to {len(self.link.thresholds)}")
        return coalesce(
            1 / (1 + exp(self.link.thresholds[grade - 1] - latent)), lit(0.0)
        )


class _CharClassTable(dict):
    """A ``str.translate`` table that maps uppercase letters to ``A``, other letters to ``a`` and digits to ``0``."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        self[code_point] = (
            "A"
            if char.isupper()
            else "a" if char.isalpha() else "0" if char.isdigit() else char
        )
        return self[code_point]


def _make_featuriser(dimension: int) -> Callable[[str], Features]:
    """Build a feature hasher for words, word shapes, word lengths and repetitions.

    Feature values are ``sqrt(count / token count)``. A word shape is the token with each run of uppercase letters,
    other letters, digits or the same symbol collapsed to a single character.
    """
    char_classes = _CharClassTable()

    def hash_feature(namespace: str, value: object) -> int:
        return crc32(f"{namespace} {value}".encode()) % dimension

    @lru_cache(maxsize=_TOKEN_CACHE_SIZE)
    def hash_shape_and_length(raw_shape: str, length: int) -> tuple[int, int]:
        return hash_feature(
            "shape", "".join(char for char, _ in groupby(raw_shape))
        ), hash_feature("length", length.bit_length())

    @lru_cache(maxsize=_TOKEN_CACHE_SIZE)
    def hash_token(token: str) -> bytes:
        word = token.strip(string.punctuation).lower()
        return struct.pack(
            "3i",
            hash_feature("word", word),
            *hash_shape_and_length(token.translate(char_classes), len(word)),
        )

    repetition_buckets = np.array(
        [hash_feature("repeated", "word"), hash_feature("repeated", "trigram")],
        dtype=np.int32,
    )

    def featurise(text: str) -> Features:
        tokens = text.split()
        counts = Counter(tokens)
        repetitions = (
            sum(map(operator.eq, tokens, tokens[1:])),
            len(tokens[2:]) - len(set(zip(tokens, tokens[1:], tokens[2:]))),
        )
        buckets = np.append(
            np.frombuffer(b"".join(map(hash_token, counts)), np.int32),
            repetition_buckets,
        )
        occurrences = np.append(
            np.repeat(np.fromiter(counts.values(), float, len(counts)), 3), repetitions
        )
        indices, inverse = np.unique(buckets, return_inverse=True)
        return Features(
            indices,
            np.sqrt(np.bincount(inverse, occurrences) / max(len(tokens), 1)).astype(
                np.float32
            ),
        )

    return featurise
