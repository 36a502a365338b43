"""Toxicity scoring on deobfuscated text."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import filterfalse

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    explode,
    log,
    size,
    when,
)

from tracklight.llm.character_model import CharacterModel
from tracklight.llm.deobfuscation import restorer
from tracklight.llm.frames import PassthroughColumns
from tracklight.llm.minhash import MinHash
from tracklight.llm.ordinal import (
    FEATURES_SCHEMA,
    CumulativeLink,
    Features,
    fit_cumulative_link,
    sample_graded_documents,
)
from tracklight.llm.texts import sanitise_utf8
from tracklight.llm.udfs import make_scalar_udf
from tracklight.sources.folders import stored

_WORD_PATTERN = re.compile(r"[^\W_]+")
# Word prefixes approximate stems, so the model generalises across inflections.
_STEM_LENGTHS = (4, 5, 6, 7)
# In a large sample even a common word's weak association is significant, so also require a minimum effect size.
_MIN_ODDS_RATIO = 3.0
# Each of the fingerprint's eight integers is a band of two bins. Near duplicates share most bands.
_MINHASH = MinHash(bins=16, bits=32)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, followed by a logistic regression on word and stem features."""

    characters: CharacterModel
    vocabulary: dict[str, int]
    link: CumulativeLink

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        max_terms: int = 50_000,
        min_llr: float = 6.0,
        ridge: float = 0.05,
    ) -> ToxicityModel:
        """Fit the character model on all ``docs``, and the classifier on at most ``max_examples`` labelled ones.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); nulls are ignored. Exact and near duplicates count roughly
        once, otherwise every word of a heavily duplicated toxic text would look toxic. A term (word or stem) qualifies
        if it at least triples the odds of toxicity, with a log-likelihood ratio of at least ``min_llr``; the top
        ``max_terms`` are used. Other terms have no weight, so a clean text's score does not increase with its length.
        """
        characters = CharacterModel.fit(docs)
        sample = sample_graded_documents(
            docs, labels.select("doc_id", col("toxic").alias("grade")), max_examples
        )
        words = make_scalar_udf(
            partial(_make_word_extractor, characters), "array<string>"
        )(col("text"))
        preprocessed = sample.withColumns(
            {"words": words, "fingerprint": _MINHASH.fingerprint("text")}
        ).drop("text")
        examples = _deduplicate_examples(stored(preprocessed))
        counts = examples.agg(
            F.count("*").alias("all"), count_if(col("grade") > 0).alias("toxic")
        ).first()
        top_terms = _select_toxic_terms(
            examples, (counts["toxic"] + 1) / (counts["all"] + 2), min_llr
        ).limit(max_terms)
        vocabulary = {
            term: index
            for index, term in enumerate(top_terms.toArrow()["cue"].to_pylist())
        }
        features = make_scalar_udf(
            partial(_make_featuriser, vocabulary), FEATURES_SCHEMA
        )(col("words"))
        link = fit_cumulative_link(
            examples.withColumn("features", features), len(vocabulary), 2, ridge
        )
        return cls(
            characters,
            vocabulary,
            link if counts["toxic"] else CumulativeLink(link.weights, (np.inf,)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability that the text is toxic) and ``predicted`` (1 if the score is at least 0.5).

        Scores depend only on the text, so duplicate rows score the same. Null and empty texts score like any text
        with no vocabulary terms. All scores are 0 if no training example was toxic. Other columns pass through, and
        empty input returns no rows.
        """
        characters = self.characters
        vocabulary = self.vocabulary
        link = self.link

        def make_scorer() -> Callable[[str], float]:
            extract_words = _make_word_extractor(characters)
            featurise = _make_featuriser(vocabulary)
            return lambda text: link.latent(featurise(extract_words(text)))

        passthrough = PassthroughColumns(docs)
        latent_df = passthrough.rows.withColumn(
            "latent",
            make_scalar_udf(make_scorer, "double")(sanitise_utf8(passthrough["text"])),
        )
        score = 1 / (1 + exp(link.thresholds[0] - col("latent")))
        return passthrough.restore(
            latent_df, score=score, predicted=(score >= 0.5).cast("int")
        )


def _make_word_extractor(characters: CharacterModel) -> Callable[[str], set[str]]:
    deobfuscate = restorer(characters, distinct=True)

    def extract_words(text: str) -> set[str]:
        tokens = set(deobfuscate(text).split())
        punctuated = list(filterfalse(str.isalnum, tokens))
        tokens.difference_update(punctuated)
        tokens.update(_WORD_PATTERN.findall(" ".join(punctuated)))
        return tokens

    return extract_words


def _extract_terms(words: Collection[str]) -> set[str]:
    """Return the words and their stems. Stems end in a hyphen so that they cannot collide with words."""
    return {
        *words,
        *(
            f"{word[:length]}-"
            for length in _STEM_LENGTHS
            for word in words
            if len(word) >= length
        ),
    }


def _make_featuriser(vocabulary: dict[str, int]) -> Callable[[Iterable[str]], Features]:
    """Return a function that maps words to binary vocabulary features. A prefix check filters out most words early."""
    prefix_length = min(_STEM_LENGTHS)
    prefixes = {term[:prefix_length] for term in vocabulary}

    def featurise(words: Iterable[str]) -> Features:
        matched_terms = vocabulary.keys() & _extract_terms(
            [word for word in words if word[:prefix_length] in prefixes]
        )
        indices = np.array(sorted(map(vocabulary.get, matched_terms)), dtype=np.int32)
        return Features(indices, np.ones(len(indices), dtype=np.float32))

    return featurise


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep the examples that have the lowest ``draw`` within their grade for most of their ``fingerprint`` bands."""
    bands = examples.select("draw", "grade", explode("fingerprint").alias("band"))
    first_seen_counts = (
        bands.groupBy("grade", "band")
        .agg(F.min("draw").alias("draw"))
        .groupBy("draw")
        .count()
    )
    # Safe to broadcast: there is at most one row per example, and the sample size is bounded.
    deduplicated = examples.join(broadcast(first_seen_counts), "draw").filter(
        2 * col("count") > size("fingerprint")
    )
    return deduplicated.drop("count", "fingerprint")


def _select_toxic_terms(
    examples: DataFrame, toxic_rate: float, min_llr: float
) -> DataFrame:
    """Return terms strongly and significantly associated with toxicity, by descending log-likelihood ratio."""
    terms = make_scalar_udf(lambda: _extract_terms, "array<string>")(col("words"))
    occurrences = examples.select("grade", explode(terms).alias("cue"))
    counts = occurrences.groupBy("cue").agg(
        F.count("*").alias("all"), F.sum("grade").alias("toxic")
    )
    doc_count = col("all")
    toxic_count = col("toxic")

    def class_llr(count: Column, base_rate: float) -> Column:
        return when(count > 0, count * log(count / (doc_count * base_rate))).otherwise(
            0.0
        )

    llr = class_llr(toxic_count, toxic_rate) + class_llr(
        doc_count - toxic_count, 1 - toxic_rate
    )
    meets_odds_ratio = (
        toxic_count * (1 - toxic_rate)
        >= _MIN_ODDS_RATIO * (doc_count - toxic_count) * toxic_rate
    )
    return counts.filter(meets_odds_ratio & (llr >= min_llr)).orderBy(llr.desc(), "cue")
