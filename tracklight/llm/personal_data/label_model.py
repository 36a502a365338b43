"""Estimate labeler accuracies from votes, derive soft labels, and train the span classifier.

Spans with the same kind, votes and traits are interchangeable, so Spark counts each such pattern across the corpus,
and both models are fitted to these counts. There are at most 140,000 patterns regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from tracklight.llm.frames import constant_array
from tracklight.llm.ordinal import logistic
from tracklight.llm.personal_data.candidates import LABELERS, TRAIT_LEVELS, TRAITS
from tracklight.llm.personal_data.kinds import PII_TYPES

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Keep accuracies above chance, so the two classes are identifiable, and below 1.
_ACCURACY_RANGE = (0.55, 0.99)
# The soft label of a span on which every labeler abstains.
_NO_VOTE_PROBABILITY = 0.05
_L2_PENALTY = 2.0
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and logistic regression weights for each PII type.

    Each weight vector has one entry per labeler, followed by one per level of each trait.
    """

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, candidates: DataFrame) -> SpanModel:
        """Fit on candidates with labeler votes. A PII type with no candidates keeps the prior, a majority vote."""
        pattern_counts = sorted(
            candidates.groupBy("kind", "votes", "traits").count().collect()
        )
        reliabilities, weights = {}, {}
        for kind_index, kind in enumerate(PII_TYPES):
            kind_rows = [row for row in pattern_counts if row["kind"] == kind_index]
            votes = np.array([row["votes"] for row in kind_rows], dtype=int).reshape(
                -1, len(LABELERS)
            )
            traits = np.array([row["traits"] for row in kind_rows], dtype=int).reshape(
                -1, len(TRAITS)
            )
            counts = np.array([row["count"] for row in kind_rows], dtype=float)
            accuracies = estimate_accuracies(votes, counts)
            reliabilities[kind.name] = dict(zip(LABELERS, accuracies.tolist()))
            weights[kind.name] = _fit_classifier(
                votes, traits, counts, accuracies
            ).tolist()
        return cls(reliabilities, weights)

    def with_probability(self, candidates: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` that each candidate is PII, based on its votes and traits."""
        weights_by_kind = constant_array(
            candidates.sparkSession,
            [self.weights[kind.name] for kind in PII_TYPES],
            "array<double>",
        )

        def get_weight(index: Column | int) -> Column:
            return col("weights")[index]

        terms = [get_weight(i) * col("votes")[i] for i in range(len(LABELERS))]
        terms += [
            get_weight(len(LABELERS) + i * TRAIT_LEVELS + col("traits")[i])
            for i in range(len(TRAITS))
        ]
        with_weights = candidates.withColumn("weights", weights_by_kind[col("kind")])
        return with_weights.withColumn("probability", 1 / (1 + exp(-sum(terms)))).drop(
            "weights"
        )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation over vote pattern counts."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        soft_labels = _compute_soft_labels(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * soft_labels + (votes < 0) * (1 - soft_labels)
        )
        estimate = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies, prev_accuracies = estimate.clip(*_ACCURACY_RANGE), accuracies
        if np.abs(accuracies - prev_accuracies).max() < _CONVERGENCE_TOLERANCE:
            break
    return accuracies


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return np.where(
        votes.any(axis=1), logistic(votes @ _log_odds(accuracies)), _NO_VOTE_PROBABILITY
    )


def _fit_classifier(
    votes: np.ndarray, traits: np.ndarray, counts: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on the soft labels with damped Newton steps, L2-regularised towards the label model."""
    one_hot_traits = np.eye(TRAIT_LEVELS)[traits].reshape(
        len(traits), len(TRAITS) * TRAIT_LEVELS
    )
    features = np.hstack([votes, one_hot_traits])
    labels = _compute_soft_labels(votes, accuracies)
    weights = prior = np.append(
        _log_odds(accuracies), np.zeros(one_hot_traits.shape[1])
    )
    for _ in range(_MAX_ITERATIONS):
        predicted = logistic(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + _L2_PENALTY * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(step).sum())
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights
