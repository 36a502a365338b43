"""Cumulative-link regression on sparse text features, fitted on a bounded sample of graded documents.

The model is P(grade > k) = logistic(weights . features - threshold[k]) (McCullagh, 1980). Weights are shared across
grades, and the thresholds are increasing. With two grades this reduces to logistic regression.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, pmod, size, xxhash64

from tracklight.llm.texts import sanitise_utf8
from tracklight.sources.folders import checkpoint_with_metrics

FEATURES_SCHEMA = "struct<indices:array<int>,values:array<float>>"

# Collect and evaluate examples in batches of roughly this many feature values to bound working memory.
_VALUES_PER_BATCH = 2_000_000
_LBFGS_HISTORY_SIZE = 6
_MAX_ITERATIONS = 150
_RELATIVE_TOLERANCE = 1e-5


class Features(NamedTuple):
    """A sparse feature vector. Values with duplicate indices are summed."""

    indices: np.ndarray
    values: np.ndarray


class _ExampleBatch(NamedTuple):
    """A batch of examples: concatenated sparse vectors, their ``sizes``, and the ``grade`` of each example."""

    indices: np.ndarray
    values: np.ndarray
    sizes: np.ndarray
    grade: np.ndarray


@dataclass(frozen=True)
class CumulativeLink:
    weights: np.ndarray
    thresholds: tuple[float, ...]

    def latent(self, features: Features) -> float:
        """Return the latent score, on the scale that the thresholds divide into grades."""
        return float((self.weights[features.indices] * features.values).sum())


def sample_graded_documents(
    docs: DataFrame, grades: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``grade`` for up to ``max_examples`` documents, sampled by ``draw`` (a hash of id and grade).

    ``grades`` has ``doc_id`` and ``grade`` columns. Null grades, null ids and duplicate rows are dropped; a document
    with several distinct grades yields one example per grade. If an id has multiple texts, the lexicographic maximum
    is used, so the limit holds even with duplicate ids.
    """
    labels = grades.select("doc_id", col("grade").cast("int")).dropna().distinct()
    labels = labels.join(docs.select("doc_id"), "doc_id", "semi").withColumn(
        "draw", xxhash64("doc_id", "grade")
    )
    sampled_labels = broadcast(labels.orderBy("draw").limit(max_examples))
    texts = docs.select("doc_id", sanitise_utf8("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    return texts.groupBy("draw", "grade").agg(F.max("text").alias("text"))


def fit_cumulative_link(
    examples: DataFrame, dimension: int, grades: int, ridge: float
) -> CumulativeLink:
    """Maximise the likelihood of ``examples`` (``draw``, ``grade``, ``features``) with a ``ridge`` penalty.

    All examples are collected to the driver, using eight bytes of memory per feature value. One featureless
    pseudo-example is added per grade to keep the thresholds finite even if a grade has no real examples.
    """
    examples, metrics = checkpoint_with_metrics(
        examples.select("draw", "grade", "features.*"),
        values=F.sum(size("indices")),
        strays=count_if(~col("grade").between(0, grades - 1)),
    )
    if grades < 2 or metrics["strays"]:
        raise ValueError(
            f"there must be at least two grades, and each must be from 0 to {grades - 1}"
        )
    num_batches = (metrics["values"] or 0) // _VALUES_PER_BATCH + 1
    batches = [
        _collect_examples(examples.filter(pmod("draw", num_batches) == i))
        for i in range(num_batches)
    ]
    batches.append(
        _ExampleBatch(
            np.zeros(0, np.int32),
            np.zeros(0, np.float32),
            np.zeros(grades, np.int32),
            np.arange(grades),
        )
    )
    # Fit only the features that occur in the examples; the rest keep a weight of 0.
    is_used = (
        sum(np.bincount(batch.indices, minlength=dimension) for batch in batches) > 0
    )
    index_map = np.cumsum(is_used) - 1
    for batch in batches:
        batch.indices[:] = index_map[batch.indices]
    model = _fit_batches(batches, int(is_used.sum()), grades, ridge)
    weights = np.zeros(dimension)
    weights[is_used] = model.weights
    return CumulativeLink(weights, model.thresholds)


def logistic(value: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2


def _collect_examples(examples: DataFrame) -> _ExampleBatch:
    table = examples.toArrow().sort_by("draw")
    indices, values = (
        pc.list_flatten(table[name]).to_numpy().copy() for name in ("indices", "values")
    )
    return _ExampleBatch(
        indices,
        values,
        pc.list_value_length(table["indices"]).to_numpy(),
        table["grade"].to_numpy(),
    )


def _fit_batches(
    batches: list[_ExampleBatch], dimension: int, grades: int, ridge: float
) -> CumulativeLink:
    def decode_thresholds(parameters: np.ndarray) -> np.ndarray:
        """Decode the thresholds, stored after the weights as a first value and log gaps to keep them ordered."""
        return np.cumsum(
            [parameters[dimension], *np.exp(parameters[dimension + 1 :].clip(-30, 30))]
        )

    def evaluate_batch(
        batch: _ExampleBatch, weights: np.ndarray, thresholds: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the loss and gradient for one batch."""
        indices, values, sizes, grade = batch._replace(
            indices=batch.indices.astype(np.intp)
        )
        products = weights.take(indices, mode="clip")
        products *= values
        latent = np.zeros(len(grade))
        latent[sizes > 0] = np.add.reduceat(
            products, (np.cumsum(sizes) - sizes)[sizes > 0]
        )
        bounds = np.array([-np.inf, *thresholds, np.inf])
        lower = bounds[grade] - latent
        upper = bounds[grade + 1] - latent
        # Express logistic(upper) - logistic(lower) as a product of three factors with numerically stable logarithms.
        width = -np.expm1(lower - upper)
        loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width))
        grad_upper = 1 - 1 / width - logistic(-upper)
        grad_lower = logistic(lower) - 1 + 1 / width
        grad_thresholds = (
            np.bincount(grade, grad_upper, grades)[:-1]
            + np.bincount(grade, grad_lower, grades)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.array(
            [1, *np.diff(thresholds)]
        )
        np.multiply(np.repeat(-grad_upper - grad_lower, sizes), values, out=products)
        return loss, np.concatenate(
            [np.bincount(indices, products, dimension), grad_gaps]
        )

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:dimension]
        thresholds = decode_thresholds(parameters)
        loss = ridge * _dot(weights, weights) / 2
        gradient = np.append(ridge * weights, np.zeros(grades - 1))
        for batch in batches:
            batch_loss, batch_gradient = evaluate_batch(batch, weights, thresholds)
            loss = loss + batch_loss
            gradient = gradient + batch_gradient
        return loss, gradient

    solution = _minimise_lbfgs(
        compute_loss_and_gradient, np.zeros(dimension + grades - 1)
    )
    return CumulativeLink(
        solution[:dimension], tuple(decode_thresholds(solution).tolist())
    )


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product. With ``@``, rounding would depend on the thread count."""
    return float(np.einsum("i,i", left, right))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        if _dot(step, trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement = loss - trial[0]
        point, (loss, gradient) = point + step, trial
        if improvement <= _RELATIVE_TOLERANCE * loss:
            break
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction
