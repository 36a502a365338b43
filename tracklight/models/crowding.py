"""Predicts whether a currently uncrowded train will be flagged as crowded within a short horizon."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    log2,
    unix_micros,
    when,
)

from tracklight.functions.scores import is_crowded
from tracklight.functions.time import MICROS
from tracklight.models.holdout import training_cutoff
from tracklight.operators.ordered import KeyedOrder, running_max
from tracklight.operators.proximity.blocks import SearchRadius
from tracklight.operators.proximity.counts import with_counts_by_radius
from tracklight.operators.validation import get_valid_reports
from tracklight.rules import DEFAULT_RULES, ScoringRules
from tracklight.sources.folders import Folder, checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 1 << 14
_WIDE_RADIUS_FACTOR = 3


class Evaluation(NamedTuple):
    """Predictions for the holdout set, and their ROC AUC if both classes are present."""

    predictions: DataFrame
    area_under_roc: float | None


def build_labelled_examples(
    reports: DataFrame, horizon_seconds: int = 120, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return uncrowded valid reports, labelled ``becomes_crowded`` if their train is crowded within the horizon."""
    reverse_keys = {
        "_countdown": -unix_micros("arrived_at"),
        "_tiebreak": bitwise_not("seq"),
    }
    order = KeyedOrder(
        reports.withColumns(reverse_keys), ["train_id"], list(reverse_keys)
    )
    radii = {
        "proximity_count": SearchRadius(rules.radius),
        "wider_count": SearchRadius(_WIDE_RADIUS_FACTOR * rules.radius),
    }
    with_counts = order.reusable(
        with_counts_by_radius(reports, radii, rules.lookback_seconds)
    ).withColumns(reverse_keys)
    crowded = is_crowded("proximity_count")
    within_horizon = (
        col("_countdown") - col("_next_crowded") <= horizon_seconds * MICROS
    )
    return (
        order.with_running(
            with_counts, _next_crowded=running_max(when(crowded, col("_countdown")))
        )
        .filter(~crowded)
        .select(
            *reports.columns,
            *radii,
            coalesce(within_horizon, lit(False)).alias("becomes_crowded"),
        )
    )


def _feature_columns() -> dict[str, Column]:
    """Return categorical features for train location and nearby traffic, all available when the report arrives."""
    traffic_bucket = floor(log2(col("wider_count") + 1))
    return {
        "stop": concat_ws("|", "current_stop_id"),
        "approach": concat_ws("|", "current_stop_id", "current_status"),
        "traffic": concat_ws("|", "current_status", "proximity_count", traffic_bucket),
    }


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Identical examples become one weighted row, so iteration cost does not grow with history."""
    features = _feature_columns()
    weighted = examples.groupBy(
        *(value.alias(name) for name, value in features.items()),
        col("becomes_crowded").cast("double").alias("label"),
    ).agg(count("*").cast("double").alias("weight"))
    # Add one featureless example per class, as in Laplace smoothing, so that the fit is defined for any input.
    prior = examples.sparkSession.range(2).select(
        col("id").cast("double").alias("label"), lit(1.0).alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=20
    )
    training_df = checkpoint(
        weighted.unionByName(prior, allowMissingColumns=True).hint("rebalance")
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the ``probability`` of becoming crowded."""
    scored = model.transform(examples.withColumns(_feature_columns()))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def train_and_test(
    staging: DataFrame, model_path: str | Folder, horizon_seconds: int = 120
) -> Evaluation:
    """Train on the first 80 percent of the history, save the model to a new directory, and evaluate the saved model.

    Examples whose horizon extends past the cutoff are excluded from training to avoid label leakage.
    """
    cutoff = training_cutoff(staging)
    examples = checkpoint(
        build_labelled_examples(
            get_valid_reports(staging).drop("route_id"), horizon_seconds
        )
    )
    arrival = unix_micros("arrived_at")
    fit(examples.filter(arrival <= cutoff - horizon_seconds * MICROS)).save(
        str(model_path)
    )

    label = col("becomes_crowded")
    predictions, metrics = checkpoint_with_metrics(
        predict(PipelineModel.load(str(model_path)), examples.filter(arrival > cutoff)),
        both=bool_or(label) & bool_or(~label),
    )
    auc = None
    if metrics["both"]:
        labelled = predictions.select(
            "probability", label.cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled
        )
    log.info("the crowding forecast has an area under the ROC curve of %s", auc)
    return Evaluation(predictions, auc)
