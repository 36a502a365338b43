"""Predicts how long a train takes from one platform to the next.

The model is a table of medians by segment, because the median minimises the target metric, mean absolute error.
Segments with too few observations fall back to the median of similar-length segments, then to the global median.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    struct,
    unix_micros,
)

from tracklight.functions.geometry import great_circle_metres, is_valid_coordinate
from tracklight.models.holdout import training_cutoff
from tracklight.operators.lookup import Lookup
from tracklight.operators.schedule import attributes_by_id
from tracklight.operators.visits import SEGMENT, hops, platform_reports
from tracklight.sources.folders import Folder, checkpoint_with_metrics
from tracklight.sources.tables import Table

log = logging.getLogger(__name__)

_MIN_HOPS = 3
_LENGTH_CLASS_RATIO = 1.2
_DEFAULT_PREDICTION_SECONDS = 120.0


class Evaluation(NamedTuple):
    """Holdout predictions, with the mean absolute error of the model and of a global-median baseline."""

    predictions: DataFrame
    error_seconds: float | None
    baseline_error_seconds: float | None


@dataclass(frozen=True)
class RunningTimeModel:
    """Median running times. ``medians`` has one row per segment, one per length class, and one global row."""

    medians: DataFrame

    @classmethod
    def fit(cls, classified_hops: DataFrame) -> RunningTimeModel:
        grouped = classified_hops.groupingSets(
            [SEGMENT, ["length_class"], []], *SEGMENT, "length_class"
        )
        medians = grouped.agg(
            percentile_approx("seconds", 0.5, 1000).alias("median"),
            count("*").alias("hops"),
        )
        return cls(medians.filter(col("hops") >= _MIN_HOPS))

    @classmethod
    def load(cls, spark: SparkSession, path: str | Folder) -> RunningTimeModel:
        return cls(Table(spark, path).read())

    def save(self, path: str | Folder) -> None:
        Table(self.medians.sparkSession, path).replace(self.medians)

    def overall_median(self) -> float:
        row = self.medians.filter(
            col("from_stop_id").isNull() & col("length_class").isNull()
        ).first()
        return _DEFAULT_PREDICTION_SECONDS if row is None else row["median"]

    def predict(self, classified_hops: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, based only on the origin and destination stops."""
        for name, join_keys in {
            "_of_segment": SEGMENT,
            "_of_length": ["length_class"],
        }.items():
            medians = Lookup(
                self.medians.select(*join_keys, col("median").alias(name)).dropna()
            )
            classified_hops = medians.join(classified_hops, join_keys)
        predicted = coalesce("_of_segment", "_of_length", lit(self.overall_median()))
        return classified_hops.withColumn("predicted_seconds", predicted).drop(
            "_of_segment", "_of_length"
        )


class SegmentLengths:
    """Buckets segments by straight-line length. Class -1 means that a stop has no valid coordinates."""

    def __init__(self, stops: DataFrame) -> None:
        located = stops.filter(is_valid_coordinate("stop_lon", "stop_lat")).withColumn(
            "position", struct("stop_lon", "stop_lat")
        )
        self._ends = {
            key: Lookup(
                attributes_by_id(located, "stop_id", key, "position").toDF(
                    key, f"_{key}"
                )
            )
            for key in SEGMENT
        }

    def classify(self, train_hops: DataFrame) -> DataFrame:
        enriched = train_hops
        for key, positions in self._ends.items():
            enriched = positions.join(enriched, [key])
        length_m = great_circle_metres(
            *(
                col(f"_{key}")[axis]
                for key in SEGMENT
                for axis in ("stop_lon", "stop_lat")
            )
        )
        length_class = coalesce(
            floor(F.log(_LENGTH_CLASS_RATIO, length_m + 1)), lit(-1)
        )
        return enriched.select(*train_hops.columns, length_class.alias("length_class"))


def train_and_test(
    staging: DataFrame, stops: DataFrame, model_path: str | Folder
) -> Evaluation:
    """Train on the first 80 percent of the history, save the model, and evaluate the saved model on the rest.

    To prevent data leakage, training hops are rebuilt from only the reports that had arrived by the cutoff.
    """
    cutoff = training_cutoff(staging)
    reports = platform_reports(staging, stops)
    lengths = SegmentLengths(stops)
    is_holdout = unix_micros("arrived_at") > cutoff
    RunningTimeModel.fit(lengths.classify(hops(reports.filter(~is_holdout)))).save(
        model_path
    )

    model = RunningTimeModel.load(staging.sparkSession, model_path)
    predictions, errors = checkpoint_with_metrics(
        model.predict(lengths.classify(hops(reports).filter(is_holdout))),
        model=avg(F.abs(col("seconds") - col("predicted_seconds"))),
        baseline=avg(F.abs(col("seconds") - model.overall_median())),
    )
    log.info(
        "running times are off by %s s on average, the plain median by %s s",
        errors["model"],
        errors["baseline"],
    )
    return Evaluation(predictions, errors["model"], errors["baseline"])
