"""Clusters platforms into types by traffic volume and train behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from tracklight.functions.columns import non_empty
from tracklight.schemas import STOPPED_AT
from tracklight.session import run_in_parallel, get_rows_per_task
from tracklight.sources.folders import Folder, checkpoint
from tracklight.sources.tables import Table

FEATURES = ("log_trains", "log_reports_per_train", "stopped_share")

_SEEDS = (1, 2, 3)


def build_stop_profiles(staging: DataFrame, min_reports: int = 5) -> DataFrame:
    """Compute ``FEATURES`` for every stop with at least ``min_reports`` reports."""
    report_count = col("reports")
    train_count = col("trains")
    return (
        staging.filter(non_empty("train_id") & non_empty("current_stop_id"))
        .groupBy("current_stop_id")
        .agg(
            count("*").alias("reports"),
            count_distinct("train_id").alias("trains"),
            count_if(col("current_status") == STOPPED_AT).alias("stopped"),
        )
        .filter(report_count >= min_reports)
        .select(
            "current_stop_id",
            log(train_count),
            log(report_count / train_count),
            col("stopped") / report_count,
        )
        .toDF("current_stop_id", *FEATURES)
    )


def cluster_stops(
    profiles: DataFrame, centres_path: str | Folder, num_clusters: int = 4
) -> DataFrame:
    """Add ``cluster_id`` using k-means on standardised features, and write each cluster's centre and size.

    Fits one model per seed and keeps the one with the lowest training cost. Rows are repartitioned and sorted
    first, so that initialisation is reproducible regardless of the input partitioning.
    """
    spark = profiles.sparkSession
    moments = {name: struct(avg(name), stddev_pop(name)) for name in FEATURES}
    profiles = checkpoint(profiles)
    stats = profiles.agg(
        count("*").alias("stops"),
        *(value.alias(name) for name, value in moments.items()),
    ).first()

    # Round so that floating-point differences caused by summation order do not affect the result.
    means, stddevs = (
        {name: round(stats[name][i] or 0.0, 9) for name in FEATURES} for i in (0, 1)
    )

    def standardise(name: str) -> Column:
        return (col(name) - means[name]) / stddevs[name] if stddevs[name] else lit(0.0)

    if not any(stddevs.values()):
        clustered = profiles.withColumn("cluster_id", lit(0))
    else:
        partitioned = profiles.repartition(
            stats["stops"] // get_rows_per_task(spark) + 2, "current_stop_id"
        )
        vector = array_to_vector(array(*map(standardise, FEATURES)))
        features_df = checkpoint(
            partitioned.sortWithinPartitions("current_stop_id").withColumn(
                "features", vector
            )
        )
        estimators = [
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=100,
                tol=1e-3,
                predictionCol="cluster_id",
            )
            for seed in _SEEDS
        ]
        models = run_in_parallel(
            spark, *(partial(estimator.fit, features_df) for estimator in estimators)
        )
        clustered = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(features_df)
            .drop("features")
        )
    averages = [avg(name).alias(name) for name in FEATURES]
    centres = clustered.groupBy("cluster_id").agg(count("*").alias("stops"), *averages)
    Table(spark, centres_path).replace(centres)
    return clustered
