"""Helpers for Spark session configuration and for running independent actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.tracklight.rowsPerTask"
ROWS_PER_PARTITION_KEY = "spark.tracklight.rowsPerPartition"
BROADCAST_BYTES_KEY = "spark.tracklight.broadcastBytes"

# Recommended Spark tuning for these jobs. None of these settings affect results.
RECOMMENDED_SETTINGS = {
    # Without this, a stream would retain the checkpointed intermediate results of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets a small micro-batch be written as one file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Every micro-batch is replanned; these settings keep generated code cached and reduce JVM calls.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "200000"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Estimate the partitions needed to sort ``row_count`` rows in memory, rounded up to a multiple of the core count.

    Return None if a single partition is enough, leaving the choice to Spark.
    """
    min_partitions = math.ceil(
        row_count / int(spark.conf.get(ROWS_PER_PARTITION_KEY, "400000"))
    )
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores * math.ceil(min_partitions / num_cores)
        if min_partitions > 1
        else None
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def settings(spark: SparkSession, values: dict[str, Any]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that a large write does not block a small one."""
    if not actions:
        return []
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
