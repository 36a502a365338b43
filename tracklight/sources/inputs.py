"""Readers for input tables stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracklight.session import run_in_parallel


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return run_in_parallel(
        spark, *(partial(read_input, spark, data_dir, name) for name in names)
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = 1 << 36,
    repartition: bool = True,
) -> DataFrame:
    """Read an input table as an unordered file stream, optionally repartitioning small scans across all cores."""
    # File streams only accept directories and globs, so use a glob to support single-file tables too.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    batch_df = read_input(spark, data_dir, name)
    stream_df = (
        spark.readStream.schema(batch_df.schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )
    should_repartition = repartition and _is_underpartitioned(batch_df)
    return (
        stream_df.repartition(spark.sparkContext.defaultParallelism)
        if should_repartition
        else stream_df
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions before expensive per-row work. Large scans are returned unchanged."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if _is_underpartitioned(df)
        else df
    )


def _is_underpartitioned(df: DataFrame) -> bool:
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )
