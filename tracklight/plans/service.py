"""Service metrics derived from position reports: stop visits, travel times, transfers and data lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklight.jobs.archives import store_train_sketches
from tracklight.operators.network import compute_stop_pagerank, find_shortest_paths
from tracklight.operators.sketches import (
    estimate_lateness_quantiles,
    estimate_distinct_trains,
)
from tracklight.operators.traffic import lateness_profile, service_peaks
from tracklight.operators.visits import (
    connection_waits,
    headways,
    hops,
    platform_reports,
    segment_times,
    visits,
)
from tracklight.sources.folders import create_scratch_folder
from tracklight.sources.inputs import read_input, read_inputs

# Minimum hops for a segment to count as a network edge, since a single hop may be bad data.
_MIN_HOPS_PER_EDGE = 2


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per train visit to a platform, with its dwell time."""
    return visits(_load_platform_reports(spark, data_dir))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway statistics and bunching counts per route and platform."""
    return headways(_load_platform_reports(spark, data_dir))


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time statistics between platforms, including the median and 90th percentile."""
    return segment_times(hops(_load_platform_reports(spark, data_dir)))


def transfer_connection_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait from arrival to the next reachable train for each walking transfer between stations."""
    staging_df, stops_df, transfers_df = read_inputs(
        spark, data_dir, "staged_positions", "stops", "transfers"
    )
    return connection_waits(
        platform_reports(staging_df, stops_df), stops_df, transfers_df
    )


def network_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between platforms, weighting each segment by its median time."""
    segments_df = segment_travel_times(spark, data_dir).filter(
        col("hop_count") >= _MIN_HOPS_PER_EDGE
    )
    return find_shortest_paths(
        segments_df.withColumnRenamed("median_seconds", "seconds")
    )


def stop_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's PageRank over the observed train movements."""
    return compute_stop_pagerank(hops(_load_platform_reports(spark, data_dir)))


def peak_trains_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently active trains per route, and when the peak occurred."""
    return service_peaks(read_input(spark, data_dir, "staged_positions"))


def report_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per route and hour that arrive fresh, stale (past the neighbour lookback) or expired."""
    return lateness_profile(read_input(spark, data_dir, "staged_positions"))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail lateness per route, for tuning lookback and retention."""
    return estimate_lateness_quantiles(read_input(spark, data_dir, "staged_positions"))


def approx_distinct_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall distinct train counts per stop from stored hourly sketches."""
    sketch_table = store_train_sketches(
        read_input(spark, data_dir, "staged_positions"),
        create_scratch_folder(spark, "sketches"),
    )
    return estimate_distinct_trains(sketch_table.read())


def _load_platform_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_reports(*read_inputs(spark, data_dir, "staged_positions", "stops"))
