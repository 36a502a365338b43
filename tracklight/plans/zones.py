"""Queries for multiplier zones and the train activity within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, flatten

from tracklight.jobs.dimensions import load_zones
from tracklight.operators.crossings import (
    get_train_positions,
    pair_entries_with_exits,
    detect_zone_crossings,
)
from tracklight.operators.validation import with_lon_lat
from tracklight.operators.zones import ZoneIndex, compute_hourly_activity
from tracklight.sources.folders import create_scratch_folder
from tracklight.sources.inputs import read_input, read_inputs, repartition_small_scan


def zone_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated zones, with hole count, vertex count and bounding box for each parseable polygon."""
    zone_table, quarantine_table = load_zones(
        read_input(spark, data_dir, "multiplier_zones"),
        create_scratch_folder(spark, "zones"),
    )
    polygon = col("polygon")
    return (
        zone_table.read()
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
        .select(
            "zone_id",
            "zone_name",
            "multiplier",
            "copies",
            polygon.isNotNull().alias("readable"),
            (array_size(polygon) - 1).alias("hole_count"),
            array_size(flatten(polygon)).alias("point_count"),
            "min_lon",
            "min_lat",
            "max_lon",
            "max_lat",
        )
    )


def zone_containment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to every zone that contains it, flagging the zone that determines its multiplier."""
    staging_df, zones_df = read_inputs(
        spark, data_dir, "staged_positions", "multiplier_zones"
    )
    pairs_df = ZoneIndex(zones_df).containments(
        with_lon_lat(repartition_small_scan(staging_df))
    )
    return pairs_df.select("seq", "zone_id", "multiplier", "decisive")


def zone_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per zone and hour, including zones with no traffic."""
    staging_df, zones_df = read_inputs(
        spark, data_dir, "staged_positions", "multiplier_zones"
    )
    return compute_hourly_activity(
        with_lon_lat(repartition_small_scan(staging_df)), zones_df
    )


def zone_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train's zone stays and their durations, to identify zones that reward pass-through traffic."""
    staging_df, zones_df = read_inputs(
        spark, data_dir, "staged_positions", "multiplier_zones"
    )
    return pair_entries_with_exits(
        detect_zone_crossings(
            get_train_positions(repartition_small_scan(staging_df)), ZoneIndex(zones_df)
        )
    )
