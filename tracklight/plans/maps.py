"""Queries for map layers: tracks, snapped positions, heat maps and playback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklight.jobs.archives import export_tracks
from tracklight.operators.snapping import snap_to_shapes, snap_to_stations
from tracklight.operators.tracks import Tracks
from tracklight.operators.traffic import heat_map, hotspots, playback
from tracklight.operators.validation import get_valid_reports, with_lon_lat
from tracklight.sources.folders import create_scratch_folder
from tracklight.sources.inputs import read_input, read_inputs


def tracker_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the state of the live map at each minute boundary in the history."""
    return playback(get_valid_reports(read_input(spark, data_dir, "staged_positions")))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all positions into a heat map at three zoom levels."""
    return heat_map(with_lon_lat(read_input(spark, data_dir, "staged_positions")))


def position_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with high hourly train traffic, as candidates for new zones."""
    return hotspots(with_lon_lat(read_input(spark, data_dir, "staged_positions")))


def nearest_station_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station to each position, to repair missing or unknown stop IDs."""
    staging, stops = read_inputs(spark, data_dir, "staged_positions", "stops")
    positions = with_lon_lat(staging).select("seq", "current_stop_id", "lon", "lat")
    return snap_to_stations(positions, stops).select(
        "seq", "station_id", "distance", "agrees"
    )


def shape_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each position to its trip's shape and flag off-route positions."""
    staging, trips, shapes = read_inputs(
        spark, data_dir, "staged_positions", "trips", "shapes"
    )
    positions = with_lon_lat(staging).select("seq", "train_id", "lon", "lat")
    return snap_to_shapes(positions, trips, shapes).select(
        "seq", "shape_id", "snap_lon", "snap_lat", "off_route"
    )


def train_tracks_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each train's track as a GeoJSON feature, with its length."""
    return export_tracks(
        read_input(spark, data_dir, "staged_positions"),
        create_scratch_folder(spark, "tracks"),
    )


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the points that define its shape, for long-term storage and fast rendering."""
    return Tracks(read_input(spark, data_dir, "staged_positions")).simplified()


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each train's positions at 30-second intervals, for smooth animation."""
    return Tracks(read_input(spark, data_dir, "staged_positions")).resampled()


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible position jumps caused by bad location fixes, clock errors or fallback to stop coordinates."""
    return Tracks(read_input(spark, data_dir, "staged_positions")).jumps()
