"""Build track lines from the unordered points of the shapes table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from tracklight.functions.columns import is_finite
from tracklight.functions.geometry import great_circle_metres
from tracklight.operators.ordered import KeyedOrder, running_sum


def build_line_points(shapes: DataFrame) -> DataFrame:
    """Return each line's points with a 1-based ``point_no``, cumulative distance ``along_m`` and ``previous`` point.

    Rows with a null or non-finite value are dropped. Duplicate sequence numbers keep the smallest (lat, lon).
    """
    non_null_points = shapes.select(
        "shape_id",
        col("shape_pt_sequence").alias("sequence"),
        col("shape_pt_lat").alias("lat"),
        col("shape_pt_lon").alias("lon"),
    ).dropna()
    points = (
        non_null_points.filter(is_finite("lat") & is_finite("lon"))
        .groupBy("shape_id", "sequence")
        .agg(F.min(struct("lat", "lon")).alias("point"))
        .select("shape_id", "sequence", "point.lon", "point.lat")
    )
    order = KeyedOrder(non_null_points, ["shape_id"], ["sequence"])
    step_metres = great_circle_metres(
        col("previous.lon"), col("previous.lat"), col("lon"), col("lat")
    )
    with_distances = order.with_previous(points, ["lon", "lat"]).withColumn(
        "step_m", zeroifnull(step_metres)
    )
    numbered = order.with_running(
        with_distances, point_no=running_sum(lit(1)), along_m=running_sum("step_m")
    )
    return numbered.select(
        "shape_id",
        "point_no",
        "sequence",
        "lon",
        "lat",
        "step_m",
        "along_m",
        "previous",
    )


def build_line_segments(shapes: DataFrame) -> DataFrame:
    """Return each line's segments, (``x1``, ``y1``) to (``x2``, ``y2``), with their start distance along the line."""
    return (
        build_line_points(shapes)
        .filter(col("previous").isNotNull())
        .select(
            "shape_id",
            "sequence",
            col("previous.lon").alias("x1"),
            col("previous.lat").alias("y1"),
            col("lon").alias("x2"),
            col("lat").alias("y2"),
            (col("along_m") - col("step_m")).alias("start_m"),
        )
    )


def summarise_lines(points: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the point count, endpoints, length and trip count of each line from ``build_line_points``."""
    lines = points.groupBy("shape_id").agg(
        count("*").alias("point_count"),
        min_by("lon", "point_no").alias("start_lon"),
        min_by("lat", "point_no").alias("start_lat"),
        max_by("lon", "point_no").alias("end_lon"),
        max_by("lat", "point_no").alias("end_lat"),
        F.max("along_m").alias("length_m"),
    )
    trip_counts = trips.groupBy("shape_id").agg(
        count_distinct("trip_id").alias("trip_count")
    )
    return lines.join(trip_counts, "shape_id", "left").fillna(0, ["trip_count"])
