"""Dimension tables for the streaming pipeline's lookups: stops, stop history, route lines and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, sha2, struct, to_json

from tracklight.operators.lookup import Lookup
from tracklight.operators.schedule import STOPS_FILE, stop_versions, typed_stops
from tracklight.operators.shapes import build_line_points
from tracklight.operators.zones import with_polygons
from tracklight.session import run_in_parallel
from tracklight.sources.folders import Folder, checkpoint
from tracklight.sources.tables import Table

_STOP_HISTORY_SCHEMA = (
    "publisher string, stop_id string, version_no int, stop_name string, stop_lat double, stop_lon double, "
    "from_release long, to_release long, ended_by string"
)


def load_stops(files: DataFrame, destination: str | Folder) -> tuple[Table, Table]:
    """Write the valid records of all stops files to ``stops``, and the rejected ones to ``quarantine``."""
    spark = files.sparkSession
    stops, quarantine = (
        Table(spark, Folder(spark, destination) / name)
        for name in ("stops", "quarantine")
    )
    records = typed_stops(files)
    is_valid = col("reject_reason").isNull()
    run_in_parallel(
        spark,
        lambda: stops.append_new(
            records.filter(is_valid).drop("line", "reject_reason"),
            ["file_id", "record_no"],
        ),
        lambda: quarantine.append_new(
            records.filter(~is_valid), ["file_id", "record_no"]
        ),
    )
    return stops, quarantine


def merge_stop_history(files: DataFrame, destination: str | Folder) -> Table:
    """Merge stops files newer than their publisher's last change into the stop history table (SCD Type 2)."""
    table = Table(files.sparkSession, destination)
    history = table.read_or_empty(_STOP_HISTORY_SCHEMA)
    last_applied = history.groupBy("publisher").agg(
        F.max(greatest("from_release", "to_release")).alias("applied")
    )
    stop_files = Lookup(last_applied).join(
        files.filter(col("file_name") == STOPS_FILE), ["publisher"]
    )
    new_files = stop_files.filter(
        col("applied").isNull() | (col("release_id") > col("applied"))
    )

    stop_key = ["publisher", "stop_id"]
    is_current = col("to_release").isNull()
    versions = checkpoint(stop_versions(new_files, history.filter(is_current)))
    version_counts = Lookup(
        versions.select(*stop_key)
        .union(history.filter(~is_current).select(*stop_key))
        .groupBy(*stop_key)
        .count()
    )
    version_no = (col("count") - col("recency") + 1).cast("int")
    upserts = (
        version_counts.join(versions, stop_key)
        .withColumn("version_no", version_no)
        .select(*history.columns)
    )
    table.publish(
        upserts.unionByName(
            history.join(upserts, [*stop_key, "version_no"], "left_anti")
        )
    )
    return table


def load_lines(shapes: DataFrame, destination: str | Folder) -> Table:
    """Write the geometry of every route line as numbered points with their cumulative distance."""
    table = Table(shapes.sparkSession, destination)
    table.publish(
        build_line_points(shapes).select(
            "shape_id", "point_no", "lon", "lat", "along_m"
        )
    )
    return table


def load_zones(zones: DataFrame, destination: str | Folder) -> tuple[Table, Table]:
    """Append valid zones, with their parsed polygons, to ``zones``, and invalid ones to ``quarantine``.

    Zones are deduplicated by name, multiplier and WKT, so reloading one is a no-op, even under a new id.
    """
    spark = zones.sparkSession
    table, quarantine = (
        Table(spark, Folder(spark, destination) / name)
        for name in ("zones", "quarantine")
    )
    natural_key = ["zone_name", "multiplier", "wkt"]
    deduplicated = zones.groupBy(*natural_key).agg(
        F.min("zone_id").alias("zone_id"), count("*").alias("copies")
    )
    parsed = checkpoint(
        with_polygons(deduplicated).withColumn(
            "zone_key", sha2(to_json(struct(*natural_key)), 256)
        )
    )
    is_valid = col("readable")
    run_in_parallel(
        spark,
        lambda: table.append_new(
            parsed.filter(is_valid).drop("readable"), ["zone_key"]
        ),
        lambda: quarantine.append_new(
            parsed.filter(~is_valid).select(*deduplicated.columns, "zone_key"),
            ["zone_key"],
        ),
    )
    return table, quarantine
