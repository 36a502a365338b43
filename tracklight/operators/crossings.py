"""Entries, exits and dwell times of trains in multiplier zones. A gap in reporting does not count as an exit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    explode,
    size,
    when,
)

from tracklight.functions.columns import is_finite, non_empty
from tracklight.functions.time import seconds_between
from tracklight.operators.ordered import KeyedOrder, running_sum
from tracklight.operators.validation import with_lon_lat
from tracklight.operators.zones import ZoneIndex
from tracklight.schemas import ARRIVAL_ORDER
from tracklight.sources.folders import checkpoint_with_metrics


def get_train_positions(staging: DataFrame) -> DataFrame:
    """Return the positions that have a train id and finite coordinates, with their arrival order columns."""
    positions = with_lon_lat(staging).filter(
        non_empty("train_id") & is_finite("lon") & is_finite("lat")
    )
    return positions.select("train_id", *ARRIVAL_ORDER, "lon", "lat")


def with_zone_ids(positions: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Replace the coordinates with ``zone_ids``, the zones that contain them."""
    return zones.with_zones(positions).select(
        "train_id", *ARRIVAL_ORDER, col("zones.zone_id").alias("zone_ids")
    )


def detect_zone_crossings(
    positions: DataFrame, zones: ZoneIndex, initial_state: DataFrame | None = None
) -> DataFrame:
    """Return an 'enter' or 'exit' row for each position and zone where a train's zone membership changes.

    ``initial_state`` holds each train's ``zone_ids`` before these positions. Other trains start outside all zones.
    """
    memberships = with_zone_ids(positions, zones)
    if initial_state is not None:
        # State rows have null arrival columns, so they sort first and can be distinguished from positions.
        state_rows = initial_state.filter(size("zone_ids") > 0).select(
            "train_id", "zone_ids"
        )
        memberships = memberships.unionByName(state_rows, allowMissingColumns=True)
    order = KeyedOrder(positions, ["train_id"], ARRIVAL_ORDER)
    current = col("zone_ids")
    previous = coalesce("previous.zone_ids", array())
    crossing = when(array_contains(current, col("zone_id")), "enter").otherwise("exit")
    return (
        order.with_previous(order.reusable(memberships), ["zone_ids"])
        .filter(col("seq").isNotNull())
        .withColumn(
            "zone_id",
            explode(
                concat(array_except(current, previous), array_except(previous, current))
            ),
        )
        .select("seq", "zone_id", "train_id", "arrived_at", crossing.alias("crossing"))
    )


def pair_entries_with_exits(crossings: DataFrame) -> DataFrame:
    """Pair each zone entry with its exit. ``left_at`` is null until the train is seen outside the zone."""
    crossings, metrics = checkpoint_with_metrics(crossings, rows=count("*"))
    order = KeyedOrder(
        crossings, ["train_id", "zone_id"], ARRIVAL_ORDER, metrics["rows"]
    )
    is_entry = col("crossing") == "enter"
    return (
        order.with_running(crossings, stay_no=running_sum(is_entry.cast("long")))
        .groupBy("train_id", "zone_id", "stay_no")
        .agg(
            F.min("arrived_at").alias("entered_at"),
            F.max(when(~is_entry, col("arrived_at"))).alias("left_at"),
        )
        .withColumn("seconds", seconds_between("entered_at", "left_at"))
    )
