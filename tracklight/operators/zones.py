"""Multiplier zones: WKT polygon parsing and point-in-polygon joins against positions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from tracklight.functions.columns import evaluate_once, is_finite
from tracklight.functions.geometry import (
    rings_contain_point,
    polygon_from_wkt,
    ring_edges,
)
from tracklight.functions.time import HOUR, period_start
from tracklight.operators.lookup import Lookup
from tracklight.rules import DEFAULT_MULTIPLIER
from tracklight.schemas import STOPPED_AT
from tracklight.session import run_in_parallel
from tracklight.sources.folders import checkpoint_with_metrics

# Grid cells spanned by a zone of typical size. Rays are cast east, so wide, short cells have fewer edges to test.
_CELLS_PER_ZONE_AXIS = {"lon": 4, "lat": 16}
# Zones share a grid if their extents lie within this many successive powers of two.
_OCTAVES_PER_CLASS = 6

_BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")


def with_polygons(zones: DataFrame) -> DataFrame:
    """Parse the ``wkt`` column and add ``polygon``, ``readable`` and the bounding box of the exterior ring."""
    shell = get("polygon", 0)
    return zones.withColumn(
        "polygon", evaluate_once(polygon_from_wkt("wkt"))
    ).withColumns(
        {
            "readable": col("polygon").isNotNull(),
            "min_lon": array_min(shell["x"]),
            "min_lat": array_min(shell["y"]),
            "max_lon": array_max(shell["x"]),
            "max_lat": array_max(shell["y"]),
        }
    )


class ZoneIndex:
    """Spatial index that runs a point-in-polygon join as an equi-join on grid cells, with one grid per size class.

    Each cell lists the overlapping zones of its size class. A zone that fully covers the cell needs no ray casting.
    Any other zone is stored with its bounding box and only the edges that an eastward ray from the cell can cross.
    Cell size is based on the root mean square of the zone extents in the class, which keeps the index size
    proportional to the number of zones.

    A position matches at most one row per grid. When the grids are broadcast, the joins need no shuffle and are
    unaffected by skew from many positions sharing the same coordinates.
    """

    def __init__(self, zones: DataFrame) -> None:
        extent = greatest(
            col("max_lon") - col("min_lon"), col("max_lat") - col("min_lat")
        )
        octave = floor(log2(extent))
        self.readable_zones, metrics = checkpoint_with_metrics(
            with_polygons(zones.select("zone_id", "multiplier", "wkt"))
            .filter("readable")
            .drop("wkt"),
            typical=sqrt(avg(extent * extent)),
            octaves=to_json(collect_set(octave)),
        )
        size_classes = _size_classes(json.loads(metrics["octaves"]))

        def build_grid(min_octave: int, max_octave: int) -> _Grid:
            class_zones = self.readable_zones.filter(
                octave.between(min_octave, max_octave)
            )
            if len(size_classes) == 1:
                return _Grid(class_zones, metrics["typical"])
            return _Grid(
                class_zones, class_zones.agg(sqrt(avg(extent * extent))).first()[0]
            )

        self._grids = run_in_parallel(
            zones.sparkSession,
            *(partial(build_grid, *bounds) for bounds in size_classes),
        )
        self._containing = F.filter("_candidates", _contains_position)["zone"]

    def with_zones(self, positions: DataFrame) -> DataFrame:
        """Add ``zones``, the (``zone_id``, ``multiplier``) of each zone that strictly contains (``lon``, ``lat``)."""
        return self.with_candidates(positions).select(
            *positions.columns, self._containing.alias("zones")
        )

    def with_multiplier(self, positions: DataFrame) -> DataFrame:
        """Add the maximum non-null ``multiplier`` of the containing zones, even if not positive. Defaults to 1."""
        multiplier = coalesce(
            array_max(self._containing["multiplier"]), lit(DEFAULT_MULTIPLIER)
        )
        return self.with_candidates(positions).select(
            *positions.columns, evaluate_once(multiplier).alias("multiplier")
        )

    def containments(self, positions: DataFrame) -> DataFrame:
        """Return one row per position and containing zone. ``decisive`` flags the zone that sets the multiplier."""
        zones = col("zones")
        max_multiplier = array_max(zones["multiplier"])
        decisive_zone_id = array_min(
            F.filter(zones, lambda zone: zone["multiplier"] == max_multiplier)[
                "zone_id"
            ]
        )
        return (
            self.with_candidates(positions)
            .filter(size("_candidates") > 0)
            .select(*positions.columns, evaluate_once(self._containing).alias("zones"))
            .withColumn("_decisive_id", decisive_zone_id)
            .select(*positions.columns, "_decisive_id", inline(zones))
            .withColumn("decisive", col("zone_id").eqNullSafe(col("_decisive_id")))
            .drop("_decisive_id")
        )

    def with_candidates(self, positions: DataFrame) -> DataFrame:
        """Add ``_candidates``, the zones that overlap the position's grid cells."""
        result = positions
        for grid in self._grids:
            cell_candidates = coalesce("_in_cell", array())
            candidates = (
                cell_candidates
                if result is positions
                else concat("_candidates", cell_candidates)
            )
            result = grid.join(result).select(
                *positions.columns, candidates.alias("_candidates")
            )
        return result


def _size_classes(octaves: Iterable[int]) -> list[tuple[int, int]]:
    """Return the (min, max) octave of each size class. Returns one class even if there are no zones."""
    classes: list[tuple[int, int]] = []
    for octave in sorted(octaves):
        fits_last_class = classes and octave - classes[-1][0] < _OCTAVES_PER_CLASS
        classes.append((classes.pop()[0] if fits_last_class else octave, octave))
    return classes or [(0, 0)]


def _contains_position(candidate: Column) -> Column:
    lon, lat = col("lon"), col("lat")
    in_bounds = [
        col(axis).between(candidate[f"min_{axis}"], candidate[f"max_{axis}"])
        for axis in ("lon", "lat")
    ]
    return (
        in_bounds[0] & in_bounds[1] & rings_contain_point(candidate["rings"], lon, lat)
    )


class _Grid:
    """Grid index that maps each cell to the overlapping zones of one size class."""

    def __init__(self, zones: DataFrame, typical_extent: float | None) -> None:
        self._cell_size = {
            axis: (typical_extent or 1.0) / cells
            for axis, cells in _CELLS_PER_ZONE_AXIS.items()
        }
        self._cells = Lookup(self._index(zones))
        self._own_cell = {
            f"_cell_{axis}": when(is_finite(axis), self._cell(axis, col(axis)))
            for axis in self._cell_size
        }

    def join(self, positions: DataFrame) -> DataFrame:
        """Add ``_in_cell``, the candidate zones in each position's cell, or null if there are none."""
        return self._cells.join(
            positions.withColumns(self._own_cell), list(self._own_cell)
        )

    def _cell(self, axis: str, coordinate: Column) -> Column:
        return floor(coordinate / self._cell_size[axis])

    def _index(self, zones: DataFrame) -> DataFrame:
        cell_x = col("_cell_lon")
        cell_y = col("_cell_lat")
        rings = col("rings")

        def explode_cells(axis: str) -> Column:
            return explode(
                sequence(
                    *(
                        self._cell(axis, col(f"{bound}_{axis}"))
                        for bound in ("min", "max")
                    )
                )
            )

        def filter_edges(predicate: Callable[[Column], Column]) -> Column:
            return transform(rings, lambda edges: F.filter(edges, predicate))

        def overlaps_grid_row(edge: Column) -> Column:
            return cell_y.between(
                self._cell("lat", edge["y1"]), self._cell("lat", edge["y2"])
            )

        def is_not_west(edge: Column) -> Column:
            return self._cell("lon", greatest(edge["x1"], edge["x2"])) >= cell_x

        def is_not_east(edge: Column) -> Column:
            return self._cell("lon", least(edge["x1"], edge["x2"])) <= cell_x

        centre = (cell_x + 0.5) * self._cell_size["lon"], (
            cell_y + 0.5
        ) * self._cell_size["lat"]
        rings_to_test = when(exists(flatten(rings), is_not_east), rings).when(
            rings_contain_point(rings, *centre), array()
        )
        candidate = struct(
            struct("zone_id", "multiplier").alias("zone"), rings, *_BOUNDS
        )
        return (
            zones.withColumn("rings", transform("polygon", ring_edges))
            .withColumn("_cell_lat", explode_cells("lat"))
            .withColumn("rings", filter_edges(overlaps_grid_row))
            .withColumn("_cell_lon", explode_cells("lon"))
            .withColumn("rings", filter_edges(is_not_west))
            .withColumn("rings", evaluate_once(rings_to_test))
            .filter(rings.isNotNull())
            .groupBy(cell_x, cell_y)
            .agg(collect_list(candidate).alias("_in_cell"))
        )


def compute_hourly_activity(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Count reports and trains per zone and arrival hour. A valid zone with no activity gets one null-hour row."""
    aggregations = {
        "report_count": count("*"),
        "train_count": count_distinct("train_id"),
        "stopped_count": count_if(col("current_status") == STOPPED_AT),
    }
    index = ZoneIndex(zones)
    activity = (
        index.containments(positions.filter(col("train_id").isNotNull()))
        .groupBy("zone_id", period_start("arrived_at", HOUR).alias("hour_start"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    zone_activity = zones.join(index.readable_zones, "zone_id", "left_semi").join(
        activity, "zone_id", "left"
    )
    return zone_activity.select(
        "zone_id", "hour_start", "zone_name", *aggregations
    ).fillna(0, list(aggregations))
