"""Graph metrics for the stop network.

The expensive step is aggregating all reports into one edge per pair of stops. The resulting graph is bounded by
the stops table and usually fits in a single task, where hundreds of iterations cost less than one shuffle. The
edge count is checked at runtime, and larger graphs fall back to iterative joins.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from tracklight.functions.time import MICROS
from tracklight.operators.components import connected_components
from tracklight.operators.grouped import encode, map_groups
from tracklight.operators.lookup import Lookup
from tracklight.operators.visits import SEGMENT, walkable
from tracklight.session import get_rows_per_task
from tracklight.sources.folders import IterationCheckpointer, checkpoint_with_metrics

_RANK_TOLERANCE = 1e-12


def find_station_complexes(stops: DataFrame, transfers: DataFrame) -> DataFrame:
    """Assign each stop to its station complex: the platforms, entrances and stations connected to it on foot."""
    nodes = stops.filter(col("stop_id").isNotNull()).select("stop_id").distinct()
    edges = (
        stops.select(
            col("stop_id").alias("a"),
            explode(array("stop_id", "parent_station")).alias("b"),
        )
        .union(walkable(transfers).select(*SEGMENT))
        .distinct()
    )
    for endpoint in ("a", "b"):
        edges = Lookup(nodes.toDF(endpoint)).join(edges, [endpoint], "left_semi")
    return connected_components(edges).toDF("stop_id", "complex_id", "complex_size")


def compute_stop_pagerank(
    train_hops: DataFrame, damping: float = 0.85, tolerance: float = _RANK_TOLERANCE
) -> DataFrame:
    """Compute each stop's inbound and outbound hop counts and its PageRank, with edges weighted by hop count.

    Rank from dangling nodes is redistributed uniformly, like the teleport term. The ranks are then proportional to
    the solution of ``x = 1 + damping * P'x``, so each connected component is solved independently and the results
    are normalized at the end.
    """
    edges, edge_metrics = checkpoint_with_metrics(
        train_hops.groupBy(*SEGMENT).agg(count("*").alias("hops")), rows=count("*")
    )
    steps = math.ceil(math.log(tolerance * (1 - damping)) / math.log(damping))
    solve = (
        _pagerank_within_tasks
        if edge_metrics["rows"] <= get_rows_per_task(edges.sparkSession)
        else _pagerank_by_joins
    )
    flows, totals = checkpoint_with_metrics(
        solve(edges, damping, steps), flow=F.sum("flow")
    )
    return flows.select(
        "stop_id",
        "in_count",
        "out_count",
        (col("flow") / (totals["flow"] or 1.0)).alias("flow_rank"),
    )


def find_shortest_paths(segments: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between connected stops by total ``seconds``, breaking ties by fewest edges."""
    weighted = segments.select(
        *SEGMENT, F.round(col("seconds") * MICROS).cast("long").alias("micros")
    )
    edges, edge_metrics = checkpoint_with_metrics(weighted, rows=count("*"))
    search = (
        _shortest_paths_within_tasks
        if edge_metrics["rows"] <= get_rows_per_task(edges.sparkSession)
        else _shortest_paths_by_joins
    )
    return search(edges).select(
        *SEGMENT, (col("micros") / MICROS).alias("travel_seconds"), "edge_count"
    )


def _encode_endpoints(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    codes, stop_ids = encode(
        pa.chunked_array(edges["from_stop_id"].chunks + edges["to_stop_id"].chunks)
    )
    return codes[: len(edges)], codes[len(edges) :], stop_ids


def _pagerank_within_tasks(edges: DataFrame, damping: float, steps: int) -> DataFrame:
    def compute_pagerank(table: pa.Table, _: np.ndarray) -> Iterator[pa.Table]:
        source, target, stop_ids = _encode_endpoints(table)
        hops = table["hops"].to_numpy()
        out_count, in_count = (
            np.bincount(nodes, hops, len(stop_ids)).astype(np.int64)
            for nodes in (source, target)
        )
        weights = damping * hops / out_count[source]
        flow = np.ones(len(stop_ids))
        for _ in range(steps):
            flow = 1 + np.bincount(target, weights * flow[source], len(stop_ids))
        yield pa.table(
            {
                "stop_id": stop_ids,
                "in_count": in_count,
                "out_count": out_count,
                "flow": flow,
            }
        )

    components = connected_components(
        edges.select(col("from_stop_id").alias("a"), col("to_stop_id").alias("b"))
    )
    labelled = edges.join(
        components.select(col("node").alias("from_stop_id"), "component"),
        "from_stop_id",
    )
    return map_groups(
        labelled,
        ["component"],
        [],
        compute_pagerank,
        "stop_id string, in_count long, out_count long, flow double",
    )


def _pagerank_by_joins(edges: DataFrame, damping: float, steps: int) -> DataFrame:
    endpoints = edges.select("to_stop_id", "hops", lit(0)).toDF(
        "stop_id", "in_count", "out_count"
    )
    endpoints = endpoints.union(edges.select("from_stop_id", lit(0), "hops"))
    degrees = endpoints.groupBy("stop_id").agg(
        F.sum("in_count").alias("in_count"), F.sum("out_count").alias("out_count")
    )
    checkpointer = IterationCheckpointer(edges.sparkSession, "flow")
    flows, totals = checkpointer.advance(
        degrees.withColumn("flow", lit(1.0)), flow=F.sum("flow")
    )
    for _ in range(steps):
        flow_per_hop = flows.select("stop_id", try_divide("flow", "out_count")).toDF(
            "from_stop_id", "per_hop"
        )
        inflows = (
            Lookup(flow_per_hop)
            .join(edges, ["from_stop_id"], "inner")
            .groupBy(col("to_stop_id").alias("stop_id"))
            .agg(F.sum(col("per_hop") * col("hops")).alias("received"))
        )
        updated = flows.join(inflows, "stop_id", "left").withColumn(
            "flow", 1 + damping * zeroifnull("received")
        )
        previous_total = totals["flow"]
        flows, totals = checkpointer.advance(
            updated.drop("received"), flow=F.sum("flow")
        )
        # Flows never decrease, so an unchanged total means that every flow has converged.
        if totals["flow"] <= previous_total:
            break
    return flows


def _shortest_paths_within_tasks(edges: DataFrame) -> DataFrame:
    """Replicate the graph to every partition and run Dijkstra's algorithm from a subset of the stops in each.

    The caller must check that the graph fits in a single task.
    """
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism

    def search_partition(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(
            [(endpoint, "ascending") for endpoint in SEGMENT]
        )
        source, target, stop_ids = _encode_endpoints(table)
        adjacency: list[list[tuple[int, int]]] = [[] for _ in range(len(stop_ids))]
        for src, dst, micros in zip(
            source.tolist(), target.tolist(), table["micros"].to_pylist()
        ):
            adjacency[src].append((dst, micros))
        for origin in range(key[0].as_py(), len(stop_ids), num_partitions):
            origins, destinations, micros, edge_counts = np.fromiter(
                _dijkstra(adjacency, origin), (np.int64, 4)
            ).T
            columns = [
                stop_ids.take(origins),
                stop_ids.take(destinations),
                micros,
                edge_counts.astype(np.int32),
            ]
            yield pa.record_batch(columns, [*SEGMENT, "micros", "edge_count"])

    replicated = edges.withColumn(
        "share", explode(sequence(lit(0), lit(num_partitions - 1)))
    )
    grouped = replicated.repartitionById(num_partitions, "share").groupBy("share")
    return grouped.applyInArrow(
        search_partition,
        "from_stop_id string, to_stop_id string, micros long, edge_count int",
    )


def _dijkstra(
    adjacency: list[list[tuple[int, int]]], origin: int
) -> Iterator[tuple[int, int, int, int]]:
    visited = set()
    queue = [(0, 0, origin)]
    while queue:
        micros, edge_count, stop = heapq.heappop(queue)
        if stop in visited:
            continue
        visited.add(stop)
        if stop != origin:
            yield origin, stop, micros, edge_count
        for neighbour, weight in adjacency[stop]:
            if neighbour not in visited:
                heapq.heappush(queue, (micros + weight, edge_count + 1, neighbour))


def _shortest_paths_by_joins(edges: DataFrame) -> DataFrame:
    """Run Bellman-Ford from all stops at once, extending only the paths improved by the previous iteration."""
    edge_lookup = Lookup(edges.toDF("via", "to_stop_id", "step_micros"))
    checkpointer = IterationCheckpointer(edges.sparkSession, "paths")
    direct_paths = edges.withColumns({"edge_count": lit(1), "improved": lit(True)})
    paths, metrics = checkpointer.advance(direct_paths, improved=count_if("improved"))
    while metrics["improved"]:
        extended_paths = (
            edge_lookup.join(
                paths.filter("improved").withColumnRenamed("to_stop_id", "via"),
                ["via"],
                "inner",
            )
            .filter(col("from_stop_id") != col("to_stop_id"))
            .select(
                *SEGMENT,
                col("micros") + col("step_micros"),
                col("edge_count") + 1,
                "improved",
            )
        )
        candidates = paths.withColumn("improved", lit(False)).union(extended_paths)
        shortest = candidates.groupBy(*SEGMENT).agg(
            F.min(struct("micros", "edge_count", "improved")).alias("best")
        )
        paths, metrics = checkpointer.advance(
            shortest.select(*SEGMENT, "best.*"), improved=count_if("improved")
        )
    return paths
