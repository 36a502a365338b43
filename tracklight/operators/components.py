"""Connected components by local contraction.

Edges are partitioned into task-sized shards, and each task finds its shard's local components. Nodes shared by
several shards connect those components, forming a smaller graph that is solved recursively (Lacki, Mirrokni and
Wlodarczyk, 2018). Sharding by edge rather than by node prevents skew from high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from tracklight.operators.grouped import map_groups
from tracklight.operators.lookup import Lookup
from tracklight.session import get_rows_per_task
from tracklight.sources.folders import checkpoint, stored

_SCOPE = "_scope"


def connected_components(edges: DataFrame, scope: str | None = None) -> DataFrame:
    """Return each ``node`` of the undirected edges (``a``, ``b``), with its ``component`` and ``component_size``.

    A component's id is its smallest node. Edges with different values in the non-null column ``scope``
    form separate graphs. An isolated node is included if it has a self-loop.
    """
    edges = checkpoint(
        edges.select((col(scope) if scope else lit(0)).alias(_SCOPE), "a", "b")
    )
    shard_counts = _shard_counts(edges)
    if shard_counts is None:
        components = _merge_within_shards(edges.withColumn("_shard", lit(0)))
    else:
        nodes = checkpoint(_contract_graph(edges, shard_counts, depth=0))
        groups = nodes.groupBy(_SCOPE, "group").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
        components = (
            Lookup(groups)
            .join(nodes, [_SCOPE, "group"])
            .withColumn("group", col("component"))
        )
    scope_column = [col(_SCOPE).alias(scope)] if scope else []
    return components.select(
        *scope_column,
        "node",
        col("group").alias("component"),
        col("size").alias("component_size"),
    )


def find_component_roots(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges (a, b) between nodes numbered from 0."""
    parent = np.arange(node_count)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent


def _shard_counts(edges: DataFrame) -> Lookup | None:
    """Return the shard count of each scope that needs more than one shard, or None if no scope does."""
    num_shards = ceil(count("*") / max(2, get_rows_per_task(edges.sparkSession)))
    oversized = (
        edges.groupBy(_SCOPE)
        .agg(num_shards.alias("_shards"))
        .filter(col("_shards") > 1)
    )
    return None if oversized.isEmpty() else Lookup(oversized)


def _contract_graph(
    edges: DataFrame, shard_counts: Lookup | None, depth: int
) -> DataFrame:
    """Label each ``node`` with a ``group`` that identifies its connected component."""
    if shard_counts is None:
        return _merge_within_shards(edges.withColumn("_shard", lit(0))).drop("size")
    shard = coalesce(pmod(xxhash64("a", "b", lit(depth)), "_shards"), lit(0))
    # Pick labels in a new random order at each depth. Ordering by id would shrink a long chain one node at a time.
    local = stored(
        _merge_within_shards(
            shard_counts.join(edges, [_SCOPE]).withColumn("_shard", shard), seed=depth
        ).drop("size")
    )
    node_labels = local.groupBy(_SCOPE, "node").agg(
        F.min(struct(xxhash64("group", lit(depth)), "group"))["group"].alias("chosen")
    )
    cross_edges = local.join(node_labels, [_SCOPE, "node"]).filter(
        col("group") != col("chosen")
    )
    cross_edges = stored(
        cross_edges.select(
            _SCOPE, col("group").alias("a"), col("chosen").alias("b")
        ).distinct()
    )
    merged = _contract_graph(
        cross_edges, _shard_counts(cross_edges), depth + 1
    ).withColumnRenamed("node", "chosen")
    resolved = Lookup(merged).join(node_labels, [_SCOPE, "chosen"])
    return resolved.select(_SCOPE, "node", coalesce("group", "chosen").alias("group"))


def _merge_within_shards(edges: DataFrame, seed: int | None = None) -> DataFrame:
    """Find each shard's components, labelled by the node with the smallest id or, given a ``seed``, smallest hash."""
    sort_keys = {
        end: col(end) if seed is None else xxhash64(end, lit(seed)) for end in "ab"
    }

    def label_components(table: pa.Table, shard_ids: np.ndarray) -> Iterator[pa.Table]:
        endpoints = pa.concat_tables(
            table.select([_SCOPE, end, f"{end}_order"]).rename_columns(
                [_SCOPE, "node", "order"]
            )
            for end in "ab"
        ).append_column("shard", pa.array(np.tile(shard_ids, 2)))
        sort_idx = pc.sort_indices(
            endpoints, [(name, "ascending") for name in ("shard", "order", "node")]
        ).to_numpy()
        endpoints = endpoints.take(sort_idx)
        is_new = np.ones(len(endpoints), dtype=bool)
        is_new[1:] = pc.or_(
            *(
                pc.not_equal(endpoints[name][1:], endpoints[name][:-1])
                for name in ("shard", "node")
            )
        )
        node_idx = np.empty(len(endpoints), dtype=np.int64)
        node_idx[sort_idx] = np.cumsum(is_new) - 1
        nodes = endpoints.filter(is_new).select([_SCOPE, "node"])
        roots = find_component_roots(len(nodes), *np.split(node_idx, 2))
        sizes = pa.array(np.bincount(roots)[roots])
        yield nodes.append_column("group", nodes["node"].take(roots)).append_column(
            "size", sizes
        )

    node_type = edges.schema["a"].dataType
    schema = StructType().add(_SCOPE, edges.schema[_SCOPE].dataType)
    schema = (
        schema.add("node", node_type).add("group", node_type).add("size", LongType())
    )
    keyed = edges.select(
        _SCOPE,
        "_shard",
        "a",
        "b",
        sort_keys["a"].alias("a_order"),
        sort_keys["b"].alias("b_order"),
    )
    return map_groups(keyed, [_SCOPE, "_shard"], [], label_components, schema)
