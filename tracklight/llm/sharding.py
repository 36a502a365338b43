"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using built-in Spark functions.

Keys and sizes are materialised once in a narrow table. Each pass over it computes the exact bytes below a set of probe
keys, and adds probes only where a boundary is still out of tolerance. Documents are shuffled once, after the last pass.

Each shard is sorted in partitions small enough for one task. The histogram also gives each partition's row offset, so
slots are contiguous even though no task sees a whole shard.
"""

from __future__ import annotations

import math
import uuid
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)

from tracklight.llm.frames import PassthroughColumns, constant_array
from tracklight.llm.texts import text_or_empty
from tracklight.operators.ordered import with_bucket_index
from tracklight.session import get_shuffle_partitions
from tracklight.sources.folders import stored

# Per-record size in addition to the text: the 64-bit id.
_RECORD_OVERHEAD_BYTES = 8
_PART_BYTES = 1 << 30
# Boundaries within a shard only balance the load, so they may be off by this fraction of a partition.
_PART_TOLERANCE = 0.25
_PROBES_PER_PASS = 4096
# A storage position packs a file number of up to seven digits above this many bits of row index.
_ROW_BITS = 39
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


class _SortKey(NamedTuple):
    order: int
    tie: int


class _Bucket(NamedTuple):
    """Statistics for the rows between two adjacent probes."""

    first: _SortKey
    last: _SortKey
    size: int
    rows: int
    largest: int


class _BoundaryTarget(NamedTuple):
    """A boundary's target byte offset and its allowed error in bytes."""

    size: float
    slack: float


class _Splitter(NamedTuple):
    key: _SortKey
    rows_below: int


def shard_by_bytes(
    docs: DataFrame, shards: int, order: str | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 8), ``shard`` and ``slot`` (the zero-based row index within the shard).

    Rows are range-partitioned on the integer column ``order``, nulls last, with ties broken by a hash of the id. Without
    ``order`` the text hash is used: identical texts are then adjacent, and are split across shards only if their
    combined size exceeds the largest document. Each boundary deviates from its ideal offset by at most ``tolerance``
    times the shard size or, failing that, half the size of the largest document.

    Null texts count as zero bytes. Rows with the same order and id get distinct slots in arbitrary order, and are
    split like identical texts. With fewer rows than shards, some shards are empty. Other columns pass through.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and tolerance must not be negative")
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs)
    text = text_or_empty(passthrough["text"])
    order_key = (
        coalesce(passthrough[order].cast("long"), lit(_HIGHEST))
        if order
        else xxhash64(text)
    )
    keyed_df = passthrough.rows.withColumns(
        {
            "key": struct(
                order_key.alias("order"), xxhash64(passthrough["doc_id"]).alias("tie")
            ),
            "size": octet_length(text).cast("long") + _RECORD_OVERHEAD_BYTES,
        }
    )
    key_sizes = stored(keyed_df.select("key", "size"))
    initial_buckets = _compute_histogram(key_sizes, [])
    total_bytes = sum(bucket.size for bucket in initial_buckets)
    parts_per_shard = math.ceil(
        max(total_bytes / _PART_BYTES, get_shuffle_partitions(spark)) / shards
    )
    num_parts = shards * parts_per_shard
    targets = [
        _BoundaryTarget(
            total_bytes * part / num_parts,
            (
                _PART_TOLERANCE * total_bytes / num_parts
                if part % parts_per_shard
                else tolerance * total_bytes / shards
            ),
        )
        for part in range(1, num_parts)
    ]
    splitters, hot_keys = (
        _refine_splitters(key_sizes, initial_buckets, targets)
        if initial_buckets
        else ([], [])
    )
    while hot_keys:
        keyed_df = _with_new_tiebreakers(keyed_df, hot_keys)
        key_sizes = stored(keyed_df.select("key", "size"))
        splitters, hot_keys = _refine_splitters(
            key_sizes, _compute_histogram(key_sizes, []), targets
        )

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[part - part % parts_per_shard]
        for part, offset in enumerate(row_offsets)
    ]
    partitioned = _with_range_index(
        keyed_df, [splitter.key for splitter in splitters]
    ).repartitionById(num_parts, "range")
    rank = row_number().over(Window.partitionBy("range").orderBy("key", "size"))
    return passthrough.restore(
        partitioned.withColumn("rank", rank),
        size=col("size"),
        shard=floor(col("range") / parts_per_shard).cast("int"),
        slot=constant_array(spark, slot_offsets, "long")[col("range")]
        + col("rank")
        - 1,
    )


def shard_in_stored_order(docs: DataFrame, shards: int) -> DataFrame:
    """Shard a table read from the output of a single sorted write, preserving its row order.

    Boundaries are exact, so they do not depend on how the data was split into files. Rows not read directly from
    files have no storage order, and are sharded by text hash instead.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        file_number = regexp_extract(
            metadata["file_name"], r"^part-0*([0-9]{1,7})", 1
        ).try_cast("long")
        position = (
            shiftleft(coalesce(file_number, lit(0)), _ROW_BITS) + metadata["row_index"]
        )
        position_col = f"place_{uuid.uuid4().hex}"
        indexed = docs.withColumn(position_col, position)
    except AnalysisException:
        return shard_by_bytes(docs, shards)
    return shard_by_bytes(indexed, shards, order=position_col, tolerance=0).drop(
        position_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write freshly sharded rows to one directory per shard. Reading its files in name order yields slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _key_array(df: DataFrame, keys: Sequence[_SortKey]) -> Column:
    return constant_array(
        df.sparkSession, [key._asdict() for key in keys], "struct<order:long,tie:long>"
    )


def _with_range_index(df: DataFrame, boundaries: Sequence[_SortKey]) -> DataFrame:
    """Add ``range``: the number of boundaries at or below the row's ``key``. Boundaries must be ascending."""
    return with_bucket_index(
        df, "range", col("key"), _key_array(df, boundaries), len(boundaries)
    )


def _with_new_tiebreakers(df: DataFrame, hot_keys: Sequence[_SortKey]) -> DataFrame:
    """Salt the ascending ``hot_keys``. Salted rows are materialised so that task retries see the same tiebreakers."""
    is_hot_key = get(_key_array(df, hot_keys), col("range") - 1).eqNullSafe(col("key"))
    bucketed = _with_range_index(df, hot_keys)
    salted_key = col("key").withField(
        "tie", xxhash64("key.tie", monotonically_increasing_id())
    )
    salted = stored(bucketed.filter(is_hot_key).withColumn("key", salted_key))
    return bucketed.filter(~is_hot_key).unionByName(salted).drop("range")


def _compute_histogram(
    key_sizes: DataFrame, probes: Sequence[_SortKey]
) -> list[_Bucket]:
    """Return the non-empty buckets in key order, at most ``len(probes) + 1`` of them."""
    aggregates = F.min("key"), F.max("key"), F.sum("size"), count("*"), F.max("size")
    rows = (
        _with_range_index(key_sizes, probes).groupBy("range").agg(*aggregates).collect()
    )
    return sorted(
        _Bucket(_SortKey(*first), _SortKey(*last), *stats)
        for _, first, last, *stats in rows
    )


def _refine_splitters(
    key_sizes: DataFrame, buckets: list[_Bucket], targets: Sequence[_BoundaryTarget]
) -> tuple[list[_Splitter], list[_SortKey]]:
    """Return a splitter for each target, except trailing targets with no rows above them, and any hot keys.

    A hot key is shared by so many rows that no splitter on either side of it is within tolerance of its target.
    """
    max_row_bytes = max(bucket.largest for bucket in buckets)

    def is_splittable(bucket: _Bucket) -> bool:
        return bucket.first.order != bucket.last.order or (
            bucket.first != bucket.last and bucket.size > max_row_bytes
        )

    while True:
        byte_offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        bucket_indices = [
            bisect_right(byte_offsets, target.size) - 1 for target in targets
        ]
        edges = [
            i + (byte_offsets[i + 1] - target.size < target.size - byte_offsets[i])
            for i, target in zip(bucket_indices, targets)
        ]
        unresolved = {
            buckets[i]
            for i, edge, target in zip(bucket_indices, edges, targets)
            if abs(byte_offsets[edge] - target.size) > target.slack
        }
        splittable = set(filter(is_splittable, unresolved))
        if not splittable:
            row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
            splitters = [
                _Splitter(buckets[edge].first, row_offsets[edge])
                for edge in edges
                if edge < len(buckets)
            ]
            return splitters, sorted(
                bucket.first for bucket in unresolved if bucket.size > max_row_bytes
            )
        probes = {bucket.first for i in bucket_indices for bucket in buckets[i : i + 2]}
        for bucket in splittable:
            probes |= _generate_probes(
                bucket, max(4, _PROBES_PER_PASS // len(splittable))
            )
        buckets = _compute_histogram(key_sizes, sorted(probes))


def _generate_probes(bucket: _Bucket, num_probes: int) -> set[_SortKey]:
    """Return evenly spaced keys in ``(bucket.first, bucket.last]``, which guarantees that the bucket is split."""

    def evenly_spaced(low: int, high: int) -> set[int]:
        return {high - (high - low) * step // num_probes for step in range(num_probes)}

    if bucket.first.order != bucket.last.order:
        return {
            _SortKey(order, _LOWEST)
            for order in evenly_spaced(bucket.first.order, bucket.last.order)
        }
    return {
        _SortKey(bucket.first.order, tie)
        for tie in evenly_spaced(bucket.first.tie, bucket.last.tie)
    }
