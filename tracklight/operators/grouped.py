"""Vectorised processing of many small groups per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Large enough to amortise Python overhead, and small enough for the arrays to fit in the CPU cache.
ROWS_PER_CALL = 40_000

GroupTask = Callable[[pa.Table, np.ndarray], Iterable[pa.Table]]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: GroupTask,
    schema: StructType | str,
    single_partition: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Shuffle by the non-null ``keys`` and call ``func(table, group_ids)`` on batches of complete, sorted groups.

    ``group_ids`` holds each row's zero-based group index. Unlike ``applyInArrow``, this makes one Python call per
    batch rather than per group. Each group is held in memory, so the caller must bound its size. Use
    ``single_partition`` to skip the shuffle for inputs known to be small, or set ``num_partitions`` for large ones.
    """
    keys = list(keys)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_groups(batches, keys):
            for result in func(table, np.cumsum(_group_starts(table, keys)) - 1):
                yield from result.to_batches()

    if single_partition:
        partitioned = df.coalesce(1)
    else:
        partitioned = (
            df.repartition(*keys)
            if num_partitions is None
            else df.repartition(num_partitions, *keys)
        )
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )


def _group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    is_start = np.zeros(len(table), dtype=bool)
    is_start[0] = True
    for key in keys:
        is_start[1:] |= (
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy().astype(bool)
        )
    return is_start


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    buffered_rows = 0
    for batch in batches:
        buffered_rows += len(batch)
        if buffered_rows >= ROWS_PER_CALL and len(batch):
            last_start = int(
                np.flatnonzero(_group_starts(pa.Table.from_batches([batch]), keys))[-1]
            )
            if last_start > 0:
                yield pa.Table.from_batches(
                    [*buffer, batch.slice(0, last_start)]
                ).combine_chunks()
                batch = batch.slice(last_start)
                buffer, buffered_rows = [], len(batch)
        buffer.append(batch)
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def run_starts(labels: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal labels."""
    is_start = np.ones(len(labels), dtype=bool)
    is_start[1:] = labels[1:] != labels[:-1]
    return is_start


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, stop)`` into parallel arrays of (range index, position)."""
    lengths = stop - start
    range_idx = np.repeat(np.arange(len(start)), lengths)
    return range_idx, np.arange(len(range_idx)) + (stop - np.cumsum(lengths))[range_idx]


def encode(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode a column, including nulls, and return the integer codes and the dictionary."""
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
