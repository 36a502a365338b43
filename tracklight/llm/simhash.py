"""SimHash near-duplicate detection using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index maps each
(position, byte) to a posting list of distinct fingerprints. Within a list, pairs with at least that many matching
bytes are candidates. They are verified by Hamming distance, and each task emits a spanning forest of the matches.

Single-byte keys give only a few thousand posting lists, which grow with the corpus. An oversized list is therefore
intersected with the lists of later positions, so every pair in a resulting list shares one more byte. A list that is
still oversized at the minimum number of shared bytes is split into tiles. Neither step loses a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tracklight.llm.frames import PassthroughColumns
from tracklight.llm.texts import document_key, text_or_empty
from tracklight.llm.udfs import make_scalar_udf
from tracklight.operators.components import connected_components, find_component_roots
from tracklight.operators.grouped import map_groups, run_starts
from tracklight.operators.lookup import Lookup
from tracklight.sources.folders import checkpoint, stored

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 15
# A posting list holds the fingerprints for which ``fingerprint & mask == bytes``.
_POSTING_LIST_KEYS = ["mask", "bytes"]


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most ``max_distance`` bits.

    ``shingle_words`` is the shingle size. ``longest_list`` bounds the work per posting list and does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    longest_list: int = 4096

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _FINGERPRINT_BYTES:
            raise ValueError(
                "max_distance must be from 0 to 7, or no byte is certain to be shared"
            )
        if min(self.shingle_words, self.longest_list) < 1:
            raise ValueError("shingle_words and longest_list must be positive")

    @property
    def min_shared_bytes(self) -> int:
        return _FINGERPRINT_BYTES - self.max_distance

    def fingerprint(self, text: Column | str) -> Column:
        """Return a signed 64-bit fingerprint: the bits set in more than half of the shingles' XXH64 hashes.

        Only ASCII letters are lower-cased. A text shorter than a shingle is a single shingle; one with no words gives 0.
        """
        fingerprint_fn = partial(_compute_fingerprint, shingle_words=self.shingle_words)
        return make_scalar_udf(lambda: fingerprint_fn, "long")(
            text_or_empty(text).cast("binary")
        )


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, with its group's ``component_id`` and ``component_size``.

    A group is a connected component of near duplicates, identified by its smallest non-null id. Null texts and texts
    with no words form a group with fingerprint 0. Duplicate rows are all returned and counted, other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints = _fingerprint_documents(docs, simhash)
    grouped = Lookup(_find_duplicate_groups(fingerprints, simhash)).join(
        fingerprints, ["fingerprint"]
    )
    return grouped.select(
        "key.doc_id",
        "fingerprint",
        coalesce("leader", "key")["doc_id"].alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties on id go to the smallest text hash, and exact duplicates are reduced to one row.
    """
    fingerprints = _fingerprint_documents(docs, simhash)
    grouped = Lookup(_find_duplicate_groups(fingerprints, simhash)).join(
        fingerprints, ["fingerprint"], "inner"
    )
    key_counts = grouped.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = Lookup(
        key_counts.filter(~col("leads") | (col("count") > 1)).select("key", "leads")
    )
    passthrough = PassthroughColumns(docs)
    flagged = duplicate_keys.join(
        passthrough.rows.withColumn(
            "key", document_key(passthrough["doc_id"], passthrough["text"])
        ),
        ["key"],
    )
    deduplicated = flagged.filter(col("leads").isNull())
    if not duplicate_keys.table.filter("leads").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("leads").dropDuplicates(["key"])
        )
    return passthrough.restore(deduplicated)


def find_spanning_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return edges (``a``, ``b``) between fingerprints that give the same components as all near-duplicate pairs."""

    def emit_edges(table: pa.Table, group_ids: np.ndarray) -> Iterator[pa.Table]:
        values = table["fingerprint"].to_numpy()
        posting_lists = np.split(values, np.flatnonzero(run_starts(group_ids))[1:])
        roots = np.concatenate(
            [
                members[_find_component_roots(members, simhash)]
                for members in posting_lists
            ]
        )
        yield pa.table({"a": roots[roots != values], "b": values[roots != values]})

    postings = build_bounded_posting_lists(fingerprints, simhash)
    return map_groups(
        postings,
        [*_POSTING_LIST_KEYS, "tile"],
        ["fingerprint"],
        emit_edges,
        "a long, b long",
    ).distinct()


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, _HASH_SEED) for shingle in shingles],
        dtype=np.uint64,
    )
    bit_counts = sum(
        np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        .reshape(-1, 64)
        .sum(0, dtype=np.int32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _fingerprint_documents(docs: DataFrame, simhash: SimHash) -> DataFrame:
    return stored(
        docs.select(
            document_key().alias("key"),
            simhash.fingerprint("text").alias("fingerprint"),
        )
    )


def _find_duplicate_groups(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return the ``leader`` key and ``component_size`` for each fingerprint whose group has more than one row."""
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct, simhash)
    ).withColumnRenamed("node", "fingerprint")
    members = checkpoint(
        distinct.join(components, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            "rows",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("first")["key"].alias("leader"), F.sum("rows").alias("component_size")
    )
    return (
        Lookup(groups)
        .join(members, ["component"])
        .select("fingerprint", "leader", "component_size")
    )


def build_bounded_posting_lists(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Build size-bounded posting lists and tiles such that every near-duplicate pair shares at least one."""
    pending = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask"), lit(-1).alias("position")
    )
    bounded = []
    for shared_bytes in range(simhash.min_shared_bytes):
        # At most max_distance bytes differ, so a near-duplicate pair's next shared byte is at or before this position.
        postings = _extend_posting_keys(
            pending, last_position=simhash.max_distance + shared_bytes
        )
        oversized = Lookup(
            postings.groupBy(*_POSTING_LIST_KEYS)
            .count()
            .filter(col("count") > simhash.longest_list)
        )
        if oversized.table.isEmpty():
            bounded.append(postings.withColumn("tile", lit(0)))
            break
        with_counts = stored(oversized.join(postings, _POSTING_LIST_KEYS))
        bounded.append(
            with_counts.filter(col("count").isNull()).withColumn("tile", lit(0))
        )
        pending = with_counts.filter(col("count").isNotNull())
    else:
        bounded.append(_tile_postings(pending, simhash.longest_list))
    return reduce(
        DataFrame.unionByName,
        (df.select(*_POSTING_LIST_KEYS, "tile", "fingerprint") for df in bounded),
    )


def _extend_posting_keys(postings: DataFrame, last_position: int) -> DataFrame:
    next_position = explode(sequence(col("position") + 1, lit(last_position)))
    byte_mask = call_function("shiftleft", lit(0xFF).cast("long"), col("position") * 8)
    return (
        postings.select("fingerprint", "mask", next_position.alias("position"))
        .withColumn("mask", col("mask").bitwiseOR(byte_mask))
        .withColumn("bytes", col("fingerprint").bitwiseAND(col("mask")))
    )


def _tile_postings(postings: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each list of ``count`` postings into blocks, and create one tile per pair of blocks."""
    num_blocks = ceil(col("count") / block_size)
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_block = col("other")
    paired = postings.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    ).filter(block != other_block)
    return paired.withColumn(
        "tile", least(block, other_block) * num_blocks + greatest(block, other_block)
    )


def _find_component_roots(members: np.ndarray, simhash: SimHash) -> np.ndarray:
    """For each member of a posting list, return the index of the first member of its connected component."""
    roots = np.arange(len(members))
    batch_size = max(1, _PAIR_BATCH_SIZE // len(members))
    for start in range(0, len(members) - 1, batch_size):
        diff_bits = members[start : start + batch_size, None] ^ members[start:]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        left, right = np.nonzero(shared_bytes >= simhash.min_shared_bytes)
        is_match = (left < right) & (
            np.bitwise_count(diff_bits[left, right].view(np.uint64))
            <= simhash.max_distance
        )
        if is_match.any():
            roots = find_component_roots(
                len(members),
                roots[start + left[is_match]],
                roots[start + right[is_match]],
            )[roots]
    return roots
