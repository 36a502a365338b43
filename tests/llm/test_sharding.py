from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from tests.frames import make_df, collect_rows
from tests.llm.corpora import documents
from tracklight.llm.sharding import shard_by_bytes, shard_in_stored_order, write_shards


def _assert_balanced_and_gapless(sharded_df, num_shards, tolerance):
    rows = collect_rows(sharded_df, "shard", "slot", "size")
    counts = Counter(shard for shard, _, _ in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    total_size = sum(row[2] for row in rows)
    max_row_size = max(row[2] for row in rows)
    cumulative_sizes = accumulate(
        sum(size for row_shard, _, size in rows if row_shard == shard)
        for shard in range(num_shards)
    )
    max_deviation = max(
        abs(size - total_size * (shard + 1) / num_shards)
        for shard, size in enumerate(cumulative_sizes)
    )
    assert max_deviation <= max(tolerance * total_size / num_shards, max_row_size / 2)


@pytest.mark.parametrize("shards, tolerance", [(1, 0.001), (3, 0.0), (24, 0.01)])
def test_shards_are_balanced_with_many_duplicate_texts(spark, shards, tolerance):
    rng = random.Random(1)
    texts = [
        "a copy" * 20 if n % 3 == 0 else f"{n}" + "é" * rng.randrange(150)
        for n in range(6000)
    ]
    _assert_balanced_and_gapless(
        shard_by_bytes(documents(spark, texts), shards, None, tolerance),
        shards,
        tolerance,
    )


@pytest.mark.parametrize("repeated_id", [1, None])
def test_shards_are_balanced_with_many_duplicate_id_text_pairs(spark, repeated_id):
    rows = [
        (
            (repeated_id, "a copy" * 20, n)
            if n % 3 == 0
            else (n, f"text {n}" * (n % 20), n)
        )
        for n in range(3000)
    ]
    sharded_df = shard_by_bytes(
        make_df(spark, rows, "doc_id long, text string, row long").repartition(3), 24
    )
    _assert_balanced_and_gapless(sharded_df, 24, 0.001)
    assert collect_rows(sharded_df, "row", "doc_id", "text") == [
        (n, doc_id, text) for doc_id, text, n in rows
    ]


def test_small_duplicate_groups_share_a_shard_regardless_of_partitioning(spark):
    docs_df = documents(spark, ["long" * 50, *(f"text {n % 40}" for n in range(200))])
    first, second = (
        collect_rows(
            shard_by_bytes(docs_df.repartition(n), 24), "text", "shard", "slot"
        )
        for n in (1, 5)
    )
    shards_by_text = defaultdict(set)
    for text, shard, _ in first:
        shards_by_text[text].add(shard)
    assert first == second and {len(shards) for shards in shards_by_text.values()} == {
        1
    }


def test_preserves_order_of_skewed_sort_key_with_nulls_last(spark):
    sort_keys = [-(2**63), *range(300), *[1000] * 300, 2**62, None]
    docs_df = make_df(
        spark,
        [(n, "x", key) for n, key in enumerate(sort_keys)],
        "doc_id long, text string, place long",
    )
    sharded_df = shard_by_bytes(docs_df, 7, order="place", tolerance=0)
    assert [
        key for _, _, key in collect_rows(sharded_df, "shard", "slot", "place")
    ] == sort_keys
    _assert_balanced_and_gapless(sharded_df, 7, 0)


def test_sizes_are_utf8_bytes_and_extra_shards_are_empty(spark):
    sharded_df = shard_by_bytes(documents(spark, [None, "", "é\N{METRO}"]), 24)
    assert collect_rows(sharded_df, "doc_id", "size", "slot") == [
        (0, 8, 0),
        (1, 8, 0),
        (2, 14, 0),
    ]


def test_written_shards_preserve_stored_order(spark, tmp_path):
    docs_df = documents(spark, map(str, range(500)))
    docs_df.repartitionByRange(12, desc("doc_id")).sortWithinPartitions(
        desc("doc_id")
    ).write.parquet(f"{tmp_path}/in")
    write_shards(
        shard_in_stored_order(spark.read.parquet(f"{tmp_path}/in"), 3),
        f"{tmp_path}/out",
    )
    tables = [
        pq.ParquetFile(path).read()
        for path in sorted((tmp_path / "out").rglob("*.parquet"))
    ]
    assert [
        doc_id for table in tables for doc_id in table["doc_id"].to_pylist()
    ] == list(range(499, -1, -1))
    assert tables[0].column_names == ["doc_id", "text", "size", "slot"]
