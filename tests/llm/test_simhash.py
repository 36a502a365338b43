from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import make_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_prose, replace_words
from tracklight.llm.simhash import (
    SimHash,
    build_bounded_posting_lists,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tracklight.operators.components import find_component_roots


def test_fingerprints_and_groups_match_brute_force(either_session):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\x0b",
        "one",
        "ONE\x0ctwo",
        "É é",
        "a\xa0b c d e",
        "a a a a a a b",
        "x y z w v",
    ]
    for original in (generate_prose(rng, 400) for _ in range(6)):
        texts += [
            original,
            original.upper(),
            *(replace_words(original, range(0, n, 4)) for n in range(1, 20, 3)),
        ]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    components = brute_force.connected_components(fingerprints)
    actual = collect_rows(near_duplicate_groups(documents(either_session, texts)))
    component_ids = list(components.values())
    assert [(n, fingerprint % 2**64, *rest) for n, fingerprint, *rest in actual] == [
        (n, fingerprints[n], components[n], component_ids.count(components[n]))
        for n in fingerprints
    ]
    assert len(set(components.values())) < len(set(fingerprints.values()))


def _clustered_fingerprints():
    """Return fingerprint chains with steps near the Hamming distance threshold, plus a dense cluster sharing six bytes."""
    rng = random.Random(2)
    fingerprints = {0x0123456789AB0000 | rng.getrandbits(16) for _ in range(60)}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(5):
            fingerprint ^= sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), rng.randint(2, 5))
            )
            fingerprints.add(fingerprint)
    return sorted(
        fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints
    )


@pytest.mark.parametrize(
    "simhash", [SimHash(), SimHash(longest_list=4), SimHash(max_distance=2)], ids=str
)
def test_splitting_posting_lists_preserves_connected_components(spark, simhash):
    fingerprints = _clustered_fingerprints()
    edges = collect_rows(
        find_spanning_edges(
            make_df(spark, zip(fingerprints), "fingerprint long"), simhash
        )
    )
    roots = find_component_roots(
        len(fingerprints), *np.searchsorted(fingerprints, edges).T
    )
    assert dict(enumerate(roots)) == brute_force.connected_components(
        dict(enumerate(fingerprints)), simhash.max_distance
    )


def test_posting_list_size_is_bounded_for_dense_cluster(spark):
    postings_df = build_bounded_posting_lists(
        spark.range(256).toDF("fingerprint"), SimHash(longest_list=32)
    )
    assert (
        postings_df.groupBy("mask", "bytes", "tile")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 3 * 32
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (None, "a"),
        (7, "a"),
        (5, "A"),
        (5, "A"),
        (1, "b"),
        (1, "b"),
        (1, "c"),
        (None, "d"),
        (3, None),
        (2, ""),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    assert collect_rows(drop_near_duplicates(docs_df)) == [
        (None, "d"),
        (1, "b"),
        (1, "c"),
        (2, ""),
        (5, "A"),
    ]
    assert collect_rows(
        near_duplicate_groups(docs_df).filter("doc_id IS NULL"), "component_id"
    ) == [(None,), (5,)]
