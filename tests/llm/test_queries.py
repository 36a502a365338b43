"""Tests for the built-in queries and the end-to-end pipeline."""

from __future__ import annotations

import hashlib
import html
import random
import re
from collections import Counter
from zlib import crc32

import pytest

import corpus_pipeline
from tests.frames import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_junk,
    generate_prose,
    read_rows,
    replace_words,
    write_tables,
)
from tracklight.llm import queries
from tracklight.llm.__main__ import main
from tracklight.llm.minhash import with_fingerprints
from tracklight.sources.inputs import read_input


@pytest.fixture(scope="module")
def docs(sample_dir):
    return {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}


def _get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_personal_data_counts_and_digests_match_brute_force(spark, sample_dir, docs):
    for doc_id, *counts, digest, spans in collect_rows(
        queries.personal_data_spans(spark, sample_dir)
    ):
        base_spans = brute_force.find_base_spans(docs[doc_id]["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in base_spans)
        assert counts == [
            sum(span[0] == kind for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and spans.startswith(serialized_spans)


def test_simhash_groups_match_brute_force(spark, sample_dir, docs):
    fingerprints = {
        doc_id: brute_force.simhash(row["text"]) for doc_id, row in docs.items()
    }
    components = brute_force.connected_components(fingerprints)
    actual = collect_rows(
        queries.simhash_groups(spark, sample_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(docs)
    ]


def test_shard_manifest_uses_one_shuffle_and_no_python_udfs(spark, sample_dir, docs):
    manifest_df = queries.balanced_shards(spark, sample_dir)
    assert _get_executed_plan(manifest_df).count("Exchange") == 1 and not re.search(
        "Python|Arrow", _get_executed_plan(manifest_df)
    )
    encoded = {doc_id: row["text"].encode() for doc_id, row in sorted(docs.items())}
    expected = [
        (doc_id, len(text) + 8, crc32(text), "bytes", None)
        for doc_id, text in encoded.items()
    ]
    assert collect_rows(manifest_df.drop("shard", "slot")) == expected


def test_fingerprints_use_no_shuffle_or_python_udfs(spark, sample_dir):
    assert not re.search(
        "Exchange|Python|Arrow",
        _get_executed_plan(
            with_fingerprints(read_input(spark, sample_dir, "documents"))
        ),
    )


def test_curriculum_mixture_applies_source_weights(spark, sample_dir, docs):
    source_sizes, sampled_words = Counter(), Counter()
    for row in docs.values():
        source_sizes[row["source"]] += len(brute_force.split_words(row["text"]))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(source_sizes))
    }
    targets = brute_force.capped_shares(
        source_sizes, weights, 1.5 * source_sizes.total(), 2
    )
    for _, size, source_size, target, words, source, _ in collect_rows(
        queries.curriculum_mixture(spark, sample_dir)
    ):
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        ) and words <= 2 * size
        sampled_words[source] += words
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5001)


def test_page_main_texts_match_article_text(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = sorted(
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_rows(sample_dir, "pages")
    )
    assert (
        collect_rows(queries.page_main_texts(spark, sample_dir), "page_id", "text")
        == expected
    )


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, sample_dir, docs
):
    items = [
        " ".join(row["text"].split()) for row in read_rows(sample_dir, "benchmark")
    ]
    exact_match_ids = {
        doc_id
        for doc_id, row in docs.items()
        if any(item in " ".join(row["text"].split()) for item in items)
    }
    flagged_ids = {
        row[0]
        for row in collect_rows(
            queries.benchmark_contamination(spark, sample_dir).filter("contaminated")
        )
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(exact_match_ids)
    )


def test_toxicity_scores_predict_held_out_labels_without_leakage(
    spark, sample_dir, docs, tmp_path
):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    held_out_ids = {doc_id for doc_id in docs if crc32(str(doc_id).encode()) % 5 == 0}
    scored = collect_rows(queries.toxicity_scores(spark, sample_dir))
    assert {row[0] for row in scored if row[1]} == held_out_ids
    correct = [
        predicted == labels[doc_id]
        for doc_id, is_held_out, _, predicted in scored
        if is_held_out and doc_id in labels
    ]
    assert sum(correct) > 0.95 * len(correct)
    flipped_labels = [
        (doc_id, 1, toxic ^ (doc_id in held_out_ids))
        for doc_id, toxic in labels.items()
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[tuple(row.values()) for row in docs.values()],
        labels=flipped_labels,
    )
    assert collect_rows(queries.toxicity_scores(spark, data_dir)) == scored


def test_cli_writes_quality_grades(spark, sample_dir, tmp_path):
    main(["quality_grades", "--data", sample_dir, "--output", f"{tmp_path}/grades"])
    selected = dict(
        collect_rows(spark.read.parquet(f"{tmp_path}/grades"), "doc_id", "selected")
    )
    correct = [
        selected[row["doc_id"]] == row["quality"]
        for row in read_rows(sample_dir, "labels")
    ]
    assert sum(correct) > 0.98 * len(correct)


def test_pipeline_filters_deduplicates_decontaminates_mixes_and_shards(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 300) for _ in range(120)]
    benchmark_item = generate_prose(rng, 30)
    duplicates = [
        clean_texts[0],
        clean_texts[1].replace(" ", "\n"),
        clean_texts[2] + " ka",
    ]
    assert (
        brute_force.simhash(clean_texts[2]) ^ brute_force.simhash(duplicates[2])
    ).bit_count() <= 4
    contaminated = [
        f"{generate_prose(rng, 200)} {passage}"
        for passage in (benchmark_item, replace_words(benchmark_item, range(0, 30, 6)))
    ]
    texts = [
        *clean_texts,
        *duplicates,
        *contaminated,
        None,
        *(generate_junk(rng, 300) for _ in range(40)),
    ]
    rows = [
        (n, text, "xx", "abc"[n % 3], len(text or "")) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n < 125), 0) for n in range(0, len(texts), 2)]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_item)]
    )

    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "size",
        "shard",
        "slot",
    ]
    ordered_rows = [
        row[2:]
        for row in collect_rows(result_df, "shard", "slot", *result_df.columns[:5])
    ]
    assert (
        {row for row in rows[:120] if row[3] != "c"}
        <= set(ordered_rows)
        <= set(rows[:120])
    )
    assert max(Counter(ordered_rows).values()) == 2
    sources = [row[3] for row in ordered_rows]
    assert Counter(sources) == {"a": 80, "b": 67, "c": 33}
    assert sources[:90].count("c") > sources[90:].count("c")
