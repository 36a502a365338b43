"""Predefined corpus queries. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tracklight.llm import recipe
from tracklight.llm.decontamination import with_contamination
from tracklight.llm.pages import with_main_text
from tracklight.llm.personal_data import with_personal_data
from tracklight.llm.personal_data.kinds import BASE_PII_TYPES
from tracklight.llm.sharding import shard_by_bytes
from tracklight.llm.simhash import near_duplicate_groups
from tracklight.llm.texts import text_or_empty
from tracklight.llm.token_lengths import LengthHistogram, make_token_counter
from tracklight.llm.toxicity import ToxicityModel
from tracklight.sources.inputs import read_input, read_inputs


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the spans of the base PII types."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return with_personal_data(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, BASE_PII_TYPES),
        sha2(format_spans(F.filter("spans", lambda span: span["is_base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token length histogram, with the tokens retained if each length were the context limit."""
    return LengthHistogram(
        read_input(spark, data_dir, "documents"), make_token_counter()
    ).table()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_input(spark, data_dir, "documents"), recipe.SIMHASH
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for 24 size-balanced shards: each document's shard, slot, size and checksum.

    ``grown_shard`` is always null, because the boundaries are recomputed whenever the shard count changes.
    """
    docs = read_input(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty("text").cast("binary"))
    )
    return shard_by_bytes(docs, recipe.NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected quality grade, probability of not being junk, and selection flag."""
    docs, labels = read_inputs(spark, data_dir, "documents", "labels")
    scored = recipe.train_quality_model(docs, labels).score(docs)
    return scored.select("doc_id", "expected_grade", "tail_probability", "selected")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(read_input(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark passage, allowing some word substitutions, and list the matched items."""
    checked = with_contamination(
        *read_inputs(spark, data_dir, "documents", "benchmark")
    )
    return checked.select("doc_id", "contaminated", "equal_words", "item_ids")


def curriculum_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its ``positions`` in the mixture, ordered by first position."""
    plan = recipe.build_mixture_plan(read_input(spark, data_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        col("uses.position").alias("positions"),
    ).orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a fifth of the ids are ``held_out`` for evaluation."""
    docs, labels = read_inputs(spark, data_dir, "documents", "labels")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = ToxicityModel.fit(docs, labels.filter(~is_held_out)).score(docs)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
