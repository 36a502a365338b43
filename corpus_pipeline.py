"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. Its result is
written to shared storage as Parquet and read back, so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tracklight.llm import recipe
from tracklight.llm.decontamination import drop_contaminated
from tracklight.llm.sharding import shard_in_stored_order, write_shards
from tracklight.llm.simhash import drop_near_duplicates
from tracklight.session import RECOMMENDED_SETTINGS
from tracklight.sources.folders import create_scratch_folder, temporary_scratch
from tracklight.sources.inputs import read_input

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents with a classifier trained on ``labels``. Also drop null and blank texts."""
    return recipe.train_quality_model(docs, read_input(spark, sf_dir, "labels")).select(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Texts without words form a single group."""
    return drop_near_duplicates(docs, recipe.SIMHASH)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit the full row each time the curriculum samples it, in training order. Rows without words are dropped."""
    return recipe.build_mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``size``, ``shard`` and ``slot`` columns. Sorting by shard and slot gives the training order."""
    return shard_in_stored_order(docs, recipe.NUM_SHARDS)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", select_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Extra columns pass through, and empty input produces empty output."""
    return _run_stages(spark, sf_dir, STAGES)


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages, deleting each output once the next is written to cap scratch usage at two corpus copies."""
    docs = read_input(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in stages:
        folder = create_scratch_folder(spark, name)
        with temporary_scratch():
            stage(spark, docs, sf_dir).write.parquet(folder.path)
        if previous_folder is not None:
            previous_folder.discard()
        docs = spark.read.parquet(folder.path)
        previous_folder = folder
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus_pipeline")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    write_shards(
        shard(spark, _run_stages(spark, args.data, STAGES[:-1]), args.data), args.output
    )


if __name__ == "__main__":
    main()
