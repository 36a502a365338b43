"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tracklight.llm.curriculum import (
    plan_mixture,
    assign_schedules_round_robin,
    training_order,
)
from tracklight.llm.frames import PassthroughColumns
from tracklight.llm.quality import QualityModel
from tracklight.llm.simhash import SimHash

NUM_SHARDS = 24
SIMHASH = SimHash(shingle_words=4, max_distance=4)

# Source weights at the start and end of training. Their means are 5, 2 and 1, and their sum is constant: the mixture
# starts out diverse and gradually shifts towards the preferred sources.
SOURCE_SCHEDULES = ((4.0, 6.0), (2.5, 1.5), (1.5, 0.5))
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a three-grade model from ``labels``: 0 is junk, 1 is well-formed but toxic, 2 is well-formed and non-toxic."""
    grade = when(col("quality") == 0, 0).when(
        col("quality") > 0, when(col("toxic") > 0, 1).otherwise(2)
    )
    return QualityModel.fit(
        docs, labels.select("doc_id", grade.alias("grade")), grades=3
    )


def build_mixture_plan(docs: DataFrame) -> DataFrame:
    """Plan a mixture 1.5 times the size of the corpus, with at most two epochs per document."""
    return plan_mixture(
        docs,
        assign_schedules_round_robin(docs, SOURCE_SCHEDULES),
        BUDGET_RATIO,
        MAX_EPOCHS,
    )


def build_mixed_documents(docs: DataFrame) -> DataFrame:
    """Return the planned mixture as full documents with their original columns, in training order.

    The plan may truncate one sample per source. It is kept in full if at least half is used, and dropped otherwise.
    """
    passthrough = PassthroughColumns(docs)
    plan_input = passthrough.rows.withColumns(
        {name: passthrough[name] for name in ("doc_id", "text", "source")}
    )
    return passthrough.restore(
        training_order(build_mixture_plan(plan_input)).filter(
            2 * col("words") >= col("size")
        )
    )
