"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task. This module instead counts the values and
ranks them with a running sum, which ``KeyedOrder`` splits across tasks when needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tracklight.operators.lookup import Lookup
from tracklight.operators.ordered import KeyedOrder, running_sum
from tracklight.sources.folders import checkpoint_with_metrics


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value: Column | str
) -> DataFrame:
    """Return the ``frequency`` of each distinct ``value`` per group, to aggregate with ``quantile`` or ``median``.

    ``through`` is the group's inclusive cumulative count of non-null values, and ``total`` is its non-null count.
    """
    values_df = df.select(
        *keys,
        col(value).alias("value") if isinstance(value, str) else value.alias("value"),
    )
    histogram, metrics = checkpoint_with_metrics(
        values_df.groupBy(*keys, "value").agg(count("*").alias("frequency")),
        rows=count("*"),
    )
    non_null_frequency = when(col("value").isNotNull(), col("frequency")).otherwise(0)
    order = KeyedOrder(histogram, keys, ["value"], metrics["rows"])
    cumulative = order.with_running(histogram, through=running_sum(non_null_frequency))
    if not order.is_sliced:
        return cumulative.withColumn(
            "total", F.sum(non_null_frequency).over(Window.partitionBy(*keys))
        )
    group_key = struct(*keys).alias("_group")
    totals_lookup = Lookup(
        histogram.groupBy(group_key).agg(F.sum(non_null_frequency).alias("total"))
    )
    return totals_lookup.join(cumulative.select("*", group_key), ["_group"]).drop(
        "_group"
    )


def quantile(percent: int) -> Column:
    """Return the smallest value that is greater than or equal to at least ``percent``% of the group's values."""
    return F.min(when(col("through") * 100 >= col("total") * percent, col("value")))


def median() -> Column:
    """Return the middle value, or the mean of the two middle values for an even count."""
    upper_middle = F.min(when(col("through") * 2 > col("total"), col("value")))
    return (quantile(50) + upper_middle) / 2
