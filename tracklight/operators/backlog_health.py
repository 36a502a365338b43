"""Backlog metrics for sink outages, and data quality audits of the diverted batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from tracklight.functions.columns import floor_div
from tracklight.functions.time import MICROS, period_index, seconds_between
from tracklight.operators.lookup import Lookup
from tracklight.operators.ordered import KeyedOrder, running_max, running_sum
from tracklight.operators.validation import reject_reason
from tracklight.schemas import STAGING_FIELDS
from tracklight.sources.folders import checkpoint_with_metrics

# Size in seconds of the time buckets used to equi-join messages to outages.
_OUTAGE_PERIOD = 120


def merge_outages(outage_log: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent log entries into single outages. Entries without a valid end time are ignored."""
    entries = outage_log.filter(col("down_until") > col("down_from"))
    order = KeyedOrder(entries, [], ["down_from", "outage_id"])
    lagged = order.with_previous(entries, ["down_until"])
    with_max_end = order.with_running(
        lagged, covered=running_max("previous.down_until")
    )
    is_new_outage = coalesce(col("down_from") > col("covered"), lit(True))
    return (
        order.with_running(
            with_max_end, began=running_max(when(is_new_outage, col("down_from")))
        )
        .groupBy(col("began").alias("down_from"))
        .agg(F.max("down_until").alias("down_until"), count("*").alias("entry_count"))
    )


def summarise_backlog_by_outage(topic: DataFrame, outage_log: DataFrame) -> DataFrame:
    """Return each outage's diverted message count and the time those messages wait for the replay at its end."""
    period = period_index("published_at", _OUTAGE_PERIOD)
    min_period, max_period = topic.agg(F.min(period), F.max(period)).first()
    # Clamp to the topic's time range, so an end time in the year 9999 does not explode into a huge number of periods.
    low = greatest(period_index("down_from", _OUTAGE_PERIOD), lit(min_period or 0))
    high = least(
        floor_div(unix_micros("down_until") - 1, _OUTAGE_PERIOD * MICROS),
        lit(max_period or 0),
    )
    outages = Lookup(
        merge_outages(outage_log)
        .filter(low <= high)
        .withColumn("period", explode(sequence(low, high)))
    )

    published_at = col("published_at")
    wait_seconds = seconds_between(published_at, "down_until")
    diverted, metrics = checkpoint_with_metrics(
        outages.join(
            topic.select(published_at, period.alias("period")), ["period"], "inner"
        )
        .filter((published_at >= col("down_from")) & (published_at < col("down_until")))
        .groupBy("down_from", "down_until", "entry_count")
        .agg(
            count("*").alias("diverted_count"),
            F.max(wait_seconds).alias("max_wait_seconds"),
            avg(wait_seconds).alias("mean_wait_seconds"),
        ),
        rows=count("*"),
    )
    order = KeyedOrder(diverted, [], ["down_from"], metrics["rows"])
    totals = order.with_running(diverted, replayed_so_far=running_sum("diverted_count"))
    return totals.select(*diverted.columns, "replayed_so_far")


def audit_batches(decoded_records: DataFrame) -> DataFrame:
    """Count the total, unreadable, duplicate and invalid records in each diverted batch."""
    is_readable = col("readable")
    report = when(is_readable, struct(*STAGING_FIELDS))
    return decoded_records.groupBy("batch_id").agg(
        F.min("diverted_at").alias("diverted_at"),
        count("*").alias("record_count"),
        count_if(~is_readable).alias("unreadable_count"),
        (count_if(is_readable) - count_distinct(report)).alias("repeat_count"),
        count_if(is_readable & reject_reason().isNotNull()).alias("invalid_count"),
    )
