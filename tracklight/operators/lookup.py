"""Joins a large DataFrame to a lookup table that is usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tracklight.session import get_broadcast_threshold, get_rows_per_task
from tracklight.sources.folders import checkpoint, checkpoint_with_metrics

_SAMPLES_PER_TASK = 32
_MAX_HOT_KEYS = 1000
# Several salts can hash to the same partition, so smaller salt buckets balance the partitions better.
_SALTS_PER_TASK = 4


class Lookup:
    """A snapshot of a lookup table, with its measured size.

    The table is checkpointed once to shared storage, so a stream can keep joining to it regardless of changes to
    its source. It is broadcast if it fits within the broadcast threshold. Otherwise a shuffle join is used, and
    each hot key that exceeds the per-task row limit is salted in proportion to its row count.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table, metrics = checkpoint_with_metrics(
            table, size=F.sum(octet_length(to_json(struct("*"))))
        )
        self.is_small = (metrics["size"] or 0) <= get_broadcast_threshold(
            table.sparkSession
        )

    def join(self, df: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join ``df`` (the left side) to the table. Join keys must have the same names and types on both sides."""
        if self.is_small:
            return df.join(broadcast(self.table), list(on), how)
        hot_keys = broadcast(_find_hot_keys(df, on))

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            joined = side.join(hot_keys, xxhash64(*on) == col("_hot_hash"), "left")
            return joined.select(*side.columns, salt.alias("_salt"))

        num_salts = coalesce("_salts", lit(1))
        table = add_salt(self.table, explode(sequence(lit(0), num_salts - 1))).hint(
            "merge"
        )
        hashable_cols = [
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        return (
            add_salt(df, pmod(F.hash(*hashable_cols), num_salts))
            .join(table, [*on, "_salt"], how)
            .drop("_salt")
        )


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key too large for one task, estimated from a sample.

    Any key omitted by the ``_MAX_HOT_KEYS`` limit accounts for under 0.1 percent of the rows.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample = df.select(xxhash64(*join_keys).alias("_hot_hash")).sample(fraction, seed=1)
    key_sizes = sample.groupBy("_hot_hash").agg(
        (count("*") / (fraction * rows_per_task)).alias("tasks")
    )
    hot_keys = (
        key_sizes.filter(col("tasks") > 1).orderBy(desc("tasks")).limit(_MAX_HOT_KEYS)
    )
    return checkpoint(
        hot_keys.select(
            "_hot_hash", ceil(col("tasks") * _SALTS_PER_TASK).alias("_salts")
        )
    )
