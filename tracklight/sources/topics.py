"""Message topics backed by Kafka or a folder.

Both are read as (``message_id``, ``topic_partition``, ``topic_offset``, ``published_at``, ``value``). A folder
may omit the partition and offset, which only the topic audits use. Both limit the micro-batch size and defer
remaining messages to the next batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, shiftleft, when

from tracklight.sources.sinks import WriteId
from tracklight.sources.tables import Table

TOPIC_SCHEMA = "message_id long, topic_partition int, topic_offset long, published_at timestamp, value binary"

_PARTITION_BITS = 16


class Topic(Protocol):
    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def write(self, messages: DataFrame, write_id: WriteId) -> None:
        """Publish the ``value`` column."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files at any depth under a folder. Writes are atomic and exactly-once."""

    path: str
    files_per_batch: int = 1000

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the messages, oldest files first."""
        options = {
            "ignoreMissingFiles": True,
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.files_per_batch,
        }
        return (
            spark.readStream.schema(TOPIC_SCHEMA).options(**options).parquet(self.path)
        )

    def write(self, messages: DataFrame, write_id: WriteId) -> None:
        Table(messages.sparkSession, f"{self.path}/writer={write_id.writer}").append(
            messages, write_id.number
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the ``spark-sql-kafka`` connector."""

    brokers: str
    name: str
    messages_per_batch: int = 1_000_000
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return convert_kafka_records(
            spark.readStream.format("kafka").options(**self.subscription()).load()
        )

    def subscription(self) -> dict[str, str]:
        """Return Kafka source options. By default, new queries start at the latest offsets and data loss is ignored."""
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
        }
        return (
            defaults
            | {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            | self._connection()
        )

    def write(self, messages: DataFrame, write_id: WriteId) -> None:
        messages.select("value").write.format("kafka").options(
            topic=self.name, **self._connection()
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}


def convert_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to topic messages. IDs derive from offset and partition, so they are stable on retry.

    The query fails if the offset and partition cannot be packed into 63 bits, since message IDs would collide.
    """
    offset = col("offset")
    partition = col("partition")
    in_range = (offset < 1 << (63 - _PARTITION_BITS)) & (
        partition < 1 << _PARTITION_BITS
    )
    range_error = raise_error(
        format_string("no message id for offset %d of partition %d", offset, partition)
    )
    return records.select(
        when(in_range, shiftleft(offset, _PARTITION_BITS) + partition)
        .otherwise(range_error)
        .alias("message_id"),
        partition.alias("topic_partition"),
        offset.alias("topic_offset"),
        col("timestamp").alias("published_at"),
        "value",
    )
