"""Resolve address strings, such as command-line arguments, to tables, sinks and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklight.sources.database import Database
from tracklight.sources.fact_table import FactTable
from tracklight.sources.sinks import DatabaseSink, FolderSink, Mirror, Sink
from tracklight.sources.tables import Table
from tracklight.sources.topics import FolderTopic, KafkaTopic, Topic

_JDBC_PREFIX = "jdbc:"
_FACT_TABLE_PREFIX = "facts:"
_KAFKA_PREFIX = "kafka://"


def open_table(spark: SparkSession, address: str) -> DataFrame:
    """Read ``jdbc:<table>`` from the configured database, a table written by one of the jobs, or any Parquet path."""
    if address.startswith(_JDBC_PREFIX):
        return Database.from_settings(spark).read(
            spark, address.removeprefix(_JDBC_PREFIX)
        )
    table = Table(spark, address)
    fact_table = FactTable(spark, address)
    if fact_table.exists():
        return fact_table.read()
    return table.read() if table.parts() else spark.read.parquet(address)


def open_sink(spark: SparkSession, address: str) -> Sink:
    """Open a sink: ``jdbc:<table>`` in the configured database, ``facts:<folder>`` for a fact table, or a folder."""
    if address.startswith(_JDBC_PREFIX):
        return DatabaseSink(
            spark, Database.from_settings(spark), address.removeprefix(_JDBC_PREFIX)
        )
    if address.startswith(_FACT_TABLE_PREFIX):
        return FactTable(spark, address.removeprefix(_FACT_TABLE_PREFIX))
    return FolderSink(spark, address)


def open_mirror(spark: SparkSession, address: str) -> Mirror:
    """Open a mirror: ``jdbc:<table>`` in the configured database, or a folder."""
    return (
        open_sink(spark, address)
        if address.startswith(_JDBC_PREFIX)
        else Table(spark, address)
    )


def open_topic(address: str, batch_limit: int | None = None) -> Topic:
    """Open a topic: ``kafka://host:port[,host:port]/name``, or a folder.

    ``batch_limit`` counts messages for Kafka and files for a folder.
    """
    limit_args = () if batch_limit is None else (batch_limit,)
    if address.startswith(_KAFKA_PREFIX):
        brokers, _, topic_name = address.removeprefix(_KAFKA_PREFIX).partition("/")
        return KafkaTopic(brokers, topic_name, *limit_args)
    return FolderTopic(address, *limit_args)
