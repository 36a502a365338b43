"""Read and write relational database tables through Spark's JDBC source."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tracklight.functions.time import MICROS
from tracklight.session import is_local
from tracklight.sources.folders import create_scratch_folder
from tracklight.sources.tables import create_empty_df

SETTINGS_PREFIX = "spark.tracklight.jdbc."
PASSWORD_ENV_VAR = "TRACKLIGHT_JDBC_PASSWORD"

# Without a timeout, an unresponsive database would block a write indefinitely and prevent failover.
_DEFAULT_OPTIONS = {
    "queryTimeout": "120",
    "batchsize": "5000",
    "fetchsize": "5000",
    "numPartitions": "32",
}


class TableColumn(NamedTuple):
    """Column metadata as reported by the database: name, type name, and maximum length or precision."""

    name: str
    kind: str
    size: int

    def assignable_to(self, target: TableColumn) -> str:
        """Return a SQL expression for this column that can be assigned to ``target``.

        Spark maps strings to CLOB in Derby, which requires an explicit cast to assign a CLOB to any other type.
        """
        return (
            f'CAST("{self.name}" AS VARCHAR(32672))'
            if self.kind == "CLOB" != target.kind
            else f'"{self.name}"'
        )


class Transaction:
    """A JDBC transaction, for the atomic bookkeeping that Spark's JDBC source does not support."""

    def __init__(
        self, spark: SparkSession, connection: Any, timeout_seconds: int
    ) -> None:
        self._jvm = spark._jvm
        self._connection = connection
        self._timeout_seconds = timeout_seconds

    def update(self, sql: str, *parameters: Any) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._statement(sql, *parameters) as statement:
            return statement.executeLargeUpdate()

    def value(self, sql: str) -> Any:
        """Return the first column of a query's first row, or None if there are no rows."""
        with self._statement(sql) as statement:
            result_set = statement.executeQuery()
            return result_set.getObject(1) if result_set.next() else None

    def columns(self, table: str) -> dict[str, TableColumn]:
        """Return a table's column metadata, keyed by lowercase column name."""
        with self._statement(f"SELECT * FROM {table} WHERE 1 = 0") as statement:
            metadata = statement.executeQuery().getMetaData()
            table_columns = [
                TableColumn(
                    metadata.getColumnName(index),
                    metadata.getColumnTypeName(index),
                    metadata.getPrecision(index),
                )
                for index in range(1, metadata.getColumnCount() + 1)
            ]
        return {column.name.lower(): column for column in table_columns}

    def instant(self, epoch_micros: int) -> Any:
        """Convert epoch microseconds to a ``java.sql.Timestamp`` for use as a bind parameter."""
        timestamp = self._jvm.java.sql.Timestamp(epoch_micros // MICROS * 1000)
        timestamp.setNanos(epoch_micros % MICROS * 1000)
        return timestamp

    @contextmanager
    def _statement(self, sql: str, *parameters: Any) -> Iterator[Any]:
        with closing(self._connection.prepareStatement(sql)) as statement:
            statement.setQueryTimeout(self._timeout_seconds)
            for index, parameter in enumerate(parameters, 1):
                statement.setObject(index, parameter)
            yield statement


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC URL and additional Spark JDBC options, such as ``user`` or ``queryTimeout``."""

    url: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Return the database configured by the ``spark.tracklight.jdbc.*`` settings.

        The password can be set through an environment variable to keep it out of the session config. If no URL
        is configured, local mode falls back to a new embedded database; on a cluster the URL is required.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): spark.conf.get(key)
            for key in spark.conf.getAll
            if key.startswith(SETTINGS_PREFIX)
        }
        if PASSWORD_ENV_VAR in os.environ:
            options["password"] = os.environ[PASSWORD_ENV_VAR]
        if "url" in options:
            return cls(options.pop("url"), options)
        if not is_local(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an empty in-memory Derby database for experimenting in local mode. It does not open a port."""
        database_name = create_scratch_folder(spark, "database").name
        # Derby latches a table's last page, so more connections only add contention.
        return cls(
            f"jdbc:derby:memory:{database_name};create=true", {"numPartitions": "2"}
        )

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table, optionally in parallel by range-partitioning on the integer column ``split_by``."""
        reader = spark.read.format("jdbc").options(**self._options(table))
        if split_by is not None:
            bounds_query = f'(SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table}) extremes'
            lower_bound, upper_bound = self.read(spark, bounds_query).first()
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=lower_bound or 0,
                upperBound=upper_bound or 0,
            )
        return reader.load()

    def create(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        key: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist. All columns are nullable except the primary ``key``."""
        table_schema = StructType(
            [
                StructField(column.name, column.dataType, column.name != key)
                for column in schema
            ]
        )
        try:
            self._write(create_empty_df(spark, table_schema), table, "errorifexists")
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
        else:
            if key is not None:
                with self.transaction(spark) as transaction:
                    transaction.update(f'ALTER TABLE {table} ADD PRIMARY KEY ("{key}")')

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows. Partitions commit separately, so a failure may leave a partial write; see ``DatabaseSink``."""
        self._write(rows, table, "append")

    def overwrite(self, rows: DataFrame, table: str) -> None:
        self._write(rows, table, "overwrite")

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits when the ``with`` block exits, or rolls back if it raises."""
        jvm = spark._jvm
        jdbc_package = "org.apache.spark.sql.execution.datasources.jdbc"
        options = getattr(jvm, f"{jdbc_package}.JDBCOptions")(
            jvm.PythonUtils.toScalaMap(self._options("none"))
        )
        getattr(jvm, f"{jdbc_package}.DriverRegistry").register(options.driverClass())
        connection = jvm.java.sql.DriverManager.getConnection(
            self.url, options.asConnectionProperties()
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield Transaction(spark, connection, options.queryTimeout())
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        rows.write.format("jdbc").options(**self._options(table)).mode(mode).save()

    def _options(self, table: str) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options, "url": self.url, "dbtable": table}
