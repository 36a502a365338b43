"""Table equality assertions that ignore row order and tolerate floating-point rounding error."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_tables_equal(actual.toArrow(), run_sql(sql, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, data types and rows match, ignoring row order."""
    assert [
        (field.name, field.type) for field in _cast_timestamps_to_utc(actual).schema
    ] == [
        (field.name, field.type) for field in _cast_timestamps_to_utc(expected).schema
    ]
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = _cast_timestamps_to_utc(actual).sort_by(
        sort_keys
    ), _cast_timestamps_to_utc(expected).sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_columns:
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                equal_nan=True,
            )
            matches = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~matches)
        assert len(mismatches) == 0, (
            f"{name} differs on {len(mismatches)} rows: "
            f"got {actual.take(mismatches[:2]).to_pylist()}, expected {expected.take(mismatches[:2]).to_pylist()}"
        )


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc = pa.timestamp("us", "UTC")
    types = [
        utc if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))
