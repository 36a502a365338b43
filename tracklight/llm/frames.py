"""Helpers for operators that add columns to an input DataFrame."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit


class PassthroughColumns:
    """Give a DataFrame's columns positional aliases to avoid name collisions with intermediate columns."""

    def __init__(self, table: DataFrame) -> None:
        self._names = table.columns
        self.rows = table.toDF(*(f"carried_{i}" for i in range(len(self._names))))

    def __getitem__(self, name: str) -> Column:
        """Look up an input column by its original name, ignoring case."""
        indices = [
            i
            for i, col_name in enumerate(self._names)
            if col_name.lower() == name.lower()
        ]
        if len(indices) != 1:
            raise ValueError(f"expected one column named {name!r} among {self._names}")
        return col(f"carried_{indices[0]}")

    def restore(self, df: DataFrame, /, **new_cols: Column) -> DataFrame:
        """Select the input columns under their original names, then ``new_cols``, which replace any of the same name."""
        original_cols = [
            col(f"carried_{i}").alias(name)
            for i, name in enumerate(self._names)
            if name.lower() not in new_cols
        ]
        return df.select(
            *original_cols, *(value.alias(name) for name, value in new_cols.items())
        )


def constant_array(
    spark: SparkSession, values: Sequence[Any], element_type: str
) -> Column:
    """Convert a list to an array column. Unlike a literal, it is sent to the JVM in one call regardless of length."""
    parsed = from_json(lit(json.dumps(values)), f"array<{element_type}>")
    return spark.range(0, 1, numPartitions=1).select(parsed.alias("values")).scalar()
