"""Scalar Python UDFs for the few steps that built-in Spark functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Convert only this many values to Python objects at a time, to avoid holding two copies of an Arrow batch in memory.
_BATCH_SIZE = 256


def make_scalar_udf(
    func_factory: Callable[[], Callable[[Any], Any]], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func_factory`` once per task and applies the returned function to each value."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for start in range(0, len(batch), _BATCH_SIZE):
                yield pa.array(
                    map(func, batch.slice(start, _BATCH_SIZE).to_pylist()), arrow_type
                )

    return arrow_udf(apply, spark_type)
