"""Read static schedule files into a DataFrame with one row per file, and parse their CSV records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    element_at,
    get,
    inline,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from tracklight.functions.columns import evaluate_once
from tracklight.functions.csv_text import split_fields, split_lines
from tracklight.session import get_shuffle_partitions

# Large files are distributed across tasks in chunks of this many lines.
_LINES_PER_CHUNK = 2000
_ZERO_PADDED_PATTERN = r"\A\s*[+-]?0\d+\s*\z"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file of any size with a header. Schema inference keeps zero-padded columns (e.g. 007) as strings."""
    reader = spark.read.options(header=True, escape='"')
    raw_df = reader.csv(path)
    if schema is not None:
        declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        exprs = {
            field.name: col(field.name) if field.name in raw_df.columns else lit(None)
            for field in declared
        }
        return raw_df.select(
            *(
                exprs[field.name].try_cast(field.dataType).alias(field.name)
                for field in declared
            )
        )
    if not raw_df.columns:
        return raw_df
    positional_df = raw_df.toDF(*map(str, range(len(raw_df.columns))))
    padded_flags = positional_df.agg(
        *(bool_or(col(c).rlike(_ZERO_PADDED_PATTERN)) for c in positional_df.columns)
    ).first()
    inferred = zip(reader.csv(path, inferSchema=True).schema, padded_flags)
    fields = [
        StructField(field.name, StringType()) if is_padded else field
        for field, is_padded in inferred
    ]
    return reader.csv(path, schema=StructType(fields))


def read_release_folders(
    spark: SparkSession, root: str, file_names: Iterable[str]
) -> DataFrame:
    """Return one row per file under ``<root>/<publisher>/<release number>/``, in the schedule archive schema.

    Only ``file_names`` are read. Other files are listed with empty content so their publishers and releases appear.
    """
    reader = spark.read.option("pathGlobFilter", "{" + ",".join(file_names) + "}")
    content_df = reader.text(f"{root}/*/*", wholetext=True).select(
        "value", col("_metadata.file_path").alias("path")
    )
    paths_df = _list_input_files(spark.read.format("binaryFile").load(f"{root}/*/*"))

    def parse_path(df: DataFrame) -> DataFrame:
        segments = split(url_decode(replace("path", lit("+"), lit("%2B"))), "/")
        return df.withColumns(
            {
                "publisher": element_at(segments, -3),
                "release_id": element_at(segments, -2).try_cast("long"),
                "file_name": element_at(segments, -1),
            }
        ).drop("path")

    join_keys = ["publisher", "release_id", "file_name"]
    return (
        parse_path(paths_df)
        .filter(col("release_id").isNotNull())
        .join(parse_path(content_df), join_keys, "left")
        .select(
            xxhash64(*join_keys).alias("file_id"),
            *join_keys,
            coalesce("value", lit("")).alias("content"),
        )
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, using Spark's existing file index.

    A scan returns no rows for empty files, but they must be included because they replace a publisher's rows.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.runtime.ScalaRunTime.genericWrapArray(df._jdf.inputFiles())
    java_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def split_header_and_lines(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` (field names, null for an empty file) and ``lines`` (data records)."""
    lines = col("lines")
    return (
        files_df.withColumn("lines", evaluate_once(split_lines("content")))
        .drop("content")
        .withColumns(
            {
                "header": split_fields(get(lines, 0)),
                "lines": F.slice(lines, 2, size(lines)),
            }
        )
    )


def explode_records(files_df: DataFrame) -> DataFrame:
    """Explode ``split_header_and_lines`` output into records with ``record_no`` (1-based), ``line`` and ``fields``.

    Lines are repartitioned in chunks before parsing to avoid skew from very large files.
    """
    lines = col("lines")
    chunk_starts = sequence(lit(1), size(lines), lit(_LINES_PER_CHUNK))
    chunks = transform(
        chunk_starts,
        lambda start: struct(
            start.alias("_start"),
            F.slice(lines, start, _LINES_PER_CHUNK).alias("_lines"),
        ),
    )
    other_columns = [name for name in files_df.columns if name != "lines"]
    return (
        files_df.filter(size(lines) > 0)
        .select(*other_columns, inline(chunks))
        .repartition(get_shuffle_partitions(files_df.sparkSession), "file_id", "_start")
        .select(*other_columns, "_start", posexplode("_lines").alias("_offset", "line"))
        .select(
            *other_columns, (col("_start") + col("_offset")).alias("record_no"), "line"
        )
        .withColumn("fields", evaluate_once(split_fields("line")))
    )
