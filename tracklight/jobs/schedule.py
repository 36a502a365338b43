"""Jobs that load static schedule files into dimension tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    col,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tracklight.functions.csv_text import CSV_TYPES, field_at, field_by_name
from tracklight.operators.lookup import Lookup
from tracklight.operators.schedule import column_profiles
from tracklight.session import run_in_parallel
from tracklight.sources.folders import Folder, checkpoint, checkpoint_with_metrics
from tracklight.sources.schedule_files import (
    explode_records,
    read_csv,
    read_release_folders,
    split_header_and_lines,
)
from tracklight.sources.tables import Table

log = logging.getLogger(__name__)

# Maps each GTFS file to load to its target table.
GTFS_MANIFEST = {
    f"{table}.txt": table
    for table in ("agency", "routes", "shapes", "stops", "transfers", "trips")
}

# Header names that are valid dimension table columns. All other fields are stored in ``other_fields``.
_COLUMN_NAME_PATTERN = (
    r"\A(?!(publisher|release_id|other_fields|part)\z)[a-z][a-z0-9_]*\z"
)

_CATALOG_SCHEMA = "publisher string, table_name string, newest_release long, release_id long, row_count long, column_count int"


def load_single_schedule(
    spark: SparkSession,
    source: str,
    destination: str | Folder,
    manifest: Mapping[str, str] = GTFS_MANIFEST,
    schemas: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Overwrite the dimension tables with one publisher's CSV files, and return each loaded table's row count.

    Spark's native reader splits each file, so this scales to any file size. Missing files are logged and skipped.
    Types are inferred unless ``schemas`` provides DDL for the table. Columns of zero-padded numbers stay strings.
    """
    files = {
        table: Folder(spark, source) / file_name
        for file_name, table in manifest.items()
    }
    available_tables = [table for table, file in files.items() if file.exists()]
    for table in sorted(files.keys() - available_tables):
        log.warning("skipped the table %s: there is no %s", table, files[table])

    def load_table(table: str) -> int:
        df = read_csv(spark, files[table].path, (schemas or {}).get(table))
        target = Table(spark, Folder(spark, destination) / table)
        # An empty file with no header truncates the table and preserves its schema.
        return target.publish(
            df if df.columns else target.read_or_empty("id string").limit(0)
        )

    return dict(
        zip(
            available_tables,
            run_in_parallel(
                spark, *(partial(load_table, table) for table in available_tables)
            ),
        )
    )


def load_schedule_folders(
    spark: SparkSession,
    root: str,
    destination: str | Folder,
    manifest: Mapping[str, str] = GTFS_MANIFEST,
    schemas: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``load_schedule`` on the CSV files under ``<root>/<publisher>/<release number>/``."""
    return load_schedule(
        read_release_folders(spark, root, manifest), destination, manifest, schemas
    )


def load_schedule(
    files: DataFrame,
    destination: str | Folder,
    manifest: Mapping[str, str] = GTFS_MANIFEST,
    schemas: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load all publishers' files into one table per ``manifest`` entry, and return a load status report.

    A file, even an empty one, replaces its publisher's rows from earlier releases; a missing file leaves them as is.
    Superseded files are not parsed. Types are inferred across all publishers, unless ``schemas`` provides
    DDL for the table. Columns of zero-padded numbers stay strings.
    """
    spark = files.sparkSession
    folder = Folder(spark, destination)
    catalog = Table(spark, folder / "catalog")
    existing_entries = catalog.read_or_empty(_CATALOG_SCHEMA)
    key_cols = ["publisher", "table_name"]

    table_by_file = create_map(
        *(lit(name) for entry in manifest.items() for name in entry)
    )
    candidates = files.select(
        "publisher",
        table_by_file[col("file_name")].alias("table_name"),
        "release_id",
        "file_id",
    )
    latest_file_ids = (
        candidates.unionByName(
            existing_entries.select(*key_cols, "release_id"), allowMissingColumns=True
        )
        .groupBy(*key_cols)
        .agg(F.max(struct("release_id", "file_id"))["file_id"].alias("file_id"))
        .dropna()
    )
    latest_files = checkpoint(
        Lookup(latest_file_ids.drop("publisher")).join(files, ["file_id"], "inner")
    )
    types_by_table, records = run_in_parallel(
        spark,
        lambda: _infer_column_types(latest_files),
        lambda: checkpoint(
            explode_records(split_header_and_lines(latest_files)).select(
                *key_cols, "release_id", "header", "fields"
            )
        ),
    )

    def write_table(name: str) -> None:
        table_filter = col("table_name") == name
        schema_ddl = (schemas or {}).get(name)
        table = Table(spark, folder / name)
        _write_dimension(
            table,
            records.filter(table_filter),
            latest_files.filter(table_filter),
            types_by_table[name],
            schema_ddl,
        )

    types_by_table = {name: types_by_table.get(name, {}) for name in manifest.values()}
    run_in_parallel(spark, *(partial(write_table, name) for name in types_by_table))

    releases = files.select("publisher", "release_id").union(
        existing_entries.select("publisher", "newest_release")
    )
    expected_entries = releases.groupBy("publisher").agg(
        F.max("release_id").alias("newest_release")
    )
    expected_entries = expected_entries.withColumn(
        "table_name", explode(array(*map(lit, types_by_table)))
    )
    loaded_entries = split_header_and_lines(latest_files).select(
        *key_cols,
        "release_id",
        size("lines").cast("long").alias("row_count"),
        zeroifnull(array_size("header")).alias("column_count"),
    )
    merged_entries = (
        existing_entries.drop("newest_release")
        .join(loaded_entries, key_cols, "left_anti")
        .unionByName(loaded_entries)
    )
    entries, metrics = checkpoint_with_metrics(
        expected_entries.join(merged_entries, key_cols, "left"),
        missing=count_if(isnull("release_id")),
    )
    catalog.publish(entries)
    log.info("skipped %d schedule files that no release has", metrics["missing"])
    release = col("release_id")
    status = (
        when(release.isNull(), "missing")
        .when(release == col("newest_release"), "loaded")
        .otherwise("kept")
    )
    return entries.select(
        *key_cols, status.alias("status"), "release_id", "row_count", "column_count"
    )


def _infer_column_types(files: DataFrame) -> dict[str, dict[str, str]]:
    """Infer each table's column types, in header order, using the widest type that any file requires."""
    string_rank = CSV_TYPES.index("string")
    type_rank = array_position(array(*map(lit, CSV_TYPES)), col("inferred_type")) - 1
    required_rank = when(col("loses_zeros"), string_rank).when(
        col("value_count") > 0, type_rank
    )
    columns = (
        column_profiles(files)
        .filter(col("column_name").rlike(_COLUMN_NAME_PATTERN))
        .join(files.select("file_id", "table_name"), "file_id")
        .groupBy("table_name", "column_name")
        .agg(F.max(required_rank).alias("width"), F.min("column_no").alias("place"))
    )
    types_by_table: dict[str, dict[str, str]] = {}
    for row in sorted(columns.collect(), key=lambda row: (row.place, row.column_name)):
        types_by_table.setdefault(row.table_name, {})[row.column_name] = CSV_TYPES[
            string_rank if row.width is None else row.width
        ]
    return types_by_table


def _write_dimension(
    table: Table,
    records: DataFrame,
    files: DataFrame,
    inferred_types: dict[str, str],
    schema_ddl: str | None,
) -> None:
    """Replace the rows of the publishers in ``files`` with ``records``, retaining other publishers' rows."""
    existing = table.read() if table.parts() else None
    if schema_ddl is not None:
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema_ddl)
        }
    else:
        existing_types = (
            {}
            if existing is None
            else {name: dtype for name, dtype in existing.dtypes if dtype in CSV_TYPES}
        )
        types = {
            name: max(dtype, existing_types.get(name, dtype), key=CSV_TYPES.index)
            for name, dtype in inferred_types.items()
        }

    def extract_unmapped_field(name: Column, index: Column) -> Column:
        return when(
            ~name.isin(list(types)),
            struct(name.alias("name"), field_at("fields", index).alias("value")),
        )

    df = records.select(
        "publisher",
        "release_id",
        *(
            field_by_name("fields", "header", name).try_cast(dtype).alias(name)
            for name, dtype in types.items()
        ),
        array_compact(transform("header", extract_unmapped_field)).alias(
            "other_fields"
        ),
    )
    if existing is not None:
        existing = existing.withColumns(
            {
                name: col(name).try_cast(types[name])
                for name in existing.columns
                if name in types
            }
        )
        retained_rows = Lookup(files.select("publisher")).join(
            existing, ["publisher"], "left_anti"
        )
        df = df.unionByName(retained_rows, allowMissingColumns=True)
    table.publish(df)
