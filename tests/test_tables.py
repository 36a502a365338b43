from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tests.frames import make_df, collect_rows, collect_values
from tracklight.session import run_in_parallel
from tracklight.sources import database, folders
from tracklight.sources.folders import (
    Folder,
    create_scratch_folder,
    stored,
    temporary_scratch,
)
from tracklight.sources.tables import KeyedTable, Table


def test_part_append_is_idempotent_and_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert [table.append(spark.range(size), part=0) for size in (2, 5)] == [2, 2]
    with pytest.raises(Exception, match="made-up fault"):
        table.append(
            spark.range(100).filter(
                assert_true(col("id") < 99, "made-up fault").isNull()
            )
        )
    assert table.append_new(spark.range(3), ["id"]) == 1
    assert (
        collect_values(table.read(), "id")
        == collect_values(spark.read.parquet(str(tmp_path)), "id")
        == [0, 1, 2]
    )


def test_replace_retains_only_current_and_previous_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in range(4):
        table.replace(spark.range(version, version + 1))
    assert table.parts() == [2, 3]
    assert (
        collect_values(table.read(), "id"),
        collect_values(table.read(before=3), "id"),
    ) == ([3], [2])


def test_parquet_reader_sees_only_published_version_after_restart(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    table.publish(spark.range(1))
    monkeypatch.setattr(Folder, "_made_in_this_run", set())
    for version in (1, 2):
        table.publish(spark.range(version, version + 1))
        assert collect_values(spark.read.parquet(str(tmp_path)), "id") == [version]
    assert sorted(path.name for path in tmp_path.rglob("part=*")) == [
        "part=0",
        "part=2",
    ]


def test_small_streaming_parts_are_compacted_in_tiers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for part in (0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 8, 9, 10, 11, 12):
        table.append_merging(
            spark.range(part, part + 1, numPartitions=1), part, fan_in=3
        )
    assert table.parts() == [8, 11, 12]
    assert (
        collect_values(table.read(), "id")
        == collect_values(spark.read.parquet(str(tmp_path)), "id")
        == list(range(13))
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    retained_df = stored(spark.range(1))
    with temporary_scratch():
        [temp_df] = run_in_parallel(spark, lambda: stored(spark.range(1)))
    assert [
        Folder(spark, df.inputFiles()[0]).exists() for df in (retained_df, temp_df)
    ] == [True, False]


def test_upserts_aggregate_correctly_across_retries_and_compaction(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = KeyedTable(spark, str(tmp_path), sum_by_key, compact_after=2)
    for part in (0, 1, 1, 2, 2, 3, 4, 4):
        table.upsert(
            make_df(spark, [("all", 1), (f"only{part}", 1)], "key string, n long"), part
        )
    assert collect_rows(table.read()) == [
        ("all", 5),
        *((f"only{part}", 1) for part in range(5)),
    ]
    assert table.changes.parts() == [2, 3, 4]


def test_discard_only_deletes_folders_created_by_current_run(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    root = Folder(spark, str(tmp_path))
    created_folder = root.fresh("own")
    created_folder.write_text("note", "text")
    assert [
        folder.discard() for folder in (root, root / "foreign", created_folder)
    ] == [False, False, True]
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert Path(create_scratch_folder(spark, "test").path).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_mode_does_not_fall_back_to_local_storage(spark, monkeypatch):
    session = spark.newSession()
    for module in (folders, database):
        monkeypatch.setattr(module, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        database.Database.from_settings(session)
    monkeypatch.setattr(session.conf, "get", lambda key, default: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "test")
