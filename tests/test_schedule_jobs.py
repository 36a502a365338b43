"""Tests for folder-based and incremental loads of the static tables."""

from __future__ import annotations

from pathlib import Path

from tests.comparing import assert_matches_sql
from tests.frames import make_df, collect_rows, collect_values
from tracklight.jobs.dimensions import load_stops, load_zones, merge_stop_history
from tracklight.jobs.schedule import (
    load_schedule,
    load_schedule_folders,
    load_single_schedule,
)
from tracklight.plans import schedule_sql
from tracklight.sources.inputs import read_input
from tracklight.sources.tables import Table

MANIFEST = {"stops.txt": "stops", "routes.txt": "routes"}


def _write(root: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)
    return str(root)


def test_folder_load_overwrites_publisher_rows_and_skips_missing_files(spark, tmp_path):
    releases = {
        "north line+/1/stops.txt": "stop_id,stop_lat\nold,1\n",
        "north line+/1/routes.txt": "route_id,route_type,Local Name\nN,1,Nord\n",
        "north line+/10/stops.txt": 'stop_lat,stop_id\n1.5,007\n2,"a,b"\n',
        "south/1/stops.txt": "stop_id\ngone\n",
        "south/2/stops.txt": "",
        "south/2/notes.txt": "ignored",
        "south/draft/stops.txt": "stop_id\nignored\n",
    }
    source_dir = _write(tmp_path / "releases", releases)
    tables_dir = str(tmp_path / "tables")
    for _ in range(2):
        assert collect_rows(
            load_schedule_folders(spark, source_dir, tables_dir, MANIFEST)
        ) == [
            ("north line+", "routes", "kept", 1, 1, 3),
            ("north line+", "stops", "loaded", 10, 2, 2),
            ("south", "routes", "missing", None, None, None),
            ("south", "stops", "loaded", 2, 0, 0),
        ]
        assert collect_rows(
            Table(spark, f"{tables_dir}/stops").read(), "stop_id", "stop_lat"
        ) == [("007", 1.5), ("a,b", 2.0)]
    routes_df = Table(spark, f"{tables_dir}/routes").read()
    assert collect_rows(routes_df, "route_type", "other_fields") == [
        (1, [{"name": "Local Name", "value": "Nord"}])
    ]


def test_folder_and_table_load_reports_match_for_releases_without_manifest_files(
    spark, tmp_path
):
    releases = {
        "a/1/stops.txt": "stop_id\n1\n",
        "a/2/calendar.txt": "day\n1\n",
        "b/1/calendar.txt": "",
    }
    files = [
        (n, *path.split("/"), content)
        for n, (path, content) in enumerate(releases.items())
    ]
    files_df = make_df(
        spark,
        [(n, publisher, int(release), *rest) for n, publisher, release, *rest in files],
        "schedule_files",
    )
    report = collect_rows(
        load_schedule_folders(
            spark, _write(tmp_path / "in", releases), str(tmp_path / "one"), MANIFEST
        )
    )
    assert report == collect_rows(
        load_schedule(files_df, str(tmp_path / "other"), MANIFEST)
    )
    assert [row[2] for row in report] == ["missing", "kept", "missing", "missing"]


def test_wide_file_loads_with_inferred_types_and_preserves_other_publishers_columns(
    spark, tmp_path
):
    wide_csv = (
        ",".join(f"c{n}" for n in range(300)) + "\n" + ",".join(map(str, range(300)))
    )
    files = [(1, "a", 1, "stops.txt", wide_csv), (2, "b", 1, "stops.txt", "stop_id\nX")]
    load_schedule(make_df(spark, files, "schedule_files"), str(tmp_path), MANIFEST)
    stops_df = Table(spark, str(tmp_path / "stops")).read()
    assert collect_rows(stops_df, "c299", "stop_id", "other_fields") == [
        (None, "X", []),
        (299, None, []),
    ]


def test_incremental_load_widens_types_keeps_other_publishers_and_ignores_older_releases(
    spark, tmp_path
):
    first_batch = [
        (1, "a", 5, "stops.txt", "stop_id,level\n1,2"),
        (2, "b", 1, "stops.txt", "stop_id\n2"),
    ]
    second_batch = [
        (3, "a", 4, "stops.txt", "stop_id\n9"),
        (4, "b", 2, "stops.txt", "stop_id\n007"),
    ]
    for files in (first_batch, second_batch):
        load_schedule(make_df(spark, files, "schedule_files"), str(tmp_path), MANIFEST)
    stops_df = Table(spark, str(tmp_path / "stops")).read()
    assert collect_rows(stops_df, "publisher", "stop_id", "level") == [
        ("a", "1", 2),
        ("b", "007", None),
    ]


def test_zero_padded_ids_remain_strings_with_inferred_or_explicit_schema(
    spark, tmp_path
):
    source_dir = _write(
        tmp_path / "gtfs",
        {"stops.txt": 'stop_name,stop_id,a.b\n"A ""B""",007,0.5\nC,7,1\n'},
    )
    tables_dir = str(tmp_path / "tables")
    stops = Table(spark, f"{tables_dir}/stops")
    assert load_single_schedule(spark, source_dir, tables_dir) == {"stops": 2}
    assert collect_rows(stops.read()) == [('A "B"', "007", 0.5), ("C", "7", 1.0)]
    load_single_schedule(
        spark,
        source_dir,
        tables_dir,
        schemas={"stops": "stop_id string, stop_lat double"},
    )
    assert collect_rows(stops.read()) == [("007", None), ("7", None)]
    assert load_single_schedule(
        spark, _write(tmp_path / "next", {"stops.txt": ""}), tables_dir
    ) == {"stops": 0}


def test_incremental_history_merge_is_complete_and_idempotent(spark, odd_dir, tmp_path):
    files_df = read_input(spark, odd_dir, "schedule_files")
    for release_filter in (
        "release_id <= 1",
        "release_id = 2",
        "release_id > 2",
        "true",
    ):
        history = merge_stop_history(files_df.filter(release_filter), str(tmp_path))
    assert_matches_sql(history.read(), schedule_sql.STOPS_HISTORY_MERGE, odd_dir)


def test_rejected_stops_are_quarantined_with_raw_line(spark, tmp_path):
    content = "stop_id,stop_lat,stop_lon\n007,1,2\n008,north,2"
    files_df = make_df(spark, [(1, "a", 1, "stops.txt", content)], "schedule_files")
    for _ in range(2):
        stops, quarantine = load_stops(files_df, str(tmp_path))
    assert collect_values(stops.read(), "stop_id") == ["007"]
    assert collect_rows(quarantine.read(), "line", "reject_reason") == [
        ("008,north,2", "bad_coordinate")
    ]


def test_reloading_zones_with_new_ids_adds_no_duplicates(spark, metro, tmp_path):
    for id_offset in (0, 100):
        zone_rows = [
            (zone_id + id_offset, *rest) for zone_id, *rest in metro.multiplier_zones
        ]
        zones, quarantine = load_zones(
            make_df(spark, zone_rows, "multiplier_zones"), str(tmp_path)
        )
    assert collect_values(zones.read(), "zone_id") == [1, 3, 4, 5, 6, 7, 8]
    assert collect_values(quarantine.read(), "zone_id") == [9, 10, 11, 12, 13]
