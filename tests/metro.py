"""Synthetic test dataset for a small two-line metro. Invalid rows are intentional.

Besides normal traffic, the tables contain nulls, duplicates, boundary values and hot keys: one train sends
a third of the reports, many reports share the terminal's coordinates, and one arrives as a burst of duplicates.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.feed_bytes import Vehicle, encode_feed_message
from tests.frames import SCHEMAS, Report, make_arrow_table, at, make_report

HUB = (41.2, -38.4)
STATIONS = {
    "HUB": HUB,
    **{f"E{n}": (41.2, round(-38.4 + 0.005 * n, 6)) for n in range(1, 6)},
    **{
        f"N{n}": (round(41.2 + 0.004 * n, 6), round(-38.4 + 0.0004 * n * n, 6))
        for n in range(1, 6)
    },
}
_EAST, _NORTH = (["HUB", *(f"{route_id}{n}" for n in range(1, 6))] for route_id in "EN")
LINES = {"E.out": _EAST, "N.out": _NORTH, "E.in": _EAST[::-1], "N.in": _NORTH[::-1]}

_STOPS_HEADER = "stop_id,stop_name,stop_lat,stop_lon"


class Snapshot(NamedTuple):
    """A polled feed response, with the expected ``entities`` and ``header_time`` if it is decodable."""

    snapshot_id: int
    poll_id: int
    feed_name: str
    fetched_at: datetime
    status_code: int | None
    content: bytes | None
    entities: list[Vehicle | None] | None = None
    header_time: int | None = None


def get_platform_id(station: str, line: str) -> str:
    return "HUB.T" if station == "HUB" else f"{station}.{line[2:]}"


class MetroDataset:
    """Test rows for every input table, exposed as attributes named after the tables."""

    def __init__(self) -> None:
        self._random = random.Random(7)
        self.line_of_train = {f"T{n:02}": list(LINES)[n % 4] for n in range(28)}
        self.staged_positions = self._staged_positions()
        self.topic_messages = list(self._topic_messages())
        self.backlog_records = list(self._backlog_records())
        self.snapshots = list(self._snapshots())
        self.feed_snapshots = [snapshot[:6] for snapshot in self.snapshots]
        self.schedule_files = [
            (100 - n, *file) for n, file in enumerate(_schedule_files())
        ]
        self.stops = list(_stops())
        self.shapes = list(_shapes())
        self.trips = list(self._trips())
        self.routes = [
            ("E", "East", "FF0000"),
            ("E", "Dawn", None),
            ("N", None, "00FF00"),
            ("7", "Seven", None),
            ("07", "Oh-seven", None),
            (None, "Nameless", None),
        ]
        self.transfers = [
            ("E1", "N1", 2, 60),
            ("E1", "N1", 2, 90),
            ("N1", "E1", None, None),
            ("HUB", "E1", 2, -5),
            ("N2", "HUB", 0, 1700),
            ("HUB", "HUB", 2, 0),
            ("E2", "N2", 3, 10),
            ("E5", "nowhere", 2, 10),
            (None, "E3", 2, 10),
        ]
        self.multiplier_zones = [(n + 1, *zone) for n, zone in enumerate(_zones())]
        outages = [
            (100, 130),
            (100, 130),
            (130, 200),
            (150, 160),
            (900, 2500),
            (1000, 1030),
            (2600, None),
        ]
        outages += [(2700, 2700), (2800, 2750), (-900, -800), (3300, 10**9)]
        outages += [(start, start + 4) for start in range(300, 800, 3)]
        self.sink_outages = [
            (n, at(start), end and at(end)) for n, (start, end) in enumerate(outages)
        ]

    def write(self, output_dir: Path, with_rows: bool = True) -> str:
        for name in SCHEMAS:
            pq.write_table(
                make_arrow_table(getattr(self, name) if with_rows else [], name),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)

    def _run(
        self, train_id: str, line: str, departure: int, every: int, has_fix: bool
    ) -> Iterator[Report]:
        """Generate reports for one trip, with a one-minute dwell time and one minute between stations."""
        stations = LINES[line]
        for elapsed in range(0, 120 * len(stations) - 60, every):
            leg, leg_elapsed = divmod(elapsed, 120)
            is_moving = leg_elapsed >= 60
            lat, lon = STATIONS[stations[leg + is_moving]]
            if has_fix:
                (from_lat, from_lon), fraction = (
                    STATIONS[stations[leg]],
                    max(0, leg_elapsed - 60) / 60,
                )
                lat = round(
                    from_lat
                    + (lat - from_lat) * fraction
                    + self._random.gauss(0, 0.0002),
                    6,
                )
                lon = round(
                    from_lon
                    + (lon - from_lon) * fraction
                    + self._random.gauss(0, 0.0002),
                    6,
                )
            event_time = departure + elapsed + self._random.randrange(every // 3 + 1)
            delay = self._random.choice(
                [1, 2, 2.5, 3, 4] * 6 + [120, 200, 600, 700, -200]
            )
            status = "IN_TRANSIT_TO" if is_moving else "STOPPED_AT"
            stop_id = get_platform_id(stations[leg + is_moving], line)
            yield Report(
                0,
                at(event_time + delay),
                train_id,
                line[0],
                status,
                stop_id,
                at(event_time),
                lat,
                lon,
            )

    def _staged_positions(self) -> list[Report]:
        rows = []
        for n, (train_id, line) in enumerate(self.line_of_train.items()):
            rows += self._run(train_id, line, 110 * n, every=30, has_fix=n % 3 == 0)
        rows += [
            row._replace(arrived_at=row.arrived_at + timedelta(seconds=2))
            for row in rows[::4]
        ]
        for trip_index in range(6):
            rows += self._run(
                "HOT",
                ("N.out", "N.in")[trip_index % 2],
                660 * trip_index,
                every=7,
                has_fix=True,
            )
        rows += [make_report(0, 2390, "BURST", current_stop_id="HUB.T")] * 130
        rows += _edge_case_reports()
        self._random.shuffle(rows)
        # Sequence numbers do not follow arrival order; they only break ties between equal arrival times.
        return [row._replace(seq=3 * n - 50) for n, row in enumerate(rows)]

    def _topic_messages(self) -> Iterator[tuple]:
        payloads = []
        for row in self.staged_positions[::2]:
            if all(
                value is None or math.isfinite(value)
                for value in (row.final_lat, row.final_lon)
            ):
                uses_stop_coords = (row.final_lat, row.final_lon) in STATIONS.values()
                lat, lon = (
                    (0.0, 0.0) if uses_stop_coords else (row.final_lat, row.final_lon)
                )
                epoch_seconds = row.event_timestamp and int(
                    row.event_timestamp.timestamp()
                )
                string_fields = {
                    name: getattr(row, name) for name in Report._fields[2:6]
                }
                message = string_fields | {
                    "latitude": lat,
                    "longitude": lon,
                    "timestamp": epoch_seconds,
                }
                payloads.append(
                    (row.arrived_at, json.dumps(message, ensure_ascii=False).encode())
                )
        payloads += [
            (at(3900 + n), value)
            for n, value in enumerate(_edge_case_messages(int(at(3900).timestamp())))
        ]
        offsets = [10, 0, 2**40]
        for message_id, (published_at, value) in enumerate(payloads):
            partition = self._random.choice([0, 0, 0, 1, 2])
            offsets[partition] += self._random.choice([1] * 30 + [2, 500])
            yield message_id, partition, offsets[partition], published_at, value

    def _backlog_records(self) -> Iterator[tuple]:
        finite_lat_rows = [
            row
            for row in self.staged_positions
            if row.final_lat and math.isfinite(row.final_lat)
        ]
        eligible_rows = [
            row
            for row in finite_lat_rows
            if row.event_timestamp and row.final_lon and math.isfinite(row.final_lon)
        ]
        payloads = []
        for n, row in enumerate(eligible_rows[:220]):
            row = row if n % 4 == 0 else row._replace(train_id=f"LOST{n % 5}")
            tz = (UTC, timezone(timedelta(hours=5, minutes=30)))[n % 2]
            timestamp = (
                row.event_timestamp.astimezone(tz)
                .isoformat()
                .replace("+00:00", ("", "Z", "+00:00")[n % 3])
            )
            payload = json.dumps(
                dict(zip(Report._fields[2:], row[2:])) | {"event_timestamp": timestamp}
            )
            payloads += [(row.arrived_at, payload)] * (2 if n % 7 == 0 else 1)
        wrong_type_payload = (
            '{"event_timestamp": "2026-03-29 00:00:00", "final_lat": "n"}'
        )
        invalid_payloads = [
            '{"train_id": "cut',
            "",
            "[]",
            "{}",
            "{}",
            wrong_type_payload,
        ]
        payloads += [(at(500), payload) for payload in invalid_payloads]
        for n, (diverted_at, payload) in enumerate(payloads):
            yield 1000 - n, n // 20, diverted_at, payload

    def _snapshots(self) -> Iterator[Snapshot]:
        last_valid_by_feed: dict[str, Snapshot] = {}
        for n in range(330):
            poll_id = n // 3
            feed_name = "busy" if n % 3 < 2 else ("quiet", "Quiet")[n % 2]
            fetched_at = at(5 * poll_id + 0.4)
            base = Snapshot(1000 - n, poll_id, feed_name, fetched_at, 200, None)
            now = int(fetched_at.timestamp())
            entities = list(self._entities(feed_name, poll_id, now))
            body = encode_feed_message(entities, now)
            valid_snapshot = base._replace(
                content=body, entities=entities, header_time=now
            )
            edge_cases = [
                base,
                base._replace(status_code=None),
                base._replace(status_code=503, content=body),
                base._replace(content=b"<html>Bad gateway</html>"),
                base._replace(content=body[:-3]),
                base._replace(content=b"", entities=[]),
                base._replace(
                    content=body + body, entities=entities * 2, header_time=now
                ),
            ]
            if 40 <= poll_id < 52:
                snapshot = Snapshot(*base[:4], *last_valid_by_feed[feed_name][4:])
            elif poll_id == 70 or poll_id > 107:
                snapshot = self._random.choice(edge_cases[:5])
            else:
                snapshot = (
                    self._random.choice(edge_cases)
                    if self._random.random() < 0.25
                    else valid_snapshot
                )
            if snapshot.entities:
                last_valid_by_feed[feed_name] = snapshot
            yield snapshot

    def _entities(
        self, feed_name: str, poll_id: int, now: int
    ) -> Iterator[Vehicle | None]:
        for n in range(poll_id // 20, poll_id // 20 + 2):
            stop_id = get_platform_id(LINES["E.out"][(poll_id // 12 + n) % 6], "E.out")
            lat, lon = (41.2001 + n / 1000, -38.3999) if n % 2 else (None, None)
            yield Vehicle(
                f"{feed_name}-{n}", "E", lat, lon, n % 3, stop_id, now - now % 30
            )
        edge_cases = [
            None,
            Vehicle(),
            Vehicle("twice", "E", stop_id="TWICE", timestamp=0),
            Vehicle("half", "E", latitude=41.2004, status=9, stop_id="HUB.T"),
            Vehicle("far too long", "route name over ten", stop_id="HUB.T"),
            Vehicle(
                f"{feed_name}-{poll_id // 20}",
                "E",
                stop_id="E5.out",
                timestamp=1000 * now,
            ),
            Vehicle("Zürich", stop_id="nowhere"),
        ]
        yield from self._random.sample(edge_cases, self._random.randrange(3))

    def _trips(self) -> Iterator[tuple]:
        for train_id, line in list(self.line_of_train.items())[:20]:
            yield train_id, line[0], "Weekday", LINES[line][-1], int(
                line.endswith("in")
            ), line
        yield from [
            ("T01", "E", "Sunday", "Another", None, "no such shape"),
            ("T02", "E", "Weekday", "HUB", 1, "E.in"),
            ("HOT", "N", None, None, None, "N.out"),
            ("BURST", "ghost route", None, None, 0, "one point"),
            ("never seen", "7", None, None, 0, None),
            ("", "E", None, "Empty", 1, "E.out"),
            (None, None, None, None, None, "E.out"),
        ]


def _edge_case_reports() -> Iterator[Report]:
    overrides = [{name: None} for name in Report._fields[2:]] + [
        dict.fromkeys(Report._fields[2:])
    ]
    train_ids = (
        "",
        " ",
        "t00",
        "T00 ",
        "\N{FULLWIDTH TILDE}",
        "\N{METRO}",
        "é" * 100,
        "x" * 101,
    )
    overrides += [{"train_id": name} for name in train_ids]
    overrides += [{"route_id": name} for name in ("", "E ", "\N{METRO}" * 10, "r" * 11)]
    overrides += [
        {"current_status": name} for name in ("", "stopped_at", "s" * 50, "s" * 51)
    ]
    overrides += [
        {"current_stop_id": name}
        for name in ("", "7", "007", "TWICE", " hub.t", "p" * 50, "p" * 51)
    ]
    overrides += [
        {"final_lat": value} for value in (math.nan, math.inf, 91.0, 1e300, -1e300)
    ]
    overrides += [{"final_lon": value} for value in (math.nan, -math.inf, 181.0)]
    overrides += [
        {"event_timestamp": datetime(year, 1, 1, tzinfo=UTC)}
        for year in (1969, 1970, 2038, 9999)
    ]
    for n, override in enumerate(overrides):
        yield make_report(
            0, 1500 + 7 * n, f"ODD{n % 3}", current_stop_id="HUB.T"
        )._replace(**override)

    # Point pairs that straddle the antimeridian, pole or origin, are far out of range, or are exactly one radius apart.
    point_pairs = [
        ((10.0, 179.9995), (10.0, -179.9995)),
        ((89.9995, 0.0), (89.9995, 180.0)),
        ((0.0, -0.0), (-0.0, 0.0)),
        ((-0.001, -0.001), (0.0005, 0.0005)),
        ((1e15, 1e15), (1e15, 1e15)),
        ((5.0, 0.0), (5.0, 0.0027)),
    ]
    for pair in point_pairs:
        for n, (lat, lon) in enumerate(pair * 2):
            yield make_report(0, 2000 + n, f"FAR{n}", final_lat=lat, final_lon=lon)

    # A stationary train with report gaps at and just past each threshold, and a neighbour that just misses the cutoff.
    arrival_time = 0.0
    for gap in (0, 120, 180, 600, 600.000001, 299.999999, 0.000001, 0, 1800):
        arrival_time += gap
        stationary_report = make_report(
            0, arrival_time, "PARKED", current_stop_id="7", final_lat=41.3
        )
        yield stationary_report
        yield stationary_report._replace(train_id="STUCK CLOCK", event_timestamp=at(0))


def _edge_case_messages(now: int) -> Iterator[bytes | None]:
    valid_message = {
        "train_id": "M",
        "latitude": 0,
        "longitude": -0.0,
        "current_stop_id": "HUB.T",
        "timestamp": now,
    }
    overrides = [
        {"current_stop_id": stop_id}
        for stop_id in ("TWICE", "E1.out", "NO LON", "", " hub.t ", "7", None)
    ]
    overrides += [{"train_id": f"M{n}", "current_stop_id": "TWICE"} for n in range(3)]
    overrides += [
        {"latitude": 41.2001},
        {"latitude": "north"},
        {"longitude": None},
        {"remark": "x" * 20_000},
    ]
    overrides += [
        {"longitude": -38.4, "current_stop_id": "NO LON"},
        {"route_id": 7},
        {"Route_ID": "E"},
    ]
    overrides += [
        {"timestamp": value}
        for value in (-1, 0, 1000 * now, now + 0.5, str(now), 2**64)
    ]
    for override in overrides:
        yield json.dumps(valid_message | override).encode()
    valid_payload = json.dumps(valid_message).encode()
    yield from (
        None,
        b"",
        valid_payload[:-1],
        valid_payload + valid_payload,
        b"[" + valid_payload + b"]",
    )
    yield from (b"null", b"17", b'{"train_id": "\xff"}', b"{}")


def _stops() -> Iterator[tuple]:
    for station, point in STATIONS.items():
        yield station, f"{station} Street", *point, 1, None
        for stop_id in {
            get_platform_id(station, line): None
            for line, stations in LINES.items()
            if station in stations
        }:
            yield stop_id, f"{station} Street", *point, 0, station
    yield from [
        ("E1.out", "E1 Street", *STATIONS["E1"], 0, "E1"),
        ("TWICE", "Here", 41.2002, -38.4002, None, "E1"),
        ("TWICE", "There", 41.25, -38.45, None, "HUB"),
        ("A HUB", "On the hub's point", *HUB, 1, None),
        ("NO LON", None, 41.2, None, 1, None),
        ("7", "", 41.3, -38.4, 2, "lost parent"),
        ("007", " Praça \N{METRO} " + "x" * 40_000, 0.1 + 0.2, -0.0, 2, "N5"),
        (None, "Nameless", 41.21, -38.41, 1, "HUB"),
    ]


def _shapes() -> Iterator[tuple]:
    for line, stations in LINES.items():
        # One line has far more shape points than the others.
        steps = 40 if line == "N.out" else 2
        for leg, (start, end) in enumerate(zip(stations, stations[1:])):
            for step in range(steps + (end == stations[-1])):
                point = (
                    a + (b - a) * step / steps
                    for a, b in zip(STATIONS[start], STATIONS[end])
                )
                yield line, 10 * (leg * steps + step), *point
    yield from [
        ("E.out", 0, *HUB),
        ("E.out", 30, 41.1995, -38.3925),
        ("E.out", None, 50.0, 50.0),
        ("E.out", 35, math.nan, -38.39),
        ("E.out", 36, 41.2, None),
        ("N.in", 9999, 41.5, -38.1),
        ("E.in", 9999, -60.0, 170.0),
        ("one point", 1, 41.0, -38.0),
        (None, 1, 41.0, -38.0),
    ]


def _zones() -> list[tuple]:
    core_wkt = "POLYGON((-38.402 41.198, -38.39 41.198, -38.39 41.208, -38.402 41.208, -38.402 41.198))"
    shell = "(-38.393 41.19, -38.393 41.21, -38.37 41.21, -38.37 41.19, -38.393 41.19)"
    hole = (
        "(-38.387 41.197, -38.38 41.197, -38.38 41.203, -38.387 41.203, -38.387 41.197)"
    )
    dart_coords = "-38.4051 41.2003, -38.3951 41.2033, -38.4013 41.2141, -38.3999 41.2047, -38.4051 41.2003"
    angles = [2 * math.pi * (step % 300) / 300 for step in range(301)]
    circle_coords = ", ".join(
        f"{-38.394 + 0.005 * math.cos(a):.7f} {41.215 + 0.005 * math.sin(a):.7f}"
        for a in angles
    )
    return [
        ("core", 3, core_wkt),
        ("core", 3, core_wkt),
        (None, None, core_wkt),
        ("ring", 5, f" polygon ( {shell} , {hole} ) "),
        ("dart", 4, f"POLYGON(({dart_coords}))"),
        ("circle", -2, f"POLYGON(({circle_coords}))"),
        ("void", 0, "POLYGON((-38.41 41.29, -38.39 41.29, -38.4 41.31, -38.41 41.29))"),
        (
            "unvisited",
            2,
            "POLYGON((-38.5 41.0, -38.49 41.0, -38.49 41.01, -38.5 41.0))",
        ),
        ("unclosed", 9, "POLYGON((-39 41, -38 41, -38 42, -39 42))"),
        ("cut off", 9, core_wkt[:-9]),
        ("a point", 9, "POINT(-38.4 41.2)"),
        ("empty", 9, ""),
        ("null", 9, None),
        ("null", 9, None),
    ]


def _schedule_files() -> list[tuple]:
    large_csv = "\n".join(
        [
            _STOPS_HEADER,
            *(f"S{n % 2100},Stop {n},{n % 95}.5,-{n % 170}" for n in range(4300)),
        ]
    )
    v1_csv = f'\N{BOM}{_STOPS_HEADER}\r\n007,"Quay, ""Old""",1.5,2\r\n\r\n7,Hill,1,2\r\n7,Again,3,4\r\nB,Gone,5,6\r\n'
    v2_csv = 'stop_lon,stop_lat,stop_id,stop_name\n2.0,1.50,007,"Quay, ""Old"""\n2,1,7,Hill Top\n'
    dirty_csv = f"{_STOPS_HEADER}\nB,Gone,5,6\n,No id,1,1\nC,Short\nD,Long,1,1,1\nE,Far,91,0\nF,Word,x,1e1\nE, Near ,+9,-0"
    return [
        ("alpha", 1, "stops.txt", v1_csv),
        ("alpha", 2, "stops.txt", v2_csv),
        (
            "alpha",
            3,
            "routes.txt",
            "route_id,route_type,sort_order\n1,3,2147483648\n02,3,\n",
        ),
        ("alpha", 5, "stops.txt", dirty_csv),
        ("alpha", 5, "agency.txt", "agency_id,Agency Name\nA,Alpha\n"),
        ("Alpha", 1, "stops.txt", v2_csv),
        ("Alpha", 2, "stops.txt", ""),
        ("Alpha", 2, "trips.txt", "trip_id,route_id\n"),
        ("beta", 7, "stops.txt", large_csv),
        ("beta", 8, "Stops.txt", "stop_id\n99999999999999999999\n"),
        ("gamma", 1, "stops.txt", "stop_name\nNo id column\n"),
        ("delta", 1, "calendar.txt", "\n\nday\nMonday"),
        *(
            (
                "daily",
                n,
                "stops.txt",
                f"{_STOPS_HEADER}\nA,Name {n // 40},1,1\nB{n % 3 // 2},,2,2",
            )
            for n in range(260)
        ),
    ]
