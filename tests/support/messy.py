"""Generate a small dataset with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the deliberately corrupted payloads and text.
"""

import csv
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from lateline.sources.schemas import REQUIRED_COLUMNS, WEEKDAYS
from tests.support import wire
from tests.support.builders import (
    add_file,
    format_gtfs_time,
    make_csv_text,
    make_download,
    make_response,
    make_watch,
    make_zip,
)

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
STATIONS = ["001", "002", "003", "004", "005", "06", "", "\uff5e", "\U0001f686"]
TRIPS = [*(f"T{n}" for n in range(1, 13)), "9", "10", "", "\uff5e", "\U0001f686"]
ROUTES = ["R1", "R2", "R3", "R4", "R5"]
NAMES = [
    "Alpha",
    "Bravo",
    "Céleste",
    "Ce\u0301leste",
    'Off, "Line"',
    "Two\nlines",
    "NA",
    "%s {}",
]
LONG_NAME = "🚉 Far" * 450
INVALID_TIMES = [
    None,
    "",
    " 07:00:00",
    "07:00:00\n",
    "7:60:00",
    "07:00",
    "100:00:00",
    "٠٧:00:00",
]
EDGE_CASE_TIMES = ["7:5:9", "23:59:59", "24:00:00", "99:59:59", "02:30:00", "0:0:0"]
EDGE_CASE_SEQUENCES = [
    None,
    "",
    "02",
    "2",
    "-1",
    "1.0",
    "999999999",
    "1234567890",
    "3\n",
]
INVALID_DATES = [
    None,
    "",
    "2024-03-25",
    "20240230",
    "00000101",
    "2024325",
    "20240325 ",
    "a/b=c%",
]
DELAYS = [0, 0, 0, 30, -30, -61, 60, 119, 120, 120, 180, 300, 300, 600]
EXTREME_DELAYS = [3600, 3601, -3600, 86400, 2**31 - 1, -(2**31)]
# Timestamps near both DST transitions and around the bounds of the valid range.
EPOCH_SECONDS = [0, 1, 1711848600, 1729989000, 4 * 10**9, 4 * 10**9 + 1, 2**62, -5]
# Dates around the training cutoff and the start and end of DST.
DAYS = [datetime(2024, 3, day, tzinfo=UTC) for day in (11, 17, 18, 24, 25, 26, 27, 31)]
DAYS.append(datetime(2024, 10, 27, tzinfo=UTC))


class MessyDataGenerator:
    """Generate reproducible input tables from a random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.paths = {
            trip: self.random.choices(STATIONS, k=self.upto(7)) for trip in TRIPS
        }
        self.timetable = self.make_timetable()

    def upto(self, n: int) -> int:
        return self.random.randint(0, n)

    def pick(self, values):
        return self.random.choice(values)

    def mostly(self, default, alternatives, rate: float = 0.1):
        return self.pick(alternatives) if self.random.random() < rate else default

    def feed(self) -> str:
        return self.pick(["a", "a", "B", "c", "ä", "e", "f", "g"])

    def stop(self, station: str) -> str | None:
        return self.mostly(
            station + self.pick(["", ":0:1", ":0:2"]), [None, "nowhere"], 0.06
        )

    def instant(self) -> datetime:
        minutes = self.pick([30, 360, 360, 360, 1350]) + self.pick(
            [0, 15, 20, 30, 45, 60, 90]
        )
        return self.pick(DAYS) + timedelta(
            minutes=minutes, microseconds=self.mostly(0, [1, -1])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = list(rows)
        for row in self.random.sample(rows, len(rows) // 8):
            rows.insert(self.upto(len(rows)), row)
        return rows

    def make_timetable(self) -> dict[str, list[dict]]:
        lines = zip(
            [*ROUTES, "R1", "R4", None],
            ["S1", "S1", "S2", None, "s1", "S2", "S1", "S1"],
        )
        routes = [
            {"route_id": route, "route_short_name": line} for route, line in lines
        ]
        trips = [
            {
                "trip_id": trip,
                "route_id": self.mostly(self.pick(ROUTES), [None, "unknown"]),
                "service_id": self.mostly("daily", [None, "sunday"], 0.2),
                "direction_id": self.mostly("0", [None, "1"], 0.2),
            }
            for trip in [*TRIPS[1:], "x:T1", None, "T2", "T3"]
        ]
        stops = [
            {
                "stop_id": self.stop(station),
                "stop_name": self.mostly(name, [None, *NAMES], 0.15),
            }
            for station, name in [
                *zip(STATIONS, [*NAMES, LONG_NAME]),
                ("alone", "Alone"),
            ]
            for _ in range(1 + self.upto(2))
        ]
        stop_times = []
        for trip, path in [
            *self.paths.items(),
            ("x:T1", ["island", "reef"]),
            (None, STATIONS[:3]),
        ]:
            seconds = 7 * 3600 + 180 * (self.upto(14) - 2)
            for index, station in enumerate(path):
                seconds += self.pick([0, 180, 180, 360, 1620, -180])
                arrival, departure = (
                    self.mostly(
                        format_gtfs_time(seconds + dwell_s),
                        INVALID_TIMES + EDGE_CASE_TIMES,
                        0.15,
                    )
                    for dwell_s in (0, self.pick([0, 0, 180, -1]))
                )
                stop_times.append(
                    {
                        "trip_id": trip,
                        "stop_id": self.stop(station),
                        "arrival_time": arrival,
                        "departure_time": departure,
                        "stop_sequence": self.mostly(
                            str(2 * index), EDGE_CASE_SEQUENCES, 0.2
                        ),
                    }
                )
        tables = {
            "routes": routes,
            "trips": trips,
            "stops": stops,
            "stop_times": stop_times,
        }
        feed_by_trip = {trip: self.feed() for trip in TRIPS}
        return {
            name: [
                {
                    **row,
                    "src_pos": 3 * index - 5,
                    "feed_id": feed_by_trip.get(row.get("trip_id"), "base"),
                }
                for index, row in enumerate(self.with_copies(rows))
            ]
            for name, rows in tables.items()
        }

    def event(self) -> dict | None:
        delay = self.mostly(
            self.pick(DELAYS), [None, None, None, *EXTREME_DELAYS], 0.12
        )
        time = self.mostly(None, EPOCH_SECONDS)
        return self.mostly({"delay": delay, "time": time}, [None])

    def entity(self, timestamp: datetime) -> dict:
        trip = self.pick(TRIPS)
        trip_descriptor = {
            "trip_id": self.mostly(
                self.pick(["", "rt:", "a:b:"]) + trip, [None, "ghost", "rt:"]
            ),
            "start_date": self.mostly(f"{timestamp:%Y%m%d}", INVALID_DATES),
            "schedule_relationship": self.pick([None, 0, 0, 1, 3, 7]),
        }
        updates = [
            {
                "stop_id": self.stop(self.mostly(station, STATIONS)),
                "stop_sequence": self.mostly(2 * index, [None, 1, 2], 0.2),
                "schedule_relationship": self.pick([None, 0, 1, 2, 9]),
                "arrival": self.event(),
                "departure": self.event(),
            }
            for index, station in enumerate(self.paths[trip])
            if self.mostly(True, [False], 0.2)
        ]
        trip_update = {
            "trip": self.mostly(trip_descriptor, [None], 0.03),
            "stop_time_update": updates,
        }
        return {"id": "e", "trip_update": self.mostly(trip_update, [None], 0.05)}

    def stop_updates(self) -> list[dict]:
        rows = []
        for snapshot_id in self.random.sample(range(-5, 200), 90):
            timestamp = self.instant()
            snapshot = {
                "snapshot_id": snapshot_id,
                "feed_id": self.feed(),
                "captured_at": timestamp,
            }
            for entity_pos in range(self.upto(12)):
                trip_update = self.entity(timestamp)["trip_update"] or {}
                for update_pos, stop_update in enumerate(
                    trip_update.get("stop_time_update", [])
                ):
                    metadata = {
                        "entity_pos": entity_pos,
                        "update_pos": update_pos,
                        "received_at": timestamp,
                    }
                    row = {
                        **snapshot,
                        **metadata,
                        **(trip_update["trip"] or {}),
                        **stop_update,
                    }
                    rows.append({**row, "schedule_relationship": None})
        return self.with_copies(rows)

    def responses(self) -> list[dict]:
        rows = []
        stale_body = wire.encode({"entity": [self.entity(DAYS[0])]})
        for snapshot_id in self.random.sample(range(1000, 1200), 110):
            timestamp = self.instant()
            body = wire.encode(
                {"entity": [self.entity(timestamp) for _ in range(self.upto(6))]}
            )
            invalid_utf8_body = wire.encode({"entity": [{"id": b"\xff"}]})
            edge_case_bodies = [
                None,
                b"",
                body[:-1],
                b"<html>",
                invalid_utf8_body,
                body + b"\xf8\x01\x07",
            ]
            rows.append(
                make_response(
                    snapshot_id,
                    self.mostly(
                        self.mostly(body, [stale_body], 0.3), edge_case_bodies, 0.2
                    ),
                    timestamp,
                    feed_id=self.pick(["a", "a", "a", self.feed(), "silent"]),
                    http_status=self.mostly(200, [None, 304, 399, 400, 503], 0.15),
                    received_at=timestamp
                    + timedelta(seconds=self.pick([3, 900, 900.000001])),
                )
            )
        return self.with_copies(rows)

    def archive(self, feed_id: str) -> bytes | None:
        files = {}
        for name, required_columns in REQUIRED_COLUMNS.items():
            edits = [
                {"stop_name": "Bravo"},
                {"stop_name": None},
                {"arrival_time": "07:07:07"},
            ]
            rows = [
                row | self.mostly({}, edits)
                for row in self.timetable[name]
                if self.random.random()
                < (0.95 if row["feed_id"] in (feed_id, "base") else 0.4)
            ]
            columns = self.random.sample(
                [*required_columns, "extra"], len(required_columns) + 1
            )
            line_ending = self.pick(["\n", "\r\n"])
            quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            rows = self.mostly(rows, [[]], 0.05)
            text = make_csv_text(
                columns, rows, lineterminator=line_ending, quoting=quoting
            )
            byte_order_mark = self.pick(["", "\ufeff"])
            files[f"{name}.txt"] = (
                byte_order_mark + text + self.pick(["", line_ending, "short"])
            )
        invalid_archives = [
            None,
            b"<html>",
            make_zip(files)[:-30],
            make_zip({f"export/{name}": text for name, text in files.items()}),
            make_zip(files | {"stops.txt": "stop_id,Stop_Name\n"}),
            make_zip(files | {"trips.txt": b"trip_id,route_id\n\xe9,R1\n"}),
            make_zip(files | {"routes.txt": ""}),
        ]
        return self.mostly(
            make_zip(files | self.pick([{}, {"notes.txt": "x"}])), invalid_archives, 0.3
        )

    def calendars(self) -> dict[str, list[dict]]:
        def make_service_key() -> dict:
            service_id = self.mostly("daily", [None, "sunday"], 0.3)
            return {"feed_id": self.feed(), "service_id": service_id}

        def pick_date(days: list[datetime]) -> str | None:
            return self.mostly(f"{self.pick(days):%Y%m%d}", INVALID_DATES)

        weekly_patterns = [
            make_service_key()
            | {
                weekday: self.mostly("1", ["0", " 1", None], 0.3)
                for weekday in WEEKDAYS
            }
            | {"start_date": pick_date(DAYS[:3]), "end_date": pick_date(DAYS[1:])}
            for _ in range(30)
        ]
        exceptions = [
            make_service_key()
            | {
                "date": pick_date(DAYS),
                "exception_type": self.pick(["1", "2", "3", None]),
            }
            for _ in range(90)
        ]
        return {
            name: [row | {"src_pos": index} for index, row in enumerate(rows)]
            for name, rows in (
                ("calendar", weekly_patterns),
                ("calendar_dates", exceptions),
            )
        }

    def incidents(self) -> dict[str, list[dict]]:
        def make_incident(incident_id: int) -> dict:
            start = self.instant()
            duration = timedelta(
                minutes=self.pick([-15, 0, 15, 60, 600, 10_000, 10**8])
            )
            stations = self.random.choices([*STATIONS, None], k=self.upto(4))
            return {
                "incident_id": incident_id,
                "feed_id": self.feed(),
                "line_name": self.mostly(self.pick(["S1", "S2"]), [None, "s1"]),
                "station_ids": self.mostly(stations, [None, [], [None]], 0.3),
                "started_at": self.mostly(start, [None]),
                "ended_at": self.mostly(start + duration, [None, self.instant()], 0.3),
                "cause": self.pick([None, "Signal fault"]),
            }

        rows = list(map(make_incident, self.random.sample(range(100), 70)))
        duplicates = [
            row | {"incident_id": -1 - row["incident_id"]} for row in rows[::4]
        ]
        return {"incident_log": rows + duplicates}

    def tables(self) -> dict[str, list[dict]]:
        downloads = []
        for archive_id in self.random.sample(range(100), 30):
            feed_id = self.mostly(self.feed(), ["new"])
            timestamp = self.mostly(self.instant(), DAYS[:1], 0.3)
            row = make_download(
                archive_id, self.archive(feed_id), timestamp, feed_id=feed_id
            )
            downloads.append(row | self.mostly({}, [{"content_length": None}], 0.15))
        latest_by_feed = {
            row["feed_id"]: row
            for row in sorted(downloads, key=lambda r: r["fetched_at"])
        }
        sizes = {
            feed: self.pick([row["content_length"] or 0, 7])
            for feed, row in latest_by_feed.items()
        }
        stored_archives = [
            {"feed_id": feed_id, "stored_length": size, "stored_at": DAYS[0]}
            for feed_id, size in [*list(sizes.items())[2:], ("gone", 5)]
        ]
        watches = [
            make_watch("S1", *NAMES[:3], *NAMES[4:], LONG_NAME, watch_id=1),
            make_watch("S1", "Bravo", "Alpha", "Bravo", None, "Alone", watch_id=2),
            make_watch("S2", *NAMES, "alpha", "Bravö", "🚉", "", watch_id=-3),
            make_watch("none", "Alpha", watch_id=4),
            make_watch("S2", watch_id=5),
        ]
        return self.timetable | {
            "line_watches": watches,
            "feed_archives": downloads,
            "stored_archives": stored_archives,
            "rt_responses": self.responses(),
            "stop_updates": self.stop_updates(),
        }


def write_messy_tables(data_dir: Path, seed: int) -> str:
    """Generate the tables for `seed` and write each in random row order across two files."""
    generator = MessyDataGenerator(seed)
    tables = (
        generator.tables()
        | MessyDataGenerator(seed).calendars()
        | MessyDataGenerator(seed).incidents()
    )
    for name, rows in tables.items():
        shuffled = generator.random.sample(rows, len(rows))
        add_file(data_dir, name, shuffled[::2])
        add_file(data_dir, name, shuffled[1::2])
    return str(data_dir)
