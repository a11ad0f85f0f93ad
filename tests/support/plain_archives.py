"""Row-by-row reference implementations of the timetable archive jobs."""

import io
import re
import zipfile
from collections import defaultdict
from functools import cache
from itertools import groupby

from lateline.sources.schemas import REQUIRED_COLUMNS
from tests.support.builders import read_rows

_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n)')
_RECORD_COLUMNS = list(dict.fromkeys(sum(REQUIRED_COLUMNS.values(), ())))


def _parse_csv(text: str) -> list[list[str]]:
    records, fields = [], []
    for match in _CSV_FIELD_PATTERN.finditer(text + "\n"):
        quoted, unquoted, delimiter = match.groups()
        fields.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != ",":
            if len(fields) > 1 or unquoted != "":
                records.append(fields)
            fields = []
    return records


def _try_open_zip(body: bytes | None) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(body or b""))
    except zipfile.BadZipFile:
        return None


def _read_archive_tables(archive: zipfile.ZipFile) -> dict[str, list[dict]] | None:
    tables = {}
    for name, required in REQUIRED_COLUMNS.items():
        try:
            header, *records = _parse_csv(
                archive.read(f"{name}.txt").decode("utf-8-sig")
            )
        except (KeyError, ValueError):
            return None
        if not set(required) <= set(header):
            return None
        tables[name] = [
            {"src_pos": row_no}
            | {c: dict(zip(header, record)).get(c) or None for c in required}
            for row_no, record in enumerate(records, start=1)
        ]
    return tables


@cache
def downloads(data_dir: str) -> list[dict]:
    """Return the downloads, oldest first, with their `zip` and `tables` (None if unparseable)."""
    rows = read_rows(data_dir, "feed_archives")
    for row in rows:
        row["zip"] = _try_open_zip(row["content"])
        row["tables"] = _read_archive_tables(row["zip"]) if row["zip"] else None
        row["problem"] = (
            None if row["tables"] else "incomplete" if row["zip"] else "unreadable"
        )
    return sorted(rows, key=lambda row: (row["fetched_at"], row["archive_id"]))


def editions(data_dir: str) -> dict[str, list[dict]]:
    """Return each feed's valid downloads, oldest first."""
    by_feed = defaultdict(list)
    for row in downloads(data_dir):
        if row["tables"]:
            by_feed[row["feed_id"]].append(row)
    return by_feed


def read_stored_tables(data_dir: str) -> dict[str, dict[str, list[dict]]]:
    """Read the four stored timetable tables, grouped by feed and ordered by `src_pos`."""
    stored = defaultdict(lambda: {name: [] for name in REQUIRED_COLUMNS})
    for name in REQUIRED_COLUMNS:
        for row in sorted(read_rows(data_dir, name), key=lambda row: row["src_pos"]):
            stored[row["feed_id"]][name].append(row)
    return stored


def get_refreshed_feeds(data_dir: str) -> dict[str, dict]:
    """Return each feed's `status`, `size` and `tables` after a refresh, ordered by feed ID."""
    sizes = {
        row["feed_id"]: row["stored_length"]
        for row in read_rows(data_dir, "stored_archives")
    }
    latest_by_feed = {row["feed_id"]: row for row in downloads(data_dir)}
    stored = read_stored_tables(data_dir)
    feeds = {}
    for feed_id in sorted({*sizes, *latest_by_feed, *stored}):
        feed = feeds[feed_id] = {"size": sizes.get(feed_id), "tables": stored[feed_id]}
        if (latest := latest_by_feed.get(feed_id)) is None:
            feed["status"] = "no_download"
        elif (latest["content_length"] or 0) == feed["size"]:
            feed["status"] = "unchanged"
        elif latest["problem"]:
            feed["status"] = latest["problem"]
        else:
            feed.update(
                status="loaded", size=len(latest["content"]), tables=latest["tables"]
            )
    return feeds


def feed_completeness(data_dir):
    for row in downloads(data_dir):
        members = sorted(set(row["zip"].namelist())) if row["zip"] else []
        missing = sorted({f"{name}.txt" for name in REQUIRED_COLUMNS} - set(members))
        yield row["archive_id"], row["feed_id"], bool(
            row["zip"]
        ), members, missing, not missing


def rejected_archives(data_dir):
    for row in downloads(data_dir):
        if row["problem"]:
            size = None if row["content"] is None else len(row["content"])
            yield row["archive_id"], row["feed_id"], row["fetched_at"], size, row[
                "problem"
            ]


def ingest_archives(data_dir):
    for row in downloads(data_dir):
        for name, records in (row["tables"] or {}).items():
            for record in records:
                values = map(record.get, _RECORD_COLUMNS)
                yield row["archive_id"], row["feed_id"], f"{name}.txt", record[
                    "src_pos"
                ], *values


def timetable_refresh(data_dir):
    for feed_id, feed in get_refreshed_feeds(data_dir).items():
        yield feed_id, feed["status"], *map(len, feed["tables"].values()), feed["size"]


def timetable_notices(data_dir):
    stored = read_stored_tables(data_dir)
    refreshed = get_refreshed_feeds(data_dir)
    latest_archive_ids = {
        row["feed_id"]: row["archive_id"] for row in downloads(data_dir)
    }
    watches = read_rows(data_dir, "line_watches")
    for feed_id in {
        *refreshed,
        *(row["feed_id"] for row in read_rows(data_dir, "rt_responses")),
    }:
        feed = refreshed.get(feed_id, {"status": None, "tables": stored[feed_id]})
        complete = all(
            feed["tables"][name] for name in ("routes", "trips", "stop_times")
        )
        failed = feed["status"] in ("unreadable", "incomplete")
        routes = stored[feed_id]["routes"] + feed["tables"]["routes"]
        lines = {route["route_short_name"] for route in routes}
        affected = sorted(
            watch["watch_id"] for watch in watches if watch["line_name"] in lines
        )
        if failed or not complete:
            problem = feed["status"] if failed else "no_timetable"
            yield feed_id, problem, complete, latest_archive_ids.get(feed_id), affected


def stream_timetable_editions(data_dir):
    for feed_id, (*_, row) in editions(data_dir).items():
        yield feed_id, row["archive_id"], row["fetched_at"], *map(
            len, row["tables"].values()
        )


def timetable_diff(data_dir):
    latest_by_feed = {feed_id: rows[-1] for feed_id, rows in editions(data_dir).items()}
    trips = defaultdict(lambda: ([], []))
    for call in sorted(
        read_rows(data_dir, "stop_times"), key=lambda row: row["src_pos"]
    ):
        trips[call["feed_id"], call["trip_id"]][0].append(call)
    for feed_id, row in latest_by_feed.items():
        for call in row["tables"]["stop_times"]:
            trips[feed_id, call["trip_id"]][1].append(call)
    for (feed_id, trip_id), (old, new) in trips.items():
        changed_columns = {
            column
            for column in ("stop_id", "arrival_time", "departure_time")
            if [call[column] for call in old] != [call[column] for call in new]
        }
        if feed_id in latest_by_feed and trip_id is not None and changed_columns:
            update_type = "rerouted" if "stop_id" in changed_columns else "retimed"
            change_type = "added" if not old else "removed" if not new else update_type
            yield feed_id, trip_id, change_type, len(old), len(new)


def stop_name_history(data_dir):
    for feed_id, rows in editions(data_dir).items():
        times = [row["fetched_at"] for row in rows] + [None]
        name_lookups = [
            {
                stop["stop_id"]: [stop["stop_name"]]
                for stop in reversed(row["tables"]["stops"])
            }
            for row in rows
        ]
        for stop_id in set().union(*name_lookups) - {None}:
            start = version_no = 0
            for entry, group in groupby(lookup.get(stop_id) for lookup in name_lookups):
                end = start + len(list(group))
                if entry:
                    version_no += 1
                    yield feed_id, stop_id, version_no, entry[0], times[start], times[
                        end
                    ]
                start = end
