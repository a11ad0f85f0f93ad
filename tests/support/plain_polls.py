"""Row-by-row reference implementations of the jobs that process raw responses.

Alert messages come from running the DuckDB `delay_messages` query on the updates decoded here.
"""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from itertools import groupby, pairwise
from zoneinfo import ZoneInfo

from lateline.sources.schemas import REQUIRED_COLUMNS
from tests.support import plain_archives, wire
from tests.support.builders import make_arrow_table, read_rows
from tests.support.compare import collect_tuples, run_sql

_STOP_SCHEDULE_RELATIONSHIPS = {0: "SCHEDULED", 1: "SKIPPED", 2: "NO_DATA"}


def _decode_entities(row: dict) -> list[dict] | None:
    if (
        row["http_status"] is None
        or row["http_status"] >= 400
        or row["content"] is None
    ):
        return None
    try:
        return wire.decode(row["content"]).get("entity", [])
    except ValueError:
        return None


def _iter_updates(poll: dict):
    for entity_pos, entity in enumerate(poll["entities"] or []):
        trip_update = entity.get("trip_update", {})
        for update_pos, update in enumerate(trip_update.get("stop_time_update", [])):
            position = {"entity_pos": entity_pos, "update_pos": update_pos}
            relationship = {
                "schedule_relationship": _STOP_SCHEDULE_RELATIONSHIPS.get(
                    update.get("schedule_relationship")
                )
            }
            yield poll | position | trip_update.get("trip", {}) | update | relationship


@cache
def polls(data_dir: str) -> list[dict]:
    """Return deduplicated responses in capture order, with `failed`, `entities` and `updates`."""
    rows = {
        row["snapshot_id"]: row for row in read_rows(data_dir, "rt_responses")
    }.values()
    for row in rows:
        row["entities"] = _decode_entities(row)
        row["failed"] = row["entities"] is None
        row["updates"] = list(_iter_updates(row))
    return sorted(rows, key=lambda row: (row["captured_at"], row["snapshot_id"]))


def get_trip_id(update: dict) -> str:
    return (update.get("trip_id") or "").rpartition(":")[2]


def get_station_id(row: dict) -> str:
    return (row.get("stop_id") or "").partition(":")[0]


def get_delay(update: dict, event: str = "arrival") -> int | None:
    return (update.get(event) or {}).get("delay")


def to_local_date(timestamp: datetime) -> date:
    return timestamp.astimezone(ZoneInfo("Europe/Zurich")).date()


def _filter_late_updates(updates: list[dict]) -> list[dict]:
    return [update for update in updates if (get_delay(update) or 0) >= 120]


def _counts_to_rows(counts: dict[tuple, Counter], *names: str):
    return [
        (*key, *(counter[name] for name in names)) for key, counter in counts.items()
    ]


def decode_snapshots(data_dir):
    def to_nested_row(trip_update):
        updates = [
            (
                u.get("stop_id", ""),
                *([get_delay(u, e)] if e in u else None for e in events),
            )
            for u in trip_update.get("stop_time_update", [])
        ]
        return [trip_update.get("trip", {}).get("trip_id", "")], updates

    events = ("arrival", "departure")
    for poll in polls(data_dir):
        entities = poll["entities"] and [
            [to_nested_row(entity["trip_update"]) if "trip_update" in entity else None]
            for entity in poll["entities"]
        ]
        yield poll["snapshot_id"], poll["captured_at"], poll["failed"], entities


def flatten_updates(data_dir):
    for poll in polls(data_dir):
        for u in poll["updates"]:
            key = u["snapshot_id"], u["entity_pos"], u["update_pos"]
            delays = get_delay(u) or 0, get_delay(u, "departure") or 0
            yield *key, to_local_date(u["captured_at"]), get_trip_id(u), get_station_id(
                u
            ), *delays


def update_history(data_dir):
    return make_arrow_table(
        "stop_updates", [u for poll in polls(data_dir) for u in poll["updates"]]
    )


def screened_history(data_dir):
    """Return the clean and quarantined updates from the history plus responses not yet in it."""
    history = read_rows(data_dir, "stop_updates")
    stored_ids = {u["snapshot_id"] for u in history}
    added = [
        u
        for u in update_history(data_dir).to_pylist()
        if u["snapshot_id"] not in stored_ids
    ]
    updates = {
        (u["snapshot_id"], u["entity_pos"], u["update_pos"]): u for u in history + added
    }
    table = make_arrow_table("stop_updates", list(updates.values()))
    invalid_keys = {
        row[:3]
        for row in collect_tuples(
            run_sql("screen_updates", data_dir, stop_updates=table)
        )
    }
    return [
        table.filter([(key in invalid_keys) == is_invalid for key in updates])
        for is_invalid in (False, True)
    ]


def nightly_digest(data_dir):
    clean, _ = screened_history(data_dir)
    stations = set(collect_tuples(run_sql("watched_stations", data_dir)))
    trips = set(collect_tuples(run_sql("line_trip_ids", data_dir)))
    daily_arrivals = {}
    watch_ids = {watch_id for watch_id, _ in trips}
    for row in collect_tuples(run_sql("final_delays", data_dir, stop_updates=clean)):
        day, trip, station, _, delay_s = row[:5]
        for watch in watch_ids:
            if (watch, trip) in trips and (watch, station) in stations:
                daily_arrivals.setdefault((watch, day), []).append(
                    (-delay_s, trip, station)
                )
    for (watch_id, day), arrivals in daily_arrivals.items():
        n_runs = len({trip for _, trip, _ in arrivals})
        n_late = len(
            {trip for negated_delay_s, trip, _ in arrivals if negated_delay_s <= -120}
        )
        negated_delay_s, *worst_call = min(arrivals)
        yield watch_id, date.fromisoformat(
            day
        ), n_runs, n_late, -negated_delay_s, *worst_call


def snapshot_errors(data_dir):
    return [(poll["snapshot_id"],) for poll in polls(data_dir) if poll["failed"]]


def snapshot_status(data_dir):
    watched = set(collect_tuples(run_sql("watched_stations", data_dir)))
    for watch in read_rows(data_dir, "line_watches"):
        for poll in polls(data_dir):
            key, updates = (watch["watch_id"], poll["snapshot_id"]), poll["updates"]
            delayed = {
                get_trip_id(u)
                for u in _filter_late_updates(updates)
                if (key[0], get_station_id(u)) in watched
            }
            status = "delayed" if delayed else "no_delays" if updates else "no_updates"
            summary = status, len(updates), len(delayed)
            outcome = ("error", None, None) if poll["failed"] else summary
            yield *key, *outcome


def quiet_schedule_preview(data_dir):
    no_alert_counts = Counter(
        row[0] for row in snapshot_status(data_dir) if row[2].startswith("no_")
    )
    for watch_id, _, *call, row_no in collect_tuples(run_sql("preview_rows", data_dir)):
        if no_alert_counts[watch_id]:
            yield watch_id, row_no, no_alert_counts[watch_id], *call


def _alerts(data_dir: str, batch: list[dict], timetable: dict[str, list[dict]]):
    tables = timetable | {
        "stop_updates": [u for poll in batch for u in poll["updates"]]
    }
    overrides = {name: make_arrow_table(name, rows) for name, rows in tables.items()}
    for watch_id, snapshot_id, _, text in collect_tuples(
        run_sql("delay_messages", data_dir, **overrides)
    ):
        yield watch_id, snapshot_id, "delay", text
    for watch in read_rows(data_dir, "line_watches"):
        for poll in batch:
            if poll["failed"]:
                yield watch["watch_id"], poll["snapshot_id"], "error", None


def delay_alerts(data_dir):
    return _alerts(data_dir, polls(data_dir), {})


def _concat_feed_tables(
    feeds: dict[str, dict[str, list[dict]]],
) -> dict[str, list[dict]]:
    timetable = {}
    for name in REQUIRED_COLUMNS:
        rows = (row for feed_id in sorted(feeds) for row in feeds[feed_id][name])
        timetable[name] = [
            row | {"src_pos": position} for position, row in enumerate(rows)
        ]
    return timetable


def refresh_and_alert(data_dir):
    feeds = plain_archives.get_refreshed_feeds(data_dir)
    timetable = _concat_feed_tables(
        {feed_id: feed["tables"] for feed_id, feed in feeds.items()}
    )
    return _alerts(data_dir, polls(data_dir), timetable)


def stream_refresh_and_alert(data_dir):
    sizes = {
        row["feed_id"]: row["stored_length"]
        for row in read_rows(data_dir, "stored_archives")
    }
    feeds = plain_archives.read_stored_tables(data_dir)
    loaded_archive_ids = {}
    events = plain_archives.downloads(data_dir) + polls(data_dir)
    events.sort(key=lambda row: row.get("fetched_at") or row["captured_at"])
    for is_poll_batch, rows in groupby(events, lambda row: "snapshot_id" in row):
        if is_poll_batch:
            batch = {poll["snapshot_id"]: poll for poll in rows}
            for alert in _alerts(
                data_dir, list(batch.values()), _concat_feed_tables(feeds)
            ):
                yield *alert[:2], loaded_archive_ids.get(
                    batch[alert[1]]["feed_id"]
                ), *alert[2:]
            continue
        for row in rows:
            feed_id = row["feed_id"]
            if row["tables"] and (row["content_length"] or 0) != sizes.get(feed_id):
                feeds[feed_id], sizes[feed_id] = row["tables"], len(row["content"])
                loaded_archive_ids[feed_id] = row["archive_id"]


def replay_alerts_by_edition(data_dir):
    for feed_id, editions in plain_archives.editions(data_dir).items():
        remaining = [poll for poll in polls(data_dir) if poll["feed_id"] == feed_id]
        for edition in reversed(editions):
            batch = [
                poll
                for poll in remaining
                if poll["captured_at"] >= edition["fetched_at"]
            ]
            remaining = [
                poll
                for poll in remaining
                if poll["captured_at"] < edition["fetched_at"]
            ]
            for alert in _alerts(data_dir, batch, edition["tables"]) if batch else ():
                yield *alert[:2], edition["archive_id"], *alert[2:]


def _get_latest_observations(updates: list[dict]) -> dict[tuple, tuple]:
    sort_columns = ("captured_at", "snapshot_id", "entity_pos", "update_pos")
    latest = {}
    for u in sorted(updates, key=lambda u: [u[name] for name in sort_columns]):
        if None not in (
            u.get("start_date"),
            u.get("trip_id"),
            u.get("stop_id"),
            get_delay(u),
        ):
            key = u["start_date"], get_trip_id(u), get_station_id(u)
            latest[key] = get_delay(u), u["captured_at"], u["snapshot_id"]
    return latest


def merge_latest_delays(data_dir):
    existing = _get_latest_observations(read_rows(data_dir, "stop_updates"))
    changes = _get_latest_observations(
        [u for poll in polls(data_dir) for u in poll["updates"]]
    )
    for key in existing | changes:
        if key not in existing:
            yield *key, *changes[key], "inserted"
        elif key in changes and changes[key][1] >= existing[key][1]:
            yield *key, *changes[key], "updated"
        else:
            yield *key, *existing[key], "kept"


def cancellations_and_skips(data_dir):
    lines = dict(collect_tuples(run_sql("trip_lines", data_dir)))
    latest_by_run = {}
    for poll in polls(data_dir):
        for entity in poll["entities"] or []:
            trip = entity.get("trip_update", {}).get("trip", {})
            if "trip_id" in trip and "start_date" in trip:
                latest_by_run[get_trip_id(trip), trip["start_date"]] = entity[
                    "trip_update"
                ]
    counts = defaultdict(Counter)
    for (trip_id, start_date), trip_update in latest_by_run.items():
        trip_status = trip_update["trip"].get("schedule_relationship")
        stop_statuses = [
            u.get("schedule_relationship")
            for u in trip_update.get("stop_time_update", [])
        ]
        counts[lines.get(trip_id), start_date].update(
            runs=1,
            cancelled=trip_status == 3,
            added=trip_status == 1,
            skipped=stop_statuses.count(1),
        )
    return _counts_to_rows(counts, "runs", "cancelled", "added", "skipped")


def feed_health(data_dir):
    counts = defaultdict(Counter)
    last_valid_content = {}
    for poll in polls(data_dir):
        succeeded = not poll["failed"]
        counts[poll["feed_id"], to_local_date(poll["captured_at"])].update(
            polls=1,
            failed=not succeeded,
            empty=succeeded and not poll["updates"],
            frozen=succeeded
            and last_valid_content.get(poll["feed_id"]) == poll["content"],
            late=poll["received_at"] - poll["captured_at"] > timedelta(minutes=15),
        )
        if succeeded:
            last_valid_content[poll["feed_id"]] = poll["content"]
    return _counts_to_rows(counts, "polls", "failed", "empty", "frozen", "late")


def stream_ingest_updates(data_dir):
    counts = defaultdict(Counter)
    for poll in polls(data_dir):
        failed, updates = poll["failed"], poll["updates"]
        if failed or updates:
            counts[poll["feed_id"], to_local_date(poll["captured_at"])].update(
                snapshots=not failed,
                updates=len(updates),
                late=len(_filter_late_updates(updates)),
                failed=failed,
            )
    return _counts_to_rows(counts, "snapshots", "updates", "late", "failed")


def stream_feed_gaps(data_dir):
    success_times = defaultdict(list)
    failure_times = defaultdict(list)
    for poll in polls(data_dir):
        (failure_times if poll["failed"] else success_times)[poll["feed_id"]].append(
            poll["captured_at"]
        )
    for feed_id, timestamps in success_times.items():
        for start, end in pairwise(timestamps):
            if end - start > timedelta(minutes=20):
                yield feed_id, start, end, sum(
                    start < ts < end for ts in failure_times[feed_id]
                )
