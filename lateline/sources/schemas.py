"""Explicit schemas for all inputs. Nothing is inferred, so ids keep their leading zeros."""

# The columns that each timetable file must have.
REQUIRED_COLUMNS = {
    "routes": ("route_id", "route_short_name"),
    "trips": ("trip_id", "route_id"),
    "stops": ("stop_id", "stop_name"),
    "stop_times": ("trip_id", "stop_id", "arrival_time", "departure_time"),
}

# Additional columns used by the analytics. They are null if missing from a file.
OPTIONAL_COLUMNS = {
    "routes": (),
    "trips": ("service_id", "direction_id"),
    "stops": (),
    "stop_times": ("stop_sequence",),
}

TIMETABLE_COLUMNS = {
    table: required + OPTIONAL_COLUMNS[table]
    for table, required in REQUIRED_COLUMNS.items()
}

FILE_NAMES = {table: f"{table}.txt" for table in REQUIRED_COLUMNS}

_POLL_DDL = (
    "snapshot_id bigint, feed_id string, captured_at timestamp, received_at timestamp"
)
_EVENT_DDL = "struct<delay: int, time: bigint>"

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
_SERVICE_DDL = "src_pos bigint, feed_id string, service_id string"

TABLE_SCHEMAS = {
    "calendar": (
        f"{_SERVICE_DDL}, {' string, '.join(WEEKDAYS)} string, start_date string, end_date string"
    ),
    "calendar_dates": f"{_SERVICE_DDL}, date string, exception_type string",
    "incident_log": (
        "incident_id bigint, feed_id string, line_name string, station_ids array<string>, "
        "started_at timestamp, ended_at timestamp, cause string"
    ),
    "line_watches": "watch_id bigint, line_name string, stop_names array<string>",
    "stored_archives": "feed_id string, stored_length bigint, stored_at timestamp",
    "feed_archives": (
        "archive_id bigint, feed_id string, fetched_at timestamp, "
        "content_length bigint, content binary"
    ),
    "rt_responses": f"{_POLL_DDL}, http_status int, content binary",
    "stop_updates": (
        f"{_POLL_DDL}, entity_pos int, update_pos int, trip_id string, start_date string, "
        "stop_id string, stop_sequence int, schedule_relationship string, "
        f"arrival {_EVENT_DDL}, departure {_EVENT_DDL}"
    ),
    **{
        table: "src_pos bigint, feed_id string, "
        + ", ".join(f"{name} string" for name in columns)
        for table, columns in TIMETABLE_COLUMNS.items()
    },
}
