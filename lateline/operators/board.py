"""Build the live board: every update at a watched stop, with its scheduled and real times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from lateline.functions.times import TIME_ZONE, local_time, apply_delay, scheduled_time
from lateline.operators.schedule import WATCH_CALL_KEY
from lateline.operators.updates import UPDATE_ORDER, UPDATE_KEY
from lateline.scaling.groups import first_per_group, top_per_group
from lateline.scaling.joins import splittable_join

# Tie-breakers for board rows with the same time: response order, then timetable file order.
INPUT_ORDER = ["entity_pos", "update_pos", "stop_pos", "call_pos"]

UPDATE_COLUMNS = [
    "service_date",
    "trip_id",
    "station_id",
    "arrival_delay",
    "departure_delay",
]
BOARD_COLUMNS = [
    *("watch_id", *UPDATE_KEY, "stop_pos", "call_pos"),
    *("trip_id", "station_id", "stop_name", "arrival_delay", "departure_delay"),
    *("scheduled_arrival", "scheduled_departure", "real_arrival", "real_departure"),
]


def distinct_updates_at(updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the distinct updates at watched stations, filtering before the shuffle."""
    watched = updates.join(stops, "station_id", "left_semi")
    return watched.select(*UPDATE_ORDER, *UPDATE_COLUMNS).distinct()


def attach_stop_names(updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Left join each update to its station's watched stop rows. Unmatched updates get nulls."""
    return updates.join(stops, "station_id", "left")


def watched_updates(updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the updates, on any line, that `attach_stop_names` matches to a stop.

    Pass `watched_stops` to get a row per platform. Reports keep only one row per station, so
    they pass `watched_stations` to avoid join fan-out.
    """
    return attach_stop_names(updates, stops).filter(isnotnull("watch_id"))


def attach_schedule(updates: DataFrame, schedule: DataFrame) -> DataFrame:
    """Left join each update to the scheduled calls for its watch, trip and station.

    Trips on other lines and degenerate trips have no matching call and are kept with null times.
    """
    calls = schedule.withColumnRenamed("src_pos", "call_pos")
    return splittable_join(updates, calls, WATCH_CALL_KEY, "left")


def with_times(calls: DataFrame, event: str) -> DataFrame:
    """Add the scheduled and real "arrival" or "departure" times, based on the poll's date."""
    scheduled_col = f"scheduled_{event}"
    calls = calls.withColumn(
        scheduled_col, scheduled_time("service_date", f"{event}_time")
    )
    return calls.withColumn(
        f"real_{event}", apply_delay(scheduled_col, f"{event}_delay")
    )


def live_board(watched: DataFrame, schedule: DataFrame) -> DataFrame:
    """Join `watched_updates` to their scheduled calls and add scheduled and real times."""
    return with_times(
        with_times(attach_schedule(watched, schedule), "arrival"), "departure"
    )


def expand_to_platforms(board: DataFrame, stops: DataFrame) -> DataFrame:
    """Expand each station-level row to the station's `watched_stops` and select `BOARD_COLUMNS`.

    This join fans out, so apply it after all steps that shuffle the rows.
    """
    return board.join(stops, ["watch_id", "station_id"]).select(*BOARD_COLUMNS)


def next_departures(
    watched: DataFrame, schedule: DataFrame, n: int = 3, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Return the line's next `n` trips by real departure time, per watch, snapshot and station."""
    station_key = ["watch_id", "snapshot_id", "station_id"]
    value_cols = ["stop_name", "real_departure", "departure_delay"]
    # Deduplicate calls to avoid join fan-out, since only the first would be kept anyway.
    calls = schedule.groupBy(*WATCH_CALL_KEY, "departure_time").agg(
        F.min("src_pos").alias("src_pos")
    )
    board = with_times(attach_schedule(watched, calls), "departure")
    upcoming = board.filter(
        col("real_departure") >= local_time("captured_at", time_zone)
    )
    trips = first_per_group(
        upcoming,
        [*station_key, "trip_id"],
        ["real_departure", *INPUT_ORDER],
        value_cols,
    )
    next_trips = top_per_group(
        trips, station_key, ["real_departure", "trip_id"], n, "departure_rank"
    )
    return next_trips.select(*station_key, "departure_rank", "trip_id", *value_cols)
