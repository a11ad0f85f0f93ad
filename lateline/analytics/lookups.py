"""Timetable lookups with one row per key. Duplicate ids resolve to the first row in file order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from lateline.functions.ids import sequence_number, station_id
from lateline.functions.times import service_seconds
from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.groups import first_per_group
from lateline.scaling.joins import splittable_join
from lateline.scaling.series import Series
from lateline.sources.tables import Timetable

TRIP_STATION_KEY = ["trip_id", "station_id"]
# Sort order of the calls within a trip.
CALL_ORDER = ["sequence", "src_pos"]


def deduplicate_trips(trips: DataFrame, *value_cols: str) -> DataFrame:
    """Return the given columns from the first row of each non-null `trip_id`."""
    return first_per_group(
        trips.filter(isnotnull("trip_id")), ["trip_id"], ["src_pos"], value_cols
    )


def get_trip_routes(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each trip's `route_id` and `extra_cols`, dropping trips without a route."""
    return deduplicate_trips(trips, "route_id", *extra_cols).filter(
        isnotnull("route_id")
    )


def trip_lines(timetable: Timetable) -> DataFrame:
    """Return each trip's route short name as `line_name`, dropping trips without one."""
    routes = timetable.routes.withColumnRenamed("route_short_name", "line_name")
    line_names = first_per_group(routes, ["route_id"], ["src_pos"], ["line_name"])
    trip_lines = splittable_join(
        get_trip_routes(timetable.trips), line_names.dropna(), "route_id"
    )
    return trip_lines.select("trip_id", "line_name")


def get_station_names(stops: DataFrame) -> DataFrame:
    """Return the first non-null `stop_name` of each station."""
    named_stops = stops.filter(isnotnull("stop_name")).withColumn(
        "station_id", station_id("stop_id")
    )
    return first_per_group(named_stops, ["station_id"], ["src_pos"], ["stop_name"])


def parse_calls(stop_times: DataFrame) -> DataFrame:
    """Parse the sequence and times of calls with a trip and stop id. Invalid values become null."""
    return stop_times.filter(isnotnull("trip_id") & isnotnull("stop_id")).select(
        "trip_id",
        station_id("stop_id").alias("station_id"),
        "src_pos",
        "stop_sequence",
        sequence_number("stop_sequence").alias("sequence"),
        service_seconds("arrival_time").alias("arrival_s"),
        service_seconds("departure_time").alias("departure_s"),
    )


def get_first_calls(stop_times: DataFrame, *value_cols: str) -> DataFrame:
    """Return the given columns from the first call, in file order, per trip and station."""
    return first_per_group(
        parse_calls(stop_times), TRIP_STATION_KEY, ["src_pos"], value_cols
    )


def _get_sequenced_calls(stop_times: DataFrame) -> DataFrame:
    """Return the rows of `parse_calls` that have a valid sequence number."""
    return parse_calls(stop_times).filter(isnotnull("sequence")).drop("stop_sequence")


def _build_trip_series(stop_times: DataFrame) -> Series:
    """Build the `Series` for `_get_sequenced_calls`, partitioned by trip and sorted in call order."""
    is_skewed = detect_skewed_groups(
        stop_times.filter(isnotnull("trip_id")), ["trip_id"]
    )
    return Series(["trip_id"], CALL_ORDER, is_skewed)


def get_calls_with_position(stop_times: DataFrame) -> DataFrame:
    """Return calls with a valid sequence, with their times and position in the trip (`place`)."""
    numbered_calls = _build_trip_series(stop_times).with_number(
        _get_sequenced_calls(stop_times), "place"
    )
    return numbered_calls.drop(*CALL_ORDER)


def get_calls_with_previous_station(stop_times: DataFrame) -> DataFrame:
    """Return each sequenced call's station and the `previous` station of its trip."""
    calls = _get_sequenced_calls(stop_times).select(*TRIP_STATION_KEY, *CALL_ORDER)
    return _build_trip_series(stop_times).with_previous(calls, "previous", "station_id")
