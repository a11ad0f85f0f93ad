"""Filter the timetable to the calls of each watch's line at its watched stops.

A watch is a row of `watch_id`, `line_name` and `stop_names`; all watches are processed in a single
pass over the data. Names and ids are matched exactly, and null join keys never match.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    max_by,
    min_by,
)

from lateline.functions.ids import station_id
from lateline.scaling.groups import first_per_group
from lateline.scaling.joins import splittable_join
from lateline.sources.tables import Timetable
from lateline.storage.scratch import broadcast_if_small, materialize

WATCH_TRIP_KEY = ["watch_id", "trip_id"]
WATCH_CALL_KEY = [*WATCH_TRIP_KEY, "station_id"]


def watched_names(watches: DataFrame) -> DataFrame:
    """Explode `stop_names` into one row per watch and distinct non-null stop name."""
    stop_names = array_distinct(array_compact("stop_names"))
    return watches.select("watch_id", explode(stop_names).alias("stop_name"))


def watched_stops(stops: DataFrame, watches: DataFrame) -> DataFrame:
    """Join `stops` to the watches on stop name. A station has a row for each platform."""
    return stops.join(watched_names(watches), "stop_name").select(
        "watch_id",
        col("src_pos").alias("stop_pos"),
        station_id("stop_id").alias("station_id"),
        "stop_name",
    )


def deduplicate_stations(stops: DataFrame) -> DataFrame:
    """Keep the first `watched_stops` row per watch and station. Reports use its stop name."""
    valid_stops = stops.filter(isnotnull("station_id"))
    keys = ["watch_id", "station_id"]
    return first_per_group(valid_stops, keys, ["stop_pos"], ["stop_pos", "stop_name"])


def watched_stations(stops: DataFrame, watches: DataFrame) -> DataFrame:
    """Return one row per watch and station, broadcast if small to avoid shuffling large tables."""
    return broadcast_if_small(deduplicate_stations(watched_stops(stops, watches)))


def line_routes(routes: DataFrame, watches: DataFrame) -> DataFrame:
    """Return the distinct routes, across all feeds, whose short name matches a watch's line."""
    lines = watches.select("watch_id", col("line_name").alias("route_short_name"))
    matched_routes = routes.filter(isnotnull("route_id")).join(
        lines, "route_short_name"
    )
    return matched_routes.select("watch_id", "route_id").distinct()


def trips_on_routes(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Join `trips` to each watch's `line_routes`."""
    return trips.join(routes, "route_id").select(
        "watch_id", "src_pos", "route_id", "trip_id"
    )


def line_trip_ids(timetable: Timetable, watches: DataFrame) -> DataFrame:
    """Return the distinct trip ids of each watch's line."""
    trips = trips_on_routes(timetable.trips, line_routes(timetable.routes, watches))
    return trips.filter(isnotnull("trip_id")).select(*WATCH_TRIP_KEY).distinct()


def station_calls(stop_times: DataFrame) -> DataFrame:
    """Return the `stop_times` rows with `stop_id` mapped to `station_id`."""
    station = station_id("stop_id").alias("station_id")
    return stop_times.select(
        "src_pos", "trip_id", station, "arrival_time", "departure_time"
    )


def _filter_calls_by_watch(
    calls: DataFrame, watch_lookup: DataFrame, key: str
) -> DataFrame:
    """Keep the calls that match a watch on `key`. Without `watch_id`, emit one row per match."""
    join_keys = ["watch_id", key] if "watch_id" in calls.columns else [key]
    matched = splittable_join(calls, watch_lookup.select("watch_id", key), join_keys)
    return matched.select("watch_id", *calls.drop("watch_id").columns)


def calls_at_stops(calls: DataFrame, stations: DataFrame) -> DataFrame:
    """Filter calls to each watch's `watched_stations`."""
    return _filter_calls_by_watch(calls, stations, "station_id")


def calls_of_trips(calls: DataFrame, trip_ids: DataFrame) -> DataFrame:
    """Filter calls to each watch's `line_trip_ids`."""
    return _filter_calls_by_watch(calls, trip_ids, "trip_id")


def trip_endpoints(calls: DataFrame) -> DataFrame:
    """Return the call count and the first and last station in file order, per watch and trip."""
    return calls.groupBy(*WATCH_TRIP_KEY).agg(
        count("*").alias("n_calls"),
        min_by("station_id", "src_pos").alias("start_station"),
        max_by("station_id", "src_pos").alias("end_station"),
    )


def _is_degenerate_trip() -> Column:
    return col("start_station") == col("end_station")


def degenerate_trips(endpoints: DataFrame) -> DataFrame:
    """Return the trips that start and end at the same watched station: loops and single calls."""
    return endpoints.filter(_is_degenerate_trip()).select(*WATCH_TRIP_KEY)


def drop_degenerate_trips(df: DataFrame, degenerate_keys: DataFrame) -> DataFrame:
    """Remove degenerate trips from a DataFrame of calls or trips with an anti join."""
    return splittable_join(df, degenerate_keys, WATCH_TRIP_KEY, "left_anti").select(
        *df.columns
    )


def line_schedule(
    timetable: Timetable, watches: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build each watch's schedule: its line's calls at its stations, excluding degenerate trips.

    `stop_times` is scanned once; only the filtered, materialized calls are read again.
    """
    watched_calls = calls_at_stops(station_calls(timetable.stop_times), stations)
    calls = materialize(
        calls_of_trips(watched_calls, line_trip_ids(timetable, watches))
    )
    return drop_degenerate_trips(calls, degenerate_trips(trip_endpoints(calls)))


def line_trip_overview(timetable: Timetable, watches: DataFrame) -> DataFrame:
    """Return `trip_endpoints` for all of a line's trips, including those with no watched call."""
    stations = watched_stations(timetable.stops, watches)
    endpoints = trip_endpoints(
        calls_at_stops(station_calls(timetable.stop_times), stations)
    )
    trips = line_trip_ids(timetable, watches).join(endpoints, WATCH_TRIP_KEY, "left")
    flagged_trips = trips.withColumn("degenerate", _is_degenerate_trip())
    return flagged_trips.fillna({"n_calls": 0, "degenerate": False})


def schedule_counts(timetable: Timetable, watches: DataFrame) -> DataFrame:
    """Count the matching `stops` rows and scheduled calls per watch."""
    stops = broadcast_if_small(watched_stops(timetable.stops, watches))
    schedule = line_schedule(timetable, watches, deduplicate_stations(stops))
    counts = watches.select("watch_id")
    for count_col, df in (("n_stops", stops), ("n_calls", schedule)):
        watch_counts = df.groupBy("watch_id").agg(count("*").alias(count_col))
        counts = counts.join(watch_counts, "watch_id", "left")
    return counts.fillna(0)


@dataclass(frozen=True)
class WatchedLines:
    """The watches and the subset of the timetable required for reporting."""

    watches: DataFrame
    stations: DataFrame
    schedule: DataFrame

    @classmethod
    def of(cls, timetable: Timetable, watches: DataFrame) -> Self:
        """Resolve the watched stations eagerly and build the query plan for the schedules."""
        stations = watched_stations(timetable.stops, watches)
        return cls(watches, stations, line_schedule(timetable, watches, stations))

    def precomputed(self) -> Self:
        """Return a copy with the schedules materialized for reuse across batches."""
        return replace(self, schedule=broadcast_if_small(self.schedule))
