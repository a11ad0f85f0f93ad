"""Build the delay report: which trips are late, and when they reach each watched stop.

Snapshots are evaluated independently, so `snapshot_id` is part of every key. Duplicate updates do
not affect the results, so the input does not need to be deduplicated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    row_number,
    struct,
)

from lateline.functions.delays import LATE_THRESHOLD_S, delay_minutes, is_late
from lateline.functions.times import format_clock_time, clock_seconds
from lateline.operators.board import (
    INPUT_ORDER,
    attach_schedule,
    watched_updates,
    with_times,
)
from lateline.operators.schedule import WATCH_CALL_KEY, WATCH_TRIP_KEY
from lateline.operators.updates import UPDATE_KEY
from lateline.scaling.crowding import deduplicate_hot_keys
from lateline.scaling.groups import first_per_group
from lateline.scaling.joins import splittable_join
from lateline.storage.scratch import materialize

POLLED_TRIP_KEY = ["watch_id", "snapshot_id", "trip_id"]
SWEEP_THRESHOLDS_S = (60, 120, 180, 300, 600)

# POLLED_TRIP_KEY with its highest-cardinality column first, so Spark can resolve most sort
# comparisons on that column alone.
_SORT_KEY = ["snapshot_id", "watch_id", "trip_id"]


def _report_order() -> list[Column]:
    """Return the sort columns: real arrival time with nulls last, then input order."""
    return [
        isnull("real_arrival").alias("no_time"),
        *map(col, ["real_arrival", *INPUT_ORDER]),
    ]


def watched_arrivals(updates: DataFrame, stations: DataFrame) -> DataFrame:
    """Materialize the `watched_updates` columns that a report needs and deduplicate hot keys."""
    position_cols = ["station_id", "entity_pos", "update_pos", "stop_pos"]
    watched = watched_updates(updates, stations)
    projected = watched.select(
        *POLLED_TRIP_KEY, *position_cols, "stop_name", "service_date", "arrival_delay"
    )
    return deduplicate_hot_keys(materialize(projected), ["watch_id", *UPDATE_KEY])


def late_arrivals(board: DataFrame, threshold_s: int = LATE_THRESHOLD_S) -> DataFrame:
    """Keep rows whose arrival delay is at least the threshold. Departure delays raise no alert."""
    return board.filter(is_late("arrival_delay", threshold_s))


def delayed_trip_ids(late: DataFrame) -> DataFrame:
    """Return the distinct trips in `late_arrivals` for each watch and snapshot."""
    return late.select(*POLLED_TRIP_KEY).distinct()


def filter_to_delayed_trips(board: DataFrame, delayed: DataFrame) -> DataFrame:
    """Keep all board rows for the trips in `delayed_trip_ids`, including their on-time rows."""
    return splittable_join(board, delayed, POLLED_TRIP_KEY, "left_semi").select(
        *board.columns
    )


def filter_to_line(df: DataFrame, line_trips: DataFrame) -> DataFrame:
    """Keep the board or report rows whose trip is in their watch's `line_trip_ids`."""
    return splittable_join(df, line_trips, WATCH_TRIP_KEY, "left_semi").select(
        *df.columns
    )


def _earliest_calls(schedule: DataFrame) -> DataFrame:
    """Return the earliest call per trip and station. Others are never reported, so need no join."""
    arrival_s = clock_seconds("arrival_time")
    order_by = [arrival_s.isNull(), arrival_s, "src_pos"]
    return first_per_group(
        schedule, WATCH_CALL_KEY, order_by, ["src_pos", "arrival_time"]
    )


def earliest_per_stop(board: DataFrame) -> DataFrame:
    """Return the board row with the earliest arrival per watch, snapshot, trip and station."""
    earliest = F.min(struct(*_report_order(), "stop_name", "arrival_delay"))
    stops = board.groupBy(*_SORT_KEY, "station_id").agg(earliest.alias("earliest"))
    return stops.select(*POLLED_TRIP_KEY, "station_id", "earliest.*").drop("no_time")


def order_report(stops: DataFrame) -> DataFrame:
    """Rank each trip's `earliest_per_stop` rows (at most one per watched station) by arrival."""
    window = Window.partitionBy(*_SORT_KEY).orderBy(*_report_order())
    return stops.withColumn("stop_rank", row_number().over(window))


def delay_report(
    watched: DataFrame, schedule: DataFrame, threshold_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """Report all watched stations, ranked by arrival, for each trip that is late at any of them.

    All of a trip's `watched_updates` are checked, so it is reported even if its only late row is
    dropped for an earlier one at the same station. This check does not need the schedule, so only
    the rows of delayed trips are joined to it, given arrival times and sorted.
    """
    delayed = delayed_trip_ids(late_arrivals(watched, threshold_s))
    calls = attach_schedule(
        filter_to_delayed_trips(watched, delayed), _earliest_calls(schedule)
    )
    return order_report(earliest_per_stop(with_times(calls, "arrival"))).select(
        *POLLED_TRIP_KEY,
        "station_id",
        "stop_rank",
        "stop_name",
        format_clock_time("real_arrival").alias("arrival_label"),
        delay_minutes("arrival_delay").alias("delay_min"),
    )


def delayed_trips(watched: DataFrame, threshold_s: int = LATE_THRESHOLD_S) -> DataFrame:
    """Return each reported trip with its number of late stations and its maximum delay."""
    late = late_arrivals(watched, threshold_s)
    return late.groupBy(*POLLED_TRIP_KEY).agg(
        count_distinct("station_id").alias("n_late_stations"),
        F.max("arrival_delay").alias("max_delay_s"),
    )


def threshold_sweep(
    watched: DataFrame,
    watches: DataFrame,
    thresholds_s: tuple[int, ...] = SWEEP_THRESHOLDS_S,
) -> DataFrame:
    """Count the messages, trip alerts and distinct trips each threshold would produce per watch."""
    exploded_thresholds = explode(lit(sorted(set(thresholds_s))))
    late = late_arrivals(watched, min(thresholds_s))
    max_delays = late.groupBy(*POLLED_TRIP_KEY).agg(
        F.max("arrival_delay").alias("delay_s")
    )
    trip_alerts = max_delays.withColumn("threshold_s", exploded_thresholds).filter(
        "delay_s >= threshold_s"
    )
    counts = trip_alerts.groupBy("watch_id", "threshold_s").agg(
        count_distinct("snapshot_id").alias("n_alerts"),
        count("*").alias("n_trip_alerts"),
        count_distinct("trip_id").alias("n_trips"),
    )
    watch_thresholds = watches.select(
        "watch_id", exploded_thresholds.alias("threshold_s")
    )
    return watch_thresholds.join(counts, ["watch_id", "threshold_s"], "left").fillna(0)
