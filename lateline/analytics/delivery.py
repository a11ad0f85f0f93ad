"""Compare planned runs with reported runs, since unreported runs never trigger a delay alert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    weekday,
)

from lateline.analytics.lookups import deduplicate_trips, trip_lines
from lateline.functions.ids import timetable_trip_id
from lateline.functions.times import (
    TIME_ZONE,
    time_after_midnight,
    calendar_date,
    local_time,
    service_seconds,
)
from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.groups import first_per_group
from lateline.scaling.joins import splittable_join, union_all
from lateline.scaling.series import Series
from lateline.sources.schemas import WEEKDAYS
from lateline.sources.tables import Timetable
from lateline.storage.scratch import broadcast_if_small, materialize

SERVICE_KEY = ["feed_id", "service_id"]
# GTFS `exception_type` values.
ADDED, REMOVED = "1", "2"

_SERVICE_DAY_KEY = [*SERVICE_KEY, "service_date"]
_RUN_KEY = ["trip_id", "service_date"]


def get_active_service_days(
    calendar: DataFrame, calendar_dates: DataFrame, days: DataFrame
) -> DataFrame:
    """Return the services that are active on each distinct `service_date` in `days`.

    The first exception for a date takes precedence; otherwise the first weekly pattern applies.
    """
    days = broadcast_if_small(days.withColumn("weekday", weekday("service_date")))
    parsed_dates = calendar_dates.withColumn("service_date", calendar_date("date"))
    valid_exceptions = parsed_dates.filter(
        col("exception_type").isin(ADDED, REMOVED)
    ).join(days, "service_date")
    exceptions = first_per_group(
        valid_exceptions, _SERVICE_DAY_KEY, ["src_pos"], ["exception_type"]
    )

    date_range_cols = "start_date", "end_date"
    patterns = first_per_group(
        calendar, SERVICE_KEY, ["src_pos"], [*WEEKDAYS, *date_range_cols]
    )
    in_date_range = col("service_date").between(*map(calendar_date, date_range_cols))
    weekly_services = (
        patterns.select("*", posexplode(array(*WEEKDAYS)).alias("weekday", "flag"))
        .filter("flag = '1'")
        .join(days, "weekday")
        .filter(in_date_range)
        .join(exceptions, _SERVICE_DAY_KEY, "left_anti")
    )
    added_services = exceptions.filter(col("exception_type") == ADDED)
    return union_all(
        df.select(*_SERVICE_DAY_KEY) for df in (weekly_services, added_services)
    )


def _with_last_poll(runs: DataFrame, polls: DataFrame) -> DataFrame:
    """Add `last_polled`, the feed's latest poll time at or before each run's end time, `at`.

    This as-of join unions polls and runs into one timeline per feed to avoid comparing every pair.
    """
    events = materialize(union_all([runs, polls.withColumn("last_polled", col("at"))]))
    # Polls have a null `trip_id`, so they sort before runs that end at the same time.
    timeline = Series(
        ["feed_id"], ["at", *_RUN_KEY], detect_skewed_groups(events, ["feed_id"])
    )
    filled = timeline.with_running(events, "last_polled", F.max, "last_polled")
    return filled.filter(isnotnull("trip_id"))


def compute_service_delivery(
    stop_updates: DataFrame,
    timetable: Timetable,
    calendar: DataFrame,
    calendar_dates: DataFrame,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Count planned runs by status, and unplanned runs, per line and service date in the history.

    A planned run is seen if any update references it. Otherwise it is silent if its feed was polled
    between its first and last scheduled arrival, and unpolled if not. Unknown trips are grouped
    under a null line.
    """
    reported_runs = stop_updates.select("trip_id", "start_date").distinct()
    reported_runs = reported_runs.select(
        timetable_trip_id("trip_id"), calendar_date("start_date")
    ).toDF(*_RUN_KEY)
    reported_runs = materialize(reported_runs.dropna(subset="service_date").distinct())
    active_services = get_active_service_days(
        calendar, calendar_dates, reported_runs.select("service_date").distinct()
    )

    arrival_s = service_seconds("arrival_time")
    trip_intervals = timetable.stop_times.groupBy("trip_id").agg(
        F.min(arrival_s).alias("first_s"), F.max(arrival_s).alias("last_s")
    )
    trips = deduplicate_trips(timetable.trips, *SERVICE_KEY).join(
        trip_intervals, "trip_id", "left"
    )
    planned_runs = splittable_join(trips, active_services, SERVICE_KEY).withColumn(
        "planned", lit(True)
    )
    runs = planned_runs.join(
        reported_runs.dropna().withColumn("seen", lit(True)), _RUN_KEY, "full"
    )

    polls = stop_updates.select("feed_id", "captured_at").distinct()
    runs = _with_last_poll(
        runs.withColumn("at", time_after_midnight("service_date", "last_s")),
        polls.select("feed_id", local_time("captured_at", zone).alias("at")),
    )
    was_polled = (
        col("last_polled") >= time_after_midnight("service_date", "first_s")
    ).eqNullSafe(True)
    runs_with_lines = splittable_join(runs, trip_lines(timetable), "trip_id", "left")
    return runs_with_lines.groupBy("line_name", "service_date").agg(
        count("planned").alias("n_planned"),
        count_if(col("planned") & col("seen")).alias("n_seen"),
        count_if(isnull("seen") & was_polled).alias("n_silent"),
        count_if(isnull("seen") & ~was_polled).alias("n_unpolled"),
        count_if(isnull("planned")).alias("n_unplanned"),
    )
