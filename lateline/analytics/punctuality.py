"""Punctuality metrics for stations, lines and trips, computed from observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping_id,
    hour,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_date,
    weekday,
    when,
)

from lateline.analytics.lookups import (
    TRIP_STATION_KEY,
    get_first_calls,
    get_station_names,
    trip_lines,
)
from lateline.analytics.observations import (
    RUN_KEY,
    RUN_STATION_KEY,
    get_arrival_forecasts,
)
from lateline.functions.delays import is_late
from lateline.functions.times import time_after_midnight, calendar_date
from lateline.operators.updates import UPDATE_ORDER
from lateline.scaling.groups import (
    last_per_group,
    top_per_group,
    with_percentile_candidates,
)
from lateline.scaling.joins import splittable_join
from lateline.sources.tables import Timetable


def _count_aggregates() -> list[Column]:
    return [count("*").alias("n_obs"), count_if(is_late("delay_s")).alias("n_late")]


def _summed_count_aggregates() -> list[Column]:
    return [F.sum("n_obs").alias("n_obs"), F.sum("n_late").alias("n_late")]


def _late_share() -> Column:
    return (col("n_late") / col("n_obs")).alias("late_share")


def count_run_observations(observed: DataFrame) -> DataFrame:
    """Count total and late observations per run."""
    return observed.groupBy(*RUN_KEY).agg(*_count_aggregates())


def count_dated_run_observations(observed: DataFrame) -> DataFrame:
    """Count observations per run with a valid `start_date`, parsed into `service_date`."""
    run_counts = count_run_observations(observed).withColumn(
        "service_date", calendar_date("start_date")
    )
    return run_counts.filter(isnotnull("service_date"))


def station_punctuality(observed: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute each station's late share and mean, exact median and exact 90th percentile delay."""
    percentiles = {"median_delay_s": 50, "p90_delay_s": 90}
    histogram = observed.groupBy("station_id", "delay_s").agg(*_count_aggregates())
    candidates = with_percentile_candidates(
        histogram, ["station_id"], "delay_s", "n_obs", percentiles
    )
    total_delay = F.sum(col("delay_s").cast("double") * col("n_obs"))
    station_stats = candidates.groupBy("station_id").agg(
        *_summed_count_aggregates(),
        (total_delay / F.sum("n_obs")).alias("mean_delay_s"),
        *(F.min(name).alias(name) for name in percentiles),
    )
    return station_stats.join(get_station_names(stops), "station_id", "left").select(
        "station_id",
        "stop_name",
        "n_obs",
        "n_late",
        _late_share(),
        "mean_delay_s",
        *percentiles,
    )


def compute_line_punctuality_rollup(
    observed: DataFrame, timetable: Timetable
) -> DataFrame:
    """Compute punctuality per line and day, per line, per day and overall.

    Runs with an unknown line form their own group.
    """
    runs = count_run_observations(observed).join(
        trip_lines(timetable), "trip_id", "left"
    )
    level = lit(["line_day", "line", "day", "total"])[grouping_id().cast("int")]
    totals = runs.cube("line_name", "start_date").agg(
        level.alias("level"),
        *_summed_count_aggregates(),
        count("*").alias("n_runs"),
        count_if(col("n_late") > 0).alias("n_late_runs"),
    )
    return totals.select(
        *("level", "line_name", "start_date", "n_obs", "n_late"),
        *(_late_share(), "n_runs", "n_late_runs"),
    )


def compute_weekday_hour_profile(
    observed: DataFrame, timetable: Timetable
) -> DataFrame:
    """Compute punctuality per line, scheduled weekday (Monday is 1) and scheduled hour."""
    calls = get_first_calls(timetable.stop_times, "arrival_s").join(
        trip_lines(timetable), "trip_id"
    )
    scheduled_arrival = time_after_midnight(calendar_date("start_date"), "arrival_s")
    arrivals = splittable_join(observed, calls, TRIP_STATION_KEY)
    return (
        arrivals.withColumn("due", scheduled_arrival)
        .filter(isnotnull("due"))
        .groupBy(
            "line_name",
            (weekday("due") + 1).alias("weekday"),
            hour("due").alias("hour_of_day"),
        )
        .agg(*_count_aggregates(), avg("delay_s").alias("mean_delay_s"))
    )


def compute_rolling_line_punctuality(
    observed: DataFrame, timetable: Timetable
) -> DataFrame:
    """Compute the late share per line and day over the last 7 calendar days and the prior 7."""
    runs = count_dated_run_observations(observed).join(trip_lines(timetable), "trip_id")
    # Aggregating to one row per day bounds the size of each line's window partition.
    daily_counts = runs.groupBy("line_name", "service_date").agg(
        *_summed_count_aggregates()
    )
    line_window = Window.partitionBy("line_name").orderBy(unix_date("service_date"))
    current_week = line_window.rangeBetween(-6, 0)
    prior_week = line_window.rangeBetween(-13, -7)
    return daily_counts.select(
        *("line_name", "service_date", "n_obs"),
        F.sum("n_obs").over(current_week).alias("n_obs_7d"),
        *(
            (F.sum("n_late").over(window) / F.sum("n_obs").over(window)).alias(name)
            for name, window in (
                ("late_share_7d", current_week),
                ("late_share_prior_7d", prior_week),
            )
        ),
    )


def find_worst_runs_per_line(
    observed: DataFrame, timetable: Timetable, n: int = 10
) -> DataFrame:
    """Return each line's top `n` late runs by maximum delay, with the station where it occurred."""
    delay_desc_order = struct(-col("delay_s").cast("bigint"), "station_id")
    late_observations = observed.filter(is_late("delay_s"))
    runs = late_observations.groupBy(*RUN_KEY).agg(
        min_by("station_id", delay_desc_order).alias("station_id"),
        F.max("delay_s").alias("max_delay_s"),
    )
    line_runs = runs.join(trip_lines(timetable), "trip_id")
    worst_runs = top_per_group(
        line_runs, ["line_name"], [desc("max_delay_s"), *RUN_KEY], n, "run_rank"
    )
    return worst_runs.select("line_name", "run_rank", *RUN_STATION_KEY, "max_delay_s")


def find_chronic_late_trips(observed: DataFrame, min_days: int = 3) -> DataFrame:
    """Return trips that were late on most of their observed days, with their longest late streak."""
    is_late_day = col("n_late") > 0
    # One row per day bounds the size of each trip's window partition. Gaps and islands: each
    # on-time day starts a new group, whose remaining days form one late streak.
    streak_id = count_if(~is_late_day).over(
        Window.partitionBy("trip_id").orderBy("service_date")
    )
    daily_counts = count_dated_run_observations(observed).withColumn(
        "stretch", streak_id
    )
    streaks = daily_counts.groupBy("trip_id", "stretch").agg(
        count("*").alias("n_days"),
        count_if(is_late_day).alias("streak"),
        F.min(when(is_late_day, col("service_date"))).alias("start"),
    )
    trips = streaks.groupBy("trip_id").agg(
        F.sum("n_days").alias("n_days"),
        F.sum("streak").alias("n_late_days"),
        F.max("streak").alias("longest_streak"),
        min_by("start", struct(-col("streak"), "start")).alias("streak_start"),
    )
    return trips.filter(
        (col("n_days") >= min_days) & (col("n_late_days") * 2 > col("n_days"))
    )


def compute_dwell_overruns(stop_updates: DataFrame) -> DataFrame:
    """Compute excess dwell time per station, excluding waits caused by early arrivals."""
    forecasts = get_arrival_forecasts(stop_updates).filter(isnotnull("departure_delay"))
    overrun = greatest("departure_delay", lit(0)) - greatest("delay_s", lit(0))
    overruns = forecasts.withColumn("overrun_s", overrun)
    latest_overruns = last_per_group(
        overruns, RUN_STATION_KEY, UPDATE_ORDER, ["overrun_s"]
    )
    return latest_overruns.groupBy("station_id").agg(
        count("*").alias("n_halts"),
        count_if(col("overrun_s") > 0).alias("n_overruns"),
        avg("overrun_s").alias("mean_overrun_s"),
        F.max("overrun_s").alias("max_overrun_s"),
    )
