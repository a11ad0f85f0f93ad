"""Compute a delay baseline per line and detect incidents as anomalies against it.

A single very late run is noise, and a consistently late line is not disrupted. An incident is a
series of consecutive hours in which significantly more runs than usual have outlier delays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    log,
    sqrt,
    when,
)

from lateline.analytics.lookups import trip_lines
from lateline.analytics.observations import RUN_KEY, observations
from lateline.functions.delays import WRONG_DAY_THRESHOLD_S, is_wrong_day
from lateline.functions.times import time_bucket_start
from lateline.scaling.groups import with_percentile_candidates
from lateline.scaling.joins import splittable_join
from lateline.sources.tables import Timetable
from lateline.storage.scratch import broadcast_if_small, materialize

# A delay is an outlier if it exceeds its line's upper quartile by this many interquartile ranges...
FENCE_IQR_MULTIPLIER = 3
# ...and by at least this many seconds.
FENCE_S = 240
# The prior for a line's share of outlier runs, and its weight as a pseudo-count of runs.
PRIOR_SHARE, PRIOR_RUNS = 0.05, 20

_LINE_HOUR_KEY = ["line_name", "hour"]


def compute_delay_baselines(arrivals: DataFrame) -> DataFrame:
    """Compute each line's median delay and outlier threshold. Quartiles are robust to incidents."""
    quartiles = {"lower": 25, "median": 50, "upper": 75}
    histogram = arrivals.groupBy("line_name", "delay_s").count()
    candidates = with_percentile_candidates(
        histogram, ["line_name"], "delay_s", "count", quartiles
    )
    lower, median, upper = map(F.min, quartiles)
    upper_fence = upper + greatest((upper - lower) * FENCE_IQR_MULTIPLIER, lit(FENCE_S))
    return candidates.groupBy("line_name").agg(
        median.alias("normal_delay_s"), upper_fence.alias("unusual_from_s")
    )


def _g_test_score(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial G-test z-score for successes above the expected rate, otherwise 0."""

    def term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    statistic = 2 * (
        term(successes, trials * rate) + term(trials - successes, trials * (1 - rate))
    )
    return when(
        successes > trials * rate, sqrt(greatest(statistic, lit(0.0)))
    ).otherwise(0.0)


def _find_disrupted_hours(
    arrivals: DataFrame, min_runs: int, min_score: float
) -> DataFrame:
    """Find hours that are anomalous against the line's other hours and group them into incidents."""
    runs = arrivals.groupBy(*_LINE_HOUR_KEY, *RUN_KEY).agg(
        F.max("unusual").alias("unusual")
    )
    hourly_counts = runs.groupBy(*_LINE_HOUR_KEY).agg(
        count("*").alias("n"), count_if("unusual").alias("hit")
    )

    # Each line has one row per hour, so window partition size is bounded by the date range.
    line_window = Window.partitionBy("line_name")
    n, n_outliers = col("n"), col("hit")
    other_outliers = (
        F.sum(n_outliers).over(line_window) - n_outliers + PRIOR_RUNS * PRIOR_SHARE
    )
    base_rate = other_outliers / (F.sum(n).over(line_window) - n + PRIOR_RUNS)
    scored = hourly_counts.withColumn("usual", base_rate).withColumn(
        "score", _g_test_score(n_outliers, n, col("usual"))
    )
    flagged = scored.filter((n_outliers >= min_runs) & (col("score") >= min_score))

    hour_end = col("hour") + expr("INTERVAL 1 HOUR")
    ordered_window = line_window.orderBy("hour")
    is_incident_start = ~lag(hour_end).over(ordered_window).eqNullSafe(col("hour"))
    incident_no = count_if("opens").over(ordered_window).cast("int")
    incident_window = Window.partitionBy("line_name", "incident_no")
    return (
        flagged.withColumn("opens", is_incident_start)
        .withColumn("incident_no", incident_no)
        .select(
            *_LINE_HOUR_KEY,
            "incident_no",
            F.min("hour").over(incident_window).alias("started_at"),
            F.max(hour_end).over(incident_window).alias("ended_at"),
            F.max("score").over(incident_window).alias("score"),
        )
    )


def detect_disruptions(
    stop_updates: DataFrame,
    timetable: Timetable,
    min_runs: int = 2,
    min_score: float = 3.0,
    wrong_day_s: int = WRONG_DAY_THRESHOLD_S,
) -> DataFrame:
    """Return one row per incident and affected station.

    Arrivals are bucketed by the hour of their last report. An hour is disrupted if at least
    `min_runs` runs have an outlier arrival and that count is at least `min_score` standard
    deviations above what the line's other hours predict. Each row has the incident's time range and
    peak `score`, the line's baseline, and the count, first and last hour and maximum delay of the
    station's outlier arrivals. Delays of `wrong_day_s` or more are excluded as date errors.
    """
    observed = observations(stop_updates, "captured_at")
    valid = observed.filter(~is_wrong_day("delay_s", wrong_day_s))
    with_lines = valid.join(trip_lines(timetable), "trip_id")
    arrivals = materialize(
        with_lines.withColumn("hour", time_bucket_start("captured_at", 3600))
    )
    with_baselines = splittable_join(
        arrivals, broadcast_if_small(compute_delay_baselines(arrivals)), "line_name"
    )
    flagged = with_baselines.withColumn(
        "unusual", col("delay_s") >= col("unusual_from_s")
    )
    return (
        flagged.filter("unusual")
        .join(_find_disrupted_hours(flagged, min_runs, min_score), _LINE_HOUR_KEY)
        .groupBy(
            *("line_name", "incident_no", "started_at", "ended_at", "score"),
            *("normal_delay_s", "unusual_from_s", "station_id"),
        )
        .agg(
            count("*").alias("n_arrivals"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.max("delay_s").alias("peak_delay_s"),
        )
    )
