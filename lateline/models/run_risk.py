"""Predict, before a run starts, the probability that it will be late."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    log,
    log1p,
    median,
    pmod,
    weekday,
    when,
    zeroifnull,
)

from lateline.analytics.lookups import deduplicate_trips, parse_calls
from lateline.analytics.observations import RUN_KEY
from lateline.analytics.punctuality import count_dated_run_observations
from lateline.models.holdout import is_training_day, warn_untrained
from lateline.sources.tables import Timetable
from lateline.storage.scratch import broadcast_if_small, materialize

# The columns to target-encode, each with its smoothing weight as a pseudo-count of runs.
GROUP_PRIOR_WEIGHTS = {"trip_id": 5, "route_id": 10, "feed_id": 20}
# The smoothing weight for the daily late rate.
DAY_PRIOR_WEIGHT = 50
# The ridge penalty is divided by the number of runs, so it weakens as training data grows.
REGULARIZATION = 10.0
# Departure hours that count as rush hour.
RUSH_HOURS = (6, 7, 8, 16, 17, 18)


def _build_labelled_runs(observed: DataFrame, timetable: Timetable) -> DataFrame:
    """Return each observed run with its `was_late` label and its trip's timetable attributes."""
    schedules = (
        parse_calls(timetable.stop_times)
        .groupBy("trip_id")
        .agg(
            count("*").alias("n_calls"),
            F.min("departure_s").alias("start_s"),
            (F.max("departure_s") - F.min("departure_s")).alias("duration_s"),
        )
    )
    trips = deduplicate_trips(timetable.trips, "route_id", "feed_id").join(
        schedules, "trip_id", "full"
    )
    was_late = (col("n_late") > 0).alias("was_late")
    runs = count_dated_run_observations(observed).select(
        *RUN_KEY, "service_date", was_late
    )
    return runs.join(trips, "trip_id", "left")


def _count_outcomes(runs: DataFrame, keys: list[str], is_training: Column) -> DataFrame:
    """Count the `late` and `punctual` training runs per key."""
    return runs.groupBy(*keys).agg(
        count_if(is_training & col("was_late")).alias("late"),
        count_if(is_training & ~col("was_late")).alias("punctual"),
    )


def _smoothed_log_odds(prior_weight: int, base_rate: float) -> Column:
    """Return the log odds ratio of `_count_outcomes` to `base_rate`, smoothed by `prior_weight`."""
    return log(
        (col("late") / base_rate + prior_weight)
        / (col("punctual") / (1 - base_rate) + prior_weight)
    )


def _target_encode_group(
    runs: DataFrame, group_col: str, is_training: Column, base_rate: float
) -> DataFrame:
    """Compute the log odds of lateness per group and day, using all other training days.

    Excluding a run's own day prevents target leakage, so training runs are encoded like new ones.
    """
    keys = [group_col, "service_date"]
    # Each group has one row per day, so window partition size is bounded by the date range.
    other_day_counts = {
        name: F.sum(name).over(Window.partitionBy(group_col)) - col(name)
        for name in ("late", "punctual")
    }
    log_odds = _smoothed_log_odds(GROUP_PRIOR_WEIGHTS[group_col], base_rate).alias(
        f"odds_by_{group_col}"
    )
    return (
        _count_outcomes(runs, keys, is_training)
        .withColumns(other_day_counts)
        .select(*keys, log_odds)
    )


def _is_weekend() -> Column:
    return weekday("service_date") >= 5


def _target_encode_day(
    runs: DataFrame, is_training: Column, base_rate: float
) -> DataFrame:
    """Compute the log odds of lateness for each training day and impute them for other days.

    On a few days the whole network is late. Controlling for them keeps the model from attributing
    those delays to trips or days of the week. Future days get the weekday or weekend median.
    """
    log_odds = when(is_training, _smoothed_log_odds(DAY_PRIOR_WEIGHT, base_rate))
    median_log_odds = median("seen").over(Window.partitionBy(_is_weekend()))
    days = _count_outcomes(runs, ["service_date"], is_training).withColumn(
        "seen", log_odds
    )
    return days.select(
        "service_date", coalesce("seen", median_log_odds).alias("odds_by_day")
    )


def _feature_vector() -> Column:
    is_rush_hour = pmod(floor(col("start_s") / 3600), lit(24)).isin(*RUSH_HOURS)
    features = [
        *(col(f"odds_by_{group_col}") for group_col in GROUP_PRIOR_WEIGHTS),
        isnull("n_calls"),
        log1p("n_calls"),
        log1p("duration_s"),
        col("odds_by_day"),
        is_rush_hour & ~_is_weekend(),
    ]
    return array_to_vector(
        array(*(zeroifnull(value.cast("double")) for value in features))
    )


def late_run_risk(
    observed: DataFrame, timetable: Timetable, first_scored_day: date
) -> DataFrame:
    """Train on runs before `first_scored_day` and predict the late probability of all other runs.

    One training run is enough. With none, warn and return a probability of 0.5 for every run.
    """
    is_training = is_training_day(first_scored_day)
    runs = materialize(_build_labelled_runs(observed, timetable))
    n_runs, n_late = (
        runs.filter(is_training).select(count("*"), count_if("was_late")).first()
    )
    base_rate = (n_late + 1) / (n_runs + 2)
    if n_runs == 0:
        warn_untrained(first_scored_day, "every run gets a chance of one half")
        return runs.filter(~is_training).select(
            *RUN_KEY, "was_late", lit(base_rate).alias("p_late")
        )

    encoded = runs.join(
        broadcast_if_small(_target_encode_day(runs, is_training, base_rate)),
        "service_date",
    )
    for group_col in GROUP_PRIOR_WEIGHTS:
        group_encoding = _target_encode_group(runs, group_col, is_training, base_rate)
        encoded = encoded.join(group_encoding, [group_col, "service_date"], "left")
    runs = materialize(encoded).withColumn("features", _feature_vector())
    training = runs.filter(is_training).withColumn(
        "label", col("was_late").cast("double")
    )
    model = LogisticRegression(
        family="binomial", regParam=REGULARIZATION / n_runs, tol=1e-4
    ).fit(training)
    p_late = vector_to_array("probability")[1].alias("p_late")
    return model.transform(runs.filter(~is_training)).select(
        *RUN_KEY, "was_late", p_late
    )
