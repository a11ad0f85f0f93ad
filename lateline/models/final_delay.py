"""Predict the final delay at a stop by correcting the feed's first forecast."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    min_by,
    struct,
)

from lateline.analytics.observations import RUN_STATION_KEY, get_arrival_forecasts
from lateline.functions.delays import (
    LATE_THRESHOLD_S,
    MAX_PLAUSIBLE_DELAY_S,
    is_plausible,
)
from lateline.functions.times import calendar_date
from lateline.models.holdout import is_training_day, warn_untrained
from lateline.operators.updates import UPDATE_ORDER
from lateline.scaling.joins import splittable_join
from lateline.storage.scratch import materialize

# The ridge penalty is divided by the number of examples, so it weakens as training data grows.
REGULARIZATION = 1000.0

_ENTITY_KEY = ["snapshot_id", "entity_pos"]


def build_examples(stop_updates: DataFrame) -> DataFrame:
    """Build one example per revised forecast: its first and final delay and the initial run state.

    The first stop listed for a run in a snapshot gives the run's current position and delay.
    """
    forecasts = get_arrival_forecasts(stop_updates)
    update = struct(*UPDATE_ORDER, "delay_s")
    first_and_final = forecasts.groupBy(*RUN_STATION_KEY).agg(
        F.min(update).alias("first"), F.max(update).alias("final")
    )
    revised = first_and_final.filter("first.captured_at < final.captured_at").select(
        *RUN_STATION_KEY,
        calendar_date("start_date").alias("service_date"),
        *("first.snapshot_id", "first.entity_pos", "first.update_pos"),
        col("first.delay_s").alias("first_delay_s"),
        col("final.delay_s").alias("final_delay_s"),
    )
    valid = revised.filter(
        isnotnull("service_date")
        & is_plausible("first_delay_s")
        & is_plausible("final_delay_s")
    )
    run_state = (
        forecasts.filter(is_plausible("delay_s"))
        .groupBy(*_ENTITY_KEY)
        .agg(
            F.min("update_pos").alias("current_pos"),
            min_by("delay_s", "update_pos").alias("current_delay_s"),
        )
    )
    return splittable_join(valid, run_state, _ENTITY_KEY).select(
        *(
            *RUN_STATION_KEY,
            "service_date",
            "first_delay_s",
            "final_delay_s",
            "current_delay_s",
        ),
        (col("update_pos").cast("bigint") - col("current_pos")).alias("stops_ahead"),
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _feature_vector() -> Column:
    """Build the features. Feeds understate delay changes, so the forecast change predicts best."""
    first = col("first_delay_s")
    current = col("current_delay_s")
    forecast_change = first - current
    distance = log1p("stops_ahead")
    growth = _clamp(forecast_change, 0, 5 * LATE_THRESHOLD_S)
    features = [
        _clamp(forecast_change, -LATE_THRESHOLD_S, 0),
        _clamp(forecast_change, 0, LATE_THRESHOLD_S / 4),
        _clamp(forecast_change, 0, LATE_THRESHOLD_S),
        growth,
        growth * distance,
        distance,
        _clamp(first, -LATE_THRESHOLD_S, 0),
        _clamp(current, 0, LATE_THRESHOLD_S),
        _clamp(current, 0, LATE_THRESHOLD_S) * distance,
    ]
    return array_to_vector(array(*features).cast("array<double>"))


def predict_final_delay(stop_updates: DataFrame, first_scored_day: date) -> DataFrame:
    """Train on first-forecast errors before `first_scored_day` and correct forecasts from then on.

    One training example is enough. With none, warn and return the forecasts uncorrected.
    """
    examples = materialize(build_examples(stop_updates)).withColumn(
        "features", _feature_vector()
    )
    training = examples.filter(is_training_day(first_scored_day))
    scored = examples.filter(~is_training_day(first_scored_day))
    n_examples = training.count()
    if n_examples == 0:
        warn_untrained(
            first_scored_day, "the first forecasts are passed on uncorrected"
        )
        scored = scored.withColumn("prediction", lit(0.0))
    else:
        error = col("final_delay_s") - col("first_delay_s")
        regression = LinearRegression(
            solver="normal", regParam=REGULARIZATION / n_examples
        )
        scored = regression.fit(training.withColumn("label", error)).transform(scored)
    predicted = _clamp(
        col("first_delay_s") + col("prediction"),
        -MAX_PLAUSIBLE_DELAY_S,
        MAX_PLAUSIBLE_DELAY_S,
    )
    return scored.select(
        *RUN_STATION_KEY,
        "first_delay_s",
        "final_delay_s",
        predicted.alias("predicted_s"),
    )
