"""Jobs that train models on the delay history and apply them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lateline.functions.delays import WRONG_DAY_THRESHOLD_S
from lateline.models import carryover, clusters, disruptions, final_delay, run_risk
from lateline.plans.inputs import Inputs

# Default train/test split date. Pass the first day after the training period.
FIRST_SCORED_DAY = date(2024, 3, 26)


def predict_final_delay(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict final delays from initial forecasts: train on earlier days and score the rest."""
    return final_delay.predict_final_delay(
        Inputs(spark, data_dir).stop_updates, first_scored_day
    )


def late_run_risk(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = FIRST_SCORED_DAY,
    delays_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a run is late: train on earlier days and score the rest."""
    inputs = Inputs(spark, data_dir, delays_dir)
    return run_risk.late_run_risk(inputs.observed, inputs.timetable, first_scored_day)


def delay_carryover_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-line model of how much initial delay carries over to the end of a run."""
    inputs = Inputs(spark, data_dir)
    return carryover.fit_delay_carryover(inputs.stop_updates, inputs.timetable)


def station_delay_clusters(
    spark: SparkSession, data_dir: str, k: int = 4, delays_dir: str | None = None
) -> DataFrame:
    """Cluster stations by their delay distribution."""
    return clusters.cluster_stations_by_delay(
        Inputs(spark, data_dir, delays_dir).observed, k
    )


def disruption_detection(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 3.0,
    wrong_day_s: int = WRONG_DAY_THRESHOLD_S,
) -> DataFrame:
    """Detect delay anomalies relative to each line's baseline, by hour and station."""
    inputs = Inputs(spark, data_dir)
    return disruptions.detect_disruptions(
        inputs.stop_updates,
        inputs.timetable,
        min_score=min_score,
        wrong_day_s=wrong_day_s,
    )
