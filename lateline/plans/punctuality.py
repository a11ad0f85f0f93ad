"""Punctuality jobs for stations, lines, trips, journeys and transfers.

If `delays_dir` points to the output of `final_delays`, a job reads it instead of the history.
"""

from pyspark.sql import DataFrame, SparkSession

from lateline.analytics import punctuality, service, travel
from lateline.functions.delays import WRONG_DAY_THRESHOLD_S
from lateline.plans.inputs import Inputs


def station_punctuality(
    spark: SparkSession, data_dir: str, delays_dir: str | None = None
) -> DataFrame:
    """Compute the late rate and the mean, median and 90th percentile delay per station."""
    inputs = Inputs(spark, data_dir, delays_dir)
    return punctuality.station_punctuality(inputs.observed, inputs.read("stops"))


def line_punctuality_rollup(
    spark: SparkSession, data_dir: str, delays_dir: str | None = None
) -> DataFrame:
    """Aggregate punctuality by line and day, with totals per line, per day and for the network."""
    inputs = Inputs(spark, data_dir, delays_dir)
    return punctuality.compute_line_punctuality_rollup(
        inputs.observed, inputs.timetable
    )


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, delays_dir: str | None = None
) -> DataFrame:
    """Compute each line's punctuality by weekday and scheduled hour."""
    inputs = Inputs(spark, data_dir, delays_dir)
    return punctuality.compute_weekday_hour_profile(inputs.observed, inputs.timetable)


def rolling_line_punctuality(
    spark: SparkSession, data_dir: str, delays_dir: str | None = None
) -> DataFrame:
    """Compare each line's rolling seven-day late rate with that of the previous seven days."""
    inputs = Inputs(spark, data_dir, delays_dir)
    return punctuality.compute_rolling_line_punctuality(
        inputs.observed, inputs.timetable
    )


def worst_runs_per_line(
    spark: SparkSession, data_dir: str, n: int = 10, delays_dir: str | None = None
) -> DataFrame:
    """List the `n` most delayed runs per line, with the station where each delay peaked."""
    inputs = Inputs(spark, data_dir, delays_dir)
    return punctuality.find_worst_runs_per_line(inputs.observed, inputs.timetable, n)


def chronic_late_trips(
    spark: SparkSession, data_dir: str, min_days: int = 3, delays_dir: str | None = None
) -> DataFrame:
    """Find the trips that are late on most days, with their longest streak."""
    return punctuality.find_chronic_late_trips(
        Inputs(spark, data_dir, delays_dir).observed, min_days
    )


def dwell_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations where dwell times are longer than scheduled."""
    return punctuality.compute_dwell_overruns(Inputs(spark, data_dir).stop_updates)


def headway_regularity(
    spark: SparkSession,
    data_dir: str,
    max_gap_s: int = 3600,
    wrong_day_s: int = WRONG_DAY_THRESHOLD_S,
    delays_dir: str | None = None,
) -> DataFrame:
    """Measure headway regularity to find where delays cause bunching on a route."""
    inputs = Inputs(spark, data_dir, delays_dir)
    return service.compute_headway_regularity(
        inputs.observed, inputs.timetable, max_gap_s, wrong_day_s
    )


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segments between stations where delays increase or decrease."""
    return travel.segment_delay_gain(Inputs(spark, data_dir).stop_updates)


def watched_journey_times(
    spark: SparkSession, data_dir: str, delays_dir: str | None = None
) -> DataFrame:
    """Compute scheduled, typical and worst-case journey times between a watch's stations."""
    inputs = Inputs(spark, data_dir, delays_dir)
    return travel.watched_journey_times(inputs.observed, inputs.lines.schedule)


def missed_connections(
    spark: SparkSession, data_dir: str, delays_dir: str | None = None
) -> DataFrame:
    """Count the connections missed due to late arrivals, per station."""
    inputs = Inputs(spark, data_dir, delays_dir)
    connections = travel.planned_connections(
        inputs.read("trips"), inputs.read("stop_times")
    )
    return travel.missed_connections(inputs.observed, connections)


def stations_late_together(
    spark: SparkSession, data_dir: str, delays_dir: str | None = None
) -> DataFrame:
    """Find the station pairs where delays frequently co-occur on the same run."""
    return travel.stations_late_together(Inputs(spark, data_dir, delays_dir).observed)
