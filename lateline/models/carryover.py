"""Estimate per line how much of a run's initial delay remains at its last observed station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from lateline.analytics.lookups import trip_lines
from lateline.analytics.observations import RUN_KEY, observations
from lateline.functions.delays import is_plausible
from lateline.sources.tables import Timetable

# Values this close to zero are floating-point noise.
EPSILON = 1e-6


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def fit_delay_carryover(stop_updates: DataFrame, timetable: Timetable) -> DataFrame:
    """Fit a least-squares regression per line of each run's last delay on its first delay.

    All lines are fitted in a single aggregation. Its sums are exact integers, so zero variance is
    detected reliably: the fit is null if the first delay is constant, and `r2` is null if either is.
    """
    observed = observations(stop_updates, "stop_sequence")
    stop_order = struct("stop_sequence", "station_id")
    points = (
        observed.filter(is_plausible("delay_s") & isnotnull("stop_sequence"))
        .groupBy(*RUN_KEY)
        .agg(
            min_by("delay_s", stop_order).alias("x"),
            max_by("delay_s", stop_order).alias("y"),
            count("*").alias("n_obs"),
        )
        .filter(col("n_obs") >= 2)
    )
    x, y, n = col("x"), col("y"), count("*")

    def scaled_covariance(a: Column, b: Column) -> Column:
        """Return the covariance of two columns, multiplied by n squared."""
        decimal_type = "decimal(18, 0)"
        products = n.cast(decimal_type) * F.sum(a * b) - F.sum(a).cast(
            decimal_type
        ) * F.sum(b)
        return products.cast("double")

    slope = try_divide(scaled_covariance(x, y), scaled_covariance(x, x))
    intercept = (F.sum(y) - slope * F.sum(x)) / n
    r2 = slope * try_divide(scaled_covariance(x, y), scaled_covariance(y, y))
    return (
        points.join(trip_lines(timetable), "trip_id")
        .groupBy("line_name")
        .agg(
            n.alias("n_runs"),
            _snap_to_zero(slope).alias("slope"),
            _snap_to_zero(intercept).alias("intercept_s"),
            _snap_to_zero(r2).alias("r2"),
        )
    )
