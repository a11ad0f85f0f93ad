"""Sessionize events and periods that are close together in time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from lateline.functions.times import seconds_between, time_bucket_start


def as_periods(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Convert each row to a zero-length period that starts and ends at `timestamp_col`."""
    return df.withColumns(
        {"started_at": col(timestamp_col), "ended_at": col(timestamp_col)}
    )


def merge_periods(
    periods: DataFrame, key: str, max_gap_s: int, *agg_exprs: Column
) -> DataFrame:
    """Merge each key's periods (`started_at` to `ended_at`) that are at most `max_gap_s` apart.

    `agg_exprs` must support re-aggregation, as sums and maxima do, so that the result can be merged
    again with later periods. Periods that start in the same `max_gap_s` time bucket always merge
    and are pre-aggregated, so even a hot key's window has only one row per bucket.
    """
    bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    buckets = periods.groupBy(key, time_bucket_start("started_at", max_gap_s)).agg(
        *bounds, *agg_exprs
    )
    window = Window.partitionBy(key).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = buckets.withColumn(
        "after_gap", seconds_between(prev_max_end, "started_at") > max_gap_s
    )
    with_period_id = with_gap_flag.withColumn(
        "period", count_if("after_gap").over(window)
    )
    return with_period_id.groupBy(key, "period").agg(*bounds, *agg_exprs).drop("period")
