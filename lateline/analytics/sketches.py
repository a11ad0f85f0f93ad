"""Fast statistics over all raw updates, using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from lateline.functions.delays import is_late
from lateline.functions.times import TIME_ZONE, service_date
from lateline.operators.updates import aligned_updates
from lateline.storage.scratch import materialize

QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def approx_delay_quantiles(stop_updates: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate median and tail arrival delays per station and overall (null `station_id`).

    Each estimate is a delay from the input, with a rank error of at most n / `accuracy`.
    """
    delays = aligned_updates(stop_updates).dropna(
        subset=["station_id", "arrival_delay"]
    )
    quantiles = percentile_approx("arrival_delay", list(QUANTILES.values()), accuracy)
    station_stats = delays.rollup("station_id").agg(
        count("*").alias("n"), quantiles.alias("found")
    )
    quantile_cols = (
        col("found")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return station_stats.select("station_id", "n", *quantile_cols)


def approx_distinct_trips(
    stop_updates: DataFrame, lg_buckets: int = 14, zone: str = TIME_ZONE
) -> DataFrame:
    """Estimate distinct trips and late trips per station, daily and overall (null `service_date`).

    Daily HyperLogLog sketches are merged for the total, so the updates are read once. With the
    default size their standard error is below one percent, and small counts are nearly exact.
    """
    updates = aligned_updates(stop_updates).dropna(subset=["trip_id", "station_id"])
    # Hash the id because the sketches ignore empty strings, which are valid trip ids.
    trip_hash = xxhash64("trip_id")
    daily_sketches = updates.groupBy(
        "station_id", service_date("captured_at", zone).alias("service_date")
    ).agg(
        hll_sketch_agg(trip_hash, lg_buckets).alias("trips"),
        hll_sketch_agg(when(is_late("arrival_delay"), trip_hash), lg_buckets).alias(
            "late_trips"
        ),
    )

    def estimate_cardinality(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(f"n_{sketch_col}")

    station_day_key = ["station_id", "service_date"]
    return daily_sketches.groupingSets(
        [station_day_key, ["station_id"]], *station_day_key
    ).agg(estimate_cardinality("trips"), estimate_cardinality("late_trips"))


def find_frequent_late_stations(
    stop_updates: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Return the stations that account for at least `min_percent` of all late updates.

    One counter per station and task is already small enough, so these counts are exact.
    """
    late_updates = aligned_updates(stop_updates).filter(
        is_late("arrival_delay") & isnotnull("stop_id")
    )
    counts = materialize(
        late_updates.groupBy("station_id").agg(count("*").alias("n_late"))
    )
    with_total = counts.withColumn("n_total", counts.select(F.sum("n_late")).scalar())
    return with_total.filter(col("n_late") * 100 >= col("n_total") * min_percent)
