"""Aggregate the snapshot history into final delays, changes, episodes and forecast accuracy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from lateline.analytics.observations import (
    RUN_KEY,
    RUN_STATION_KEY,
    get_arrival_forecasts,
)
from lateline.functions.delays import LATE_THRESHOLD_S, is_late
from lateline.functions.times import seconds_between
from lateline.operators.updates import (
    UPDATE_ORDER,
    UPDATE_KEY,
    aligned_updates,
    board_updates,
)
from lateline.scaling.crowding import (
    deduplicate_hot_keys,
    detect_skewed_groups,
    distinct_for_groups,
)
from lateline.scaling.joins import union_all
from lateline.scaling.series import Series

# Bucket width and cap for lead times. The last bucket includes all longer lead times.
LEAD_BUCKET_MINUTES = 15
MAX_LEAD_MINUTES = 60


def final_delays(stop_updates: DataFrame) -> DataFrame:
    """Return the first, last and maximum forecast delay and the update count per run and station."""
    sort_key = struct(*UPDATE_ORDER)
    forecasts = get_arrival_forecasts(stop_updates).select(
        *RUN_STATION_KEY, *UPDATE_ORDER, "delay_s"
    )
    deduplicated = distinct_for_groups(
        forecasts, RUN_STATION_KEY, detect_skewed_groups(forecasts, RUN_STATION_KEY)
    )
    return deduplicated.groupBy(*RUN_STATION_KEY).agg(
        min_by("delay_s", sort_key).alias("first_delay_s"),
        max_by("delay_s", sort_key).alias("delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.max("captured_at").alias("last_captured_at"),
        count("*").alias("n_updates"),
    )


def find_delay_changes(stop_updates: DataFrame) -> DataFrame:
    """Return the first update per run and station, and each later update that changes a delay.

    Duplicates sort next to each other and have equal delays, so the change filter also drops them.
    """
    delay_cols = ["arrival_delay", "departure_delay"]
    updates = board_updates(stop_updates).select(
        *UPDATE_KEY, "captured_at", *RUN_STATION_KEY, *delay_cols
    )
    updates = deduplicate_hot_keys(updates, UPDATE_KEY)
    series = Series(
        RUN_STATION_KEY, UPDATE_ORDER, detect_skewed_groups(updates, RUN_STATION_KEY)
    )
    lagged = series.with_previous(updates, "previous", struct(*delay_cols))
    return lagged.filter(~struct(*delay_cols).eqNullSafe(col("previous"))).select(
        *updates.columns, col("previous.arrival_delay").alias("previous_arrival_delay")
    )


def find_delay_episodes(stop_updates: DataFrame) -> DataFrame:
    """Find episodes of consecutive snapshots where a run was late at any stop, with recovery times."""
    snapshot_order = ["captured_at", "snapshot_id"]
    updates = aligned_updates(stop_updates).dropna(subset=[*RUN_KEY, "arrival_delay"])
    readings = updates.groupBy(*RUN_KEY, *snapshot_order).agg(
        F.max("arrival_delay").alias("delay_s")
    )
    series = Series(RUN_KEY, snapshot_order, detect_skewed_groups(updates, RUN_KEY))

    is_late_now = is_late("delay_s")
    was_late = col("was_late").eqNullSafe(True)
    # An episode consists of its late readings plus the on-time reading that ends it.
    episode_readings = series.with_previous(readings, "was_late", is_late_now).filter(
        is_late_now | was_late
    )
    numbered_readings = series.with_running(
        episode_readings, "episode_no", F.sum, (~was_late).cast("int")
    )
    episodes = numbered_readings.groupBy(*RUN_KEY, "episode_no").agg(
        F.min("captured_at").alias("started_at"),
        F.max(when(is_late_now, col("captured_at"))).alias("last_late_at"),
        count_if(is_late_now).alias("n_readings"),
        F.max("delay_s").alias("peak_delay_s"),
        F.max(when(~is_late_now, col("captured_at"))).alias("recovered_at"),
    )
    return episodes.withColumn("episode_no", col("episode_no").cast("int"))


def compute_prediction_error(stop_updates: DataFrame) -> DataFrame:
    """Compute the error of earlier forecasts against the final observation, by feed and lead time."""
    forecasts = get_arrival_forecasts(stop_updates).select(
        *RUN_STATION_KEY, *UPDATE_ORDER, "feed_id", "delay_s"
    )
    is_skewed = detect_skewed_groups(forecasts, RUN_STATION_KEY)
    # Sort newest first, so the running max gives every earlier forecast its final observation.
    descending_series = Series(
        RUN_STATION_KEY, [-unix_micros("captured_at"), *UPDATE_KEY], is_skewed
    )
    deduplicated = distinct_for_groups(forecasts, RUN_STATION_KEY, is_skewed)
    earlier_forecasts = (
        descending_series.with_running(
            deduplicated, "final", F.max, struct(*UPDATE_ORDER, "delay_s")
        )
        .withColumns(
            {"final_at": col("final.captured_at"), "final_s": col("final.delay_s")}
        )
        .filter("captured_at < final_at")
    )

    bucket_index = floor(
        seconds_between("captured_at", "final_at") / (LEAD_BUCKET_MINUTES * 60)
    )
    lead_minutes = least(
        bucket_index * LEAD_BUCKET_MINUTES, lit(MAX_LEAD_MINUTES)
    ).cast("int")
    error = col("delay_s").cast("bigint") - col("final_s")
    return earlier_forecasts.groupBy("feed_id", lead_minutes.alias("lead_min")).agg(
        count("*").alias("n_forecasts"),
        avg(error).alias("mean_error_s"),
        avg(F.abs(error)).alias("mean_abs_error_s"),
        count_if(is_late("delay_s") & ~is_late("final_s")).alias("n_false_alarms"),
        count_if(~is_late("delay_s") & is_late("final_s")).alias("n_misses"),
    )


def compute_alert_accuracy(
    stop_updates: DataFrame,
    stations: DataFrame,
    watches: DataFrame,
    threshold_s: int = LATE_THRESHOLD_S,
) -> DataFrame:
    """Count each watch's alerted runs by outcome and compute the mean notice time.

    Only observations made at watched stations after a run's first alert are considered.
    The alert is confirmed if any of them is late, withdrawn if none is, and unverified if there
    are none. Notice time is measured from a confirmed alert to its first confirmation.
    """
    late_at = when(is_late("delay_s", threshold_s), col("captured_at"))
    arrivals = (
        get_arrival_forecasts(stop_updates)
        .join(stations, "station_id", "left_semi")
        .groupBy(*RUN_STATION_KEY)
        .agg(
            F.min(late_at).alias("alerted_at"),
            F.max("captured_at").alias("observed_at"),
            max_by(late_at, struct(*UPDATE_ORDER)).alias("observed_late_at"),
        )
    )
    # Each window partition has at most one row per watched station.
    first_alert_at = F.min("alerted_at").over(Window.partitionBy("watch_id", *RUN_KEY))
    notice_s = seconds_between("alerted_at", "observed_late_at")
    alerted_runs = (
        arrivals.join(stations, "station_id")
        .withColumn("alerted_at", first_alert_at)
        .filter(isnotnull("alerted_at"))
        .groupBy("watch_id", *RUN_KEY)
        .agg(
            F.min(when(notice_s > 0, notice_s)).alias("notice_s"),
            bool_or(col("observed_at") > col("alerted_at")).alias("verified"),
        )
    )
    runs_with_all_watches = union_all([alerted_runs, watches.select("watch_id")])
    return runs_with_all_watches.groupBy("watch_id").agg(
        count("verified").alias("n_alerted_runs"),
        count("notice_s").alias("n_confirmed"),
        count_if(col("verified") & isnull("notice_s")).alias("n_withdrawn"),
        count_if(~col("verified")).alias("n_unverified"),
        avg("notice_s").alias("mean_notice_s"),
    )
