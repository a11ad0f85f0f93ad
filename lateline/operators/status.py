"""Reporter diagnostics: the status of each poll and previews of the input data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from lateline.functions.delays import LATE_THRESHOLD_S, is_late
from lateline.operators.updates import UPDATE_KEY, board_updates, explode_updates
from lateline.scaling.crowding import deduplicate_hot_keys
from lateline.scaling.groups import top_per_group
from lateline.scaling.joins import cross_join_config

PREVIEW_ROWS = 5


def snapshot_status(
    decoded: DataFrame,
    stations: DataFrame,
    watches: DataFrame,
    threshold_s: int = LATE_THRESHOLD_S,
) -> DataFrame:
    """Return the first matching status per watch and poll: error, no_updates, no_delays, delayed.

    Polls with nothing to report are kept as rows with a null `watch_id`, so the responses are read
    and decoded in a single pass.
    """
    poll_cols = ["snapshot_id", "n_updates"]
    late_station = when(is_late("arrival_delay", threshold_s), col("station_id"))
    updates = board_updates(explode_updates(decoded, keep_empty=True))
    candidates = updates.withColumn(
        "station_id", when(isnotnull("update_pos"), late_station)
    )
    is_matched = isnotnull("watch_id")
    watch_counts = (
        candidates.join(stations, "station_id", "left")
        .groupBy(*poll_cols, "watch_id")
        .agg(count_distinct(when(is_matched, col("trip_id"))).alias("n"))
    )
    count_map = map_from_entries(
        collect_list(when(is_matched, struct("watch_id", "n")))
    )
    polls = watch_counts.groupBy(*poll_cols).agg(count_map.alias("by_watch"))

    is_failed = isnull("n_updates")
    n_delayed = coalesce(try_element_at("by_watch", "watch_id"), lit(0))
    status = (
        when(is_failed, "error")
        .when(col("n_updates") == 0, "no_updates")
        .when(n_delayed == 0, "no_delays")
        .otherwise("delayed")
    )
    return cross_join_config(polls, watches.select("watch_id")).select(
        "watch_id",
        "snapshot_id",
        status.alias("status"),
        "n_updates",
        when(~is_failed, n_delayed).alias("n_delayed_trips"),
    )


def preview_rows(
    df: DataFrame, key: str, order_by: Sequence[str], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `n` rows per key, numbered in `row_no`."""
    return top_per_group(df, [key], order_by, n, "row_no")


def update_preview(updates: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `n` updates of each snapshot, for inspecting a feed's contents."""
    value_cols = ["trip_id", "station_id", "arrival_delay", "departure_delay"]
    projected = updates.select(*UPDATE_KEY, *value_cols)
    # Duplicates share a rank, so deduplication can be deferred until after the per-task top-n.
    row_no = dense_rank().over(Window.partitionBy("snapshot_id").orderBy(*UPDATE_KEY))
    ranked = deduplicate_hot_keys(projected, UPDATE_KEY).withColumn("row_no", row_no)
    return (
        ranked.filter(col("row_no") <= n)
        .select("snapshot_id", "row_no", *value_cols)
        .distinct()
    )


def quiet_schedule_preview(
    status: DataFrame, schedule: DataFrame, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `n` schedule rows of each watch with a no_updates or no_delays poll."""
    no_alert_polls = status.filter(col("status").isin("no_updates", "no_delays"))
    counts = no_alert_polls.groupBy("watch_id").agg(count("*").alias("n_quiet"))
    preview = preview_rows(schedule, "watch_id", ["src_pos"], n).join(
        counts, "watch_id"
    )
    return preview.select(
        "watch_id",
        "row_no",
        "n_quiet",
        "trip_id",
        "station_id",
        "arrival_time",
        "departure_time",
    )
