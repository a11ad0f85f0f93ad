"""Trace late runs back to a suspected root cause."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct

from lateline.analytics.observations import RUN_KEY, get_arrival_forecasts
from lateline.functions.delays import is_late
from lateline.functions.times import seconds_between
from lateline.operators.updates import UPDATE_ORDER, UPDATE_KEY
from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.groups import first_per_group, last_per_group
from lateline.scaling.joins import splittable_join, union_all
from lateline.scaling.series import Series
from lateline.storage.scratch import materialize

# How long after a late report at a station another run's delay there is attributed to it.
KNOCK_ON_WINDOW_S = 30 * 60


def _find_parent_runs(stop_updates: DataFrame, within_s: int) -> DataFrame:
    """Return each late `run`, the station where it became late, and the previous late run there."""
    station_time_key = ["station_id", "captured_at"]
    late_reports = (
        get_arrival_forecasts(stop_updates)
        .filter(is_late("delay_s"))
        .withColumn("run", struct(*RUN_KEY))
    )
    onsets = first_per_group(late_reports, ["run"], UPDATE_ORDER, station_time_key)
    # An onset is itself a late report, so its parent is the last one at the station's prior timestamp.
    station_series = Series(
        ["station_id"],
        ["captured_at"],
        detect_skewed_groups(late_reports, ["station_id"]),
    )
    lagged = station_series.with_previous(
        last_per_group(late_reports, station_time_key, UPDATE_KEY, ["run"]),
        "before",
        struct("captured_at", "run"),
    )
    recent = lagged.filter(
        seconds_between("before.captured_at", "captured_at") <= within_s
    )
    parents = recent.select(*station_time_key, col("before.run").alias("parent"))
    return splittable_join(onsets, parents, station_time_key, "left")


def find_knock_on_chains(
    stop_updates: DataFrame, within_s: int = KNOCK_ON_WINDOW_S
) -> DataFrame:
    """Return the root of each late run's parent chain and the run's depth in it.

    Uses pointer jumping: each run moves to its ancestor's ancestor until it points to a root, so
    the number of joins is logarithmic in the length of the longest chain.
    """
    runs = _find_parent_runs(stop_updates, within_s).select(
        "run",
        "station_id",
        coalesce("parent", "run").alias("ancestor"),
        isnotnull("parent").cast("int").alias("depth"),
        isnull("parent").alias("at_root"),
    )
    runs = materialize(runs)
    while not (unresolved := runs.filter(~col("at_root"))).isEmpty():
        ancestor_state = struct("ancestor", "depth", "at_root").alias("above")
        updated = unresolved.join(
            runs.select(col("run").alias("ancestor"), ancestor_state), "ancestor"
        )
        depth = (col("depth") + col("above.depth")).alias("depth")
        updated = updated.select(
            "run", "station_id", "above.ancestor", depth, "above.at_root"
        )
        runs = materialize(
            union_all([runs.filter("at_root"), updated]).hint("rebalance")
        )
    root_cols = (col(f"ancestor.{name}").alias(f"root_{name}") for name in RUN_KEY)
    return runs.select("run.*", "station_id", *root_cols, "depth")
