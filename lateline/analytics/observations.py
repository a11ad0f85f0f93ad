"""The final forecast for each arrival, which is the input to most analyses.

A run is a trip on one `start_date`. It appears in many snapshots, and its forecasts converge as it
progresses. The latest forecast for a station is the best record of the actual arrival and is called
an observation. Analyses with an `observed` argument take observations, either computed here or read
from the stored table of final delays.
"""

from pyspark.sql import DataFrame

from lateline.operators.updates import UPDATE_ORDER, aligned_updates
from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.groups import last_per_group
from lateline.scaling.portions import estimate_task_count

RUN_KEY = ["start_date", "trip_id"]
RUN_STATION_KEY = [*RUN_KEY, "station_id"]


def get_arrival_forecasts(stop_updates: DataFrame) -> DataFrame:
    """Return the updates with an arrival `delay_s` for a run and station, keeping duplicates."""
    updates = aligned_updates(stop_updates).withColumnRenamed(
        "arrival_delay", "delay_s"
    )
    return updates.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in [*RUN_STATION_KEY, "delay_s"])
    )


def observations(stop_updates: DataFrame, *details: str) -> DataFrame:
    """Return `delay_s` and the `details` columns from the latest forecast per run and station.

    Selecting the latest forecast sorts all rows of a task, so the data is first repartitioned by
    run into partitions of bounded size. Skewed runs are reduced map-side instead.
    """

    def get_latest_forecasts(df: DataFrame) -> DataFrame:
        return last_per_group(df, RUN_STATION_KEY, UPDATE_ORDER, ["delay_s", *details])

    forecasts = get_arrival_forecasts(stop_updates)
    n_tasks = estimate_task_count(stop_updates)
    is_skewed = detect_skewed_groups(
        aligned_updates(stop_updates).dropna(subset=RUN_KEY), RUN_KEY
    )
    if is_skewed is None:
        return get_latest_forecasts(forecasts.repartition(n_tasks, *RUN_KEY))
    non_skewed = forecasts.filter(~is_skewed).repartition(n_tasks, *RUN_KEY)
    return get_latest_forecasts(non_skewed).unionByName(
        get_latest_forecasts(forecasts.filter(is_skewed))
    )
