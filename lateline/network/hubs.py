"""Precompute earliest-arrival paths between the busiest stations for reuse by all searches.

The number of calls at a hub grows with the network. If every search reaching a hub boarded them,
the cost would be the number of searches times the network size. Searches look up links instead:
non-dominated hub-to-hub journeys with any number of transfers at other stations.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lead,
    lit,
    sequence,
)

from lateline.analytics.travel import MIN_CHANGE_S
from lateline.network.reach import arrivals_after, boardings_among
from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.joins import splittable_join, union_all
from lateline.scaling.series import Series
from lateline.scaling.sieves import likely_in
from lateline.storage.scratch import materialize, materialize_result

# The number of calls above which a station counts as a hub.
HUB_CALLS_SETTING = "spark.lateline.hubCalls"
DEFAULT_HUB_CALLS = 500

# Only the busiest stations become hubs. Searches traverse all other stations as usual.
_MAX_HUBS = 256
# Links are looked up by the passenger's ready time, bucketed into slots of this length.
_SLOT_S = 600
_ENDPOINT_KEY = ["origin", "station_id"]


def find_hub_stations(stations: DataFrame) -> list[str]:
    """Return the ids of the stations that qualify as hubs based on `n_calls`."""
    threshold = int(
        stations.sparkSession.conf.get(HUB_CALLS_SETTING, str(DEFAULT_HUB_CALLS))
    )
    busiest = stations.filter(col("n_calls") > threshold).orderBy(
        desc("n_calls"), "station_id"
    )
    return [row.station_id for row in busiest.take(_MAX_HUBS)]


def _drop_dominated_paths(paths: DataFrame) -> DataFrame:
    """Keep paths that depart after `rival_s`, the latest departure of alternatives ending no later.

    A path with a null `via` was found in an earlier iteration, so it wins ties.
    """
    window = Window.partitionBy(*_ENDPOINT_KEY).orderBy(
        "exit_s", desc("leave_s"), "via"
    )
    prev_max_leave_s = F.max("leave_s").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return paths.withColumn("rival_s", coalesce(prev_max_leave_s, lit(-1))).filter(
        "leave_s > rival_s"
    )


def _extend_paths(
    calls: DataFrame, boardings: DataFrame, steps: list[DataFrame]
) -> DataFrame:
    """Return new non-dominated paths after one more leg. The next supersedes each at `until_s`."""
    arrivals = arrivals_after(calls, boardings).filter("station_id != origin")
    exit_s = (col("arrival_s") + col("margin_s") + MIN_CHANGE_S).alias("exit_s")
    via = array_append("via", col("station_id")).alias("via")
    paths = materialize(
        arrivals.select(*_ENDPOINT_KEY, "leave_s", exit_s, via).distinct()
    )
    if steps:
        known_paths = likely_in(union_all(steps), paths, _ENDPOINT_KEY)
        paths = union_all([paths, known_paths.drop("via", "until_s")])
    until_s = lead("exit_s").over(Window.partitionBy(*_ENDPOINT_KEY).orderBy("exit_s"))
    return (
        _drop_dominated_paths(paths)
        .dropna(subset="via")
        .drop("rival_s")
        .withColumn("until_s", until_s)
    )


def _time_slot(time_s: Column) -> Column:
    return floor(time_s / _SLOT_S)


def build_hub_links(calls: DataFrame, hubs: list[str]) -> DataFrame:
    """Build hub links from `origin` to `station_id`, with one row per `slot` that a link serves.

    A link departs at `leave_s`, its legs end at the stations in `via`, and onward travel is possible
    from `exit_s`. It is the earliest option for passengers ready after `rival_s`. `calls` is the
    same input as for `earliest_journeys`.
    """
    is_hub = col("station_id").isin(hubs)
    trip_series = Series(
        ["trip_id", "origin"], ["place"], detect_skewed_groups(calls, ["trip_id"])
    )
    boardings = calls.filter(is_hub).selectExpr(
        *("trip_id", "departure_s", "place as boarded_at", "station_id as origin"),
        *("departure_s as leave_s", "cast(array() as array<string>) as via"),
    )
    steps = []
    while True:
        steps.append(
            materialize_result(partial(_extend_paths, calls, boardings, steps))
        )
        if (frontier := steps[-1].filter(~is_hub)).isEmpty():
            break
        candidate_calls = likely_in(calls, frontier, ["station_id"])
        feasible_transfers = (
            splittable_join(candidate_calls, frontier, "station_id")
            .filter(
                "departure_s >= exit_s AND (until_s IS NULL OR departure_s < until_s)"
            )
            .withColumn("lead_s", -col("leave_s"))
        )
        boardings = boardings_among(feasible_transfers, trip_series, "lead_s").select(
            boardings.columns
        )
    slots = sequence(_time_slot(col("rival_s") + 1), _time_slot(col("leave_s")))
    links = _drop_dominated_paths(union_all(steps).filter(is_hub).drop("until_s"))
    return links.withColumn("slot", explode(slots))


def find_earliest_links(searches: DataFrame, links: DataFrame) -> DataFrame:
    """Return the earliest `build_hub_links` link to each hub, given a row's `origin` and `ready_s`."""
    ready_s = greatest("ready_s", lit(0))
    candidates = splittable_join(
        searches.withColumn("slot", _time_slot(ready_s)), links, ["origin", "slot"]
    )
    return candidates.filter((ready_s > col("rival_s")) & (ready_s <= col("leave_s")))
