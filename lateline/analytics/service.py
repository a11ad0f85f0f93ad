"""The service on each line: its station sequences, and its frequency as planned and as run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    lag,
    sort_array,
    struct,
)

from lateline.analytics.lookups import (
    CALL_ORDER,
    TRIP_STATION_KEY,
    get_calls_with_previous_station,
    get_first_calls,
    parse_calls,
    trip_lines,
    get_trip_routes,
)
from lateline.functions.delays import WRONG_DAY_THRESHOLD_S, is_wrong_day
from lateline.scaling.crowding import deduplicate_hot_keys, detect_skewed_groups
from lateline.scaling.joins import splittable_join
from lateline.scaling.series import Series
from lateline.sources.tables import Timetable
from lateline.storage.scratch import materialize


def compute_stop_patterns(timetable: Timetable) -> DataFrame:
    """Each line's distinct station sequences, ranked by the number of trips that follow them."""
    calls = get_calls_with_previous_station(timetable.stop_times)
    moves = calls.filter(~col("station_id").eqNullSafe(col("previous")))
    # What is gathered for a trip is one value of the result.
    stations = sort_array(collect_list(struct(*CALL_ORDER, "station_id")))["station_id"]
    lines = materialize(trip_lines(timetable))
    patterns = (
        moves.groupBy("trip_id")
        .agg(stations.alias("stations"))
        .join(lines, "trip_id")
        .groupBy("line_name", "stations")
        .agg(count("*").alias("n_trips"), F.min("trip_id").alias("example_trip_id"))
    )
    most_used_first = [-col("n_trips"), "example_trip_id"]
    ranking = Series(
        ["line_name"], most_used_first, detect_skewed_groups(lines, ["line_name"])
    )
    return ranking.with_number(patterns, "rank").select(
        "line_name",
        col("rank").cast("int").alias("pattern_rank"),
        *("stations", "n_trips", "example_trip_id"),
    )


def compute_scheduled_headways(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per route, service, direction and station, the gaps between departures and the mean wait.

    A passenger who turns up at random is likelier to hit a long gap, so gaps weigh by length.
    """
    service = ["route_id", "service_id", "direction_id", "station_id"]
    departure = ["trip_id", "station_id", "departure_s"]
    leaving = deduplicate_hot_keys(
        parse_calls(stop_times).select(*departure).dropna(), departure
    )
    routed = splittable_join(
        leaving, get_trip_routes(trips, "service_id", "direction_id"), "trip_id"
    )
    # Distinct seconds of a service day: the window holds fewer than 360,000 rows for a group.
    departures = routed.select(*service, "departure_s").distinct()
    before = lag("departure_s").over(
        Window.partitionBy(*service).orderBy("departure_s")
    )
    gap = col("gap_s").cast("bigint")
    return (
        departures.withColumn("gap_s", col("departure_s") - before)
        .groupBy(*service)
        .agg(
            count("*").alias("n_departures"),
            F.min("departure_s").alias("first_s"),
            F.max("departure_s").alias("last_s"),
            F.max("gap_s").alias("max_gap_s"),
            (F.sum(gap * gap) / (2 * F.sum(gap))).alias("mean_wait_s"),
        )
    )


def compute_headway_regularity(
    observed: DataFrame,
    timetable: Timetable,
    max_gap_s: int = 3600,
    wrong_day_s: int = WRONG_DAY_THRESHOLD_S,
) -> DataFrame:
    """Per route, direction and station, how evenly runs arrived compared with the timetable.

    A gap lies between two observed runs of a day that are due one after the other, up to
    `max_gap_s` apart. They are bunched if delays leave less than half of the planned gap. However
    late, a run counts, unless its delay reaches `wrong_day_s` and is taken for a wrong date.
    """
    halt = ["route_id", "direction_id", "station_id"]
    calls = get_first_calls(timetable.stop_times, "arrival_s").dropna()
    due = splittable_join(
        calls, get_trip_routes(timetable.trips, "direction_id"), "trip_id"
    )
    arrivals = observed.filter(~is_wrong_day("delay_s", wrong_day_s)).join(
        due, TRIP_STATION_KEY
    )
    # A trip arrives once per station and day, so only a route with many trips can be crowded.
    crowded = detect_skewed_groups(timetable.trips, ["route_id"])
    in_turn = Series([*halt, "start_date"], ["arrival_s", "trip_id"], crowded)
    planned = col("arrival_s") - col("before.arrival_s")
    deviation = col("delay_s") - col("before.delay_s")
    return (
        in_turn.with_previous(arrivals, "before", struct("arrival_s", "delay_s"))
        .filter(planned.between(1, max_gap_s))
        .groupBy(*halt)
        .agg(
            count("*").alias("n_gaps"),
            avg(planned).alias("mean_planned_gap_s"),
            avg(F.abs(deviation)).alias("mean_deviation_s"),
            count_if((planned + deviation) * 2 < planned).alias("n_bunched"),
        )
    )
