"""Expected arrivals and live delays across the whole network, not only at watched stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    isnotnull,
    lit,
    max_by,
    min_by,
    nullifzero,
    shiftleft,
    sort_array,
    struct,
    timestamp_seconds,
    when,
)

from lateline.analytics.lookups import TRIP_STATION_KEY, parse_calls, trip_lines
from lateline.analytics.observations import RUN_KEY
from lateline.functions.delays import delay_or_zero, is_late
from lateline.functions.ids import sequence_number, timetable_trip_id
from lateline.functions.times import (
    TIME_ZONE,
    time_after_midnight,
    calendar_date,
    local_time,
    apply_delay,
)
from lateline.operators.updates import UPDATE_KEY, aligned_updates, explode_trips
from lateline.scaling.crowding import detect_skewed_groups, combine_skew_conditions
from lateline.scaling.groups import last_per_group
from lateline.scaling.joins import splittable_join, union_all
from lateline.scaling.portions import estimate_task_count
from lateline.scaling.series import Series
from lateline.sources.realtime import (
    SCHEDULE_RELATIONSHIP_FIELDS,
    STOP_SCHEDULE_RELATIONSHIPS,
    TRIP_SCHEDULE_RELATIONSHIPS,
    decode_responses,
)
from lateline.sources.tables import Timetable
from lateline.storage.scratch import broadcast_if_small, materialize

# Absolute times outside this range of epoch seconds are placeholders or milliseconds.
VALID_EPOCH_RANGE_S = (1, 4_000_000_000)
# Approximate maximum number of calls per trip for the array lookup. Longer trips use joins.
_MAX_CALLS_PER_ARRAY = 1000


def _build_visit_lookups(stop_times: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build lookups of the `first_visit` per trip and station, and `numbered_visit` for revisits."""
    calls = parse_calls(stop_times).withColumn("visit", struct("src_pos", "arrival_s"))
    first_visits = materialize(
        calls.groupBy(*TRIP_STATION_KEY).agg(
            F.min("visit").alias("first_visit"), (count("*") > 1).alias("revisited")
        )
    )
    numbered_visits = (
        splittable_join(
            calls, first_visits.filter("revisited"), TRIP_STATION_KEY, "left_semi"
        )
        .groupBy(*TRIP_STATION_KEY, "stop_sequence")
        .agg(F.min("visit").alias("numbered_visit"))
    )
    return first_visits.drop("revisited"), broadcast_if_small(numbered_visits)


def _with_visit_by_join(updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add each update's `visit` using joins that can split a trip of any size across tasks."""
    first_visits, numbered_visits = _build_visit_lookups(stop_times)
    numbered_visits = numbered_visits.withColumnRenamed(
        "stop_sequence", "sequence_text"
    )
    return (
        splittable_join(updates, first_visits, TRIP_STATION_KEY, "left")
        .withColumn("sequence_text", col("stop_sequence").cast("string"))
        .join(numbered_visits, [*TRIP_STATION_KEY, "sequence_text"], "left")
        .select(
            *updates.columns, coalesce("numbered_visit", "first_visit").alias("visit")
        )
    )


def _with_visit_by_array_lookup(updates: DataFrame, calls: DataFrame) -> DataFrame:
    """Add each update's `visit` from an array of its trip's calls. Inputs are partitioned by trip."""
    # Station ids never contain a colon, so it is a safe delimiter.
    visit_key = concat("station_id", lit(":"), col("stop_sequence").cast("string"))
    call = struct("src_pos", "arrival_s", "station_id", visit_key.alias("numbered"))
    trips = calls.groupBy("trip_id").agg(sort_array(collect_list(call)).alias("calls"))
    fields = "src_pos", "arrival_s", "station_id", "numbered"
    call_arrays = trips.select(
        "trip_id", *(col("calls")[field].alias(f"all_{field}") for field in fields)
    )
    visit_index = coalesce(
        nullifzero(array_position("all_numbered", visit_key)),
        nullifzero(array_position("all_station_id", col("station_id"))),
    )
    matched = updates.join(call_arrays.hint("shuffle_hash"), "trip_id", "left")
    matched = matched.withColumn("visit_no", visit_index.cast("int"))
    visit_fields = (
        element_at(f"all_{field}", col("visit_no")).alias(field) for field in fields[:2]
    )
    visit = when(isnotnull("visit_no"), struct(*visit_fields))
    return matched.select(*updates.columns, visit.alias("visit"))


def _with_visit(updates: DataFrame, stop_times: DataFrame, distinct: bool) -> DataFrame:
    """Add the `visit` that matches each update, or null if there is none.

    Updates of non-skewed trips are shuffled once and stay colocated, so they compress well.
    """

    def maybe_deduplicate(df: DataFrame) -> DataFrame:
        return df.distinct() if distinct else df

    n_tasks = estimate_task_count(updates, stop_times)
    is_long_trip = detect_skewed_groups(
        stop_times.dropna(subset="trip_id"), ["trip_id"], _MAX_CALLS_PER_ARRAY
    )
    is_skewed = combine_skew_conditions(
        detect_skewed_groups(updates, ["trip_id"]), is_long_trip
    )
    unskewed_updates, unskewed_calls = (
        (df if is_skewed is None else df.filter(~is_skewed)).repartition(
            n_tasks, "trip_id"
        )
        for df in (updates, parse_calls(stop_times))
    )
    unskewed_result = _with_visit_by_array_lookup(
        maybe_deduplicate(unskewed_updates), unskewed_calls
    )
    if is_skewed is None:
        return unskewed_result
    skewed_result = _with_visit_by_join(
        maybe_deduplicate(updates.filter(is_skewed)), stop_times.filter(is_skewed)
    )
    return unskewed_result.unionByName(skewed_result)


def with_arrivals(
    updates: DataFrame,
    stop_times: DataFrame,
    zone: str = TIME_ZONE,
    distinct: bool = False,
) -> DataFrame:
    """Add `call_pos`, `scheduled_arrival` and `expected_arrival` to `aligned_updates` output.

    Unlike the live board, this computes times from the run's own `start_date` to handle overnight
    trips, distinguishes repeat visits to a station by stop sequence, and uses absolute times when
    valid. All three columns are null if an update has no valid date or no matching call. If
    `distinct` is set, duplicates are dropped in the same shuffle.
    """
    matched = _with_visit(updates, stop_times, distinct)
    matched = matched.withColumn("day", calendar_date("start_date"))
    call = when(isnotnull("day"), col("visit"))
    scheduled_arrival = time_after_midnight("day", call["arrival_s"])
    has_valid_time = call.isNotNull() & col("arrival.time").between(
        *VALID_EPOCH_RANGE_S
    )
    reported_arrival = local_time(
        timestamp_seconds(when(has_valid_time, col("arrival.time"))), zone
    )
    return matched.select(
        *updates.columns,
        call["src_pos"].alias("call_pos"),
        scheduled_arrival.alias("scheduled_arrival"),
        coalesce(
            reported_arrival, apply_delay(scheduled_arrival, "arrival.delay")
        ).alias("expected_arrival"),
    )


def service_day_arrivals(
    stop_updates: DataFrame, stop_times: DataFrame, zone: str = TIME_ZONE
) -> DataFrame:
    """Return the scheduled and expected arrival for each distinct update that matches a call."""
    input_cols = "stop_sequence", "start_date", "arrival"
    updates = aligned_updates(stop_updates).select(
        *UPDATE_KEY, *TRIP_STATION_KEY, *input_cols
    )
    arrivals = with_arrivals(
        updates.dropna(subset=TRIP_STATION_KEY), stop_times, zone, distinct=True
    )
    return arrivals.filter(isnotnull("call_pos")).drop(*input_cols)


def propagate_delays(stop_updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Forward-fill delays from each trip's first reported call, within each snapshot.

    A call missing from the snapshot takes the last delay reported before it and is flagged as
    `carried`. Reports and calls are merged in stop order, so the cost is linear in the output size.
    """
    snapshot_trip_key = ["snapshot_id", "trip_id"]
    updates = aligned_updates(stop_updates).withColumnRenamed(
        "stop_sequence", "sequence"
    )
    updates = updates.dropna(subset=["trip_id", "sequence", "arrival_delay"])
    # Pack both positions into one bigint, since a struct would force a sort-based aggregation.
    packed_pos = shiftleft(col("entity_pos").cast("bigint"), 32) + col("update_pos")
    reports = updates.groupBy(*snapshot_trip_key, "sequence").agg(
        struct("sequence", max_by("arrival_delay", packed_pos).alias("delay_s")).alias(
            "report"
        )
    )
    calls = stop_times.filter(isnotnull("trip_id")).select(
        col("src_pos").alias("call_pos"),
        "trip_id",
        "stop_id",
        sequence_number("stop_sequence").alias("sequence"),
    )
    start_sequences = updates.groupBy(*snapshot_trip_key).agg(
        F.min("sequence").alias("start")
    )
    calls_to_fill = (
        start_sequences.join(calls, "trip_id").filter("sequence >= start").drop("start")
    )

    is_skewed = combine_skew_conditions(
        detect_skewed_groups(updates, snapshot_trip_key),
        detect_skewed_groups(calls, ["trip_id"]),
    )
    # Reports have a null `call_pos`, so they sort before calls with the same sequence.
    series = Series(snapshot_trip_key, ["sequence", "call_pos"], is_skewed)
    filled = series.with_running(
        union_all([reports, calls_to_fill]), "report", F.max, "report"
    )
    return filled.filter(isnotnull("call_pos")).select(
        *("snapshot_id", "call_pos", "trip_id", "stop_id", "report.delay_s"),
        (col("report.sequence") < col("sequence")).alias("carried"),
    )


def summarize_line_delays(stop_updates: DataFrame, timetable: Timetable) -> DataFrame:
    """Count active and delayed trips and find the most delayed trip, per snapshot and line.

    As with watches, a trip counts toward the line of every route it has in the timetable.
    """
    line_names = timetable.routes.select(
        "route_id", col("route_short_name").alias("line_name")
    )
    trip_routes = timetable.trips.join(line_names.dropna().distinct(), "route_id")
    trip_lines = trip_routes.select("trip_id", "line_name").distinct()
    trip_delays = (
        aligned_updates(stop_updates)
        .groupBy("snapshot_id", "trip_id")
        .agg(F.max(delay_or_zero("arrival_delay")).alias("delay_s"))
    )
    delay_desc_order = struct(-col("delay_s").cast("bigint"), "trip_id")
    return (
        trip_delays.join(trip_lines, "trip_id")
        .groupBy("snapshot_id", "line_name")
        .agg(
            count("*").alias("n_trips"),
            count_if(is_late("delay_s")).alias("n_delayed"),
            F.max("delay_s").alias("max_delay_s"),
            min_by("trip_id", delay_desc_order).alias("worst_trip_id"),
        )
    )


def count_cancellations_and_skips(
    responses: DataFrame, timetable: Timetable
) -> DataFrame:
    """Count cancelled runs, added runs and skipped stops per line and day.

    Only the latest trip update for each run is counted.
    """
    skipped_stops = F.filter(
        "stop_time_update.schedule_relationship",
        lambda status: status == STOP_SCHEDULE_RELATIONSHIPS["SKIPPED"],
    )
    order_cols = ["captured_at", "snapshot_id", "entity_pos"]
    trip_updates = explode_trips(
        decode_responses(responses, SCHEDULE_RELATIONSHIP_FIELDS)
    ).select(
        *order_cols,
        "trip.start_date",
        timetable_trip_id("trip.trip_id").alias("trip_id"),
        col("trip.schedule_relationship").alias("mark"),
        array_size(skipped_stops).alias("n_skipped"),
    )
    runs = last_per_group(
        trip_updates.dropna(subset=RUN_KEY), RUN_KEY, order_cols, ["mark", "n_skipped"]
    )
    return (
        runs.join(trip_lines(timetable), "trip_id", "left")
        .groupBy("line_name", "start_date")
        .agg(
            count("*").alias("n_runs"),
            count_if(col("mark") == TRIP_SCHEDULE_RELATIONSHIPS["CANCELED"]).alias(
                "n_cancelled"
            ),
            count_if(col("mark") == TRIP_SCHEDULE_RELATIONSHIPS["ADDED"]).alias(
                "n_added"
            ),
            F.sum("n_skipped").alias("n_skipped_stops"),
        )
    )
