"""Data quality checks for timetables and watches, and change detection between editions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    max_by,
    struct,
    when,
)

from lateline.functions.ids import sequence_number
from lateline.functions.times import service_seconds
from lateline.operators.editions import (
    EDITION_ORDER,
    get_latest_editions,
    filter_valid_archives,
)
from lateline.operators.schedule import (
    WATCH_TRIP_KEY,
    line_trip_ids,
    station_calls,
    watched_names,
    watched_stops,
)
from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.groups import first_per_group
from lateline.scaling.joins import splittable_join, cross_join_config, union_all
from lateline.scaling.series import Series
from lateline.sources.archives import open_archives
from lateline.sources.schemas import REQUIRED_COLUMNS
from lateline.sources.tables import Timetable
from lateline.storage.scratch import broadcast_if_small, materialize

# The columns that should uniquely identify each table's rows.
PRIMARY_KEYS = {
    "routes": ["route_id"],
    "trips": ["trip_id"],
    "stops": ["stop_id"],
    "stop_times": ["trip_id", "stop_sequence"],
}
# Per table: (foreign key column, referenced table, problem reported for orphaned rows).
FOREIGN_KEYS = {
    "trips": [("route_id", "routes", "unknown_route")],
    "stop_times": [
        ("trip_id", "trips", "unknown_trip"),
        ("stop_id", "stops", "unknown_stop"),
    ],
}


def _flag_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return `src_pos` and `problem` for each row and each rule it violates."""
    problems = array_compact(
        array(*(when(condition, problem) for problem, condition in rules.items()))
    )
    return df.select("src_pos", explode(problems).alias("problem"))


def _find_row_level_violations(table: str, df: DataFrame) -> DataFrame:
    id_cols = [name for name in REQUIRED_COLUMNS[table] if name.endswith("_id")]
    rules = {"missing_id": concat(*id_cols).isNull()}
    if table == "stop_times":
        events = ("arrival", "departure")
        parsed_times = {
            f"{event}_s": service_seconds(f"{event}_time") for event in events
        }
        df = df.withColumns(parsed_times)
        parse_failures = [
            isnotnull(f"{event}_time") & isnull(f"{event}_s") for event in events
        ]
        rules["bad_time"] = parse_failures[0] | parse_failures[1]
        rules["departs_before_arrival"] = col("departure_s") < col("arrival_s")
    return _flag_violations(df, rules)


def _find_duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    key_counts = df.groupBy(*key_cols).agg(
        F.min("src_pos").alias("first"), count("*").alias("n")
    )
    duplicates = splittable_join(df, key_counts.filter(col("n") > 1), key_cols)
    return _flag_violations(duplicates, {"repeated_key": col("src_pos") > col("first")})


def _find_foreign_key_violations(
    df: DataFrame, column: str, parent_df: DataFrame, problem: str
) -> DataFrame:
    parent_keys = parent_df.select(column).distinct()
    orphans = splittable_join(
        df.filter(isnotnull(column)), parent_keys, column, "left_anti"
    )
    return orphans.select("src_pos", lit(problem).alias("problem"))


def _find_out_of_order_calls(stop_times: DataFrame) -> DataFrame:
    calls = stop_times.filter(isnotnull("trip_id"))
    trip_series = Series(
        ["trip_id"], ["src_pos"], detect_skewed_groups(calls, ["trip_id"])
    )
    sequences = calls.select(
        "trip_id", "src_pos", sequence_number("stop_sequence").alias("number")
    )
    lagged_sequences = trip_series.with_previous(
        sequences.dropna(), "previous", "number"
    )
    return _flag_violations(
        lagged_sequences, {"out_of_order": col("previous") > col("number")}
    )


def check_timetable_integrity(timetable: Timetable) -> DataFrame:
    """Return one row per integrity violation, with its table, source position and problem."""
    tables = timetable.by_name()

    def validate_table(table: str, df: DataFrame) -> DataFrame:
        violations = [
            _find_row_level_violations(table, df),
            _find_duplicate_keys(df, PRIMARY_KEYS[table]),
        ]
        for column, parent_table, problem in FOREIGN_KEYS.get(table, []):
            violations.append(
                _find_foreign_key_violations(df, column, tables[parent_table], problem)
            )
        if table == "stop_times":
            violations.append(_find_out_of_order_calls(df))
        return union_all(violations).select(
            lit(table).alias("table_name"), "src_pos", "problem"
        )

    return union_all(validate_table(table, df) for table, df in tables.items())


def diff_timetables(downloads: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the trips added, removed, rerouted or retimed by each feed's latest valid archive.

    A trip's old and new calls are compared by position rather than collected into arrays.
    """
    trip_key = ["feed_id", "trip_id"]
    latest_editions = get_latest_editions(downloads, ["stop_times"])

    def tag_calls(df: DataFrame, is_new: bool) -> DataFrame:
        call = struct(
            "stop_id", struct("arrival_time", "departure_time").alias("times")
        )
        return df.filter(isnotnull("trip_id")).select(
            *trip_key, lit(is_new).alias("is_new"), "src_pos", call.alias("call")
        )

    old_calls = tag_calls(
        stop_times.join(latest_editions.feeds, "feed_id", "left_semi"), is_new=False
    )
    new_calls = tag_calls(latest_editions.timetable.stop_times, is_new=True)
    calls = union_all([old_calls, new_calls])
    trip_series = Series(
        [*trip_key, "is_new"], ["src_pos"], detect_skewed_groups(calls, trip_key)
    )
    call_pairs = (
        trip_series.with_number(calls, "place")
        .groupBy(*trip_key, "place")
        .agg(
            F.max(when(~col("is_new"), col("call"))).alias("old"),
            F.max(when(col("is_new"), col("call"))).alias("new"),
        )
    )

    def has_changed(field: str) -> Column:
        return bool_or(~col(f"old.{field}").eqNullSafe(col(f"new.{field}")))

    change_type = (
        when(count("old") == 0, "added")
        .when(count("new") == 0, "removed")
        .when((count("old") != count("new")) | has_changed("stop_id"), "rerouted")
        .when(has_changed("times"), "retimed")
    )
    trips = call_pairs.groupBy(*trip_key).agg(
        change_type.alias("change"),
        count("old").alias("n_old_calls"),
        count("new").alias("n_new_calls"),
    )
    return trips.filter(isnotnull("change"))


def build_stop_name_history(downloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of stop names per feed and stop.

    Each version covers consecutive valid editions that list the stop under the same name.
    """
    stop_key = ["feed_id", "stop_id"]
    # A stop has one row per edition, so only the stops of a skewed feed can be skewed.
    is_skewed = detect_skewed_groups(downloads, ["feed_id"])
    feed_series = Series(["feed_id"], EDITION_ORDER, is_skewed)
    archive_statuses, extracted = open_archives(downloads, ["stops"])
    editions = materialize(
        feed_series.with_number(filter_valid_archives(archive_statuses), "edition_no")
    )
    next_editions = editions.select(
        "feed_id",
        (col("edition_no") - 1).alias("edition_no"),
        col("fetched_at").alias("until"),
    )
    validity_periods = editions.join(
        next_editions, ["feed_id", "edition_no"], "left"
    ).drop("feed_id")

    stops = extracted.stops.drop("fetched_at").filter(isnotnull("stop_id"))
    stop_names = first_per_group(
        stops, ["archive_id", *stop_key], ["src_pos"], ["stop_name"]
    )
    stop_series = Series(stop_key, ["edition_no"], is_skewed)
    lagged_names = stop_series.with_previous(
        stop_names.join(validity_periods, "archive_id"),
        "before",
        struct("edition_no", "stop_name"),
    )
    is_consecutive = col("before.edition_no").eqNullSafe(col("edition_no") - 1)
    is_same_version = is_consecutive & col("before.stop_name").eqNullSafe(
        col("stop_name")
    )
    versioned = stop_series.with_running(
        lagged_names, "version_no", F.sum, (~is_same_version).cast("int")
    )
    versions = versioned.groupBy(*stop_key, "version_no", "stop_name").agg(
        F.min("fetched_at").alias("valid_from"),
        max_by("until", "edition_no").alias("valid_to"),
    )
    return versions.withColumn("version_no", col("version_no").cast("int"))


def _find_closest_stop_names(unmatched_names: DataFrame, stops: DataFrame) -> DataFrame:
    """Find the closest stop name by edit distance for each of the few unmatched watched names."""
    named_stops = stops.dropna(subset=["stop_id", "stop_name"])
    candidates = named_stops.select(col("stop_name").alias("suggestion")).distinct()
    distance_order = [levenshtein("stop_name", "suggestion"), "suggestion"]
    name_pairs = cross_join_config(
        candidates, unmatched_names.select("stop_name").distinct()
    )
    return first_per_group(name_pairs, ["stop_name"], distance_order, ["suggestion"])


def audit_watches(timetable: Timetable, watches: DataFrame) -> DataFrame:
    """Report whether each watched stop name exists and is served by the watch's line."""
    entry_key = ["watch_id", "stop_name"]
    stops = watched_stops(timetable.stops, watches).select(*entry_key, "station_id")
    stations = broadcast_if_small(stops.dropna().distinct())
    calls = station_calls(timetable.stop_times).join(stations, "station_id")
    trips = calls.select(*entry_key, "trip_id").distinct()
    line_trips = trips.join(line_trip_ids(timetable, watches), WATCH_TRIP_KEY)
    station_counts = stations.groupBy(*entry_key).agg(count("*").alias("n_stations"))
    trip_counts = line_trips.groupBy(*entry_key).agg(count("*").alias("n_line_trips"))

    entries = watched_names(watches)
    suggestions = _find_closest_stop_names(
        entries.join(stations, entry_key, "left_anti"), timetable.stops
    )
    status = (
        when(col("n_stations") == 0, "unknown_name")
        .when(col("n_line_trips") == 0, "not_served")
        .otherwise("ok")
    )
    return (
        entries.join(station_counts, entry_key, "left")
        .join(trip_counts, entry_key, "left")
        .fillna(0)
        .join(suggestions, "stop_name", "left")
        .select(
            *entry_key,
            "n_stations",
            "n_line_trips",
            status.alias("status"),
            "suggestion",
        )
    )
