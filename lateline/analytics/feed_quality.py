"""Data quality metrics for realtime feeds, so that missing data is not mistaken for punctuality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    sha2,
    try_divide,
    unhex,
    when,
)

from lateline.analytics.lookups import TRIP_STATION_KEY, parse_calls, trip_lines
from lateline.functions.ids import station_id
from lateline.functions.times import TIME_ZONE, seconds_between, service_date
from lateline.operators.updates import UPDATE_KEY, aligned_updates, board_updates
from lateline.scaling.crowding import deduplicate_hot_keys, detect_skewed_groups
from lateline.scaling.joins import splittable_join, union_all
from lateline.scaling.series import Series
from lateline.scaling.sieves import likely_in
from lateline.sources.realtime import decode_responses
from lateline.sources.tables import Timetable
from lateline.storage.scratch import materialize

# A poll with an ingestion lag above this threshold is stored after the next poll is due.
INGESTION_LAG_THRESHOLD_S = 15 * 60


def compute_realtime_coverage(
    stop_updates: DataFrame, timetable: Timetable
) -> DataFrame:
    """Count how many of each line's trips and trip-station pairs appear in at least one update."""
    planned = parse_calls(timetable.stop_times).select(
        *TRIP_STATION_KEY, lit(True).alias("planned")
    )
    reported = aligned_updates(stop_updates).select(
        *TRIP_STATION_KEY, lit(True).alias("seen")
    )
    calls = (
        union_all([planned, reported])
        .groupBy(*TRIP_STATION_KEY)
        .agg(F.max("planned").alias("planned"), F.max("seen").alias("seen"))
    )
    trip_stats = calls.groupBy("trip_id").agg(
        F.max("seen").alias("seen"),
        count("planned").alias("n_calls"),
        count_if(col("planned") & col("seen")).alias("n_calls_seen"),
    )
    line_stats = (
        trip_lines(timetable)
        .join(trip_stats, "trip_id", "left")
        .fillna(0)
        .groupBy("line_name")
        .agg(
            count("*").alias("n_trips"),
            count("seen").alias("n_trips_seen"),
            F.sum("n_calls").alias("n_calls"),
            F.sum("n_calls_seen").alias("n_calls_seen"),
        )
    )
    return line_stats.withColumn("coverage", try_divide("n_calls_seen", "n_calls"))


def _find_unmatched_pairs(pairs: DataFrame, timetable: Timetable) -> DataFrame:
    """Return the trip-station pairs with no matching call, each with the first check it fails."""
    for flag_col, reference_keys in (
        ("has_call", parse_calls(timetable.stop_times).select(*TRIP_STATION_KEY)),
        ("has_trip", timetable.trips.select("trip_id")),
        (
            "has_station",
            timetable.stops.select(station_id("stop_id").alias("station_id")),
        ),
    ):
        lookup = reference_keys.distinct().withColumn(flag_col, lit(True))
        pairs = splittable_join(pairs, lookup, reference_keys.columns, "left")
    problem = (
        when((col("trip_id") == "") | (col("station_id") == ""), "missing_id")
        .when(isnull("has_trip"), "unknown_trip")
        .when(isnull("has_station"), "unknown_station")
        .when(isnull("has_call"), "off_route")
    )
    return pairs.select(*TRIP_STATION_KEY, problem.alias("problem")).dropna()


def find_unmatched_realtime_ids(
    stop_updates: DataFrame, timetable: Timetable
) -> DataFrame:
    """Report each feed's ids that match no call, with the reason, update count and time range.

    Each distinct id pair is validated once, and only updates of unmatched pairs are counted. The
    rest are prefiltered before any shuffle, regardless of the number of unmatched pairs.
    """
    updates = board_updates(stop_updates)
    unmatched = materialize(
        _find_unmatched_pairs(updates.select(*TRIP_STATION_KEY).distinct(), timetable)
    )
    candidates = likely_in(
        deduplicate_hot_keys(updates, UPDATE_KEY), unmatched, TRIP_STATION_KEY
    )
    unmatched_id = (
        when(col("problem") == "missing_id", "")
        .when(col("problem") == "unknown_station", col("station_id"))
        .otherwise(col("trip_id"))
    )
    return (
        splittable_join(candidates, unmatched, TRIP_STATION_KEY)
        .groupBy("feed_id", "problem", unmatched_id.alias("unmatched_id"))
        .agg(
            count_distinct(*UPDATE_KEY).alias("n_updates"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )


def compute_feed_health(responses: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Count failed, empty, frozen and late-ingested polls per feed and day.

    A successful poll is frozen if its body is identical to that of the feed's previous successful
    poll. Bodies are compared by SHA-256 hash to avoid shuffling them.
    """
    hashed_responses = responses.withColumn("digest", unhex(sha2("content", 256)))
    polls = decode_responses(hashed_responses, fields=None).select(
        *(
            "feed_id",
            "captured_at",
            "snapshot_id",
            "received_at",
            "n_updates",
            "digest",
        ),
        isnotnull("error").alias("failed"),
    )
    is_skewed = detect_skewed_groups(responses, ["feed_id"])
    timeline = Series(["feed_id", "failed"], ["captured_at", "snapshot_id"], is_skewed)
    is_frozen = ~col("failed") & (col("digest") == col("previous"))
    is_ingested_late = (
        seconds_between("captured_at", "received_at") > INGESTION_LAG_THRESHOLD_S
    )
    return (
        timeline.with_previous(polls.distinct(), "previous", "digest")
        .groupBy("feed_id", service_date("captured_at", zone).alias("poll_date"))
        .agg(
            count("*").alias("n_polls"),
            count_if("failed").alias("n_failed"),
            count_if(col("n_updates") == 0).alias("n_empty"),
            count_if(is_frozen).alias("n_frozen"),
            count_if(is_ingested_late).alias("n_stored_late"),
        )
    )
