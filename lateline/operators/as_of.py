"""Build delay reports using point-in-time joins against a versioned timetable.

Timetable rows carry a validity interval, which every join with a poll checks. This handles any
number of downloads between polls in a single pass, without copying the timetable for each.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, sha2, struct, unix_micros, when

from lateline.functions.delays import LATE_THRESHOLD_S
from lateline.functions.ids import station_id
from lateline.operators.editions import (
    EDITION_ORDER,
    merge_feed_timetables,
    filter_downloads_by_id,
    filter_valid_archives,
)
from lateline.operators.report import POLLED_TRIP_KEY, delay_report, late_arrivals
from lateline.operators.schedule import (
    WATCH_TRIP_KEY,
    degenerate_trips,
    drop_degenerate_trips,
    trip_endpoints,
    watched_names,
)
from lateline.scaling.groups import first_per_group
from lateline.scaling.joins import splittable_join
from lateline.scaling.repeats import deduplicate_by_key
from lateline.sources.archives import open_archives
from lateline.sources.tables import Timetable
from lateline.sources.tasks import register_module_by_value
from lateline.storage.edition_history import EditionHistory
from lateline.storage.scratch import broadcast_if_small, materialize

register_module_by_value(__name__)

_CONTENT_KEY = ["feed_id", "digest"]
_VALIDITY_COLUMNS = ["valid_from", "valid_until"]
_CALL_COLUMNS = ["src_pos", "trip_id", "station_id", "arrival_time"]
_WATCH_STATION_KEY = ["watch_id", "station_id"]


def _filter_size_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep each feed's first download and those whose declared size differs from the stored size.

    The input must be sorted by feed, then by edition order.
    """
    stored_feed_size = None
    for batch in batches:
        mask = []
        for row in batch.select(
            ["feed_id", "content_length", "stored_length"]
        ).to_pylist():
            mask.append(
                (row["feed_id"], row["content_length"] or 0) != stored_feed_size
            )
            if mask[-1]:
                stored_feed_size = row["feed_id"], row["stored_length"]
        yield batch.filter(pa.array(mask, pa.bool_()))


def load_edition_history(downloads: DataFrame, history: EditionHistory) -> None:
    """Record the editions each feed would load if refreshed after every download, in time order.

    A download is skipped if it is invalid or declares the size stored for its feed at the time.
    That depends on earlier downloads, which may arrive out of order. Every valid download is
    therefore retained, with identical content extracted only once, and a feed's history is
    recomputed whenever it gains a download.
    """
    metadata = downloads.withColumn("digest", sha2("content", 256)).drop("content")
    metadata = materialize(metadata.dropDuplicates(["archive_id"]))
    existing = materialize(history.offers().join(metadata, "feed_id", "left_semi"))
    metadata = metadata.join(existing, "archive_id", "left_anti")
    unseen = metadata.join(existing, _CONTENT_KEY, "left_anti")
    first_per_digest = first_per_group(
        unseen, _CONTENT_KEY, EDITION_ORDER, ["archive_id"]
    )
    validation_results, records = open_archives(
        deduplicate_by_key(
            filter_downloads_by_id(first_per_digest, downloads), "archive_id"
        )
    )

    extracted = filter_valid_archives(validation_results).join(
        first_per_digest, ["feed_id", "archive_id"]
    )
    extracted = extracted.selectExpr(
        *_CONTENT_KEY,
        "byte_length stored_length",
        "archive_id filed_as",
        "fetched_at filed_at",
    )
    contents = extracted.union(existing.select(extracted.columns).distinct())
    added = materialize(splittable_join(metadata, contents, _CONTENT_KEY))
    # Each size check depends on the previous one, so a feed is processed in order by one task.
    candidates = existing.unionByName(added).repartition("feed_id")
    sorted_candidates = candidates.sortWithinPartitions("feed_id", *EDITION_ORDER)
    history.add(
        added,
        records,
        sorted_candidates.mapInArrow(_filter_size_changes, candidates.schema),
    )


def _join_as_of(
    events: DataFrame, versioned: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each event to the versioned rows that are valid at its `instant`."""
    joined = splittable_join(events, versioned, join_keys)
    return joined.filter("valid_from <= instant AND instant < valid_until").drop(
        *_VALIDITY_COLUMNS
    )


def _versioned_stations(
    stops: DataFrame, period: range, watches: DataFrame
) -> DataFrame:
    """Return the stop rows that may rank first for a watch and station at some point in the period.

    Every feed lists a hub station. Feeds that sort after the first one to list it for the whole
    period can be pruned.
    """
    matched_stops = stops.join(watched_names(watches), "stop_name").withColumns(
        {"station_id": station_id("stop_id"), "stop_pos": col("src_pos")}
    )
    station_feed_key = [*_WATCH_STATION_KEY, "feed_id"]
    first_stops = first_per_group(
        matched_stops,
        [*station_feed_key, *_VALIDITY_COLUMNS],
        ["stop_pos"],
        ["stop_pos", "stop_name"],
    )
    covers_period = F.sum(col("valid_until") - col("valid_from")) == len(period)
    feeds = first_stops.groupBy(*station_feed_key).agg(
        when(covers_period, col("feed_id")).alias("steady")
    )
    cutoff_feeds = feeds.groupBy(*_WATCH_STATION_KEY).agg(
        F.min("steady").alias("steady")
    )
    candidates = first_stops.join(cutoff_feeds, _WATCH_STATION_KEY).filter(
        "feed_id <= coalesce(steady, feed_id)"
    )
    return broadcast_if_small(candidates.drop("feed_id", "steady"))


def _versioned_line_trips(timetable: Timetable, watches: DataFrame) -> DataFrame:
    """Return the validity intervals in which each trip belongs to a route of a watch's line."""
    lines = watches.select("watch_id", col("line_name").alias("route_short_name"))
    routes = timetable.routes.join(lines, "route_short_name")
    routes = routes.select(
        "watch_id", "route_id", struct(*_VALIDITY_COLUMNS).alias("route")
    ).distinct()
    return timetable.trips.join(routes, "route_id").select(
        *WATCH_TRIP_KEY,
        greatest("valid_from", "route.valid_from").alias("valid_from"),
        least("valid_until", "route.valid_until").alias("valid_until"),
    )


def report_as_of(
    updates: DataFrame,
    versioned_timetable: Timetable,
    period: range,
    watches: DataFrame,
    threshold_s: int = LATE_THRESHOLD_S,
) -> DataFrame:
    """Build the `delay_report` for polls in a period, using its `EditionHistory.during` rows."""
    timetable = merge_feed_timetables(versioned_timetable)
    stations = _versioned_stations(timetable.stops, period, watches)
    events = updates.withColumn("instant", unix_micros("captured_at"))
    watched = materialize(_join_as_of(events, stations, ["station_id"]))

    delayed = (
        late_arrivals(watched, threshold_s)
        .select(*POLLED_TRIP_KEY, "instant")
        .distinct()
    )
    line_trips = _join_as_of(
        delayed, _versioned_line_trips(timetable, watches), WATCH_TRIP_KEY
    ).distinct()
    stop_times = timetable.stop_times.withColumn("station_id", station_id("stop_id"))
    watched_stop_times = stop_times.select(*_CALL_COLUMNS, *_VALIDITY_COLUMNS).join(
        stations, "station_id", "left_semi"
    )
    calls = _join_as_of(line_trips, watched_stop_times, ["trip_id"])
    calls = _join_as_of(
        calls,
        stations.select(*_WATCH_STATION_KEY, *_VALIDITY_COLUMNS),
        _WATCH_STATION_KEY,
    )

    # A watch's schedule can differ per poll, so use the composite key as `watch_id` from here on.
    watch_snapshot_key = struct("watch_id", "snapshot_id")
    calls = materialize(
        calls.select(watch_snapshot_key.alias("watch_id"), *_CALL_COLUMNS)
    )
    schedule = drop_degenerate_trips(calls, degenerate_trips(trip_endpoints(calls)))
    report = delay_report(
        watched.withColumn("watch_id", watch_snapshot_key), schedule, threshold_s
    )
    return report.withColumn("watch_id", col("watch_id.watch_id"))
