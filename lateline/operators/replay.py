"""Replay historical responses against the timetable edition active for their feed at the time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_replace, struct

from lateline.functions.delays import LATE_THRESHOLD_S
from lateline.functions.times import TIME_ZONE
from lateline.operators.alerts import build_payloads
from lateline.operators.board import watched_updates
from lateline.operators.editions import EDITION_ORDER, filter_valid_archives
from lateline.operators.report import delay_report
from lateline.operators.schedule import WatchedLines
from lateline.operators.updates import flatten_updates
from lateline.scaling.crowding import deduplicate_hot_keys, detect_skewed_groups
from lateline.scaling.joins import union_all
from lateline.scaling.series import Series
from lateline.sources.archives import open_archives
from lateline.sources.realtime import decode_responses
from lateline.storage.scratch import broadcast_if_small, materialize


def resolve_active_editions(responses: DataFrame, archives: DataFrame) -> DataFrame:
    """Map each poll to its feed's latest `archive_id` as of the poll time, if there is one.

    Downloads and polls are unioned into one timeline per feed and the latest edition is
    forward-filled, which avoids comparing each poll with every edition.
    """
    editions = archives.select(
        "feed_id",
        col("fetched_at").alias("at"),
        struct(*EDITION_ORDER).alias("edition"),
    )
    polls = responses.select(
        "feed_id", col("captured_at").alias("at"), "snapshot_id"
    ).distinct()
    feeds = union_all(rows.select("feed_id") for rows in (archives, responses))
    # Editions have a null snapshot ID, so they sort before polls with the same timestamp.
    timeline = Series(
        ["feed_id"], ["at", "snapshot_id"], detect_skewed_groups(feeds, ["feed_id"])
    )
    filled = timeline.with_running(
        union_all([editions, polls]), "edition", F.max, "edition"
    )
    return filled.select("snapshot_id", "edition.archive_id").dropna()


def _namespace_ids_by_edition(rows: DataFrame) -> DataFrame:
    """Prefix IDs with the archive ID so all editions can be joined at once without collisions."""
    prefix = concat(col("archive_id").cast("string"), lit("/"))
    id_cols = {"route_id", "trip_id", "stop_id", "station_id"}.intersection(
        rows.columns
    )
    return rows.withColumns({name: concat(prefix, name) for name in id_cols})


def replay_alerts(
    responses: DataFrame,
    downloads: DataFrame,
    watches: DataFrame,
    threshold_s: int = LATE_THRESHOLD_S,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Compute each response's alerts, using the edition active at the time as the whole timetable.

    Responses that predate their feed's first valid download produce no alerts, not even errors.
    """
    validation_results, records = open_archives(downloads)
    active_editions = materialize(
        resolve_active_editions(responses, filter_valid_archives(validation_results))
    )
    archive_ids = broadcast_if_small(active_editions.select("archive_id").distinct())
    timetable = records.transform(
        lambda rows: rows.join(archive_ids, "archive_id", "left_semi")
    )
    lines = WatchedLines.of(timetable.transform(_namespace_ids_by_edition), watches)

    # Decode bodies in the tasks that read them. Only updates at stations watched in at least one
    # edition are shuffled for the join to their own edition.
    decoded = materialize(
        decode_responses(deduplicate_hot_keys(responses, ["snapshot_id"]))
    )
    unprefixed_id = regexp_replace("station_id", r"\A[^/]*/", "").alias("station_id")
    watched_station_ids = broadcast_if_small(
        lines.stations.select(unprefixed_id).distinct()
    )
    updates = flatten_updates(decoded, time_zone).join(
        watched_station_ids, "station_id", "left_semi"
    )
    updates = _namespace_ids_by_edition(updates.join(active_editions, "snapshot_id"))
    report = delay_report(
        watched_updates(updates, lines.stations), lines.schedule, threshold_s
    )
    alerts = build_payloads(report, decoded, watches)
    return alerts.join(active_editions, "snapshot_id").select(
        "watch_id", "snapshot_id", "archive_id", "kind", "report"
    )
