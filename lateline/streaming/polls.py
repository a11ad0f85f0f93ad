"""Streaming jobs on raw realtime responses. A response is one row, so no batch splits a poll."""

from collections.abc import Callable, Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
)

from lateline.functions.delays import LATE_THRESHOLD_S, is_late
from lateline.functions.times import TIME_ZONE, service_date
from lateline.operators.alerts import publish_alerts
from lateline.operators.schedule import WatchedLines
from lateline.operators.updates import flatten_updates
from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.joins import union_all
from lateline.scaling.periods import as_periods, merge_periods
from lateline.scaling.series import Series
from lateline.sources.realtime import decode_responses, deduplicate_responses
from lateline.storage.outbox import PROCESSED_POLLS, Outbox, filter_new_responses
from lateline.storage.scratch import RollingScratch, cached
from lateline.storage.store import Table, upsert_by
from lateline.streaming.job import StreamJob

# Longer intervals between successful responses count as gaps. Feeds are polled every 15 minutes.
MAX_FEED_GAP_S = 20 * 60


def _merge_spans(spans: DataFrame) -> DataFrame:
    return merge_periods(spans, "feed_id", MAX_FEED_GAP_S)


_POLL_DDL = "snapshot_id bigint, feed_id string, captured_at timestamp"
FAILURES = Table(
    "failures",
    f"{_POLL_DDL}, service_date date, error string",
    merge=upsert_by("snapshot_id"),
)
UPDATES = Table(
    "updates",
    f"{_POLL_DDL}, entity_pos int, update_pos int, service_date date, "
    "trip_id string, station_id string, arrival_delay int, departure_delay int",
    partition_by=("service_date",),
)
COVERED_SPANS = Table(
    "covered_spans",
    "feed_id string, started_at timestamp, ended_at timestamp",
    _merge_spans,
)


def _get_failures(decoded: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    failed = decoded.filter(isnotnull("error"))
    return failed.withColumn("service_date", service_date("captured_at", zone))


class DelayAlerts(StreamJob, Outbox):
    """Writes the alerts for each incoming response to the outbox.

    `lines` is computed for the first batch and cached until `version` changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lines: Callable[[], WatchedLines],
        threshold_s: int = LATE_THRESHOLD_S,
        zone: str = TIME_ZONE,
        version: Callable[[], Iterable[int]] = tuple,
    ) -> None:
        super().__init__(spark, path)
        scratch = RollingScratch()

        @lru_cache(maxsize=1)
        def get_cached_lines(*_version: int) -> WatchedLines:
            with scratch.next():
                return lines().precomputed()

        self.lines = lambda: get_cached_lines(*version())
        self.threshold_s = threshold_s
        self.zone = zone

    def absorb(self, batch: DataFrame) -> None:
        publish_alerts(batch, self.lines, self, self.threshold_s, self.zone)

    def result(self) -> DataFrame:
        """Return the alerts in the outbox."""
        return self.alerts()


class UpdateIngest(StreamJob):
    """Decodes responses and writes each update exactly once, partitioned by service date."""

    tables = (PROCESSED_POLLS, FAILURES, UPDATES)

    def __init__(self, spark: SparkSession, path: str, zone: str = TIME_ZONE) -> None:
        super().__init__(spark, path)
        self.zone = zone

    def absorb(self, batch: DataFrame) -> None:
        new_responses = deduplicate_responses(filter_new_responses(batch, self))
        with cached(
            decode_responses(new_responses)
        ) as decoded, self.commit() as commit:
            commit.write(UPDATES, flatten_updates(decoded, self.zone))
            commit.write_all(
                {PROCESSED_POLLS: decoded, FAILURES: _get_failures(decoded, self.zone)}
            )

    def updates(self) -> DataFrame:
        """Return all stored updates."""
        return self.read(UPDATES)

    def failures(self) -> DataFrame:
        """Return the failed responses with their errors."""
        return self.read(FAILURES)

    def result(self) -> DataFrame:
        """Return snapshot, update and failure counts per feed and service date."""
        group_keys = ["feed_id", "service_date"]
        update_counts = (
            self.updates()
            .groupBy(*group_keys)
            .agg(
                count_distinct("snapshot_id").alias("n_snapshots"),
                count("*").alias("n_updates"),
                count_if(is_late("arrival_delay")).alias("n_late"),
            )
        )
        failure_counts = (
            self.failures().groupBy(*group_keys).agg(count("*").alias("n_failed"))
        )
        return update_counts.join(failure_counts, group_keys, "full").fillna(0)


class FeedGaps(StreamJob):
    """Tracks gaps in which a feed had no successful response, so delays could not be reported.

    The job stores the covered spans, which a late-arriving response can only extend or merge. Gaps
    are derived from the intervals between them.
    """

    tables = (COVERED_SPANS, FAILURES)

    def transform(self, source: DataFrame) -> DataFrame:
        validated = decode_responses(source, fields=None)
        return validated.select("snapshot_id", "feed_id", "captured_at", "error")

    def absorb(self, batch: DataFrame) -> None:
        with cached(batch) as polls, self.commit() as commit:
            successful_polls = polls.filter(isnull("error"))
            commit.write(
                COVERED_SPANS, _merge_spans(as_periods(successful_polls, "captured_at"))
            )
            commit.write(FAILURES, _get_failures(polls).distinct())

    def result(self) -> DataFrame:
        """Return each gap with its count of failed polls; 0 means the feed was not polled."""
        spans = self.read(COVERED_SPANS).withColumn("at", col("started_at"))
        failures = self.read(FAILURES).selectExpr(
            "feed_id", "captured_at as at", "snapshot_id"
        )
        events = union_all([spans, failures])
        # Spans have a null snapshot id, so they sort before failures with the same timestamp.
        timeline = Series(
            ["feed_id"],
            ["at", "snapshot_id"],
            detect_skewed_groups(events, ["feed_id"]),
        )
        coverage = timeline.with_running(events, "covered_until", F.max, "ended_at")
        return (
            timeline.with_previous(coverage, "gap_start", "covered_until")
            .filter("at > gap_start")
            .groupBy("feed_id", "gap_start")
            .agg(
                F.min("started_at").alias("gap_end"),
                count("snapshot_id").alias("n_failed"),
            )
            .filter(isnotnull("gap_end"))
        )
