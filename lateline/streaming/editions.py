"""Streaming jobs on timetable downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, unix_micros

from lateline.functions.delays import LATE_THRESHOLD_S
from lateline.functions.times import TIME_ZONE
from lateline.operators.alerts import decode_unprocessed, build_payloads
from lateline.operators.as_of import load_edition_history, report_as_of
from lateline.operators.editions import (
    ROW_COUNT_COLUMNS,
    summarize_feeds,
    load_newer_editions,
)
from lateline.operators.replay import resolve_active_editions
from lateline.operators.updates import flatten_updates
from lateline.scaling.joins import union_all
from lateline.storage.edition_history import EditionHistory
from lateline.storage.outbox import Outbox
from lateline.storage.scratch import cached
from lateline.storage.timetables import TimetableStore
from lateline.streaming.job import StreamJob


class TimetableEditions(StreamJob, TimetableStore):
    """Keeps each feed's latest valid archive loaded, regardless of arrival order."""

    def absorb(self, batch: DataFrame) -> None:
        load_newer_editions(batch, self)

    def result(self) -> DataFrame:
        """Return the loaded archive and its row counts for each feed."""
        summary = summarize_feeds(self.editions())
        return summary.select("feed_id", "archive_id", "fetched_at", *ROW_COUNT_COLUMNS)


class DownloadIngest(StreamJob, EditionHistory):
    """Maintains the edition history, regardless of how downloads are ordered or batched."""

    def absorb(self, batch: DataFrame) -> None:
        load_edition_history(batch, self)

    def result(self) -> DataFrame:
        """Return the loaded editions."""
        return self.loads()


class RefreshingAlerts(StreamJob, Outbox):
    """Runs the full pipeline as a long-running service on streams of responses and `downloads`.

    Each batch of responses waits for `history` to catch up with the downloads, using its own
    batches and checkpoint. Each new response is then evaluated against all feeds' rows as of its
    capture time, including any download with the same timestamp. A late-arriving download still
    applies to polls that are processed after it arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        watches: DataFrame,
        downloads: DataFrame,
        threshold_s: int = LATE_THRESHOLD_S,
        zone: str = TIME_ZONE,
    ) -> None:
        super().__init__(spark, path)
        self.history = DownloadIngest(spark, f"{self.path}/timetable")
        self.watches = watches
        self.downloads = downloads
        self.threshold_s = threshold_s
        self.zone = zone

    def transform(self, source: DataFrame) -> DataFrame:
        # Download ids are included only to trigger a batch when there are no new responses.
        return union_all([source, self.downloads.select("archive_id")])

    def absorb(self, batch: DataFrame) -> None:
        self.history.start(self.downloads).awaitTermination()
        with cached(
            decode_unprocessed(batch.filter(isnotnull("snapshot_id")), self)
        ) as decoded:
            captured_us = unix_micros("captured_at")
            min_us, max_us = decoded.select(
                F.min(captured_us), F.max(captured_us)
            ).first()
            if min_us is not None:
                self.add(self._alerts(decoded, range(min_us, max_us + 1)), decoded)

    def _alerts(self, decoded: DataFrame, period: range) -> DataFrame:
        editions = self.history.during(period)
        updates = flatten_updates(decoded, self.zone)
        report = report_as_of(
            updates, editions.timetable, period, self.watches, self.threshold_s
        )
        active = resolve_active_editions(
            decoded, editions.feeds.filter(isnotnull("archive_id"))
        )
        return build_payloads(report, decoded, self.watches).join(
            active, "snapshot_id", "left"
        )

    def result(self) -> DataFrame:
        """Return the outbox, with the `archive_id` that was active for each poll's feed, if any."""
        return self.alerts("archive_id")
