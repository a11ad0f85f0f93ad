"""End-to-end delay reporting pipeline, independent of the input source."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import size
from pyspark.sql.streaming import StreamingQuery

from lateline.functions.delays import LATE_THRESHOLD_S
from lateline.functions.times import TIME_ZONE
from lateline.operators.alerts import publish_alerts
from lateline.operators.editions import merge_feed_timetables, refresh_timetable
from lateline.operators.notices import changed_notices
from lateline.operators.schedule import WatchedLines
from lateline.scaling.threads import run_concurrently
from lateline.storage.outbox import Outbox
from lateline.storage.timetables import Editions, TimetableStore
from lateline.streaming.polls import DelayAlerts

# All notices are stored, but only this many are logged: those that affect the most watches.
MAX_LOGGED_NOTICES = 10

_log = logging.getLogger(__name__)


class Reporter:
    """Maintains the watches' timetable and outbox in `timetable` and `alerts` under `output_dir`.

    Every method is safe to retry, even after an interruption, without duplicating or losing rows.
    """

    def __init__(
        self,
        watches: DataFrame,
        output_dir: str,
        threshold_s: int = LATE_THRESHOLD_S,
        zone: str = TIME_ZONE,
    ) -> None:
        self.watches = watches
        self.threshold_s = threshold_s
        self.zone = zone
        self.timetables = TimetableStore(
            watches.sparkSession, f"{output_dir}/timetable"
        )
        self.outbox = Outbox(watches.sparkSession, f"{output_dir}/alerts")

    def refresh(
        self,
        downloads: DataFrame,
        initial_editions: Editions | None = None,
        force: bool = False,
        polled: DataFrame | None = None,
    ) -> DataFrame:
        """Validate and load the changed downloads, and return each feed's status and reason.

        Feeds whose timetable is stale or missing get a notice, including the feeds in `polled`.
        """
        store = self.timetables
        build_notices = partial(changed_notices, store.notices(), self.watches, polled)
        return refresh_timetable(
            downloads, store, initial_editions, force, build_notices
        )

    def notices(self) -> DataFrame:
        """Return feeds whose timetable is stale or missing, with reasons and affected watches."""
        return self.timetables.notices()

    def lines(self) -> WatchedLines:
        """Return the watches' stations and schedules from the current timetables of all feeds."""
        timetable = merge_feed_timetables(self.timetables.editions().timetable)
        return WatchedLines.of(timetable, self.watches)

    def alert(self, responses: DataFrame) -> DataFrame:
        """Publish alerts for unprocessed responses and return all alerts in the outbox."""
        publish_alerts(responses, self.lines, self.outbox, self.threshold_s, self.zone)
        return self.outbox.alerts()

    def run(
        self,
        downloads: DataFrame,
        responses: DataFrame,
        initial_editions: Editions | None = None,
        force: bool = False,
    ) -> DataFrame:
        """Refresh the timetable, log active notices as warnings, and publish alerts."""
        self.refresh(downloads, initial_editions, force, polled=responses)
        alerts, _ = run_concurrently(partial(self.alert, responses), self._log_notices)
        return alerts

    def follow(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming version of `alert`. Each batch uses the latest committed timetable."""
        spark = self.outbox.spark
        path = self.outbox.path
        version = self.timetables.commits
        job = DelayAlerts(spark, path, self.lines, self.threshold_s, self.zone, version)
        return job.start(responses, every)

    def _log_notices(self) -> None:
        top_notices = (
            self.notices()
            .orderBy(size("watch_ids").desc(), "feed_id")
            .take(MAX_LOGGED_NOTICES)
        )
        for notice in top_notices:
            reason = "" if notice.reason in notice.message else f" ({notice.reason})"
            _log.warning("%s: %s%s", notice.feed_id, notice.message, reason)
        if len(top_notices) == MAX_LOGGED_NOTICES:
            _log.warning("Any further notices are in %s", self.timetables.path)
