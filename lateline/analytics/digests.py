"""Nightly job that ingests raw polls into a validated history and builds daily digests per watch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_date

from lateline.analytics.observations import observations
from lateline.analytics.screening import CLEAN, QUARANTINE, with_problems
from lateline.functions.delays import LATE_THRESHOLD_S, is_late
from lateline.functions.ids import station_id
from lateline.functions.text import DIGEST_MESSAGE, format_template, json_payload
from lateline.functions.times import TIME_ZONE, calendar_date
from lateline.operators.schedule import (
    calls_at_stops,
    calls_of_trips,
    line_trip_ids,
    watched_stations,
)
from lateline.operators.updates import as_stop_updates
from lateline.scaling.joins import union_all, filter_by_batch_ids
from lateline.sources.realtime import (
    ALL_FIELDS,
    decode_responses,
    deduplicate_responses,
)
from lateline.sources.tables import Timetable
from lateline.storage.scratch import (
    broadcast_if_small,
    materialize,
    short_lived_scratch,
)
from lateline.storage.store import Store, Table, upsert_by

_DIGEST_KEY = ["watch_id", "service_date"]


def _service_day() -> Column:
    return unix_date(calendar_date("start_date"))


SNAPSHOTS = Table("snapshots", "snapshot_id bigint, error string")
HISTORY = Table("history", CLEAN.schema, day=_service_day)
DIGESTS = Table(
    "digests",
    "watch_id bigint, service_date date, n_runs bigint, n_late_runs bigint, max_delay_s int, "
    "worst_trip_id string, worst_station_id string, payload string",
    merge=upsert_by(*_DIGEST_KEY),
)


def build_daily_digests(
    valid_updates: DataFrame,
    timetable: Timetable,
    watches: DataFrame,
    threshold_s: int = LATE_THRESHOLD_S,
) -> DataFrame:
    """Summarize final delays on each watch's line and stations by service day, with a JSON payload.

    `valid_updates` must have passed validation. Ties for the most delayed arrival are broken by the
    lowest trip id, then the lowest station id.
    """
    stations = watched_stations(timetable.stops, watches)
    watched_updates = valid_updates.join(
        stations, station_id("stop_id") == stations["station_id"], "left_semi"
    )
    station_observations = calls_at_stops(observations(watched_updates), stations)
    line_observations = calls_of_trips(
        station_observations, line_trip_ids(timetable, watches)
    )
    delay_desc_order = struct(
        (-col("delay_s")).alias("lead_s"), "trip_id", "station_id"
    )
    runs = line_observations.withColumn("service_date", calendar_date("start_date"))
    runs = runs.groupBy(*_DIGEST_KEY, "trip_id").agg(
        F.min(delay_desc_order).alias("worst")
    )
    daily_stats = runs.groupBy(*_DIGEST_KEY).agg(
        count("*").alias("n_runs"),
        count_if(is_late(-col("worst.lead_s"), threshold_s)).alias("n_late_runs"),
        F.min("worst").alias("worst"),
    )
    message = format_template(
        DIGEST_MESSAGE, "line_name", "service_date", "n_late_runs", "n_runs"
    )
    return daily_stats.join(watches, "watch_id").select(
        *(*_DIGEST_KEY, "n_runs", "n_late_runs"),
        (-col("worst.lead_s")).alias("max_delay_s"),
        *(
            col("worst")[name].alias(f"worst_{name}")
            for name in ("trip_id", "station_id")
        ),
        json_payload(message).alias("payload"),
    )


class DigestStore(Store):
    """Store for the history, quarantine and digests. Each nightly batch updates them atomically."""

    tables = (SNAPSHOTS, HISTORY, QUARANTINE, DIGESTS)

    def add_night(
        self,
        stop_updates: DataFrame,
        responses: DataFrame,
        timetable: Timetable,
        watches: DataFrame,
        threshold_s: int = LATE_THRESHOLD_S,
        zone: str = TIME_ZONE,
    ) -> None:
        """Ingest new snapshots, preferring `stop_updates` when a snapshot is also in `responses`.

        Snapshots are validated independently, so existing ones are not revalidated. Only service
        days with new valid updates are reread, and only changed digests are written.
        """
        with short_lived_scratch():
            new_updates, new_responses = self._new(stop_updates), self._new(responses)
            update_snapshot_ids = materialize(
                new_updates.select("snapshot_id").distinct()
            )
            overlapping_ids = broadcast_if_small(
                filter_by_batch_ids(update_snapshot_ids, new_responses, "snapshot_id")
            )
            new_responses = deduplicate_responses(
                new_responses.join(overlapping_ids, "snapshot_id", "left_anti")
            )
            decoded = materialize(decode_responses(new_responses, ALL_FIELDS))

            updates = new_updates.unionByName(as_stop_updates(decoded))
            checked_updates = materialize(
                with_problems(updates, timetable.stop_times, zone)
            )
            valid_updates = checked_updates.filter("size(problems) = 0").drop(
                "problems"
            )
            affected_day_updates = valid_updates.unionByName(
                self.written_on_days_of(HISTORY, valid_updates)
            )
            digests = build_daily_digests(
                affected_day_updates, timetable, watches, threshold_s
            )
            changes = {
                SNAPSHOTS: union_all(
                    [update_snapshot_ids, decoded.select("snapshot_id", "error")]
                ),
                QUARANTINE: checked_updates.filter("size(problems) > 0"),
                DIGESTS: digests.subtract(self.digests()),
            }
            with self.commit() as commit:
                commit.write_days(HISTORY, valid_updates, "start_date")
                commit.write_all(changes)

    def digests(self) -> DataFrame:
        """Return the current digest for each watch and service day."""
        return self.read(DIGESTS)

    def changed_after(self, commit: int) -> DataFrame:
        """Return the digests inserted or updated after the given commit, each with its `commit`."""
        return self.changes_after(DIGESTS, commit)

    def _new(self, df: DataFrame) -> DataFrame:
        if not self.commits():
            return df
        batch_ids = materialize(df.select("snapshot_id").distinct())
        existing_snapshots = filter_by_batch_ids(
            self.read(SNAPSHOTS), batch_ids, "snapshot_id"
        )
        return filter_by_batch_ids(
            df,
            batch_ids.join(existing_snapshots, "snapshot_id", "left_anti"),
            "snapshot_id",
        )
