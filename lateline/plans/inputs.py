"""The input tables of a data directory and the derived views shared across jobs."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from lateline.analytics.delay_tables import FinalDelayStore
from lateline.analytics.observations import RUN_STATION_KEY, observations
from lateline.functions.times import TIME_ZONE
from lateline.operators.board import distinct_updates_at, watched_updates
from lateline.operators.report import watched_arrivals
from lateline.operators.schedule import (
    WatchedLines,
    line_schedule,
    watched_stations,
    watched_stops,
)
from lateline.operators.updates import UPDATE_KEY, board_updates
from lateline.scaling.crowding import deduplicate_hot_keys
from lateline.scaling.threads import run_concurrently
from lateline.sources.realtime import decode_responses
from lateline.sources.tables import InputTables
from lateline.storage.scratch import broadcast_if_small
from lateline.storage.timetables import Editions

TIME_ZONE_SETTING = "spark.lateline.timeZone"


@dataclass(frozen=True)
class Inputs(InputTables):
    """Job inputs. Views are built on first access, so a job requires only the tables it uses."""

    delays_dir: str | None = None

    @cached_property
    def zone(self) -> str:
        """The time zone of the timetable."""
        return self.spark.conf.get(TIME_ZONE_SETTING, TIME_ZONE)

    @cached_property
    def stored_editions(self) -> Editions:
        """The stored timetable with the sizes of its source archives."""
        return Editions.of_extracted(self.timetable, self.read("stored_archives"))

    @cached_property
    def stations(self) -> DataFrame:
        """The stations of each watch."""
        return watched_stations(self.read("stops"), self.watches)

    @cached_property
    def platforms(self) -> DataFrame:
        """The `stops` rows of each watch, including both station and platform rows."""
        return broadcast_if_small(watched_stops(self.read("stops"), self.watches))

    @cached_property
    def lines(self) -> WatchedLines:
        """The watches with their stations and schedules."""
        schedule = line_schedule(self.timetable, self.watches, self.stations)
        return WatchedLines(self.watches, self.stations, schedule)

    @cached_property
    def decoded(self) -> DataFrame:
        """The decoded responses, not deduplicated."""
        return decode_responses(self.responses)

    @cached_property
    def updates(self) -> DataFrame:
        """The update history, normalized for reporting but not deduplicated."""
        return board_updates(self.stop_updates, self.zone)

    @cached_property
    def observed(self) -> DataFrame:
        """The `observations`: final delays from `delays_dir` if set, otherwise from the history."""
        if self.delays_dir is None:
            return observations(self.stop_updates)
        store = FinalDelayStore(self.spark, self.delays_dir)
        if not store.commits():
            raise FileNotFoundError(f"{self.delays_dir} holds no final delays")
        return store.delays().select(*RUN_STATION_KEY, "delay_s")

    @cached_property
    def watched(self) -> DataFrame:
        """The update history at each watch's stations. Only hot keys are deduplicated."""
        return watched_updates(
            deduplicate_hot_keys(self.updates, UPDATE_KEY), self.stations
        )

    @cached_property
    def distinct_watched(self) -> DataFrame:
        """Deduplicated updates, one row per matching watch, before expansion to `platforms`."""
        updates = distinct_updates_at(self.updates, self.stations)
        return watched_updates(updates, self.stations.select("watch_id", "station_id"))

    def for_report(self) -> tuple[DataFrame, DataFrame]:
        """Compute `watched_arrivals` and the schedule concurrently, with one scan each."""
        load_arrivals = partial(watched_arrivals, self.updates, self.stations)
        return tuple(run_concurrently(load_arrivals, lambda: self.lines.schedule))
