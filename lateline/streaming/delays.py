"""Streaming jobs on stop time updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    unix_date,
    when,
    window,
)

from lateline.analytics.lookups import TRIP_STATION_KEY, trip_lines
from lateline.analytics.observations import (
    RUN_KEY,
    RUN_STATION_KEY,
    get_arrival_forecasts,
)
from lateline.functions.delays import LATE_THRESHOLD_S, is_late
from lateline.functions.times import (
    calendar_date,
    day_number,
    seconds_between,
    time_bucket_start,
)
from lateline.operators.updates import (
    UPDATE_ORDER,
    UPDATE_KEY,
    aligned_updates,
    board_updates,
)
from lateline.scaling.crowding import detect_skewed_groups, distinct_for_groups
from lateline.scaling.groups import first_per_group, last_per_group
from lateline.scaling.joins import splittable_join, union_all
from lateline.scaling.periods import as_periods, merge_periods
from lateline.scaling.series import Series
from lateline.sources.tables import Timetable
from lateline.storage.scratch import broadcast_if_small, materialize
from lateline.storage.store import Table, upsert_by
from lateline.streaming.job import StreamJob

# Maximum time after a delay report in which an on-time report clears it.
ALL_CLEAR_WINDOW_S = 60 * 60
# Maximum gap between delay reports within one disruption.
DISRUPTION_GAP_S = 30 * 60
# Window duration and slide interval for live line metrics.
WINDOW_S, SLIDE_S = 60 * 60, 15 * 60

_UPDATE_DDL = (
    "snapshot_id bigint, entity_pos int, update_pos int, captured_at timestamp"
)
_RUN_STATION_DDL = "start_date string, trip_id string, station_id string"


def _poll_epoch_day() -> Column:
    return day_number("captured_at")


def _run_epoch_day() -> Column:
    return unix_date(calendar_date("start_date"))


LATEST_DELAYS = Table(
    "latest_delays",
    "trip_id string, station_id string, arrival_delay int, departure_delay int, "
    "captured_at timestamp, snapshot_id bigint",
    merge=upsert_by(*TRIP_STATION_KEY),
)


class LatestDelays(StreamJob):
    """Tracks the latest delays per trip and station. Older updates never overwrite newer ones."""

    tables = (LATEST_DELAYS,)
    output_mode = "update"

    def transform(self, source: DataFrame) -> DataFrame:
        value_columns = [
            "arrival_delay",
            "departure_delay",
            "captured_at",
            "snapshot_id",
        ]
        return last_per_group(
            board_updates(source), TRIP_STATION_KEY, UPDATE_ORDER, value_columns
        )

    def absorb(self, batch: DataFrame) -> None:
        with self.commit() as commit:
            commit.write(LATEST_DELAYS, batch)

    def result(self) -> DataFrame:
        """Return one row per trip and station, across all days."""
        return self.read(LATEST_DELAYS)


FIRST_ALERTS = Table(
    "first_alerts",
    "watch_id bigint, start_date string, trip_id string, snapshot_id bigint, "
    "captured_at timestamp, station_id string, delay_s int",
    merge=upsert_by("watch_id", *RUN_KEY),
    day=_run_epoch_day,
)


class FirstAlerts(StreamJob):
    """Alerts once per watch and delayed run. A late-arriving earlier report corrects the alert."""

    tables = (FIRST_ALERTS,)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stations: DataFrame,
        threshold_s: int = LATE_THRESHOLD_S,
    ) -> None:
        super().__init__(spark, path)
        self.stations = stations
        self.threshold_s = threshold_s

    def transform(self, source: DataFrame) -> DataFrame:
        delayed = get_arrival_forecasts(source).filter(
            is_late("delay_s", self.threshold_s)
        )
        watched_delays = delayed.join(self.stations, "station_id")
        value_columns = ["snapshot_id", "captured_at", "station_id", "delay_s"]
        return first_per_group(
            watched_delays, ["watch_id", *RUN_KEY], UPDATE_ORDER, value_columns
        )

    def absorb(self, batch: DataFrame) -> None:
        # Spark re-emits a run for every further delay report, even if its alert is unchanged.
        alerts = materialize(batch)
        with self.commit() as commit:
            commit.write(
                FIRST_ALERTS, self.unseen(alerts, FIRST_ALERTS, alerts.columns)
            )

    def result(self) -> DataFrame:
        """Return all alerts so far."""
        return self.read(FIRST_ALERTS)


READINGS = Table(
    "readings",
    f"{_RUN_STATION_DDL}, captured_at timestamp, late boolean",
    day=_run_epoch_day,
)
NOTICES = Table(
    "notices",
    f"{_RUN_STATION_DDL}, late_at timestamp, cleared_at timestamp",
    merge=upsert_by(*RUN_STATION_KEY),
)


def build_all_clear_notices(readings: DataFrame) -> DataFrame:
    """Find the first delay per run and station, and the first on-time reading that clears it."""
    skewed_groups = detect_skewed_groups(readings, RUN_STATION_KEY)
    deduplicated = distinct_for_groups(readings, RUN_STATION_KEY, skewed_groups)
    elapsed_s = seconds_between("late_at", "captured_at")
    is_all_clear = ~col("late") & (elapsed_s > 0) & (elapsed_s <= ALL_CLEAR_WINDOW_S)
    return (
        Series(RUN_STATION_KEY, ["captured_at"], skewed_groups)
        .with_running(
            deduplicated, "late_at", F.min, when(col("late"), col("captured_at"))
        )
        .filter(isnotnull("late_at"))
        .groupBy(*RUN_STATION_KEY, "late_at")
        .agg(F.min(when(is_all_clear, col("captured_at"))).alias("cleared_at"))
    )


class AllClear(StreamJob):
    """Pairs each first delay report with the on-time report that clears it within an hour.

    Late-arriving data can move the first report, and thus the one-hour window, earlier. Readings
    are therefore retained, and each batch recomputes the notices for the stops it affects.
    """

    tables = (READINGS, NOTICES)

    def transform(self, source: DataFrame) -> DataFrame:
        late_flag = is_late("delay_s").alias("late")
        return get_arrival_forecasts(source).select(
            *RUN_STATION_KEY, "captured_at", late_flag
        )

    def absorb(self, batch: DataFrame) -> None:
        with self.commit() as commit:
            readings = commit.write(READINGS, batch)
            if self.commits():
                stored_readings = self.written_on_days_of(READINGS, readings)
                batch_keys = readings.select(*RUN_STATION_KEY).distinct()
                history = splittable_join(
                    stored_readings, batch_keys, RUN_STATION_KEY, "left_semi"
                )
                readings = union_all([history, readings])
            commit.write(NOTICES, build_all_clear_notices(readings))

    def result(self) -> DataFrame:
        """Return the notices. `cleared_at` is null for those not cleared within the window."""
        return self.read(NOTICES)


def _build_delay_aggregates() -> list[Column]:
    sums = [
        F.sum(name).alias(name) for name in ("n_updates", "n_late", "total_delay_s")
    ]
    return [*sums, F.max("max_delay_s").alias("max_delay_s")]


def _merge_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_start", "line_name").agg(*_build_delay_aggregates())


COUNTED_UPDATES = Table(
    "counted_updates",
    f"{_UPDATE_DDL}, trip_id string, arrival_delay int",
    day=_poll_epoch_day,
)
LINE_WINDOWS = Table(
    "line_windows",
    "window_start timestamp, line_name string, "
    "n_updates bigint, n_late bigint, total_delay_s bigint, max_delay_s int",
    merge=_merge_windows,
)


class LineWindows(StreamJob):
    """Aggregates deduplicated updates into delay metrics per line and one-hour sliding window."""

    tables = (COUNTED_UPDATES, LINE_WINDOWS)

    def __init__(self, spark: SparkSession, path: str, timetable: Timetable) -> None:
        super().__init__(spark, path)
        self.lines = broadcast_if_small(trip_lines(timetable))

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            aligned_updates(source)
            .select(*UPDATE_ORDER, "trip_id", "arrival_delay")
            .dropna()
        )

    def absorb(self, batch: DataFrame) -> None:
        new_updates = self.unseen(batch.distinct(), COUNTED_UPDATES, UPDATE_KEY)
        with self.commit() as commit:
            commit.write(
                LINE_WINDOWS, self._windows(commit.write(COUNTED_UPDATES, new_updates))
            )

    def _windows(self, updates: DataFrame) -> DataFrame:
        """Pre-aggregate by trip and 15-minute bucket so only aggregates are joined and windowed."""
        bucket_start = time_bucket_start("captured_at", SLIDE_S).alias("quarter")
        trip_metrics = updates.groupBy("trip_id", bucket_start).agg(
            count("*").alias("n_updates"),
            count_if(is_late("arrival_delay")).alias("n_late"),
            F.sum("arrival_delay").alias("total_delay_s"),
            F.max("arrival_delay").alias("max_delay_s"),
        )
        window_start = window("quarter", f"{WINDOW_S} seconds", f"{SLIDE_S} seconds")[
            "start"
        ]
        metrics_with_lines = trip_metrics.join(self.lines, "trip_id")
        return _merge_windows(
            metrics_with_lines.withColumn("window_start", window_start)
        )

    def result(self) -> DataFrame:
        """Return the metrics per window and line, including windows that are still open."""
        mean_delay = (col("total_delay_s") / col("n_updates")).alias("mean_delay_s")
        return self.read(LINE_WINDOWS).select(
            "window_start",
            "line_name",
            "n_updates",
            "n_late",
            mean_delay,
            "max_delay_s",
        )


def _merge_disruptions(periods: DataFrame) -> DataFrame:
    aggregates = F.sum("n_updates").alias("n_updates"), F.max("peak_delay_s").alias(
        "peak_delay_s"
    )
    return merge_periods(periods, "station_id", DISRUPTION_GAP_S, *aggregates)


LATE_REPORTS = Table(
    "late_reports",
    f"{_UPDATE_DDL}, station_id string, arrival_delay int",
    day=_poll_epoch_day,
)
DISRUPTIONS = Table(
    "disruptions",
    "station_id string, started_at timestamp, ended_at timestamp, "
    "n_updates bigint, peak_delay_s int",
    merge=_merge_disruptions,
)


class StationDisruptions(StreamJob):
    """Sessionizes delay reports into periods per station. Late data may merge two periods."""

    tables = (LATE_REPORTS, DISRUPTIONS)

    def transform(self, source: DataFrame) -> DataFrame:
        delayed = aligned_updates(source).filter(
            is_late("arrival_delay") & isnotnull("stop_id")
        )
        return delayed.select(*UPDATE_ORDER, "station_id", "arrival_delay")

    def absorb(self, batch: DataFrame) -> None:
        new_reports = self.unseen(batch.distinct(), LATE_REPORTS, UPDATE_KEY)
        with self.commit() as commit:
            periods = as_periods(commit.write(LATE_REPORTS, new_reports), "captured_at")
            metrics = {"n_updates": lit(1), "peak_delay_s": col("arrival_delay")}
            commit.write(DISRUPTIONS, _merge_disruptions(periods.withColumns(metrics)))

    def result(self) -> DataFrame:
        """Return all disruption periods, including those that are still open."""
        return self.read(DISRUPTIONS)
