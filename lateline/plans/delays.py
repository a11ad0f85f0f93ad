"""Jobs that track network-wide delays across polls and measure feed quality."""

from pyspark.sql import DataFrame, SparkSession

from lateline.analytics import (
    arrivals,
    delivery,
    feed_quality,
    history,
    incidents,
    sketches,
)
from lateline.analytics.delay_tables import FinalDelayStore, ObservationStore
from lateline.analytics.digests import DigestStore
from lateline.analytics.screening import ScreenedUpdates
from lateline.functions.delays import LATE_THRESHOLD_S
from lateline.operators.updates import as_stop_updates
from lateline.plans.inputs import Inputs
from lateline.sources.realtime import ALL_FIELDS, decode_responses
from lateline.storage.scratch import cached, generate_scratch_path


def all_lines_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running and delayed trips per line and snapshot."""
    inputs = Inputs(spark, data_dir)
    return arrivals.summarize_line_delays(inputs.stop_updates, inputs.timetable)


def service_day_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each update's expected arrival, handling overnight trips and repeat station calls."""
    inputs = Inputs(spark, data_dir)
    return arrivals.service_day_arrivals(inputs.stop_updates, inputs.read("stop_times"))


def propagated_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each trip's last reported delay to later calls missing from the snapshot."""
    inputs = Inputs(spark, data_dir)
    return arrivals.propagate_delays(inputs.stop_updates, inputs.read("stop_times"))


def cancellations_and_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled runs, added runs and skipped stops, none of which trigger a delay alert."""
    inputs = Inputs(spark, data_dir)
    return arrivals.count_cancellations_and_skips(inputs.responses, inputs.timetable)


def final_delays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the history into a table with one row per run and station, partitioned by day."""
    store = FinalDelayStore(
        spark, output_dir or generate_scratch_path(spark, "final_delays")
    )
    store.replace_days(Inputs(spark, data_dir).stop_updates)
    return store.delays()


def merge_latest_delays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert raw responses into the latest delays table, bootstrapping it from the history."""
    inputs = Inputs(spark, data_dir)
    store = ObservationStore(
        spark, output_dir or generate_scratch_path(spark, "merge_latest_delays")
    )
    if not store.commits():
        store.merge(inputs.stop_updates)
    with cached(decode_responses(inputs.responses, ALL_FIELDS)) as decoded:
        return store.merge(as_stop_updates(decoded))


def delay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the history to updates that differ from the previous one."""
    return history.find_delay_changes(Inputs(spark, data_dir).stop_updates)


def delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start, peak delay and recovery time of each run's delay episodes."""
    return history.find_delay_episodes(Inputs(spark, data_dir).stop_updates)


def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's prediction error against its final reported delay, by lead time."""
    return history.compute_prediction_error(Inputs(spark, data_dir).stop_updates)


def alert_accuracy(
    spark: SparkSession, data_dir: str, threshold_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """Count confirmed, withdrawn and unverified alerts per watch, and measure their lead time."""
    inputs = Inputs(spark, data_dir)
    return history.compute_alert_accuracy(
        inputs.stop_updates, inputs.stations, inputs.watches, threshold_s
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delays per station and for the network, over all raw updates."""
    return sketches.approx_delay_quantiles(Inputs(spark, data_dir).stop_updates)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reported trips and late trips per station and day."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_distinct_trips(inputs.stop_updates, zone=inputs.zone)


def frequent_late_stations(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Find the stations that account for a large share of all late reports."""
    return sketches.find_frequent_late_stations(
        Inputs(spark, data_dir).stop_updates, min_percent
    )


def realtime_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each line's timetable is covered by the realtime data."""
    inputs = Inputs(spark, data_dir)
    return feed_quality.compute_realtime_coverage(inputs.stop_updates, inputs.timetable)


def unmatched_realtime_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's trip and station ids that have no match in the timetable."""
    inputs = Inputs(spark, data_dir)
    return feed_quality.find_unmatched_realtime_ids(
        inputs.stop_updates, inputs.timetable
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, empty, stale and late-arriving polls per feed and day."""
    inputs = Inputs(spark, data_dir)
    return feed_quality.compute_feed_health(inputs.responses, inputs.zone)


def service_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and reported runs per line and day, and count the unreported runs."""
    inputs = Inputs(spark, data_dir)
    calendars = inputs.read("calendar"), inputs.read("calendar_dates")
    return delivery.compute_service_delivery(
        inputs.stop_updates, inputs.timetable, *calendars, inputs.zone
    )


def screen_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the history into clean and quarantine tables, and list each update's quality issues."""
    inputs = Inputs(spark, data_dir)
    store = ScreenedUpdates(
        spark, output_dir or generate_scratch_path(spark, "screen_updates")
    )
    store.screen(inputs.stop_updates, inputs.read("stop_times"), inputs.zone)
    return store.problems()


def nightly_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold_s: int = LATE_THRESHOLD_S,
) -> DataFrame:
    """Add new polls to the validated history and refresh the digest for each watch and day."""
    inputs = Inputs(spark, data_dir)
    store = DigestStore(
        spark, output_dir or generate_scratch_path(spark, "nightly_digest")
    )
    realtime_tables = inputs.stop_updates, inputs.responses
    store.add_night(
        *realtime_tables, inputs.timetable, inputs.watches, threshold_s, inputs.zone
    )
    return store.digests()


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of affected runs and the delay above baseline for each logged incident."""
    inputs = Inputs(spark, data_dir)
    incident_log = inputs.read("incident_log")
    return incidents.compute_incident_impact(
        inputs.stop_updates, inputs.timetable, incident_log
    )
