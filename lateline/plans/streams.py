"""Streaming jobs.

By default, each job processes all new input files and returns its result. If `every` is set to a
trigger interval, such as "1 minute", the job keeps running and processes files as they arrive.
"""

from pyspark.sql import DataFrame, SparkSession

from lateline.functions.delays import LATE_THRESHOLD_S
from lateline.plans.inputs import Inputs
from lateline.sources.tables import BYTES_PER_BATCH
from lateline.storage.scratch import generate_scratch_path
from lateline.streaming.delays import (
    AllClear,
    FirstAlerts,
    LatestDelays,
    LineWindows,
    StationDisruptions,
)
from lateline.streaming.editions import RefreshingAlerts, TimetableEditions
from lateline.streaming.polls import DelayAlerts, FeedGaps, UpdateIngest


def stream_delay_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    threshold_s: int = LATE_THRESHOLD_S,
) -> DataFrame:
    """Write the alerts for each incoming response to the outbox."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or generate_scratch_path(spark, "delay_alerts")
    job = DelayAlerts(spark, output_dir, lambda: inputs.lines, threshold_s, inputs.zone)
    return job.run(inputs.stream("rt_responses"), every)


def stream_refresh_and_alert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    threshold_s: int = LATE_THRESHOLD_S,
    download_bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Ingest downloads and responses, evaluating each poll against the timetable as of poll time."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or generate_scratch_path(spark, "refresh_and_alert")
    downloads = inputs.stream("feed_archives", download_bytes_per_batch)
    job = RefreshingAlerts(
        spark, output_dir, inputs.watches, downloads, threshold_s, inputs.zone
    )
    job.history.begin_with(inputs.stored_editions)
    return job.run(inputs.stream("rt_responses"), every)


def stream_ingest_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Decode incoming responses into an updates table and summarize its contents."""
    inputs = Inputs(spark, data_dir)
    job = UpdateIngest(
        spark, output_dir or generate_scratch_path(spark, "ingest_updates"), inputs.zone
    )
    return job.run(inputs.stream("rt_responses"), every)


def stream_feed_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the intervals in which a feed returned no valid response."""
    inputs = Inputs(spark, data_dir)
    job = FeedGaps(spark, output_dir or generate_scratch_path(spark, "feed_gaps"))
    return job.run(inputs.stream("rt_responses"), every)


def stream_timetable_editions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each feed's latest valid archive as downloads arrive."""
    inputs = Inputs(spark, data_dir)
    job = TimetableEditions(
        spark, output_dir or generate_scratch_path(spark, "timetable_editions")
    )
    return job.run(inputs.stream("feed_archives"), every)


def stream_latest_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest reported delays per trip and station."""
    inputs = Inputs(spark, data_dir)
    job = LatestDelays(
        spark, output_dir or generate_scratch_path(spark, "latest_delays")
    )
    return job.run(inputs.stream("stop_updates"), every)


def stream_first_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    threshold_s: int = LATE_THRESHOLD_S,
) -> DataFrame:
    """Emit one alert per watch and delayed trip run, deduplicated across polls."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or generate_scratch_path(spark, "first_alerts")
    job = FirstAlerts(spark, output_dir, inputs.stations, threshold_s)
    return job.run(inputs.stream("stop_updates"), every)


def stream_all_clear(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each initial delay report to the report that clears it within one hour."""
    inputs = Inputs(spark, data_dir)
    job = AllClear(spark, output_dir or generate_scratch_path(spark, "all_clear"))
    return job.run(inputs.stream("stop_updates"), every)


def stream_line_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate delay metrics per line over a one-hour sliding window."""
    inputs = Inputs(spark, data_dir)
    job = LineWindows(
        spark,
        output_dir or generate_scratch_path(spark, "line_windows"),
        inputs.timetable,
    )
    return job.run(inputs.stream("stop_updates"), every)


def stream_station_disruptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each station's delay reports into disruption periods."""
    inputs = Inputs(spark, data_dir)
    job = StationDisruptions(
        spark, output_dir or generate_scratch_path(spark, "station_disruptions")
    )
    return job.run(inputs.stream("stop_updates"), every)
