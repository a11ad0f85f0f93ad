"""Schedules, boards, reports and alerts for the watched lines."""

from pyspark.sql import DataFrame, SparkSession

from lateline.functions.delays import LATE_THRESHOLD_S
from lateline.operators import alerts, board, messages, replay, report, schedule, status
from lateline.operators import updates as polled
from lateline.plans.inputs import Inputs
from lateline.reporter import Reporter
from lateline.sources import realtime
from lateline.storage.outbox import Outbox
from lateline.storage.scratch import broadcast_if_small, generate_scratch_path


def refresh_and_alert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
    threshold_s: int = LATE_THRESHOLD_S,
) -> DataFrame:
    """Run the full pipeline: refresh the timetable, build the schedules and write to the outbox."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or generate_scratch_path(spark, "refresh_and_alert")
    reporter = Reporter(inputs.watches, output_dir, threshold_s, inputs.zone)
    return reporter.run(
        inputs.downloads, inputs.responses, inputs.stored_editions, force
    )


def delay_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold_s: int = LATE_THRESHOLD_S,
) -> DataFrame:
    """Write webhook payloads to the outbox, based on raw responses and the stored timetable."""
    inputs = Inputs(spark, data_dir)
    outbox = Outbox(spark, output_dir or generate_scratch_path(spark, "delay_alerts"))
    alerts.publish_alerts(
        inputs.responses, lambda: inputs.lines, outbox, threshold_s, inputs.zone
    )
    return outbox.alerts()


def replay_alerts_by_edition(
    spark: SparkSession, data_dir: str, threshold_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """Replay each stored response against its feed's timetable archive as of the poll time."""
    inputs = Inputs(spark, data_dir)
    return replay.replay_alerts(
        inputs.responses, inputs.downloads, inputs.watches, threshold_s, inputs.zone
    )


def line_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each watch's scheduled calls, excluding trips that start and end at the same station."""
    return Inputs(spark, data_dir).lines.schedule


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each line trip's first and last watched station, and whether the schedule drops it."""
    inputs = Inputs(spark, data_dir)
    return schedule.line_trip_overview(inputs.timetable, inputs.watches)


def schedule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching `stops` rows and scheduled calls per watch."""
    inputs = Inputs(spark, data_dir)
    return schedule.schedule_counts(inputs.timetable, inputs.watches)


def decode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each response into one nested row, or report its failure reason."""
    return realtime.decode_snapshots(Inputs(spark, data_dir).responses)


def flatten_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the responses into one row per update, with ids normalized to match the timetable."""
    inputs = Inputs(spark, data_dir)
    decoded = realtime.decode_responses(
        realtime.deduplicate_responses(inputs.responses)
    )
    updates = polled.flatten_updates(decoded, inputs.zone)
    return updates.select(*polled.UPDATE_KEY, *board.UPDATE_COLUMNS)


def update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the responses into rows of the `stop_updates` history, preserving the raw values."""
    responses = realtime.deduplicate_responses(Inputs(spark, data_dir).responses)
    return polled.as_stop_updates(
        realtime.decode_responses(responses, realtime.ALL_FIELDS)
    )


def live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled and delay-adjusted times of each update at each watched platform."""
    inputs = Inputs(spark, data_dir)
    station_board = board.live_board(inputs.distinct_watched, inputs.lines.schedule)
    return board.expand_to_platforms(station_board, inputs.platforms)


def next_departures(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """List the line's next `n` realtime departures per watched station and snapshot."""
    inputs = Inputs(spark, data_dir)
    return board.next_departures(inputs.watched, inputs.lines.schedule, n, inputs.zone)


def delay_report(
    spark: SparkSession, data_dir: str, threshold_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """List the late trips per watch and snapshot, with their arrival time at each watched stop."""
    return report.delay_report(*Inputs(spark, data_dir).for_report(), threshold_s)


def line_only_report(
    spark: SparkSession, data_dir: str, threshold_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """Build the delay report, excluding trips of other lines that serve the watched stations."""
    inputs = Inputs(spark, data_dir)
    line_trips = schedule.line_trip_ids(inputs.timetable, inputs.watches)
    arrivals, calls = inputs.for_report()
    line_arrivals = report.filter_to_line(arrivals, broadcast_if_small(line_trips))
    return report.delay_report(line_arrivals, calls, threshold_s)


def delayed_trips(
    spark: SparkSession, data_dir: str, threshold_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """Find the late trips per watch and snapshot, with their maximum delay."""
    inputs = Inputs(spark, data_dir)
    return report.delayed_trips(
        board.watched_updates(inputs.updates, inputs.stations), threshold_s
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each watch would have sent at thresholds from one to ten minutes."""
    inputs = Inputs(spark, data_dir)
    watched_updates = board.watched_updates(inputs.updates, inputs.stations)
    return report.threshold_sweep(watched_updates, inputs.watches)


def delay_messages(
    spark: SparkSession, data_dir: str, threshold_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """Render each snapshot's delay report as a Markdown chat message."""
    report_df = delay_report(spark, data_dir, threshold_s)
    return messages.delay_messages(report_df, Inputs(spark, data_dir).watches)


def message_chunks(
    spark: SparkSession, data_dir: str, threshold_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """Split the delay messages into chunks that fit a chat webhook's size limit."""
    return messages.message_chunks(delay_messages(spark, data_dir, threshold_s))


def snapshot_status(
    spark: SparkSession, data_dir: str, threshold_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """Return the status per watch and poll: error, no_updates, no_delays or delayed."""
    inputs = Inputs(spark, data_dir)
    return status.snapshot_status(
        inputs.decoded, inputs.stations, inputs.watches, threshold_s
    )


def update_preview(
    spark: SparkSession, data_dir: str, n: int = status.PREVIEW_ROWS
) -> DataFrame:
    """Return the first `n` updates of each snapshot."""
    return status.update_preview(Inputs(spark, data_dir).updates, n)


def quiet_schedule_preview(
    spark: SparkSession, data_dir: str, n: int = status.PREVIEW_ROWS
) -> DataFrame:
    """Return the first `n` schedule rows of each watch with a no_updates or no_delays poll."""
    inputs = Inputs(spark, data_dir)
    poll_statuses = status.snapshot_status(
        inputs.decoded, inputs.stations, inputs.watches
    )
    return status.quiet_schedule_preview(poll_statuses, inputs.lines.schedule, n)
