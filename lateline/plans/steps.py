"""Individual reporter steps over full tables, for debugging why a trip is or is not in a message."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from lateline.functions import delays, ids, text, times
from lateline.operators import alerts, board, messages, report, schedule, status
from lateline.operators.updates import UPDATE_KEY
from lateline.plans import reporting
from lateline.plans.inputs import Inputs
from lateline.sources.realtime import decode_responses
from lateline.storage.scratch import broadcast_if_small

_BOARD_KEY = ["watch_id", *UPDATE_KEY, "stop_pos", "call_pos"]


def line_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes of each watch's line."""
    inputs = Inputs(spark, data_dir)
    return schedule.line_routes(inputs.read("routes"), inputs.watches)


def trips_on_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip rows on each watch's routes."""
    trips = Inputs(spark, data_dir).read("trips")
    return schedule.trips_on_routes(trips, line_routes(spark, data_dir))


def line_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trip IDs of each watch's line."""
    inputs = Inputs(spark, data_dir)
    return schedule.line_trip_ids(inputs.timetable, inputs.watches)


def watched_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop rows that match each watch's stop names."""
    inputs = Inputs(spark, data_dir)
    return schedule.watched_stops(inputs.read("stops"), inputs.watches)


def calls_of_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scheduled calls of each watch's line, at any station."""
    calls = schedule.station_calls(Inputs(spark, data_dir).read("stop_times"))
    return schedule.calls_of_trips(calls, line_trip_ids(spark, data_dir))


def calls_at_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scheduled calls at each watch's stations, on any line."""
    inputs = Inputs(spark, data_dir)
    calls = schedule.station_calls(inputs.read("stop_times"))
    return schedule.calls_at_stops(calls, inputs.stations)


def degenerate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line's trips that start and end at the same watched station."""
    calls = schedule.calls_of_trips(
        calls_at_stops(spark, data_dir), line_trip_ids(spark, data_dir)
    )
    return schedule.degenerate_trips(schedule.trip_endpoints(calls))


def preview_rows(
    spark: SparkSession, data_dir: str, n: int = status.PREVIEW_ROWS
) -> DataFrame:
    """Return the first `n` rows of each watch's schedule."""
    return status.preview_rows(
        Inputs(spark, data_dir).lines.schedule, "watch_id", ["src_pos"], n
    )


def snapshot_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error message of each failed poll."""
    decoded = decode_responses(Inputs(spark, data_dir).responses, fields=None)
    return alerts.snapshot_errors(decoded).distinct()


def _count_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n_rows"))


def station_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stop ID in the updates to its station ID, with row counts."""
    station_col = ids.station_id("stop_id").alias("station_id")
    return _count_by(Inputs(spark, data_dir).stop_updates, "stop_id", station_col)


def timetable_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each trip ID in the updates to its timetable trip ID, with row counts."""
    updates = Inputs(spark, data_dir).stop_updates.withColumnRenamed(
        "trip_id", "sent_trip_id"
    )
    return _count_by(
        updates, "sent_trip_id", ids.timetable_trip_id("sent_trip_id").alias("trip_id")
    )


def delay_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's arrival and departure delays, defaulting missing values to 0."""
    events = ("arrival", "departure")
    delay_cols = (
        delays.delay_or_zero(f"{event}.delay").alias(f"{event}_delay")
        for event in events
    )
    return (
        Inputs(spark, data_dir).stop_updates.select(*UPDATE_KEY, *delay_cols).distinct()
    )


def service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local service date used to resolve each snapshot's scheduled times."""
    inputs = Inputs(spark, data_dir)
    polls = inputs.stop_updates.select("snapshot_id", "captured_at").distinct()
    return polls.withColumn(
        "service_date", times.service_date("captured_at", inputs.zone)
    )


def attach_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the updates to the watched stops by station."""
    updates = (
        Inputs(spark, data_dir)
        .updates.select(*UPDATE_KEY, *board.UPDATE_COLUMNS)
        .distinct()
    )
    return board.attach_stop_names(
        updates, broadcast_if_small(watched_stops(spark, data_dir))
    )


def watched_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the updates to the watched stops by station, dropping unmatched updates."""
    stops = broadcast_if_small(watched_stops(spark, data_dir))
    updates = board.distinct_updates_at(Inputs(spark, data_dir).updates, stops).drop(
        "captured_at"
    )
    return board.watched_updates(updates, stops)


def attach_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each watched update to its scheduled calls, keeping the raw timetable times."""
    calls = Inputs(spark, data_dir).lines.schedule
    return board.attach_schedule(watched_updates(spark, data_dir), calls)


def scheduled_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board row's scheduled times, resolved against its snapshot's service date."""
    board_df = reporting.live_board(spark, data_dir)
    return board_df.select(*_BOARD_KEY, "scheduled_arrival", "scheduled_departure")


def real_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board row's real arrival and departure (scheduled time plus delay)."""
    board_df = reporting.live_board(spark, data_dir)
    return board_df.select(*_BOARD_KEY, "real_arrival", "real_departure")


def clock_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each real arrival on the board to its formatted clock time, with row counts."""
    label_col = times.format_clock_time("real_arrival").alias("arrival_label")
    return _count_by(reporting.live_board(spark, data_dir), "real_arrival", label_col)


def delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each arrival delay to its displayed value in minutes, with row counts."""
    minutes_col = delays.delay_minutes("arrival_delay").alias("delay_min")
    return _count_by(Inputs(spark, data_dir).updates, "arrival_delay", minutes_col)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board rows that are late enough to trigger an alert."""
    return report.late_arrivals(reporting.live_board(spark, data_dir))


def delayed_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of trips with a late arrival, per watch and snapshot."""
    return report.delayed_trip_ids(
        report.late_arrivals(Inputs(spark, data_dir).watched)
    )


def rows_of_delayed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all board rows of delayed trips, including their on-time stops."""
    inputs = Inputs(spark, data_dir)
    updates = report.filter_to_delayed_trips(
        inputs.distinct_watched, delayed_trip_ids(spark, data_dir)
    )
    return board.expand_to_platforms(
        board.live_board(updates, inputs.lines.schedule), inputs.platforms
    )


def earliest_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board row with the earliest arrival per watch, snapshot, trip and station."""
    inputs = Inputs(spark, data_dir)
    return report.earliest_per_stop(
        board.live_board(inputs.watched, inputs.lines.schedule)
    )


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each trip's watched stations by real arrival, whether or not the trip is late."""
    return report.order_report(earliest_per_stop(spark, data_dir))


def report_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last reported stops of each delayed trip."""
    return messages.report_endpoints(reporting.delay_report(spark, data_dir))


def message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each row of the delay report as a message line."""
    lines = messages.message_lines(reporting.delay_report(spark, data_dir))
    return lines.select(*report.POLLED_TRIP_KEY, "stop_rank", "line")


def json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each historical delay message as a JSON webhook payload."""
    payload_col = text.json_payload("message").alias("payload")
    return reporting.delay_messages(spark, data_dir).select(
        *messages.MESSAGE_KEY, payload_col
    )
