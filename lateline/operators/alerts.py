"""Build alert payloads from raw responses. No alert state is kept between snapshots."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from lateline.functions.delays import LATE_THRESHOLD_S
from lateline.functions.text import ERROR_MESSAGE, format_template, json_payload
from lateline.functions.times import TIME_ZONE
from lateline.operators.board import watched_updates
from lateline.operators.messages import MESSAGE_KEY, delay_messages
from lateline.operators.report import delay_report
from lateline.operators.schedule import WatchedLines
from lateline.operators.updates import flatten_updates
from lateline.scaling.crowding import deduplicate_hot_keys
from lateline.scaling.joins import cross_join_config, union_all
from lateline.scaling.threads import run_concurrently
from lateline.sources.files import fetch_bodies
from lateline.sources.realtime import decode_responses, classify_failure
from lateline.storage.outbox import Outbox, filter_new_responses
from lateline.storage.scratch import cached


def snapshot_errors(decoded: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the error `message` for each failed response."""
    failed = decoded.filter(isnotnull("error"))
    return failed.select(
        "snapshot_id",
        *extra_columns,
        format_template(ERROR_MESSAGE, "error").alias("message"),
    )


def build_payloads(
    report: DataFrame, decoded: DataFrame, watches: DataFrame
) -> DataFrame:
    """Build one payload for each watch and snapshot with a reported delay or a failed response."""
    delays = delay_messages(report, watches).withColumn("kind", lit("delay"))
    errors = snapshot_errors(decoded, classify_failure().alias("cause")).distinct()
    failures = cross_join_config(errors, watches.select("watch_id"))
    return union_all([delays, failures.withColumn("kind", lit("error"))]).select(
        *MESSAGE_KEY,
        "kind",
        "cause",
        when(col("kind") == "delay", col("message")).alias("report"),
        json_payload("message").alias("payload"),
    )


def decode_unprocessed(responses: DataFrame, outbox: Outbox) -> DataFrame:
    """Decode the polls that the outbox has not processed, in the tasks that read them.

    Duplicates do not affect alerts, so only hot keys are deduplicated. `responses` may also come
    from `read_poll_log`, in which case bodies are fetched only for unprocessed polls.
    """
    if "content" not in responses.columns:
        return decode_responses(fetch_bodies(filter_new_responses(responses, outbox)))
    polls = responses.select(
        "snapshot_id", "feed_id", "captured_at", "http_status", "content"
    )
    return decode_responses(
        deduplicate_hot_keys(filter_new_responses(polls, outbox), ["snapshot_id"])
    )


def publish_alerts(
    responses: DataFrame,
    load_lines: Callable[[], WatchedLines],
    outbox: Outbox,
    threshold_s: int = LATE_THRESHOLD_S,
    time_zone: str = TIME_ZONE,
) -> None:
    """Evaluate new responses against the current watched lines and write alerts to the outbox.

    Each poll is processed once, so a new timetable or watch raises no retroactive alerts. To
    reprocess old polls, use a new outbox.
    """
    with cached(decode_unprocessed(responses, outbox)) as decoded:
        lines, n_responses = run_concurrently(load_lines, decoded.count)
        if n_responses:
            watched = watched_updates(
                flatten_updates(decoded, time_zone), lines.stations
            )
            report = delay_report(watched, lines.schedule, threshold_s)
            outbox.add(build_payloads(report, decoded, lines.watches), decoded)
