"""Render delay reports as Markdown chat messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from lateline.functions.text import (
    CHUNK_LIMIT,
    MESSAGE_HEADER,
    STOP_LINE,
    TRIP_HEADER,
    format_template,
    text_chunks,
)
from lateline.operators.report import POLLED_TRIP_KEY

MESSAGE_KEY = ["watch_id", "snapshot_id"]


def _concat_ordered(text_col: str, order_col: str) -> Column:
    """Return an aggregate that concatenates a group's `text_col` values, sorted by `order_col`."""
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], ""
    )


def _endpoint_names() -> list[Column]:
    return [
        min_by("stop_name", "stop_rank").alias("start_name"),
        max_by("stop_name", "stop_rank").alias("end_name"),
    ]


def report_endpoints(report: DataFrame) -> DataFrame:
    """Return each trip's first and last reported stops, which may differ from its terminals."""
    return report.groupBy(*POLLED_TRIP_KEY).agg(*_endpoint_names())


def message_lines(report: DataFrame) -> DataFrame:
    """Add a `line` column with the formatted message text for each report row."""
    return report.withColumn(
        "line", format_template(STOP_LINE, "stop_name", "arrival_label", "delay_min")
    )


def assemble_message(lines: DataFrame, watches: DataFrame) -> DataFrame:
    """Concatenate `message_lines` into one message per watch and snapshot, ordered by trip ID.

    Each group collects only one message's text, bounded by the watched part of a single response.
    """
    trips = lines.groupBy(*POLLED_TRIP_KEY).agg(
        *_endpoint_names(), _concat_ordered("line", "stop_rank").alias("lines")
    )
    section = concat(format_template(TRIP_HEADER, "start_name", "end_name"), "lines")
    bodies = (
        trips.withColumn("section", section)
        .groupBy(*MESSAGE_KEY)
        .agg(
            count("*").alias("n_trips"),
            _concat_ordered("section", "trip_id").alias("body"),
        )
    )
    message = concat(format_template(MESSAGE_HEADER, "line_name"), "body").alias(
        "message"
    )
    return bodies.join(watches, "watch_id").select(*MESSAGE_KEY, "n_trips", message)


def delay_messages(report: DataFrame, watches: DataFrame) -> DataFrame:
    """Render one message per watch and snapshot in a report. Messages are never truncated."""
    return assemble_message(message_lines(report), watches)


def message_chunks(messages: DataFrame, limit: int = CHUNK_LIMIT) -> DataFrame:
    """Split each message into numbered chunks within `limit`, at line breaks where possible."""
    chunk_arrays = messages.select(
        *MESSAGE_KEY, text_chunks("message", limit).alias("chunks")
    )
    with_counts = chunk_arrays.withColumn("n_chunks", size("chunks"))
    chunks = with_counts.select(
        *MESSAGE_KEY, "n_chunks", posexplode("chunks").alias("pos", "chunk")
    )
    return chunks.select(
        *MESSAGE_KEY, (col("pos") + 1).alias("chunk_no"), "n_chunks", "chunk"
    )
