"""Generate alerts from a poller's output files and the stored timetable tables."""

from pyspark.sql import DataFrame, SparkSession

from lateline.functions.delays import LATE_THRESHOLD_S
from lateline.operators.alerts import publish_alerts
from lateline.operators.schedule import WatchedLines
from lateline.plans.inputs import Inputs
from lateline.sources.files import read_poll_log, read_watch_files
from lateline.storage.outbox import Outbox


def alerts_from_poll_files(
    spark: SparkSession,
    data_dir: str,
    watches: str,
    poll_log: str,
    responses: str,
    output_dir: str,
    threshold_s: int = LATE_THRESHOLD_S,
) -> DataFrame:
    """Publish alerts for new logged polls, even those with no body, and report failure causes."""
    inputs = Inputs(spark, data_dir)
    outbox = Outbox(spark, output_dir)

    def load_watched_lines() -> WatchedLines:
        return WatchedLines.of(inputs.timetable, read_watch_files(spark, watches))

    polls = read_poll_log(spark, poll_log, responses)
    publish_alerts(polls, load_watched_lines, outbox, threshold_s, inputs.zone)
    return outbox.alerts("cause").select(
        "watch_id", "snapshot_id", "kind", "cause", "report", "payload"
    )
