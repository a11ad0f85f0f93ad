"""Load, validate and analyze timetables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from lateline.analytics import service, timetable_quality
from lateline.operators import editions
from lateline.plans.inputs import Inputs
from lateline.reporter import Reporter
from lateline.storage.scratch import generate_scratch_path
from lateline.storage.timetables import ArchiveStore, TimetableStore


def changed_archives(
    spark: SparkSession, data_dir: str, force: bool = False
) -> DataFrame:
    """Detect changed downloads by comparing their reported sizes with the stored archives."""
    inputs = Inputs(spark, data_dir)
    return editions.changed_archives(
        inputs.downloads, inputs.read("stored_archives"), force
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each download's files and any missing required files."""
    return editions.feed_completeness(Inputs(spark, data_dir).downloads)


def ingest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each download into four tables, store rejection reasons, and return all records."""
    store = ArchiveStore(
        spark, output_dir or generate_scratch_path(spark, "ingest_archives")
    )
    editions.ingest_archives(Inputs(spark, data_dir).downloads, store)
    records = store.timetable().records("archive_id", "feed_id", "src_pos")
    return records.select(
        "archive_id",
        "feed_id",
        concat("table_name", lit(".txt")).alias("file_name"),
        col("src_pos").alias("record_no"),
        *records.drop("table_name", "archive_id", "feed_id", "src_pos").columns,
    )


def rejected_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloads that cannot be loaded, with their rejection reasons."""
    return editions.rejected_archives(Inputs(spark, data_dir).downloads)


def timetable_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Refresh the stored timetable from the latest downloads and return a summary per feed."""
    inputs = Inputs(spark, data_dir)
    store = TimetableStore(
        spark, output_dir or generate_scratch_path(spark, "timetable_refresh")
    )
    outcomes = editions.refresh_timetable(
        inputs.downloads, store, inputs.stored_editions, force
    )
    return editions.summarize_refresh(outcomes, store)


def timetable_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Refresh the timetable and report feeds whose timetable is stale or missing, with reasons."""
    inputs = Inputs(spark, data_dir)
    reporter = Reporter(
        inputs.watches, output_dir or generate_scratch_path(spark, "timetable_notices")
    )
    reporter.refresh(
        inputs.downloads, inputs.stored_editions, force, polled=inputs.responses
    )
    return reporter.notices()


def timetable_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate IDs, dangling references, invalid times and out-of-order calls."""
    return timetable_quality.check_timetable_integrity(
        Inputs(spark, data_dir).timetable
    )


def timetable_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that each feed's latest archive adds, removes, reroutes or retimes."""
    inputs = Inputs(spark, data_dir)
    return timetable_quality.diff_timetables(
        inputs.downloads, inputs.read("stop_times")
    )


def stop_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track stop names across editions, since a renamed stop silently drops out of a watch."""
    return timetable_quality.build_stop_name_history(Inputs(spark, data_dir).downloads)


def watch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watched names that match no stop or that the line never serves, and suggest a fix."""
    inputs = Inputs(spark, data_dir)
    return timetable_quality.audit_watches(inputs.timetable, inputs.watches)


def stop_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each line's station sequences by frequency, to help choose which stops to watch."""
    return service.compute_stop_patterns(Inputs(spark, data_dir).timetable)


def scheduled_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled headways and passenger wait times per route and station."""
    inputs = Inputs(spark, data_dir)
    return service.compute_scheduled_headways(
        inputs.read("trips"), inputs.read("stop_times")
    )
