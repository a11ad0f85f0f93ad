"""Tests for the delay report's query plans (minimal scans, JVM-only execution) and invariants."""

import re

import pytest
from pyspark.sql.functions import col, hour

from lateline.operators.board import watched_updates
from lateline.operators.report import delay_report
from lateline.operators.schedule import watched_stations
from lateline.plans import reporting
from lateline.plans.catalog import JOBS
from lateline.plans.inputs import Inputs
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import get_executed_plans, get_plan


def test_report_scans_each_table_once_and_prunes_columns(spark, tiny_dir):
    plan_text = "".join(
        get_executed_plans(lambda: reporting.delay_report(spark, tiny_dir))
    )
    for table_name in ("stop_updates", "stop_times", "stops", "trips", "routes"):
        assert plan_text.count(f"/{table_name}.parquet") == 1
    read_schema = " ".join(
        re.findall("/stop_updates.parquet.*ReadSchema: (.*)", plan_text)
    )
    assert "arrival:struct<delay:int>" in read_schema
    assert not re.search(
        "departure|feed_id|start_date|stop_sequence|time:bigint", read_schema
    )


@pytest.mark.parametrize(
    "name",
    [
        "flatten_updates",
        "decode_snapshots",
        "update_history",
        "delay_alerts",
        "refresh_and_alert",
    ]
    + ["replay_alerts_by_edition", "stream_delay_alerts", "stream_ingest_updates"],
)
def test_only_duplicate_payloads_are_shuffled_before_decoding(spark, tiny_dir, name):
    plan_text = "".join(get_executed_plans(lambda: JOBS[name](spark, tiny_dir)))
    # The first plan branch under the decoder reads the payloads that have no duplicates.
    branches = re.findall(r"MapInArrow decode.*?Scan ", plan_text, re.DOTALL)
    assert branches and not any(
        re.search("Exchange|Sort", branch) for branch in branches
    )


@pytest.mark.parametrize("name", ["ingest_archives", "timetable_refresh"])
def test_archive_payloads_are_scanned_once(spark, tiny_dir, name):
    plan_text = "".join(get_executed_plans(lambda: JOBS[name](spark, tiny_dir)))
    assert plan_text.count("content:binary") == 1


def test_plan_avoids_station_only_shuffles_and_python_udfs(spark, settings, tiny_dir):
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan_text = get_plan(reporting.message_chunks(spark, tiny_dir))
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan_text)
    station_partitionings = re.findall(r"hashpartitioning\(.*station_id.*", plan_text)
    assert station_partitionings and all(
        "trip_id" in keys for keys in station_partitionings
    )


def test_report_is_unaffected_by_duplicates_and_partitioning(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    stops_df = inputs.timetable.stops
    duplicated_stops_df = stops_df.union(
        stops_df.withColumn("src_pos", col("src_pos") + 10**6)
    )
    duplicated_updates_df = inputs.updates.union(inputs.updates).repartition(13)
    watched_df = watched_updates(
        duplicated_updates_df, watched_stations(duplicated_stops_df, inputs.watches)
    )
    result_df = delay_report(watched_df, inputs.lines.schedule)
    assert_same_rows(result_df, run_sql("delay_report", tiny_dir))


def test_full_report_equals_union_of_partial_reports(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    is_early = hour("captured_at") < 7
    split_dfs = inputs.watched.where(is_early), inputs.watched.where(~is_early)
    first_df, second_df = (delay_report(df, inputs.lines.schedule) for df in split_dfs)
    assert_same_rows(first_df.union(second_df), run_sql("delay_report", tiny_dir))
