"""Arrival order, duplicate deliveries, batch sizes and restarts do not change a stream's result."""

import random
from datetime import date
from functools import partial
from unittest import mock

import pytest

from lateline.operators.board import UPDATE_COLUMNS
from lateline.operators.updates import UPDATE_KEY
from lateline.plans.catalog import JOBS
from lateline.sources.schemas import TABLE_SCHEMAS
from lateline.sources.tables import InputTables
from lateline.storage import store
from lateline.storage.edition_history import EditionHistory
from lateline.storage.filesystem import Folder
from lateline.streaming.delays import (
    FIRST_ALERTS,
    LATE_REPORTS,
    AllClear,
    FirstAlerts,
    StationDisruptions,
)
from lateline.streaming.polls import FeedGaps, UpdateIngest
from tests.support import plain_polls
from tests.support.builders import (
    add_file,
    make_df,
    message,
    at_minute,
    assign_snapshot_ids,
    read_rows,
    make_response,
    make_input_df,
    update,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plans import get_plan

SOURCES = {
    "stream_delay_alerts": "rt_responses",
    "stream_ingest_updates": "rt_responses",
    "stream_feed_gaps": "rt_responses",
    "stream_timetable_editions": "feed_archives",
    "stream_latest_delays": "stop_updates",
    "stream_first_alerts": "stop_updates",
    "stream_all_clear": "stop_updates",
    "stream_line_windows": "stop_updates",
    "stream_station_disruptions": "stop_updates",
}


def test_late_arriving_download_does_not_change_processed_polls(
    spark, messy_dir, tmp_path
):
    initial_tables = {name: read_rows(messy_dir, name) for name in TABLE_SCHEMAS}
    downloads = initial_tables.pop("feed_archives")
    data_dir = write_tables(tmp_path / "data", **initial_tables)
    run_job = partial(
        JOBS["stream_refresh_and_alert"], spark, data_dir, str(tmp_path / "output")
    )
    initial_rows = collect_tuples(run_job())
    add_file(data_dir, "feed_archives", downloads)
    assert_same_rows(run_job(), initial_rows)
    assert (
        not EditionHistory(spark, tmp_path / "output/timetable")
        .loads()
        .dropna()
        .isEmpty()
    )


def test_batch_cost_does_not_grow_with_commit_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMMITS_PER_LEVEL", 3)
    job = StationDisruptions(spark, tmp_path)
    job.compact()
    # Create fake commit markers to simulate a long commit history.
    for commit_id in range(2, 10_001):
        (tmp_path / f"_commits/{commit_id}.begun").touch()
        (tmp_path / f"_commits/{commit_id}.done").hardlink_to(
            tmp_path / "_commits/1.done"
        )
    updates = assign_snapshot_ids(
        [update("T", "A", 200, at_minute(1440 * day)) for day in range(10)]
    )

    def make_batch(row):
        return job.transform(make_input_df(spark, "stop_updates", [row]))

    with mock.patch.object(
        Folder, "has", autospec=True, side_effect=Folder.has
    ) as mock_has:
        for row in updates:
            job.absorb(make_batch(row))
            assert len(job.commits()) <= 5
        mock_has.reset_mock()
        restarted_job = StationDisruptions(spark, tmp_path)
        restarted_job.absorb(make_batch(updates[0]))
        assert mock_has.call_count < 50
    assert (
        len(job.written_on_days_of(LATE_REPORTS, make_batch(updates[0])).inputFiles())
        == 1
    )
    assert collect_tuples(job.result().select("n_updates")) == [(1,)] * 10
    assert job.changes_after(LATE_REPORTS, 10_000).count() == 10


def collect_results_per_batch(
    job, data_dir, source: str, *batches: list[dict]
) -> list[list[tuple]]:
    """Feed batches to a running stream and collect its sorted result after each one."""
    add_file(data_dir, source, [])
    query = job.start(
        InputTables(job.spark, str(data_dir)).stream(source), every="50 milliseconds"
    )
    try:
        results = []
        for batch in batches:
            add_file(data_dir, source, batch)
            query.processAllAvailable()
            results.append(sorted(collect_tuples(job.result())))
        return results
    finally:
        query.stop()


def test_late_arriving_update_merges_two_disruptions(spark, tmp_path):
    first, last, middle = assign_snapshot_ids(
        [update("T", "A:1", 120 + m, at_minute(m)) for m in (0, 60, 30)]
    )
    job = StationDisruptions(spark, tmp_path / "output")
    assert collect_results_per_batch(
        job, tmp_path, "stop_updates", [first, last], [middle, last]
    ) == [
        [
            ("A", at_minute(0), at_minute(0), 1, 120),
            ("A", at_minute(60), at_minute(60), 1, 180),
        ],
        [("A", at_minute(0), at_minute(60), 3, 180)],
    ]


def test_late_arriving_update_backdates_notice(spark, tmp_path):
    events = [(0, 20), (300, 100), (0, 161), (300, 10)]
    *first_batch, earliest = assign_snapshot_ids(
        [update("T", "A", delay_s, at_minute(m)) for delay_s, m in events]
    )
    job = AllClear(spark, tmp_path / "output")
    assert collect_results_per_batch(
        job, tmp_path, "stop_updates", first_batch, [earliest]
    ) == [
        [("20240115", "T", "A", at_minute(100), None)],
        [("20240115", "T", "A", at_minute(10), at_minute(20))],
    ]


def test_first_alert_is_rewritten_only_when_corrected(spark, tmp_path):
    first, later, earlier = assign_snapshot_ids(
        [update("T", "A", 200 + m, at_minute(m)) for m in (15, 30, 0)]
    )
    stations_df = make_df(spark, "watch_id bigint, station_id string", [(1, "A")])
    job = FirstAlerts(spark, tmp_path / "output", stations_df)
    results = collect_results_per_batch(
        job, tmp_path, "stop_updates", [first], [later], [earlier]
    )
    assert [[alert[-1] for alert in alerts] for alerts in results] == [
        [215],
        [215],
        [200],
    ]
    assert_same_rows(
        job.changes_after(FIRST_ALERTS, 0).select("delay_s"), [(215,), (200,)]
    )


def test_late_arriving_response_shortens_gap(spark, tmp_path):
    successful = [make_response(m, message(), at_minute(m)) for m in (0, 150, 20)]
    failed = [make_response(-m, None, at_minute(m)) for m in (10, 70, 130, 150)]
    job = FeedGaps(spark, tmp_path / "output")
    assert collect_results_per_batch(
        job, tmp_path, "rt_responses", successful[:2] + failed, successful + failed
    ) == [
        [("feed", at_minute(0), at_minute(150), 3)],
        [("feed", at_minute(20), at_minute(150), 2)],
    ]


def test_multi_decade_gap_produces_one_row(spark, tmp_path):
    gap_start = at_minute(-54 * 365 * 1440)
    responses = [
        make_response(1, b"", gap_start),
        make_response(2, None, at_minute(-1)),
        make_response(3, b""),
    ]
    gaps_df = JOBS["stream_feed_gaps"](
        spark, write_tables(tmp_path, rt_responses=responses)
    )
    assert collect_tuples(gaps_df) == [("feed", gap_start, at_minute(0), 1)]


def test_ingest_partitions_updates_by_date_and_records_failures(
    spark, messy_dir, tmp_path
):
    job = UpdateIngest(spark, tmp_path)
    job.run(InputTables(spark, messy_dir).stream("rt_responses", bytes_per_batch=1))
    assert len(job.commits()) == 2
    updates_df = job.updates().select(*UPDATE_KEY, *UPDATE_COLUMNS)
    assert_same_rows(updates_df, plain_polls.flatten_updates(messy_dir))
    failures_df = job.failures().filter("error <> ''").select("snapshot_id")
    assert_same_rows(failures_df, plain_polls.snapshot_errors(messy_dir))
    single_day_df = updates_df.filter(updates_df.service_date == date(2024, 3, 25))
    assert "PartitionFilters: [isnotnull(service_date" in get_plan(single_day_df)
