"""Jobs that write tables are safe to rerun, even after a crash mid-commit."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lateline.analytics.delay_tables import FinalDelayStore
from lateline.operators import editions
from lateline.plans.inputs import Inputs
from lateline.storage import scratch
from lateline.storage.outbox import Outbox, filter_new_responses
from lateline.storage.store import Store, Table, upsert_by
from lateline.storage.timetables import ArchiveStore, TimetableStore
from tests.support import plain_archives
from tests.support.builders import (
    make_download,
    make_df,
    at_minute,
    assign_snapshot_ids,
    make_response,
    make_input_df,
    make_timetable_files,
    update,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.support.plans import get_plan
from tests.support.stops import SimulatedCrash, stop_at_commit

PRICES = Table("prices", "key string, value int", upsert_by("key"))
LOG = Table("log", "key string, value int", partition_by=("key",))


class ExampleStore(Store):
    tables = (PRICES, LOG)

    def put(self, *rows: tuple) -> None:
        df = make_df(self.spark, PRICES.schema, rows)
        with self.commit() as commit:
            commit.write_all({PRICES: df, LOG: df})


def test_store_merges_commits_and_ignores_uncommitted_writes(spark, tmp_path):
    store = ExampleStore(spark, tmp_path)
    assert store.read(PRICES).collect() == []
    store.put(("01", 1), ("b", 2))
    first_commit_df = store.read(PRICES)
    with pytest.raises(SimulatedCrash), stop_at_commit(1):
        store.put(("b", -1))
    store.put()
    store.put(("01", 3))
    assert_same_rows(store.read(PRICES), [("01", 3), ("b", 2)])
    assert_same_rows(store.read(LOG), [("01", 1), ("b", 2), ("01", 3)])
    assert_same_rows(first_commit_df, [("01", 1), ("b", 2)])


def test_compaction_preserves_data(spark, tmp_path):
    store = ExampleStore(spark, tmp_path)
    for value in range(11):
        store.put(("a", value))
    assert [store.compact()] == store.commits() == [12]
    store.put(("b", 0))
    assert_same_rows(store.read(PRICES), [("a", 10), ("b", 0)])
    assert store.read(LOG).count() == 12


def test_missing_commit_directory_raises(spark, tmp_path):
    store = ExampleStore(spark, tmp_path)
    store.put(("a", 1))
    (tmp_path / "log/commit=1").rename(tmp_path / "expired")
    for read in (lambda: store.read(LOG), lambda: store.changes_after(LOG, 0)):
        with pytest.raises(FileNotFoundError, match="log/commit=1"):
            read()


def test_outbox_deduplicates_payloads(spark, tmp_path):
    outbox = Outbox(spark, tmp_path)

    def enqueue(*snapshot_ids):
        responses_df = make_input_df(
            spark, "rt_responses", [make_response(n, None) for n in snapshot_ids]
        )
        new_df = filter_new_responses(responses_df, outbox)
        outbox.add(new_df, new_df)

    enqueue(10, 11)
    outbox.compact()
    enqueue(11, 12)
    added_df = outbox.added_after(0).select("snapshot_id", "commit")
    assert_same_rows(added_df, [(10, 1), (11, 1), (12, 3)])
    assert_same_rows(outbox.added_after(1).select("snapshot_id"), [(12,)])


def test_refresh_updates_status_and_timetable_across_downloads(spark, tmp_path):
    store = TimetableStore(spark, tmp_path)

    def make_archive(*stop_names):
        return make_zip(
            make_timetable_files(
                stops=[{"stop_id": "1", "stop_name": n} for n in stop_names]
            )
        )

    def refresh(download_id, body, force=False):
        downloads_df = make_input_df(
            spark,
            "feed_archives",
            [make_download(download_id, body, at_minute(download_id))],
        )
        ((_, status, *_),) = collect_tuples(
            editions.refresh_timetable(downloads_df, store, force=force)
        )
        return status, [
            stop["stop_name"]
            for stop in collect_dicts(store.editions().timetable.stops)
        ]

    assert len(make_archive("Alpha")) == len(make_archive("Bravo"))
    assert refresh(1, make_archive("Alpha")) == ("loaded", ["Alpha"])
    assert refresh(2, make_archive("Bravo")) == ("unchanged", ["Alpha"])
    assert refresh(2, make_archive("Bravo"), force=True) == ("loaded", ["Bravo"])
    assert refresh(3, b"<html>") == ("unreadable", ["Bravo"])
    assert refresh(4, make_zip({"stops.txt": "stop_id,stop_name"})) == (
        "incomplete",
        ["Bravo"],
    )
    assert refresh(5, make_archive()) == ("loaded", [])


def test_ingest_records_rejected_archives(spark, messy_dir, tmp_path):
    store = ArchiveStore(spark, tmp_path)
    editions.ingest_archives(Inputs(spark, messy_dir).downloads, store)
    rejected_df = store.rejected().filter("reason <> ''").drop("reason")
    assert_same_rows(rejected_df, plain_archives.rejected_archives(messy_dir))


def test_replace_days_overwrites_only_written_partitions(spark, tmp_path):
    def write_delays(*daily_delays):
        updates = [
            update(f"T{delay_s}", "A", delay_s, start_date=day)
            for day, delay_s in daily_delays
        ]
        store = FinalDelayStore(spark, tmp_path)
        store.replace_days(
            make_input_df(spark, "stop_updates", assign_snapshot_ids(updates))
        )
        return store.delays().select("start_date", "delay_s")

    malformed_date = "🚄/" * 200
    write_delays(("01", 1), ("02", 2), ("", 3), (malformed_date, 6))
    assert_same_rows(
        write_delays(("02", 4), ("", 5)),
        [("01", 1), ("02", 4), ("", 5), (malformed_date, 6)],
    )
    assert (tmp_path / "final_delays/commit=1/start_date=01").is_dir()


def test_scratch_tables_are_written_to_shared_folder(spark):
    file, *_ = scratch.materialize(spark.range(1)).inputFiles()
    shared_dir = scratch.get_shared_folder(spark).removeprefix("file:")
    assert Path(file.removeprefix("file://")).is_relative_to(shared_dir)


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch():
        file, *_ = scratch.materialize(outer_df).inputFiles()
        assert Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_rolling_scratch_keeps_only_latest_table(spark):
    rolling = scratch.RollingScratch()
    df = spark.range(3)
    paths = []
    for _ in range(3):
        with rolling.next():
            df = scratch.materialize(df)
        paths.append(Path(df.inputFiles()[0].removeprefix("file://")))
    assert [path.exists() for path in paths] == [False, False, True]
    assert df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_shared_folder(cluster_session) == "hdfs:///shared"


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (100_000, False)])
def test_only_small_tables_are_broadcast(spark, settings, n_rows, is_broadcast):
    limits = {
        scratch.BROADCAST_LIMIT_SETTING: 50_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(limits):
        joined_df = spark.range(5).join(
            scratch.broadcast_if_small(spark.range(n_rows)), "id"
        )
        assert ("BroadcastHashJoin" in get_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 5
