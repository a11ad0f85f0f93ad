"""Tests for the CLI and for the reporter with file-based inputs."""

import json
import os
import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from lateline import cli
from lateline.operators.alerts import decode_unprocessed
from lateline.reporter import Reporter
from lateline.sources import files
from lateline.storage.outbox import ALERTS, Outbox
from lateline.storage.timetables import NOTICES, REFRESH_OUTCOMES, TimetableStore
from tests.support.builders import (
    BASE_TIME,
    make_stop_times,
    entity,
    message,
    make_timetable_files,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_tuples, run_sql
from tests.support.plans import get_plan


def report_of(minutes: int) -> tuple[str]:
    return (
        "🚄 **Active S1 trips with delays**:\n\n**From Bravo to Bravo**\n"
        f"- **Bravo**: Arrival: 08:{10 + minutes}, Delay: +{minutes} min\n",
    )


def archive(bravo_arrival_minute: int = 490, **extra_files: str) -> bytes:
    timetable = make_timetable_files(
        routes=[{"route_id": "R", "route_short_name": "S1"}],
        trips=[{"trip_id": "T", "route_id": "R"}],
        stops=[
            {"stop_id": "A", "stop_name": "Alpha"},
            {"stop_id": "B", "stop_name": "Bravo"},
        ],
        stop_times=make_stop_times("T", ("A", 480), ("B", bravo_arrival_minute)),
    )
    return make_zip(timetable | extra_files)


def run_on_files(base_dir, **path_overrides: str) -> None:
    paths = {"watches": "watch.json", "archives": "archives", "responses": "responses"}
    paths |= {"output_dir": "out", **path_overrides}
    options = [
        f"--{option.replace('_', '-')}={base_dir / name}"
        for option, name in paths.items()
    ]
    cli.main(["alert_from_files", *options])


@pytest.fixture
def polled(tmp_path):
    """Create a poller output directory with a watch, a timetable and one realtime message."""
    contents = {
        "watch.json": json.dumps(
            {"LINE_NAME": "S1", "LINE_STOPS": ["Alpha", "Bravo"]}
        ).encode(),
        "archives/rail/timetable.zip": archive(),
        "responses/rail/1.pb": message(entity("rt:T", ("B:0:1", 180))),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return tmp_path


def test_options_map_to_job_parameters():
    arguments = [
        "late_run_risk",
        "--data-dir",
        "in",
        "--first-scored-day",
        "2024-05-01",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.data_dir, options.first_scored_day) == ("in", date(2024, 5, 1))


def test_help_lists_every_job():
    assert set(cli.COMMANDS) <= set(cli.build_parser().format_help().split())


def test_result_is_saved(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(["delayed_trips", "--data-dir", tiny_dir, "--save-as", output_path])
    assert_same_rows(
        spark.read.parquet(output_path), run_sql("delayed_trips", tiny_dir)
    )


def test_rerun_on_files_appends_only_new_alerts(spark, polled):
    run_on_files(polled)
    (polled / "responses/rail/2.pb").write_bytes(message(entity("T", ("B", 300))))
    run_on_files(polled)
    reports_df = Outbox(spark, polled / "out/alerts").alerts().select("report")
    assert_same_rows(reports_df, [report_of(3), report_of(5)])


def test_stream_resumes_from_batch_run_and_accepts_late_arriving_files(spark, polled):
    reporter = Reporter(
        files.create_single_watch(spark, "S1", ["Alpha", "Bravo"]), str(polled / "out")
    )
    reporter.refresh(files.read_archive_files(spark, polled / "archives"))
    reporter.alert(files.read_response_files(spark, polled / "responses"))
    (polled / "responses/rail/2.pb").write_bytes(message(entity("T", ("B", 300))))
    stream_df = files.read_response_files(spark, polled / "responses", streaming=True)
    reporter.follow(stream_df).awaitTermination()
    assert_same_rows(
        reporter.outbox.alerts().select("report"), [report_of(3), report_of(5)]
    )

    (polled / "responses/rail/old.pb").write_bytes(message(entity("T", ("B", 420))))
    os.utime(polled / "responses/rail/old.pb", (0, BASE_TIME.timestamp()))
    reporter.follow(stream_df).awaitTermination()
    assert_same_rows(
        reporter.outbox.alerts().select("report"), map(report_of, (3, 5, 7))
    )


def test_poll_without_alerts_is_not_reprocessed_for_new_watch(spark, polled):
    (polled / "other.json").write_text(
        json.dumps({"LINE_NAME": "S1", "LINE_STOPS": ["Alpha"]})
    )
    run_on_files(polled, watches="other.json")
    outbox = Outbox(spark, polled / "out/alerts")
    assert decode_unprocessed(
        files.read_response_files(spark, polled / "responses"), outbox
    ).isEmpty()
    run_on_files(polled)
    assert outbox.alerts().isEmpty()


def test_running_stream_uses_newly_committed_timetable(spark, polled):
    reporter = Reporter(
        files.create_single_watch(spark, "S1", ["Alpha", "Bravo"]), str(polled / "out")
    )
    reporter.refresh(files.read_archive_files(spark, polled / "archives"))
    stream_df = files.read_response_files(spark, polled / "responses", streaming=True)
    query = reporter.follow(stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        (polled / "archives/rail/timetable.zip").write_bytes(
            archive(550, notes="retimed")
        )
        reporter.refresh(files.read_archive_files(spark, polled / "archives"))
        for name in ("2.pb", "3.pb"):
            (polled / f"responses/rail/{name}").hardlink_to(
                polled / "responses/rail/1.pb"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    retimed = (report_of(3)[0].replace("08:13", "09:13"),)
    assert_same_rows(
        reporter.outbox.alerts().select("report"), [report_of(3), retimed, retimed]
    )


def test_logged_polls_produce_alerts_even_without_response_body(spark, polled):
    (polled / "responses/rail/empty.pb").touch()
    (polled / "responses/rail/page.pb").write_text("<html>")
    polls = [(200, "1.pb"), (200, "empty.pb"), (None, "none.pb"), (503, "empty.pb")]
    polls += [(200, "none.pb"), (200, "page.pb"), (200, "../../watch.json")]
    poll = {"feed_id": "rail", "captured_at": BASE_TIME.isoformat()}
    lines = (
        json.dumps(
            poll
            | {
                "snapshot_id": snapshot_id,
                "http_status": status,
                "body": f"rail/{name}",
            }
        )
        for snapshot_id, (status, name) in enumerate(polls)
    )
    (polled / "log.json").write_text("\n".join(lines))
    run_on_files(polled, poll_log="log.json")
    causes_df = (
        Outbox(spark, polled / "out/alerts")
        .alerts("cause")
        .select("snapshot_id", "cause")
    )
    failures = ["no_answer", "refused", "no_body", "malformed", "no_body"]
    assert_same_rows(causes_df, [(0, None), *enumerate(failures, 2)])


def test_invalid_timetable_notice_is_stored_and_logged_until_fixed(
    spark, polled, caplog
):
    store = TimetableStore(spark, polled / "out/timetable")
    (polled / "archives/rail/timetable.zip").write_text("<html>")
    for _ in range(2):
        run_on_files(polled)
    reason = "the body is not a ZIP archive"
    assert collect_tuples(store.read(REFRESH_OUTCOMES).drop("archive_id")) == [
        ("rail", "unreadable", reason)
    ]
    assert (
        caplog.text.count(
            f"rail: ❌ Error downloading or extracting GTFS files: {reason}"
        )
        == 2
    )
    assert store.changes_after(NOTICES, 0).count() == store.notices().count() == 1

    (polled / "archives/rail/timetable.zip").write_bytes(archive())
    run_on_files(polled)
    assert store.notices().isEmpty()


def test_single_poll_log_fetches_bodies_in_parallel_and_skips_processed_polls(
    spark, polled
):
    def make_poll_log(snapshot_ids):
        poll = {
            "feed_id": "rail",
            "captured_at": BASE_TIME.isoformat(),
            "http_status": 200,
        }
        lines = (
            json.dumps(poll | {"snapshot_id": n, "body": f"{n}.pb"})
            for n in snapshot_ids
        )
        (polled / "log.json").write_text("\n".join(lines))
        return files.read_poll_log(
            spark, polled / "log.json", str(polled / "responses")
        )

    outbox = Outbox(spark, polled / "out/alerts")
    decoded_df = decode_unprocessed(make_poll_log([*range(200), 7]), outbox)
    partition_sizes = [
        n for _, n in collect_tuples(decoded_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 200 and len(partition_sizes) >= min(
        spark.sparkContext.defaultParallelism, 8
    )
    assert not re.search(r"\) Exchange\nInput.*content", get_plan(decoded_df))

    outbox.add(outbox.read(ALERTS), decoded_df)
    # A directory at a processed poll's body path would fail any task that tried to read it again.
    (polled / "responses/7.pb").mkdir()
    for snapshot_id in range(200, 700):
        (polled / f"responses/{snapshot_id}.pb").hardlink_to(
            polled / "responses/rail/1.pb"
        )
    for n_polls in 210, 700:
        fetched_df = decode_unprocessed(make_poll_log(range(n_polls)), outbox).select(
            "snapshot_id", "n_updates"
        )
        assert_same_rows(
            fetched_df.dropna().drop("n_updates"), zip(range(200, n_polls))
        )
