"""Tests for the analytics jobs, with hand-computed expected results."""

from datetime import date

from lateline.analytics.screening import ScreenedUpdates
from lateline.plans import delays, punctuality
from lateline.plans.inputs import Inputs
from tests.support.builders import (
    make_stop_times,
    at_minute,
    assign_snapshot_ids,
    update,
    make_watch,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_tuples


def test_only_a_later_poll_confirms_or_withdraws_an_alert(spark, tmp_path):
    reported = {
        "lone": [("A", 300, 0)],
        "late twice in one poll": [("A", 300, 0), ("B", 300, 0)],
        "confirmed": [("A", 300, 0), ("B", 200, 15)],
        "withdrawn": [("A", 300, 0), ("A", 0, 15)],
        "punctual": [("A", 0, 0), ("A", 0, 15)],
    }
    data_dir = write_tables(
        tmp_path,
        line_watches=[
            make_watch("S1", "A", "B"),
            make_watch("S1", "unserved", watch_id=2),
        ],
        stops=[{"stop_id": name, "stop_name": name} for name in "AB"],
        stop_updates=assign_snapshot_ids(
            [
                update(trip, s, d, at_minute(m))
                for trip in reported
                for s, d, m in reported[trip]
            ]
        ),
    )
    expected = [(1, 4, 1, 1, 2, 900.0), (2, 0, 0, 0, 0, None)]
    assert_same_rows(delays.alert_accuracy(spark, data_dir), expected)


def test_detects_bunching_when_run_is_over_an_hour_late(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        trips=[{"trip_id": trip, "route_id": "R"} for trip in ("first", "second")],
        stop_times=[
            *make_stop_times("first", ("A", 420)),
            *make_stop_times("second", ("A", 480)),
        ],
        stop_updates=assign_snapshot_ids(
            [update("first", "A", 3660), update("second", "A", 120)]
        ),
    )
    result_df = punctuality.headway_regularity(spark, data_dir)
    assert collect_tuples(result_df.select("n_gaps", "n_bunched")) == [(1, 1)]


def test_classifies_planned_runs_as_seen_silent_or_unpolled(spark, tmp_path):
    # The only poll is at 07:00 local time on a Monday.
    spans = {
        "seen": (400, 430),
        "silent": (390, 420),
        "unpolled": (421, 450),
        "removed": (0, 999),
    }
    service_period = {"monday": "1", "start_date": "20240101", "end_date": "20240115"}
    data_dir = write_tables(
        tmp_path,
        calendar=[{"service_id": trip, **service_period} for trip in spans],
        calendar_dates=[
            {"service_id": "removed", "date": "20240115", "exception_type": "2"}
        ],
        routes=[{"route_id": "R", "route_short_name": "S1"}],
        trips=[
            {"trip_id": trip, "route_id": "R", "service_id": trip} for trip in spans
        ],
        stop_times=[
            call
            for trip, span in spans.items()
            for call in make_stop_times(trip, *zip("AB", span))
        ],
        stop_updates=assign_snapshot_ids(
            [update(trip, "A", 0) for trip in ("rt:seen", "removed", "ghost")]
        ),
    )
    day = date(2024, 1, 15)
    expected = [("S1", day, 3, 1, 1, 1, 1), (None, day, 0, 0, 0, 0, 1)]
    assert_same_rows(delays.service_delivery(spark, data_dir), expected)


def test_every_distinct_update_is_either_clean_or_quarantined(
    spark, messy_dir, tmp_path
):
    delays.screen_updates(spark, messy_dir, str(tmp_path))
    store = ScreenedUpdates(spark, tmp_path)
    combined_df = store.clean().union(store.quarantine().drop("problems"))
    assert_same_rows(combined_df, Inputs(spark, messy_dir).stop_updates.distinct())
    assert not store.clean().isEmpty() and not store.quarantine().isEmpty()
