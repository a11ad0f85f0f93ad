"""Check the delay report against hand-computed results. Each of the seven trips covers a rule.

T1  exactly two minutes late; a one-digit hour; a missing delay; 30 seconds early; an unwatched stop
T2  119 seconds late, with a late departure and a late arrival at an unwatched stop: not reported
T3  a loop trip, which is excluded from the schedule and therefore reported without a time
T4  serves only one watched stop, so it is also excluded from the schedule
T5  a delay that crosses midnight, and a time after 24:00, which sorts last
T6  another line at the same stations, reported without times and in feed order
T7  stops at Bravo twice; deduplication drops its only delayed row and keeps an earlier one
"""

import json
from datetime import date

import pytest

from lateline.operators import report
from lateline.plans import reporting, steps
from lateline.plans.inputs import TIME_ZONE_SETTING
from tests.support import builders, wire
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples

ROUTES = {"R1": "S30", "R2": "S30", "R3": "S300"}
TRIPS = {
    "T1": "R1",
    "T2": "R2",
    "T3": "R1",
    "T4": "R1",
    "T5": "R2",
    "T6": "R3",
    "T7": "R1",
}
STOPS = {
    "001": "Alpha",
    "001:0:1": "Alpha",
    "002": "Bravo",
    "002:0:1": "Bravo",
    "003": "Céleste",
    "009": 'Off, "Line"',
}
STOP_TIMES = {
    "T1": [
        ("001:0:1", "8:00"),
        ("002:0:1", "08:10"),
        ("003", "08:20"),
        ("009", "08:30"),
    ],
    "T2": [("003", "09:00"), ("001", None)],
    "T3": [("001", "10:00"), ("002", "10:10"), ("001:0:1", "10:20")],
    "T4": [("002", "11:00"), ("009", "11:10")],
    "T5": [("001", "23:58"), ("002", "24:08")],
    "T6": [("003", "12:00"), ("001", "12:15")],
    "T7": [("001", "13:00"), ("002", "13:10"), ("003", "13:20"), ("002", "13:30")],
}
REPORTED_DELAYS = {
    "rt:T1": [
        ("001:0:1", None, 15),
        ("002:0:1", 120, 120),
        ("003", -30, None),
        ("009", 600, 600),
    ],
    "T2": [("003", 119, 900), ("009", 999, 999)],
    "rt:T3": [("002", 180, 180)],
    "rt:T5": [("001", 240, 240), ("002", 240, 240)],
    "a:b:T6": [("003", 300, 300), ("001", 0, 0)],
    "rt:T7": [("002", 60, 60), ("002", 300, 300)],
}
EXPECTED_REPORT = [
    ("T1", "001", 1, "Alpha", "08:00", 0),
    ("T1", "002", 2, "Bravo", "08:12", 2),
    ("T1", "003", 3, "Céleste", "08:19", -1),
    ("T3", "002", 1, "Bravo", "N/A", 3),
    ("T5", "001", 1, "Alpha", "00:02", 4),
    ("T5", "002", 2, "Bravo", "N/A", 4),
    ("T6", "003", 1, "Céleste", "N/A", 5),
    ("T6", "001", 2, "Alpha", "N/A", 0),
    ("T7", "002", 1, "Bravo", "13:11", 1),
]
EXPECTED_MESSAGE = """\
🚄 **Active S30 trips with delays**:

**From Alpha to Céleste**
- **Alpha**: Arrival: 08:00, Delay: +0 min
- **Bravo**: Arrival: 08:12, Delay: +2 min
- **Céleste**: Arrival: 08:19, Delay: +-1 min

**From Bravo to Bravo**
- **Bravo**: Arrival: N/A, Delay: +3 min

**From Alpha to Bravo**
- **Alpha**: Arrival: 00:02, Delay: +4 min
- **Bravo**: Arrival: N/A, Delay: +4 min

**From Céleste to Alpha**
- **Céleste**: Arrival: N/A, Delay: +5 min
- **Alpha**: Arrival: N/A, Delay: +0 min

**From Bravo to Bravo**
- **Bravo**: Arrival: 13:11, Delay: +1 min
"""
DELAYED, DELAYED_AGAIN, PUNCTUAL, EMPTY, CUT_OFF = range(5)


def make_stop_updates(trip_id: str) -> list[dict]:
    def make_event(delay_s):
        return None if delay_s is None else {"delay": delay_s}

    return [
        {
            "stop_id": stop_id,
            "arrival": make_event(arrival),
            "departure": make_event(departure),
        }
        for stop_id, arrival, departure in REPORTED_DELAYS[trip_id]
    ]


def make_feed_body(*trip_ids: str) -> bytes:
    trip_updates = (
        {"trip": {"trip_id": t}, "stop_time_update": make_stop_updates(t)}
        for t in trip_ids
    )
    return wire.encode(
        {"entity": [*({"trip_update": u} for u in trip_updates), {"id": "no trip"}]}
    )


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    # The last response body is intentionally truncated.
    bodies = [
        make_feed_body(*REPORTED_DELAYS),
        make_feed_body(*REPORTED_DELAYS),
        make_feed_body("T2"),
        make_feed_body(),
        make_feed_body(*REPORTED_DELAYS)[:-1],
    ]
    return builders.write_tables(
        tmp_path_factory.mktemp("example"),
        line_watches=[builders.make_watch("S30", "Alpha", "Bravo", "Céleste")],
        routes=[
            {"route_id": route_id, "route_short_name": name}
            for route_id, name in ROUTES.items()
        ],
        trips=[
            {"trip_id": trip_id, "route_id": route_id}
            for trip_id, route_id in TRIPS.items()
        ],
        stops=[
            {"stop_id": stop_id, "stop_name": name} for stop_id, name in STOPS.items()
        ],
        stop_times=[
            {
                "trip_id": trip_id,
                "stop_id": stop_id,
                "arrival_time": time and f"{time}:00",
                "departure_time": time and f"{time}:30",
            }
            for trip_id, stop_times in STOP_TIMES.items()
            for stop_id, time in stop_times
        ],
        rt_responses=[
            builders.make_response(snapshot_id, body)
            for snapshot_id, body in enumerate(bodies)
        ],
        stop_updates=[
            builders.make_response(
                snapshot_id, None, trip_id=trip_id, entity_pos=i, update_pos=j
            )
            | stop_update
            for snapshot_id in (DELAYED, DELAYED_AGAIN)
            for i, trip_id in enumerate(REPORTED_DELAYS)
            for j, stop_update in enumerate(make_stop_updates(trip_id))
        ],
    )


def test_schedule_excludes_loop_and_single_stop_trips(spark, example_dir):
    assert_same_rows(steps.degenerate_trips(spark, example_dir), [(1, "T3"), (1, "T4")])
    assert collect_tuples(reporting.schedule_counts(spark, example_dir)) == [(1, 5, 11)]


def test_board_has_one_row_per_platform_and_stop_time(spark, example_dir):
    assert reporting.live_board(spark, example_dir).count() == 2 * 23


def test_report_evaluates_each_snapshot_independently(spark, example_dir):
    expected = [
        (1, snapshot_id, *row)
        for snapshot_id in (DELAYED, DELAYED_AGAIN)
        for row in EXPECTED_REPORT
    ]
    assert_same_rows(reporting.delay_report(spark, example_dir), expected)


def test_report_is_unchanged_when_built_from_all_platform_rows(spark, example_dir):
    schedule_df = reporting.line_schedule(spark, example_dir)
    report_df = report.delay_report(
        steps.watched_updates(spark, example_dir), schedule_df
    )
    assert_same_rows(report_df, reporting.delay_report(spark, example_dir))


@pytest.mark.parametrize(
    ("threshold_s", "trips"),
    [(119, "T1 T2 T3 T5 T6 T7"), (121, "T3 T5 T6 T7"), (300, "T6 T7"), (301, "")],
)
def test_report_filters_trips_by_delay_threshold(
    spark, example_dir, threshold_s, trips
):
    reported_df = (
        reporting.delay_report(spark, example_dir, threshold_s)
        .select("trip_id")
        .distinct()
    )
    assert (
        sorted(trip_id for (trip_id,) in collect_tuples(reported_df)) == trips.split()
    )


def test_line_only_report_excludes_other_lines(spark, example_dir):
    report_df = reporting.line_only_report(spark, example_dir).filter(
        f"snapshot_id = {DELAYED}"
    )
    assert_same_rows(
        report_df, [(1, DELAYED, *row) for row in EXPECTED_REPORT if row[0] != "T6"]
    )


def test_scheduled_arrival_date_uses_timetable_time_zone(spark, settings, example_dir):
    with settings({TIME_ZONE_SETTING: "Pacific/Honolulu"}):
        rows = collect_dicts(reporting.live_board(spark, example_dir))
    arrival_dates = {
        row["scheduled_arrival"].date() for row in rows if row["scheduled_arrival"]
    }
    assert arrival_dates == {date(2024, 1, 14)}


def test_snapshot_status_classifies_each_poll(spark, example_dir):
    assert_same_rows(
        reporting.snapshot_status(spark, example_dir),
        [
            (1, DELAYED, "delayed", 13, 5),
            (1, DELAYED_AGAIN, "delayed", 13, 5),
            (1, PUNCTUAL, "no_delays", 2, 0),
            (1, EMPTY, "no_updates", 0, 0),
            (1, CUT_OFF, "error", None, None),
        ],
    )


def test_outbox_contains_delay_and_error_messages(spark, example_dir):
    alerts = collect_dicts(reporting.delay_alerts(spark, example_dir))
    assert {row["snapshot_id"]: json.loads(row["payload"]) for row in alerts} == {
        DELAYED: {"content": EXPECTED_MESSAGE},
        DELAYED_AGAIN: {"content": EXPECTED_MESSAGE},
        CUT_OFF: {
            "content": "❌ Error fetching real-time data: the body is not a GTFS-Realtime message"
        },
    }
