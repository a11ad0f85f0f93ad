"""Test that updates join to their calls in one shuffle, with the same times at any trip length."""

from functools import partial

from lateline.analytics.arrivals import service_day_arrivals
from tests.support.builders import (
    make_stop_times,
    assign_snapshot_ids,
    make_input_df,
    update,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_shuffled_columns


def test_updates_are_shuffled_once(spark):
    updates_df = make_input_df(
        spark, "stop_updates", assign_snapshot_ids([update("T", "A", 60)])
    )
    job = partial(
        service_day_arrivals,
        updates_df,
        make_input_df(spark, "stop_times", make_stop_times("T", ("A", 9))),
    )
    assert sum("update_pos" in columns for columns in get_shuffled_columns(job)) == 1


def test_distinguishes_repeated_stop_visits_on_short_and_very_long_trips(spark):
    loop = [("A", 1), ("B", 2)]
    stop_times_df = make_input_df(
        spark,
        "stop_times",
        make_stop_times("short", *loop * 2) + make_stop_times("long", *loop * 1500),
    )
    updates = [
        update(trip, "A", 0, stop_sequence=n)
        for trip in ("short", "long")
        for n in (2, 1)
    ]
    result_df = service_day_arrivals(
        make_input_df(spark, "stop_updates", assign_snapshot_ids(updates) * 2),
        stop_times_df,
    )
    expected = [("short", 2), ("short", 0), ("long", 6), ("long", 4)]
    assert_same_rows(result_df.select("trip_id", "call_pos"), expected)
