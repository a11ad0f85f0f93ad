"""Tests that validation compares narrow projections and uses full rows only to join the results."""

from functools import partial

from lateline.analytics.screening import with_problems
from tests.support.builders import make_stop_times, make_input_df, update
from tests.support.compare import assert_same_rows
from tests.support.plans import get_shuffled_columns


def test_full_rows_are_not_shuffled_for_comparison(spark):
    updates = [
        update(
            "T",
            stop,
            0,
            snapshot_id=1,
            entity_pos=0,
            update_pos=position,
            stop_sequence=sequence,
        )
        for position, (stop, sequence) in enumerate([("A", 0), ("C", 2), ("B", 1)])
    ]
    stop_times_df = make_input_df(
        spark, "stop_times", make_stop_times("T", ("A", 1), ("B", 2), ("C", 3))
    )
    job = partial(
        with_problems,
        make_input_df(spark, "stop_updates", updates + updates[1:]),
        stop_times_df,
    )
    full_row_shuffles = [
        columns for columns in get_shuffled_columns(job) if "received_at" in columns
    ]
    assert not any(
        {"station_id", "expected_arrival"} & columns for columns in full_row_shuffles
    )
    result_df = job().selectExpr("update_pos", "array_join(problems, ' ')")
    assert_same_rows(result_df, [(0, ""), (1, ""), (2, "out_of_order runs_backward")])
