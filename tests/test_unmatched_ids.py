"""Counting unmatched IDs does not shuffle updates that match the timetable."""

from lateline.analytics import feed_quality
from lateline.plans.delays import unmatched_realtime_ids
from lateline.scaling.joins import splittable_join
from lateline.storage.scratch import BROADCAST_LIMIT_SETTING
from tests.support.builders import (
    make_stop_times,
    assign_snapshot_ids,
    update,
    write_tables,
)
from tests.support.compare import assert_same_rows


def test_only_unmatched_updates_are_joined(spark, settings, tmp_path, monkeypatch):
    join_input_counts = []

    def spy_join(left_df, *args):
        if "update_pos" in left_df.columns:
            join_input_counts.append(left_df.count())
        return splittable_join(left_df, *args)

    monkeypatch.setattr(feed_quality, "splittable_join", spy_join)
    data_dir = write_tables(
        tmp_path,
        trips=[{"trip_id": "T"}],
        stops=[{"stop_id": "A"}],
        stop_times=make_stop_times("T", ("A", 1)),
        stop_updates=assign_snapshot_ids(
            [update(trip_id, "A", 0) for trip_id in ["T"] * 300 + ["ghost"] * 2]
        ),
    )
    with settings({BROADCAST_LIMIT_SETTING: 0}):
        unmatched_df = unmatched_realtime_ids(spark, data_dir).select(
            "unmatched_id", "n_updates"
        )
    assert_same_rows(unmatched_df, [("ghost", 2)])
    assert join_input_counts == [2]
