"""Tests that the latest forecasts are selected with a bounded number of rows per task."""

from lateline.analytics.observations import observations
from tests.support.builders import at_minute, assign_snapshot_ids, make_input_df, update
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan


def test_repartitions_before_sorting(spark, settings):
    updates = [
        update(f"T{trip}", "A", poll, at_minute(poll))
        for trip in range(200)
        for poll in range(3)
    ]
    with settings({"spark.lateline.rowsPerTask": 20}):
        observations_df = observations(
            make_input_df(spark, "stop_updates", assign_snapshot_ids(updates)).coalesce(
                1
            )
        )
    plan_tree = get_plan(observations_df).split("\n\n")[0]
    assert "Sort" not in plan_tree[plan_tree.rindex("Exchange") :]
    assert observations_df.rdd.getNumPartitions() >= 30
    assert_same_rows(
        observations_df.select("trip_id", "delay_s"), [(f"T{n}", 2) for n in range(200)]
    )
