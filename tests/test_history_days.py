"""Tests that nightly history is partitioned by day and rebalanced only when it spans many days."""

import pytest

from lateline.analytics.digests import HISTORY, DigestStore
from lateline.plans.delays import nightly_digest
from tests.support.builders import (
    at_minute,
    assign_snapshot_ids,
    make_input_df,
    update,
    write_tables,
)
from tests.support.plans import get_executed_plans


@pytest.mark.parametrize(("n_days", "shuffled"), [(3, False), (40, True)])
def test_history_is_partitioned_by_day(spark, tmp_path, n_days, shuffled):
    updates = assign_snapshot_ids(
        [update("T", "A", 60, at_minute(1440 * day)) for day in range(n_days)]
    )
    data_dir = write_tables(tmp_path / "data", stop_updates=updates)
    store = DigestStore(spark, tmp_path / "output")
    plans = get_executed_plans(lambda: nightly_digest(spark, data_dir, store.path))
    assert any("REBALANCE" in plan for plan in plans) == shuffled
    assert store.read(HISTORY).count() == n_days
    second_day_df = store.written_on_days_of(
        HISTORY, make_input_df(spark, "stop_updates", updates[1:2])
    )
    assert [row.start_date for row in second_day_df.collect()] == ["20240116"]
