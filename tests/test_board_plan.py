"""Test that board rows fan out to a station's platforms only after the last shuffle."""

import pytest

from lateline.plans.reporting import live_board
from lateline.plans.steps import rows_of_delayed_trips
from tests.support.plans import get_shuffled_columns


@pytest.mark.parametrize("job", [live_board, rows_of_delayed_trips])
def test_updates_are_not_shuffled_after_platform_fan_out(spark, messy_dir, job):
    shuffles = get_shuffled_columns(lambda: job(spark, messy_dir))
    update_shuffles = [columns for columns in shuffles if "update_pos" in columns]
    assert update_shuffles and not any(
        "stop_pos" in columns for columns in update_shuffles
    )
