"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from lateline.analytics.sketches import QUANTILES
from lateline.plans import delays
from tests.support.builders import assign_snapshot_ids, read_rows, update, write_tables
from tests.support.compare import collect_dicts, collect_tuples
from tests.support.plain_polls import (
    get_delay,
    to_local_date,
    get_station_id,
    get_trip_id,
)


@pytest.fixture(scope="module")
def hub_dir(spark, tmp_path_factory) -> str:
    """Write one station's updates with enough distinct trips and delays to force approximation."""
    updates = [
        update(f"T{n}", "hub", n * 7919 % 60_000 - 20_000) for n in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("hub"), stop_updates=assign_snapshot_ids(updates)
    )


@pytest.fixture(params=["sample_dir", "messy_dir", "hub_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    delays_by_station = defaultdict(list)
    for row in read_rows(data_dir, "stop_updates"):
        if None not in (row["stop_id"], get_delay(row)):
            for station_id in (get_station_id(row), None):
                delays_by_station[station_id].append(get_delay(row))

    result_rows = collect_dicts(delays.approx_delay_quantiles(spark, data_dir))
    assert len(result_rows) == len(delays_by_station)
    for row in result_rows:
        values = sorted(delays_by_station[row["station_id"]])
        assert row["n"] == len(values)
        for column, quantile in QUANTILES.items():
            n_below = bisect_left(values, row[column])
            n_at_or_below = bisect_right(values, row[column])
            assert n_below < n_at_or_below
            assert n_below <= (quantile + 0.001) * row["n"] + 1
            assert n_at_or_below >= (quantile - 0.001) * row["n"] - 1


def test_approx_distinct_counts_are_within_relative_error(spark, data_dir):
    groups = defaultdict(lambda: (set(), set()))
    for row in read_rows(data_dir, "stop_updates"):
        if None not in (row["stop_id"], row["trip_id"]):
            for day in (to_local_date(row["captured_at"]), None):
                trips, late_trips = groups[get_station_id(row), day]
                trips.add(get_trip_id(row))
                if (get_delay(row) or 0) >= 120:
                    late_trips.add(get_trip_id(row))

    result_rows = collect_tuples(delays.approx_distinct_trips(spark, data_dir))
    assert len(result_rows) == len(groups)
    for station_id, day, *estimates in result_rows:
        assert estimates == pytest.approx(
            list(map(len, groups[station_id, day])), rel=0.03
        )
