"""Tests for the graph jobs on long chains that need many iterations."""

import random

import pytest
from lateline.network import chains, components
from tests.support.builders import (
    make_stop_times,
    make_df,
    at_minute,
    assign_snapshot_ids,
    make_input_df,
    update,
    make_watch,
    write_tables,
)
from tests.support.compare import assert_same_rows

SEVEN_AM_MINUTES = 7 * 60


def make_origin_df(spark, station_id: str):
    return make_df(spark, "watch_id bigint, station_id string", [(1, station_id)])


def make_trip_chain(spark, n_trips: int):
    """Build stop times for trips ten minutes apart, each linking one station to the next."""
    trip_stops = [
        [
            (f"{i:03}", SEVEN_AM_MINUTES + 10 * i),
            (f"{i + 1:03}", SEVEN_AM_MINUTES + 10 * i + 7),
        ]
        for i in range(n_trips)
    ]
    return make_input_df(
        spark,
        "stop_times",
        [
            row
            for i in range(n_trips)
            for row in make_stop_times(f"T{i}", *trip_stops[i])
        ],
    )


def test_long_chain_forms_single_connected_component(spark):
    stops_df = make_input_df(spark, "stops", [{"stop_id": "alone:1"}])
    result_df = components.find_network_components(
        stops_df, make_trip_chain(spark, 300)
    )
    assert_same_rows(
        result_df,
        [("alone", "alone", 1), *((f"{i:03}", "000", 301) for i in range(301))],
    )


def test_deep_knock_on_chain_resolves_root_and_depth(spark):
    late_updates = [
        update(f"T{i}", "hub", 120, at_minute(30 * i), start_date="day")
        for i in range(70)
    ]
    late_updates.append(
        update("unrelated", "hub", 120, at_minute(30 * 70 + 0.001), start_date="day")
    )
    result_df = chains.find_knock_on_chains(
        make_input_df(spark, "stop_updates", assign_snapshot_ids(late_updates))
    )
    expected = [("unrelated", "unrelated", 0), *((f"T{i}", "T0", i) for i in range(70))]
    assert_same_rows(result_df.select("trip_id", "root_trip_id", "depth"), expected)
