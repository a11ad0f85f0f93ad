"""Edge case tests for the column expressions."""

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from lateline.functions import delays, ids, text, times
from tests.support.builders import make_df
from tests.support.compare import collect_tuples


def apply(spark, function, data_type: str, values) -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_tuples(df.select("value", function("value"))))


def assert_function_results(spark, function, data_type: str, expected: dict) -> None:
    assert apply(spark, function, data_type, expected) == expected


@pytest.fixture(
    params=[("UTC", True), ("Europe/Zurich", False), ("America/New_York", True)]
)
def any_session(request, settings):
    time_zone, ansi_enabled = request.param
    with settings(
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        }
    ):
        yield


def test_station_id_extracts_text_before_first_colon(spark):
    assert_function_results(
        spark,
        ids.station_id,
        "string",
        {"01:0:2": "01", "01": "01", ":1": "", None: None},
    )


def test_timetable_trip_id_extracts_text_after_last_colon(spark):
    assert_function_results(
        spark,
        ids.timetable_trip_id,
        "string",
        {"a:b:T": "T", "T": "T", "rt:": "", None: None},
    )


def test_sequence_number_requires_one_to_nine_digits(spark):
    invalid = dict.fromkeys(
        ["", "-1", "+1", " 1", "1\n", "1.0", "1234567890", "٣", None]
    )
    valid = {"0": 0, "007": 7, "999999999": 999999999}
    assert_function_results(spark, ids.sequence_number, "string", valid | invalid)


def test_delay_minutes_rounds_down(spark):
    expected = {
        0: 0,
        59: 0,
        120: 2,
        -1: -1,
        -60: -1,
        -61: -2,
        -(2**31): -35791395,
        None: None,
    }
    assert_function_results(spark, delays.delay_minutes, "int", expected)


@pytest.mark.usefixtures("any_session")
def test_service_seconds_accepts_times_past_midnight(spark):
    valid = {"8:05:00": 29100, "0:0:1": 1, "24:00:00": 86400, "99:59:59": 359999}
    invalid = [
        "",
        "08:05",
        " 08:05:00",
        "08:05:00\n",
        "8:60:00",
        "8:00:60",
        "100:00:00",
        None,
    ]
    assert_function_results(
        spark, times.service_seconds, "string", valid | dict.fromkeys(invalid)
    )


@pytest.mark.usefixtures("any_session")
def test_dst_does_not_shift_wall_clock_times(spark):
    def format_delayed_time(time_col):
        scheduled = times.scheduled_time(expr("DATE '2024-03-31'"), time_col)
        return times.format_clock_time(times.apply_delay(scheduled, lit(119)))

    expected = {
        "01:59:00": "02:00",
        "2:30:00": "02:31",
        "23:59:59": "00:01",
        "24:00:00": "N/A",
    }
    assert_function_results(spark, format_delayed_time, "string", expected)


@pytest.mark.usefixtures("any_session")
def test_local_time_uses_timetable_time_zone(spark):
    expected = {
        datetime(2024, 3, 30, 23, tzinfo=UTC): datetime(2024, 3, 31, 0),
        datetime(2024, 3, 31, 0, 59, 59, 999999, UTC): datetime(
            2024, 3, 31, 1, 59, 59, 999999
        ),
        datetime(2024, 3, 31, 1, tzinfo=UTC): datetime(2024, 3, 31, 3),
        datetime(2024, 11, 3, 5, 30, tzinfo=UTC): datetime(2024, 11, 3, 6, 30),
        datetime(2024, 11, 3, 6, 30, tzinfo=UTC): datetime(2024, 11, 3, 7, 30),
    }
    assert_function_results(spark, times.local_time, "timestamp", expected)
    assert_function_results(
        spark,
        times.service_date,
        "timestamp",
        {utc: local.date() for utc, local in expected.items()},
    )


@pytest.mark.usefixtures("any_session")
def test_calendar_date_parses_only_valid_dates(spark):
    valid = {"20240229": date(2024, 2, 29), "00010101": date(1, 1, 1)}
    invalid = [
        "20230229",
        "00000101",
        "20241301",
        "2024-03-01",
        "2024031",
        "20240301\n",
        "",
        None,
    ]
    assert_function_results(
        spark, times.calendar_date, "string", valid | dict.fromkeys(invalid)
    )


def test_json_payload_round_trips_special_characters(spark):
    messages = ["", 'a "b"\\\n\t\x00', "🚄 Céleste"]
    payloads = apply(spark, text.json_payload, "string", messages)
    assert all(
        json.loads(payloads[message]) == {"content": message} for message in messages
    )


def test_format_template_inserts_values_literally(spark):
    assert_function_results(
        spark,
        lambda column: text.format_template("<{}>", column),
        "string",
        {"%s {} $1": "<%s {} $1>"},
    )


def reference_split_message(message: str, limit: int) -> tuple[str, ...]:
    chunks = []
    while len(message) > limit:
        size = message.rfind("\n", 0, limit) + 1 or limit
        chunks.append(message[:size])
        message = message[size:]
    return (*chunks, message)


@examples(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("a\n\r🚄é", min_size=1, max_size=30), min_size=20),
    st.integers(1, 8),
)
def test_text_chunks_packs_lines_up_to_limit(spark, messages, limit):
    expected = {
        message: reference_split_message(message, limit) for message in messages
    }
    assert_function_results(
        spark, lambda column: text.text_chunks(column, limit), "string", expected
    )


def test_text_chunks_splits_long_messages_by_code_point_count(spark):
    messages = [
        "🚄" * 2000,
        "a🚄" * 3000,
        "x" * 1999 + "\n" + "y",
        "line 🚄\n" * 50_000,
    ]
    assert_function_results(
        spark,
        text.text_chunks,
        "string",
        {m: reference_split_message(m, 2000) for m in messages},
    )
