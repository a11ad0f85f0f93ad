"""Tests for the ZIP, CSV, protobuf and JSON readers. All corrupt input is synthetic."""

import csv
import io
import json
import os
import random
import zipfile

import pytest
from pyspark.errors import PySparkException

from lateline.sources import archives, files, realtime
from lateline.sources.csv_files import TimetableError, scan_timetable, timetable_records
from tests.support import wire
from tests.support.builders import (
    BASE_TIME,
    make_csv_text,
    make_download,
    entity,
    message,
    make_response,
    make_input_df,
    make_timetable_files,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples

EDGE_CASE_NAMES = [
    " padded ",
    "007",
    "NA",
    "null",
    'a,"b",',
    "back\\slash\\",
    "#hash",
    "🚉",
    '"',
]
MULTILINE_NAMES = ["two\nlines", "\n", "blank\n\nline", "cr\r\nlf", 'x",\n"y']


def make_downloads_df(spark, *payloads):
    return make_input_df(
        spark,
        "feed_archives",
        [make_download(n, payload) for n, payload in enumerate(payloads)],
    )


def make_responses_df(spark, *payloads):
    return make_input_df(
        spark,
        "rt_responses",
        [make_response(n, payload) for n, payload in enumerate(payloads)],
    )


def make_stops(names) -> list[dict]:
    return [
        {"stop_id": f"0{position}", "stop_name": name}
        for position, name in enumerate(names, 1)
    ]


def as_records(stops: list[dict]) -> list[tuple]:
    return [(position, *stop.values()) for position, stop in enumerate(stops, 1)]


def unpack_stops(spark, csv_text: str):
    downloads_df = make_downloads_df(
        spark, make_zip(make_timetable_files() | {"stops.txt": csv_text})
    )
    validation_df, records = archives.open_archives(downloads_df)
    assert collect_tuples(validation_df.select("reason")) == [(None,)]
    return records.stops.select("src_pos", "stop_id", "stop_name")


@pytest.mark.parametrize("last", ["plain", "cr\r\nlf", "long" * 700_000], ids=len)
def test_archive_values_round_trip(spark, last):
    stops = make_stops(
        [*EDGE_CASE_NAMES, "two\n\nlines", 'x",\n"y', "nul\0", None, last]
    )
    csv_text = "\ufeff" + make_csv_text(["extra", "stop_name", "stop_id"], stops)
    assert_same_rows(unpack_stops(spark, csv_text), as_records(stops))


def test_archive_reader_handles_ragged_rows_and_blank_lines(spark):
    csv_text = '\nstop_id,stop_name,stop_id\n1\n\r\n2,"",x,y\n,\n3,5" Halt'
    expected = [(1, "1", None), (2, "2", None), (3, None, None), (4, "3", '5" Halt')]
    assert_same_rows(unpack_stops(spark, csv_text), expected)


@pytest.mark.parametrize("ending", ["", "\n3"], ids=["regular", "with a short record"])
def test_archive_reader_accepts_unescaped_quotes(spark, ending):
    csv_text = 'stop_id,stop_name,stop_desc\n1,Alpha,"Old" halt\n2,"New" halt,' + ending
    result_df = unpack_stops(spark, csv_text).filter("src_pos < 3")
    assert_same_rows(result_df, [(1, "1", "Alpha"), (2, "2", "New halt")])


def test_duplicate_column_name_uses_first_occurrence(spark):
    csv_text = '\n\nstop_id,stop_name,stop_id\r1,5" Halt,x\r\n\r\n2,"",y'
    assert_same_rows(
        unpack_stops(spark, csv_text), [(1, "1", '5" Halt'), (2, "2", None)]
    )


@pytest.mark.parametrize("name", ["one line" * 5, "line\n" * 8, "\r\n" * 20], ids=repr)
def test_large_member_ending_in_short_record_is_numbered_across_batches(spark, name):
    stops = make_stops([name] * 90_000)
    csv_text = make_csv_text(["stop_id", "stop_name"], stops) + "short"
    assert_same_rows(
        unpack_stops(spark, csv_text), [*as_records(stops), (90_001, "short", None)]
    )


def test_invalid_archives_report_rejection_reason(spark):
    valid_files = make_timetable_files(stops=make_stops(["Alpha"] * 5000))
    payloads_by_reason = {
        "not a ZIP": b"<html>",
        "routes.txt is missing": make_zip(
            {f"export/{name}": text for name, text in valid_files.items()}
        ),
        "trips.txt lacks the column route_id": make_zip(
            valid_files | {"trips.txt": "trip_id, route_id"}
        ),
        "utf-8": make_zip(
            valid_files | {"stops.txt": valid_files["stops.txt"].encode() + b"9,\xe9"}
        ),
        "unexpected end": make_zip(
            valid_files | {"stops.txt": valid_files["stops.txt"] + '9,"open'}
        ),
        "CRC": make_zip(valid_files, zipfile.ZIP_STORED).replace(
            b"04999,Alpha", b"04999,Omega"
        ),
    }
    validation_df = archives.check_archives(
        make_downloads_df(spark, *payloads_by_reason.values())
    ).orderBy("archive_id")
    for expected_reason, row in zip(
        payloads_by_reason, collect_dicts(validation_df), strict=True
    ):
        assert expected_reason in row["reason"]


def make_corrupted_copies(payload: bytes, n_copies: int) -> list[bytes]:
    rng = random.Random(0)
    copies = [bytearray(payload) for _ in range(n_copies)]
    for copy in copies:
        for _ in range(rng.randint(1, 3)):
            corrupt_byte = rng.choice([0, 1, 12, 14, 255, rng.randrange(256)])
            copy[rng.randrange(len(payload))] = corrupt_byte
    return [*map(bytes, copies), *(payload[:size] for size in range(len(payload)))]


def test_corrupt_archives_do_not_fail_job(spark):
    payloads = make_corrupted_copies(
        make_zip(make_timetable_files(stops=make_stops(["Alpha"]))), 5000
    )
    downloads_df = make_downloads_df(spark, *payloads)
    valid_df = archives.check_archives(downloads_df).filter("problem IS NULL")
    stops_df = archives.open_archives(downloads_df)[1].stops
    assert archives.list_members(downloads_df).count() == len(payloads)
    assert collect_tuples(stops_df.groupBy("stop_name").count()) == [
        ("Alpha", valid_df.count())
    ]


def test_corrupt_messages_do_not_fail_job(spark):
    payloads = make_corrupted_copies(
        message(entity("é1", ("ü", -120), start_date="20240115")), 5000
    )
    decoded_rows = collect_dicts(
        realtime.decode_responses(
            make_responses_df(spark, *payloads), realtime.ALL_FIELDS
        )
    )
    assert len(decoded_rows) == len(payloads)
    assert all(
        (row["error"] is None) != (row["entity"] is None) for row in decoded_rows
    )


def test_decodes_hand_encoded_protobuf_message(spark):
    # One entity: trip "T" with an update at stop "S" whose arrival is 120 seconds late.
    payload = bytes.fromhex("1210 1a0e 0a03 0a0154 1207 1202 0878 220153")
    (row,) = collect_dicts(realtime.decode_snapshots(make_responses_df(spark, payload)))
    stop_update = {"stop_id": "S", "arrival": {"delay": 120}, "departure": None}
    trip_update = {"trip": {"trip_id": "T"}, "stop_time_update": [stop_update]}
    assert row["entity"] == [{"trip_update": trip_update}]


def test_decoder_distinguishes_missing_fields_from_zero(spark):
    updates = [{"arrival": {"delay": 0}, "departure": {"time": 5}}, {}]
    payload = wire.encode(
        {"entity": [{}, {"trip_update": {"stop_time_update": updates}}]}
    )
    ((entities,),) = collect_tuples(
        realtime.decode_snapshots(make_responses_df(spark, payload)).select("entity")
    )
    assert entities == ((None,), ((("",), (("", (0,), (None,)), ("", None, None))),))


def test_large_payloads_are_fully_decoded(spark):
    payload = message(entity("T", *((f"stop {n:040}", n) for n in range(1000)))) * 10
    decoded_df = realtime.decode_responses(
        make_responses_df(spark, *[payload] * 5, None).coalesce(1)
    )
    sizes_df = decoded_df.selectExpr("snapshot_id", "n_updates", "array_size(entity)")
    assert_same_rows(sizes_df, [*((n, 10_000, 10) for n in range(5)), (5, None, None)])


def extract(output_dir, contents: dict[str, str | None]) -> str:
    overridden_names = {name.partition("/")[0] for name in contents}
    defaults = {
        name: text
        for name, text in make_timetable_files().items()
        if name not in overridden_names
    }
    for name, text in (defaults | contents).items():
        if text is not None:
            (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "names", [EDGE_CASE_NAMES, EDGE_CASE_NAMES + MULTILINE_NAMES], ids=len
)
def test_csv_preserves_values_and_order_across_splits(
    spark, settings, tmp_path, names, ending
):
    stops = make_stops([*names, None] * 500)
    csv_text = "\ufeff" + make_csv_text(
        ["stop_name", "extra", "stop_id"], stops, lineterminator=ending
    )
    with settings({"spark.sql.files.maxPartitionBytes": 3001}):
        timetable = scan_timetable(spark, extract(tmp_path, {"stops.txt": csv_text}))
    assert_same_rows(timetable.stops, as_records(stops))


def test_csv_files_are_read_in_name_order_regardless_of_column_order(spark, tmp_path):
    part_files = {
        "trips.txt/b.csv": 'route_id,trip_id\nR3,T3\n\nR4\n"",""\nR6,6" T\nR7,T7',
        "trips.txt/a+1.csv": "trip_id,route_id\nT2,R2\n",
        "trips.txt/a 1.csv": "trip_id,route_id\nT1,R1\n",
    }
    records_df = timetable_records(spark, extract(tmp_path / "100% here", part_files))
    expected = [("T1", "R1"), ("T2", "R2"), ("T3", "R3"), (None, "R4"), (None, None)]
    expected += [('6" T', "R6"), ("T7", "R7")]
    assert (
        collect_tuples(records_df.orderBy("record_no").select("trip_id", "route_id"))
        == expected
    )


@pytest.mark.parametrize(
    ("contents", "complaint"),
    [
        ({"stops.txt": None}, "lacks stops.txt"),
        ({"stops.txt": "stop_id,Stop_Name\n1,A\n"}, "lacks the column stop_name"),
        ({"stops.txt": "1,A\nstop_id,stop_name\n"}, "lacks the column stop_id"),
        ({"routes.txt": ""}, "routes.txt has no header"),
    ],
)
def test_incomplete_csv_raises_timetable_error(spark, tmp_path, contents, complaint):
    with pytest.raises(TimetableError, match=complaint):
        scan_timetable(spark, extract(tmp_path, contents))


def test_feed_id_is_derived_from_parent_directory(spark, tmp_path):
    for name in ("north/1.pb", "south/1.pb"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(message())
        os.utime(tmp_path / name, (0, BASE_TIME.timestamp()))
    responses_df = files.read_response_files(spark, str(tmp_path))
    expected = [("north", BASE_TIME, message()), ("south", BASE_TIME, message())]
    assert_same_rows(responses_df.select("feed_id", "captured_at", "content"), expected)
    assert responses_df.select("snapshot_id").distinct().count() == 2


def test_watch_file_requires_line_name_and_stops(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps({"LINE_NAME": "S1", "LINE_STOPS": ["É"]}, indent=2)
    )
    watches_df = files.read_watch_files(spark, tmp_path).drop("watch_id")
    assert_same_rows(
        watches_df, files.create_single_watch(spark, "S1", ["É"]).drop("watch_id")
    )

    (tmp_path / "b.json").write_text(json.dumps({"LINE_NAME": "S2"}))
    with pytest.raises(PySparkException, match="b.json lacks LINE_STOPS"):
        files.read_watch_files(spark, tmp_path).collect()


@pytest.mark.usefixtures("as_if_large")
def test_multiline_csv_parsing_matches_sequential_reader(spark, settings, tmp_path):
    rng = random.Random(0)

    def generate_field() -> str:
        text = "".join(rng.choices('a",\n', k=rng.randint(0, 5)))
        return rng.choice(
            ['"' + text.replace('"', '""') + '"', "plain", "", '5"', 'a "b" c']
        )

    records = (
        f"{generate_field()},{generate_field()},{generate_field()}"
        + "\n" * rng.randint(1, 2)
        for _ in range(2000)
    )
    csv_text = "stop_id,extra,stop_name\n" + "".join(records)
    _, *reference_rows = filter(None, csv.reader(io.StringIO(csv_text)))
    with settings({"spark.sql.files.maxPartitionBytes": 2001}):
        timetable = scan_timetable(spark, extract(tmp_path, {"stops.txt": csv_text}))
    expected = [
        (position, row[0] or None, row[2] or None)
        for position, row in enumerate(reference_rows, 1)
    ]
    assert_same_rows(timetable.stops, expected)
