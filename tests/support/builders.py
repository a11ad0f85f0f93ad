"""Build small input tables from plain rows."""

import csv
import io
import zipfile
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lateline.sources.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS
from tests.support import wire

BASE_TIME = datetime(2024, 1, 15, 6, tzinfo=UTC)


def at_minute(n: float) -> datetime:
    """Return the timestamp `n` minutes after `BASE_TIME`."""
    return BASE_TIME + timedelta(minutes=n)


def format_gtfs_time(seconds: int) -> str:
    """Format seconds since midnight as a GTFS time (HH:MM:SS)."""
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema and row tuples."""
    schema = arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema), StructType.fromDDL(ddl)
    )


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an input table with default `feed_id` and `src_pos` (row index); other omitted columns are null."""
    records = [
        {"src_pos": index, "feed_id": "feed", **row} for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, arrow_schema(TABLE_SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Build an input table as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def add_file(data_dir: Path | str, name: str, rows: Sequence[dict]) -> None:
    """Append rows to a table in `data_dir` as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores dot-prefixed files, so a running stream never reads a partially written file.
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(name, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `data_dir`, leaving unspecified tables empty."""
    for name in TABLE_SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_watch(line_name: str, *stop_names: str, watch_id: int = 1) -> dict:
    return {
        "watch_id": watch_id,
        "line_name": line_name,
        "stop_names": list(stop_names),
    }


def make_stop_times(trip_id: str, *stops: tuple[str, int]) -> list[dict]:
    """Build a trip's `stop_times` rows from (stop ID, minutes since midnight) pairs."""
    return [
        {
            "trip_id": trip_id,
            "stop_id": stop_id,
            "stop_sequence": str(index),
            "arrival_time": format_gtfs_time(minutes * 60),
            "departure_time": format_gtfs_time(minutes * 60),
        }
        for index, (stop_id, minutes) in enumerate(stops)
    ]


def update(
    trip_id: str,
    stop_id: str,
    delay_s: int,
    timestamp: datetime = BASE_TIME,
    **overrides,
) -> dict:
    """Build a `stop_updates` row without a snapshot ID or positions; see `assign_snapshot_ids`."""
    payload = {"trip_id": trip_id, "stop_id": stop_id, "arrival": {"delay": delay_s}}
    return {
        "captured_at": timestamp,
        "received_at": timestamp,
        "start_date": f"{timestamp:%Y%m%d}",
        **payload,
        **overrides,
    }


def assign_snapshot_ids(updates: Sequence[dict]) -> list[dict]:
    """Assign each update to its own snapshot, preserving any ID or positions already set."""
    return [
        {"snapshot_id": index, "entity_pos": 0, "update_pos": 0, **row}
        for index, row in enumerate(updates)
    ]


def entity(trip_id: str, *stops: tuple[str, int], **trip_fields) -> dict:
    """Build a GTFS Realtime entity from a trip's (stop ID, arrival delay) pairs."""
    updates = [
        {"stop_id": stop_id, "arrival": {"delay": delay_s}}
        for stop_id, delay_s in stops
    ]
    return {
        "trip_update": {
            "trip": {"trip_id": trip_id, **trip_fields},
            "stop_time_update": updates,
        }
    }


def message(*entities: dict) -> bytes:
    return wire.encode(
        {"header": {"gtfs_realtime_version": "2.0"}, "entity": list(entities)}
    )


def make_response(
    snapshot_id: int,
    content: bytes | None,
    timestamp: datetime = BASE_TIME,
    **overrides,
) -> dict:
    time_fields = {"captured_at": timestamp, "received_at": timestamp}
    return {
        "snapshot_id": snapshot_id,
        "http_status": 200,
        "content": content,
        **time_fields,
        **overrides,
    }


def make_csv_text(columns: Sequence[str], rows: Sequence[dict], **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_timetable_files(**tables: Sequence[dict]) -> dict[str, str]:
    """Build the four required GTFS CSV files; unspecified tables get only a header."""
    return {
        f"{name}.txt": make_csv_text(columns, tables.get(name, []))
        for name, columns in REQUIRED_COLUMNS.items()
    }


def make_zip(
    files: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in files.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_download(
    archive_id: int, content: bytes | None, timestamp: datetime = BASE_TIME, **overrides
) -> dict:
    body = {"content": content, "content_length": len(content or b"")}
    return {"archive_id": archive_id, "fetched_at": timestamp, **body, **overrides}
