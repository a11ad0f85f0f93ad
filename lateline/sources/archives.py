"""Read timetable ZIP archives inside Spark tasks.

Spark cannot read ZIP members, so tasks stream each member through a CSV reader and yield Arrow
batches of bounded size; no member is ever fully loaded into memory. Validation and extraction
share a single pass, so each body is read and each file parsed once.
"""

import codecs
import csv
import io
import lzma
import zipfile
import zlib
from collections.abc import Collection, Iterator
from itertools import batched, islice, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, octet_length

from lateline.sources.schemas import FILE_NAMES, REQUIRED_COLUMNS, TIMETABLE_COLUMNS
from lateline.sources.tables import Timetable
from lateline.sources.tasks import (
    replace_content_field,
    register_module_by_value,
    repartition_if_small,
)
from lateline.storage.scratch import broadcast_if_small, materialize

register_module_by_value(__name__)

UNREADABLE = "unreadable"
INCOMPLETE = "incomplete"

_RECORDS_PER_BATCH = 20_000
_MAX_FIELD_SIZE = 2**31 - 1
# Fills a record appended to each file. An unclosed quote consumes it, which reveals the error.
_EOF_SENTINEL = "<end of file>"

# A scan emits two kinds of rows: records, with their values in their table's column order, and one
# validation result per archive, with the problem and the reason as values.
_VALIDATION_PART = "verdict"
_VALUE_COLUMNS = [
    f"value_{index}" for index in range(max(map(len, TIMETABLE_COLUMNS.values())))
]
_SCAN_SCHEMA = pa.schema(
    {
        "part": pa.string(),
        "src_pos": pa.int64(),
        **dict.fromkeys(_VALUE_COLUMNS, pa.string()),
    }
)

# Exceptions that the ZIP, text and CSV readers raise on corrupt input.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _try_open_zip(body: bytes | None) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(body or b""))
    except _ARCHIVE_READ_ERRORS:
        return None


def list_members(archives: DataFrame) -> DataFrame:
    """Return whether each archive is `readable` as a ZIP, and the sorted names of its `members`."""
    added_schema = pa.schema({"readable": pa.bool_(), "members": pa.list_(pa.string())})

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            zip_files = (_try_open_zip(body.as_py()) for body in batch["content"])
            listings = [
                (bool(zf), sorted(set(zf.namelist())) if zf else []) for zf in zip_files
            ]
            metadata = batch.drop_columns("content")
            added_columns = pa.array(listings, pa.struct(added_schema)).flatten()
            yield pa.record_batch(
                metadata.columns + added_columns,
                metadata.schema.names + added_schema.names,
            )

    bodies = archives.select("archive_id", "feed_id", "content")
    return bodies.mapInArrow(
        inspect_batches, replace_content_field(bodies, added_schema)
    )


class _InvalidArchiveError(Exception):
    """Raised when an archive fails validation, with the problem and the reason as arguments."""


class _CsvFile(io.RawIOBase):
    """A stream over a ZIP member that validates UTF-8 and appends an `_EOF_SENTINEL` record."""

    def __init__(self, body: bytes, table: str, n_columns: int) -> None:
        self._member = _try_open_zip(body).open(FILE_NAMES[table])
        self._decoder = codecs.getincrementaldecoder("utf-8")()
        self._ending = io.BytesIO(
            f"\n{','.join([_EOF_SENTINEL] * n_columns)}\n".encode()
        )

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        data = self._member.read(size)
        self._decoder.decode(data, final=len(data) < size)
        return data + self._ending.read(size - len(data))


def _iter_records(file: io.IOBase) -> Iterator[list[str]]:
    """Iterate over a CSV file's header and records, skipping empty lines."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    return filter(
        None, csv.reader(io.TextIOWrapper(file, encoding="utf-8-sig", newline=""))
    )


def _read_with_arrow(file: _CsvFile, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Parse CSV with Arrow. Raises `ArrowInvalid` on records that it cannot parse losslessly."""
    batches = arrow_csv.open_csv(
        file,
        arrow_csv.ReadOptions(use_threads=False),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=schema,
            include_columns=schema.names,
            include_missing_columns=True,
        ),
    )
    for batch in batches:
        if any(pc.match_substring(values, "\r").true_count for values in batch.columns):
            raise pa.ArrowInvalid(
                "a quoted CRLF may lose its line feed between two blocks"
            )
        yield batch


def _read_with_python(
    file: _CsvFile, schema: pa.Schema, skip: int
) -> Iterator[pa.RecordBatch]:
    """Parse CSV with Python, which is much slower but tolerates missing or extra fields."""
    records = _iter_records(file)
    header = next(records)
    for chunk in batched(islice(records, skip, None), _RECORDS_PER_BATCH):
        columns = {}
        for name, values in zip(header, zip_longest(*chunk)):
            columns.setdefault(name, values)
        nulls = [None] * len(chunk)
        yield pa.record_batch(
            [columns.get(name, nulls) for name in schema.names], schema=schema
        )


def _read_batches_with_sentinel(
    body: bytes, table: str, n_columns: int
) -> Iterator[pa.RecordBatch]:
    """Read a table in bounded batches with Arrow, falling back to Python from where Arrow fails."""
    schema = pa.schema(dict.fromkeys(TIMETABLE_COLUMNS[table], pa.string()))
    rows_read = 0
    try:
        for batch in _read_with_arrow(_CsvFile(body, table, n_columns), schema):
            yield batch
            rows_read += batch.num_rows
    except pa.ArrowInvalid:
        yield from _read_with_python(
            _CsvFile(body, table, n_columns), schema, skip=rows_read
        )


def _read_validated_batches(body: bytes, table: str) -> Iterator[pa.RecordBatch]:
    """Yield a table's records. Corrupt data may raise `_InvalidArchiveError` partway through."""
    file_name = FILE_NAMES[table]
    required_columns = REQUIRED_COLUMNS[table]
    try:
        header = next(_iter_records(_try_open_zip(body).open(file_name)), [])
        if missing := [column for column in required_columns if column not in header]:
            raise _InvalidArchiveError(
                INCOMPLETE, f"{file_name} lacks the column {', '.join(missing)}"
            )
        batches = filter(len, _read_batches_with_sentinel(body, table, len(header)))
        last_batch = next(batches, None)
        for batch in batches:
            yield last_batch
            last_batch = batch
        if (
            last_batch is None
            or last_batch[required_columns[0]][-1].as_py() != _EOF_SENTINEL
        ):
            raise csv.Error("unexpected end inside a quoted field")
        yield last_batch[:-1]
    except _ARCHIVE_READ_ERRORS as error:
        raise _InvalidArchiveError(
            INCOMPLETE, f"{file_name} is not readable UTF-8 CSV ({error})"
        ) from error


def _build_scan_columns(
    part: str, first_pos: int, values: list[pa.Array]
) -> list[pa.Array]:
    n_rows = len(values[0])
    padding = [pa.nulls(n_rows, pa.string())] * (len(_VALUE_COLUMNS) - len(values))
    return [
        pa.repeat(part, n_rows),
        pa.array(first_pos + np.arange(n_rows)),
        *values,
        *padding,
    ]


def _read_archive(
    body: bytes | None, tables: Collection[str]
) -> Iterator[list[pa.Array]]:
    """Yield `_SCAN_SCHEMA` columns for `tables`, then the validation result for all four files."""
    validation_result = None, None
    try:
        if (archive := _try_open_zip(body)) is None:
            raise _InvalidArchiveError(UNREADABLE, "the body is not a ZIP archive")
        if missing := [
            name for name in FILE_NAMES.values() if name not in archive.namelist()
        ]:
            raise _InvalidArchiveError(INCOMPLETE, f"{missing[0]} is missing")
        for table in FILE_NAMES:
            rows_read = 0
            for batch in _read_validated_batches(body, table):
                if table in tables:
                    yield _build_scan_columns(table, rows_read + 1, batch.columns)
                rows_read += batch.num_rows
    except _InvalidArchiveError as error:
        validation_result = error.args
    yield _build_scan_columns(
        _VALIDATION_PART,
        0,
        [pa.array([value], pa.string()) for value in validation_result],
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the batches of small archives, since each batch has a fixed cost in the JVM."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += batch.num_rows
        if n_rows >= _RECORDS_PER_BATCH:
            yield pa.concat_batches(pending)
            pending, n_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _scan_archives(archives: DataFrame, tables: Collection[str]) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            for row_index, body in enumerate(batch["content"]):
                for scan_columns in _read_archive(body.as_py(), tables):
                    metadata_columns = metadata.take(
                        np.full(len(scan_columns[0]), row_index)
                    ).columns
                    yield pa.record_batch(
                        metadata_columns + scan_columns,
                        metadata.schema.names + _SCAN_SCHEMA.names,
                    )

    byte_length = octet_length("content").cast("bigint").alias("byte_length")
    bodies = archives.select(
        "archive_id", "feed_id", "fetched_at", byte_length, "content"
    )
    return repartition_if_small(bodies).mapInArrow(
        lambda batches: _coalesce_batches(scan_batches(batches)),
        replace_content_field(bodies, _SCAN_SCHEMA),
    )


def _select_part(
    scan_df: DataFrame, part: str, *extra_columns: str, values: Collection[str]
) -> DataFrame:
    value_columns = (
        nullif(column, lit("")).alias(name)
        for name, column in zip(values, _VALUE_COLUMNS)
    )
    part_df = scan_df.filter(col("part") == part)
    return part_df.select(
        "archive_id", "feed_id", "fetched_at", *extra_columns, *value_columns
    )


def _select_validation_results(scan_df: DataFrame) -> DataFrame:
    return _select_part(
        scan_df, _VALIDATION_PART, "byte_length", values=["problem", "reason"]
    )


def check_archives(archives: DataFrame) -> DataFrame:
    """Validate each archive, returning its `byte_length` and, if invalid, a `problem` and `reason`.

    An archive is valid if its root contains the four files, each a UTF-8 CSV whose header includes
    the required columns. A stray quote in a field is tolerated; an unclosed quoted field is not.
    """
    return _select_validation_results(_scan_archives(archives, tables=()))


def open_archives(
    archives: DataFrame, tables: Collection[str] = tuple(FILE_NAMES)
) -> tuple[DataFrame, Timetable]:
    """Return the `check_archives` results and the records of `tables` from the valid archives.

    Rows include their `archive_id`, `feed_id` and `fetched_at`, and `src_pos` numbers a file's
    records from 1. Columns are matched by header name and kept as strings; only an empty or missing
    field is null.
    """
    # Partitioning the output by part would force each task to sort everything it extracts.
    scan_df = materialize(_scan_archives(archives, tables))
    # Materializing the results separately makes their size known, so the join shuffles no records.
    validation_results = materialize(_select_validation_results(scan_df))
    rejected_ids = broadcast_if_small(
        validation_results.dropna(subset="problem").select("archive_id")
    )

    def get_valid_records(table: str) -> DataFrame:
        records = _select_part(
            scan_df, table, "src_pos", values=TIMETABLE_COLUMNS[table]
        )
        return records.join(rejected_ids, "archive_id", "left_anti")

    return validation_results, Timetable.build(get_valid_records)
