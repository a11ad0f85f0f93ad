"""Read an extracted timetable: four CSV files, or four folders of CSV files, of any size."""

import csv
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
    zeroifnull,
)

from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.joins import union_all
from lateline.scaling.series import Series
from lateline.sources.schemas import FILE_NAMES, REQUIRED_COLUMNS, TIMETABLE_COLUMNS
from lateline.sources.tables import Timetable
from lateline.storage.filesystem import Folder
from lateline.storage.scratch import broadcast_if_small, materialize

# Matches any number of complete fields followed by an unclosed quoted field.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PATTERN}\z'
)

_BLOCK_KEY = ["table_name", "file", "block"]


class TimetableError(ValueError):
    """Raised when an extracted timetable is missing a required file or column."""


def _position_columns() -> list[Column]:
    """Return the columns that locate a scanned row: file, block and counter within the block."""
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("counter"),
    ]


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _detect_file_layouts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return each file's header line and whether it contains multiline records."""
    line = col("value")
    lines = spark.read.text(f"{folder}/{FILE_NAMES[table]}").filter(line != "")
    # A valid header must contain a required column; other lines aggregate to one row per block.
    candidates = lines.select(
        *_position_columns(),
        when(line.contains(REQUIRED_COLUMNS[table][0]), line).alias("header"),
        _has_unclosed_quote(line).alias("multiline"),
    )
    per_block = candidates.groupBy("file", "block", "header").agg(
        F.min("counter").alias("counter"), F.max("multiline").alias("multiline")
    )
    return per_block.groupBy("file").agg(
        lit(table).alias("table_name"),
        min_by("header", struct("block", "counter")).alias("header"),
        F.max("multiline").alias("multiline"),
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble lines with position columns into records, numbered per file in `counter` from 1.

    Spark's `multiLine` mode would read a whole file in one task. A line can only preserve, toggle
    or reset the open-quote state, so running aggregates can compute that state for every line.
    """
    line = col("value")
    opens_quote = _has_unclosed_quote(line)
    stays_open = _has_unclosed_quote(concat(lit('"'), line))
    file_series = Series(
        ["file"], ["block", "counter"], detect_skewed_groups(lines, ["file"])
    )
    lines = file_series.with_running(
        lines, "n_flips", F.sum, (opens_quote & ~stays_open).cast("int")
    )
    reset_state = struct(
        "block", "counter", (opens_quote.cast("int") - col("n_flips")).alias("offset")
    )
    lines = file_series.with_running(
        lines, "settled", F.max, when(opens_quote == stays_open, reset_state)
    )
    is_open = pmod(zeroifnull("settled.offset") + col("n_flips"), lit(2))
    lines = lines.filter((is_open == 1) | ~line.isin("", "\r"))
    lines = file_series.with_running(lines, "n_ended", F.sum, 1 - is_open)
    sorted_lines = sort_array(collect_list(struct("block", "counter", line)))["value"]
    record = regexp_replace(array_join(sorted_lines, "\n"), r"\r\z", "")
    record_number = (col("n_ended") + is_open).alias("counter")
    return lines.groupBy("file", record_number).agg(record.alias("record"))


def _read_files(
    spark: SparkSession,
    table: str,
    header: str | None,
    multiline: bool,
    files: list[str],
) -> DataFrame:
    """Read files that share a header, selecting columns by name and adding position columns."""
    column_names = next(csv.reader([header or ""]))
    if missing := [
        name for name in REQUIRED_COLUMNS[table] if name not in column_names
    ]:
        raise TimetableError(f"{files[0]} lacks the column {missing[0]}")
    positional_schema = ", ".join(
        f"c{position} string" for position in range(len(column_names))
    )
    if multiline:
        raw_records = _assemble_multiline_records(
            spark.read.text(files, lineSep="\n").select(*_position_columns(), "value")
        )
        fields = from_csv("record", positional_schema, {"escape": '"'})
        parsed = raw_records.filter(col("counter") > 1).withColumn("fields", fields)
        records = parsed.select("file", lit(0).alias("block"), "counter", "fields.*")
    else:
        records = spark.read.csv(
            files, positional_schema, header=True, escape='"'
        ).select(*_position_columns(), "*")

    def resolve_column(name: str) -> Column:
        value = col(f"c{column_names.index(name)}") if name in column_names else lit("")
        return nullif(value, lit("")).alias(name)

    columns = map(resolve_column, TIMETABLE_COLUMNS[table])
    return records.select(
        lit(table).alias("table_name"), "file", "block", "counter", *columns
    )


def _with_src_pos(records: DataFrame) -> DataFrame:
    """Add `src_pos`. Only the per-block counts are sorted; the records are not shuffled."""
    blocks = records.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("n"), F.max("counter").alias("last")
    )
    decoded_path = url_decode(replace("file", lit("+"), lit("%2B")))
    running_count = F.sum("n").over(
        Window.partitionBy("table_name").orderBy(decoded_path, "block")
    )
    offsets = broadcast_if_small(
        blocks.select(*_BLOCK_KEY, (running_count - col("last")).alias("offset"))
    )
    return records.join(offsets, _BLOCK_KEY).withColumn(
        "src_pos", col("counter") + col("offset")
    )


def scan_timetable(spark: SparkSession, folder: str) -> Timetable:
    """Read `routes.txt`, `trips.txt`, `stops.txt` and `stop_times.txt` from a folder.

    Each may itself be a folder of files, which are ordered by name and may differ in column order.
    Columns are matched by header name and kept as strings; only an empty field is null.
    `src_pos` numbers each table's records from 1. A large file is split across tasks, even if
    its quoted fields contain line breaks.

    Raises `TimetableError` if a file or a required column is missing.
    """
    existing_names = Folder(spark, folder).names()
    if missing := [name for name in FILE_NAMES.values() if name not in existing_names]:
        raise TimetableError(f"{folder} lacks {', '.join(missing)}")

    # Collects one row per file, which is no more than the driver holds to plan any scan of them.
    files_by_layout = defaultdict(list)
    layouts = union_all(
        _detect_file_layouts(spark, folder, table) for table in FILE_NAMES
    )
    for file, *layout in layouts.collect():
        files_by_layout[tuple(layout)].append(unquote(file))
    if empty_tables := FILE_NAMES.keys() - {table for table, _, _ in files_by_layout}:
        raise TimetableError(f"{folder}/{FILE_NAMES[min(empty_tables)]} has no header")

    # The counters are not stable across scans, so materialize them before they are used twice.
    scans = (
        _read_files(spark, *layout, files) for layout, files in files_by_layout.items()
    )
    records = _with_src_pos(materialize(union_all(scans)))
    return Timetable.build(
        lambda table: records.filter(col("table_name") == table).select(
            "src_pos", *TIMETABLE_COLUMNS[table]
        )
    )


def timetable_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four CSV files of an extracted timetable into one table of numbered records."""
    records = scan_timetable(spark, folder).records("src_pos")
    return records.withColumnRenamed("src_pos", "record_no")
