"""Read inputs that a poller has written as plain files: `<folder>/<feed_id>/<name>`.

A file's timestamp is its modification time, and its id is a hash of its feed, name and timestamp.
A stream reads each path once, so file names must be unique, such as a full timestamp. Files alone
cannot record a poll that returned no data, so the poller also keeps a log.
"""

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
    xxhash64,
)

from lateline.sources.schemas import TABLE_SCHEMAS
from lateline.sources.tables import create_file_stream_reader
from lateline.sources.tasks import register_module_by_value
from lateline.storage.filesystem import Folder

register_module_by_value(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Schema of a watch's JSON file.
_WATCH_FILE_SCHEMA = "LINE_NAME string, LINE_STOPS array<string>"
# Schema of a poll log entry. `body` is a path relative to the responses folder.
POLL_LOG_SCHEMA = "snapshot_id bigint, feed_id string, captured_at timestamp, http_status int, body string"
# Number of body files fetched concurrently, to hide object store latency.
_BODIES_PER_BATCH = 16
# The log does not record body sizes. At about 1 MB each, this many make a typically sized task.
_BODIES_PER_TASK = 256


def _read_feed_files(spark: SparkSession, folder: str, streaming: bool) -> DataFrame:
    reader = create_file_stream_reader(spark) if streaming else spark.read
    files = reader.load(
        str(folder), "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    feed_and_name = substring_index("path", "/", -2)
    return files.withColumns(
        {
            "id": xxhash64(feed_and_name, "modificationTime"),
            "feed_id": substring_index(feed_and_name, "/", 1),
        }
    )


def read_archive_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read timetable ZIP files into the `feed_archives` schema."""
    return _read_feed_files(spark, folder, streaming).select(
        col("id").alias("archive_id"),
        "feed_id",
        col("modificationTime").alias("fetched_at"),
        col("length").alias("content_length"),
        "content",
    )


def read_response_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read realtime message files into the `rt_responses` schema. Spark skips empty files."""
    return _read_feed_files(spark, folder, streaming).select(
        col("id").alias("snapshot_id"),
        "feed_id",
        col("modificationTime").alias("captured_at"),
        col("modificationTime").alias("received_at"),
        lit(200).alias("http_status"),
        "content",
    )


def _require_key(key: str, source_name: Column) -> Column:
    return coalesce(key, raise_error(concat(source_name, lit(f" lacks {key}")))).alias(
        key
    )


def _read_if_present(
    filesystem: FileSystem, root: str, relative_path: str | None
) -> bytes | None:
    if not relative_path or ".." in relative_path.split("/"):
        return None
    try:
        with filesystem.open_input_stream(
            f"{root}/{relative_path}", compression=None
        ) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def read_poll_log(
    spark: SparkSession, log_path: str, folder: str, streaming: bool = False
) -> DataFrame:
    """Read a JSON Lines poll log as `rt_responses`, with `folder` and `body` instead of `content`.

    Every logged poll is included; `http_status` is null if there was no response. The poller must
    write a body before its log entry. A malformed entry raises an error.
    """
    reader = create_file_stream_reader(spark) if streaming else spark.read
    polls = reader.json(
        str(log_path), POLL_LOG_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )
    required_keys = "snapshot_id", "feed_id", "captured_at"
    return polls.select(
        *(_require_key(key, lit("a line of the poll log")) for key in required_keys),
        col("captured_at").alias("received_at"),
        "http_status",
        lit(Folder(spark, folder).uri()).alias("folder"),
        "body",
    )


def _read_bodies(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    resolve_uri = cache(FileSystem.from_uri)

    def read_body(location: tuple[str, str | None]) -> bytes | None:
        return _read_if_present(*resolve_uri(location[0]), location[1])

    with ThreadPoolExecutor(_BODIES_PER_BATCH) as pool:
        for folders, paths in batches:
            for locations in batched(
                zip(folders.to_pylist(), paths.to_pylist()), _BODIES_PER_BATCH
            ):
                yield pa.array(list(pool.map(read_body, locations)), pa.binary())


def fetch_bodies(polls: DataFrame) -> DataFrame:
    """Deduplicate `read_poll_log` rows and fetch `content`, null if the folder has no such file.

    The log is tiny compared to its bodies, so it is first repartitioned across all cores. Tasks
    then fetch the bodies, which avoids listing or shuffling them. Filter polls before this step.
    """
    n_cores = polls.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(polls.count() / _BODIES_PER_TASK))
    unique_polls = polls.repartition(n_tasks, "snapshot_id").dropDuplicates(
        ["snapshot_id"]
    )
    content = arrow_udf(_read_bodies, "binary")("folder", "body")
    return unique_polls.withColumn("content", content).drop("folder", "body")


def read_watch_files(spark: SparkSession, path: str) -> DataFrame:
    """Read watches from a JSON file or folder, one per file. A malformed file raises an error.

    A numeric file name, such as `7.json`, is used as the watch id; any other name is hashed.
    """
    files = spark.read.json(
        str(path), _WATCH_FILE_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    file_name = col("_metadata.file_name")
    numeric_id = regexp_extract(file_name, r"\A(0|-?[1-9][0-9]*)\.json\z", 1).try_cast(
        "bigint"
    )
    return files.select(
        coalesce(numeric_id, xxhash64(file_name)).alias("watch_id"),
        _require_key("LINE_NAME", file_name).alias("line_name"),
        _require_key("LINE_STOPS", file_name).alias("stop_names"),
    )


def create_single_watch(
    spark: SparkSession, line_name: str, stop_names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame containing a single watch with id 1."""
    return spark.createDataFrame(
        [(1, line_name, list(stop_names))], TABLE_SCHEMAS["line_watches"]
    )
