"""Read the input tables from a data folder."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from lateline.scaling.joins import union_all
from lateline.sources.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS

# Streams process a backlog in micro-batches of this size, so a restart repeats at most one batch.
BYTES_PER_BATCH = 256 * 1024**3


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, does not skip old files."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


@dataclass(frozen=True)
class Timetable:
    """The four GTFS tables. In each, `src_pos` is any orderable value that follows file order."""

    routes: DataFrame
    trips: DataFrame
    stops: DataFrame
    stop_times: DataFrame

    @classmethod
    def build(cls, get_table: Callable[[str], DataFrame]) -> Self:
        """Build a timetable by calling `get_table` with each table name."""
        return cls(**{name: get_table(name) for name in REQUIRED_COLUMNS})

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name."""
        return {name: getattr(self, name) for name in REQUIRED_COLUMNS}

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a new timetable with `func` applied to each table."""
        return self.build(lambda name: func(getattr(self, name)))

    def records(self, *shared_columns: str) -> DataFrame:
        """Union all four tables, with `table_name`, `shared_columns` and the required columns."""
        return union_all(
            df.select(
                lit(name).alias("table_name"), *shared_columns, *REQUIRED_COLUMNS[name]
            )
            for name, df in self.by_name().items()
        )


@dataclass(frozen=True)
class InputTables:
    """A folder that holds each input as `<name>.parquet`, a single file or a folder of files."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        return reader.parquet(f"{self.data_dir}/{name}.parquet")

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a table as a stream: existing files first, then new files as they arrive."""
        reader = create_file_stream_reader(self.spark, bytes_per_batch).schema(
            TABLE_SCHEMAS[name]
        )
        # A plain path would have to be a folder; this single-name glob also matches a file.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    @cached_property
    def timetable(self) -> Timetable:
        """The stored timetable of all feeds."""
        return Timetable.build(self.read)

    @cached_property
    def watches(self) -> DataFrame:
        """The lines and stops to report on."""
        return self.read("line_watches")

    @cached_property
    def downloads(self) -> DataFrame:
        """The downloaded timetable archives."""
        return self.read("feed_archives")

    @cached_property
    def responses(self) -> DataFrame:
        """The raw responses to realtime polls."""
        return self.read("rt_responses")

    @cached_property
    def stop_updates(self) -> DataFrame:
        """The poll history, one row per stop time update with its raw values."""
        return self.read("stop_updates")
