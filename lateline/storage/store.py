"""Parquet storage with atomic multi-table commits.

Each commit writes new folders, `<table>/commit=<n>`, and becomes visible through a marker file that
lists the live commits. A job can therefore stop at any point and be rerun safely, and readers need
only the latest marker. Nothing is overwritten or deleted. Only one job may write at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import StructType

from lateline.scaling.groups import last_per_group
from lateline.scaling.joins import (
    collect_distinct_if_few,
    splittable_join,
    filter_by_batch_ids,
)
from lateline.scaling.threads import run_concurrently
from lateline.storage.filesystem import Folder

# Number of commits at one level that are compacted into one commit at the next. A million commits
# thus leave at most 75 live commits, and each row is rewritten at most four times.
COMMITS_PER_LEVEL = 16
# Up to this many day partitions are written with one scan per day instead of a shuffle.
MAX_DAY_PARTITIONS = 32

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table definition. `merge` combines rows across commits; without it, rows are appended.

    Tables that grow with the input define `day`, a day number by which rows are partitioned.
    """

    name: str
    schema: str
    merge: MergeFunction | None = None
    partition_by: tuple[str, ...] = ()
    day: Callable[[], Column] | None = None

    def filed(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return `df` conformed to the write schema, and the names of its partition columns."""
        day = {"day": zeroifnull(self.day())} if self.day else {}
        return df.to(StructType.fromDDL(self.schema)).withColumns(day), [
            *self.partition_by,
            *day,
        ]


def upsert_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the most recently committed row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in keys]
        return last_per_group(df, keys, ["commit"], value_columns)

    return merge


def replace_by(key: str, named_in: DataFrame | None = None) -> MergeFunction:
    """Return a merge function in which a commit replaces all earlier rows for each of its keys.

    If the keys are listed in a separate table, `named_in`, a commit can also delete a key's rows.
    """

    def merge(df: DataFrame) -> DataFrame:
        key_source = df if named_in is None else named_in
        latest_commits = key_source.groupBy(key).agg(F.max("commit").alias("commit"))
        return splittable_join(df, latest_commits, [key, "commit"], "left_semi")

    return merge


@dataclass(frozen=True)
class Commit:
    """An in-progress commit."""

    path: str
    number: int

    def folder(self, table: Table) -> str:
        """Return the table's output path for this commit."""
        return f"{self.path}/{table.name}/commit={self.number}"

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write a table's rows for this commit and read them back. `df` must already be merged."""
        output_df, partition_columns = table.filed(df)
        output_df.write.partitionBy(*partition_columns).parquet(self.folder(table))
        schema = StructType.fromDDL(table.schema)
        return (
            df.sparkSession.read.schema(schema).parquet(self.folder(table)).to(schema)
        )

    def write_days(self, table: Table, df: DataFrame, date: str) -> None:
        """Write a DataFrame that is cheap to rescan to a table partitioned only by day.

        Values of the `date` column must map one-to-one to days. For up to `MAX_DAY_PARTITIONS`
        days, each is written directly to its partition, with no shuffle or sort.
        """
        output_df, _ = table.filed(df)
        days = output_df.select(date, "day").distinct().take(MAX_DAY_PARTITIONS + 1)
        if not 0 < len(days) <= MAX_DAY_PARTITIONS:
            self.write(table, df.hint("rebalance", date))
            return

        def write_day(date_value: object, day: int) -> None:
            partition_df = output_df.filter(col(date).eqNullSafe(date_value)).drop(
                "day"
            )
            partition_df.write.parquet(f"{self.folder(table)}/day={day}")

        run_concurrently(*(partial(write_day, *day) for day in days))

    def write_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            *(partial(self.write, table, df) for table, df in tables.items())
        )


class Store:
    """A folder containing the `tables` declared by a subclass."""

    tables: ClassVar[tuple[Table, ...]] = ()

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._folder = Folder(spark, self.path)
        self._known_begun = 0

    def commits(self) -> list[int]:
        """Return the completed commits that make up the current state, oldest first."""
        return [number for number, _ in self._live()]

    @contextmanager
    def commit(self, replaces_all: bool = False) -> Iterator[Commit]:
        """Open a commit that is published only when the block exits without an error."""
        with self._commit_after(
            [] if replaces_all else self._live(), level=0
        ) as commit:
            yield commit
        while True:
            recent_levels = [level for _, level in self._live()[-COMMITS_PER_LEVEL:]]
            if recent_levels != recent_levels[:1] * COMMITS_PER_LEVEL:
                break
            self._rewrite(COMMITS_PER_LEVEL)

    def compact(self) -> int:
        """Compact all live commits into one and return its number.

        A retention policy may expire commits no longer listed by `commits`, once every consumer of
        `changes_after` has read past them. Marker files must be retained.
        """
        return self._rewrite(len(self._live()))

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows. Later commits do not affect the returned DataFrame."""
        return self._content(table, self.commits())

    def read_all(self, *tables: Table) -> dict[Table, DataFrame]:
        """Read the given tables (default: all) as of one commit, even while a job is writing."""
        commits = self.commits()
        return {table: self._content(table, commits) for table in tables or self.tables}

    def written_on_days_of(self, table: Table, batch: DataFrame) -> DataFrame:
        """Read unmerged rows for at least the batch's days. Pruned partitions are not listed."""
        days = collect_distinct_if_few(batch, zeroifnull(table.day()))
        return self._changes(table, self.commits(), days).drop("commit")

    def unseen(self, df: DataFrame, table: Table, keys: Sequence[str]) -> DataFrame:
        """Anti-join `df` to a day-partitioned table on `keys`, which must include `snapshot_id`."""
        if not self.commits():
            return df
        existing = filter_by_batch_ids(
            self.written_on_days_of(table, df), df, "snapshot_id"
        )
        return df.join(existing, list(keys), "left_anti")

    def changes_after(self, table: Table, commit: int) -> DataFrame:
        """Return rows written by later commits, with a `commit` column. Excludes compactions."""
        later_commits = range(commit + 1, self._last_begun() + 1)
        return self._changes(
            table, [n for n in later_commits if [n, 0] in self._live_after(n)]
        )

    @contextmanager
    def _commit_after(self, retained: list[list[int]], level: int) -> Iterator[Commit]:
        commit = Commit(self.path, self._last_begun() + 1)
        self._folder.mark(f"_commits/{commit.number}.begun")
        yield commit
        for table in self.tables:
            self._folder.make(f"{table.name}/commit={commit.number}")
        live = [*retained, [commit.number, level]]
        self._folder.publish(f"_commits/{commit.number}.done", json.dumps(live))

    def _rewrite(self, n_commits: int) -> int:
        live = self._live()
        retained = live[: len(live) - n_commits]
        to_compact = dict(live[len(live) - n_commits :])

        def read_rebalanced(table: Table) -> DataFrame:
            df, partition_columns = table.filed(self._content(table, list(to_compact)))
            return df.hint("rebalance", *partition_columns)

        with self._commit_after(
            retained, 1 + max(to_compact.values(), default=0)
        ) as commit:
            commit.write_all({table: read_rebalanced(table) for table in self.tables})
        return commit.number

    def _last_begun(self) -> int:
        """Find the last started commit. Sequential numbers allow a binary search, not a listing."""

        def is_unused(number: int) -> bool:
            return not self._folder.has(f"_commits/{number}.begun")

        known, step = self._known_begun, 1
        while not is_unused(known + step):
            step *= 2
        self._known_begun += bisect_left(
            range(known + 1, known + step), True, key=is_unused
        )
        return self._known_begun

    def _live_after(self, number: int) -> list[list[int]]:
        """Return the [number, level] pairs in a commit's marker, or [] if it has no marker."""
        marker = f"_commits/{number}.done"
        return json.loads(self._folder.text(marker)) if self._folder.has(marker) else []

    def _live(self) -> list[list[int]]:
        return next(
            filter(None, map(self._live_after, range(self._last_begun(), 0, -1))), []
        )

    def _content(self, table: Table, commits: list[int]) -> DataFrame:
        df = self._changes(table, commits)
        if table.merge and len(commits) > 1:
            df = table.merge(df)
        return df.select(*StructType.fromDDL(table.schema).names)

    def _changes(
        self, table: Table, commits: list[int], days: list | None = None
    ) -> DataFrame:
        """Read a table's unmerged rows from the given commits, with a `commit` column."""
        subdirs = [f"{table.name}/commit={number}" for number in commits]
        if missing := [name for name in subdirs if not self._folder.has(name)]:
            raise FileNotFoundError(f"{self.path} has lost {', '.join(missing)}")
        if days is not None:
            subdirs = filter(
                self._folder.has,
                [f"{name}/day={day}" for name in subdirs for day in days],
            )
        schema = StructType.fromDDL(f"{table.schema}, commit bigint")
        if not (paths := [f"{self.path}/{name}" for name in subdirs]):
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{table.name}"
        )
        return reader.parquet(*paths).select(*schema.names)
