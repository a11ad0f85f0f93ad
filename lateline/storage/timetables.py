"""Timetable stores for the current edition of each feed, or for all downloaded editions."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from lateline.scaling.joins import union_all
from lateline.sources.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS
from lateline.sources.tables import Timetable
from lateline.storage.store import Store, Table, replace_by, upsert_by

TIMETABLE_TABLES = {
    name: Table(name, f"archive_id bigint, {TABLE_SCHEMAS[name]}")
    for name in REQUIRED_COLUMNS
}
FEEDS = Table(
    "feeds",
    "feed_id string, archive_id bigint, fetched_at timestamp, stored_length bigint",
    merge=upsert_by("feed_id"),
)
REFRESH_OUTCOMES = Table(
    "refresh_outcomes",
    "feed_id string, status string, reason string, archive_id bigint",
    merge=upsert_by("feed_id"),
)
NOTICES = Table(
    "notices",
    "feed_id string, problem string, has_timetable boolean, archive_id bigint, "
    "watch_ids array<bigint>, reason string, message string",
    merge=upsert_by("feed_id"),
)
ARCHIVES = Table(
    "archives",
    "archive_id bigint, feed_id string, fetched_at timestamp, byte_length bigint, "
    "problem string, reason string",
)


@dataclass(frozen=True)
class Editions:
    """One edition per feed: a metadata row in `feeds` and its records in `timetable`."""

    feeds: DataFrame
    timetable: Timetable

    @classmethod
    def of_extracted(cls, timetable: Timetable, stored_archives: DataFrame) -> Self:
        """Build editions from previously extracted tables and the sizes of their archives."""
        sizes = stored_archives.select("feed_id", "stored_length", "stored_at")
        feed_rows = union_all(
            [sizes, *(t.select("feed_id") for t in timetable.by_name().values())]
        )
        null_archive_id = lit(None).cast("bigint")
        feeds = feed_rows.groupBy("feed_id").agg(
            null_archive_id.alias("archive_id"),
            F.max("stored_at").alias("fetched_at"),
            F.max("stored_length").alias("stored_length"),
        )
        return cls(
            feeds,
            timetable.transform(lambda t: t.withColumn("archive_id", null_archive_id)),
        )

    def replacing(self, older: Self) -> Self:
        """Upsert these editions into `older` by feed and return the result."""

        def drop_replaced(df: DataFrame) -> DataFrame:
            return df.join(self.feeds, "feed_id", "left_anti")

        unchanged = Editions(
            drop_replaced(older.feeds), older.timetable.transform(drop_replaced)
        )
        return self.union(unchanged)

    def union(self, other: Self) -> Self:
        """Return the union of these editions and `other`."""
        left = self.timetable.by_name()
        right = other.timetable.by_name()
        timetable = Timetable.build(lambda name: union_all([left[name], right[name]]))
        return type(self)(union_all([self.feeds, other.feeds]), timetable)


def _as_tables(timetable: Timetable) -> dict[Table, DataFrame]:
    return {TIMETABLE_TABLES[name]: df for name, df in timetable.by_name().items()}


def _as_timetable(tables: dict[Table, DataFrame]) -> Timetable:
    return Timetable.build(lambda name: tables[TIMETABLE_TABLES[name]])


class TimetableStore(Store):
    """Stores the current edition of every feed.

    Replacing feeds writes only their rows and updates all tables atomically.
    """

    tables = (FEEDS, REFRESH_OUTCOMES, NOTICES, *TIMETABLE_TABLES.values())

    def feeds(self) -> DataFrame:
        """Return each feed's source archive and its size."""
        return self.read(FEEDS)

    def editions(self) -> Editions:
        """Return the current editions of all feeds. `src_pos` orders the rows within a feed."""
        tables = self.read_all(FEEDS, *TIMETABLE_TABLES.values())
        return Editions(tables[FEEDS], _as_timetable(tables))

    def notices(self) -> DataFrame:
        """Return the active notices for feeds with a stale or missing timetable."""
        return self.read(NOTICES).filter(isnotnull("problem"))

    def replace(
        self, editions: Editions, reports: Mapping[Table, DataFrame] | None = None
    ) -> None:
        """Replace the given feeds' editions and write any outcomes and notices in one commit."""
        tables = {
            FEEDS: editions.feeds,
            **_as_tables(editions.timetable),
            **(reports or {}),
        }
        with self.commit() as commit:
            commit.write_all(tables)

    def _content(self, table: Table, commits: list[int]) -> DataFrame:
        """Read each feed's rows from the latest commit that lists it, even if it wrote no rows."""
        if table in TIMETABLE_TABLES.values() and len(commits) > 1:
            merge = replace_by("feed_id", named_in=self._changes(FEEDS, commits))
            table = Table(table.name, table.schema, merge)
        return super()._content(table, commits)


class ArchiveStore(Store):
    """Stores the records of valid archives and the validation result of every processed archive."""

    tables = (ARCHIVES, *TIMETABLE_TABLES.values())

    def archives(self) -> DataFrame:
        """Return all processed archives, valid or not."""
        return self.read(ARCHIVES)

    def rejected(self) -> DataFrame:
        """Return the invalid archives with their rejection reasons."""
        return self.archives().filter(isnotnull("problem"))

    def timetable(self) -> Timetable:
        """Return the records of all valid archives. `src_pos` numbers them per archive and file."""
        return _as_timetable(self.read_all())

    def add(self, validation_results: DataFrame, records: Timetable) -> None:
        """Append the validation results of new archives and the records of the valid ones."""
        with self.commit() as commit:
            commit.write_all({ARCHIVES: validation_results, **_as_tables(records)})
