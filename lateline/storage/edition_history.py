"""The edition history of each feed, used to match a poll to the editions valid at its time."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    struct,
    unix_micros,
)

from lateline.functions.times import day_number
from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.joins import union_all
from lateline.scaling.series import Series
from lateline.sources.tables import Timetable
from lateline.storage.scratch import broadcast_if_small, materialize
from lateline.storage.store import Store, Table, replace_by
from lateline.storage.timetables import FEEDS, TIMETABLE_TABLES, Editions

# An edition's records are stored under the id and time of the first download with the same content.
_EDITION_DDL = f"{FEEDS.schema}, filed_as bigint, filed_at timestamp"
AVAILABLE_EDITIONS = Table(
    "offers", f"{_EDITION_DDL}, content_length bigint, digest string"
)
LOADED_EDITIONS = Table("loads", _EDITION_DDL, merge=replace_by("feed_id"))
RECORD_TABLES = {
    name: Table(
        name,
        f"fetched_at timestamp, {table.schema}",
        day=partial(day_number, "fetched_at"),
    )
    for name, table in TIMETABLE_TABLES.items()
}


class EditionHistory(Store):
    """A store of all valid downloads, of which the loaded ones are each feed's editions.

    An edition is valid from its `fetched_at` until that of the feed's next edition.
    """

    tables = (AVAILABLE_EDITIONS, LOADED_EDITIONS, *RECORD_TABLES.values())

    def begin_with(self, editions: Editions) -> None:
        """Seed an empty store with the editions that were valid before any download."""

        def with_null_fetched_at(df: DataFrame) -> DataFrame:
            return df.withColumn("fetched_at", lit(None).cast("timestamp"))

        if not self.commits():
            feeds = materialize(
                union_all([self.offers(), with_null_fetched_at(editions.feeds)])
            )
            self.add(feeds, editions.timetable.transform(with_null_fetched_at), feeds)

    def add(
        self, available_df: DataFrame, records: Timetable, loaded_df: DataFrame
    ) -> None:
        """Append available editions and records; replace loaded ones for feeds in `loaded_df`."""
        tables = {RECORD_TABLES[name]: df for name, df in records.by_name().items()}
        with self.commit() as commit:
            commit.write_all(
                {AVAILABLE_EDITIONS: available_df, LOADED_EDITIONS: loaded_df, **tables}
            )

    def offers(self) -> DataFrame:
        """Return one row per valid download, plus one with a null `archive_id` per seeded feed."""
        return self.read(AVAILABLE_EDITIONS)

    def loads(self) -> DataFrame:
        """Return one row per loaded edition, with its archive and that archive's size."""
        return self.read(LOADED_EDITIONS)

    def during(self, period: range) -> Editions:
        """Return the editions valid during `period`, given in epoch microseconds.

        Each row is valid from `valid_from` (inclusive) to `valid_until` (exclusive), both clipped
        to the period. Only the records stored under those editions' days are read.
        """
        valid_from = greatest(unix_micros("fetched_at"), lit(period.start))
        loaded_df = (
            self.loads()
            .withColumn("valid_from", valid_from)
            .filter(valid_from < period.stop)
        )
        newest_first = [
            isnull("fetched_at"),
            -unix_micros("fetched_at"),
            -col("archive_id"),
        ]
        descending_series = Series(
            ["feed_id"], newest_first, detect_skewed_groups(loaded_df, ["feed_id"])
        )
        active_editions = broadcast_if_small(
            descending_series.with_previous(loaded_df, "valid_until", "valid_from")
            .withColumn("valid_until", coalesce("valid_until", lit(period.stop)))
            .filter("valid_from < valid_until")
        )
        edition_key = struct("feed_id", "archive_id").alias("edition")
        stored_editions = active_editions.selectExpr(
            "feed_id",
            "filed_as archive_id",
            "filed_at fetched_at",
            "valid_from",
            "valid_until",
        )
        validity = stored_editions.select(edition_key, "valid_from", "valid_until")

        def read_with_validity(name: str) -> DataFrame:
            records = self.written_on_days_of(
                RECORD_TABLES[name], stored_editions
            ).select("*", edition_key)
            return records.join(validity, "edition").drop("edition")

        return Editions(active_editions, Timetable.build(read_with_validity))
