"""Refresh timetables from downloaded archives, each of which is an edition of one feed.

Archives are selected by their metadata columns, and only the selected ones are extracted.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lateline.scaling.groups import last_per_group
from lateline.scaling.joins import union_all
from lateline.scaling.repeats import deduplicate_by_key
from lateline.sources.archives import check_archives, list_members, open_archives
from lateline.sources.schemas import FILE_NAMES
from lateline.sources.tables import Timetable
from lateline.storage.scratch import broadcast_if_small, materialize
from lateline.storage.timetables import (
    NOTICES,
    REFRESH_OUTCOMES,
    ArchiveStore,
    Editions,
    TimetableStore,
)

# Sort key that orders a feed's downloads from oldest to newest.
EDITION_ORDER = ["fetched_at", "archive_id"]
ROW_COUNT_COLUMNS = [f"n_{table}" for table in FILE_NAMES]


def changed_archives(
    downloads: DataFrame, sizes: DataFrame, force: bool = False
) -> DataFrame:
    """Return downloads whose declared size is not their feed's `stored_length`, or all if `force`.

    Only sizes are compared, with an unknown size treated as 0, so content changes that preserve
    the size are not detected.
    """
    declared_size = coalesce("content_length", lit(0))
    stored_size = col("stored_length")
    reason = when(stored_size.isNull(), "new").when(
        declared_size != stored_size, "resized"
    )
    compared = downloads.join(
        sizes.select("feed_id", "stored_length"), "feed_id", "left"
    ).select(
        "archive_id",
        "feed_id",
        declared_size.alias("announced_length"),
        "stored_length",
        (reason.otherwise("forced") if force else reason).alias("reason"),
    )
    return compared.filter(isnotnull("reason"))


def feed_completeness(downloads: DataFrame) -> DataFrame:
    """List each archive's files and any required ones missing from its root. No file is read."""
    missing = array_except(lit(sorted(FILE_NAMES.values())), "members")
    listings = list_members(downloads).withColumn("missing", missing)
    return listings.withColumn("complete", F.size("missing") == 0)


def get_latest_per_feed(archives: DataFrame) -> DataFrame:
    """Return the latest archive for each feed, without its `content`."""
    value_cols = archives.drop("feed_id", "content").columns
    return last_per_group(archives, ["feed_id"], EDITION_ORDER, value_cols)


def filter_valid_archives(validation_results: DataFrame) -> DataFrame:
    """Keep the archives that passed `check_archives`."""
    return validation_results.filter(isnull("problem")).drop("problem", "reason")


def rejected_archives(downloads: DataFrame) -> DataFrame:
    """Return the downloads that fail validation, with their `problem` and `reason`."""
    return check_archives(downloads).filter(isnotnull("problem"))


def filter_downloads_by_id(selected: DataFrame, downloads: DataFrame) -> DataFrame:
    """Keep the downloads whose `archive_id` appears in `selected`."""
    ids = broadcast_if_small(selected.select("archive_id"))
    return downloads.join(ids, "archive_id", "left_semi")


def as_editions(validation_results: DataFrame, records: Timetable) -> Editions:
    """Build `Editions` from the valid archives in an `open_archives` result."""
    size = col("byte_length").alias("stored_length")
    return Editions(
        filter_valid_archives(validation_results).select(
            "feed_id", *EDITION_ORDER, size
        ),
        records,
    )


def get_latest_editions(
    downloads: DataFrame, tables: Collection[str] = tuple(FILE_NAMES)
) -> Editions:
    """Return each feed's latest valid edition, opening older downloads only if the latest fails."""
    metadata = downloads.select("feed_id", *EDITION_ORDER)
    validation_results, records = open_archives(
        filter_downloads_by_id(get_latest_per_feed(metadata), downloads), tables
    )
    failed = validation_results.filter(isnotnull("problem"))
    older = metadata.join(failed, "feed_id", "left_semi").join(
        failed, "archive_id", "left_anti"
    )
    older_results, older_records = open_archives(
        filter_downloads_by_id(older, downloads), tables
    )
    fallbacks = get_latest_per_feed(older_results.filter(isnull("problem")))
    fallback_records = older_records.transform(
        lambda df: df.join(fallbacks, "archive_id", "left_semi")
    )
    return as_editions(validation_results, records).union(
        as_editions(fallbacks, fallback_records)
    )


def ingest_archives(downloads: DataFrame, store: ArchiveStore) -> None:
    """Extract the downloads the store has not yet processed. Invalid ones are only recorded."""
    if store.commits():
        unprocessed = downloads.join(store.archives(), "archive_id", "left_anti")
        downloads = filter_downloads_by_id(unprocessed, downloads)
    store.add(*open_archives(downloads))


def filter_newer_downloads(downloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return deduplicated downloads whose feed has an older stored archive or none at all."""
    stored = feeds.filter(isnotnull("archive_id"))
    stored = stored.select("feed_id", struct(*EDITION_ORDER).alias("held"))
    candidates = downloads.join(stored, "feed_id", "left")
    newer = candidates.filter(isnull("held") | (struct(*EDITION_ORDER) > col("held")))
    return deduplicate_by_key(filter_downloads_by_id(newer, downloads), "archive_id")


def load_newer_editions(downloads: DataFrame, store: TimetableStore) -> None:
    """Load each feed's latest valid download, unless the store already has it or a newer one."""
    store.replace(get_latest_editions(filter_newer_downloads(downloads, store.feeds())))


@dataclass(frozen=True)
class RefreshResult:
    """The editions `before` and `after` a refresh, and its `outcomes` for feeds with a download."""

    before: Editions
    after: Editions
    outcomes: DataFrame


def refresh_timetable(
    downloads: DataFrame,
    store: TimetableStore,
    initial: Editions | None = None,
    force: bool = False,
    build_notices: Callable[[RefreshResult], DataFrame] | None = None,
) -> DataFrame:
    """Load each feed's latest download if its declared size has changed or `force` is set.

    A feed whose latest download is invalid keeps its existing rows. An empty store is seeded with
    the `initial` editions. The same commit stores any notices from `build_notices` and the outcome
    for each feed with a download: its `status` (unchanged, unreadable, incomplete or loaded), the
    failure `reason` and the `archive_id`. Returns these outcomes.
    """
    if use_initial := initial is not None and not store.commits():
        before = Editions(materialize(initial.feeds), initial.timetable)
    else:
        before = store.editions()
    latest = get_latest_per_feed(downloads)
    changed = filter_downloads_by_id(
        changed_archives(latest, before.feeds, force), downloads
    )
    validation_results, records = open_archives(changed)
    loaded = as_editions(validation_results, records)

    status = coalesce("problem", lit("loaded")).alias("status")
    latest_with_status = latest.join(
        validation_results.select("archive_id", status, "reason"), "archive_id", "left"
    )
    outcomes = latest_with_status.select("feed_id", "status", "reason", "archive_id")
    refresh = RefreshResult(
        before, loaded.replacing(before), outcomes.fillna("unchanged", "status")
    )
    # Previously loaded downloads keep their stored "loaded" status, so reruns are idempotent.
    already_loaded = before.feeds.select("archive_id", lit("unchanged").alias("status"))
    new_outcomes = refresh.outcomes.join(
        already_loaded, already_loaded.columns, "left_anti"
    )
    reports = {REFRESH_OUTCOMES: new_outcomes} | (
        {NOTICES: build_notices(refresh)} if build_notices else {}
    )
    store.replace(refresh.after if use_initial else loaded, reports)
    return refresh.outcomes


def summarize_feeds(editions: Editions) -> DataFrame:
    """Return each feed's archive metadata and its row counts in the four tables."""
    combined = union_all([editions.feeds, editions.timetable.records("feed_id")])
    return combined.groupBy("feed_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("archive_id", "fetched_at", "stored_length")
        ),
        *(
            count_if(col("table_name") == table).alias(f"n_{table}")
            for table in FILE_NAMES
        ),
    )


def summarize_refresh(outcomes: DataFrame, store: TimetableStore) -> DataFrame:
    """Return each feed's `refresh_timetable` status, current row counts and stored size."""
    feeds = outcomes.drop("archive_id").join(
        summarize_feeds(store.editions()), "feed_id", "full"
    )
    filled = feeds.fillna("no_download", "status").fillna(0, ROW_COUNT_COLUMNS)
    return filled.select("feed_id", "status", *ROW_COUNT_COLUMNS, "stored_length")


def merge_feed_timetables(feeds: Timetable) -> Timetable:
    """Make `src_pos` sort across feeds as if their files were concatenated in feed order."""
    return feeds.transform(
        lambda df: df.withColumn("src_pos", struct("feed_id", "src_pos"))
    )
