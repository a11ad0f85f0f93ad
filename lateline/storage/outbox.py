"""Outbox table from which a sender reads webhook payloads."""

from functools import partial

from pyspark.sql import DataFrame

from lateline.functions.times import day_number
from lateline.scaling.joins import filter_by_batch_ids
from lateline.storage.scratch import broadcast_if_small, materialize
from lateline.storage.store import Store, Table

ALERTS = Table(
    "outbox",
    "watch_id bigint, snapshot_id bigint, kind string, report string, payload string, "
    "cause string, archive_id bigint",
)
# Every poll that a job has processed, including those that produced no output.
PROCESSED_POLLS = Table(
    "polls",
    "snapshot_id bigint, captured_at timestamp",
    day=partial(day_number, "captured_at"),
)


def filter_new_responses(responses: DataFrame, store: Store) -> DataFrame:
    """Return the responses that are not yet in the store's `PROCESSED_POLLS` table.

    Only ids are compared. Responses are then filtered by the smaller id set, processed or new, so
    neither a rerun over a long history nor a large batch with a few duplicates shuffles the bodies.
    """
    if not store.commits():
        return responses
    ids = responses.select("snapshot_id")
    processed = filter_by_batch_ids(
        store.written_on_days_of(PROCESSED_POLLS, responses), ids, "snapshot_id"
    )
    processed_ids = broadcast_if_small(processed.select("snapshot_id"))
    if 2 * processed_ids.count() <= ids.count():
        return responses.join(processed_ids, "snapshot_id", "left_anti")
    new_ids = materialize(ids.join(processed_ids, "snapshot_id", "left_anti"))
    return filter_by_batch_ids(responses, new_ids, "snapshot_id")


class Outbox(Store):
    """Stores alert payloads and tracks which polls have been processed."""

    tables = (ALERTS, PROCESSED_POLLS)

    def alerts(self, *extra_columns: str) -> DataFrame:
        """Return all payloads, optionally with the error `cause` or the feed's `archive_id`."""
        columns = "watch_id", "snapshot_id", *extra_columns, "kind", "report", "payload"
        return self.read(ALERTS).select(*columns)

    def added_after(self, commit: int) -> DataFrame:
        """Return the payloads added after the given commit, with a `commit` column. Start from 0.

        A sender that tracks the last commit it posted sees each payload exactly once.
        """
        return self.changes_after(ALERTS, commit)

    def add(self, alerts: DataFrame, responses: DataFrame) -> None:
        """Write all alerts for responses from `filter_new_responses` and mark those processed."""
        polls = responses.select("snapshot_id", "captured_at").distinct()
        with self.commit() as commit:
            commit.write_all({ALERTS: alerts, PROCESSED_POLLS: polls})
