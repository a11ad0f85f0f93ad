"""Persistent tables with one delay per run and station, retained longer than the source history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, sha2, when

from lateline.analytics.history import final_delays
from lateline.analytics.observations import RUN_STATION_KEY, observations
from lateline.scaling.joins import filter_by_batch_values, union_all
from lateline.storage.store import Store, Table, replace_by, upsert_by

FINAL_DELAYS = Table(
    "final_delays",
    "start_date string, trip_id string, station_id string, first_delay_s int, delay_s int, "
    "max_delay_s int, last_captured_at timestamp, n_updates bigint, odd_start_date string",
    merge=replace_by("start_date"),
    partition_by=("start_date",),
)
LATEST_DELAYS = Table(
    "latest_delays",
    "start_date string, trip_id string, station_id string, "
    "delay_s int, captured_at timestamp, snapshot_id bigint, action string",
    merge=upsert_by(*RUN_STATION_KEY),
)


class FinalDelayStore(Store):
    """Store for the output of `final_delays`, partitioned by `start_date`.

    A feed may send any string as a date. Values that are not safe directory names are partitioned
    by their hash, and the original value is preserved in `odd_start_date`.
    """

    tables = (FINAL_DELAYS,)

    def replace_days(self, stop_updates: DataFrame) -> None:
        """Compute final delays and overwrite their date partitions. Other dates are unchanged."""
        start_date = col("start_date")
        is_path_safe = start_date.rlike(r"\A[0-9-]{1,32}\z")
        sanitized_delays = final_delays(stop_updates).withColumns(
            {
                "start_date": when(is_path_safe, start_date).otherwise(
                    sha2(start_date, 256)
                ),
                "odd_start_date": when(~is_path_safe, start_date),
            }
        )
        with self.commit() as commit:
            # Rebalance to write few files per partition while splitting large ones across tasks.
            commit.write(FINAL_DELAYS, sanitized_delays.hint("rebalance", "start_date"))

    def delays(self) -> DataFrame:
        """Read the full table, restoring the original `start_date` values."""
        original_date = coalesce("odd_start_date", "start_date")
        return (
            self.read(FINAL_DELAYS)
            .withColumn("start_date", original_date)
            .drop("odd_start_date")
        )


class ObservationStore(Store):
    """Store for the latest known arrival delay per run and station."""

    tables = (LATEST_DELAYS,)

    def merge(self, stop_updates: DataFrame) -> DataFrame:
        """Upsert observations from a batch of updates; older records never overwrite newer ones.

        Only the dates present in the batch are read, and only changed rows are written.
        Returns the full table, with the `action` of this merge: inserted, updated or kept.
        """
        target = self.read(LATEST_DELAYS)
        existing = filter_by_batch_values(target, stop_updates, "start_date")
        existing = existing.select(
            *RUN_STATION_KEY, col("captured_at").alias("held_at")
        )
        incoming = observations(stop_updates, "captured_at", "snapshot_id")
        action = when(isnull("held_at"), "inserted").when(
            col("captured_at") >= col("held_at"), "updated"
        )
        classified = incoming.join(existing, RUN_STATION_KEY, "left").withColumn(
            "action", action
        )
        with self.commit() as commit:
            upserted = commit.write(
                LATEST_DELAYS, classified.filter(isnotnull("action"))
            )
        unchanged = target.join(upserted, RUN_STATION_KEY, "left_anti").withColumn(
            "action", lit("kept")
        )
        return union_all([upserted, unchanged])
