"""Flatten stop time updates to one per row and normalize their ids to match the timetable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, posexplode, posexplode_outer, when

from lateline.functions.delays import delay_or_zero
from lateline.functions.ids import id_or_empty, station_id, timetable_trip_id
from lateline.functions.times import TIME_ZONE, service_date
from lateline.sources.realtime import STOP_SCHEDULE_RELATIONSHIPS

# Deduplication key: rows that match on these columns are duplicates of the same update.
UPDATE_KEY = ["snapshot_id", "entity_pos", "update_pos"]
# Oldest to newest. Snapshot ids reflect the order of receipt, so they are only a tiebreaker.
UPDATE_ORDER = ["captured_at", *UPDATE_KEY]


def explode_trips(decoded: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode decoded responses to one row per entity: `entity_pos`, `trip`, `stop_time_update`."""
    explode = posexplode_outer if keep_empty else posexplode
    poll_cols = decoded.drop("entity").columns
    entities = decoded.select(
        *poll_cols, explode("entity.trip_update").alias("entity_pos", "sent")
    )
    return entities.select(*poll_cols, "entity_pos", "sent.*")


def explode_updates(decoded: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode decoded responses to one row per stop time update, preserving the raw values.

    With `keep_empty`, a response or entity without updates yields one row with null update fields.
    """
    explode = posexplode_outer if keep_empty else posexplode
    trips = explode_trips(decoded, keep_empty)
    entity_cols = trips.drop("trip", "stop_time_update").columns
    run = col("trip").dropFields("schedule_relationship").alias("run")
    updates = trips.select(
        *entity_cols, run, explode("stop_time_update").alias("update_pos", "sent")
    )
    return updates.select(*entity_cols, "update_pos", "run.*", "sent.*")


def _stop_mark_name(code: Column) -> Column:
    return coalesce(
        *(
            when(code == value, name)
            for name, value in STOP_SCHEDULE_RELATIONSHIPS.items()
        )
    )


def as_stop_updates(decoded: DataFrame) -> DataFrame:
    """Convert responses decoded with `ALL_FIELDS` to the `stop_updates` schema.

    Used to ingest raw polls into the history table, which is the source for all analytics.
    """
    return explode_updates(decoded).select(
        *(
            "snapshot_id",
            "feed_id",
            "captured_at",
            "received_at",
            "entity_pos",
            "update_pos",
        ),
        *("trip_id", "start_date", "stop_id"),
        col("stop_sequence").try_cast("int").alias("stop_sequence"),
        _stop_mark_name(col("schedule_relationship")).alias("schedule_relationship"),
        *("arrival", "departure"),
    )


def aligned_updates(stop_updates: DataFrame) -> DataFrame:
    """Map `trip_id` to the timetable's, add `station_id` and flatten delays, preserving nulls."""
    return stop_updates.withColumns(
        {
            "trip_id": timetable_trip_id("trip_id"),
            "station_id": station_id("stop_id"),
            "arrival_delay": col("arrival.delay"),
            "departure_delay": col("departure.delay"),
        }
    )


def board_updates(stop_updates: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Normalize updates for reporting: fill null ids and delays, and add the poll's local date."""
    return aligned_updates(stop_updates).withColumns(
        {
            "trip_id": id_or_empty("trip_id"),
            "station_id": id_or_empty("station_id"),
            "arrival_delay": delay_or_zero("arrival_delay"),
            "departure_delay": delay_or_zero("departure_delay"),
            "service_date": service_date("captured_at", time_zone),
        }
    )


def flatten_updates(decoded: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Flatten decoded responses into `board_updates`. Failed responses produce no rows."""
    return board_updates(explode_updates(decoded), time_zone)
