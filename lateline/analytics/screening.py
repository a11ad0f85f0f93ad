"""Quarantine undated, implausible and inconsistent updates so that analyses read a clean history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    struct,
    when,
)

from lateline.analytics.arrivals import with_arrivals
from lateline.analytics.lookups import TRIP_STATION_KEY
from lateline.analytics.observations import RUN_KEY
from lateline.functions.delays import is_wrong_day
from lateline.functions.times import TIME_ZONE, calendar_date
from lateline.operators.updates import UPDATE_KEY, aligned_updates
from lateline.scaling.crowding import deduplicate_hot_keys, detect_skewed_groups
from lateline.scaling.portions import estimate_task_count
from lateline.scaling.series import Series
from lateline.scaling.sieves import sieve
from lateline.sources.schemas import TABLE_SCHEMAS
from lateline.storage.scratch import materialize, short_lived_scratch
from lateline.storage.store import Store, Table

CLEAN = Table("clean", TABLE_SCHEMAS["stop_updates"])
QUARANTINE = Table("quarantine", f"{CLEAN.schema}, problems array<string>")


def _row_level_rules() -> dict[str, Column]:
    """Return the validation rules that are evaluated on a single update."""
    event_cols = (
        f"{event}.{field}"
        for event in ("arrival", "departure")
        for field in ("delay", "time")
    )
    is_exempt = col("schedule_relationship").isin("SKIPPED", "NO_DATA").eqNullSafe(True)
    return {
        "bad_date": calendar_date("start_date").isNull(),
        "wrong_day": is_wrong_day("arrival.delay") | is_wrong_day("departure.delay"),
        "no_event": coalesce(*event_cols).isNull() & ~is_exempt,
    }


def _cross_row_rules() -> dict[str, Column]:
    """Return the validation rules that compare an update with others in its snapshot."""
    return {
        "repeated_run": col("first_entity_pos") < col("entity_pos"),
        "out_of_order": col("previous_stop_sequence") >= col("stop_sequence"),
        "runs_backward": col("previous_expected_arrival") > col("expected_arrival"),
    }


def _find_cross_row_violations(
    updates: DataFrame, stop_times: DataFrame, zone: str
) -> DataFrame:
    """Return keys of updates that are duplicated or violate `_cross_row_rules`, with a flag per rule.

    Unless a snapshot is skewed, all comparisons share a single shuffle by snapshot.
    """
    comparison_cols = [*UPDATE_KEY, "start_date", "stop_sequence"]
    aligned = aligned_updates(updates).select(
        *comparison_cols, *TRIP_STATION_KEY, "arrival"
    )
    df = with_arrivals(aligned, stop_times, zone).select(
        *comparison_cols, "trip_id", "expected_arrival"
    )
    is_skewed = detect_skewed_groups(updates, ["snapshot_id"])
    if is_skewed is None:
        df = df.repartition(estimate_task_count(updates), "snapshot_id")
    df = df.groupBy(*df.columns).agg((count("*") > 1).alias("copied"))

    for column in ("stop_sequence", "expected_arrival"):
        entity_series = Series(
            ["snapshot_id", "entity_pos", "has_value"], ["update_pos"], is_skewed
        )
        df = df.withColumn("has_value", isnotnull(column))
        df = entity_series.with_previous(df, f"previous_{column}", column)
    run_series = Series(
        ["snapshot_id", *RUN_KEY], ["entity_pos", "update_pos"], is_skewed
    )
    has_run_key = isnotnull("start_date") & isnotnull("trip_id")
    df = run_series.with_running(
        df, "first_entity_pos", F.min, when(has_run_key, df.entity_pos)
    )

    rules = _cross_row_rules()
    violations = df.withColumns(rules).filter(" OR ".join(["copied", *rules]))
    return violations.groupBy(*UPDATE_KEY).agg(
        *(F.max(name).alias(name) for name in rules)
    )


def with_problems(
    stop_updates: DataFrame, stop_times: DataFrame, zone: str = TIME_ZONE
) -> DataFrame:
    """Deduplicate the raw updates and add a `problems` array of the rules each one violates.

    - `bad_date`: `start_date` is missing or invalid.
    - `wrong_day`: an absolute delay is at least half a day.
    - `no_event`: it has no delay or time, and is not marked `SKIPPED` or `NO_DATA`.
    - `repeated_run`: an earlier entity in its snapshot refers to the same run.
    - `out_of_order`: its sequence number does not exceed the previous one in its entity.
    - `runs_backward`: its expected arrival is earlier than the previous one in its entity.

    Only the comparison columns are shuffled. A full row is shuffled only if it may be a duplicate
    or conflict with another; the rest are validated map-side.
    """

    def apply_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
        failed_rules = array(
            *(when(condition, name) for name, condition in rules.items())
        )
        return df.select(
            *stop_updates.columns, array_compact(failed_rules).alias("problems")
        )

    updates = deduplicate_hot_keys(stop_updates, UPDATE_KEY)
    violations = materialize(_find_cross_row_violations(updates, stop_times, zone))
    candidates, unmatched = sieve(updates, violations, UPDATE_KEY)
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(*UPDATE_KEY)
    violation_flags = violations.withColumn("_key", join_key).drop(*UPDATE_KEY)
    candidates = candidates.withColumn("_key", join_key).repartition("_key").distinct()
    candidates = candidates.join(violation_flags, "_key", "left")
    all_rules = _row_level_rules() | {name: col(name) for name in _cross_row_rules()}
    return apply_rules(unmatched, _row_level_rules()).unionByName(
        apply_rules(candidates, all_rules)
    )


class ScreenedUpdates(Store):
    """A store of deduplicated updates, split into a clean table and a quarantine table."""

    tables = (CLEAN, QUARANTINE)

    def screen(
        self, stop_updates: DataFrame, stop_times: DataFrame, zone: str = TIME_ZONE
    ) -> None:
        """Validate an update history and atomically overwrite both tables with the result."""
        with short_lived_scratch():
            validated = materialize(with_problems(stop_updates, stop_times, zone))
            with self.commit(replaces_all=True) as commit:
                commit.write(CLEAN, validated.filter("size(problems) = 0"))
                commit.write(QUARANTINE, validated.filter("size(problems) > 0"))

    def clean(self) -> DataFrame:
        """Return the valid updates, with the `stop_updates` schema."""
        return self.read(CLEAN)

    def quarantine(self) -> DataFrame:
        """Return the quarantined updates with their `problems`."""
        return self.read(QUARANTINE)

    def problems(self) -> DataFrame:
        """Return one row per quarantined update and problem."""
        return self.quarantine().select(
            *UPDATE_KEY, explode("problems").alias("problem")
        )
