"""Attribute observed delays to the incidents that operators logged.

Incidents overlap, and a busy line has many of them, so a range join would match each observation
to many incidents. Instead, incidents are first trimmed to non-overlapping intervals. Each
observation then needs only the most recently started interval: an as-of join in one sorted pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from lateline.analytics.lookups import trip_lines
from lateline.analytics.observations import RUN_KEY, observations
from lateline.functions.delays import is_late, is_wrong_day
from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.groups import with_percentile_candidates
from lateline.scaling.joins import splittable_join, union_all
from lateline.scaling.series import Series
from lateline.sources.tables import Timetable
from lateline.storage.scratch import materialize

_LINE_KEY = ["feed_id", "line_name"]
# An observation covered by multiple incidents is attributed to the first in this order.
_INCIDENT_ORDER = ["started_at", "incident_id"]


def _with_earliest_incident(
    observed_delays: DataFrame, incidents: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Update each observation's `entry` if an earlier incident matching on `join_keys` covers it."""
    is_skewed = detect_skewed_groups(union_all([observed_delays, incidents]), join_keys)
    incident_series = Series(join_keys, _INCIDENT_ORDER, is_skewed)
    incidents = incident_series.with_running(
        incidents, "taken_until", F.max, "ended_at"
    )
    incidents = incident_series.with_previous(incidents, "taken_until", "taken_until")
    interval_start = greatest("started_at", "taken_until").alias("captured_at")
    interval = struct("ended_at", struct(*_INCIDENT_ORDER).alias("entry")).alias("span")
    intervals = incidents.filter(interval_start < col("ended_at")).select(
        *join_keys, interval_start, interval
    )

    # Intervals have a null `delay_s`, so they sort before observations captured at their start time.
    timeline = Series(join_keys, ["captured_at", "delay_s", *RUN_KEY], is_skewed)
    filled = timeline.with_running(
        union_all([observed_delays, intervals]), "span", F.max, "span"
    )
    active_incident = when(col("captured_at") < col("span.ended_at"), col("span.entry"))
    attributed = filled.filter(isnotnull("delay_s")).withColumn(
        "entry", least("entry", active_incident)
    )
    return materialize(attributed.drop("span"))


def attribute_observations_to_incidents(
    stop_updates: DataFrame, timetable: Timetable, incident_log: DataFrame
) -> DataFrame:
    """Return valid observations on known lines, each with its `incident_id` or null.

    An incident covers observations for its feed and line captured in [`started_at`, `ended_at`),
    at its `station_ids` or at all stations if it lists none. If multiple incidents match, the one
    that started first is used, with ties broken by the lowest id.
    """
    valid_observations = observations(stop_updates, "feed_id", "captured_at").filter(
        ~is_wrong_day("delay_s")
    )
    null_incident = lit(None).cast(incident_log.select(*_INCIDENT_ORDER).schema)
    observed_delays = splittable_join(
        valid_observations, trip_lines(timetable), "trip_id"
    )
    observed_delays = materialize(observed_delays).withColumn("entry", null_incident)

    incidents = incident_log.filter("started_at < ended_at")
    line_incidents = incidents.filter("coalesce(array_size(station_ids), 0) = 0")
    stations = explode(array_distinct(array_compact("station_ids")))
    station_incidents = incidents.withColumn("station_id", stations).drop("station_ids")
    observed_delays = _with_earliest_incident(
        observed_delays, line_incidents, _LINE_KEY
    )
    observed_delays = _with_earliest_incident(
        observed_delays, station_incidents, [*_LINE_KEY, "station_id"]
    )
    return observed_delays.select("*", "entry.incident_id").drop("entry")


def compute_incident_impact(
    stop_updates: DataFrame, timetable: Timetable, incident_log: DataFrame
) -> DataFrame:
    """Count the observations, runs and late runs attributed to each incident.

    See `attribute_observations_to_incidents` for the matching rules. `usual_delay_s` is the
    baseline: the lower median of the line's observations that no incident covers. `excess_delay_s`
    is the incident's total delay relative to that baseline. Each is null if the observations it
    needs are missing.
    """
    attributed = attribute_observations_to_incidents(
        stop_updates, timetable, incident_log
    )
    runs = attributed.dropna(subset="incident_id").groupBy("incident_id", *RUN_KEY)
    runs = runs.agg(
        count("*").alias("n_obs"),
        F.sum("delay_s").alias("sum_s"),
        F.max("delay_s").alias("max_s"),
    )
    incident_stats = runs.groupBy("incident_id").agg(
        *(F.sum(name).alias(name) for name in ("n_obs", "sum_s")),
        count("*").alias("n_runs"),
        count_if(is_late("max_s")).alias("n_late_runs"),
    )
    histogram = (
        attributed.filter(isnull("incident_id")).groupBy(*_LINE_KEY, "delay_s").count()
    )
    median_candidates = with_percentile_candidates(
        histogram, _LINE_KEY, "delay_s", "count", {"median_s": 50}
    )
    baselines = median_candidates.groupBy(*_LINE_KEY).agg(
        F.min("median_s").alias("usual_delay_s")
    )
    incidents = splittable_join(incident_log, baselines, _LINE_KEY, "left").join(
        incident_stats, "incident_id", "left"
    )
    return incidents.select(
        "incident_id",
        "cause",
        *(zeroifnull(name).alias(name) for name in ("n_obs", "n_runs", "n_late_runs")),
        "usual_delay_s",
        expr("sum_s - n_obs * usual_delay_s").alias("excess_delay_s"),
    )
