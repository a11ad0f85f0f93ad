"""Flag feeds with a stale or missing timetable after a refresh, as their delays may be missed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from lateline.functions.text import (
    BAD_DOWNLOAD_MESSAGE,
    MISSING_FILES_MESSAGE,
    format_template,
)
from lateline.operators.editions import RefreshResult
from lateline.scaling.joins import union_all
from lateline.sources.archives import INCOMPLETE, UNREADABLE

NO_TIMETABLE = "no_timetable"
# A feed may rely on the stops of other feeds, but needs rows of its own in these tables.
_FEED_SCOPED_TABLES = ("routes", "trips", "stop_times")


def changed_notices(
    standing: DataFrame,
    watches: DataFrame,
    polled: DataFrame | None,
    refresh: RefreshResult,
) -> DataFrame:
    """Return the notices that differ from the active ones in `standing`.

    A feed has a problem if its latest download is invalid or, otherwise, if it has no timetable.
    A notice with a null `problem` resolves the previous one. The affected watches are those whose
    line appears in the feed before or after the refresh.
    """
    before = refresh.before.timetable
    after = refresh.after.timetable
    routes = union_all(
        timetable.routes.select("feed_id", "route_short_name")
        for timetable in (before, after)
    )
    lines = watches.select("watch_id", col("line_name").alias("route_short_name"))
    state = struct("problem", "has_timetable", "archive_id")
    feed_attributes = [
        refresh.outcomes.select("feed_id", "archive_id", "status", "reason"),
        refresh.after.feeds.select("feed_id"),
        after.records("feed_id").select("feed_id", "table_name").distinct(),
        routes.join(lines, "route_short_name").select("feed_id", "watch_id"),
        standing.select("feed_id", state.alias("known")),
        *([] if polled is None else [polled.select("feed_id").distinct()]),
    ]
    n_feed_tables = count_if(col("table_name").isin(*_FEED_SCOPED_TABLES))
    per_feed = union_all(feed_attributes).groupBy("feed_id")
    feeds = per_feed.agg(
        *(
            F.max(name).alias(name)
            for name in ("archive_id", "status", "reason", "known")
        ),
        (n_feed_tables == len(_FEED_SCOPED_TABLES)).alias("has_timetable"),
        sort_array(collect_set("watch_id")).alias("watch_ids"),
    )

    status = col("status")
    problem = when(status.isin(UNREADABLE, INCOMPLETE), status)
    reason = coalesce("reason", lit("the feed lacks routes, trips or stop times"))
    message = when(
        status == UNREADABLE, format_template(BAD_DOWNLOAD_MESSAGE, "reason")
    )
    has_problem = isnotnull("problem")
    return (
        feeds.withColumn("problem", problem.when(~col("has_timetable"), NO_TIMETABLE))
        .filter(~when(has_problem, state).eqNullSafe(col("known")))
        .withColumn("reason", when(has_problem, reason))
        .withColumn(
            "message", when(has_problem, message.otherwise(MISSING_FILES_MESSAGE))
        )
    )
