"""Detect groups too large for one task, so that only those use the costlier skew-handling plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

# Row count above which a group is considered skewed.
GROUP_LIMIT_SETTING = "spark.lateline.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

# Group sizes are estimated from a sample in which a group at the limit has about this many rows.
_SAMPLES_PER_LIMIT = 100
# Only the largest groups are split; any other holds less than 1/10,000 of the rows.
_MAX_SKEWED_GROUPS = 10_000


def detect_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_group_rows: int | None = None
) -> Column | None:
    """Return a condition matching the rows of skewed groups, or None if there are none.

    Triggers one small Spark job. The estimate only affects the plan, never the result.
    `df` may be any cheap-to-scan DataFrame whose groups are at least as large as those to be sorted.
    `max_group_rows` lowers the limit for operations that need smaller groups than a window does.
    """
    limit = int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))
    limit = min(limit, max_group_rows or limit)
    fraction = min(1.0, _SAMPLES_PER_LIMIT / limit)
    key_hash = xxhash64(*keys)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("group"))
        .count()
    )
    skewed_groups = sample_counts.filter(col("count") > limit * fraction).orderBy(
        desc("count")
    )
    skewed_hashes = [row.group for row in skewed_groups.take(_MAX_SKEWED_GROUPS)]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None


def combine_skew_conditions(left: Column | None, right: Column | None) -> Column | None:
    """Combine two `detect_skewed_groups` conditions with OR, for groups that span two tables."""
    if left is None or right is None:
        return right if left is None else left
    return left | right


def deduplicate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per hot key and pass all other rows through without a shuffle.

    Use this before operations where duplicates affect performance but not results. Range
    partitioning cannot split duplicates, and they compress so well that adaptive query execution
    (AQE) does not detect the skew.
    """
    is_skewed = detect_skewed_groups(df, keys)
    if is_skewed is None:
        return df
    return df.filter(~is_skewed).unionByName(
        df.filter(is_skewed).dropDuplicates(list(keys))
    )


def distinct_for_groups(
    df: DataFrame, keys: Sequence[str], is_skewed: Column | None
) -> DataFrame:
    """Return distinct rows. If no group is skewed, partition by `keys` to avoid a later shuffle."""
    return (df.repartition(*keys) if is_skewed is None else df).distinct()
