"""Join helpers for skewed data."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, pmod, struct, xxhash64

from lateline.functions.columns import ColumnOrName
from lateline.storage.scratch import broadcast_if_small

# Maximum number of configuration rows sent to the executors as one array.
SETTINGS_PER_PASS = 50_000
# Maximum number of literals in a scan's IN filter.
VALUES_PER_FILTER = 1000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def splittable_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    AQE skips this optimization if one side is already partitioned by the join keys, as after an
    aggregation, or if a downstream operator requires that partitioning. Adding the key hash to the
    join keys gives the join a partitioning no other operator shares, and a cheap leading sort key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"the keys {keys} must have the same types on both sides to hash alike"
        )
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def cross_join_config(df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Cross join `df` with a configuration table, such as the watches.

    The configuration is sent to the executors as an array, so `df` is not shuffled. To limit the
    array size, a large configuration is processed in several passes.
    """
    n_passes = max(1, math.ceil(config_df.count() / SETTINGS_PER_PASS))
    hash_bucket = pmod(xxhash64(*config_df.columns), lit(n_passes))

    def join_bucket(bucket_id: int) -> DataFrame:
        bucket_df = config_df.filter(hash_bucket == bucket_id)
        config_array = bucket_df.select(
            collect_list(struct(*config_df.columns))
        ).scalar()
        return df.withColumn("_settings", config_array).select(
            *df.columns, inline("_settings")
        )

    return union_all(join_bucket(bucket_id) for bucket_id in range(n_passes))


def filter_by_batch_ids(
    stored_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Return the stored rows whose ID in `column` occurs in the batch.

    The ID range is pushed down to the Parquet scan and a semi join filters the remaining rows, so
    a small batch avoids reading or shuffling the full history.
    """
    batch_ids = broadcast_if_small(batch_df.select(column).distinct())
    min_id, max_id = batch_ids.select(F.min(column), F.max(column)).first()
    return stored_df.filter(col(column).between(min_id, max_id)).join(
        batch_ids, column, "left_semi"
    )


def collect_distinct_if_few(df: DataFrame, column: ColumnOrName) -> list | None:
    """Return a column's distinct non-null values, or None if more than `VALUES_PER_FILTER` exist."""
    rows = df.select(column).dropna().distinct().take(VALUES_PER_FILTER + 1)
    return [value for (value,) in rows] if len(rows) <= VALUES_PER_FILTER else None


def filter_by_batch_values(
    stored_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Like `filter_by_batch_ids`, for a low-cardinality column where a range filter would not help.

    If the batch has too many distinct values for an IN filter, all stored rows are returned.
    """
    values = collect_distinct_if_few(batch_df, column)
    return stored_df if values is None else stored_df.filter(col(column).isin(values))
