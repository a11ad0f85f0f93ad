"""Deduplicate a table of large rows by key without shuffling the rows whose key is unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, isnull, min_by, struct

from lateline.scaling.joins import collect_distinct_if_few
from lateline.storage.scratch import broadcast_if_small


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Column | None = None
) -> DataFrame:
    """Keep one row per `key`: the first by `order_by`, or any if omitted (for exact duplicates).

    Duplicate keys are found from the key column alone, and only their rows are aggregated.
    The other rows are not shuffled unless there are too many duplicate keys to broadcast.
    All rows with a null key are kept.
    """
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if (key_values := collect_distinct_if_few(duplicate_keys, key)) is None:
        duplicate_keys = broadcast_if_small(duplicate_keys)
        unique_df, duplicates_df = (
            df.join(duplicate_keys, key, how) for how in ("left_anti", "left_semi")
        )
    elif key_values:
        is_duplicate = col(key).isin(key_values)
        unique_df = df.filter(isnull(key) | ~is_duplicate)
        duplicates_df = df.filter(is_duplicate)
    else:
        return df
    row_struct = struct("*")
    first_row = first(row_struct) if order_by is None else min_by(row_struct, order_by)
    deduplicated_df = (
        duplicates_df.groupBy(key).agg(first_row.alias("row")).select("row.*")
    )
    return unique_df.to(deduplicated_df.schema).union(deduplicated_df)
