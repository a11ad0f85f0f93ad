"""Select rows per group. Map-side reduction keeps skewed groups cheap."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when

from lateline.functions.columns import ColumnOrName


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return `keys` and `value_cols` of each group's first row, sorted ascending by `order_by`."""
    first_row = min_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return `keys` and `value_cols` of each group's last row, sorted ascending by `order_by`."""
    last_row = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_row")).select(*keys, "_row.*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each task sends at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_percentile_candidates(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Add candidate columns for exact percentiles to a histogram with one row per group and value.

    For each name and percentile p, the new column holds the value if its cumulative count is at
    least ceil(p * n / 100), so the column's minimum per group is the percentile. The cost depends
    on the number of distinct values in a group, not on their frequencies.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_count = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram.withColumns(
        {
            name: when(running_count * 100 >= total_count * p, col(value_col))
            for name, p in percentiles.items()
        }
    )
