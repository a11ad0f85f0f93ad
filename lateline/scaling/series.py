"""Skew-tolerant lag and running aggregates over ordered groups.

A window function processes each group in one task. That is the cheapest plan for normal groups but
fails on a skewed one, such as all updates from a feed that sends no trip IDs. Skewed groups are
therefore range partitioned, and each partition is seeded with a one-row aggregate of the preceding
partitions. The result is identical to that of a plain window function.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    isnull,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from lateline.functions.columns import ColumnOrName, as_column
from lateline.scaling.joins import union_all
from lateline.storage.scratch import materialize

_WindowFunction = Callable[[WindowSpec], Column]


@dataclass(frozen=True, eq=False)
class Series:
    """A window partitioned by `keys` and sorted ascending by `order`.

    `crowded` is the skew condition returned by `detect_skewed_groups`.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    crowded: Column | None

    def with_previous(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the previous row's `value`, or null for the first row of a group."""

        def lag_over(window: WindowSpec) -> Column:
            return lag(output_col).over(window)

        last_value = max_by(output_col, struct(*self.order))
        df = df.withColumn(output_col, as_column(value))
        return self._scan(df, output_col, lag_over, last_value, lag_over)

    def with_running(
        self,
        df: DataFrame,
        output_col: str,
        agg_fn: Callable[[str], Column],
        value: ColumnOrName,
    ) -> DataFrame:
        """Add a running `F.sum`, `F.min` or `F.max` of `value`, including the current row."""

        def aggregate_to(frame_end: int) -> _WindowFunction:
            return lambda window: agg_fn(output_col).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        df = df.withColumn(output_col, as_column(value))
        return self._scan(
            df,
            output_col,
            aggregate_to(Window.currentRow),
            agg_fn(output_col),
            aggregate_to(-1),
        )

    def with_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based `bigint` row number within each group."""
        return self.with_running(df, output_col, F.sum, lit(1))

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        window_fn: _WindowFunction,
        partial_agg: Column,
        seed_fn: _WindowFunction,
    ) -> DataFrame:
        """Overwrite `output_col` with the result of `window_fn` over each group.

        For skewed groups, `seed_fn` combines the `partial_agg` values of the preceding partitions.
        """
        group_window = Window.partitionBy(*self.keys)
        window_expr = window_fn(group_window.orderBy(*self.order))
        if self.crowded is None:
            return df.withColumn(output_col, window_expr)

        # Range bounds are nondeterministic, so materialize the partitions before reading them twice.
        partitioned_df = materialize(
            df.filter(self.crowded)
            .repartitionByRange(*self.keys, *self.order)
            .withColumn("_slice", spark_partition_id())
        )
        partials = partitioned_df.groupBy(*self.keys, "_slice").agg(
            partial_agg.alias(output_col)
        )
        seeds = partials.withColumns(
            {output_col: seed_fn(group_window.orderBy("_slice")), "_seed": lit(True)}
        )
        seeded_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            asc_nulls_last("_seed"), *self.order
        )
        skewed_df = union_all([partitioned_df, seeds]).withColumn(
            output_col, window_fn(seeded_window)
        )
        non_skewed_df = df.filter(~self.crowded).withColumn(output_col, window_expr)
        return non_skewed_df.unionByName(
            skewed_df.filter(isnull("_seed")).drop("_slice", "_seed")
        )
