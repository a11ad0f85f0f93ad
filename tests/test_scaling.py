"""Tests that the skew-handling helpers match the standard Spark operations they replace."""

import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id, when

from lateline.scaling import joins
from lateline.scaling.crowding import GROUP_LIMIT_SETTING, detect_skewed_groups
from lateline.scaling.groups import with_percentile_candidates
from lateline.scaling.periods import as_periods, merge_periods
from lateline.scaling.repeats import deduplicate_by_key
from lateline.scaling.series import Series
from lateline.storage.scratch import materialize
from tests.support.builders import make_df, at_minute
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plans import get_final_plan, get_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about a third of the keys are `hot` and a third are null."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", None, str(position % 200)]),
            position,
            rng.choice([None, position % 97]),
        )
        for position in rng.sample(range(3000), 3000)
    ]
    return make_df(spark, "key string, place int, value int", rows)


def test_only_large_groups_are_detected_as_skewed(skewed, settings):
    assert detect_skewed_groups(skewed, ["key"]) is None
    with settings({GROUP_LIMIT_SETTING: 300}):
        is_skewed = detect_skewed_groups(skewed, ["key"])
    assert_same_rows(
        skewed.filter(is_skewed).select("key").distinct(), [("hot",), (None,)]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("aggregate", [lag, F.sum, F.min, F.max])
def test_skew_aware_series_matches_standard_window(skewed, aggregate):
    series = Series(["key"], ["place"], detect_skewed_groups(skewed, ["key"]))
    if aggregate is lag:
        result_df = series.with_previous(skewed, "result", "value")
    else:
        result_df = series.with_running(skewed, "result", aggregate, "value")
    window_expr = aggregate("value").over(Window.partitionBy("key").orderBy("place"))
    assert_same_rows(result_df, skewed.withColumn("result", window_expr))


@pytest.mark.usefixtures("as_if_large")
def test_skewed_group_is_split_across_partitions(spark, settings):
    df = spark.range(40_000).withColumn("key", (col("id") < 0).cast("string"))
    with settings({"spark.sql.shuffle.partitions": 40}):
        numbered_df = Series(
            ["key"], ["id"], detect_skewed_groups(df, ["key"])
        ).with_number(df, "n")
        partition_ids_df = numbered_df.withColumn("task", spark_partition_id()).filter(
            "n = id + 1"
        )
        partition_sizes = [
            size for _, size in collect_tuples(partition_ids_df.groupBy("task").count())
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 8_000


@pytest.mark.usefixtures("as_if_large")
def test_splittable_join_enables_aqe_skew_join(spark, settings):
    join_key = when(col("id") % 3 > 0, 0).otherwise(col("id"))
    df = spark.range(200_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(low_threshold_conf):
        assert "skew=true" not in get_final_plan(df.join(lookup_df, "key"))
        assert "skew=true" in get_final_plan(
            joins.splittable_join(df, lookup_df, "key")
        )


@pytest.mark.parametrize("n_settings", [0, 2, 7])
def test_cross_join_config_returns_cartesian_product(spark, monkeypatch, n_settings):
    monkeypatch.setattr(joins, "SETTINGS_PER_PASS", 3)
    result_df = joins.cross_join_config(
        spark.range(4), spark.range(n_settings).toDF("setting")
    )
    assert_same_rows(result_df, product(range(4), range(n_settings)))


def test_pruning_keeps_all_rows_matching_batch_keys(spark, monkeypatch):
    stored_df = materialize(spark.range(10))
    batch_df = spark.range(3, 8, 2)
    pruned_df = joins.filter_by_batch_ids(stored_df, batch_df, "id")
    assert "GreaterThanOrEqual(id,3), LessThanOrEqual(id,7)" in get_plan(pruned_df)
    assert_same_rows(pruned_df, batch_df)
    assert_same_rows(joins.filter_by_batch_ids(stored_df, batch_df.limit(0), "id"), [])
    assert_same_rows(joins.filter_by_batch_values(stored_df, batch_df, "id"), batch_df)
    monkeypatch.setattr(joins, "VALUES_PER_FILTER", 2)
    assert_same_rows(joins.filter_by_batch_values(stored_df, batch_df, "id"), stored_df)


@pytest.mark.parametrize("n_copies", [0, 1, 5000])
def test_duplicate_ids_are_partially_aggregated_before_shuffle(
    spark, monkeypatch, n_copies
):
    monkeypatch.setattr(joins, "VALUES_PER_FILTER", 1)
    df = spark.range(10).union(spark.range(n_copies).selectExpr("id % 2 AS id"))
    deduplicated_df = deduplicate_by_key(df, "id")
    assert_same_rows(deduplicated_df, spark.range(10))
    assert ("partial_first" in get_plan(deduplicated_df)) == (n_copies > 0)


def test_percentiles_use_nearest_rank_method(spark):
    group_sizes = (1, 2, 10, 11, 20, 21)
    rows = [(n, rank, 1) for n in group_sizes for rank in range(1, n + 1)]
    histogram_df = make_df(spark, "n int, rank int, c int", rows)
    candidates_df = with_percentile_candidates(
        histogram_df, ["n"], "rank", "c", {"p50": 50, "p95": 95}
    )
    result_df = candidates_df.groupBy("n").agg(F.min("p50"), F.min("p95"))
    expected = [
        (1, 1, 1),
        (2, 1, 2),
        (10, 5, 10),
        (11, 6, 11),
        (20, 10, 19),
        (21, 11, 20),
    ]
    assert_same_rows(result_df, expected)


def test_periods_merge_incrementally(spark):
    def make_point_periods(*minutes):
        df = make_df(
            spark,
            "key int, at timestamp, n bigint",
            [(0, at_minute(m), 1) for m in minutes],
        )
        return as_periods(df, "at").drop("at")

    def union_and_merge(*dfs):
        return merge_periods(joins.union_all(dfs), "key", 1800, F.sum("n").alias("n"))

    initial_df = union_and_merge(make_point_periods(0, 30, 60, 90, 120, 150.001))
    assert_same_rows(
        initial_df,
        [(0, at_minute(0), at_minute(120), 5), (0, *[at_minute(150.001)] * 2, 1)],
    )
    assert_same_rows(
        union_and_merge(initial_df, make_point_periods(35, 140)),
        [(0, at_minute(0), at_minute(150.001), 8)],
    )
