"""Rank stations by weighted PageRank over the scheduled network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, stack, when

from lateline.analytics.lookups import get_calls_with_previous_station
from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.joins import splittable_join
from lateline.storage.scratch import RollingScratch, materialize

# Number of PageRank iterations between checkpoints of the scores.
CHECKPOINT_INTERVAL = 8


def _compute_transition_probabilities(stop_times: DataFrame) -> DataFrame:
    """Compute the `share` of each `source` station's departures that go directly to `target`.

    Every station also gets a self-loop with share 0, which keeps it in each iteration's result.
    """
    station = col("station_id")
    previous = col("previous")
    source = when(previous != station, previous)
    edge_and_self_loop = stack(lit(2), source, lit(1), station, lit(0))
    transitions = get_calls_with_previous_station(stop_times).select(
        edge_and_self_loop.alias("source", "weight"), station.alias("target")
    )
    edges = (
        transitions.dropna()
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    edges = materialize(edges)
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    share = col("weight") / greatest("total", lit(1))
    return splittable_join(edges, totals, "source").select(
        "source", "target", share.alias("share")
    )


def compute_station_pagerank(
    stop_times: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each station's weighted PageRank to a relative `tolerance`. Scores sum to 1.

    The iteration solves x = (1 - damping) + damping * P'x. Dangling nodes lose their score instead
    of redistributing it evenly, which only changes the scale. If an iteration changes every score
    by between `low` and `high`, each was between 1 - high / (1 - damping) and
    1 - low / (1 - damping) times its converged value, so the ratio of these factors bounds the
    error after normalization.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    edges = materialize(_compute_transition_probabilities(stop_times))
    join = (
        DataFrame.join
        if detect_skewed_groups(edges, ["source"]) is None
        else splittable_join
    )
    is_self_loop = col("source") == col("target")
    teleport = 1 - damping
    score = teleport + damping * F.sum(col("share") * col("score"))
    agg_exprs = score.alias("score"), (
        score - F.max(when(is_self_loop, col("score")))
    ).alias("moved")

    scores = edges.filter(is_self_loop).select("source", lit(1.0).alias("score"))
    scratch = RollingScratch()
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            contributions = join(edges, scores.select("source", "score"), "source")
            scores = (
                contributions.groupBy("target")
                .agg(*agg_exprs)
                .withColumnRenamed("target", "source")
            )
        with scratch.next():
            scores = materialize(scores)
        low, high, total = scores.select(
            F.min("moved"), F.max("moved"), F.sum("score")
        ).first()
        if total is None or (
            high < teleport and (teleport - low) / (teleport - high) <= 1 + tolerance
        ):
            normalized = col("score") / lit(total)
            return scores.select(
                col("source").alias("station_id"), normalized.alias("score")
            )
