"""Find the connected components of a timetable's station graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from lateline.analytics.lookups import TRIP_STATION_KEY, parse_calls
from lateline.functions.ids import station_id
from lateline.scaling.crowding import deduplicate_hot_keys
from lateline.scaling.joins import splittable_join, union_all
from lateline.storage.scratch import materialize


def _distinct_edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Return distinct undirected edges as columns `a` and `b`, excluding self-loops."""
    endpoints = least(a, b).alias("a"), greatest(a, b).alias("b")
    return pairs.filter(col(a) != col(b)).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame) -> DataFrame:
    """Set each connected `node`'s `label` to the lowest-hash node among it and its neighbours."""

    def sort_key(node_col: str) -> Column:
        return struct(xxhash64(node_col).alias("draw"), col(node_col).alias("node"))

    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    leader = F.min(least(sort_key("node"), sort_key("neighbour")))
    return symmetric_edges.groupBy("node").agg(leader["node"].alias("label"))


def label_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` a `label` that identifies its connected component.

    Nodes with the same leader are contracted, as in Bögeholz, Brand and Todor (2020). Hashing
    randomizes the leaders, so even a long path shrinks by a constant factor per iteration. A
    contracted node keeps its leader's low hash, so a hub soon absorbs all its neighbours at once.
    """
    contractions = []
    while not (edges := materialize(edges)).isEmpty():
        leaders = materialize(_elect_leaders(edges))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = edges.join(leaders.toDF(endpoint, f"{endpoint}_label"), endpoint)
        edges = _distinct_edges(edges, "a_label", "b_label")

    # Propagate labels back from the smallest graph, so each join is only as large as its level.
    levels = [nodes.withColumn("label", col("node")), *contractions]
    labels = levels.pop()
    for level in reversed(levels):
        joined = level.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels


def find_network_components(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return each station with the lowest station id and size of its trip-connected component."""
    node = station_id("stop_id").alias("node")
    nodes = union_all(df.select(node) for df in (stops, stop_times))
    # Linking each call to one station of its trip gives the same connectivity as linking all pairs.
    calls = deduplicate_hot_keys(
        parse_calls(stop_times).select(*TRIP_STATION_KEY), TRIP_STATION_KEY
    )
    anchors = calls.groupBy("trip_id").agg(F.min("station_id").alias("anchor"))
    edges = _distinct_edges(
        splittable_join(calls, anchors, "trip_id"), "station_id", "anchor"
    )

    labels = materialize(label_connected_components(nodes.dropna().distinct(), edges))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), count("*").alias("n_stations")
    )
    return splittable_join(labels, components, "label").select(
        col("node").alias("station_id"), "component_id", "n_stations"
    )
