"""Find connected components in a graph of documents.

Two steps alternate until every component is a star centered on its minimum id (Kiveris et al.,
2014): each node's edges to smaller ids are contracted, then each edge is redirected to the smallest
neighbor below its lower endpoint. This takes O(log^2 n) iterations in the worst case. Tasks contract
all buffered edges, not just those of one node, so duplicate clusters usually take one or two.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from lateline.scaling.joins import splittable_join
from lateline.storage.scratch import RollingScratch, materialize

EDGE_SCHEMA = "a long, b long"

# Approximate number of edges (16 bytes each) a task buffers at a time. Does not affect results.
MAX_EDGES_PER_TASK_SETTING = "spark.lateline.llm.maxLinksPerTask"
DEFAULT_MAX_EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over the rows of an id array. Rows with the same id start in the same set."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self._node = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))

    def apart(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that belong to different sets."""
        return self._root[self._node[left_rows]] != self._root[self._node[right_rows]]

    def join(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union the sets of each pair of rows."""
        while (is_disjoint := self.apart(left_rows, right_rows)).any():
            left_rows = left_rows[is_disjoint]
            right_rows = right_rows[is_disjoint]
            roots = (
                self._root[self._node[left_rows]],
                self._root[self._node[right_rows]],
            )
            np.minimum.at(self._root, np.maximum(*roots), np.minimum(*roots))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each id `a` to the minimum id `b` in its set, excluding self-loops."""
        root_ids = self._ids[self._root]
        is_non_root = root_ids != self._ids
        return pa.record_batch(
            {"a": self._ids[is_non_root], "b": root_ids[is_non_root]}
        )


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    union_find = UnionFind(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    )
    union_find.join(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
    return union_find.links()


def _contract_partition(
    limit: int, by_upper_end: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in by_upper_end:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            star_edges = _build_star_edges(buffer)
            # The last id may have more edges in the next batch.
            carryover_mask = star_edges["a"].to_numpy() == batch["a"][-1].as_py()
            yield star_edges.filter(~carryover_mask)
            buffer = [star_edges.filter(carryover_mask).cast(batch.schema)]
    if buffer:
        yield _build_star_edges(buffer)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges while preserving components.

    Partitioning by the upper endpoint spreads each star across tasks, which avoids skew.
    """
    limit = int(
        edges.sparkSession.conf.get(
            MAX_EDGES_PER_TASK_SETTING, str(DEFAULT_MAX_EDGES_PER_TASK)
        )
    )
    oriented_edges = edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    by_upper_end = oriented_edges.repartition("a").sortWithinPartitions("a")
    return materialize(
        by_upper_end.mapInArrow(partial(_contract_partition, limit), EDGE_SCHEMA)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every upper endpoint has exactly one edge."""
    endpoints = edges.select(posexplode(array("b", "a")).alias("is_upper", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter("is_upper = 1 AND n > 1").isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each id `a` to its component's minimum id `b`, excluding self-loops."""
    scratch = RollingScratch()
    while True:
        with scratch.next():
            edges = _contract_edges(edges)
        if _is_star_forest(edges):
            return edges
        min_neighbors = edges.groupBy("a").min("b").toDF("b", "below")
        joined = splittable_join(edges, min_neighbors, "b", "left")
        edges = joined.select("a", coalesce("below", "b").alias("b"))
