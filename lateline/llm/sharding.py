"""Assign documents to balanced shards, with few reassignments when shards or documents are added.

Uses consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018). Each shard
has many virtual nodes on a hash ring. A document is assigned to the first node clockwise from its
hash whose shard is not full.

All documents in an arc (the range between two adjacent nodes) share a probe sequence. Overflow is
therefore computed from one count per arc, with the number of arcs fixed by the ring, and each
document only needs its rank within its arc.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from lateline.llm.corpus import deduplicate_by_id
from lateline.llm.words import mix64
from lateline.scaling.series import Series

VIRTUAL_NODES = 256
# Limits the size of the collected counts and the broadcast routing table, at one row per node.
MAX_RING_NODES = 1 << 20

_ROUTING_COLUMNS = ["arc", "first_rank", "last_rank", "shard", "first_slot"]


class HashRing:
    """A consistent hash ring: the sorted `positions` of virtual nodes and their `shards`."""

    def __init__(self, n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> None:
        if (
            min(n_shards, virtual_nodes) < 1
            or n_shards * virtual_nodes > MAX_RING_NODES
        ):
            raise ValueError(f"a ring has 1 to {MAX_RING_NODES} virtual nodes in all")
        shards, replicas = np.divmod(np.arange(n_shards * virtual_nodes), virtual_nodes)
        positions = mix64(shards << 32 | replicas).view(np.int64)
        order = np.argsort(positions)
        self.positions = positions[order]
        self.shards = shards[order].tolist()

    def arcs(self, positions: pa.Array) -> pa.Array:
        """Return the index of the first node at or after each position."""
        return pa.array(
            np.searchsorted(self.positions, positions) % len(self.positions)
        )

    def routes(
        self, arc_counts: dict[int, int], capacities: list[int]
    ) -> Iterator[tuple[int, ...]]:
        """Yield `_ROUTING_COLUMNS` rows that map each arc's 1-based rank ranges to shards.

        Every arc probes its own node before any probes the next, so overflow never displaces a
        document. Each row either exhausts an arc or fills a shard.
        """
        loads = [0] * len(capacities)
        pending, probe_offset = dict(sorted(arc_counts.items())), 0
        while pending:
            for arc, n_remaining in pending.items():
                shard = self.shards[(arc + probe_offset) % len(self.shards)]
                if n_to_assign := min(n_remaining, capacities[shard] - loads[shard]):
                    n_assigned = arc_counts[arc] - n_remaining
                    yield arc, n_assigned + 1, n_assigned + n_to_assign, shard, loads[
                        shard
                    ]
                    loads[shard] += n_to_assign
                    pending[arc] -= n_to_assign
            pending, probe_offset = {
                arc: n for arc, n in pending.items() if n
            }, probe_offset + 1


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return each shard's capacity: the mean load plus a `slack` fraction.

    With no slack, capacities differ by at most one.
    """
    if slack < 0:
        raise ValueError("the slack must not be negative")
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def with_shard(
    docs: DataFrame,
    n_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each document's `shard` and `slot`, a contiguous 0-based index within the shard.

    Assignment depends only on `doc_id`, so duplicate texts cause no skew. No shard exceeds its
    capacity from `compute_shard_capacities`; more `slack` means fewer documents overflow and risk
    later reassignment. Null and duplicate ids are handled by `deduplicate_by_id`. Existing `shard`
    and `slot` columns are replaced; other columns pass through, including nulls. With fewer
    documents than shards, some shards are empty.
    """
    ring = HashRing(n_shards, virtual_nodes)
    docs = deduplicate_by_id(docs)

    @arrow_udf("long")
    def lookup_arc(positions: pa.Array) -> pa.Array:
        return ring.arcs(positions)

    position = xxhash64("doc_id")
    keys = docs.select(
        "doc_id", position.alias("position"), lookup_arc(position).alias("arc")
    )
    arc_counts = dict(keys.groupBy("arc").count().collect())
    route_rows = ring.routes(
        arc_counts, compute_shard_capacities(sum(arc_counts.values()), n_shards, slack)
    )
    columns = np.array(list(route_rows), np.int64).reshape(-1, len(_ROUTING_COLUMNS)).T
    routes = docs.sparkSession.createDataFrame(
        pa.table(list(columns), _ROUTING_COLUMNS)
    )

    ranked = Series(["arc"], ["position", "doc_id"], lit(True)).with_number(
        keys, "rank"
    )
    assignments = (
        ranked.join(broadcast(routes), "arc")
        .filter("rank between first_rank and last_rank")
        .selectExpr(
            "doc_id", "int(shard) as shard", "first_slot + rank - first_rank as slot"
        )
    )
    return docs.drop("shard", "slot").join(assignments, "doc_id")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `with_shard` as a new table, partitioned by shard and sorted by slot.

    Multiple tasks write each shard, one slot range per task.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
