from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from lateline.llm import queries
from lateline.llm.sharding import (
    HashRing,
    compute_shard_capacities,
    with_shard,
    write_shards,
)
from tests.llm.support import collect_column_by_id, make_corpus
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples


def reference_ring_assignment(positions, ring, capacities):
    """Assign keys to shards in rounds, with each unassigned key probing its next ring node."""
    nodes = ring.positions.tolist()
    pending = sorted(
        (bisect_left(nodes, position) % len(nodes), position, key)
        for key, position in positions
    )
    loads = Counter()
    for distance in range(len(nodes)):
        overflow = []
        for node, position, key in pending:
            shard = ring.shards[(node + distance) % len(nodes)]
            if loads[shard] < capacities[shard]:
                yield key, shard, loads[shard]
                loads[shard] += 1
            else:
                overflow.append((node, position, key))
        pending = overflow


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("n_docs", "slack"), [(3, 0), (1000, 0), (1000, 0.1)])
def test_shard_assignment_matches_reference(spark, n_docs, slack):
    docs_df = make_corpus(spark, ["a copy"] * n_docs)
    positions = collect_tuples(docs_df.select("doc_id", xxhash64("doc_id")))
    expected = reference_ring_assignment(
        positions, HashRing(7, 3), compute_shard_capacities(n_docs, 7, slack)
    )
    actual_df = with_shard(docs_df, 7, slack, virtual_nodes=3).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(actual_df, expected)


def test_adding_a_shard_reassigns_few_documents(spark):
    docs_df = make_corpus(spark, [""] * 20_000)
    before, after = (
        collect_column_by_id(with_shard(docs_df, n), "shard") for n in (20, 21)
    )
    assert sum(a != b for a, b in zip(before, after, strict=True)) < 2 * 20_000 / 21


def test_sample_documents_are_balanced_across_shards(spark, sample_dir, sample_texts):
    rows = collect_dicts(queries.shard_places(spark, sample_dir).orderBy("doc_id"))
    assert [row["size"] - 16 for row in rows] == [
        len(text.encode()) for text in sample_texts
    ]
    global_positions = sorted(row["slot"] * 40 + row["shard"] for row in rows)
    assert global_positions == list(range(len(rows)))


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        with_shard(make_corpus(spark, ["text"] * 90), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        shard_table = pq.read_table(tmp_path / f"shards/shard={shard}")
        assert shard_table["slot"].to_pylist() == list(range(30))
