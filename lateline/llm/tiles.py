"""Find connected components within groups of documents without enumerating all pairs.

Each group is hash-partitioned into blocks of bounded weight, and a tile is a pair of blocks. A task
compares the documents in a tile and emits only a spanning forest. The first pass compares adjacent
blocks, which takes linear work and resolves small groups as well as large groups of
near-duplicates. If a large group still has multiple components, a second pass compares documents
outside the largest component against every block, so no connection is missed. This is also linear
as long as those documents fit in a few blocks. Otherwise the group is considered scattered, and the
caller may supply a cheaper strategy.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lateline.llm.components import EDGE_SCHEMA, UnionFind, find_connected_components
from lateline.scaling.joins import splittable_join
from lateline.storage.scratch import materialize

_TILE_KEY = ["group", "low_block", "high_block"]
_SMALL_GROUP_BLOCKS = 2


@dataclass(frozen=True)
class Comparison:
    """A strategy for comparing documents.

    `load` returns `doc_id` and the columns to compare for at least the ids in its input. `link`
    receives the rows of one or more tiles and the tile offsets, and unions similar rows in the
    forest. `link_scattered` receives the members of scattered groups, each with its component
    (`piece`) and the group's largest component (`main_piece`), plus the output of `load`. It
    returns edges to use in place of the tiled comparison.
    """

    load: Callable[[DataFrame], DataFrame]
    link: Callable[[pa.Table, np.ndarray, UnionFind], None]
    block_weight: int
    link_scattered: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def _tile_offsets(table: pa.Table) -> np.ndarray:
    key_changed = np.any(
        [np.diff(table[key].to_numpy()) != 0 for key in _TILE_KEY], axis=0
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(table)]])


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_tile_start = int(_tile_offsets(table)[-2])
        pending_batches = table[last_tile_start:].to_batches()
        if last_tile_start:
            yield table[:last_tile_start]
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _build_spanning_forests(
    link: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _iter_complete_tiles(batches):
        forest = UnionFind(table["piece"].to_numpy())
        link(table, _tile_offsets(table), forest)
        yield forest.links()


def _compute_tile_edges(
    members: DataFrame, paired_blocks: Column, features: DataFrame, link: Callable
) -> DataFrame:
    """Return edges between components, comparing each member's `block` with its `paired_blocks`."""
    replicated = members.join(features, "doc_id").withColumn(
        "other", explode(paired_blocks)
    )
    tiles = replicated.select(
        "group",
        least("block", "other").alias("low_block"),
        greatest("block", "other").alias("high_block"),
        "piece",
        *features.drop("doc_id").columns,
    )
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    return sorted_tiles.mapInArrow(partial(_build_spanning_forests, link), EDGE_SCHEMA)


def connect_within_groups(memberships: DataFrame, comparison: Comparison) -> DataFrame:
    """Map each document `a` to the smallest id `b` in its component of the similarity graph.

    `memberships` has columns `group`, `doc_id` and `weight`. Only documents that share a group are
    compared, but a document may belong to many groups, so components can span groups.
    """

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / comparison.block_weight)

    def assign_block(n_blocks_col: str) -> Column:
        return pmod(xxhash64("doc_id", "group"), n_blocks_col)

    block = col("block")
    n_blocks = col("n_blocks")
    group_sizes = memberships.groupBy("group").agg(
        count("*").alias("n_members"), count_blocks(F.sum("weight")).alias("n_blocks")
    )
    multi_member_groups = group_sizes.filter("n_members > 1").drop("n_members")
    members = materialize(splittable_join(memberships, multi_member_groups, "group"))
    features = comparison.load(members.select("doc_id"))

    assignments = members.withColumns(
        {"block": assign_block("n_blocks"), "piece": col("doc_id")}
    )
    last_block = greatest(n_blocks - 1, lit(1))
    adjacent_blocks = F.filter(
        array(block - 1, block + 1), lambda block_id: block_id.between(0, last_block)
    )
    edges = find_connected_components(
        _compute_tile_edges(assignments, adjacent_blocks, features, comparison.link)
    )

    large_group_members = members.filter(n_blocks > 2)
    if large_group_members.isEmpty():
        return edges
    large_group_members = large_group_members.join(
        edges.toDF("doc_id", "least"), "doc_id", "left"
    ).withColumn("piece", coalesce("least", "doc_id"))
    component_weights = large_group_members.groupBy("group", "piece").agg(
        F.sum("weight").alias("weight")
    )
    unresolved_groups = materialize(
        component_weights.groupBy("group")
        .agg(
            max_by("piece", "weight").alias("main_piece"),
            count_blocks(F.max("weight")).alias("n_main"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("n_rest"),
        )
        .filter("n_rest > 0")
    )
    if unresolved_groups.isEmpty():
        return edges

    in_main_component = col("piece") == col("main_piece")
    n_rest = col("n_rest")
    scattered_groups = unresolved_groups.filter(n_rest > _SMALL_GROUP_BLOCKS)
    if comparison.link_scattered and not scattered_groups.isEmpty():
        scattered_members = splittable_join(
            large_group_members, scattered_groups, "group"
        )
        edges = edges.union(comparison.link_scattered(scattered_members, features))
        unresolved_groups = unresolved_groups.filter(n_rest <= _SMALL_GROUP_BLOCKS)
    assignments = splittable_join(
        large_group_members, unresolved_groups, "group"
    ).withColumn(
        "block",
        when(in_main_component, n_rest + assign_block("n_main")).otherwise(
            assign_block("n_rest")
        ),
    )
    n_paired_blocks = when(in_main_component, n_rest).otherwise(n_rest + col("n_main"))
    paired_blocks = array_remove(sequence(lit(0), n_paired_blocks - 1), block)
    return find_connected_components(
        edges.union(
            _compute_tile_edges(assignments, paired_blocks, features, comparison.link)
        )
    )
