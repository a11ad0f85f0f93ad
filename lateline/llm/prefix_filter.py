"""Split clusters of similar documents by prefix filtering, without losing any matching pair.

This targets clusters where most pairs fall below the threshold, such as pages from one template.
Each set's shingles are sorted by ascending document frequency within the cluster. The overlap of
two sets is bounded by the shingles remaining in either at their first shared shingle, so for a
match that shingle must be in both prefixes (Xiao et al., 2008). Template shingles sort last, so
they generate no candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, row_number, struct

from lateline.llm.batches import unpack_binary
from lateline.llm.words import mix64
from lateline.scaling.joins import splittable_join
from lateline.storage.scratch import materialize_result

# Maximum document frequency at which a shingle is self-joined. Does not affect final results.
FEW_HOLDERS = 64
_SET_BATCH_SIZE = 256


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and shingle, salting the shingle hash by group."""
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(_SET_BATCH_SIZE):
            shingles, offsets = unpack_binary(chunk["shingles"], np.uint64)
            doc_ids, groups = (chunk[name].to_numpy() for name in ("doc_id", "group"))
            salted = shingles ^ np.repeat(mix64(groups), np.diff(offsets))
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(doc_ids, np.diff(offsets)),
                    "shingle": salted.view(np.int64),
                }
            )


def _get_prefix_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's shared shingles whose remaining count, `left`, still allows a match."""
    postings = sets.mapInArrow(_explode_shingles, "doc_id long, shingle long")
    shared = (
        postings.groupBy("shingle")
        .agg(count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("n_holders"), "shingle"
    )
    ranked = splittable_join(postings, shared, "shingle").withColumn(
        "left", row_number().over(frequency_window).cast("long")
    )
    with_size = ranked.join(
        sets.selectExpr("doc_id", "length(shingles) div 8 size"), "doc_id"
    )
    return with_size.filter(100 * col("left") >= min_percent * col("size"))


def find_candidate_edges(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return edges `a`, `b` that connect all matching sets in a group, directly or transitively.

    Sets match if their Jaccard similarity is at least `min_percent` percent. `sets` has `group`,
    `doc_id` and the packed `shingles`. Each set produces at most `FEW_HOLDERS` rows per shingle,
    regardless of group size.
    """

    def meets_threshold(overlap: Column, other_size: str) -> Column:
        return (100 + min_percent) * overlap >= min_percent * (
            col("size") + col(other_size)
        )

    prefixes = materialize_result(lambda: _get_prefix_shingles(sets, min_percent))
    is_rare = col("n_holders") <= FEW_HOLDERS

    # A pair's overlap is at most its shared rare prefix shingles plus the longer remaining suffix.
    suffix_size = F.min("left").over(Window.partitionBy("doc_id")) - 1
    rare = prefixes.filter(is_rare).select(
        "shingle", "doc_id", "size", suffix_size.alias("beyond")
    )
    matches = rare.join(
        rare.toDF("shingle", "b", "b_size", "b_beyond"), "shingle"
    ).filter("doc_id > b")
    max_overlap = count("*") + F.max(greatest("beyond", "b_beyond"))
    pairs = matches.groupBy("doc_id", "size", "b", "b_size").agg(
        max_overlap.alias("most")
    )
    pairs = pairs.filter(meets_threshold(least("most", "size", "b_size"), "b_size"))

    # Link sets sharing a frequent shingle to a hub: the smallest that could be a match's smaller set.
    frequent = prefixes.filter(~is_rare)
    smallest = F.min(struct("size", "doc_id")).alias("hub")
    hubs = (
        frequent.filter(meets_threshold(col("left"), "size"))
        .groupBy("shingle")
        .agg(smallest)
    )
    hub_edges = splittable_join(frequent, hubs, "shingle").filter(
        meets_threshold(col("left"), "hub.size")
    )
    edges = pairs.select("doc_id", "b").union(
        hub_edges.select("doc_id", "hub.doc_id").distinct()
    )
    return edges.toDF("a", "b")
