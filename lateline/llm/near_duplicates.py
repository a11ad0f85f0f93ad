"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute MinHash LSH bands and an odd sketch for each text, and deduplicate identical sets.
2. Filter candidates that share a band by their odd sketches. Merge the remaining pairs into
   clusters, so that a document belongs to one cluster regardless of how many bands it shares.
3. Reload only the clustered texts and link them by the exact similarity of their full sets.

Similar documents that are not duplicates, such as pages from one template, leave many components
in a large bucket or cluster. Comparing them all would take quadratic time, so such a bucket is
merged into a cluster whole, and such a cluster is split by prefix filtering on its rarest shingles.

Every final link is verified exactly. The false negative rate is about 1 in 100,000 for a pair at
the threshold, and far lower for more similar pairs. Shingles are compared by 64-bit hashes.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, lit

from lateline.llm.batches import pack_binary, text_udf, unpack_binary
from lateline.llm.components import UnionFind, find_connected_components
from lateline.llm.corpus import deduplicate_by_id, text_or_empty
from lateline.llm.odd_sketches import (
    SKETCH_TYPE,
    estimate_similarity,
    lowest_plausible_estimate,
    samples_per_band,
    build_shingle_sets,
    sketch_texts,
)
from lateline.llm.prefix_filter import find_candidate_edges
from lateline.llm.tiles import Comparison, connect_within_groups
from lateline.llm.words import is_duplicated
from lateline.scaling.joins import splittable_join
from lateline.storage.scratch import materialize, materialize_result

# Documents per block of a large bucket or cluster. Controls task size without affecting results.
DOCS_PER_BLOCK_SETTING = "spark.lateline.llm.documentsPerBlock"
DEFAULT_DOCS_PER_BLOCK = 500
# When comparing full sets, a document takes one slot in a block per this many shingles.
_SHINGLES_PER_PLACE = 1000
_MATRIX_CELLS = 1 << 22


def _link_by_sketch(
    threshold: float, rows: pa.Table, tiles: np.ndarray, forest: UnionFind
) -> None:
    """Link rows of a tile with similar sketches, one row offset at a time across all tiles."""
    sketches = unpack_binary(rows["odd_sketch"], np.uint64)[0].reshape(len(rows), -1)
    cutoff = lowest_plausible_estimate(threshold)
    tile_end = np.repeat(tiles[1:], np.diff(tiles))
    active = np.arange(len(rows))
    for offset in range(1, np.diff(tiles).max()):
        active = active[active + offset < tile_end[active]]
        unlinked = active[forest.apart(active, active + offset)]
        matches = unlinked[
            estimate_similarity(sketches[unlinked], sketches[unlinked + offset])
            >= cutoff
        ]
        forest.join(matches, matches + offset)


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of concatenated sets using incidence matrix products."""
    is_shared = is_duplicated(shingles)
    set_index = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    distinct, column = np.unique(shingles[is_shared], return_inverse=True)
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_width = _MATRIX_CELLS // len(sizes)
    for start in range(0, len(distinct), chunk_width):
        in_chunk = (column >= start) & (column < start + chunk_width)
        incidence = np.zeros(
            (len(sizes), min(chunk_width, len(distinct) - start)), np.float32
        )
        incidence[set_index[in_chunk], column[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _link_by_set(
    min_percent: int, rows: pa.Table, tiles: np.ndarray, forest: UnionFind
) -> None:
    shingles, offsets = unpack_binary(rows["shingles"], np.uint64)
    for start, end in pairwise(tiles):
        sizes = np.diff(offsets[start : end + 1])
        intersection = _count_shared_shingles(
            shingles[offsets[start] : offsets[end]], sizes
        )
        union = sizes[:, None] + sizes - intersection
        left, right = np.nonzero(np.triu(100 * intersection >= min_percent * union, 1))
        forest.join(start + left, start + right)


def _build_cluster_memberships(components: DataFrame, weights: DataFrame) -> DataFrame:
    """Convert the output of `find_connected_components` to weighted group memberships."""
    members = components.toDF("doc_id", "group")
    return members.union(members.select("group", "group").distinct()).join(
        weights, "doc_id"
    )


def _find_duplicate_classes(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    block_size = int(
        texts.sparkSession.conf.get(DOCS_PER_BLOCK_SETTING, str(DEFAULT_DOCS_PER_BLOCK))
    )
    threshold = min_percent / 100
    sketch_udf = text_udf(
        partial(sketch_texts, shingle_words, samples_per_band(threshold)), SKETCH_TYPE
    )
    shingles_udf = text_udf(
        lambda batch: pack_binary(*build_shingle_sets(batch, shingle_words)),
        pa.binary(),
    )

    sketches = materialize(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    min_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("a"))
    )
    deduped = materialize(
        sketches.join(min_ids, col("doc_id") == col("a"), "left_semi")
    )

    buckets = deduped.select(
        explode("bands").alias("group"), "doc_id", lit(1).alias("weight")
    )
    sketch_comparison = Comparison(
        load=lambda _: deduped.select("doc_id", "odd_sketch"),
        link=partial(_link_by_sketch, threshold),
        block_weight=block_size,
        link_scattered=lambda members, _: members.select(
            "piece", "main_piece"
        ).distinct(),
    )
    candidates = materialize_result(
        lambda: connect_within_groups(buckets, sketch_comparison)
    )
    link_by_set = partial(_link_by_set, min_percent)

    def load_shingle_sets(doc_ids: DataFrame) -> DataFrame:
        selected = texts.join(doc_ids.hint("shuffle_hash"), "doc_id", "left_semi")
        return materialize(
            selected.select("doc_id", shingles_udf("text").alias("shingles"))
        )

    def split_and_link(members: DataFrame, sets: DataFrame) -> DataFrame:
        member_sets = materialize(
            members.select("doc_id", "group", "weight").join(sets, "doc_id")
        )
        components = find_connected_components(
            find_candidate_edges(member_sets, min_percent)
        )
        comparison = Comparison(
            lambda _: member_sets.select(sets.columns), link_by_set, block_size
        )
        return connect_within_groups(
            _build_cluster_memberships(
                components, member_sets.select("doc_id", "weight")
            ),
            comparison,
        )

    weight = ceil(col("n_shingles") / _SHINGLES_PER_PLACE).alias("weight")
    clusters = _build_cluster_memberships(candidates, deduped.select("doc_id", weight))
    exact_comparison = Comparison(
        load_shingle_sets, link_by_set, block_size, split_and_link
    )
    confirmed = connect_within_groups(clusters, exact_comparison)

    members = splittable_join(
        sketches.drop("bands", "odd_sketch"), min_ids, "set_digest", "left"
    )
    members = members.withColumn("a", coalesce("a", "doc_id"))
    component = coalesce("b", "a")
    return splittable_join(members, confirmed, "a", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id`, and whether it is `kept` for its class.

    Two documents are linked if their Jaccard similarity is at least `min_percent` percent. A class
    is a connected component, identified by its minimum id. Null texts and texts without words have
    empty sets and form singleton classes. Null and duplicate ids are handled by
    `deduplicate_by_id`; other columns are ignored. Texts are never truncated. An empty corpus
    returns no rows.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).withColumn(
        "text", text_or_empty()
    )
    return materialize_result(
        lambda: _find_duplicate_classes(texts, shingle_words, min_percent)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the lowest-id document of each class from `near_duplicate_classes`, with all columns."""
    duplicates = near_duplicate_classes(docs, shingle_words, min_percent).filter(
        ~col("kept")
    )
    return deduplicate_by_id(docs).join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )
