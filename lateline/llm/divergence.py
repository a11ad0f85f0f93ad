"""Audit how term distributions differ between the sources of each language.

Tasks count terms with Arrow compute kernels and emit only partial counts. These are merged and
hash-partitioned by term into shards of bounded size. Each shard computes its contribution to all
pairwise source distances at once, which avoids generating a row per term and source pair.

A share is a term's smoothed frequency in integer parts per billion, so all sums are exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from lateline.llm.batches import iter_text_slices
from lateline.llm.corpus import text_or_empty
from lateline.scaling.groups import top_per_group
from lateline.scaling.joins import splittable_join, union_all
from lateline.storage.scratch import broadcast_if_small, materialize, materialize_result

# Terms are delimited by non-letter ASCII characters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 30
# Additive smoothing: added to every term's count in each source.
PSEUDO_COUNT = 5
TOP_TERMS = 50
FIXED_POINT_SCALE = 1_000_000_000

# Approximate shard and block sizes. A tile covers one term shard and two source blocks.
# Neither setting affects results.
TERMS_PER_SHARD_SETTING = "spark.lateline.llm.termsPerShard"
DEFAULT_TERMS_PER_SHARD = 8192
SOURCES_PER_BLOCK_SETTING = "spark.lateline.llm.sourcesPerBlock"
DEFAULT_SOURCES_PER_BLOCK = 128
# Bytes of text a task processes at a time, and partial count rows it buffers before merging them.
_SLICE_BYTES = 1024 * 1024
_HELD_COUNTS = 1_000_000

_GROUP_KEY = ["lang", "source"]
_TILE_KEY = ["lang", "shard", "low_block", "high_block"]
_COUNTS_SCHEMA = "lang string, source string, term string, n long, n_docs long"
_DISTANCES_SCHEMA = "lang string, source string, item string, value long"


def _sum_by_keys(rows: pa.Table, keys: list[str]) -> pa.Table:
    value_columns = [name for name in rows.column_names if name not in keys]
    sums = rows.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    return sums.rename_columns({f"{name}_sum": name for name in value_columns})


def _count_terms(docs: pa.RecordBatch) -> pa.Table:
    """Count a batch's terms as `_COUNTS_SCHEMA` rows, grouping strings by dictionary index."""
    term_lists = pc.split_pattern_regex(pc.ascii_lower(docs["text"]), SEPARATORS)
    encoded = {name: pc.dictionary_encode(docs[name]) for name in _GROUP_KEY}
    encoded["term"] = pc.dictionary_encode(pc.list_flatten(term_lists))
    occurrences = pa.table(
        {"doc": pc.list_parent_indices(term_lists), "term": encoded["term"].indices}
    )
    per_doc = occurrences.group_by(["doc", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    key_indices = {
        name: encoded[name].indices.take(per_doc["doc"]) for name in _GROUP_KEY
    }
    metrics = {"n": per_doc["count_all"], "n_docs": pa.repeat(1, len(per_doc))}
    sums = _sum_by_keys(
        pa.table({**key_indices, "term": per_doc["term"], **metrics}), list(encoded)
    )
    decoded_keys = {
        name: column.dictionary.take(sums[name]) for name, column in encoded.items()
    }
    counts = pa.table({**decoded_keys, **{name: sums[name] for name in metrics}})
    return counts.filter(pc.not_equal(counts["term"], ""))


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], _SLICE_BYTES)
    ):
        buffer.append(_count_terms(docs))
        if sum(map(len, buffer)) > _HELD_COUNTS:
            buffer = [_sum_by_keys(pa.concat_tables(buffer), [*_GROUP_KEY, "term"])]
            if len(buffer[0]) > _HELD_COUNTS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _sum_by_keys(
            pa.concat_tables(buffer), [*_GROUP_KEY, "term"]
        ).to_batches()
    # The worker outlives the task and would otherwise hold freed memory while the executor aggregates.
    buffer.clear()
    pa.default_memory_pool().release_unused()


def compute_term_counts(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Count occurrences `n` per `lang`, `source` and `term`.

    Only terms that appear in at least `min_documents` documents of the language are included.
    """
    texts = docs.select(
        *(text_or_empty(name).alias(name) for name in (*_GROUP_KEY, "text"))
    )
    partial_counts = materialize(
        texts.mapInArrow(_count_partition_terms, _COUNTS_SCHEMA)
    )
    doc_frequencies = partial_counts.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs")
    )
    vocabulary = broadcast_if_small(
        doc_frequencies.filter(col("n_docs") >= min_documents).drop("n_docs")
    )
    grouped = partial_counts.join(vocabulary, ["lang", "term"], "left_semi").groupBy(
        *_GROUP_KEY, "term"
    )
    return grouped.agg(F.sum("n").alias("n"))


def _smoothed_share(count: Column, total_column: str, pseudo_count: int) -> Column:
    """Compute a smoothed share, using decimals because the scaled count can overflow 64 bits."""
    numerator = (count + pseudo_count).cast("decimal(20, 0)") * FIXED_POINT_SCALE
    denominator = nullifzero(col(total_column) + pseudo_count * col("n_terms"))
    return 1 + call_function("div", numerator, denominator)


def _compute_shard_distances(rows: pa.Table) -> pa.Table:
    """Compute one shard's partial L1 distances for source pairs across two blocks or within one.

    Each source has a row with a null term that holds its default share for unseen terms.
    """
    sources = rows.filter(rows["term"].is_null())
    observed = rows.filter(rows["term"].is_valid())
    terms = pc.dictionary_encode(observed["term"].combine_chunks())
    shares = np.tile(
        sources["share"].fill_null(0).to_numpy()[:, None], len(terms.dictionary)
    )
    source_indices = pc.index_in(
        observed["source"], sources["source"].combine_chunks()
    ).to_numpy()
    shares[source_indices, terms.indices.to_numpy()] = observed["share"].to_numpy()

    block_ids = sources["block"].to_numpy()
    is_same_block = rows["low_block"][0] == rows["high_block"][0]
    pair_mask = np.triu((block_ids[:, None] != block_ids) | is_same_block, 1)
    distances = [
        np.abs(shares[mask] - vector).sum(axis=1)
        for vector, mask in zip(shares, pair_mask)
    ]
    left, right = (sources["source"].take(indices) for indices in np.nonzero(pair_mask))
    return pa.table(
        {
            "lang": pa.repeat(rows["lang"][0], len(left)),
            "source": pc.min_element_wise(left, right),
            "item": pc.max_element_wise(left, right),
            "value": np.concatenate(distances),
        }
    )


def _compute_source_distances(
    shares: DataFrame, default_shares: DataFrame
) -> DataFrame:
    """Compute the L1 distance `value` from each `source` to every other source `item` in its `lang`."""
    get_conf = default_shares.sparkSession.conf.get
    terms_per_shard = int(
        get_conf(TERMS_PER_SHARD_SETTING, str(DEFAULT_TERMS_PER_SHARD))
    )
    sources_per_block = int(
        get_conf(SOURCES_PER_BLOCK_SETTING, str(DEFAULT_SOURCES_PER_BLOCK))
    )
    n_shards = floor(col("n_terms") / terms_per_shard) + 1
    n_blocks = ceil(col("n_sources") / sources_per_block)

    observed = shares.withColumn("shard", pmod(xxhash64("term"), n_shards))
    defaults = default_shares.withColumn(
        "shard", explode(sequence(lit(0), n_shards - 1))
    )
    blocked = union_all([observed, defaults]).withColumn(
        "block", pmod(xxhash64("source"), n_blocks)
    )
    replicated = blocked.withColumn(
        "met", explode(sequence(lit(0), n_blocks - 1))
    ).withColumns(
        {"low_block": least("block", "met"), "high_block": greatest("block", "met")}
    )
    tiles = replicated.select(*_TILE_KEY, "block", "source", "term", "share").groupBy(
        *_TILE_KEY
    )
    partial_distances = tiles.applyInArrow(_compute_shard_distances, _DISTANCES_SCHEMA)
    distances = partial_distances.groupBy(*_GROUP_KEY, "item").agg(
        F.sum("value").alias("value")
    )
    reversed_pair = struct(col("item").alias("source"), col("source").alias("item"))
    return distances.select(
        "lang", inline(array(struct("source", "item"), reversed_pair)), "value"
    )


def _build_audit(
    docs: DataFrame, min_documents: int, pseudo_count: int, top_terms: int
) -> DataFrame:
    counts = materialize_result(lambda: compute_term_counts(docs, min_documents))
    lang_counts = materialize(
        counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    )
    source_keys = docs.select(*(text_or_empty(name).alias(name) for name in _GROUP_KEY))
    totals = (
        union_all([counts, source_keys])
        .groupBy(*_GROUP_KEY)
        .agg(F.sum("n").alias("total"))
    )
    totals = materialize(totals.fillna(0))
    by_lang = union_all([totals, lang_counts]).groupBy("lang")
    lang_stats = by_lang.agg(
        F.count("source").alias("n_sources"),
        F.count("term").alias("n_terms"),
        F.sum("total").alias("lang_total"),
    )
    source_stats = materialize(splittable_join(totals, lang_stats, "lang"))

    shares = splittable_join(counts, source_stats, _GROUP_KEY).withColumn(
        "share", _smoothed_share(col("n"), "total", pseudo_count)
    )
    default_shares = source_stats.withColumn(
        "share", _smoothed_share(lit(0), "total", pseudo_count)
    )
    excess = col("share") - _smoothed_share(col("lang_n"), "lang_total", pseudo_count)
    term_scores = splittable_join(shares, lang_counts, ["lang", "term"]).select(
        *_GROUP_KEY, col("term").alias("item"), excess.alias("value")
    )
    order_by = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy(*_GROUP_KEY).orderBy(*order_by))
    parts = {
        "pair": _compute_source_distances(shares, default_shares).withColumn(
            "rank", rank
        ),
        "term": top_per_group(
            term_scores.filter("value > 0"), _GROUP_KEY, order_by, top_terms, "rank"
        ),
    }
    return union_all(
        rows.select(*_GROUP_KEY, lit(part).alias("part"), "item", "value", "rank")
        for part, rows in parts.items()
    )


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    pseudo_count: int = PSEUDO_COUNT,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Report distances to other sources and overrepresented terms, per `lang` and `source`.

    A language's vocabulary is the V terms found in at least `min_documents` of its documents, after
    ASCII lowercasing. Given N occurrences of vocabulary terms, a term's share is
    1 + floor(FIXED_POINT_SCALE * (count + pseudo_count) / (N + pseudo_count * V)).

    When `part` is "pair", `item` is another source in the same language and `value` is the L1
    distance between their shares. When `part` is "term", `item` is one of the `top_terms` most
    overrepresented terms that occur in the source and `value` is its share minus the language-wide
    share. `rank` starts at 1 per source and part, ordered by descending value and then by item.

    Null text, language and source values are treated as empty strings. A source with no vocabulary
    terms has uniform shares, and a language with an empty vocabulary has distances of 0. Each row
    counts as a document, without deduplication or truncation. Other columns are ignored, and an
    empty corpus returns no rows.
    """
    if pseudo_count < 1:
        raise ValueError("the pseudo count must be at least 1")
    return materialize_result(
        lambda: _build_audit(docs, min_documents, pseudo_count, top_terms)
    )
