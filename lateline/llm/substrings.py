"""Deduplicate repeated passages across a corpus, keeping the first occurrence of each.

A difference cover modulo a period is a set of residues whose differences produce every residue.
For any two occurrences of a passage, some shift smaller than the period therefore aligns both with
cover positions, so it is enough to hash short anchors at those positions:

1. Find duplicate anchors at cover positions (4 of every 13 positions for a 20-word window).
2. Extend each duplicate anchor to all full windows containing it, and compare only those windows.

Both steps group by hash without generating pairs. Each task pre-aggregates, sending one occurrence
per hash and text slice for comparison and resolving the rest locally, so even a passage in a third
of all documents creates no hot key. Windows are considered equal if they match on both a 64-bit
hash and an independently hashed bucket.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, isnull, octet_length

from lateline.llm.batches import (
    pack_binary,
    struct_array,
    iter_text_slices,
    text_udf,
    unpack_binary,
    with_struct_fields,
)
from lateline.llm.corpus import deduplicate_by_id, text_or_empty
from lateline.llm.words import TokenizedTexts, is_duplicated, mix64

# Perfect difference sets by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would often match by chance, which adds work but does not affect results.
_MIN_ANCHOR_LENGTH = 8
# Approximate amount of text hashed into each bucket. One bucket is held in memory at a time.
_TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024

# Role bit flags: the occurrence represents its hash in the bucket; it is a known duplicate.
_COMPARED, _REPEAT = 1, 2
_PACKET_SCHEMA = (
    "bucket long, hashes binary, doc_ids binary, starts binary, roles binary"
)
_MATCH_PACKET_SCHEMA = "bucket long, doc_ids binary, starts binary"
_TRIM_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor sampling that guarantees any two equal windows of `window` words share an anchor."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> Self:
        """Return the sparsest cover that meets the minimum anchor length, defaulting to period 1."""
        if window < 1:
            raise ValueError("a window has at least one word")
        valid_periods = (
            period
            for period in DIFFERENCE_COVERS
            if window - period + 1 >= _MIN_ANCHOR_LENGTH
        )
        return cls(window, max(valid_periods, default=1))

    @property
    def anchor(self) -> int:
        """The anchor length in words."""
        return self.window - self.period + 1

    def anchors(
        self, words: TokenizedTexts, _batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each anchor."""
        text_idx, word_idx = words.windows(self.anchor)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        is_anchor = in_cover[(word_idx - words.firsts[text_idx]) % self.period]
        return text_idx[is_anchor], word_idx[is_anchor]

    def extensions(
        self, words: TokenizedTexts, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each window with an anchor in `starts`."""
        text_idx, word_idx = words.windows(self.window)
        prefix_counts = _cumulative_mark_counts(words, batch["starts"])
        has_anchor = prefix_counts[word_idx + self.period] > prefix_counts[word_idx]
        return text_idx[has_anchor], word_idx[has_anchor]


@dataclass(frozen=True)
class _DuplicateSearch:
    """A search for duplicate n-grams of `length` words among the candidates from `choose`."""

    choose: Callable[[TokenizedTexts, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    length: int
    hash_type: type
    includes_first: bool
    n_buckets: int

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return the `starts` of duplicate n-grams for each document that has any."""

        def compare(packets: pa.Table) -> pa.Table:
            return self._compare(packets)

        buckets = docs.mapInArrow(self._send, _PACKET_SCHEMA).groupBy("bucket")
        matches = buckets.applyInArrow(compare, _MATCH_PACKET_SCHEMA)
        return matches.groupBy("bucket").applyInArrow(
            _group_by_document, "doc_id long, starts array<int>"
        )

    def _judge(
        self, hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Assign role flags based only on duplicates among the given occurrences."""
        duplicate_idx = np.flatnonzero(is_duplicated(hashes))
        sorted_idx = duplicate_idx[
            np.lexsort(
                (starts[duplicate_idx], doc_ids[duplicate_idx], hashes[duplicate_idx])
            )
        ]
        roles = np.full(len(hashes), _COMPARED, np.uint8)
        if self.includes_first:
            roles[duplicate_idx] |= _REPEAT
        roles[sorted_idx[1:][hashes[sorted_idx[1:]] == hashes[sorted_idx[:-1]]]] = (
            _REPEAT
        )
        return roles

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield self._packets(batch[row_slice])

    def _packets(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"])
        text_idx, word_idx = self.choose(words, batch)
        doc_ids = batch["doc_id"].to_numpy()[text_idx]
        starts = (word_idx - words.firsts[text_idx]).astype(np.int32)
        hashes = words.hash_windows(word_idx, self.length)
        roles = self._judge(hashes, doc_ids, starts)

        # Locally resolved duplicates only pass through, so bucket them by document, not by hash.
        is_resolved = roles == _REPEAT
        prefix_sums = np.cumulative_sum(words.hashes, include_initial=True)
        bucket_keys = np.where(
            is_resolved,
            doc_ids.view(np.uint64),
            prefix_sums[word_idx + self.length] - prefix_sums[word_idx],
        )
        hashes = np.where(is_resolved, 0, hashes).astype(self.hash_type)
        return self._in_buckets(
            bucket_keys, hashes=hashes, doc_ids=doc_ids, starts=starts, roles=roles
        )

    def _in_buckets(self, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Hash-partition `columns` by `keys` and return one packed row per non-empty bucket."""
        bucket_ids = (mix64(keys) % self.n_buckets).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        buckets, offsets = np.unique(bucket_ids[order], return_index=True)
        offsets = np.append(offsets, len(order))
        packets = {
            name: pack_binary(values[order], offsets)
            for name, values in columns.items()
        }
        return pa.record_batch({"bucket": buckets.astype(np.int64), **packets})

    def _compare(self, packets: pa.Table) -> pa.Table:
        hashes, _ = unpack_binary(packets["hashes"], self.hash_type)
        doc_ids, _ = unpack_binary(packets["doc_ids"], np.int64)
        starts, _ = unpack_binary(packets["starts"], np.int32)
        roles = unpack_binary(packets["roles"], np.uint8)[0].copy()
        is_candidate = roles & _COMPARED > 0
        roles[is_candidate] |= self._judge(
            hashes[is_candidate], doc_ids[is_candidate], starts[is_candidate]
        )
        doc_ids = doc_ids[roles & _REPEAT > 0]
        starts = starts[roles & _REPEAT > 0]
        return pa.table(self._in_buckets(doc_ids, doc_ids=doc_ids, starts=starts))


def _group_by_document(packets: pa.Table) -> pa.Table:
    doc_ids, _ = unpack_binary(packets["doc_ids"], np.int64)
    starts, _ = unpack_binary(packets["starts"], np.int32)
    order = np.argsort(doc_ids)
    unique_doc_ids, offsets = np.unique(doc_ids[order], return_index=True)
    starts_per_doc = pa.ListArray.from_arrays(
        np.append(offsets, len(order)), starts[order]
    )
    return pa.table({"doc_id": unique_doc_ids, "starts": starts_per_doc})


def _cumulative_mark_counts(words: TokenizedTexts, starts: pa.Array) -> np.ndarray:
    """Count the positions in `starts` that precede each word, with the total as the last entry."""
    text_idx = np.repeat(
        np.arange(len(starts)), pc.list_value_length(starts).fill_null(0)
    )
    is_marked = np.zeros(len(words.starts), bool)
    is_marked[words.firsts[text_idx] + starts.flatten().to_numpy()] = True
    return np.cumulative_sum(is_marked, dtype=np.int32, include_initial=True)


def _trim(
    window: int, texts: pa.Array, starts: pa.Array, was_null: pa.Array
) -> pa.Array:
    words = TokenizedTexts(texts)
    prefix_counts = _cumulative_mark_counts(words, starts)
    is_removed = (
        prefix_counts[1:]
        > prefix_counts[np.maximum(np.arange(1, len(prefix_counts)) - window, 0)]
    )
    n_removed = np.diff(
        np.cumulative_sum(is_removed, include_initial=True)[words.firsts]
    )
    trimmed = [
        None if is_null else text
        for text, is_null in zip(texts.to_pylist(), was_null.to_pylist())
    ]
    for text_idx in np.flatnonzero(n_removed):
        word_slice = slice(words.firsts[text_idx], words.firsts[text_idx + 1])
        end = words.text_starts[text_idx + 1] - 1
        transitions = np.flatnonzero(
            np.diff(is_removed[word_slice], prepend=False, append=False)
        )
        boundaries = [
            words.text_starts[text_idx],
            *np.append(words.starts[word_slice], end)[transitions],
            end,
        ]
        trimmed[text_idx] = b"".join(
            words.data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        ).decode()
    return struct_array(_TRIM_RESULT_TYPE, trimmed, words.counts, n_removed)


def _with_repeated_windows(
    docs: DataFrame, window: int
) -> tuple[DataFrame, Column, Column]:
    """Join documents to the start positions of their duplicate windows.

    Return the joined DataFrame, the added column, and the trimmed text as a `_TRIM_RESULT_TYPE`.
    """
    cover = DifferenceCover.for_window(window)
    docs = deduplicate_by_id(docs)
    n_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET))
    text = text_or_empty().alias("text")

    # An anchor hash collision only adds windows to compare, so a 32-bit hash is enough.
    anchor_search = _DuplicateSearch(
        cover.anchors, cover.anchor, np.uint32, True, n_buckets
    )
    window_search = _DuplicateSearch(
        cover.extensions, window, np.uint64, False, n_buckets
    )
    anchors = anchor_search.repeats(docs.select("doc_id", text))
    candidate_docs = docs.select("doc_id", "text").join(anchors, "doc_id")
    duplicates = window_search.repeats(candidate_docs.select("doc_id", text, "starts"))

    starts = duplicates["starts"]
    trimmed = text_udf(partial(_trim, window), _TRIM_RESULT_TYPE)(
        text_or_empty(), starts, isnull("text")
    )
    return docs.join(duplicates, "doc_id", "left"), starts, trimmed


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove duplicate passages from `text`, adding `n_words` (before removal) and `n_removed`.

    A word and its trailing whitespace are removed if it is part of `window` consecutive words that
    also occur earlier, in a document with a smaller id or in the same document. Windows are matched
    against the original input. Null text stays null and has zero words; a later copy of an entire
    text loses all its words. Null and duplicate ids are handled by `deduplicate_by_id`; other
    columns pass through.
    """
    joined, starts, trimmed = _with_repeated_windows(docs, window)
    return with_struct_fields(joined, trimmed, _TRIM_RESULT_TYPE).drop(starts)


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Like `remove_repeated_passages`, but omit the counts and drop documents that lose all words."""
    joined, starts, trimmed = _with_repeated_windows(docs, window)
    retained = F.filter(
        array(trimmed),
        lambda result: (result["n_removed"] < result["n_words"])
        | (result["n_words"] == 0),
    )
    # A plain filter would be pushed down below the trim projection, evaluating the UDF twice.
    return joined.withColumn("text", explode(retained["text"])).drop(starts)
