"""Pack documents into training sequences so that similar documents share a context.

Each document's token counts are reduced to a few dimensions by a hash-based random projection.
Documents are range-sorted by the Hilbert index of that point, concatenated and split into
sequences, so only the last sequence needs padding. The sort shuffles only ids and lengths; the
tokens are shuffled once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from lateline.llm.batches import (
    broadcast_model,
    enumerate_runs,
    lengths_to_offsets,
    pack_binary,
    struct_array,
    text_udf,
    unpack_binary,
)
from lateline.llm.bpe import BpeTokenizer
from lateline.llm.corpus import deduplicate_by_id, text_or_empty
from lateline.llm.hilbert import hilbert_keys
from lateline.llm.words import mix64
from lateline.scaling.series import Series
from lateline.storage.scratch import materialize

DIMENSIONS = 7
BITS_PER_DIMENSION = 9

_TOKENIZED_TYPE = pa.struct(
    {"curve_key": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()}
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)


def compute_curve_keys(documents: list[np.ndarray], vocab_size: int) -> np.ndarray:
    """Compute each document's Hilbert key from its normalized projection of sqrt token counts."""
    hashes = mix64(np.arange(vocab_size * DIMENSIONS)).view(np.int64)
    projection = hashes.reshape(vocab_size, DIMENSIONS) / 2.0**63
    points = np.empty((len(documents), DIMENSIONS))
    for point, ids in zip(points, documents):
        unique_ids, counts = np.unique(ids, return_counts=True)
        point[:] = np.sqrt(counts) @ projection.take(unique_ids, axis=0)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    n_bins = 1 << BITS_PER_DIMENSION
    return hilbert_keys(
        np.clip((unit_vectors + 1) / 2 * n_bins, 0, n_bins - 1), BITS_PER_DIMENSION
    )


def _tokenize(
    tokenizer: Broadcast, end_id: int, id_type: np.dtype, texts: pa.Array
) -> pa.Array:
    encoded = tokenizer.value.encode(texts)
    ids = np.insert(encoded.values.to_numpy(), encoded.offsets[1:], end_id)
    offsets = encoded.offsets.to_numpy() + np.arange(len(texts) + 1)
    keys = compute_curve_keys(
        np.split(ids, offsets[1:-1]), max(tokenizer.value.n_ids, end_id + 1)
    )
    return struct_array(
        _TOKENIZED_TYPE,
        keys,
        np.diff(offsets),
        pack_binary(ids.astype(id_type), offsets),
    )


def _split_into_pieces(
    size: int, id_type: np.dtype, placed: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in placed:
        doc_lengths = batch["doc_tokens"].to_numpy()
        doc_ends = batch["end"].to_numpy()
        doc_starts = doc_ends - doc_lengths
        doc_index, piece_index = enumerate_runs(
            (doc_ends - 1) // size - doc_starts // size + 1
        )
        sequence_id = doc_starts[doc_index] // size + piece_index
        piece_start = np.maximum(doc_starts[doc_index], sequence_id * size)
        length = np.minimum(doc_ends[doc_index], (sequence_id + 1) * size) - piece_start
        ids, _ = unpack_binary(batch["ids"], id_type)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "start": piece_start - doc_starts[doc_index],
                "length": length,
                "doc_tokens": doc_lengths[doc_index],
                "sequence_id": sequence_id,
                "offset": piece_start % size,
                "curve_key": batch["curve_key"].take(doc_index),
                "ids": pack_binary(ids.astype("<u4"), lengths_to_offsets(length)),
            }
        )


def pack_by_hilbert_order(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    A document is encoded as its token ids followed by `end_id`, so a null or empty text yields only
    that id. A piece stores `length` token ids from position `start` in `ids`, as little-endian
    32-bit integers, and begins at `offset` in sequence `sequence_id`. Ties on `curve_key` are
    broken by `doc_id`, and the result does not depend on partitioning. Null and duplicate ids are
    handled by `deduplicate_by_id`; other columns are ignored. Documents of any length are split
    into as many pieces as needed. An empty corpus produces no sequences.
    """
    tokenizer = BpeTokenizer(tokenizer_path)
    id_type = np.min_scalar_type(max(tokenizer.n_ids, end_id))
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)
    tokenize_udf = text_udf(
        partial(_tokenize, tokenizer_bc, end_id, id_type), _TOKENIZED_TYPE
    )
    tokenized = materialize(
        deduplicate_by_id(docs.select("doc_id", "text"))
        .select("doc_id", tokenize_udf(text_or_empty()).alias("document"))
        .select("doc_id", "document.*")
    )
    hilbert_order = Series(keys=[], order=["curve_key", "doc_id"], crowded=lit(True))
    end_offsets = hilbert_order.with_running(
        tokenized.drop("ids"), "end", F.sum, "doc_tokens"
    )
    positioned = tokenized.join(
        end_offsets.select("doc_id", "end").hint("shuffle_hash"), "doc_id"
    )
    return positioned.mapInArrow(
        partial(_split_into_pieces, sequence_length, id_type), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded `ids`, plus document ids and offsets for masking."""
    ordered = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(4, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            rpad(concatenated_ids, 4 * sequence_length, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
