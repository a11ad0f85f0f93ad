"""Split texts before whitespace so that a tokenizer processes each distinct chunk only once."""

import numpy as np
import pyarrow as pa

from lateline.llm.batches import pack_binary, unpack_binary

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def dictionary_encode_chunks(
    texts: pa.Array, space_bytes: bytes
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct chunks of non-null texts and the chunk indices for each text.

    Texts are split before any of `space_bytes`, except within a run of them or after other whitespace.
    """
    data, offsets = unpack_binary(texts, np.uint8)
    is_space = np.zeros(len(data), bool)
    for space in space_bytes:
        is_space |= data == space
    word_ends = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_ends] = ~np.isin(np.arange(256), _MULTIBYTE_SPACE_BYTES).take(
        data.take(word_ends - 2)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pack_binary(data, boundaries).dictionary_encode()
    indices = pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets), chunks.indices
    )
    return chunks.dictionary.cast(pa.string()), indices


def as_strings(chunks: pa.Array) -> list[str]:
    """Convert an Arrow string array to a Python list, faster than `to_pylist`."""
    return chunks.to_numpy(zero_copy_only=False).tolist()


def dictionary_encode_chunks_as_strings(
    texts: pa.Array, space_bytes: bytes
) -> tuple[list[str], pa.ListArray]:
    """Like `dictionary_encode_chunks`, but return the chunks as Python strings."""
    chunks, indices = dictionary_encode_chunks(texts, space_bytes)
    return as_strings(chunks), indices


def concat_by_indices(parts: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each list in `indices`, concatenate the referenced `parts` into one list."""
    selected = parts.take(indices.values)
    return pa.ListArray.from_arrays(
        selected.offsets.take(indices.offsets), selected.values
    )
