"""Tokenize batches of texts into flat word arrays, splitting on ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from lateline.llm.batches import enumerate_runs, unpack_binary

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Return a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking all occurrences of duplicate keys."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    match_idx = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    mask = np.zeros(len(keys), bool)
    mask[order[match_idx]] = mask[order[match_idx + 1]] = True
    return mask


class TokenizedTexts:
    """The words of a batch of non-null texts, indexed consecutively across the batch.

    Text `t` starts at byte `text_starts[t]` of `data` and is followed by a newline. It has
    `counts[t]` words, starting at index `firsts[t]`. Word `w` is `data[starts[w]:ends[w]]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = unpack_binary(texts, np.uint8)
        # Pad the last text with eight extra newlines so words can be read 8 bytes at a time.
        self.data = np.insert(data, np.append(offsets[1:], [len(data)] * 8), ord("\n"))
        self.text_starts = offsets + np.arange(len(offsets))
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        heads = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads) + lengths.astype(np.uint64) * GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        run_idx, block_idx = enumerate_runs((lengths[long_words] - 1) // 8)
        word_idx = long_words[run_idx]
        byte_offsets = 8 * (block_idx + 1)
        tail_masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        tails = uint64_view[self.starts[word_idx] + byte_offsets] & tail_masks
        np.add.at(hashes, word_idx, mix64(tails ^ mix64(byte_offsets)))
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `length`-word n-gram within a text."""
        text_idx, word_offsets = enumerate_runs(np.maximum(self.counts - length + 1, 0))
        return text_idx, self.firsts[text_idx] + word_offsets

    def hash_windows(self, first_words: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of the `length`-word n-gram starting at each given word index."""
        hashes = np.full(len(first_words), length, np.uint64)
        for offset in range(length):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset:][first_words]
        return mix64(hashes)
