"""Shingle sets, MinHash LSH bands, and odd sketches for estimating Jaccard similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
that two sets share cancel in the XOR of their sketches, so all 512 bits are used to count the few
that differ, and the estimate is most accurate for highly similar sets.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lateline.llm.batches import lengths_to_offsets, pack_binary, struct_array
from lateline.llm.words import TokenizedTexts, mix64

N_PERMUTATIONS = 256
SKETCH_BITS = 512
# Maximum probability that two sets exactly at the threshold share no band.
MISS_PROBABILITY = 1e-5
# How many standard errors below the threshold an estimate must be to rule a candidate out.
_STANDARD_ERRORS = 6
# Sized so that a batch of shingles stays in the CPU cache across all permutations.
_SHINGLE_BATCH_SIZE = 1 << 16

SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "odd_sketch": pa.binary(),
    }
)


def build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the offsets between texts.

    ASCII letters are lowercased. A non-empty text with fewer than `length` words is one shingle.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    n_windows = np.maximum(words.counts - length + 1, 0)
    all_hashes = words.hash_windows(words.windows(length)[1], length)
    sets = []
    for i, hashes in enumerate(
        np.split(all_hashes, lengths_to_offsets(n_windows)[1:-1])
    ):
        if 0 < words.counts[i] < length:
            hashes = words.hash_windows(words.firsts[i : i + 1], words.counts[i])
        hashes.sort()
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return np.concatenate(sets), lengths_to_offsets([len(hashes) for hashes in sets])


def samples_per_band(threshold: float) -> int:
    """Return the largest band length that meets `MISS_PROBABILITY`, to minimize false positives."""
    for length in range(N_PERMUTATIONS, 0, -1):
        if (1 - threshold**length) ** (N_PERMUTATIONS // length) <= MISS_PROBABILITY:
            return length
    raise ValueError(
        f"{N_PERMUTATIONS} samples cannot find similarities as low as {threshold}"
    )


def lowest_plausible_estimate(threshold: float) -> float:
    """Return the estimated similarity below which a candidate pair is rejected."""
    return threshold - _STANDARD_ERRORS * math.sqrt(
        threshold * (1 - threshold) / N_PERMUTATIONS
    )


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity for each pair of sketches, given as rows of integers."""
    odd_bits = np.bitwise_count(left ^ right).sum(axis=1)
    n_differing = (
        -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * odd_bits / SKETCH_BITS, 1e-9))
    )
    return np.maximum(1 - n_differing / (2 * N_PERMUTATIONS), 0)


def _compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute 32-bit MinHash signatures, with `N_PERMUTATIONS` rows and one column per set."""
    multipliers = mix64(np.arange(N_PERMUTATIONS)).astype(np.uint32) | 1
    signatures = np.full((N_PERMUTATIONS, len(offsets) - 1), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        values = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
        batch_offsets = np.clip(offsets - start, 0, len(values))
        set_indices = np.flatnonzero(np.diff(batch_offsets))
        starts = batch_offsets[set_indices]
        minima = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[:, set_indices] = np.minimum(signatures[:, set_indices], minima)
    return signatures


def sketch_texts(shingle_words: int, band_length: int, texts: pa.Array) -> pa.Array:
    """Compute a `SKETCH_TYPE` struct for each text."""
    shingles, offsets = build_shingle_sets(texts, shingle_words)
    permutation_salts = np.arange(N_PERMUTATIONS, dtype=np.uint64)[:, None] << 32
    samples = mix64(_compute_minhashes(shingles, offsets) | permutation_salts).T

    n_texts = len(texts)
    n_bands = N_PERMUTATIONS // band_length
    band_samples = samples[:, : n_bands * band_length].reshape(
        n_texts, n_bands, band_length
    )
    bands = band_samples.sum(axis=2).ravel().view(np.int64)
    bit_indices = (samples % SKETCH_BITS).astype(np.int64) + np.arange(n_texts)[
        :, None
    ] * SKETCH_BITS
    parities = np.bincount(bit_indices.ravel(), minlength=n_texts * SKETCH_BITS) % 2
    row_offsets = np.arange(n_texts + 1, dtype=np.int32)
    return struct_array(
        SKETCH_TYPE,
        np.diff(offsets),
        [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, offsets[1:-1])
        ],
        pa.ListArray.from_arrays(row_offsets * n_bands, bands),
        pack_binary(np.packbits(parities), row_offsets * (SKETCH_BITS // 8)),
    )
