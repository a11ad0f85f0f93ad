"""Apply BPE merges to batches of fragments, lowest rank first and leftmost on ties."""

import heapq
from itertools import pairwise

import numpy as np

from lateline.llm.batches import lengths_to_offsets

REMOVED_TOKEN_ID = -1
# Vectorized merging is quadratic in fragment length, so longer fragments use a heap instead.
_MAX_VECTORIZED_LENGTH = 128
# Fragments merged per batch, sized to keep their arrays in the CPU cache.
_FRAGMENT_BATCH_SIZE = 8192
_SLOT_BITS = 19


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    """Map each pair to a hash table slot using Fibonacci hashing."""
    hashes = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


class MergeTable:
    """A vocabulary's BPE merges, given in rank order as (left, right, merged) token ids."""

    def __init__(self, merges: list[tuple[int, int, int]]) -> None:
        left_ids, right_ids, self._merged = np.array(merges, np.int64).T
        self._pairs = left_ids << 32 | right_ids
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }

        # Each slot stores the lowest rank that hashes to it. Collisions fall back to binary search.
        slots, min_ranks, _, counts = np.unique_all(_hash_to_slots(self._pairs))
        self._rank_in_slot = np.full(
            1 << _SLOT_BITS, len(merges), np.min_scalar_type(len(merges))
        )
        self._rank_in_slot[slots] = min_ranks
        self._crowds_out = np.zeros(len(merges) + 1, bool)
        self._crowds_out[min_ranks] = counts > 1
        self._ordered_pairs, self._ordered_ranks = np.unique(
            self._pairs, return_index=True
        )

    def apply(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Merge within each fragment, in place. Each token is stored at its first byte's index."""
        for start in range(0, len(offsets) - 1, _FRAGMENT_BATCH_SIZE):
            batch_offsets = offsets[start : start + _FRAGMENT_BATCH_SIZE + 1]
            self._apply_at_once(
                ids[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
            )

    def _apply_at_once(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        self._in_lockstep(
            ids, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            ids[start:end] = self._with_heap(ids[start:end].tolist())

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids << 32 | right_ids
        no_merge_rank = len(self._pairs)
        ranks = self._rank_in_slot.take(_hash_to_slots(pairs)).astype(np.int64)
        collisions = np.flatnonzero(self._crowds_out.take(ranks))
        indices = self._ordered_pairs.searchsorted(pairs[collisions])
        ranks[collisions] = self._ordered_ranks.take(indices, mode="clip")
        return np.where(
            self._pairs.take(ranks, mode="clip") == pairs, ranks, no_merge_rank
        )

    def _in_lockstep(
        self, ids: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply one merge per pass to every active fragment; `positions` indexes their tokens."""
        no_merge_rank = len(self._pairs)
        ranks = self._ranks(ids[positions], ids[np.roll(positions, -1)])
        while len(positions):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = no_merge_rank
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < no_merge_rank
            rank, left = np.divmod(best[has_merge], 1 << 32)
            ids[positions[left]], ids[positions[left + 1]] = (
                self._merged[rank],
                REMOVED_TOKEN_ID,
            )

            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[left + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[has_merge] - 1
            left += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            changed = np.concatenate([left - 1, left])
            next_positions = positions.take(changed + 1, mode="wrap")
            ranks[changed] = self._ranks(ids[positions[changed]], ids[next_positions])

    def _with_heap(self, ids: list[int]) -> list[int]:
        ranks = self._rank_of
        heap = [
            (ranks[pair], i) for i, pair in enumerate(pairwise(ids)) if pair in ranks
        ]
        heapq.heapify(heap)
        ids.append(REMOVED_TOKEN_ID)
        prev_index = list(range(-1, len(ids)))
        next_index = list(range(1, len(ids) + 1))
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_index[left]
            if ranks.get((ids[left], ids[right])) == rank:
                ids[left], ids[right] = int(self._merged[rank]), REMOVED_TOKEN_ID
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for first, second in (prev_index[left], left), (left, next_index[left]):
                    if (pair := (ids[first], ids[second])) in ranks:
                        heapq.heappush(heap, (ranks[pair], first))
        return ids[:-1]
