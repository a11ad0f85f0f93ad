"""Batched Viterbi decoding with a constant penalty for switching labels.

An optimal path only switches away from the top-scoring label at that position. So instead of a
labels-by-items backpointer table, it is enough to store each item's best label and the index where
that label's run starts. Scores can therefore be streamed in blocks and then discarded.
"""

from itertools import pairwise

import numpy as np

from lateline.llm.batches import enumerate_runs, lengths_to_offsets


def _compute_path_deficits(
    scores: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
    initial_deficits: np.ndarray,
) -> np.ndarray:
    """Return the best path score for each label and item, relative to the item's best score."""
    sequence, step = enumerate_runs(lengths)
    # Use a time-major layout with the longest sequences first, so each step is a single slice.
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step_starts = lengths_to_offsets(np.bincount(step))
    packed_idx = step_starts[step] + rank[sequence]
    paths = np.empty_like(scores)
    paths[:, packed_idx] = scores

    deficits = np.zeros((len(scores), len(lengths)), scores.dtype)
    deficits[:, rank[0]] = initial_deficits
    for start, end in pairwise(step_starts.tolist()):
        prev_deficits = np.maximum(deficits[:, : end - start], -penalty)
        deficits = paths[:, start:end]
        deficits += prev_deficits
        deficits -= np.maximum.reduce(deficits)
    return paths.take(packed_idx, axis=1)


class Trellis:
    """Viterbi trellis that tracks the best paths through consecutive sequences.

    Ties are broken by ending each sequence on the lowest label and extending each label as far
    back as possible.
    """

    def __init__(self, n_labels: int, penalty: float) -> None:
        self._penalty = penalty
        self._n_items, self._sequence = 0, -1
        self._behind, self._since = np.zeros((2, n_labels), np.int32)
        self._leaders = []
        self._leaders_since = []
        self._firsts = []

    def extend(self, scores: np.ndarray, sequence_ids: np.ndarray) -> None:
        """Append a block of items, each with a column of scores and a sequence id."""
        is_start = np.diff(sequence_ids, prepend=self._sequence) != 0
        lengths = np.diff(np.union1d(np.flatnonzero(is_start), [0, len(is_start)]))
        deficits = _compute_path_deficits(
            scores, lengths, self._penalty, self._behind * ~is_start[0]
        )

        item_idx = np.arange(
            self._n_items, self._n_items + len(is_start), dtype=np.int32
        )
        is_new_run = is_start | (
            np.column_stack([self._behind, deficits[:, :-1]]) < -self._penalty
        )
        run_starts = np.maximum.accumulate(
            np.where(is_new_run, item_idx, self._since[:, None]), axis=1
        )
        best_labels = deficits.argmax(axis=0)
        self._leaders.append(best_labels.astype(np.min_scalar_type(len(scores))))
        self._leaders_since.append(run_starts[best_labels, item_idx - self._n_items])
        self._firsts.append(item_idx[is_start])
        self._behind, self._since = deficits[:, -1].copy(), run_starts[:, -1].copy()
        self._n_items, self._sequence = self._n_items + len(is_start), sequence_ids[-1]

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and label of each same-label run on each sequence's best path."""
        best_labels, run_starts, seq_starts = map(
            np.concatenate, (self._leaders, self._leaders_since, self._firsts)
        )
        last = np.append(seq_starts[1:], self._n_items) - 1
        run_ends = []
        while len(last):
            run_ends.append(last)
            unfinished = run_starts[last] > seq_starts
            seq_starts = seq_starts[unfinished]
            last = run_starts[last][unfinished] - 1
        run_ends = np.sort(np.concatenate(run_ends))
        return run_starts[run_ends], best_labels[run_ends]
