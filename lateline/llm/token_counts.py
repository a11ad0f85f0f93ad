"""Count tokens per text with a unigram vocabulary, without materializing the tokens.

Aho-Corasick finds all vocabulary pieces in a word. Viterbi runs over the matches and tracks only
the best score and its token count, so no backpointers or output tokens are stored. Each distinct
word is counted once, and no shuffle is needed.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from lateline.llm.batches import broadcast_model, lengths_to_offsets, text_udf
from lateline.llm.chunks import dictionary_encode_chunks_as_strings
from lateline.llm.corpus import text_or_empty

# SentencePiece's space marker, and its unknown-character penalty below the minimum piece score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


class UnigramCounter:
    """Unigram token counter that uses the normalizer, pieces and scores of a model file.

    Ties go to the path whose last piece starts earliest. With byte fallback, an unknown character
    counts as one token per UTF-8 byte; otherwise consecutive unknown characters count as one token.
    Scores are summed in double precision, as in the `tokenizers` library. Any SentencePiece model
    can supply the vocabulary, but BPE models tokenize by merges, so their counts may differ.
    """

    def __init__(self, serialized_model: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized_model)
        if any(piece.type == piece.USER_DEFINED for piece in model.pieces):
            raise ValueError("user-defined pieces are not supported")
        self._serialized = serialized_model
        normal_pieces = (piece for piece in model.pieces if piece.type == piece.NORMAL)
        self._scores = {
            p.piece.replace(_SPACE_MARKER, " "): p.score for p in normal_pieces
        }
        self._characters = {piece for piece in self._scores if len(piece) == 1}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = model.trainer_spec.byte_fallback
        self._words_are_independent = " " in self._scores and not any(
            " " in piece.lstrip(" ") for piece in self._scores
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score, True))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _remembering(self) -> Callable[[str], int]:
        return lru_cache(_WORD_CACHE_SIZE)(self._viterbi)

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, longest first, so a strict comparison breaks ties.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknown = (1, self._unknown_score, False)
            oov_matches = [
                (i, unknown)
                for i, char in enumerate(text)
                if char not in self._characters
            ]
            matches = sorted([*matches, *oov_matches], key=lambda match: match[0])

        best = [0.0] + [-math.inf] * len(text)
        counts = [0] * len(best)
        ends_known = [True] * len(best)
        for last, (length, score, known) in matches:
            end = last + 1
            score += best[end - length]
            if score > best[end]:
                if known:
                    added = 1
                else:
                    added = (
                        len(text[last].encode())
                        if self._byte_fallback
                        else ends_known[last]
                    )
                best[end], counts[end], ends_known[end] = (
                    score,
                    counts[end - length] + added,
                    known,
                )
        return counts[-1]

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each non-null text, excluding BOS and EOS tokens."""
        normalized = [
            self._normalizer.normalize(t).replace(_SPACE_MARKER, " ")
            for t in texts.to_pylist()
        ]
        if not self._words_are_independent:
            return pa.array(map(self._viterbi, normalized), pa.int64())
        words, word_ids = dictionary_encode_chunks_as_strings(
            pa.array(normalized, pa.string()), b" "
        )
        counts = [
            (
                self._remembering(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._viterbi(word)
            )
            for word in words
        ]
        cumulative_counts = lengths_to_offsets(
            np.array(counts, np.int64)[word_ids.values]
        )
        return pa.array(np.diff(cumulative_counts[word_ids.offsets]))


def with_token_count(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `n_tokens`, the `UnigramCounter` token count of the full text.

    Null or empty texts get 0. Each input row yields one output row, regardless of its other columns.
    """
    counter = broadcast_model(
        docs.sparkSession, UnigramCounter(Path(model_path).read_bytes())
    )
    count_udf = text_udf(lambda texts: counter.value.count(texts), pa.int64())
    return docs.withColumn("n_tokens", count_udf(text_or_empty()))


def aggregate_token_counts(
    token_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count documents and tokens per group in `with_token_count` output, including null groups."""
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
