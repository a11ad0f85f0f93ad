"""Language identification, including per-span labels for mixed-language texts.

A word's script determines its candidate languages, which are scored by naive Bayes over hashed
character n-grams. Viterbi decoding then finds the best label sequence, with a penalty for each
language switch. The model is trained on counts from all labelled rows, and its size depends only
on the number of languages.

Texts are scored in blocks that shrink as the number of languages grows, and long texts span
multiple blocks. Apart from the model itself, memory per task is therefore roughly constant.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from lateline.llm.batches import (
    broadcast_model,
    lengths_to_offsets,
    pack_binary,
    struct_array,
    iter_text_slices,
    text_udf,
    unpack_binary,
    with_struct_fields,
)
from lateline.llm.corpus import text_or_empty
from lateline.llm.viterbi import Trellis
from lateline.llm.words import GOLDEN_GAMMA, TokenizedTexts

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes 0.5 MB per language.
MAX_LANGUAGES = 256
SWITCH_PENALTY = 12.0

# Unicode ranges of the major scripts. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FA1F)],
}
_NO_LETTER, _OTHER_SCRIPT = 0, 1
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01

_GRAM_LENGTHS = (2, 3, 4)
_HASH_BITS = 18
_N_GRAMS = 1 << _HASH_BITS
# Probability mass spread uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.01
# Log-probabilities are fixed-point integers, so sums and ties do not depend on batching. This is
# the n-gram scale in units per nat; a word's score is the mean over the n-gram lengths.
_NGRAM_SCORE_SCALE = 1024
_UNITS_PER_NAT = _NGRAM_SCORE_SCALE * len(_GRAM_LENGTHS)
# Cap one word's evidence against a candidate, so a name or typo does not start a new span.
_MAX_EVIDENCE = 6 * _UNITS_PER_NAT
_EXCLUDED_SCORE = -1000 * _UNITS_PER_NAT

# Maximum piece size. Texts are split after whitespace if possible, else at any character boundary.
PIECE_BYTES = 16_384
_PIECE_PATTERN = re.compile(
    rb"(?s).{1,%d}(?:\Z|(?<=\s))|.{1,%d}(?![\x80-\xbf])" % ((PIECE_BYTES,) * 2)
)
# The approximate size of a block of pieces is this divided by max(number of languages, 8).
BLOCK_BYTES = 24 * 1024 * 1024

LANGUAGE_RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "lang_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
        ),
    }
)
_UNDETERMINED_RESULT = UNDETERMINED, 0.0, []


class _Lexicon:
    """A batch's distinct words, with letter counts (`letters`), `scripts` and hashed `grams`.

    `entries[w]` is the lexicon entry for word `w`. Each row of `grams` has one n-gram per character,
    `lengths[e]` in total for entry `e`. N-grams that cross an entry boundary are set to the
    sentinel `_N_GRAMS`.
    """

    def __init__(self, words: TokenizedTexts) -> None:
        boundaries = np.append(
            np.column_stack([words.starts, words.ends]), len(words.data)
        )
        tokens = pack_binary(words.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )
        encoded = tokens.dictionary_encode()
        self.entries = encoded.indices.to_numpy()

        lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        padded = "".join([f" {word} " for word in lowercased.to_pylist()])
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        self.lengths = pc.utf8_length(lowercased).to_numpy() + 2
        offsets = lengths_to_offsets(self.lengths)

        script_ids = self._scripts_up_to(code_points.max(initial=0))[code_points]
        self.letters = np.add.reduceat(
            script_ids != _NO_LETTER, offsets[:-1], dtype=np.int64
        )
        self.scripts = np.maximum.reduceat(script_ids, offsets[:-1])

        remaining = np.repeat(offsets[1:], self.lengths) - np.arange(len(code_points))
        hashes = np.zeros(len(code_points), np.uint64)
        self.grams = []
        for length in range(1, max(_GRAM_LENGTHS) + 1):
            hashes = (hashes + np.roll(code_points, 1 - length)) * GOLDEN_GAMMA
            if length in _GRAM_LENGTHS:
                buckets = (hashes >> (64 - _HASH_BITS)).view(np.int64)
                self.grams.append(np.where(remaining >= length, buckets, _N_GRAMS))

    @staticmethod
    def _scripts_up_to(max_code_point: int) -> np.ndarray:
        scripts = np.full(max_code_point + 1, _OTHER_SCRIPT, np.uint8)
        for script, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
            for low, high in ranges:
                scripts[low : high + 1] = script
        return scripts * np.strings.isalpha(
            np.arange(max_code_point + 1, dtype="<u4").view("<U1")
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities per language, and the candidate languages per script."""

    languages: list[str]
    log_probabilities: np.ndarray
    candidate_in_script: np.ndarray

    def scores(self, lexicon: _Lexicon) -> np.ndarray:
        """Return each entry's log-likelihood relative to its best language, one row per language.

        Only the candidate languages for an entry's script are looked up.
        """
        scores = np.full(
            (len(self.languages), len(lexicon.scripts)), _EXCLUDED_SCORE, np.int32
        )
        scores[:, lexicon.scripts == _NO_LETTER] = 0
        for script in np.setdiff1d(lexicon.scripts, _NO_LETTER):
            in_script = lexicon.scripts == script
            ngrams = np.compress(
                np.repeat(in_script, lexicon.lengths), lexicon.grams, axis=1
            )
            starts = lengths_to_offsets(lexicon.lengths[in_script])[:-1]
            candidates = np.flatnonzero(self.candidate_in_script[:, script])
            log_probs = (
                self.log_probabilities[lang_id].take(ngrams) for lang_id in candidates
            )
            sums = np.array(
                [np.add.reduceat(log_p.sum(0, np.int32), starts) for log_p in log_probs]
            )
            scores[np.ix_(candidates, in_script)] = np.maximum(
                sums - sums.max(0), -_MAX_EVIDENCE
            )
        return scores


class _TextPieces:
    """Texts split into `parts`, each with its source `text` index and `start` code point offset."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = unpack_binary(texts, np.uint8)
        oversized = np.flatnonzero(np.diff(offsets) > PIECE_BYTES)
        splits = [
            match.end()
            for i in oversized
            for match in _PIECE_PATTERN.finditer(data, *offsets[i : i + 2])
        ]
        boundaries = np.union1d(offsets, np.array(splits, np.int64))
        self.parts = pack_binary(data, boundaries).cast(pa.string())
        self.text = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        char_offsets = lengths_to_offsets(pc.utf8_length(self.parts).to_numpy())
        self.start = (
            char_offsets[:-1] - char_offsets[np.searchsorted(self.text, self.text)]
        )


class _ScoredBlock:
    """A block's words, each with a `text` index, a count of `letters` and a column of `scores`."""

    def __init__(self, pieces: _TextPieces, rows: slice, model: LanguageModel) -> None:
        self.words = TokenizedTexts(pieces.parts[rows])
        self._piece = np.repeat(np.arange(len(self.words.counts)), self.words.counts)
        self._piece_starts, self.text = (
            pieces.start[rows],
            pieces.text[rows][self._piece],
        )
        lexicon = _Lexicon(self.words)
        self.letters = lexicon.letters.astype(np.uint16)[lexicon.entries]
        self.scores = model.scores(lexicon).take(lexicon.entries, axis=1)

    def in_text(self, boundaries: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Convert the selected words' byte boundaries to code point offsets in their texts."""
        continuations = np.flatnonzero(self.words.data & 0xC0 == 0x80)
        byte_offsets = np.array(
            [self.words.text_starts[self._piece[mask]], boundaries[mask]]
        )
        piece_offsets, word_offsets = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return self._piece_starts[self._piece[mask]] + word_offsets - piece_offsets


def _count_features(by_language: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams and scripts per language in a partition. Script ids follow the n-gram ids."""
    parts = (
        (
            language,
            _TextPieces(batch["text"].filter(pc.equal(batch["lang"], language))).parts,
        )
        for batch in by_language
        for language in batch["lang"].unique().to_pylist()
    )
    for language, group in groupby(parts, itemgetter(0)):
        counts = np.zeros(_N_GRAMS + _N_SCRIPTS)
        for texts in (
            pieces[rows] for _, pieces in group for rows in iter_text_slices(pieces)
        ):
            lexicon = _Lexicon(TokenizedTexts(texts))
            word_counts = np.bincount(lexicon.entries) * (lexicon.letters > 0)
            weights = np.repeat(word_counts, lexicon.lengths)
            for ngrams in lexicon.grams:
                counts[:_N_GRAMS] += np.bincount(ngrams, weights, _N_GRAMS + 1)[:-1]
            counts[_N_GRAMS:] += np.bincount(lexicon.scripts, word_counts, _N_SCRIPTS)
        feature_ids = np.flatnonzero(counts)
        labels = pa.repeat(language, len(feature_ids))
        yield pa.record_batch(
            {"lang": labels, "feature": feature_ids, "n": counts[feature_ids]}
        )


def _build_language_profile(totals: pa.Table) -> pa.Table:
    """Build one language's model row from its feature counts."""
    counts = np.bincount(totals["feature"], totals["n"], _N_GRAMS + _N_SCRIPTS)
    ngram_freqs, script_freqs = (
        part / part.sum() for part in np.split(counts, [_N_GRAMS])
    )
    log_probs = np.append(
        np.log((1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _N_GRAMS), 0
    )
    return pa.table(
        {
            "lang": totals["lang"][:1],
            "grams": [
                np.rint(_NGRAM_SCORE_SCALE * log_probs).astype(np.int16).tobytes()
            ],
            "written_in": [(script_freqs >= _MIN_SCRIPT_SHARE).tobytes()],
        }
    )


def train_language_model(
    labelled: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Rows are not deduplicated. Raises `ValueError` if `lang` has more than `max_languages` values.
    """
    rows = labelled.filter(isnotnull("lang")).select(
        "lang", text_or_empty().alias("text")
    )
    if rows.select("lang").distinct().count() > max_languages:
        raise ValueError(f"`lang` has more than {max_languages} values")
    sorted_rows = rows.sortWithinPartitions("lang")
    partial_counts = sorted_rows.mapInArrow(
        _count_features, "lang string, feature long, n double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
    )
    profiles = totals.applyInArrow(
        _build_language_profile, "lang string, grams binary, written_in binary"
    )
    profiles = profiles.toArrow().sort_by("lang")
    uses_script = unpack_binary(profiles["written_in"], np.bool_)[0].reshape(
        -1, _N_SCRIPTS
    )
    return LanguageModel(
        profiles["lang"].to_pylist(),
        unpack_binary(profiles["grams"], np.int16)[0].reshape(-1, _N_GRAMS + 1),
        uses_script | ~uses_script.any(axis=0),
    )


def _identify_batch(
    model: LanguageModel, penalty: int, block_bytes: int, texts: pa.Array
) -> pa.Array:
    """Identify languages in two passes: decode the spans, then compute scores and offsets."""
    if not pc.any(pc.match_substring_regex(texts, r"[^\t-\r ]")).as_py():
        return pa.array([_UNDETERMINED_RESULT] * len(texts), LANGUAGE_RESULT_TYPE)
    pieces = _TextPieces(texts)
    n_languages = len(model.languages)
    score_block = lru_cache(maxsize=1)(lambda rows: _ScoredBlock(pieces, rows, model))

    def iter_blocks() -> Iterator[_ScoredBlock]:
        blocks = map(score_block, iter_text_slices(pieces.parts, block_bytes))
        return (block for block in blocks if len(block.text))

    trellis = Trellis(n_languages, penalty)
    word_letters = []
    n_words = np.zeros(len(texts), np.int64)
    for block in iter_blocks():
        trellis.extend(block.scores, block.text)
        word_letters.append(block.letters)
        n_words += np.bincount(block.text, minlength=len(texts))
    first_words, labels = trellis.runs()
    last_words = np.append(first_words[1:], n_words.sum()) - 1
    text_ids = np.searchsorted(lengths_to_offsets(n_words), first_words, "right") - 1
    letter_counts, evidence = np.zeros((2, n_languages, len(texts)), np.int64)
    run_letters = np.add.reduceat(
        np.concatenate(word_letters), first_words, dtype=np.int32
    )
    np.add.at(letter_counts, (labels, text_ids), run_letters)
    predictions = letter_counts.argmax(axis=0)
    total_letters = letter_counts.sum(axis=0)

    starts, ends, n_processed = [], [], 0
    for block in iter_blocks():
        word_ids = np.arange(n_processed, n_processed := n_processed + len(block.text))
        run_ids = np.searchsorted(first_words, word_ids, "right") - 1
        masked_scores = block.scores * (labels[run_ids] == predictions[block.text])
        text_starts = np.flatnonzero(np.diff(block.text, prepend=-1))
        evidence[:, block.text[text_starts]] += np.add.reduceat(
            masked_scores, text_starts, axis=1, dtype=np.int64
        )
        starts.append(
            block.in_text(block.words.starts, word_ids == first_words[run_ids])
        )
        ends.append(block.in_text(block.words.ends, word_ids == last_words[run_ids]))
    odds = np.exp((evidence - evidence.max(axis=0)) / _UNITS_PER_NAT)
    confidence = odds[predictions, np.arange(len(texts))] / odds.sum(axis=0)

    names = pa.array([*model.languages, UNDETERMINED])
    spans = struct_array(
        LANGUAGE_RESULT_TYPE["lang_spans"].type.value_type,
        *map(np.concatenate, (starts, ends)),
        names.take(np.where(total_letters[text_ids] > 0, labels, n_languages)),
    )
    return struct_array(
        LANGUAGE_RESULT_TYPE,
        names.take(np.where(total_letters > 0, predictions, n_languages)),
        confidence * letter_counts.max(axis=0) / np.maximum(total_letters, 1),
        pa.ListArray.from_arrays(
            np.searchsorted(first_words, lengths_to_offsets(n_words)), spans
        ),
    )


def identify_languages(
    model: LanguageModel, switch_penalty: float, texts: pa.Array
) -> pa.Array:
    """Return a `LANGUAGE_RESULT_TYPE` struct for each text. Texts must be non-null."""
    if not model.languages:
        return pa.array([_UNDETERMINED_RESULT] * len(texts), LANGUAGE_RESULT_TYPE)
    penalty = round(min(switch_penalty * _UNITS_PER_NAT, 2**30))
    block_bytes = max(BLOCK_BYTES // max(len(model.languages), 8), 1)
    # Batches smaller than a block are scored only once.
    batches = (
        texts[rows] for rows in iter_text_slices(texts, block_bytes * 3 // 4 + 1)
    )
    return pa.concat_arrays(
        [_identify_batch(model, penalty, block_bytes, batch) for batch in batches]
    )


def with_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `lang_pred`, its `score`, and `lang_spans` with `start`, `end` and `lang`.

    The prediction is the language covering the most letters, with ties broken alphabetically, and
    depends only on `text`. The score is that language's fraction of the letters times the
    probability that those words belong to it. The result is `und` with score 0 if the text is null
    or has no letters, or if the model has no languages. Long texts are not truncated; a run of more
    than `PIECE_BYTES` without whitespace counts as several words. Returns one row per input row,
    including duplicates, and overwrites existing columns with the same names.
    """
    broadcast = broadcast_model(docs.sparkSession, model)
    identify_udf = text_udf(
        lambda texts: identify_languages(broadcast.value, switch_penalty, texts),
        LANGUAGE_RESULT_TYPE,
    )
    return with_struct_fields(docs, identify_udf(text_or_empty()), LANGUAGE_RESULT_TYPE)
