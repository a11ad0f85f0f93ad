"""Filter out documents that are statistical outliers for their language and source.

Two base rules reject texts that are too short or mostly repetition. For the rest, six log-scaled
features are compared with a minimum covariance determinant (MCD) estimate for their group. The
estimate is robust, so outliers cannot mask themselves by inflating the covariance. Fitting per
group avoids penalizing what is typical of a source, such as digits in a source of tables.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    log,
    posexplode,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from lateline.llm.batches import struct_array, text_udf, with_struct_fields
from lateline.llm.corpus import text_or_empty
from lateline.llm.mcd import fit_mcd, squared_distance
from lateline.llm.words import TokenizedTexts, is_duplicated, mix64
from lateline.scaling.groups import first_per_group
from lateline.scaling.joins import splittable_join
from lateline.storage.scratch import materialize, materialize_result

GROUP_BY = ("lang", "source")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
# Maximum length of a short word in bytes, and the lookback in words for repeats (`n_echoes`).
SHORT_WORD_LENGTH = 3
RECENT_WORD_WINDOW = 16
# In standard deviations. 5 would suffice for a normal distribution, but the features of short texts
# have several times the spread of those of the long texts that make up the MCD support.
MAX_DISTANCE = 9.0
# Minimum number of distinct vectors per feature required to fit an estimate.
VECTORS_PER_DIMENSION = 10

# The bytes counted for each statistic. The last entry holds the UTF-8 continuation bytes.
_COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_marks": b".,;:!?",
    "n_continuations": bytes(range(0x80, 0xC0)),
}
STATISTICS_TYPE = pa.struct(
    dict.fromkeys(
        ["n_words", "word_chars", "n_symbols", "n_marks", "n_lines", "n_dup_lines"]
        + ["n_repeat_words", "n_short_words", "n_echoes", "n_numbers", "n_capitalized"],
        pa.int64(),
    )
)

# Counts to convert to per-word rates. Sparse counts are added to common ones, because a feature
# that is 0 in most texts has no variance to estimate.
_RATE_EXPRESSIONS = [
    "word_chars",
    "n_capitalized",
    "n_marks + n_symbols + n_numbers",
    "n_lines - n_dup_lines",
    "n_short_words",
    "n_echoes",
]
# Added to each rate before the log transform, so that a count of 0 is not an outlier.
_RATE_SMOOTHING = 0.02
DIMENSIONS = len(_RATE_EXPRESSIONS)


def _count_byte_classes(words: TokenizedTexts) -> np.ndarray:
    """Return one row per entry of `_COUNTED_BYTES`, with its count in each text."""
    class_lookup = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_COUNTED_BYTES.values(), 1):
        class_lookup[list(byte_values)] = class_id
    classes = np.frombuffer(words.data.tobytes().translate(class_lookup), np.uint8)
    positions = np.flatnonzero(classes != 0)
    classes = classes[positions]
    matches = (
        positions[classes == class_id] for class_id in range(1, len(_COUNTED_BYTES) + 1)
    )
    return np.diff([np.searchsorted(indices, words.text_starts) for indices in matches])


def _flag_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_index, starts = words.windows(REPEAT_WINDOW)
    salts = mix64(np.arange(len(words.counts)))
    repeated = starts[
        is_duplicated(words.hash_windows(starts, REPEAT_WINDOW) + salts[text_index])
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeated[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated


def _flag_recently_seen_words(words: TokenizedTexts) -> np.ndarray:
    salted = words.hashes + np.repeat(mix64(np.arange(len(words.counts))), words.counts)
    seen_recently = np.zeros(len(salted), bool)
    for lag in range(1, RECENT_WORD_WINDOW + 1):
        seen_recently[lag:] |= salted[lag:] == salted[:-lag]
    return seen_recently


def _flag_words_with_byte_range(
    words: TokenizedTexts, min_char: str, max_char: str
) -> np.ndarray:
    positions = np.flatnonzero(
        (words.data >= ord(min_char)) & (words.data <= ord(max_char))
    )
    has_match = np.zeros(len(words.starts), bool)
    has_match[np.searchsorted(words.ends, positions, "right")] = True
    return has_match


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    *byte_counts, continuations = _count_byte_classes(words)
    word_bytes = np.cumulative_sum(words.ends - words.starts, include_initial=True)
    word_chars = np.diff(word_bytes[words.firsts]) - continuations
    line_counts = np.array(
        [_count_lines(text) for text in texts.cast(pa.binary()).to_pylist()]
    )
    is_short = words.ends - words.starts <= SHORT_WORD_LENGTH
    masks = _flag_repeated_words(words), is_short, _flag_recently_seen_words(words)
    masks += _flag_words_with_byte_range(words, "0", "9"), _flag_words_with_byte_range(
        words, "A", "Z"
    )
    mask_counts = (
        np.diff(np.searchsorted(np.flatnonzero(mask), words.firsts)) for mask in masks
    )
    return struct_array(
        STATISTICS_TYPE,
        words.counts,
        word_chars,
        *byte_counts,
        *line_counts.T,
        *mask_counts
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS_TYPE` fields (all 0 for a null text) and the `base_failed` flag.

    Blank lines are ignored. `n_dup_lines` counts lines that duplicate an earlier line, and
    `n_repeat_words` counts words in any trigram that occurs more than once in the text.
    `n_numbers` counts words containing a digit and `n_capitalized` words containing A-Z, so a
    single long number or key counts only once.
    """
    stats = with_struct_fields(
        docs,
        text_udf(_compute_statistics, STATISTICS_TYPE)(text_or_empty()),
        STATISTICS_TYPE,
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return stats.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def _feature_vector() -> Column:
    rates = (
        try_divide(expr(count_expr), "n_words") for count_expr in _RATE_EXPRESSIONS
    )
    return array(*(log(rate + _RATE_SMOOTHING) for rate in rates))


def _group_key(by: Sequence[str]) -> Column:
    return to_json(struct(*by), {"ignoreNullFields": "false"})


def _fit(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    rollup_keys = array(
        *(_group_key(by[:n_keys]) for n_keys in range(len(by), 0, -1))
    ).alias("pools")
    features = stats.filter(~col("base_failed")).select(
        rollup_keys, _feature_vector().alias("vector")
    )
    pooled = materialize(features).select(
        "*", posexplode("pools").alias("width", "group")
    )
    estimates = fit_mcd(pooled, DIMENSIONS, fewest=VECTORS_PER_DIMENSION * DIMENSIONS)
    candidates = splittable_join(pooled.drop("vector").distinct(), estimates, "group")
    candidates = candidates.withColumn("group", col("pools")[0])
    return first_per_group(candidates, ["group"], ["width"], ["center", "whitening"])


def fit_quality_model(stats: DataFrame, by: Sequence[str] = GROUP_BY) -> DataFrame:
    """Fit one MCD estimate per group on all rows of `with_statistics` that pass the base rules.

    A group that is too small falls back to the estimate for all rows that share its leading `by`
    columns, such as its language. If those are also too few, the group has no estimate.
    """
    return materialize_result(lambda: _fit(stats, by))


def with_verdict(
    stats: DataFrame,
    model: DataFrame,
    by: Sequence[str] = GROUP_BY,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Add the Mahalanobis `distance` from the group's estimate, and whether the row is `kept`.

    The distance is null if a base rule failed or the group is missing from the model. In that case
    only the base rules apply.
    """
    passed = ~col("base_failed")
    distance = sqrt(
        squared_distance(_feature_vector(), model["center"], model["whitening"])
    )
    return (
        stats.join(model, _group_key(by) == model["group"], "left")
        .withColumn("distance", when(passed, distance))
        .drop(*(model[name] for name in model.columns))
        .withColumn(
            "kept", passed & coalesce(col("distance") <= max_distance, lit(True))
        )
    )


def judge_quality(
    docs: DataFrame, by: Sequence[str] = GROUP_BY, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Return `doc_id`, the `by` columns, the statistics, `distance` and `kept` for each input row.

    Null and empty texts fail the base rules. A null language or source is a valid group key, and
    ids are not checked. Duplicate rows get the same result and count once in the fit. A source with
    fewer than 60 distinct documents falls back to the estimate for its language, and a language
    that small to the base rules alone. Every fit runs to convergence. There is no maximum text
    length. Other columns are ignored, and an empty corpus returns no rows.
    """
    stats = materialize(
        with_statistics(docs.select("doc_id", "text", *by)).drop("text")
    )
    return with_verdict(stats, fit_quality_model(stats, by), by, max_distance)


def drop_low_quality(
    docs: DataFrame, by: Sequence[str] = GROUP_BY, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Return rows passing `judge_quality`, unchanged. Computes statistics twice to avoid a join."""
    stats = with_statistics(docs.select("text", *by, struct("*").alias("row")))
    scored = with_verdict(stats, fit_quality_model(stats, by), by, max_distance)
    return scored.filter("kept").select("row.*")
