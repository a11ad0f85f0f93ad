"""Map rare spellings to a much more frequent word at edit distance 1.

Enumerating all words at edit distance 1 takes one candidate per alphabet letter at each position.
Letters are therefore hashed to a reduced alphabet (Boytsov, 2011): words one edit apart have
reduced forms at most one edit apart, and each reduced form has only a few neighbours. Neighbours
are joined to the reduced vocabulary, and the matches are verified against the original words.

Many words may share a reduced form. To split such a bucket without losing a pair, the join key is
salted with the original letters unaffected by the edit: the other half of the word or, for a very
long word, all but one block. This also keeps the cost well below quadratic in word length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    split,
    sqrt,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from lateline.llm.corpus import text_or_empty
from lateline.scaling.joins import splittable_join
from lateline.storage.scratch import RollingScratch, materialize, materialize_result

# Regex character class for Basic Latin and Latin-1 letters.
LETTERS = "A-Za-z\u00c0-\u00ff"
MIN_LENGTH = 7
MIN_COUNT = 2
# A word is a variant of a neighbour that is at least this many times as frequent.
DOMINANCE_RATIO = 10
# Reduced alphabet size. Trades neighbour count against false positives without affecting results.
N_SYMBOLS = 4

_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return a `doc_id` and `word` row for each maximal run of at least `min_length` `LETTERS`.

    Only A-Z is lowercased. Null and empty texts produce no rows, long texts are not truncated, and
    duplicate rows are counted each time.
    """
    words = regexp_extract_all(
        text_or_empty(), lit(f"[{LETTERS}]{{{min_length},}}+"), 0
    )
    occurrences = docs.select("doc_id", explode(words).alias("word"))
    return occurrences.withColumn(
        "word", translate("word", _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower())
    )


def _split_into_blocks(vocabulary: DataFrame, n_symbols: int) -> DataFrame:
    """Split words into blocks, each with its `letters`, `reduced` form, `salt` and `margins`.

    `salt` hashes the prefix and suffix around the block, and `margins` holds their lengths. Each
    word is split twice: by its own length, and as a shorter word with one `extra` letter. Words one
    edit apart therefore share a salt for the block in which they differ.
    """
    word = col("word")
    extra = col("extra")
    start = col("start")
    length = F.length(word) - extra
    width = ceil(length / greatest(ceil(sqrt(length) / 4), lit(2)))
    starts = sequence(lit(0), length - 1, width)
    blocks = vocabulary.withColumn("extra", explode(lit([0, 1]))).withColumn(
        "start", explode(when(length > 0, starts))
    )
    letters = substr(word, start + 1, width + extra)
    symbols = transform(
        split(letters, ""), lambda char: pmod(F.hash(char), lit(n_symbols))
    )
    affixes = left(word, start), substr(word, start + width + extra + 1)
    return blocks.select(
        "word_id",
        "extra",
        letters.alias("letters"),
        array_join(symbols.cast("array<string>"), "").alias("reduced"),
        xxhash64(length, start, *affixes).alias("salt"),
        array(*map(F.length, affixes)).alias("margins"),
    )


def _explode_neighbours(blocks: DataFrame, n_symbols: int) -> DataFrame:
    """Return a row per `neighbour` of `reduced`: itself or one insertion, deletion or substitution."""
    symbols = [str(symbol) for symbol in range(n_symbols)]
    edits = [
        (1, ""),
        *((n_removed, symbol) for n_removed in (0, 1) for symbol in symbols),
    ]
    edit_structs = (
        struct(lit(n).alias("n_removed"), lit(symbol).alias("added"))
        for n, symbol in edits
    )
    reduced = col("reduced")
    position = col("place")
    added = col("added")
    candidates = blocks.withColumn(
        "place", explode(sequence(lit(0), F.length(reduced)))
    ).select("*", inline(array(*edit_structs)))
    prefix = left(reduced, position)
    previous = right(prefix, lit(1))
    current = substr(reduced, position + 1, lit(1))
    # Deduplicate edits that produce the same neighbour by keeping only the first.
    is_first = (
        when(col("n_removed") == 0, added != previous)
        .when(added == "", (current != previous) & (current != ""))
        .otherwise(((added != current) | (position == 0)) & (current != ""))
    )
    suffix = substr(reduced, position + col("n_removed") + 1)
    valid_edits = candidates.filter(is_first & ((added == "") == (col("extra") == 1)))
    return valid_edits.withColumn("neighbour", concat(prefix, added, suffix))


def _block_affixes(word_col: str) -> Column:
    return array(left(word_col, col("margins")[0]), right(word_col, col("margins")[1]))


def _find_similar_pairs(vocabulary: DataFrame, n_symbols: int) -> DataFrame:
    """Return distinct `word`, `other` pairs at edit distance 1, with counts `n` and `other_n`."""
    blocks = materialize(_split_into_blocks(vocabulary, n_symbols))
    shared_salts = blocks.groupBy("salt").count().filter("count > 1")
    blocks = splittable_join(blocks, shared_salts, "salt", "left_semi")
    # Each row fans out roughly tenfold, so repartition first to avoid skew from frequent salts.
    n_partitions = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = materialize(blocks.repartition(n_partitions, "word_id"))

    # The neighbour relation is symmetric, so only the greater of each pair needs to probe.
    probes = _explode_neighbours(blocks, n_symbols).filter("neighbour <= reduced")
    keyed_probes = probes.select(xxhash64("salt", "neighbour"), "word_id", "letters")
    keyed_probes = keyed_probes.toDF("key", "other_id", "others")
    matches = keyed_probes.join(
        blocks.withColumn("key", xxhash64("salt", "reduced")), "key"
    )
    verified = matches.filter(levenshtein("letters", "others", 1) == 1).select(
        least("word_id", "other_id").alias("word_id"),
        greatest("word_id", "other_id").alias("other_id"),
        "margins",
    )
    pairs = verified.dropDuplicates(["word_id", "other_id"]).join(vocabulary, "word_id")
    other_words = vocabulary.selectExpr("word_id other_id", "word other", "n other_n")
    return pairs.join(other_words, "other_id").filter(
        _block_affixes("word") == _block_affixes("other")
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a `form`, using pointer doubling."""
    roots = variants.filter(isnotnull("form")).select("word", col("form").alias("root"))
    scratch = RollingScratch()
    while True:
        with scratch.next():
            next_hops = splittable_join(
                roots, roots.toDF("root", "further"), "root", "left"
            )
            next_hops = materialize(next_hops)
        roots = next_hops.select("word", coalesce("further", "root").alias("root"))
        if next_hops.filter(isnotnull("further")).isEmpty():
            return roots


def _build_variants(
    word_counts: DataFrame, dominance_ratio: int, n_symbols: int
) -> DataFrame:
    # Materialize before assigning ids so they are stable across task retries.
    vocabulary = materialize(word_counts).withColumn(
        "word_id", monotonically_increasing_id()
    )
    vocabulary = materialize(vocabulary)
    pair_structs = (
        struct(
            col(word_col).alias("word"),
            col(neighbour_col).alias("near"),
            col(count_col).alias("near_n"),
        )
        for word_col, neighbour_col, count_col in (
            ("word", "other", "other_n"),
            ("other", "word", "n"),
        )
    )
    symmetric_pairs = _find_similar_pairs(vocabulary, n_symbols).select(
        inline(array(*pair_structs))
    )
    top_neighbour = min_by(struct("near", "near_n"), struct(-col("near_n"), "near"))
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), top_neighbour.alias("top")
    )
    form = when(col("top.near_n") >= dominance_ratio * col("n"), col("top"))
    variants = materialize(
        vocabulary.join(neighbour_stats, "word", "left").select(
            "word",
            form["near"].alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            form["near_n"].alias("form_n"),
        )
    )
    with_roots = variants.join(_resolve_roots(variants), "word", "left")
    root = coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance_ratio: int = DOMINANCE_RATIO,
    n_symbols: int = N_SYMBOLS,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and `min_count` occurrences.

    `n` is the word's frequency, and `n_near` counts the words that differ from it by one inserted,
    deleted or substituted code point. The most frequent of these (ties go to the first in code
    point order) is its `form` if its count `form_n` is at least `dominance_ratio` times `n`;
    otherwise both are null. `root` is the end of the `form` chain, or the word itself if it has no
    form.

    Words may be in any script and of any length. Null words are dropped, duplicate rows are counted
    each time, other columns are ignored, and empty input produces no rows.
    """
    if dominance_ratio < 2 or not 1 <= n_symbols <= 10:
        raise ValueError(
            "the dominance must be at least 2, and the symbols must number 1 to 10"
        )
    eligible_words = occurrences.filter(F.length("word") >= max(min_length, 1))
    word_counts = (
        eligible_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    return materialize_result(
        lambda: _build_variants(word_counts, dominance_ratio, n_symbols)
    )
