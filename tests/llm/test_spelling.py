import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from lateline.llm.spelling import find_spelling_variants, extract_word_occurrences
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plans import assert_scalable, inspected_writes


def are_within_one_edit(word: str, other: str) -> bool:
    if abs(len(word) - len(other)) > 1 or word == other:
        return False
    prefix_length = len(commonprefix([word, other]))
    suffix = word[prefix_length:]
    other_suffix = other[prefix_length:]
    return suffix[1:] in (other_suffix, other_suffix[1:]) or suffix == other_suffix[1:]


def reference_corrections(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if are_within_one_edit(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        corrections[word] = best if best and counts[best] >= 10 * counts[word] else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    ]


def make_occurrences_df(spark, counts: dict):
    counts_df = make_df(spark, "word string, n int", list(counts.items()))
    return counts_df.withColumn("word", explode(array_repeat("word", col("n"))))


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "STRAßENBAHN-Haltestelle ÉCOLIÈRE×deux3fahrplan Ābcdefgh sixsix",
    ]
    expected = [
        (doc_id, word.encode().lower().decode())
        for doc_id, text in enumerate(texts)
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
        if len(word) >= 7
    ]
    assert_same_rows(extract_word_occurrences(make_corpus(spark, texts)), expected)


@pytest.mark.parametrize("n_symbols", [1, 2, 4, 10])
def test_dense_vocabulary_matches_brute_force_for_any_alphabet_size(spark, n_symbols):
    rng = random.Random(n_symbols)
    letters = "abcé￮🚆"
    words = [
        "".join(rng.choices(letters, k=length))
        for length in (1, 3, 7, 8, 63, 64, 65, 145)
    ]
    for _ in range(900):
        word = rng.choice(words)
        position = rng.randint(0, len(word))
        inserted = rng.choice(["", *letters])
        words.append(word[:position] + inserted + word[position + rng.randint(0, 1) :])
    counts = {word: rng.choice([2, 2, 3, 20, 20, 200]) for word in words if word}
    with inspected_writes(assert_scalable):
        variants_df = find_spelling_variants(
            make_occurrences_df(spark, counts), min_length=1, n_symbols=n_symbols
        )
    assert_same_rows(variants_df, reference_corrections(counts))


@pytest.mark.usefixtures("as_if_large")
def test_handles_thresholds_ties_and_chained_corrections(spark):
    chain_counts = {
        "timetable": 20_000,
        "timetabl": 2000,
        "timetabb": 200,
        "ttimetabb": 20,
        "ttimeabb": 2,
    }
    boundary_counts = {
        "platform": 29,
        "plattform": 3,
        "stations": 20,
        "station": 20,
        "stationx": 2,
    }
    ignored_counts = {"timetablx": 1, "sixsix": 50, "": 9, None: 9}
    occurrences_df = make_occurrences_df(
        spark, chain_counts | boundary_counts | ignored_counts
    )
    conflicting_columns = dict.fromkeys(
        ["form", "root", "word_id", "salt", "count"], lit("extra")
    )
    actual = collect_tuples(
        find_spelling_variants(occurrences_df.withColumns(conflicting_columns))
    )
    assert_same_rows(actual, reference_corrections(chain_counts | boundary_counts))
    assert ("ttimeabb", "ttimetabb", "timetable", 2, 1, 20) in actual
    assert ("stationx", "station", "station", 2, 2, 20) in actual
    assert ("plattform", None, "plattform", 3, 1, None) in actual


def test_sample_words_and_very_long_word_match_reference(spark, sample_texts):
    long_word = "".join(random.Random(0).choices("abcdefgh", k=100_000))
    texts = [
        *sample_texts[:150],
        *[long_word, long_word[:777] + long_word[778:]] * 2,
        *EDGE_CASE_TEXTS * 2,
    ]
    occurrences_df = extract_word_occurrences(make_corpus(spark, texts))
    counts = Counter(word for _, word in collect_tuples(occurrences_df))
    expected = reference_corrections({word: n for word, n in counts.items() if n > 1})
    assert (long_word, None, long_word, 2, 1, None) in expected
    assert_same_rows(find_spelling_variants(occurrences_df), expected)


def test_empty_corpus_has_no_variants(spark):
    variants_df = find_spelling_variants(
        extract_word_occurrences(make_corpus(spark, []))
    )
    assert variants_df.isEmpty() and variants_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
