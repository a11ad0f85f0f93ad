import hashlib
import random

import pytest

from lateline.llm import queries
from lateline.llm.substrings import (
    DIFFERENCE_COVERS,
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_words,
    get_ngrams,
    words_of,
)
from tests.support.compare import assert_same_rows, collect_tuples


def reference_substring_dedup(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start, ngram in enumerate(get_ngrams(words, window)):
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_sample_documents_match_reference(spark, sample_dir, sample_texts):
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in reference_substring_dedup(sample_texts, 20)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window", [3, 20, 50])
def test_handles_all_alignments_near_misses_and_periodic_texts(spark, window):
    rng = random.Random(window)
    word_lists = [
        ["x"] * 200,
        ["x", "y"] * 70,
        *(rng.choices("ab", k=900) for _ in range(8)),
    ]
    shared_passage = generate_words(rng, window + 5)
    for first_offset in range(14):
        for second_offset in range(32):
            passage = generate_words(
                rng, window - (second_offset % 5 == first_offset % 5)
            )
            word_lists.append(
                generate_words(rng, first_offset)
                + passage
                + shared_passage * (second_offset % 3)
            )
            word_lists.append(generate_words(rng, second_offset) + passage)
    rng.shuffle(word_lists)
    texts = [*EDGE_CASE_TEXTS, *map(" ".join, word_lists), *EDGE_CASE_TEXTS]
    deduplicated_df = remove_repeated_passages(
        make_corpus(spark, texts).repartition(5), window
    )
    actual = collect_tuples(
        deduplicated_df.select("doc_id", "n_words", "n_removed", "text")
    )
    actual = [(*counts, " ".join(words_of(text))) for *counts, text in actual]
    assert_same_rows(actual, reference_substring_dedup(texts, window))


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    texts = ["a b c", " é\n\na  b\tc\nd\n", "a b c ", None, " "]
    deduplicated_df = drop_repeated_passages(
        make_corpus(spark, texts), window=3
    ).select("doc_id", "text")
    assert_same_rows(
        deduplicated_df, [(0, "a b c"), (1, " é\n\nd\n"), (3, None), (4, " ")]
    )
