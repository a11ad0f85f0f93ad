import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lateline.llm import near_duplicates, odd_sketches, prefix_filter, queries
from lateline.llm.batches import pack_binary, unpack_binary
from lateline.llm.components import (
    EDGE_SCHEMA,
    MAX_EDGES_PER_TASK_SETTING,
    find_connected_components,
)
from lateline.llm.near_duplicates import DOCS_PER_BLOCK_SETTING, near_duplicate_classes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_words,
    get_ngrams,
    words_of,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_tuples


def reference_duplicate_classes(texts, shingle_words):
    word_lists = (words_of((text or "").encode().lower().decode()) for text in texts)
    shingle_sets = [
        set(get_ngrams(words, min(shingle_words, len(words)))) - {()}
        for words in word_lists
    ]
    component_ids = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 0.8 <= len(b) / len(a) <= 1.25
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            low, high = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for word in generate_words(rng, n_edits):
        words[rng.randrange(len(words))] = word
    return words


def test_sample_documents_match_reference(spark, sample_dir, sample_texts):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        reference_duplicate_classes(sample_texts, 2),
    )


def test_handles_threshold_transitive_matches_casing_and_short_texts(spark):
    rng = random.Random(0)
    at_threshold = generate_words(rng, 104)
    below_threshold = generate_words(rng, 104)
    word_lists = [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
    ]
    word_lists.append(generate_words(rng, 200))
    for _ in range(25):
        word_lists.append(apply_random_edits(rng, word_lists[-1], 3))
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
    ]
    expected = reference_duplicate_classes(texts, 5)
    assert [row[2] for row in expected[:30]] == [0, 0, 2, 3] + [4] * 26
    assert_same_rows(near_duplicate_classes(make_corpus(spark, texts)), expected)


def test_finds_all_duplicates_in_groups_spanning_many_blocks(spark, settings):
    rng = random.Random(1)
    similar_base = generate_words(rng, 300)
    borderline_base = generate_words(rng, 100)
    word_lists = [apply_random_edits(rng, similar_base, 1) for _ in range(60)] + [
        similar_base
    ] * 40
    word_lists += [
        apply_random_edits(rng, borderline_base, rng.randint(3, 5)) for _ in range(80)
    ]
    rng.shuffle(word_lists)
    texts = list(map(" ".join, word_lists))
    expected = reference_duplicate_classes(texts, 2)
    assert 5 < len({row[2] for row in expected}) < 75
    with settings(
        {DOCS_PER_BLOCK_SETTING: 4, "spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    ):
        assert_same_rows(
            near_duplicate_classes(make_corpus(spark, texts), shingle_words=2), expected
        )


def test_comparison_count_is_linear_for_templated_pages(spark, settings, monkeypatch):
    rng = random.Random(2)
    n_docs = 3000
    block_size = 10
    template = generate_words(rng, 164)
    word_lists = [template + generate_words(rng, 36) for _ in range(n_docs - 100)]
    word_lists += [apply_random_edits(rng, words, 2) for words in word_lists[:100]]
    n_pairs = {}

    def install_pair_counter(name):
        link_fn, n_pairs[name] = getattr(
            near_duplicates, name
        ), spark.sparkContext.accumulator(0)
        accumulator = n_pairs[name]

        def count_and_link(threshold, rows, tiles, forest):
            accumulator.add(int((np.diff(tiles) ** 2).sum() // 2))
            link_fn(threshold, rows, tiles, forest)

        monkeypatch.setattr(near_duplicates, name, count_and_link)

    install_pair_counter("_link_by_sketch")
    install_pair_counter("_link_by_set")
    with settings({DOCS_PER_BLOCK_SETTING: block_size}):
        actual = near_duplicate_classes(
            make_corpus(spark, map(" ".join, word_lists)), shingle_words=2
        )
    duplicates = actual.filter("not kept").select("doc_id", "component_id")
    assert_same_rows(
        duplicates, [(n_docs - 100 + doc_id, doc_id) for doc_id in range(100)]
    )
    n_bands = odd_sketches.N_PERMUTATIONS // odd_sketches.samples_per_band(0.8)
    assert 0 < n_pairs["_link_by_sketch"].value < 3 * block_size * n_bands * n_docs
    assert 0 < n_pairs["_link_by_set"].value < 3 * block_size * n_docs


@pytest.mark.parametrize("few_holders", [1, 4, 64])
def test_prefix_filter_connects_all_similar_sets(spark, monkeypatch, few_holders):
    monkeypatch.setattr(prefix_filter, "FEW_HOLDERS", few_holders)
    rng = random.Random(few_holders)
    sets = [
        set(rng.sample(range(22), 20))
        | set(rng.sample(range(22, 34), rng.randint(0, 9)))
        for _ in range(1200)
    ]
    offsets = np.cumsum([0, *map(len, sets)])
    shingles = pack_binary(
        np.array(
            [shingle for shingle_set in sets for shingle in shingle_set], np.uint64
        ),
        offsets,
    )
    rows = [
        (doc_id // 6, doc_id, packed)
        for doc_id, packed in enumerate(shingles.to_pylist())
    ]
    docs = make_df(spark, "group long, doc_id long, shingles binary", rows)
    component_ids = dict(
        collect_tuples(
            find_connected_components(prefix_filter.find_candidate_edges(docs, 80))
        )
    )
    pairs = ((a, b) for b in range(len(sets)) for a in range(b - b % 6, b))
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 50 and all(
        component_ids.get(a, a) == component_ids.get(b, b) for a, b in similar_pairs
    )
    assert all(a // 6 == b // 6 for a, b in component_ids.items())


@pytest.mark.parametrize(
    ("limit", "few_tasks"), [(10, False), (10, True), (1000, True)]
)
def test_finds_connected_components_of_long_chain_and_star(
    spark, settings, limit, few_tasks
):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 200))]
    conf = {
        MAX_EDGES_PER_TASK_SETTING: limit,
        "spark.sql.adaptive.coalescePartitions.enabled": few_tasks,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(conf):
        actual = find_connected_components(make_df(spark, EDGE_SCHEMA, edges * 2))
    expected = [
        *((n, -50) for n in range(-49, 50)),
        *((n, 100) for n in range(101, 201)),
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("shared", "spread"), [(160, 0.035), (190, 0.02), (200, 1e-9)])
def test_odd_sketches_are_unbiased_with_lower_variance_at_higher_similarity(
    shared, spread
):
    word_lists = [generate_words(random.Random(seed), 201) for seed in range(400)]

    def build_sketches(n_shingles):
        texts = pa.array([" ".join(words[: n_shingles + 1]) for words in word_lists])
        packed = odd_sketches.sketch_texts(2, 6, texts).field("odd_sketch")
        return unpack_binary(packed, np.uint64)[0].reshape(len(word_lists), -1)

    estimates = odd_sketches.estimate_similarity(
        build_sketches(200), build_sketches(shared)
    )
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.006)
    assert estimates.std() < spread
    assert estimates.min() > odd_sketches.lowest_plausible_estimate(0.8)
