import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from lateline.llm import divergence
from lateline.llm.divergence import (
    SOURCES_PER_BLOCK_SETTING,
    TERMS_PER_SHARD_SETTING,
    audit_sources,
)
from lateline.llm.queries import SOURCE_DIVERGENCES_SQL, source_divergences
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_same_as_sql,
    make_corpus,
    generate_words,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.settings import LARGE_DATA_SETTINGS


def test_sample_documents_match_reference_sql(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    actual = source_divergences(spark, sample_dir)
    assert_same_as_sql(actual, SOURCE_DIVERGENCES_SQL, documents=documents)


def test_edge_case_rows_match_reference_sql_across_shards_and_blocks(spark, settings):
    rng = random.Random(0)
    words = [*generate_words(rng, 70), "É", "é", "Tea", "￮", "🚆", "a\xa0b", "x_y`z{9}"]
    sources = [None, "", *"abcdefgh", "￮", "🚆"]
    texts = [
        " ".join(rng.choices(words, k=40)) for _ in range(300)
    ] + EDGE_CASE_TEXTS * 40
    rows = [(text, rng.choice(["en", "", None]), rng.choice(sources)) for text in texts]
    rows += [
        (texts[0], "en", "twin"),
        (texts[0], "en", "other twin"),
        ("123", "en", "termless"),
    ]
    rows += [("few words", "rare", source) for source in "ab"] + [
        ("word", "lone", "a")
    ] * 30
    rows += [("word", "short of 30", source) for source in "ab" * 14 + "a"]
    rows += [(" ".join(rng.choices(words, k=300_000)), "en", "long")]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(None, *row, None) for row in rows])
    conflicting_columns = dict.fromkeys(
        ["term", "n", "part", "item", "value", "rank"], lit("extra")
    )
    with settings(
        LARGE_DATA_SETTINGS | {TERMS_PER_SHARD_SETTING: 9, SOURCES_PER_BLOCK_SETTING: 3}
    ):
        actual = audit_sources(docs.withColumns(conflicting_columns))
    assert_same_as_sql(actual, SOURCE_DIVERGENCES_SQL, documents=docs.toArrow())
    assert ("rare", "a", "pair", "b", 0, 1) in collect_tuples(actual)


def test_matches_hand_computed_example(spark):
    rows = [(1, "Bus bus, bus tram", "en", "a", 0), (2, "tram-tram", "en", "b", 0)]
    actual = audit_sources(
        make_df(spark, DOCUMENTS_SCHEMA, rows), min_documents=1, pseudo_count=1
    )
    # The smoothed share of "bus" is 4/6 in source a, 1/4 in source b and 4/8 across the language.
    assert_same_rows(
        actual.drop("lang"),
        [
            ("a", "pair", "b", 416_666_666 + 416_666_667, 1),
            ("b", "pair", "a", 416_666_666 + 416_666_667, 1),
            ("a", "term", "bus", 166_666_666, 1),
            ("b", "term", "tram", 250_000_000, 1),
        ],
    )


def test_smoothed_share_is_exact_for_trillions_of_occurrences(spark):
    rows = [(10**13 - 5 + delta, 3 * 10**13, 2 * 10**12) for delta in (-1, 0, 1)]
    counts = make_df(spark, "n long, total long, n_terms long", rows)
    actual = counts.select(divergence._smoothed_share(col("n"), "total", 5))
    assert collect_tuples(actual) == [(250_000_000,), (250_000_001,), (250_000_001,)]


def test_partial_counts_sum_to_totals_when_buffer_limit_is_exceeded(monkeypatch):
    texts = [
        " ".join(generate_words(random.Random(seed), 50, "ab")) for seed in range(40)
    ]
    docs = pa.table({"lang": ["en"] * 40, "source": ["a", "b"] * 20, "text": texts})
    total_counts = pa.Table.from_batches(
        divergence._count_partition_terms(docs.to_batches())
    )
    monkeypatch.setattr(divergence, "_HELD_COUNTS", 300)
    partial_counts = pa.Table.from_batches(
        divergence._count_partition_terms(docs.to_batches(3))
    )
    assert len(partial_counts) > len(total_counts)
    assert_same_rows(
        divergence._sum_by_keys(partial_counts, ["lang", "source", "term"]),
        total_counts,
    )


def test_empty_corpus_returns_no_rows(spark):
    actual = audit_sources(make_corpus(spark, []))
    assert actual.isEmpty() and actual.columns == [
        "lang",
        "source",
        "part",
        "item",
        "value",
        "rank",
    ]
