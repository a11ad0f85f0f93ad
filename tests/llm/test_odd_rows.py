"""Test every operator and stage on nulls, duplicates, column name conflicts and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lateline.llm import queries
from lateline.llm.bpe import with_round_trip
from lateline.llm.corpus import deduplicate_by_id, get_tokenizer_path
from lateline.llm.fingerprints import with_fingerprint
from lateline.llm.language import train_language_model, with_language
from lateline.llm.near_duplicates import near_duplicate_classes
from lateline.llm.quality import judge_quality
from lateline.llm.secret_scan import with_secrets
from lateline.llm.sharding import with_shard
from lateline.llm.substrings import remove_repeated_passages
from lateline.llm.token_counts import with_token_count
from lateline.storage.scratch import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_tuples

ROWS = [
    (None, generate_text(0), "en", "web", 1),
    (-(2**63), generate_text(1), None, None, None),
    (2, None, "en", "web", 0),
    (3, "", "en", None, 0),
    *[(4, generate_text(4), "en", "web", 5)] * 2,
    (5, "B " + generate_text(5), "en", "web", 5),
    (5, "A " + generate_text(6), "en", "web", 5),
    (2**63 - 1, generate_text(7, 150_000), "en", "web", 5),
]
CONFLICTING_COLUMNS = [
    *(
        "group",
        "center",
        "row",
        "count",
        "starts",
        "a",
        "b",
        "rank",
        "arc",
        "position",
        "end",
    ),
    *(
        "kept",
        "N_Words",
        "n_removed",
        "score",
        "ids",
        "shard",
        "slot",
        "tree",
        "secrets",
        "_slice",
    ),
]
ALL_ROW_IDS = [row[0] for row in ROWS]
DISTINCT_IDS = sorted(set(ALL_ROW_IDS) - {None})


def make_stage_operator(name):
    return lambda docs: dict(corpus_pipeline.STAGES)[name](docs.sparkSession, docs, "")


def bind_tokenizer_file(operator, name):
    return lambda docs: operator(docs, get_tokenizer_path(name))


# Maps each name to the operator and the document IDs it should return for `ROWS`.
OPERATORS = {
    "fingerprints": (with_fingerprint, ALL_ROW_IDS),
    "near_duplicates": (near_duplicate_classes, DISTINCT_IDS),
    "quality": (judge_quality, ALL_ROW_IDS),
    "substrings": (remove_repeated_passages, DISTINCT_IDS),
    "secrets": (with_secrets, ALL_ROW_IDS),
    "language": (
        lambda docs: with_language(docs, train_language_model(docs)),
        ALL_ROW_IDS,
    ),
    "sharding": (lambda docs: with_shard(docs, 4), DISTINCT_IDS),
    "token_counts": (
        bind_tokenizer_file(with_token_count, queries.COUNTING_VOCABULARY),
        ALL_ROW_IDS,
    ),
    "bpe": (
        bind_tokenizer_file(with_round_trip, queries.ENCODING_TOKENIZER),
        ALL_ROW_IDS,
    ),
    "packing": (
        lambda docs: make_stage_operator("packing")(docs).filter("start = 0"),
        DISTINCT_IDS,
    ),
}
FILTERS = {
    "quality_rules": (
        make_stage_operator("quality_rules"),
        [doc_id for doc_id in ALL_ROW_IDS if doc_id not in (2, 3)],
    ),
    "near_dedup": (make_stage_operator("near_dedup"), DISTINCT_IDS),
    "substring_dedup": (make_stage_operator("substring_dedup"), DISTINCT_IDS),
    "secret_scan": (make_stage_operator("secret_scan"), ALL_ROW_IDS),
}
CASES = OPERATORS | FILTERS


@pytest.fixture(scope="module")
def docs(spark):
    df = make_df(spark, DOCUMENTS_SCHEMA, ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )
    return materialize(df.coalesce(2))


@pytest.fixture(scope="module")
def results(docs):
    """Return futures for every case on both the edge-case rows and an empty DataFrame.

    Cases run concurrently because a single job cannot saturate the available cores.
    """
    input_dfs = docs, materialize(docs.limit(0))

    def run_case(name, df):
        return CASES[name][0](df).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: [pool.submit(run_case, name, df) for df in input_dfs]
            for name in CASES
        }


def test_deduplicate_by_id_keeps_lexicographically_smallest_text(docs):
    deduplicated = deduplicate_by_id(docs).drop(*CONFLICTING_COLUMNS)
    assert_same_rows(deduplicated, [ROWS[i] for i in (1, 2, 3, 4, 7, 8)])


@pytest.mark.parametrize("name", CASES)
def test_edge_case_rows_return_expected_ids_and_unique_columns(results, name):
    actual = results[name][0].result()
    assert_same_rows(
        actual.select(["doc_id"]), [(doc_id,) for doc_id in CASES[name][1]]
    )
    assert len({column.lower() for column in actual.column_names}) == actual.num_columns


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_same_columns_and_no_rows(results, name):
    non_empty, empty = (future.result() for future in results[name])
    assert empty.num_rows == 0 and empty.column_names == non_empty.column_names


@pytest.mark.parametrize("name", FILTERS)
def test_stage_passes_other_columns_through(docs, results, name):
    actual = results[name][0].result()
    assert actual.column_names == docs.columns
    assert set(collect_tuples(actual.select(CONFLICTING_COLUMNS))) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }
    assert set(collect_tuples(actual.select(["doc_id", "text"]))) <= {
        row[:2] for row in ROWS
    }
