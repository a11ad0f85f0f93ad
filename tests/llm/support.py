"""Small test corpora and reference implementations for the LLM operators."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "Two  words\n\n\n",
    "  it's WE'LL ſ's İstanbul ΟΔΟΣ 12345 ½",
    "é é \xa0 \u3000 wide  \x85 \x1c \x1f\0 nul \0",
    "日本語のテキスト 한국어 🚆🚆 👩\u200d👧 \U00031350\U00010d50",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>",
    "a" * 3000 + " " * 300 + "ab" * 1500,
    "line\nline\n line\nline\r\n\n \nline",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def generate_words(
    rng: random.Random, n: int, alphabet: str = "etaoinshrdlu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n)]


def generate_text(seed: int, n_words: int = 120, alphabet: str = "etaoinshrdlu") -> str:
    """Generate random text with twelve words per line."""
    words = generate_words(random.Random(seed), n_words, alphabet)
    lines = (
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )
    return "\n".join(lines)


def generate_varied_text(seed: int, n_words: int = 300) -> str:
    """Generate random words mixed with stop words; sentence and line lengths vary by seed."""
    rng = random.Random(seed)
    stop_words = rng.choices(["the", "of", "and", "a", "to", "in"], k=n_words)
    words = [
        rng.choice([a, a, b]) for a, b in zip(generate_words(rng, n_words), stop_words)
    ]
    max_sentence_words = rng.randint(14, 26)
    parts = []
    while words:
        length = rng.randint(4, max_sentence_words)
        parts += " ".join(words[:length]).capitalize(), rng.choice([". ", ". ", ".\n"])
        del words[:length]
    return "".join(parts).rstrip()


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with a single language and source, and IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def assert_same_as_sql(df: DataFrame, query: str, **tables: pa.Table) -> None:
    """Assert that `df` has the same columns, types and rows as a DuckDB query over `tables`."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        expected = connection.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
