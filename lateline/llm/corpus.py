"""Read a corpus and handle nulls, invalid UTF-8 and duplicate ids."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    to_json,
)

from lateline.functions.columns import ColumnOrName
from lateline.scaling.repeats import deduplicate_by_key


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Cast `doc_id` to `bigint` and keep exactly one row per id.

    Rows with a null id are dropped, since no result could reference them. Among duplicates, the row
    whose text sorts first (nulls first) is kept; the other columns break ties.
    """
    valid_docs = docs.withColumn("doc_id", col("doc_id").cast("long")).filter(
        isnotnull("doc_id")
    )
    return deduplicate_by_key(
        valid_docs, "doc_id", struct("text", to_json(struct("*")))
    )
