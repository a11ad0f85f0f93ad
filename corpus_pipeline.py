"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)`, processes the full output of the previous stage, and is
materialized as Parquet before the next stage reads it. All but the last preserve the input columns.
Edge cases follow the rules in `lateline.llm`: from the second stage on, rows with a null id are
dropped and rows are deduplicated by id. An empty corpus yields an empty table at every stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from lateline.llm.corpus import read_documents, get_tokenizer_path
from lateline.llm.near_duplicates import drop_near_duplicates
from lateline.llm.packing import pack_by_hilbert_order
from lateline.llm.quality import drop_low_quality
from lateline.llm.queries import PACKING_TOKENIZER
from lateline.llm.secret_scan import redact_secrets
from lateline.llm.substrings import drop_repeated_passages
from lateline.session import build_session
from lateline.storage.scratch import materialize_result


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and outliers within each language and source.

    A null language or source is treated as a regular value, and there is no maximum length. Ids are
    ignored, so duplicate rows are all kept or all dropped. Other columns pass through regardless of
    their names.
    """
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Long texts are compared in full, and null and empty texts are all kept. Rows with a null id are
    dropped, and duplicate ids keep the row whose text sorts first. Other columns pass through.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words, and drop documents that become empty.

    The first occurrence is kept, ordered by id and then by position in the text, at any text length.
    Texts that were already null or empty are kept. Null and duplicate ids are handled as in
    `deduplicate_documents`. `n_chars` is recomputed; other columns pass through.
    """
    return _with_char_count(drop_repeated_passages(docs, window=20))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials. All rows are kept, including duplicates.

    Null texts stay null; all others are scanned in full, including nested encodings of any depth.
    `n_chars` is recomputed; other columns pass through.
    """
    return _with_char_count(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of 1,024-token sequences, each with its token ids and their CRC.

    A null or empty text yields only its end token, and a long text spans multiple sequences. Ties
    in Hilbert order are broken by document id. Null and duplicate ids are handled as in
    `deduplicate_documents`; other columns are ignored.
    """
    chunks = pack_by_hilbert_order(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
