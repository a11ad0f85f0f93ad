"""Audit queries that apply each operator to the `documents` table of a data directory.

Large values are replaced by digests, so results are small enough to store and compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from lateline.llm.bpe import with_round_trip
from lateline.llm.chat import extract_trainable_texts, parse_turns
from lateline.llm.corpus import read_documents, text_or_empty, get_tokenizer_path
from lateline.llm.divergence import audit_sources
from lateline.llm.language import train_language_model, with_language
from lateline.llm.near_duplicates import near_duplicate_classes
from lateline.llm.packing import pack_by_hilbert_order
from lateline.llm.quality import judge_quality
from lateline.llm.secret_scan import PATTERNS, with_secrets
from lateline.llm.sharding import with_shard
from lateline.llm.substrings import remove_repeated_passages
from lateline.llm.token_counts import with_token_count

PACKING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
N_SHARDS = 40


def compute_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each piece from `pack_by_hilbert_order` with a CRC-32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    docs = read_documents(spark, data_dir)
    return compute_piece_checksums(
        pack_by_hilbert_order(docs, get_tokenizer_path(PACKING_TOKENIZER))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 80%."""
    return near_duplicate_classes(read_documents(spark, data_dir), shingle_words=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality rules."""
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = judge_quality(read_documents(spark, data_dir))
    return scored.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed in repeated 20-word passages, and hash the rest."""
    deduped = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    words = trim(regexp_replace(text_or_empty(), r"[\t-\r ]{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(words, 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's `PATTERNS` matches, plus all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return with_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% of documents `held_out` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = with_language(docs, train_language_model(docs.filter("not held_out")))
    n_spans = size("lang_spans").cast("long").alias("n_spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one.

    `size` includes 16 bytes of record framing. `grown_shard` is null because, with bounded loads, a
    document's shard in a larger hash ring also depends on the other documents.
    """
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return with_shard(records, N_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using unigram segmentation with a 32,000-piece vocabulary."""
    counts = with_token_count(
        read_documents(spark, data_dir), get_tokenizer_path(COUNTING_VOCABULARY)
    )
    return counts.select("doc_id", "lang", "source", "n_tokens")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return with_round_trip(docs, get_tokenizer_path(ENCODING_TOKENIZER)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Parse `format_conversations` output and return digests of its turns and trainable text."""
    parsed = conversations.withColumns(
        {"turns": parse_turns(), "learned": array_join(extract_trainable_texts(), "")}
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language and its top 50 overused terms."""
    return audit_sources(read_documents(spark, data_dir))


# DuckDB equivalent of `source_divergences`. Requires a `documents` view.
SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), counts AS (
    SELECT lang, source, term, lang_n, count(doc) AS n
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 5)::HUGEINT // sum(n + 5) OVER own AS p,
           1 + 1000000000 * (lang_n + 5)::HUGEINT // sum(lang_n + 5) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), with_termless AS (
    SELECT lang, source, term, p FROM shares UNION SELECT lang, source, '', 0 FROM docs
), items AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM with_termless a JOIN with_termless b USING (lang, term)
    WHERE a.source <> b.source GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
