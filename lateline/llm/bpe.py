"""Vectorized byte-level BPE encoding and decoding.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Words are split at
all such boundaries, the fragments are merged independently, and their token ids are concatenated.
The ids are identical to standard BPE, but the fragments are short enough to merge with vectorized
array operations. The `tokenizers` library is used only to normalize text and to pre-tokenize
uncommon scripts.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from lateline.llm.batches import (
    broadcast_model,
    lengths_to_offsets,
    pack_binary,
    struct_array,
    text_udf,
    unpack_binary,
    with_struct_fields,
)
from lateline.llm.chunks import as_strings, concat_by_indices, dictionary_encode_chunks
from lateline.llm.corpus import text_or_empty
from lateline.llm.merges import REMOVED_TOKEN_ID, MergeTable

# Split pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# All Unicode versions and regex engines agree on the classes of Latin letters and punctuation.
_KNOWN_CHAR_RANGES = r"\t-\r -~\xa0-\u024f\u2010-\u2027"
# Most chunks are Latin letters with an optional leading space or newline and trailing punctuation.
_PUNCTUATION = ",.:;!?"
_PLAIN_CHUNK_PATTERN = (
    rf"\A[ \n]?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\x{{24f}}]+[{_PUNCTUATION}]?\z"
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"ids": _TOKEN_IDS_TYPE, "decoded": pa.string()})


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _get_pretokenizer_pattern(config: dict) -> str:
    """Return the regex that splits text into words. Raise if the tokenizer is unsupported."""
    model = config["model"]
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    model_supported = model["type"] == "BPE" and not any(map(model.get, options))
    tokens_supported = not any(
        token[flag] for token in config["added_tokens"] for flag in flags
    )
    decoder_supported = (
        config["decoder"] is None or config["decoder"]["type"] == "ByteLevel"
    )
    if model_supported and tokens_supported and decoder_supported:
        match config["pre_tokenizer"]:
            case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
                return BYTE_LEVEL_PATTERN
            case {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            }:
                return pattern
    raise ValueError("expected a plain byte-level BPE tokenizer")


def _split_plain_chunks(chunks: pa.Array) -> pa.ListArray:
    """Split newlines and punctuation off plain chunks as words. A leading space stays attached."""
    data, offsets = unpack_binary(chunks, np.uint8)
    starts, ends = offsets[:-1], offsets[1:] - 1
    has_newline = data[starts] == ord("\n")
    has_punct = np.isin(data[ends], list(_PUNCTUATION.encode()))
    boundaries = np.sort(
        np.concatenate([offsets, starts[has_newline] + 1, ends[has_punct]]),
        kind="stable",
    )
    words = pack_binary(data, boundaries).view(pa.string())
    return pa.ListArray.from_arrays(
        lengths_to_offsets(1 + has_newline + has_punct), words
    )


class BpeTokenizer:
    """Encoder and decoder for a `tokenizers` file whose pre-tokenizer splits before whitespace."""

    def __init__(self, tokenizer_path: str) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._pattern = regex.compile(_get_pretokenizer_pattern(config))
        self._restores_bytes = config["decoder"] is not None

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_added = re.compile(f"({added_pattern})")
        self._unusual = re.compile(f"[^{_KNOWN_CHAR_RANGES}]|{added_pattern}")
        # Plain chunks can skip the split pattern unless this tokenizer could treat them differently.
        self._splits_plainly = (
            self._pattern.pattern == BYTE_LEVEL_PATTERN
            and config["normalizer"] is None
            and not any(
                regex.fullmatch(rf"[\s\p{{L}}{_PUNCTUATION}]*", token)
                for token in self._added
            )
        )

        vocabulary = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        alphabet = _build_byte_alphabet()
        self._byte_of = {char: byte for byte, char in enumerate(alphabet)}

        # A symbol is a byte, plus 256 if it ends a word and the model has an end-of-word suffix.
        self._word_end = 256 if suffix else 0
        self._symbol_ids = np.array(
            [vocabulary[c + end] for end in ("", suffix) for c in alphabet]
        )
        self.adjacent = np.zeros((512, 512), bool)
        for token in vocabulary:
            symbols = list(self._bytes_of(token.removesuffix(suffix)))
            symbols[-1] += self._word_end * token.endswith(suffix)
            self.adjacent[symbols[:-1], symbols[1:]] = True

        to_bytes = self._bytes_of if self._restores_bytes else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in (vocabulary | self._added).items()
        }
        self.n_ids = max(bytes_by_id) + 1
        self._spellings = pa.array(
            [bytes_by_id.get(i) for i in range(self.n_ids + 1)], pa.binary()
        )

    def _bytes_of(self, token: str) -> bytes:
        byte_values = [self._byte_of.get(char) for char in token]
        return token.encode() if None in byte_values else bytes(byte_values)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _normalize(self, text: str) -> str:
        normalizer = self._library.normalizer
        return normalizer.normalize_str(text) if normalizer else text

    def _unusual_words(self, chunk: str) -> list[str]:
        words = []
        for part in self._around_added.split(chunk):
            if part in self._added:
                words.append(part)
            else:
                pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(
                    self._normalize(part)
                )
                words += (self._bytes_of(word).decode() for word, _ in pre_tokens)
        return words

    def _matched_words(self, chunks: list[str]) -> pa.ListArray:
        """Split chunks into words, batch-normalizing those that need no `tokenizers` fallback."""
        fallback_chunks = {
            i: chunk for i, chunk in enumerate(chunks) if self._unusual.search(chunk)
        }
        batch_text = "\0".join(
            ["" if i in fallback_chunks else chunk for i, chunk in enumerate(chunks)]
        )
        words = list(
            map(self._pattern.findall, self._normalize(batch_text).split("\0"))
        )
        for i, chunk in fallback_chunks.items():
            words[i] = self._unusual_words(chunk)
        return pa.array(words, pa.list_(pa.string()))

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks into words, using a vectorized fast path for plain chunks where possible."""
        if not self._splits_plainly:
            return self._matched_words(as_strings(chunks))
        is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN).to_numpy(
            zero_copy_only=False
        )
        regex_words = self._matched_words(as_strings(chunks.filter(~is_plain)))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [_split_plain_chunks(chunks.filter(is_plain)), regex_words]
        ).take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = unpack_binary(words, np.uint8)
        symbols = data.astype(np.int64)
        symbols[offsets[1:] - 1] += self._word_end
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent[symbols[:-1], symbols[1:]]
        is_boundary[offsets] = True

        ids = self._symbol_ids[symbols]
        self._merges.apply(ids, np.flatnonzero(is_boundary))
        for token, token_id in self._added.items():
            if (word_index := words.index(token).as_py()) >= 0:
                ids[offsets[word_index] : offsets[word_index + 1]] = REMOVED_TOKEN_ID
                ids[offsets[word_index]] = token_id
        keep_mask = ids != REMOVED_TOKEN_ID
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask].astype(np.int32)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Added tokens found in a text map to their own ids."""
        chunks, chunk_indices = dictionary_encode_chunks(texts, b"\t\n\v\f\r ")
        words = self._words(chunks)
        dict_encoded = words.values.dictionary_encode()
        word_indices = pa.ListArray.from_arrays(words.offsets, dict_encoded.indices)
        ids_per_chunk = concat_by_indices(
            self._encode_words(dict_encoded.dictionary), word_indices
        )
        return concat_by_indices(ids_per_chunk, chunk_indices)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids as the tokenizer file's decoder would. Unknown ids are skipped.

        A byte-level decoder restores the bytes. Without a decoder, tokens are joined by spaces.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(np.minimum(ids.view(np.uint32), self.n_ids))
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0))
        if tokens.null_count:
            offsets = lengths_to_offsets(tokens.is_valid())[offsets]
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        joined = pc.binary_join(token_lists, b"" if self._restores_bytes else b" ")
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )


def _broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    return broadcast_model(spark, BpeTokenizer(tokenizer_path))


def with_token_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the `ids` column of token ids. Null or empty text produces an empty list.

    No special tokens, truncation or padding are applied. Returns one row per input row, regardless
    of document ids and other columns.
    """
    tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    encode = text_udf(lambda texts: tokenizer.value.encode(texts), _TOKEN_IDS_TYPE)
    return docs.withColumn("ids", encode(text_or_empty()))


def with_decoded_text(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `decoded` by applying `BpeTokenizer.decode` to `ids`. Null lists decode to empty text."""
    tokenizer = _broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer.value.decode(id_lists)

    return encoded_df.withColumn("decoded", decode(col("ids").cast("array<int>")))


def with_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine `with_token_ids` and `with_decoded_text` in one pass to inspect tokenizer output."""
    tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.value.encode(texts)
        return struct_array(_ROUND_TRIP_TYPE, ids, tokenizer.value.decode(ids))

    return with_struct_fields(
        docs, text_udf(round_trip, _ROUND_TRIP_TYPE)(text_or_empty()), _ROUND_TRIP_TYPE
    )
