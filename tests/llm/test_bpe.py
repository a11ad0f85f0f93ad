import hashlib
import sys
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lateline.llm import queries
from lateline.llm.bpe import BpeTokenizer, with_decoded_text, with_token_ids
from lateline.llm.corpus import get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_column_by_id, make_corpus
from tests.support.builders import make_df
from tests.support.compare import collect_tuples


@pytest.fixture(
    scope="module", params=[queries.ENCODING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def tokenizers(request) -> tuple[BpeTokenizer, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return BpeTokenizer(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizers, texts):
    tokenizer, reference = tokenizers
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_texts_match_reference_batched_and_individually(tokenizers):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    for batch in (texts, *([text] for text in texts)):
        assert_matches_reference_tokenizer(tokenizers, batch)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text() | st.text(" \n\xa0 'sthelÉΣ\u0301.1"), min_size=1, max_size=20)
)
def test_arbitrary_text_matches_reference(tokenizers, texts):
    assert_matches_reference_tokenizer(tokenizers, texts)


def test_all_unicode_planes_match_reference_next_to_letters_and_spaces(tokenizers):
    characters = map(chr, [*range(0x3100), *range(0xE000, sys.maxunicode, 401)])
    texts = [
        "".join(f"a{c}b {c}  {c}.{c} " for c in batch)
        for batch in batched(characters, 50)
    ]
    assert_matches_reference_tokenizer(tokenizers, texts)


def test_splits_only_between_bytes_never_adjacent_in_a_token(tokenizers):
    adjacent = tokenizers[0].adjacent
    assert adjacent[ord("t"), ord("h")] and not adjacent[ord("q"), 0xF0]


def test_byte_level_encoding_round_trips(spark):
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    decoded = with_decoded_text(
        with_token_ids(make_corpus(spark, EDGE_CASE_TEXTS), path), path
    )
    assert collect_column_by_id(decoded, "decoded") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    id_lists = [None, [], [64, None, -1, 10**6, 65], [172]]
    encoded = make_df(
        spark, "doc_id bigint, ids array<bigint>", list(enumerate(id_lists))
    )
    decoded = with_decoded_text(encoded, get_tokenizer_path(queries.PACKING_TOKENIZER))
    assert collect_column_by_id(decoded, "decoded") == ["", "", "ab", "\ufffd"]


def test_sample_document_digests_match_reference(spark, sample_dir, sample_texts):
    reference = Tokenizer.from_file(get_tokenizer_path(queries.ENCODING_TOKENIZER))

    def compute_digests(ids):
        serialized = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(text.encode()).hexdigest() for text in serialized
        )

    encodings = reference.encode_batch(sample_texts, add_special_tokens=False)
    actual = sorted(collect_tuples(queries.bpe_round_trip(spark, sample_dir)))
    assert [row[1:] for row in actual] == [
        compute_digests(encoding.ids) for encoding in encodings
    ]
