from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers.models import Unigram

from lateline.llm import queries
from lateline.llm.corpus import get_tokenizer_path
from lateline.llm.token_counts import (
    UnigramCounter,
    aggregate_token_counts,
    with_token_count,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_column_by_id, make_corpus
from tests.support.compare import collect_tuples


@pytest.fixture(scope="module")
def model() -> ModelProto:
    """Load the counting vocabulary as a unigram model so SentencePiece uses unigram segmentation."""
    proto = ModelProto.FromString(
        Path(get_tokenizer_path(queries.COUNTING_VOCABULARY)).read_bytes()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    return proto


def test_sample_token_counts_match_tokenizers_library(
    spark, model, sample_dir, sample_texts
):
    normalize = SentencePieceProcessor(model_proto=model.SerializeToString()).normalize
    reference_tokenizer = Unigram(
        [(piece.piece, piece.score) for piece in model.pieces], 0, True
    )
    expected = [
        len(reference_tokenizer.tokenize(normalize(text))) for text in sample_texts
    ]
    assert (
        collect_column_by_id(queries.token_counts(spark, sample_dir), "n_tokens")
        == expected
    )


def test_edge_case_token_counts_match_sentencepiece(spark, model):
    reference_tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 100]
    expected = [len(reference_tokenizer.encode(text or "")) for text in texts]
    counts_df = with_token_count(
        make_corpus(spark, texts), get_tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    assert collect_column_by_id(counts_df, "n_tokens") == expected
    assert collect_tuples(aggregate_token_counts(counts_df, ["lang"])) == [
        ("en", len(texts), sum(expected))
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4), st.integers(-3, -1), min_size=1
    ),
    st.lists(st.text("aabb é", max_size=25), min_size=1, max_size=8),
)
def test_ties_and_unknown_characters_match_sentencepiece(scores, texts):
    small_model = ModelProto(
        normalizer_spec={"name": "identity", "remove_extra_whitespaces": False}
    )
    small_model.pieces.add(piece="<unk>", type="UNKNOWN")
    for piece, score in scores.items():
        small_model.pieces.add(piece=piece, score=score)
    serialized = small_model.SerializeToString()
    expected = list(
        map(len, SentencePieceProcessor(model_proto=serialized).encode(texts))
    )
    assert UnigramCounter(serialized).count(pa.array(texts)).to_pylist() == expected
