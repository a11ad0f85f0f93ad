"""Test that vectorized splitting of plain words yields the same token IDs as the regex."""

from itertools import product
from unittest import mock

import pyarrow as pa
from tokenizers import Tokenizer

from lateline.llm.bpe import BpeTokenizer
from lateline.llm.corpus import get_tokenizer_path
from lateline.llm.queries import PACKING_TOKENIZER


def test_plain_words_skip_per_word_regex_matching():
    bpe = BpeTokenizer(get_tokenizer_path(PACKING_TOKENIZER))
    words = map("".join, product("abé", repeat=5))
    with mock.patch.object(bpe, "_pattern", wraps=bpe._pattern) as pattern:
        bpe.encode(pa.array([", ".join(words) + ".\nIt's so"]))
    assert pattern.findall.call_count == 1


def test_latin_range_encoding_matches_tokenizers_library():
    path = get_tokenizer_path(PACKING_TOKENIZER)
    parts = (
        ["", " ", "\n", "  "],
        map(chr, range(1, 0x260)),
        ["", "s"],
        ["", ".", "?!", "\n"],
    )
    texts = list(map("".join, product(*parts)))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert BpeTokenizer(path).encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]
