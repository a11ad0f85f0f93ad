import math
import zlib
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from lateline.llm import queries
from lateline.llm.corpus import get_tokenizer_path
from lateline.llm.hilbert import hilbert_keys
from lateline.llm.packing import assemble_sequences, pack_by_hilbert_order
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text
from tests.support.compare import assert_same_rows, collect_dicts


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


def assert_packed(pieces, texts, path, sequence_length):
    """Assert that each token is in exactly one piece and the pieces fill sequences without gaps."""
    encodings = Tokenizer.from_file(path).encode_batch([text or "" for text in texts])
    ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    pieces = sorted(
        collect_dicts(pieces), key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    position, doc_offsets = 0, [0] * len(texts)
    for piece in pieces:
        doc_id, length = piece["doc_id"], piece["length"]
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < length <= sequence_length - piece["offset"]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[doc_id],
            len(ids[doc_id]),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            ids[doc_id][doc_offsets[doc_id] :][:length]
        )
        position += length
        doc_offsets[doc_id] += length
    assert doc_offsets == list(map(len, ids))
    sort_keys = [(piece["curve_key"], piece["doc_id"]) for piece in pieces]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (7, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_sample_documents(spark, path, sample_dir, sample_texts):
    assert_packed(queries.packed_pieces(spark, sample_dir), sample_texts, path, 1024)


@pytest.mark.usefixtures("as_if_large")
def test_packs_edge_cases_and_duplicates_regardless_of_partitioning(spark, path):
    texts = [*EDGE_CASE_TEXTS, *["a copy"] * 30]
    docs = make_corpus(spark, texts)
    pieces = pack_by_hilbert_order(docs.coalesce(1), path, sequence_length=16)
    assert_packed(queries.compute_piece_checksums(pieces), texts, path, 16)
    assert_same_rows(
        pieces, pack_by_hilbert_order(docs.repartition(3), path, sequence_length=16)
    )


def test_similar_documents_are_adjacent_and_only_last_sequence_is_padded(spark, path):
    alphabets = ["etaoin", "bcdfgh", "абвгде"]
    docs = make_corpus(
        spark, [generate_text(n, 300, alphabets[n % 3]) for n in range(90)]
    )
    pieces = pack_by_hilbert_order(docs.coalesce(2), path)
    sorted_pieces = collect_dicts(pieces.orderBy("sequence_id", "offset"))
    topics = [
        doc_id % 3 for doc_id, _ in groupby(piece["doc_id"] for piece in sorted_pieces)
    ]
    assert sum(a != b for a, b in pairwise(topics)) < 15

    sequences = collect_dicts(
        assemble_sequences(pieces, pad_id=7).orderBy("sequence_id")
    )
    padding = (7).to_bytes(4, "little") * (1024 - sequences[-1]["n_tokens"])
    expected_bytes = b"".join(piece["ids"] for piece in sorted_pieces) + padding
    assert b"".join(sequence["ids"] for sequence in sequences) == expected_bytes
    assert {len(sequence["ids"]) for sequence in sequences} == {4096}


def splitmix64(value: int) -> float:
    """Return the SplitMix64 hash of `value` as a signed fraction between -1 and 1."""
    state = (value + 0x9E3779B97F4A7C15) % 2**64
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        state = (state ^ state >> shift) * multiplier % 2**64
    return state / 2**63 - 2 * (state >= 2**63)


def test_curve_keys_match_reference_projection(spark, path, sample_texts):
    texts, cells = [*sample_texts[:30], ""], []
    for encoding in Tokenizer.from_file(path).encode_batch(texts):
        counts = Counter([*encoding.ids, 0]).items()
        point = [
            sum(n**0.5 * splitmix64(7 * token_id + axis) for token_id, n in counts)
            for axis in range(7)
        ]
        cells.append(
            [int(256 * (coordinate / math.hypot(*point) + 1)) for coordinate in point]
        )
    actual = pack_by_hilbert_order(make_corpus(spark, texts), path).filter("start = 0")
    keys = hilbert_keys(np.array(cells), 9).tolist()
    assert_same_rows(actual.select("doc_id", "curve_key"), enumerate(keys))
