import hashlib
import re
from collections import Counter
from itertools import pairwise, takewhile

import pytest

from lateline.llm import fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_corpus,
    generate_text,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plans import get_plan


def split_sentences(text: str | None) -> list[str]:
    return list(filter(None, re.split("(?<=[.!?] )|(?<=[。！？])|(?<=\n)", text or "")))


def reference_nodes(text: str | None) -> list[tuple[str, int]]:
    """Return the hash and weight of every Merkle tree node, with the root last."""
    nodes, sections = [], [[]]

    def add_node(level, parts, weight=1):
        digest = hashlib.sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()
        nodes.append((digest, weight))
        return digest

    for line in filter(None, re.split("(?<=\n)", text or "")):
        sentence_hashes = [
            add_node("sentence", sentence, len(sentence))
            for sentence in split_sentences(line)
        ]
        sections[-1].append(add_node("paragraph", sentence_hashes))
        if sections[-1][-1] < "4" or not line.strip(" \t\r\n"):
            sections.append([])
    add_node(
        "document", [add_node("section", section) for section in sections if section]
    )
    return nodes


def plain_root(text: str | None) -> str:
    return reference_nodes(text)[-1][0]


def reference_similarity(text: str | None, other: str | None) -> float:
    def sum_weights(nodes):
        return sum(weight * count for (_, weight), count in nodes.items())

    nodes = Counter(reference_nodes(text))
    other_nodes = Counter(reference_nodes(other))
    return 2 * sum_weights(nodes & other_nodes) / sum_weights(nodes + other_nodes)


def test_root_hashes_match_reference_without_python_udfs(spark, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts[:200],
        "x\n",
        "\nx",
        "\n".join(map(str, range(50_000))),
    ]
    actual = fingerprints.with_fingerprint(make_corpus(spark, texts))
    assert not re.search("EvalPython|InArrow|InPandas", get_plan(actual))
    roots = collect_column_by_id(actual, "fingerprint")
    assert roots == list(map(plain_root, texts))
    assert len(set(roots)) == len({text or "" for text in texts})


@pytest.mark.parametrize("between", ["\n", " ", "。"])
@pytest.mark.parametrize("n_joined", [20, -1])
def test_similarity_and_first_edit_offset_match_reference(spark, between, n_joined):
    text = generate_text(1, 600).replace("\n", between, n_joined)
    variants = [
        text,
        None,
        generate_text(2),
        text[:2000],
        text + "\n",
        text + "\nmore",
        "new\n" + text,
    ]
    variants += [text[:i] + "é" + text[i:] for i in range(0, len(text), 97)]
    pairs = [
        (None, ""),
        *((text, variant) for variant in variants),
        *((variant, text) for variant in variants),
    ]

    def compute_expected(a, b):
        if (a or "") == (b or ""):
            return 1.0, None
        common_prefix = takewhile(
            lambda pair: pair[0] == pair[1], zip(split_sentences(a), split_sentences(b))
        )
        return pytest.approx(reference_similarity(a, b)), sum(
            len(sentence) for sentence, _ in common_prefix
        )

    texts = make_df(spark, "a string, b string", pairs)
    trees = texts.select(
        *(fingerprints.build_merkle_tree(name).alias(name) for name in "ab")
    )
    actual = trees.select(
        fingerprints.tree_similarity("a", "b"), fingerprints.first_edit_offset("a", "b")
    )
    assert collect_tuples(actual) == [compute_expected(*pair) for pair in pairs]


def test_similarity_is_one_only_for_identical_texts(spark, sample_texts):
    pairs = [
        ("One. Two. Three. ", "Three. One. Two. "),
        ("One. ", "One. " * 1000),
        ("a", "b"),
    ]
    pairs += [(a, a[: len(a) // 2] + b[:99]) for a, b in pairwise(sample_texts[:60])]
    pairs += [
        *pairwise(EDGE_CASE_TEXTS),
        ("a\nb\n", "b\na\n"),
        ("a\n\n" * 5, "a\n\n" * 6),
    ]
    rows = [(doc_id, *pair, "extra") for doc_id, pair in enumerate(pairs)]
    docs = make_df(spark, "doc_id long, text string, new string, tree string", rows)
    actual = fingerprints.compare_versions(docs, "new")
    assert not re.search("EvalPython|InArrow|InPandas", get_plan(actual))
    for (_, *fields, similarity, _), (text, new_text) in zip(
        sorted(collect_tuples(actual)), pairs, strict=True
    ):
        digest = hashlib.sha256((new_text or "").encode()).hexdigest()
        assert fields == [
            len(text or ""),
            digest,
            plain_root(text),
            plain_root(new_text),
        ]
        assert similarity == pytest.approx(reference_similarity(text, new_text))
        assert (similarity == 1) == ((text or "") == (new_text or ""))
    assert [round(reference_similarity(*pair), 3) for pair in pairs[:3]] == [
        0.85,
        0.002,
        0,
    ]


def test_diff_skips_unchanged_sections(spark):
    # If the first section were expanded, its line would match the added one and hide the change.
    old_docs = make_corpus(spark, ["a\n\n"])
    new_docs = make_corpus(spark, ["a\n\na\nb"])
    assert_same_rows(
        fingerprints.find_changed_paragraphs(old_docs, new_docs), [(0, 3, 5), (0, 5, 6)]
    )


def test_finds_changed_paragraph_offsets(spark):
    old_docs = make_corpus(spark, ["a\nb\nc", "same", "gone\nstays\n", None, "emptied"])
    new_docs = make_corpus(
        spark, ["a\né🚆\nb\nd", "same", "stays\n", "filled", None, "new\none"]
    )
    expected = [(0, 2, 5), (0, 7, 8), (3, 0, 6), (5, 0, 4), (5, 4, 7)]
    assert_same_rows(fingerprints.find_changed_paragraphs(old_docs, new_docs), expected)
