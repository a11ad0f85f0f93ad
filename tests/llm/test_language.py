import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from lateline.llm import language, queries
from lateline.llm.corpus import read_documents
from lateline.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
    with_language,
)
from lateline.llm.viterbi import Trellis
from lateline.llm.words import GOLDEN_GAMMA
from tests.llm.support import collect_column_by_id, make_corpus, generate_text
from tests.support.builders import make_df, read_rows
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples

ALPHABETS = {"north": "etaoinshr", "south": "etaoulmcé", "east": "оеаинтсрв"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 200, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(20)
    ]
    rows += [(generate_text(0), None), (None, "mute"), ("123 456", "numbers")]
    return train_language_model(make_df(spark, "text string, lang string", rows))


@pytest.mark.parametrize("penalty", [0, 2, 5, 100])
@pytest.mark.parametrize("block", [1, 4, 1000])
def test_viterbi_finds_optimal_path_for_every_sequence(penalty, block):
    rng = np.random.default_rng(penalty)
    lengths = rng.integers(0, 7, 60)
    scores = rng.integers(-5, 1, (3, lengths.sum())).astype(np.float32)
    trellis = Trellis(3, penalty)
    sequence_ids = np.repeat(np.arange(60), lengths)
    for i in range(0, lengths.sum(), block):
        trellis.extend(scores[:, i : i + block], sequence_ids[i : i + block])
    run_starts, labels = trellis.runs()
    labels = np.repeat(labels, np.diff(run_starts, append=lengths.sum()))

    def score_path(path, start):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[label, i] for i, label in enumerate(path, start))
            - penalty * switches
        )

    for start, end in pairwise([0, *lengths.cumsum()]):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == best_score


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    predictions = collect_dicts(queries.languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(true_labels)
    for row in predictions:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98


def test_detects_spans_in_mixed_language_text(spark, model):
    word_counts = [("south", 30), ("east", 2), ("north", 90), ("south", 20)]
    parts = [
        (lang, generate_text(99, n_words, ALPHABETS[lang][4:]))
        for lang, n_words in word_counts
    ]
    mixed_text = " ".join(part for _, part in parts)
    loanword_text = generate_text(98, 30, ALPHABETS["north"]).replace("\n", " cumulé ")
    predictions = with_language(make_corpus(spark, [mixed_text, loanword_text]), model)
    mixed_spans, loanword_spans = collect_column_by_id(predictions, "lang_spans")
    assert [
        (span["lang"], mixed_text[span["start"] : span["end"]]) for span in mixed_spans
    ] == parts
    assert len(loanword_spans) == 1
    assert collect_column_by_id(predictions, "lang_pred") == ["north", "north"]
    assert collect_column_by_id(predictions, "score") == pytest.approx(
        [90 / 142, 1], abs=0.05
    )


def test_texts_without_letters_and_in_unknown_scripts(spark, model):
    texts = [None, "", " ", "12 + ½ = 🚆", "щ", "λόγος", "\U00020000"]
    assert model.languages == ["east", "north", "south"]
    for docs in (make_corpus(spark, texts), make_corpus(spark, texts).coalesce(1)):
        predictions = collect_tuples(
            with_language(docs, model).select("lang_pred", "score")
        )
        assert predictions[:5] == [("und", 0.0)] * 4 + [("east", 1.0)]
        assert all(lang in model.languages for lang, _ in predictions[5:])


def test_model_without_training_rows_predicts_undetermined(spark):
    docs = make_corpus(spark, ["some words"])
    predictions = with_language(docs, train_language_model(docs.limit(0)))
    assert collect_column_by_id(predictions, "lang_pred") == ["und"]


def get_char_ngrams(word: str) -> list[int]:
    padded, ngrams = f" {word.lower()} ", []
    for start in range(len(padded)):
        state = 0
        for length, character in enumerate(padded[start : start + 4], 1):
            state = (state + ord(character)) * int(GOLDEN_GAMMA) % 2**64
            ngrams += [state >> 46] * (length > 1)
    return ngrams


def reference_language_spans(
    text: str, counts: dict[str, Counter], totals: dict[str, int]
) -> list[tuple]:
    """Compute spans by keeping a full Viterbi path per language. Scores use 3,072 units per nat."""
    words = list(re.finditer(r"\S+", text))
    paths = dict.fromkeys(sorted(counts), (0, []))
    for word in words:
        scores = {}
        for lang in (
            ["east"] if re.search("[а-я]", word[0].lower()) else ["north", "south"]
        ):
            frequencies = (
                counts[lang][ngram] / totals[lang] for ngram in get_char_ngrams(word[0])
            )
            scores[lang] = sum(
                round(1024 * math.log(0.99 * freq + 0.01 / 2**18))
                for freq in frequencies
            )
        scores = {
            lang: max(score - max(scores.values()), -6 * 3072)
            for lang, score in scores.items()
        }
        best_score, best_labels = max(paths.values(), key=lambda path: path[0])
        for lang, path in paths.items():
            path_score, labels = max(
                path,
                (best_score - 12 * 3072, best_labels),
                key=lambda candidate: candidate[0],
            )
            paths[lang] = path_score + scores.get(lang, -1000 * 3072), [*labels, lang]
    labelled_words = zip(max(paths.values(), key=lambda path: path[0])[1], words)
    runs = (list(run) for _, run in groupby(labelled_words, lambda pair: pair[0]))
    return [(run[0][1].start(), run[-1][1].end(), run[0][0]) for run in runs]


@pytest.mark.parametrize("block_bytes", [1, 200_000, language.BLOCK_BYTES])
def test_labels_match_reference_for_any_block_size(model, monkeypatch, block_bytes):
    monkeypatch.setattr(language, "BLOCK_BYTES", block_bytes)
    counts, rng = {}, random.Random(0)
    for lang, letters in ALPHABETS.items():
        words = " ".join(generate_text(n, 200, letters) for n in range(20)).split()
        counts[lang] = Counter(
            ngram for word in words for ngram in get_char_ngrams(word)
        )
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}
    alphabets = [*ALPHABETS.values(), "etao"]
    texts = [
        " ".join(
            generate_text(n + i, rng.randint(1, 9), rng.choice(alphabets))
            for i in range(n)
        )
        for n in [*range(1, 25), 1500, 3]
    ]
    for text, prediction in zip(
        texts, identify_languages(model, 12, pa.array(texts)).to_pylist(), strict=True
    ):
        spans, letters = reference_language_spans(text, counts, totals), Counter()
        for start, end, lang in spans:
            letters[lang] += sum(map(str.isalpha, text[start:end]))
        assert collect_tuples(prediction["lang_spans"]) == spans
        assert prediction["lang_pred"] == max(sorted(letters), key=letters.get)


def test_ties_are_broken_by_language_name(spark, model):
    rows = [(generate_text(0), "twin b"), (generate_text(0), "twin a")]
    tied_model = train_language_model(make_df(spark, "text string, lang string", rows))
    assert collect_tuples(
        identify_languages(tied_model, 12, pa.array([generate_text(1)])).to_pylist()
    )[0][:2] == ("twin a", 0.5)
    tied_predictions = identify_languages(
        model, 12, pa.array(["shrin оеаин", "оеаин shrin"])
    )
    assert tied_predictions.field("lang_pred").to_pylist() == ["east", "east"]
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            make_df(spark, "text string, lang string", rows), max_languages=1
        )


def test_held_out_labels_do_not_leak_into_predictions(spark, tiny_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    overrides = {
        "lang": when(is_held_out, "xx").otherwise(col("lang")),
        "source": lit("other"),
    }
    relabelled = read_documents(spark, tiny_dir).withColumns(overrides)
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        queries.languages(spark, str(tmp_path)), queries.languages(spark, tiny_dir)
    )


@pytest.mark.parametrize("shape", ["ordinary texts", "one text", "one word"])
def test_memory_is_bounded_with_many_languages(sample_texts, shape):
    long_text = " ".join(sample_texts)[:400_000]
    texts = {
        "ordinary texts": sample_texts[:160],
        "one text": [long_text],
        "one word": ["語" * 10**6],
    }
    tracemalloc.start()
    log_probs = np.random.default_rng(0).integers(
        -17_000, 0, (176, 2**18 + 1), np.int16
    )
    script_mask = np.ones((176, len(language.SCRIPT_RANGES) + 2), bool)
    model = LanguageModel([f"{n:03}" for n in range(176)], log_probs, script_mask)
    predictions = identify_languages(model, 12, pa.array(texts[shape]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert predictions[-1]["lang_spans"][-1]["end"].as_py() == len(
        texts[shape][-1].rstrip()
    )
    assert peak < log_probs.nbytes + 100_000_000 < 200_000_000
