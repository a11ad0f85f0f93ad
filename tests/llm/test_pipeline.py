import base64
import random
from collections import defaultdict

import numpy as np
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from lateline.llm import queries
from lateline.llm.corpus import read_documents, get_tokenizer_path
from tests.llm.support import make_corpus, get_ngrams, generate_varied_text
from tests.support.compare import collect_dicts, collect_tuples


def test_pipeline_applies_all_stages_despite_task_failures(
    spark, tmp_path, monkeypatch
):
    clean_texts = [generate_varied_text(seed, 600) for seed in range(100, 200)]
    head = generate_varied_text(41)
    tail = generate_varied_text(42)
    passage = "\n".join(clean_texts[2].split("\n")[2:6])
    # Fake credential, used only in this test.
    secret = base64.b64encode(b"token=madeup-value").decode()
    dirty_cases = [
        ("too short", None),
        (generate_varied_text(40, 600).replace(" ", " $$$ "), None),
        (clean_texts[0], None),
        (clean_texts[1].replace(".", " changed.", 3), None),
        (f"{head}\n{passage}\n{tail}", f"{head}\n{tail}"),
        (
            f"{generate_varied_text(43, 600)} {secret}",
            f"{generate_varied_text(43, 600)} [REDACTED]",
        ),
    ]
    input_texts, expected = ([*clean_texts, *texts] for texts in zip(*dirty_cases))
    make_corpus(spark, input_texts).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def fail_after_first_batch(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

    docs_df = read_documents(spark, str(tmp_path))
    flaky_df = docs_df.mapInArrow(fail_after_first_batch, docs_df.schema)
    monkeypatch.setattr(corpus_pipeline, "read_documents", lambda *_: flaky_df)
    token_ids_by_doc = defaultdict(list)
    for segment in collect_dicts(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("start")
    ):
        token_ids_by_doc[segment["doc_id"]] += np.frombuffer(
            segment["ids"], "<u4"
        ).tolist()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == {
        doc_id: text for doc_id, text in enumerate(expected) if text
    }


def test_dedup_removes_near_duplicates_and_keeps_originals(spark):
    def get_shingles(words):
        return set(get_ngrams([word.lower() for word in words], 5))

    rng = random.Random(0)
    originals = [
        generate_varied_text(seed, rng.randint(100, 800)).split() for seed in range(400)
    ]
    near_duplicates = [
        [word if rng.random() > 0.01 else "changed" for word in words]
        for words in originals
    ]
    docs_df = make_corpus(spark, map(" ".join, originals + near_duplicates))
    deduplicated_df = corpus_pipeline.deduplicate_documents(spark, docs_df, "").select(
        "doc_id"
    )
    pairs = enumerate(
        zip(map(get_shingles, originals), map(get_shingles, near_duplicates)),
        len(originals),
    )
    below_threshold_ids = [
        doc_id for doc_id, (a, b) in pairs if 5 * len(a & b) < 4 * len(a | b)
    ]
    assert sorted(doc_id for (doc_id,) in collect_tuples(deduplicated_df)) == [
        *range(len(originals)),
        *below_threshold_ids,
    ]
    assert 0 < len(below_threshold_ids) < 0.1 * len(near_duplicates)
