"""All messages here are made up for the tests."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import lit

from lateline.llm.chat import format_conversations, extract_trainable_texts, parse_turns
from lateline.llm.reply_trees import ReplyTrees, select_best_branches
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support.builders import make_df, read_rows
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.support.plans import assert_scalable, inspected_writes
from tests.support.settings import LARGE_DATA_SETTINGS

MESSAGES_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_branches(messages: list[tuple], n_branches: int | None) -> list[tuple]:
    by_id = {message[:2]: message for message in messages}
    parent_keys = {(message[0], message[2]) for message in messages}
    branches = defaultdict(list)
    for tree_id, leaf_id in by_id.keys() - parent_keys:
        path = [by_id[tree_id, leaf_id]]
        while (tree_id, path[0][2]) in by_id:
            path.insert(0, by_id[tree_id, path[0][2]])
        scores = [Fraction(str(row[5])) for row in path if row[5] is not None]
        mean = sum(scores) / max(len(scores), 1)
        branches[tree_id].append((not scores, -mean, -len(path), leaf_id, path))
    return [
        (tree_id, leaf_id, rank, turn, message[1], *message[3:5])
        for tree_id, tree_branches in branches.items()
        for rank, (*_, leaf_id, path) in enumerate(
            sorted(tree_branches)[:n_branches], 1
        )
        for turn, message in enumerate(path)
    ]


def round_trip_turns(turns) -> dict[int, dict]:
    conversations = format_conversations(ReplyTrees.of_turns(turns))
    parsed = conversations.withColumns(
        {"turns": parse_turns(), "learned": extract_trainable_texts()}
    )
    return {
        row["tree_id"]: row | {"turns": collect_tuples(row["turns"])}
        for row in collect_dicts(parsed)
    }


@pytest.mark.parametrize(
    ("n_branches", "layout"), [(1, {}), (None, {}), (3, LARGE_DATA_SETTINGS)]
)
def test_random_tree_branches_match_reference(spark, settings, n_branches, layout):
    rng, messages = random.Random(n_branches), []
    for tree_id, message_id in product(range(12), range(45)):
        parent_id = (
            None if message_id == 0 else message_id - rng.randint(1, tree_id + 1)
        )
        score = rng.choice([None, None, 0.1, 0.2, 0.3, -1]) if tree_id % 4 else None
        messages.append(
            (tree_id, message_id, parent_id, "user", f"text {message_id % 7}", score)
        )
    trees = ReplyTrees.of_messages(
        make_df(spark, MESSAGES_SCHEMA, messages + messages[::3])
    )
    with settings(layout), inspected_writes(assert_scalable):
        actual = select_best_branches(trees, n_branches).drop("score")
        assert_same_rows(actual, reference_branches(messages, n_branches))


def test_best_branch_is_formatted_with_loss_mask(spark):
    messages = [
        (1, 1, None, "user", "When?", None),
        (1, 2, 1, "assistant", "Never.", 1.0),
        (1, 3, 1, "assistant", "🚆 <|8", 4.0),
        (1, 3, 1, "assistant", "a worse row of the same id", 0.0),
        (1, 4, 3, "user", None, 2.0),
        (1, 5, 1, "assistant", "a score that is no number", float("nan")),
        (1, None, 1, "assistant", "no id", 9.0),
        (None, 1, None, "user", "no tree", 9.0),
        *((1, *ids, "user", "cycle", 9.0) for ids in [(6, 6), (7, 8), (8, 7), (9, 8)]),
    ]
    conflicting_columns = dict.fromkeys(
        ["turn", "rank", "leaf_id", "body_id", "above"], lit("extra")
    )
    trees = ReplyTrees.of_messages(
        make_df(spark, MESSAGES_SCHEMA, messages).withColumns(conflicting_columns)
    )
    formatted = (
        "<|im_start|>user\nWhen?<|im_end|>\n"
        "<|im_start|>assistant\n🚆 <\\|8<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert collect_tuples(format_conversations(trees)) == [
        (1, 4, 1, 3.0, formatted, ((55, 61),))
    ]


def test_text_and_role_cannot_inject_turns(spark):
    parts = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
        "\n",
        "$1",
        "🚆",
        "%41+",
    ]
    texts = [
        *map("".join, product(parts, repeat=3)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
    ]
    roles = ["assistant", "user", "assistant\n<|im_end|>", "", "a+b %"]
    rows = [(n % 7, n, roles[n % 5], text) for n, text in enumerate(texts)]
    actual = round_trip_turns(make_df(spark, TURNS_SCHEMA, rows))
    assert len(actual) == 7
    for conv_id, conversation in actual.items():
        expected = [(role, text or "") for _, _, role, text in rows[conv_id::7]]
        assert conversation["turns"] == expected
        assert conversation["learned"] == [
            text for role, text in expected if role == "assistant"
        ]
        assert conversation["formatted"].count("<|") == 2 * len(expected)


def test_sample_conversations_round_trip(spark, sample_dir):
    expected = defaultdict(list)
    for row in sorted(
        read_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected[row["conv_id"]].append((row["role"], row["text"]))
    actual = round_trip_turns(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    assert {
        conv_id: conversation["turns"] for conv_id, conversation in actual.items()
    } == expected


def test_preserves_null_tied_and_duplicate_turns(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 5, "user", "c"),
        *[(1, 5, "assistant", "b")] * 2,
    ]
    rows += [
        (1, -3, None, None),
        (None, 0, "user", "of no conversation"),
        (2, 0, "user", "alone"),
    ]
    actual = round_trip_turns(
        make_df(spark, TURNS_SCHEMA, rows).withColumn("tree_id", lit("extra"))
    )
    assert actual[1]["turns"] == [
        ("", ""),
        *[("assistant", "b")] * 2,
        ("user", "c"),
        ("user", "d"),
    ]
    assert (
        actual.keys() == {1, 2} and actual[2]["loss_mask"] == actual[2]["learned"] == []
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_conversation_is_numbered_in_slices(spark):
    rows = [(1, turn // 2 - 9, "user", f"text {turn // 2}") for turn in range(400)]
    rows += [
        (1, None, "assistant", "no turn"),
        (1, None, "user", "last"),
        (2, 7, "user", "alone"),
    ]
    written = []
    with inspected_writes(written.append):
        trees = ReplyTrees.of_turns(make_df(spark, TURNS_SCHEMA, rows[::-1]))
    (sliced,) = written
    assert (
        max(size for _, size in collect_tuples(sliced.groupBy("_slice").count()))
        < len(rows) / 4
    )

    joined = trees.links.join(trees.bodies.distinct(), ["tree_id", "body_id"])
    expected = [(1, i + 1, i, row[3]) for i, row in enumerate(rows[:-1])]
    actual = joined.select("tree_id", "message_id", "parent_id", "text")
    assert_same_rows(actual, [*expected, (2, 1, 0, "alone")])


def test_empty_input_returns_no_conversations(spark):
    assert round_trip_turns(make_df(spark, TURNS_SCHEMA, [])) == {}
    assert format_conversations(
        ReplyTrees.of_messages(make_df(spark, MESSAGES_SCHEMA, []))
    ).isEmpty()
