"""Build reply trees and extract their root-to-leaf branches as conversations.

Pointer jumping doubles each message's ancestor distance with every self-join, so depth d takes
log2(d) passes over narrow rows. These passes sum each branch's length and score for ranking. Only
the selected branches are then expanded, by replaying the same jumps from longest to shortest. No
pass needs a whole tree in one task or a whole path in one row, and none carries message text.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from lateline.llm.corpus import text_or_empty
from lateline.scaling.crowding import detect_skewed_groups
from lateline.scaling.groups import first_per_group
from lateline.scaling.joins import splittable_join, union_all
from lateline.scaling.series import Series
from lateline.storage.scratch import materialize, materialize_result

BRANCH_COLUMNS = ["tree_id", "leaf_id", "rank", "score"]

_MESSAGE_KEY = ["tree_id", "message_id"]
_BODY_KEY = ["tree_id", "body_id"]
_PATH_TOTAL_COLUMNS = ["n_turns", "n_scores", "score_sum"]


def _with_body_id(df: DataFrame, *columns: Column | str) -> DataFrame:
    messages = df.select(
        *columns, *(text_or_empty(name).alias(name) for name in ("role", "text"))
    )
    return messages.filter(isnotnull("tree_id")).withColumn(
        "body_id", xxhash64("role", "text")
    )


@dataclass(frozen=True)
class ReplyTrees:
    """Messages with their reply structure stored separately from their content.

    `links` has one row per `tree_id` and `message_id`, with its `parent_id`, `score` and `body_id`.
    `bodies` has the `role` and `text` for each `tree_id` and `body_id`, and may contain duplicates.
    """

    links: DataFrame
    bodies: DataFrame

    @classmethod
    def of_messages(cls, messages: DataFrame) -> Self:
        """Build from `tree_id`, `message_id`, `parent_id`, `role`, `text` and a numeric `score`.

        A null role or text becomes empty, and rows with a null tree or message id are dropped.
        Duplicate ids resolve to the highest-scoring row. Other columns are ignored.
        """
        # Decimal sums are order-independent, so branches with equal scores tie exactly.
        score = col("score").try_cast("decimal(28, 9)").alias("score")
        rows = _with_body_id(messages, *_MESSAGE_KEY, "parent_id", score).dropna(
            subset="message_id"
        )
        sort_keys = [isnull("score"), -col("score"), "parent_id", "body_id"]
        links = first_per_group(
            rows, _MESSAGE_KEY, sort_keys, ["parent_id", "score", "body_id"]
        )
        return cls(links, rows.select(*_BODY_KEY, "role", "text"))

    @classmethod
    def of_turns(cls, turns: DataFrame) -> Self:
        """Build linear reply chains from logs with `conv_id`, `turn`, `role` and `text`.

        Every row with a `conv_id` is a turn, including duplicates. Null turns sort last, and ties
        are broken by role and a hash of the text. A null role or text becomes empty. Turns of a
        skewed conversation are numbered in slices across multiple tasks.
        """
        rows = _with_body_id(turns, col("conv_id").alias("tree_id"), "turn")
        sort_keys = [isnull("turn"), zeroifnull("turn"), "role", "body_id"]
        turn_order = Series(
            ["tree_id"], sort_keys, detect_skewed_groups(rows, ["tree_id"])
        )
        numbered = turn_order.with_number(rows.drop("text"), "message_id")
        links = numbered.select(*_BODY_KEY, "message_id").withColumns(
            {
                "parent_id": col("message_id") - 1,
                "score": lit(None).cast("decimal(28, 9)"),
            }
        )
        return cls(links, rows.select(*_BODY_KEY, "role", "text"))


def _compute_totals_and_ancestors(
    links: DataFrame,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return root-to-message `_PATH_TOTAL_COLUMNS` and ancestors 1, 2, 4, ... levels `above`."""
    parents = links.select("tree_id", "message_id", "message_id")
    segments = splittable_join(
        links,
        parents.toDF("tree_id", "parent_id", "above"),
        ["tree_id", "parent_id"],
        "left",
    ).select(
        *_MESSAGE_KEY,
        "above",
        lit(1).cast("long").alias("n_turns"),
        isnotnull("score").cast("long").alias("n_scores"),
        zeroifnull("score").alias("score_sum"),
    )
    resolved, jump_tables = [], []
    while True:
        segments = materialize(segments)
        resolved.append(segments.filter(isnull("above")))
        n_segments, n_unresolved = segments.select(count("*"), count("above")).first()
        # If no message reaches a root in this pass, the rest are in a cycle or descend from one.
        if n_unresolved in (0, n_segments):
            return union_all(resolved), jump_tables
        jump_tables.append(segments.filter(isnotnull("above")))
        lookup = union_all([*resolved, jump_tables[-1]]).select(
            *_MESSAGE_KEY, struct("above", *_PATH_TOTAL_COLUMNS)
        )
        lookup = lookup.toDF("tree_id", "above", "upper")
        updated_totals = (
            (col(name) + col("upper")[name])
            .cast(segments.schema[name].dataType)
            .alias(name)
            for name in _PATH_TOTAL_COLUMNS
        )
        extended = splittable_join(jump_tables[-1], lookup, ["tree_id", "above"])
        segments = extended.select(*_MESSAGE_KEY, "upper.above", *updated_totals)


def _build_branch_paths(links: DataFrame, n_branches: int | None) -> DataFrame:
    """Return each selected branch's messages with `BRANCH_COLUMNS`, 0-based `turn` and `body_id`."""
    links = materialize(links)
    totals, jump_tables = _compute_totals_and_ancestors(links)
    parents = links.select("tree_id", col("parent_id").alias("message_id")).distinct()
    leaves = totals.join(parents, _MESSAGE_KEY, "left_anti").select(
        *_MESSAGE_KEY,
        col("message_id").alias("leaf_id"),
        try_divide("score_sum", "n_scores").cast("double").alias("score"),
        (col("n_turns") - 1).alias("turn"),
    )
    sort_keys = [isnull("score"), -zeroifnull("score"), -col("turn"), "leaf_id"]
    rank_order = Series(
        ["tree_id"], sort_keys, detect_skewed_groups(links, ["tree_id"])
    )
    paths = rank_order.with_number(leaves, "rank")
    if n_branches is not None:
        paths = paths.filter(col("rank") <= n_branches)

    for level, jumps in reversed(list(enumerate(jump_tables))):
        ancestor = col("above").alias("message_id"), (col("turn") - 2**level).alias(
            "turn"
        )
        self_and_ancestor = inline(
            array(struct("message_id", "turn"), struct(*ancestor))
        )
        joined = splittable_join(
            paths, jumps.select(*_MESSAGE_KEY, "above"), _MESSAGE_KEY, "left"
        )
        paths = joined.select(*BRANCH_COLUMNS, self_and_ancestor).filter(
            isnotnull("message_id")
        )
    return splittable_join(paths, links.select(*_MESSAGE_KEY, "body_id"), _MESSAGE_KEY)


def select_best_branches(trees: ReplyTrees, n_branches: int | None = 1) -> DataFrame:
    """Return the turns of each tree's top `n_branches` branches, or of all branches if None.

    Each row has `BRANCH_COLUMNS`, a 0-based `turn`, `message_id`, `role` and `text`. A branch's
    `score` is the mean of its messages' non-null scores. `rank` starts at 1 and orders by
    descending score (nulls last), then descending length, then `leaf_id`. A message whose parent is
    null or missing is a root, so a tree may have several. Messages in a cycle or descending from
    one have no root and are excluded. Trees may be of any size and depth. Empty input returns no
    rows.
    """
    paths = materialize_result(lambda: _build_branch_paths(trees.links, n_branches))
    bodies = trees.bodies.select(*_BODY_KEY, struct("role", "text").alias("said"))
    combined = union_all([bodies, paths])
    if detect_skewed_groups(combined, ["tree_id"]) is None:
        # Partition by tree to colocate texts and paths in the task that will also format them.
        window = (
            Window.partitionBy(*_BODY_KEY)
            .orderBy("turn")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        turns = combined.repartition("tree_id").withColumn(
            "said", first("said").over(window)
        )
    else:
        turns = splittable_join(paths, bodies.dropDuplicates(_BODY_KEY), _BODY_KEY)
    return turns.filter(isnotnull("turn")).select(
        *BRANCH_COLUMNS, "turn", "message_id", "said.*"
    )
