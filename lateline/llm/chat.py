r"""Format reply tree branches as training texts with a loss mask, and parse them back.

Each turn is formatted as `<|im_start|>role\ntext<|im_end|>\n`. To prevent control token injection,
an extra backslash is inserted wherever `<` is followed by zero or more backslashes and `|`; parsing
removes it. All other text is unchanged. Roles are URL-encoded, which leaves standard roles intact.
"""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from lateline.functions.columns import ColumnOrName
from lateline.llm.batches import text_udf
from lateline.llm.reply_trees import BRANCH_COLUMNS, ReplyTrees, select_best_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINABLE_ROLES = ("assistant",)


def escape_control_tokens(text: ColumnOrName) -> Column:
    """Escape every `<|`, the prefix shared by all control tokens."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescaped(text: ColumnOrName) -> Column:
    """Reverse `escape_control_tokens`."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_conversations(
    trees: ReplyTrees,
    n_branches: int | None = 1,
    trainable_roles: Collection[str] = TRAINABLE_ROLES,
) -> DataFrame:
    """Format each branch from `select_best_branches` as one row.

    The output has the `BRANCH_COLUMNS`, `formatted` and `loss_mask`. For the text of each turn whose
    role is in `trainable_roles`, the mask holds a `start` and an exclusive `end`, in code points of
    `formatted`. Null or empty text produces a turn with an empty span. Nothing is truncated, and
    each conversation is a single value. See `ReplyTrees` for null ids, ties and duplicate rows.
    Other columns are ignored, and empty input returns no rows.
    """
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    branch_window = Window.partitionBy("tree_id", "leaf_id").orderBy("turn")
    turns = (
        select_best_branches(trees, n_branches)
        .withColumn("text", escape_control_tokens("text"))
        .withColumn("block", concat(header, "text", lit(TURN_END)))
        .withColumn("end", F.sum(F.length("block")).over(branch_window) - len(TURN_END))
    )
    span = struct((col("end") - F.length("text")).alias("start"), "end")
    trainable_span = when(col("role").isin(*trainable_roles), span)
    blocks = sort_array(collect_list(struct("turn", "block")))["block"]
    return turns.groupBy(*BRANCH_COLUMNS).agg(
        array_join(blocks, "").alias("formatted"),
        sort_array(collect_list(trainable_span)).alias("loss_mask"),
    )


def parse_turns(formatted: ColumnOrName = "formatted") -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(block: Column) -> Column:
        role = substring_index(block, "\n", 1)
        length = F.length(block) - F.length(role) - 1 - len(TURN_END)
        text = unescaped(substr(block, F.length(role) + 2, length))
        return struct(url_decode(role).alias("role"), text.alias("text"))

    blocks = split(formatted, rf"\Q{TURN_START}\E")
    return transform(F.filter(blocks, lambda _, index: index > 0), parse_turn)


def _slice_mask_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), masks.to_pylist(), strict=True)
    return pa.array(
        [[text[span["start"] : span["end"]] for span in mask] for text, mask in pairs]
    )


def extract_trainable_texts(
    formatted: ColumnOrName = "formatted", mask: ColumnOrName = "loss_mask"
) -> Column:
    """Extract and unescape the text covered by each loss mask span."""
    # Spark's substring would count code points from the start again for each span.
    return transform(
        text_udf(_slice_mask_spans, pa.list_(pa.string()))(formatted, mask), unescaped
    )
