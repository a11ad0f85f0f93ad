"""Merkle trees over the sections, paragraphs and sentences of texts, in built-in functions only.

A paragraph is a line with its line feed, and its sentences make up all of it, so equal roots mean
equal texts. A section ends after a blank line, or after a paragraph whose hash says so: that gives
flat texts sections too, and an edit does not move the boundaries of other sections.

Every node has a `hash` and its `chars`. The root has `sections`, those have `paragraphs`, and those
`sentences`. A sentence's hash is that of its text, and any other that of its children's hashes in
order. Hashes are SHA-256 in hex, with a prefix for each level.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from lateline.functions.columns import ColumnOrName, as_column
from lateline.llm.corpus import deduplicate_by_id, text_or_empty

LEVELS = ("sections", "paragraphs", "sentences")

# One paragraph in four has a hash below this and ends its section.
_SECTION_BOUNDARY_THRESHOLD = "4"
_PARAGRAPH_PATTERN = r"[^\n]*+\n|[^\n]++"
_SENTENCE_PATTERN = r"(?!\z)(?:[^.!?。！？]++|[.!?](?! ))*+(?:[.!?] |[。！？])?"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, evaluating the value once even if a function over an array refers to it."""
    return transform(array(value), use)[0]


def _sum_by(items: Column, amount: Callable[[Column], Column]) -> Column:
    return aggregate(
        items, lit(0).cast("long"), lambda so_far, item: so_far + amount(item)
    )


def _combine_runs(
    items: Column,
    ends_run: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> Column:
    """`combine` the first and last place of each run. A run ends where `ends_run` of the place."""
    places = transform(items, lambda _, place: place)
    lasts = F.filter(places, lambda place: (place == size(items) - 1) | ends_run(place))

    def combined(ends: Column) -> Column:
        def ending_at(last: Column, run: Column) -> Column:
            return combine(zeroifnull(get(ends, run - 1) + 1), last)

        return transform(ends, ending_at)

    return _let(lasts, combined)


def _hash_node(kind: str, content: Column) -> Column:
    return sha2(concat(lit(f"{kind}:"), content), 256).alias("hash")


def _node(kind: str, level: str, children: Column) -> Column:
    def above(own: Column) -> Column:
        chars = _sum_by(own, lambda child: child["chars"]).alias("chars")
        return struct(
            _hash_node(kind, concat_ws("", own["hash"])), chars, own.alias(level)
        )

    return _let(children, above)


def build_merkle_tree(text: ColumnOrName) -> Column:
    """The tree of a text. A null text has that of the empty text: a root without sections."""

    def sentence(own: Column) -> Column:
        return struct(_hash_node("sentence", own), length(own).alias("chars"))

    def paragraph(line: Column) -> Column:
        sentences = transform(
            regexp_extract_all(line, lit(_SENTENCE_PATTERN), 0), sentence
        )
        return _node("paragraph", "sentences", sentences)

    def sections(lines: Column, paragraphs: Column) -> Column:
        def ends_section(place: Column) -> Column:
            by_hash = paragraphs[place]["hash"] < _SECTION_BOUNDARY_THRESHOLD
            return by_hash | ~lines[place].rlike(r"[^ \t\r\n]")

        def section(first: Column, last: Column) -> Column:
            own = transform(sequence(first, last), lambda place: paragraphs[place])
            return _node("section", "paragraphs", own)

        return _combine_runs(paragraphs, ends_section, section)

    def sections_of(lines: Column) -> Column:
        return _let(transform(lines, paragraph), lambda hashed: sections(lines, hashed))

    lines = regexp_extract_all(text_or_empty(text), lit(_PARAGRAPH_PATTERN), 0)
    return _node("document", "sections", _let(lines, sections_of))


def _node_with_count(node: Column, copies: Column) -> Column:
    return struct(
        node["hash"].alias("hash"), copies.alias("copies"), node.alias("node")
    )


def _unmatched_children(parents: Column, level: str) -> Column:
    """The children of some `_counted` nodes whose copies in the two trees do not cancel out."""

    def children_of(parent: Column) -> Column:
        return transform(
            parent["node"][level],
            lambda child: _node_with_count(child, parent["copies"]),
        )

    def balances(nodes: Column) -> Column:
        def balance(first: Column, last: Column) -> Column:
            copies = _sum_by(
                sequence(first, last), lambda place: nodes[place]["copies"]
            )
            return when(first == last, nodes[last]).otherwise(
                _node_with_count(nodes[last].node, copies)
            )

        return _combine_runs(
            nodes, lambda at: nodes[at].hash != get(nodes, at + 1).hash, balance
        )

    by_hash = sort_array(flatten(transform(parents, children_of)))
    return F.filter(_let(by_hash, balances), lambda own: own["copies"] != 0)


def _unmatched_weight(nodes: Column, levels_below: Sequence[str]) -> Column:
    if not levels_below:
        return _sum_by(
            nodes, lambda leaf: F.abs(leaf["copies"]) * leaf["node"]["chars"]
        )

    def with_children(own: Column) -> Column:
        below = _unmatched_weight(
            _unmatched_children(own, levels_below[0]), levels_below[1:]
        )
        return _sum_by(own, lambda node: F.abs(node["copies"])) + below

    return _let(nodes, with_children)


def tree_similarity(tree: ColumnOrName, other: ColumnOrName) -> Column:
    """From 0 to 1, the share of two trees' weight that lies in branches which both have.

    A sentence weighs its code points and every other node 1. From the root down, branches with
    equal hashes are matched one to one, and only the others are opened. So only equal roots give 1:
    moved sentences leave their paragraphs unmatched, and every surplus copy lowers the likeness.
    """

    def weight(root: Column) -> Column:
        return (
            1
            + root["chars"]
            + _sum_by(root["sections"], lambda own: 1 + size(own.paragraphs))
        )

    tree = as_column(tree)
    other = as_column(other)
    one = lit(1).cast("long")
    unmatched = _unmatched_weight(
        array(_node_with_count(tree, one), _node_with_count(other, -one)), LEVELS
    )
    shared = 1 - unmatched / (weight(tree) + weight(other))
    return when(tree["hash"] == other["hash"], 1.0).otherwise(shared)


def _common_prefix_length(
    node: Column, other: Column, level: str, *below: str
) -> Column:
    """The length of the leading children that two nodes share, on this level and those below."""
    children, others = node[level], other[level]

    def after(n_equal: Column) -> Column:
        skipped = _sum_by(F.slice(children, 1, n_equal), lambda child: child["chars"])
        if not below:
            return skipped
        inside = _common_prefix_length(
            get(children, n_equal), get(others, n_equal), *below
        )
        return skipped + coalesce(inside, lit(0))

    equal = zip_with(children["hash"], others["hash"], lambda a, b: a.eqNullSafe(b))
    return _let((array_position(equal, False) - 1).cast("int"), after)


def first_edit_offset(tree: ColumnOrName, other: ColumnOrName) -> Column:
    """The code points before the first sentence in which two texts differ; null if none does.

    Only the first differing section and its first differing paragraph are descended into.
    """
    tree, other = as_column(tree), as_column(other)
    return when(
        tree["hash"] != other["hash"], _common_prefix_length(tree, other, *LEVELS)
    )


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add, or replace, the `tree` of each whole text and, as `fingerprint`, the hash of its root.

    A null text is an empty one. Rows map one to one, whatever their ids and other columns.
    """
    trees = docs.withColumn("tree", build_merkle_tree("text"))
    return trees.withColumn("fingerprint", col("tree.hash"))


def compare_versions(docs: DataFrame, *versions: str) -> DataFrame:
    """Each row's `doc_id`, `n_chars` and `fingerprint`, set against other texts of that row.

    For each column x of `versions` there are `x_sha256` of its UTF-8, `x_fingerprint`, the
    `likeness` as `near_x` and the `first_edit` as `x_differs_at`. A null text is an empty one, and
    long ones are compared whole. Rows map one to one, and other columns are ignored.
    """
    trees = docs.select(
        "doc_id",
        build_merkle_tree("text").alias("tree"),
        *(build_merkle_tree(name).alias(f"{name}_tree") for name in versions),
        *(sha2(text_or_empty(name), 256).alias(f"{name}_sha256") for name in versions),
    )
    return trees.select(
        "doc_id",
        col("tree.chars").alias("n_chars"),
        *(f"{name}_sha256" for name in versions),
        col("tree.hash").alias("fingerprint"),
        *(col(f"{name}_tree.hash").alias(f"{name}_fingerprint") for name in versions),
        *(
            tree_similarity("tree", f"{name}_tree").alias(f"near_{name}")
            for name in versions
        ),
        *(
            first_edit_offset("tree", f"{name}_tree").alias(f"{name}_differs_at")
            for name in versions
        ),
    )


def find_changed_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """The `start` and `end`, in code points, of the paragraphs that a document's new version adds.

    Both tables have `doc_id` and `text`; null and repeated ids are settled by `one_row_per_id`.
    Only trees are shuffled, and a root or section that both versions have is not opened. A document
    without an old version is new throughout. Swap the tables to find what was removed.
    """

    def roots(docs: DataFrame, is_new: bool) -> DataFrame:
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        placed = lit(is_new).alias("is_new"), lit(0).alias("start")
        return texts.select("doc_id", *placed, build_merkle_tree("text").alias("node"))

    def in_one_version(nodes: DataFrame) -> DataFrame:
        equal = Window.partitionBy("doc_id", "node.hash")
        alone = F.min("is_new").over(equal) == F.max("is_new").over(equal)
        return nodes.withColumn("alone", alone).filter("alone")

    nodes = roots(old, False).union(roots(new, True)).repartition("doc_id")
    siblings = Window.partitionBy("doc_id", "is_new", "start").orderBy("place")
    for level in LEVELS[:2]:
        opened = posexplode(col("node")[level]).alias("place", "node")
        children = in_one_version(nodes).select("doc_id", "is_new", "start", opened)
        children = children.withColumn(
            "end", col("start") + F.sum("node.chars").over(siblings)
        )
        nodes = children.withColumn("start", col("end") - col("node.chars"))
    return in_one_version(nodes).filter("is_new").select("doc_id", "start", "end")
