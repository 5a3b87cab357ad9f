"""Reply trees to training conversations, with DataFrame operations only.

Messages point to the message they answer. Self-joins that double their reach
each time enumerate the path from the root to every leaf: after k joins a leaf
knows its 2**k nearest forebears, so even a long exchange takes few joins. The
paths of a tree are ranked by the scores along them, and every chosen one is
written out as one conversation in which the turns are marked.

A mark is written between "<|" and "|>". Where a text itself holds a "<|", or
one with backslashes before its bar, it gets one more backslash, which reading
takes away again; so no text can pass for a mark, and none is altered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.session import written

START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _matched(left: DataFrame, right: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """A join on ``tree``, where null equals null, and on ``column``."""
    right = right.withColumnsRenamed({"tree": "_tree", column: "_column"})
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col(column) == F.col("_column"))
    return left.join(right, same, how).drop("_tree", "_column")


def reply_chains(df: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """Messages of plain conversations as trees of one branch: ``tree``, ``node`` and ``parent``.

    All columns of ``df`` are kept beside them in the struct ``row``. Each row answers the
    one before it in ``order``; nulls come first, and equal rows follow each other. Rows
    without a conversation form one together.
    """
    rows = df.select(F.col(conversation).alias("tree"), F.struct(*df.columns).alias("row"))
    place = Window.partitionBy("tree").orderBy(*[F.col("row")[c].asc_nulls_first() for c in order])
    return rows.withColumn("node", F.row_number().over(place).cast("long")).withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1)
    )


def leaf_paths(messages: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``node`` and ``steps``: every message on the way from a leaf up to its root.

    ``messages`` has ``tree``, ``node`` (unique in its tree) and ``parent`` (null
    at a root). A reply to a message that isn't there counts as a root.
    """
    nodes = messages.select("tree", "node", "parent")
    there = nodes.select("tree", F.col("node").alias("parent")).distinct()
    above = written(_matched(there, nodes.where("parent IS NOT NULL"), "parent").select("tree", "node", "parent"), "chat")
    parents = above.select("tree", F.col("parent").alias("node")).distinct()
    paths = _matched(nodes, parents, "node", "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("steps")
    )
    reach = 1
    while not above.isEmpty():
        # Everything on a path so far also leads to what lies ``reach`` steps above it.
        further = _matched(paths, above, "node").select("tree", "leaf", F.col("parent").alias("node"), (F.col("steps") + reach).alias("steps"))
        paths = written(paths.unionByName(further), "chat")
        upper = above.select("tree", F.col("node").alias("parent"), F.col("parent").alias("higher"))
        above = written(_matched(above, upper, "parent").select("tree", "node", F.col("higher").alias("parent")), "chat")
        reach *= 2
    return paths


def best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The ``branches`` best paths of each tree by mean ``score``, or all; ties go to the smaller leaf.

    Returns ``tree``, ``leaf``, ``node``, ``steps`` and ``branch`` (from 1). Null scores count as 0.
    """
    scores = messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = leaf_paths(messages)
    means = _matched(paths, scores, "node").groupBy("tree", "leaf").agg(F.avg("score").alias("mean"))
    ranked = means.withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")))
    chosen = ranked if branches is None else ranked.where(F.col("branch") <= branches)
    return _matched(paths, chosen.drop("mean"), "leaf")


def format_conversations(messages: DataFrame, paths: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row for each path: ``tree``, ``leaf``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``role`` and ``text`` beside its place in the tree; null
    counts as empty in both. ``loss_spans`` are the code points (``start``, from 0,
    and ``length``) of the learned role's texts in ``formatted``, in order.
    """
    role, text = (escaped(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    turn = F.struct(
        (-F.col("steps")).alias("at"), F.concat(F.lit(START), role, F.lit(MIDDLE)).alias("head"), text.alias("body"),
        (F.coalesce(F.col("role"), F.lit("")) == learned_role).alias("learned"),
    )
    turns = _matched(paths, messages, "node").groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    size = lambda t: F.length(t["head"]) + F.length(t["body"]) + len(END)
    first = F.expr("named_struct('upto', 0, 'spans', cast(array() as array<struct<start:int,length:int>>))")
    spans = F.aggregate(
        "turns",
        first,
        lambda a, t: F.struct(
            (a["upto"] + size(t)).alias("upto"),
            F.when(t["learned"], F.concat(a["spans"], F.array(F.struct((a["upto"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))))
            .otherwise(a["spans"])
            .alias("spans"),
        ),
        lambda a: a["spans"],
    )
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return turns.select("tree", "leaf", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescaped(F.substring_index(F.substr(p, F.lit(len(START) + 1)), MIDDLE, 1)).alias("role"),
            unescaped(F.substr(p, F.locate(MIDDLE, p) + len(MIDDLE))).alias("text"),
        ),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")
