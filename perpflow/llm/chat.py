"""Chat training texts from reply trees.

Messages name the message they reply to, so a conversation is a tree and every leaf
ends one branch. Iterated self-joins with doubling jumps find each message's root,
depth and score from the root, so a chain of n replies takes log2(n) joins. The best
branches of each tree are then traced back to their root and written as one text each.

In the text, ``<|turn|>role<|text|>message<|end|>`` is one turn. A ``<|`` inside a role
or message gets a backslash in between (and one more if some are there already), so
messages can't forge marks, and the text can be read back exactly. All steps are
built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpflow.session import shared_root

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column | str) -> Column:
    """Makes every ``<|`` harmless; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _jumped(open_: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replaces each open jump by one twice as far and adds up what lies between."""
    far = nodes.select("tree", F.col("id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("score").alias("_score"))
    return open_.join(far, ["tree", "up"]).select("tree", "id", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"), (F.col("score") + F.col("_score")).alias("score"))


def _keyed(messages: DataFrame) -> DataFrame:
    """Wraps ``tree`` in a struct, which is never null, so that joins find the messages of a null tree too."""
    return messages.withColumn("tree", F.struct("tree"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages ``tree, id, parent, score`` on the best branches: ``tree, rank, depth, id``.

    A branch runs from a root to a leaf and is worth the sum of its scores; ties go
    to the deeper and then to the smaller leaf id. A message whose parent is missing
    is a root. Replies that form a circle have no root and are on no branch.
    Messages with a null tree are one tree.
    """
    return _best_branches(_keyed(messages), branches).withColumn("tree", F.col("tree.tree"))


def _best_branches(messages: DataFrame, branches: int) -> DataFrame:
    shared_root(messages.sparkSession)
    known = messages.select("tree", F.col("id").alias("parent"), F.col("id").alias("up"))
    nodes = messages.join(known, ["tree", "parent"], "left").select("tree", "id", "up", F.lit(1).cast("bigint").alias("depth"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")).checkpoint()
    size, rooted, open_, hops = nodes.count(), nodes.where("up is null"), nodes.where("up is not null"), []
    # Messages that have reached their root rest; only the others jump on. Those in a circle would do so for ever.
    while 1 << len(hops) <= size and open_.take(1):
        hops.append(open_.select("tree", "id", "up"))
        nodes = _jumped(open_, rooted.unionByName(open_)).checkpoint()
        rooted, open_ = rooted.unionByName(nodes.where("up is null")), nodes.where("up is not null")
    leaves = rooted.join(hops[0].select("tree", F.col("up").alias("id")), ["tree", "id"], "left_anti") if hops else rooted
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("depth"), "id")
    path = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches).select("tree", "rank", "id")
    # From the longest jump down, each adds the ancestors that are as far from those found so far.
    # Every step uses the path twice, so without checkpoints the plan would double each time.
    for hop in reversed(hops):
        path = path.checkpoint()
        path = path.unionByName(path.join(hop, ["tree", "id"]).select("tree", "rank", F.col("up").alias("id")))
    return path.join(rooted.select("tree", "id", "depth"), ["tree", "id"]).select("tree", "rank", "depth", "id")


def single_branch(rows: DataFrame) -> DataFrame:
    """Conversations (``conv_id, turn, role, text``) as trees of one branch: each row replies to the one before it by turn."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.withColumn("id", F.row_number().over(order).cast("bigint"))
    return numbered.select(F.col("conv_id").alias("tree"), "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text", F.lit(1.0).alias("score"))


def format_branches(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One training text per chosen branch: ``tree, rank, formatted, loss_turns``.

    ``messages`` has ``tree, id, parent, role, text, score``; (tree, id) is unique
    and repeats of it are dropped. ``loss_turns`` is the loss mask: for each turn,
    whether its message is trained on. Null roles and texts are empty ones, and
    messages with a null tree are one tree.
    """
    shared_root(messages.sparkSession)
    one = _keyed(messages.dropDuplicates(["tree", "id"])).checkpoint()
    chosen = _best_branches(one.select("tree", "id", "parent", "score"), branches)
    turn = F.concat(F.lit(TURN), escape("role"), F.lit(TEXT), escape("text"), F.lit(END))
    turns = chosen.join(one.select("tree", "id", turn.alias("turn"), F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained")), ["tree", "id"])
    ordered = turns.groupBy("tree", "rank").agg(F.array_sort(F.collect_list(F.struct("depth", "turn", "trained"))).alias("turns"))
    return ordered.select("tree.tree", "rank", F.array_join(F.col("turns.turn"), "").alias("formatted"), F.col("turns.trained").alias("loss_turns"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as ``array<struct<role, text>>``, unescaped."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>", -1), F.lit(2), F.greatest(F.size(F.split(formatted, r"<\|turn\|>", -1)) - 1, F.lit(0)))
    body = lambda t: F.split(F.substring(t, F.lit(1), F.length(t) - len(END)), r"<\|text\|>", -1)
    return F.transform(turns, lambda t: F.struct(unescape(F.element_at(body(t), 1)).alias("role"), unescape(F.element_at(body(t), 2)).alias("text")))


def trained_text(formatted: Column, loss_turns: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(F.arrays_zip(read_turns(formatted).alias("turn"), loss_turns.alias("trained")), lambda t: t["trained"]), lambda t: t["turn"]["text"]), "")
