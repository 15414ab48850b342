"""Formats reply trees as training conversations, with a mask of the text that counts for the loss.

A conversation is a path from the first message to a reply without replies.  In its text every message
stands as ``<|im_start|>role``, a line break, the message and ``<|im_end|>`` with a line break.  Inside
roles and messages a backslash is written twice and ``<|`` as ``<\\|``, so no message can close a turn or
open one, and :func:`read_back` returns exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slidekit.llm.storage import stored

START = "<|im_start|>"
END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\\n"))


def reply_chain(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """Turns a flat log into a reply tree: each message answers the one before it.

    Null turns come first; equal turns are ordered by role and text.  Returns ``conversation``,
    ``node``, ``parent`` (null for the first), ``role``, ``text`` and ``score`` 0.
    """
    node = F.row_number().over(Window.partitionBy(conversation).orderBy(turn, role, text)).cast("long")
    return messages.select(
        F.col(conversation).alias("conversation"), node.alias("node"), F.col(role).alias("role"),
        F.col(text).alias("text")).withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def best_paths(tree: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every conversation, one row per message on them.

    A path's score is the mean score of its messages (null: 0); ties go to the smaller leaf.  Columns:
    ``conversation``, ``branch`` from 1, ``depth`` from 0, ``node``.

    Each self-join doubles the distance that a message looks back, so a path of n messages takes about
    log2(n) joins, in which only messages take part that have not reached the first.  Only identifiers and sums take part.  Every step is stored, so that the next one reads it
    instead of repeating all before it.
    """
    size = tree.groupBy("conversation").count().agg(F.max("count")).first()[0] or 0
    nodes = tree.select(F.col("conversation").alias("_c"), F.col("node").alias("up"))
    levels = [stored(tree.join(
        nodes, F.col("conversation").eqNullSafe(F.col("_c")) & (F.col("parent") == F.col("up")), "left")
        .select("conversation", "node", "up",
                F.when(F.col("up").isNull(), 0).otherwise(1).cast("long").alias("steps"),
                F.coalesce("score", F.lit(0.0)).cast("double").alias("total")), "chat-jumps")]
    while 2 ** (len(levels) - 1) < size and not levels[-1].filter("up is not null").isEmpty():
        now = levels[-1]
        above = now.select(F.col("conversation").alias("_c"), F.col("node").alias("_n"),
                           F.col("up").alias("_up"), F.col("steps").alias("_steps"),
                           F.col("total").alias("_total"))
        moved = now.filter("up is not null").join(
            above, F.col("conversation").eqNullSafe(F.col("_c")) & (F.col("up") == F.col("_n")), "left").select(
            "conversation", "node", F.col("_up").alias("up"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"))
        levels.append(stored(now.filter("up is null").unionByName(moved), "chat-jumps"))
    parents = tree.select(F.col("conversation").alias("_c"), F.col("parent").alias("_n")).distinct()
    leaves = levels[-1].filter(F.col("up").isNull()).join(
        parents, F.col("conversation").eqNullSafe(F.col("_c")) & (F.col("node") == F.col("_n")),
        "left_anti")
    ranked = Window.partitionBy("conversation").orderBy(
        F.desc(F.col("total") / (F.col("steps") + 1)), "node")
    paths = stored(leaves.withColumn("branch", F.row_number().over(ranked))
                   .filter(F.col("branch") <= branches)
                   .select("conversation", "branch", F.col("steps").alias("depth"), "node"), "chat-paths")
    for jump, level in reversed(list(enumerate(levels[:-1]))):
        above = level.filter("up is not null").select(
            F.col("conversation").alias("_c"), F.col("node").alias("_n"), "up")
        further = paths.join(above, F.col("conversation").eqNullSafe(F.col("_c"))
                             & (F.col("node") == F.col("_n"))).select(
            "conversation", "branch", (F.col("depth") - 2**jump).alias("depth"),
            F.col("up").alias("node"))
        paths = stored(paths.unionByName(further), "chat-paths")
    return paths


def format_conversations(tree: DataFrame, branches: int = 1,
                         learned_role: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen path of every reply tree.

    ``tree`` has ``conversation``, ``node`` (unique within it), ``parent``, ``role``, ``text`` and
    ``score``.  Returns ``conversation``, ``branch``, ``formatted`` and ``loss_spans``: start and end of
    every ``learned_role`` message in code points of ``formatted``, from 0, end exclusive.  Null roles
    and texts count as empty.  A message whose parent does not exist starts a path.  Messages that answer
    each other in a circle belong to no path.  Rows that repeat a node are one message.
    """
    tree = stored(tree.select("conversation", "node", "parent", "role", "text", "score")
                  .dropDuplicates(["conversation", "node"]), "chat-messages")
    body = tree.select(F.col("conversation").alias("_c"), F.col("node").alias("_n"),
                       F.coalesce("role", F.lit("")).alias("role"),
                       escape(F.coalesce("text", F.lit(""))).alias("body"))
    turns = best_paths(tree, branches).join(
        body, F.col("conversation").eqNullSafe(F.col("_c")) & (F.col("node") == F.col("_n")))
    turns = turns.withColumn("head", F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")))
    length = F.length("head") + F.length("body") + len(END)
    so_far = Window.partitionBy("conversation", "branch").orderBy("depth")
    start = F.sum(length).over(so_far) - F.length("body") - len(END)
    turns = turns.withColumn("turn", F.struct(
        "depth", F.concat("head", "body", F.lit(END)).alias("text"), start.alias("start"),
        (start + F.length("body")).alias("end"), (F.col("role") == learned_role).alias("learned")))
    ordered = F.sort_array(F.collect_list("turn"))
    return turns.groupBy("conversation", "branch").agg(ordered.alias("t")).select(
        "conversation", "branch", F.array_join("t.text", "").alias("formatted"),
        F.transform(F.filter("t", lambda x: x["learned"]),
                    lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
        .alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The messages of a formatted conversation: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    bare = F.transform(turns, lambda t: F.substring(t, len(START) + 1, 2**31 - 1))
    # The role ends at the first line break without a backslash before it.
    role = r"(?s)^((?:[^\\\n]++|\\.)*+)\n(.*)$"
    return F.transform(bare, lambda t: F.struct(
        unescape(F.regexp_extract(t, role, 1)).alias("role"),
        unescape(F.regexp_extract(t, role, 2)).alias("text")))


def masked_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
