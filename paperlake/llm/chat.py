"""Conversations from reply trees, formatted for training.

Messages name the message they answer. Self-joins that double their stride enumerate every path
from a root to a leaf; branches are ranked by their mean score and each chosen path becomes one
text, with the spans on which a model is trained.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.session import materialize, run_dir

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """The text with a backslash more in each ``<|``, so that it holds no control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[dict]]:
    """One text of all ``(role, text)`` turns, and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape((role or '').replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
        body = escape(text or "")
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` wrote."""
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(plain(role), unescape(body)) for role, body in _TURN.findall(text)]


def reply_paths(messages: DataFrame) -> DataFrame:
    """``(tree_id, leaf_id, message_id, above)`` for each message on each path from root to leaf.

    ``messages`` has ``tree_id, message_id, parent_id``; ``above`` counts from the leaf up. A
    message without parent, or whose parent is not there, is a root. Round k joins what is found
    with the ancestors 2^k above, so a thread of a thousand replies takes ten rounds. Replies
    that lead into a circle have no root and are left out. Messages with a null ``tree_id`` are
    one tree.
    """
    spark = messages.sparkSession
    folder = run_dir(spark, "reply-paths")
    # in a struct, a null id equals another
    nodes = messages.select(F.struct("tree_id").alias("tree_id"), "message_id", "parent_id")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    up = materialize(nodes.join(known, ["tree_id", "parent_id"]).select(
        "tree_id", F.col("message_id").alias("node"), F.col("parent_id").alias("ancestor")), f"{folder}/up-0")
    parents = up.select("tree_id", F.col("ancestor").alias("message_id"))
    leaves = nodes.join(parents, ["tree_id", "message_id"], "left_anti")
    found = materialize(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), F.col("message_id").alias("node"),
                                      F.lit(0).cast("long").alias("above")), f"{folder}/found-0")
    roots = nodes.select("tree_id", F.col("message_id").alias("node")).join(
        up.select("tree_id", "node"), ["tree_id", "node"], "left_anti")
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    step = 0
    while 2**step < largest and not up.isEmpty():
        higher = found.join(up, ["tree_id", "node"]).select(
            "tree_id", "leaf_id", F.col("ancestor").alias("node"), (F.col("above") + 2**step).alias("above"))
        further = up.select("tree_id", F.col("node").alias("below"), F.col("ancestor").alias("node")).join(
            up, ["tree_id", "node"]).select("tree_id", F.col("below").alias("node"), "ancestor")
        step += 1
        found = materialize(found.unionByName(higher), f"{folder}/found-{step}")
        up = materialize(further, f"{folder}/up-{step}")
    rooted = found.join(roots, ["tree_id", "node"]).select("tree_id", "leaf_id")
    return found.join(rooted, ["tree_id", "leaf_id"], "left_semi").select(
        "tree_id.tree_id", "leaf_id", F.col("node").alias("message_id"), "above")


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree_id, leaf_id, score, text, loss)``: the ``branches`` best paths of each tree as texts.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``. A path's score is the
    mean of its messages' (null counts as 0); ties go to the smallest leaf. Null roles and texts
    are empty, messages without an id are left out, and of rows that share one the smallest in
    order of their columns stays. Messages with a null ``tree_id`` are one tree. ``loss`` holds the spans of the assistant's texts.
    """
    first = F.min(F.struct("parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))).alias("m")
    single = messages.where("message_id is not null").groupBy("tree_id", "message_id").agg(first).select("tree_id", "message_id", "m.*")
    single = materialize(single, f"{run_dir(messages.sparkSession, 'reply-trees')}/messages")
    told = single.select(F.struct("tree_id").alias("tree"), "message_id", "role", "text", "score")
    scored = reply_paths(single).withColumn("tree", F.struct("tree_id")).join(told, ["tree", "message_id"])
    turn = F.struct((-F.col("above")).alias("place"), "role", "text")
    paths = scored.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"), F.sort_array(F.collect_list(turn)).alias("turns"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    best = paths.withColumn("place", F.row_number().over(order)).where(F.col("place") <= branches)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in part.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array([t for t, _ in made], pa.string()),
                                                  pa.array([s for _, s in made], spans)], ["tree_id", "leaf_id", "score", "text", "loss"])

    kind = lambda c: single.schema[c].dataType.simpleString()
    return best.select("tree_id", "leaf_id", "score", "turns").mapInArrow(
        formatted, f"tree_id {kind('tree_id')}, leaf_id {kind('message_id')}, score double, text string, loss array<struct<start:long,end:long>>")


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations of ``conv_id, turn, role, text`` as reply trees: each row answers the one before.

    Rows of one turn follow each other in order of role and text; repeated rows are kept.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    return numbered.select(F.col("conv_id").alias("tree_id"), "message_id",
                           F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role", "text",
                           F.lit(0.0).alias("score"))
