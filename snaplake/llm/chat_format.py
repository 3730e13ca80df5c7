"""Formatting reply trees as training conversations.

Messages point to the message they answer. Every path from a first message to
an unanswered one is a branch. Branches are listed by self-joins that double
their reach in each round, ranked by score within their tree, and written out
as one text each, with the stretches that carry loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

TURN_START, TURN_END = "### ", "</turn>\n"
# Every backslash of a text is coded itself, so a backslash before a letter is
# always one of these codes and reading them back in reverse order is exact.
CODES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"))
ROLE_CODES = (*CODES, ("\n", "\\n"))
LOSS_ROLE = "assistant"


def escape(text: Column, codes: tuple = CODES) -> Column:
    for plain, code in codes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ROLE_CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def reply_chain(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees with one branch: each turn answers the one
    before. Turns that repeat a number follow each other by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    n = F.row_number().over(order).cast("long")
    return conversations.select(
        F.col("conv_id").alias("tree"), n.alias("message"), F.when(n > 1, n - 1).alias("answers"), "role", "text",
        F.lit(0.0).alias("score"),
    )


def branches(messages: DataFrame) -> DataFrame:
    """Every message of every branch: ``tree`` (never null), ``leaf``,
    ``message`` and its distance ``back`` from the leaf.

    A message whose parent is absent starts a tree of its own. Messages that
    answer each other in a circle have no first message, so trees with such a
    circle give no branch.
    """
    links = stored(messages.select("tree", "message", "answers"), "reply-links")
    parents = links.select("tree", F.col("answers").alias("message")).distinct()
    paths = links.join(parents, ["tree", "message"], "left_anti").select(
        "tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("back")
    )
    known = links.select("tree", F.col("message").alias("answers"))
    up = links.where("answers IS NOT NULL").join(known, ["tree", "answers"], "left_semi").select("tree", "message", "answers")
    reach, most = 1, links.count()
    while not (up := stored(up, "reply-pointers")).isEmpty():
        if reach > most:
            return paths.join(up.select("tree").distinct(), "tree", "left_anti")
        further = paths.join(up, ["tree", "message"]).select(
            "tree", "leaf", F.col("answers").alias("message"), (F.col("back") + reach).alias("back")
        )
        paths = stored(paths.unionByName(further), "reply-paths")
        above = up.select("tree", F.col("message").alias("answers"), F.col("answers").alias("next"))
        up = up.join(above, ["tree", "answers"]).select("tree", "message", F.col("next").alias("answers"))
        reach *= 2
    return paths


def format_branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One text per branch, with its rank in its tree by mean message score.

    ``messages`` has ``tree``, ``message``, ``answers``, ``role``, ``text`` and
    ``score``. Null roles and texts are empty, null scores count as 0. With
    ``best``, only so many branches of each tree are written. ``loss`` lists
    the assistant texts as stretches of ``formatted`` in code points. Messages
    with a null ``tree`` are one tree.
    """
    # A struct is never null itself, so joins match a null tree as well.
    messages = messages.withColumn("tree", F.struct(F.col("tree").alias("id"), F.col("tree").isNull().alias("missing")))
    content = messages.select(
        "tree",
        "message",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    head = F.concat(F.lit(TURN_START), escape(F.col("role"), ROLE_CODES), F.lit("\n"))
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("end") - F.char_length("body") - len(TURN_END)
    stretch = F.struct(start.alias("first"), (start + F.char_length("body")).alias("end"))
    turns = (
        branches(messages)
        .join(content, ["tree", "message"])
        .withColumn("head", head)
        .withColumn("body", escape(F.col("text")))
        .withColumn("end", F.sum(F.char_length("head") + F.char_length("body") + len(TURN_END)).over(so_far))
        .withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
    )
    written = turns.groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("back")).alias("n"), "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("role") == LOSS_ROLE, stretch))).alias("loss"),
        F.avg("score").alias("score"),
    )
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    ranked = written.withColumn("rank", rank)
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    return ranked.select(F.col("tree.id").alias("tree"), "leaf", "rank", "score", F.array_join("pieces.piece", "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    pieces = F.split(formatted, TURN_END, -1)
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.substring(F.substring_index(p, "\n", 1), len(TURN_START) + 1, 1 << 30)).alias("role"),
            unescape(F.substr(p, F.char_length(F.substring_index(p, "\n", 1)) + 2)).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    texts = F.transform(loss, lambda s: unescape(F.substr(formatted, (s["first"] + 1).cast("int"), (s["end"] - s["first"]).cast("int"))))
    return F.array_join(texts, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what the output reads back as."""
    said = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = read_loss(F.col("formatted"), F.col("loss"))
    return format_branches(reply_chain(conversations)).select(
        F.col("tree").alias("conv_id"),
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
