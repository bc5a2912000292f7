"""Conversations from reply trees, formatted as training text with a loss mask.

Messages point to the message they answer. Self-joins that double their reach each time give
every message its depth and the total score of the path from the root, however long the
thread. The best-scored branches of each tree are then followed back to the root, and each
becomes one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.common import materialise

START, END, ROLE_NEWLINE = "<|im_start|>", "<|im_end|>\n", "<|n|>"

# Strings that chat templates use as control marks begin with one of these pairs of parts.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """Put a backslash inside every control string; one more where backslashes already stand."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def thread_links(rows: DataFrame) -> DataFrame:
    """Links of unbranched conversations, whose messages are numbered from 1 and answer the one before.

    They follow from the number of rows alone, so no text is read for them.
    """
    sizes = rows.groupBy(F.col("conv_id").alias("tree_id")).count()
    return (sizes.select("tree_id", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("message_id"))
            .select("tree_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                    F.lit(0.0).alias("score")))


def thread_texts(rows: DataFrame) -> DataFrame:
    """Texts of unbranched conversations, numbered by ``turn``; rows of one turn by role, then text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"),
                       "role", "text")


def reply_paths(links: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, leaf_id, rank, depth, message_id): the ``branches`` best root-to-leaf paths of each tree.

    ``links`` holds (tree_id, message_id, parent_id, score), each message once. Paths rank by
    total score, then length, then smallest leaf id. A parent that does not exist makes its
    message a root; messages that only answer each other in a circle have no root and are on
    no path.
    """
    parents = links.select("tree_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    first = materialise(links.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", "up", F.coalesce("score", F.lit(0.0)).alias("total"),
        F.lit(1).cast("long").alias("depth")), "reply-links")
    longest = first.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    # After k joins a row covers 2**k messages, and no path is longer than its tree. Rows that
    # have reached their root are done; only the others are joined and written again.
    steps, rooted = [first.where("up is not null")], first.where("up is null")
    while 2 ** (len(steps) - 1) < longest and not steps[-1].isEmpty():
        above = rooted.union(steps[-1]).select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"),
            F.col("depth").alias("_depth"))
        reached = materialise(steps[-1].join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("_up").alias("up"), (F.col("total") + F.col("_total")).alias("total"),
            (F.col("depth") + F.col("_depth")).alias("depth")), "reply-links")
        steps.append(reached.where("up is not null"))
        rooted = rooted.union(reached.where("up is null"))
    answered = first.where("up is not null").select("tree_id", F.col("up").alias("message_id")).distinct()
    best = Window.partitionBy("tree_id").orderBy(F.desc("total"), F.desc("depth"), "message_id")
    leaves = (rooted.join(answered, ["tree_id", "message_id"], "left_anti")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches))
    # Each step doubles the part of the paths that is known. What it adds is written, so that
    # the plan grows by one table a step.
    path = materialise(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "rank", "message_id"), "reply-paths")
    for step in reversed(steps):
        higher = path.join(step.select("tree_id", "message_id", "up"), ["tree_id", "message_id"])
        path = path.union(materialise(higher.select("tree_id", "leaf_id", "rank", F.col("up").alias("message_id")),
                                      "reply-paths"))
    return path.join(rooted.select("tree_id", "message_id", "depth"), ["tree_id", "message_id"])


def format_conversations(links: DataFrame, texts: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, leaf_id, rank, formatted, loss_spans) for each chosen path.

    ``links`` is as in :func:`reply_paths`, ``texts`` holds (tree_id, message_id, role, text).
    ``loss_spans`` has (start, length), in code points of ``formatted``, of every assistant
    text. A null role or text is empty; messages without a tree are left out. Control strings
    inside texts are escaped.
    """
    turns = reply_paths(links, branches).join(
        texts.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                      escaped(F.coalesce("text", F.lit(""))).alias("body")), ["tree_id", "message_id"])
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(ROLE_NEWLINE)), F.lit("\n"))
    whole = F.concat("head", "body", F.lit(END))
    path = ["tree_id", "leaf_id", "rank"]
    earlier = Window.partitionBy(*path).orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = (turns.withColumn("head", head).withColumn("whole", whole)
              .withColumn("start", F.coalesce(F.sum(F.char_length("whole")).over(earlier), F.lit(0))
                          + F.char_length("head")))
    turn = F.struct("depth", "whole", "role", "start", F.char_length("body").cast("long").alias("length"))
    in_order = placed.groupBy(*path).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return in_order.select(
        *path, F.array_join(F.transform("turns", lambda t: t["whole"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def parsed_turns(formatted: Column) -> Column:
    """(role, text) of each turn, read back from the formatted text."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.char_length(role) + 2, F.char_length(piece))
        return F.struct(unescaped(F.replace(role, F.lit(ROLE_NEWLINE), F.lit("\n"))).alias("role"),
                        unescaped(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1),
                       lambda p: turn(F.substring(p, len(START) + 1, F.char_length(p))))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(
        spans, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and return checksums of what the formatted text says."""
    read = format_conversations(thread_links(conversations), thread_texts(conversations)).select(
        F.col("tree_id").alias("conv_id"), "formatted", parsed_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
