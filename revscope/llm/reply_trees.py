"""Conversations for training from trees of replies.

In a tree of replies each message answers another. Every way from a first
message to one without an answer is a conversation. The ways are found with
joins of the reply table with itself that double the distance each time, so
their number grows with the logarithm of the longest conversation. All of it
runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revscope.llm.storage import stored

TURN, ROLE_END, TURN_END, NEWLINE = "<|im_start|>", "\n", "<|im_end|>", "<|newline|>"
# What a chat template could take for a command, in its own or others' formats:
# <|im_start|> <|im_end|> <|newline|> <|endoftext|> <s> </s> [INST] [/INST]
CONTROL = r"(\|im_start\|>|\|im_end\|>|\|newline\|>|\|endoftext\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """Put a backslash behind the first character of each control string.

    One that has backslashes there already gets one more, so ``unescaped``
    restores every text.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def linear_replies(conversations: DataFrame) -> DataFrame:
    """A reply table of conversations whose turns answer one another in order.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows of
    the same turn follow each other by role, then text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("message_id"))
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.select("conv_id", "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """All ways from a root to a leaf: ``conv_id``, ``leaf_id``, ``message_id``, ``up``.

    ``up`` is the distance from the leaf. A message whose parent is missing is a
    root. Messages that answer each other in a circle have no root and no way.
    """
    known = messages.select("conv_id", "message_id")
    replies = messages.where("parent_id is not null").select("conv_id", "message_id", F.col("parent_id").alias("above"))
    replies = stored(
        replies.alias("r").join(known.alias("k"), _same("r", "k") & (F.col("r.above") == F.col("k.message_id")), "left_semi"), "replies"
    )
    leaves = known.alias("k").join(replies.alias("r"), _same("k", "r") & (F.col("k.message_id") == F.col("r.above")), "left_anti")
    # jumps[k] leads from a message to the one 2^k above it.
    jumps, longest = [replies], messages.count()
    while not jumps[-1].isEmpty() and 1 << len(jumps) <= longest:
        low, high = jumps[-1].alias("low"), jumps[-1].alias("high")
        further = low.join(high, _same("low", "high") & (F.col("low.above") == F.col("high.message_id")))
        jumps.append(stored(further.select("low.conv_id", "low.message_id", "high.above"), "reply_jumps"))
    paths = leaves.select("conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("up"))
    for k in reversed(range(len(jumps))):
        met = paths.alias("p").join(jumps[k].alias("j"), _same("p", "j") & (F.col("p.message_id") == F.col("j.message_id")))
        further = met.select("p.conv_id", "p.leaf_id", F.col("j.above").alias("message_id"), (F.col("p.up") + (1 << k)).alias("up"))
        paths = stored(paths.unionByName(further), "reply_paths")
    return paths


def format_reply_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Format each root-to-leaf way of a reply table as one conversation.

    ``messages`` has ``conv_id``, ``message_id`` (unique in its conversation;
    of repeated ones the least row counts), ``parent_id``, ``role``, ``text``
    and ``score``. The ways of a tree are ranked by their mean score, null as
    0, then by leaf; ``branches`` keeps only so many of each. Returns
    ``conv_id``, ``branch`` (rank, from 1), ``score``, ``n_turns``,
    ``formatted`` and ``segments``: the formatted text in pieces, each with a
    flag for the loss mask, which covers what the assistant says.
    Null roles and texts are empty.
    """
    row = F.min(F.struct("parent_id", "role", "text", "score")).alias("row")
    messages = stored(messages.groupBy("conv_id", "message_id").agg(row).select("conv_id", "message_id", "row.*"), "messages")
    paths = reply_paths(messages)
    said = paths.alias("p").join(messages.alias("m"), _same("p", "m") & (F.col("p.message_id") == F.col("m.message_id")))
    turn = F.struct((-F.col("p.up")).alias("at"), F.coalesce("m.role", F.lit("")).alias("role"), F.coalesce("m.text", F.lit("")).alias("text"))
    ways = said.groupBy("p.conv_id", "p.leaf_id").agg(
        F.avg(F.coalesce("m.score", F.lit(0.0))).alias("score"), F.array_sort(F.collect_list(turn)).alias("turns")
    )
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf_id"))
    ranked = ways.withColumn("branch", rank)
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)

    def pieces(t: Column) -> Column:
        role = F.replace(escaped(t["role"]), F.lit("\n"), F.lit(NEWLINE))
        parts = [(F.concat(F.lit(TURN), role, F.lit(ROLE_END)), F.lit(False)), (escaped(t["text"]), t["role"] == "assistant"), (F.lit(TURN_END + "\n"), F.lit(False))]
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    segments = F.flatten(F.transform("turns", pieces))
    return ranked.select("conv_id", "branch", "score", F.size("turns").cast("long").alias("n_turns"), segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: a list of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda t: t != "")

    def turn(t: Column) -> Column:
        role = F.substring_index(t, ROLE_END, 1)
        text = F.substr(t, F.length(role) + 2)
        name = F.replace(F.substr(role, F.lit(len(TURN) + 1)), F.lit(NEWLINE), F.lit("\n"))
        return F.struct(unescaped(name).alias("role"), unescaped(text).alias("text"))

    return F.transform(turns, turn)


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Digests that show what can be read back from formatted conversations."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    read = formatted.select("conv_id", "formatted", turns.alias("turns"), F.array_join(loss, "").alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
