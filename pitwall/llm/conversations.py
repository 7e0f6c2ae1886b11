"""Chat training texts from trees of replies.

Messages name the message that they reply to. Repeated self-joins double the distance that each message can
look up its tree, so a tree of any depth is walked in a number of joins that grows with its logarithm. That
gives each branch its score, the mean over the messages from the root to a leaf. The best branches of a tree
are written out as conversations: each message between marks that no text can contain.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

#: A message is ``<|role|>`` and a line break, its text, ``<|end|>`` and a line break.
OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"

_MESSAGE = re.compile(r"<\|((?:(?!\|>).)*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escaped(text: Column) -> Column:
    """A text in which the marks cannot occur: ``\\`` becomes ``\\\\`` and each ``|`` becomes ``\\!``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\!"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "|" if m[1] == "!" else m[1], text, flags=re.DOTALL)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each message in a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _MESSAGE.findall(formatted)]


def _lifts(messages: DataFrame) -> list[DataFrame]:
    """For each k the message ``up`` that is 2**k replies above ``id``; with the summed score until there."""
    known = messages.select(F.col("id").alias("up"))
    step = messages.select("id", F.col("parent").alias("up"), "score").join(known, "up", "left_semi")
    lifts = [stored(step.select("id", "up", "score"), "reply-lifts")]
    total = messages.count()
    while not lifts[-1].isEmpty() and 1 << len(lifts) <= 2 * total:
        low = lifts[-1]
        high = low.select(F.col("id").alias("up"), F.col("up").alias("top"), F.col("score").alias("more"))
        step = low.join(high, "up").select("id", F.col("top").alias("up"), (F.col("score") + F.col("more")).alias("score"))
        lifts.append(stored(step, "reply-lifts"))
    return lifts


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` of each tree: ``root, leaf, branch, place, role, text``, a row for each message.

    ``messages`` has ``message_id, parent_id, role, text, score``. A message whose parent is NULL or unknown
    is a root; messages that reply to each other in a circle, and replies to them, belong to no tree. Branches
    are ranked from 1 by mean score (NULL counts as 0), ties by the leaf's id. NULL texts are empty, NULL roles
    "user". Ids must be unique; rows without one are left out.
    """
    rows = messages.where("message_id IS NOT NULL").select(
        F.col("message_id").alias("id"),
        F.col("parent_id").alias("parent"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    lifts = _lifts(rows)

    # Climb from every leaf by the largest steps first: how far the root is, and the score on the way.
    leaves = rows.join(lifts[0].select(F.col("up").alias("id")), "id", "left_anti")
    climbed = leaves.select(F.col("id").alias("leaf"), F.col("id").alias("at"), F.lit(0).alias("depth"), F.lit(0.0).alias("sum"))
    for k in range(len(lifts) - 1, -1, -1):
        lift = lifts[k].select(F.col("id").alias("at"), F.col("up"), F.col("score"))
        climbed = climbed.join(lift, "at", "left").select(
            "leaf",
            F.coalesce("up", "at").alias("at"),
            (F.col("depth") + F.when(F.col("up").isNotNull(), 1 << k).otherwise(0)).alias("depth"),
            (F.col("sum") + F.coalesce("score", F.lit(0.0))).alias("sum"),
        )
    roots = rows.join(lifts[0], "id", "left_anti").select(F.col("id").alias("at"), F.col("score").alias("own"))
    scored = climbed.join(roots, "at").select(
        F.col("at").alias("root"), "leaf", "depth", ((F.col("sum") + F.col("own")) / (F.col("depth") + 1)).alias("score")
    )
    best = Window.partitionBy("root").orderBy(F.desc("score"), "leaf")
    chosen = scored.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)

    # Every distance above the leaf is one sum of powers of two, so each message is reached once.
    path = chosen.select("root", "leaf", "branch", F.col("leaf").alias("id"), F.col("depth").alias("place"))
    for k, lift in enumerate(lifts):
        # Both come from one join: a union of the path with itself would double the plan at every step.
        here = F.struct("id", "place")
        above = F.struct(F.col("up").alias("id"), (F.col("place") - (1 << k)).alias("place"))
        both = path.join(lift.select("id", "up"), "id", "left").select(
            "root", "leaf", "branch", F.explode(F.array(here, above)).alias("message")
        )
        path = both.where("message.id IS NOT NULL").select("root", "leaf", "branch", "message.id", "message.place")
    return path.join(rows.select("id", "role", "text"), "id").select("root", "leaf", "branch", "place", "role", "text")


def formatted(paths: DataFrame) -> DataFrame:
    """``root, leaf, branch, n_turns, conversation, learn`` of each path: one conversation as text.

    ``learn`` lists the ``[start, end)`` character offsets of what the assistant says, on which alone the
    loss is taken.
    """
    header = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(CLOSE + "\n"))
    turns = paths.select(
        "root", "leaf", "branch", F.struct("place", "role", header.alias("header"), escaped(F.col("text")).alias("text")).alias("turn")
    )
    turns = turns.groupBy("root", "leaf", "branch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    parts = F.transform("turns", lambda t: F.concat(t["header"], t["text"], F.lit(END)))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learn")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["header"]) + F.length(t["text"]) + len(END)).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.concat(
                    done["learn"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(t["header"])).alias("start"),
                            (done["at"] + F.length(t["header"]) + F.length(t["text"])).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(done["learn"])
            .alias("learn"),
        ),
    )
    return turns.select(
        "root",
        "leaf",
        "branch",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(parts, "").alias("conversation"),
        spans["learn"].alias("learn"),
    )
