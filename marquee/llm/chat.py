"""Chat formatting of reply trees: the best branches of each tree, each as one training text.

A message is marked ``<|im_start|>role``, a line end, its text, ``<|im_end|>``
and a line end. Control strings inside texts, also those of other common
templates, get a backslash after their opening sign, and those that have
backslashes there get one more; so no text can close a turn, and removing one
backslash restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import written

START, END = "<|im_start|>", "<|im_end|>\n"
OPENING = r"(<\||</?|\[/?)"
NAMES = r"(?=im_start\|>|im_end\|>|endoftext\|>|s>|INST\])"
LEARNED_ROLE = "assistant"
MOST_DOUBLINGS = 40


def escape(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"(\\*)" + NAMES, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"\\(\\*)" + NAMES, "$1$2")


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``tree_id, branch, message_id, depth``: the messages of the best root-to-leaf paths of each tree.

    Paths are found by joining the messages with themselves: each round
    doubles how far up a message sees, adding up scores, until all see a root.
    Leaves are ranked by the mean score of their path, then by the longer path
    and the smaller id; the rounds in reverse then list the chosen paths. A
    message whose parent is missing is a root. Messages that answer each other
    in a circle have no root and so no path.
    """
    up = messages.select("tree_id", "message_id", F.col("parent_id").alias("above"), F.coalesce("score", F.lit(0.0)).alias("total"))
    rounds = [written(up.withColumn("steps", F.lit(1)), "reply_paths")]
    while len(rounds) < MOST_DOUBLINGS and not rounds[-1].filter("above is not null").isEmpty():
        if len(rounds) > 1 and (1 << len(rounds)) > 2 * rounds[0].count():
            break  # what still has something above is a circle
        last = rounds[-1]
        further = last.select(
            "tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"),
            F.col("total").alias("more"), F.col("steps").alias("more_steps"),
        )
        joined = last.filter("above is not null").join(further, ["tree_id", "above"], "left").select(
            "tree_id", "message_id", F.col("next").alias("above"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("more_steps", F.lit(0))).alias("steps"),
        )
        rounds.append(written(joined.unionByName(last.filter("above is null")), "reply_paths"))
    paths = rounds[-1].filter("above is null")
    parents = messages.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), F.desc("steps"), "message_id")
    chosen = (
        paths.join(parents, ["tree_id", "message_id"], "left_anti").withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= per_tree).select("tree_id", F.col("message_id").alias("branch"), "message_id")
    )
    for jump in reversed(rounds[:-1]):
        higher = chosen.join(jump.filter("above is not null"), ["tree_id", "message_id"])
        chosen = written(chosen.unionByName(higher.select("tree_id", "branch", F.col("above").alias("message_id"))), "branches")
    return chosen.join(paths.select("tree_id", "message_id", (F.col("steps") - 1).alias("depth")), ["tree_id", "message_id"])


def formatted(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``tree_id, branch, formatted, loss``: the best branches of each tree as texts to train on.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``,
    with unique ``message_id`` in a tree. ``loss`` lists the start and end, in
    characters, of each assistant text. Null roles and texts count as empty.
    """
    text = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = (
        branches(messages, per_tree)
        .join(messages.select("tree_id", "message_id", "role", text.alias("text"), head.alias("head")), ["tree_id", "message_id"])
        .withColumn("turn", F.concat("head", "text", F.lit(END)))
    )
    before = Window.partitionBy("tree_id", "branch").orderBy("depth")
    start = F.sum(F.length("turn")).over(before) - F.length("text") - len(END)
    learned = F.when(F.col("role") == LEARNED_ROLE, F.struct(F.col("start"), (F.col("start") + F.length("text")).alias("end")))
    return (
        turns.withColumn("start", start).groupBy("tree_id", "branch")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "turn", learned.alias("loss")))).alias("turns"))
        .select(
            "tree_id", "branch", F.array_join("turns.turn", "").alias("formatted"),
            F.filter("turns.loss", lambda span: span.isNotNull()).alias("loss"),
        )
    )


def turns_of(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn, read from a formatted text."""
    marked = F.slice(F.split(formatted, r"<\|im_start\|>"), F.lit(2), F.length(formatted))
    return F.transform(
        marked,
        lambda turn: F.struct(
            F.url_decode(F.substring_index(turn, "\n", 1)).alias("role"),
            unescape(F.regexp_extract(turn, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, with its control strings restored."""
    return F.array_join(
        F.transform(loss, lambda span: unescape(F.substr(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))), ""
    )
