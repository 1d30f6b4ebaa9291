"""Mixing sources to target weights, counted in words.

A source that should give more than it has is repeated whole; the rest of its
target is a subset of its documents whose lengths add up to it. The subset is
planned on the number of documents of each exact length: an even share of every
length takes most of the budget, and a bounded-knapsack table fits what remains.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import numbered, text_hash, written

MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)


def targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight, no source above ``most_repeats`` times its size.

    What a full source can't take is shared among the others by weight, until
    none is above its limit.
    """
    found, left, open_ = [0.0] * len(sizes), sum(sizes), list(range(len(sizes)))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if share * weights[i] > most_repeats * sizes[i]]
        for i in full or open_:
            found[i] = float(most_repeats * sizes[i]) if full else share * weights[i]
        left -= sum(most_repeats * sizes[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return found


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that the lengths add up to ``budget``.

    Exact whenever the documents allow it, else the nearest sum below.
    """
    chosen = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if not total or budget <= 0:
        return chosen
    if budget >= total:
        return counts.copy()
    share = max(0, budget - 2 * int(lengths.max())) / total
    chosen = np.diff(np.floor(np.cumsum(counts) * share).astype(np.int64), prepend=0)
    rest = budget - int((lengths * chosen).sum())
    reached_by = np.full(rest + 1, -1, np.int64)  # the piece that first reached a sum
    reached_by[0] = 0
    pieces = [(0, 0)]
    for i in np.argsort(lengths):
        length, left, size = int(lengths[i]), int(counts[i] - chosen[i]), 1
        left = min(left, rest // length) if length else 0
        while left and reached_by[rest] < 0:
            size = min(size, left)
            step = size * length
            fresh = np.nonzero((reached_by[: rest + 1 - step] >= 0) & (reached_by[step:] < 0))[0] + step
            reached_by[fresh] = len(pieces)
            pieces.append((i, size))
            left, size = left - size, 2 * size
    at = int(np.nonzero(reached_by >= 0)[0].max())
    while at:
        i, size = pieces[reached_by[at]]
        chosen[i] += size
        at -= size * int(lengths[i])
    return chosen


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, source, target, taken, text_hash``.

    ``size`` is the number of words, 0 for null. Sources are sorted by code
    point, a null source last, and take the weights in turn; together their
    targets make up the size of all documents. ``taken`` is the words that the
    mix takes from the document, repeats counted: a multiple of its size.

    One total per source reaches the Spark driver. Which documents of a length
    are taken follows from a hash of their ids, so reruns agree.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = written(docs.select("doc_id", "source", words.alias("size"), text_hash().alias("text_hash")), "mix_sizes")
    totals = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name))
    wanted = targets([totals[n] for n in names], [weights[i % len(weights)] for i in range(len(names))], most_repeats)
    plan = [
        (name, i, target, whole := min(most_repeats, int(target // max(1, totals[name]))), round(target - whole * totals[name]))
        for i, (name, target) in enumerate(zip(names, wanted))
    ]
    sources = spark.createDataFrame(plan, "source_name string, number int, target double, repeats long, budget long")
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name")

    def fitted(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("size")
        chosen = fit_budget(pdf["size"].to_numpy(), pdf["documents"].to_numpy(), int(pdf["budget"].iloc[0]))
        return pdf[["number", "size"]].assign(chosen=chosen)

    lengths = rows.groupBy("number", "size", "budget").agg(F.count("*").alias("documents"))
    chosen = lengths.groupBy("number").applyInPandas(fitted, "number int, size long, chosen long")
    extra = F.when(F.col("turn") < F.col("chosen"), 1).otherwise(0)
    return (
        numbered(rows, ["number", "size"], F.struct("doc_id", "text_hash"), "turn").join(chosen, ["number", "size"])
        .select("doc_id", "size", "source", "target", (F.col("size") * (F.col("repeats") + extra)).alias("taken"), "text_hash")
    )


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; documents without words are left out."""
    copies = (
        mixed(docs, weights, most_repeats).filter("taken > 0")
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.max(F.expr("taken div size")).cast("int").alias("copies"))
    )
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    rows = docs.select(row, docs["doc_id"].alias("_id"), text_hash().alias("_hash"))
    joined = rows.join(copies, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("hash")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
