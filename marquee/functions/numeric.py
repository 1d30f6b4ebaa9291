"""Numeric helpers: log columns, fixed bins and seeded hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.columns import as_col

BUDGET_BAND_EDGES_MILLIONS = [0, 10, 30, 60, 100, 200, 400]


def log1p_col(c) -> Column:
    """ln(1 + x); null for null, and null instead of an error below -1."""
    x = as_col(c).cast("double")
    return F.when(x > -1, F.log1p(x))


def band_labels(edges: Sequence[float]) -> list[str]:
    def fmt(v):
        return str(int(v)) if float(v).is_integer() else str(v)

    return [f"{fmt(lo)}-{fmt(hi)}" for lo, hi in zip(edges[:-1], edges[1:])]


def right_closed_bin(c, edges: Sequence[float], labels: Sequence[str] | None = None) -> tuple[Column, Column]:
    """Ordinal and label of right-closed bins ``(e0, e1], (e1, e2], ...``.

    Values at or below the first edge, above the last edge, or null get null.
    A chain of ``when`` is used because ``Bucketizer`` closes bins on the left.
    """
    x = as_col(c)
    labels = list(labels) if labels is not None else band_labels(edges)
    ordinal = None
    label = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        ordinal = F.when(cond, F.lit(i)) if ordinal is None else ordinal.when(cond, F.lit(i))
        label = F.when(cond, F.lit(labels[i])) if label is None else label.when(cond, F.lit(labels[i]))
    return ordinal.cast("int"), label


def seeded_hash(seed: int, *keys) -> Column:
    """A repeatable non-negative integer from a seed and key columns.

    The first eight hex digits of ``md5("seed:key")``; independent of row order
    and partitioning, so any engine computing md5 gets the same value.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[as_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
