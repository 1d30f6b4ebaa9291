"""Shared distributed kernels: ordered positions and prefix sums by bucket.

A window ordered over a whole table or a whole class runs in one task. These
kernels first reduce rows to a bounded number of ordered buckets, compute
bucket offsets over that small table, then number rows inside each
``(group, bucket)`` only, so no single task ever holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12  # 4,096 buckets of a uniform 32-bit hash


def hash_bucket(hash_col: str | Column) -> Column:
    """Top bits of a 32-bit hash: buckets of equal expected size."""
    h = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.shiftright(h, 32 - HASH_BUCKET_BITS)


def join_groups(df: DataFrame, per_group: DataFrame, group_cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach one row per group to ``df``; null is a group like any other."""
    names = {c: f"_of_{i}" for i, c in enumerate(group_cols)}
    other = per_group.withColumnsRenamed(names)
    same = reduce(and_, [df[c].eqNullSafe(other[n]) for c, n in names.items()])
    return df.join(other, same, how).drop(*names.values())


def ordered_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str | Column],
    out: str = "position",
) -> DataFrame:
    """0-based position of each row within ``group_cols`` in ``(bucket, *order_cols)`` order.

    ``bucket`` must be non-decreasing in the ordering (for example the date
    when ordering by date and key, or the top bits of a hash when ordering by
    that hash). The planner decides how the table of buckets is joined back.
    """
    groups = list(group_cols)
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*groups, "_bucket").agg(F.count("*").alias("_n"))
    w_off = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(*groups, "_bucket").orderBy(*order_cols)
    numbered = tagged.withColumn("_rn", F.row_number().over(w_in))
    joined = join_groups(numbered, offsets, [*groups, "_bucket"])
    return joined.withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("long")).drop("_bucket", "_rn", "_off")


def magnitude_bucket(x: Column, mantissa_bits: int = 6) -> Column:
    """An order-preserving integer bucket of a double, computed without a data pass.

    Positive values map to (binary exponent, top mantissa bits), so every
    bucket spans a relative width of 2^-mantissa_bits; negatives mirror
    positives below zero and zero is its own bucket. Repeated values were
    already reduced to one row, so only many distinct values inside one
    narrow band can make a bucket large.
    """
    a = F.abs(x)
    e = F.floor(F.log2(a))
    m = F.floor(a / F.pow(F.lit(2.0), e - mantissa_bits))
    pos = (e + 1100) * (2 ** (mantissa_bits + 1)) + m
    return F.when(x > 0, pos).when(x < 0, -pos).otherwise(F.lit(0)).cast("long")


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ``order_col`` order within each group.

    Expects one row per distinct ``(group, order value)`` (reduce first, for
    example to value counts). Rows are cut into magnitude buckets; the running
    sum is the total of earlier buckets (a window over the small per-bucket
    table) plus a window inside the bucket. Adds ``cum_<col>``.
    """
    groups = list(group_cols)
    sign = -1.0 if descending else 1.0
    keyed = df.withColumn("_ord", F.col(order_col).cast("double") * F.lit(sign))
    tagged = keyed.withColumn("_bucket", magnitude_bucket(F.col("_ord")))
    totals = tagged.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    w_in = Window.partitionBy(*groups, "_bucket").orderBy("_ord").rowsBetween(Window.unboundedPreceding, 0)
    running = tagged.withColumns({f"_r_{c}": F.sum(c).over(w_in) for c in sum_cols})
    joined = join_groups(running, offsets, [*groups, "_bucket"])
    return joined.withColumns({f"cum_{c}": F.col(f"_o_{c}") + F.col(f"_r_{c}") for c in sum_cols}).drop(
        "_ord", "_bucket", *[f"_r_{c}" for c in sum_cols], *[f"_o_{c}" for c in sum_cols]
    )


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float], out: str = "quantiles") -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group, as one array; nulls don't count.

    Values are counted and ranked by their running totals, so no task holds
    all values of a group. Without groups there is one row, null if there is no value.
    """
    groups = list(group_cols)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_n"))
    ranked = prefix_sums(counts, groups, "_v", ["_n"])
    if groups:
        ranked = join_groups(ranked, counts.groupBy(*groups).agg(F.sum("_n").alias("_total")), groups)
    else:
        ranked = ranked.withColumn("_total", counts.select(F.sum("_n")).scalar())
    places = {f"_p{i}": F.lit(float(p)) * (F.col("_total") - 1) for i, p in enumerate(probs)}
    picked = ranked.withColumns(places).groupBy(*groups).agg(
        *[F.max(p).alias(p) for p in places],
        *[F.min(F.when(F.col("cum__n") > F.floor(p), F.col("_v"))).alias(f"{p}_lo") for p in places],
        *[F.min(F.when(F.col("cum__n") > F.ceil(p), F.col("_v"))).alias(f"{p}_hi") for p in places],
    )

    def between(p: str) -> Column:
        lo, hi, part = F.col(f"{p}_lo"), F.col(f"{p}_hi"), F.col(p) - F.floor(p)
        return F.when(lo == hi, lo).otherwise((1 - part) * lo + part * hi)

    return picked.select(*groups, F.array(*map(between, places)).alias(out))
