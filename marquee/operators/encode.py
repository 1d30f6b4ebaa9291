"""Fitted column transforms. Each fits a small state by aggregation (a
vocabulary, bounds, a median, moments) and applies it as a projection, so the
same transform also applies to streams."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import flag
from marquee.operators.kernels import exact_quantiles


def slug(label: str, prefix: str) -> str:
    """Column name of a label: lower-cased, spaces and hyphens replaced by '_'."""
    return prefix + re.sub(r"[ -]", "_", label.lower())


def fit_vocabulary(df: DataFrame, list_col: str, k: int | None = None, drop_empty: bool = False) -> list[tuple[str, int]]:
    """(label, count) of the k most frequent labels, repeats within a row counted; ties by label.

    ``k=None`` returns every distinct label in name order. Only the chosen
    labels reach the driver (top-k uses an ordered limit, not a full sort).
    """
    labels = df.select(F.explode(list_col).alias("label"))
    if drop_empty:
        labels = labels.where(F.col("label") != "")
    counts = labels.groupBy("label").agg(F.count("*").alias("n"))
    if k is None:
        rows = counts.orderBy("label").collect()
    else:
        rows = counts.orderBy(F.desc("n"), F.asc("label")).limit(k).collect()
    return [(r["label"], r["n"]) for r in rows]


def check_slugs(labels: Sequence[str], prefix: str) -> list[str]:
    names = [slug(lbl, prefix) for lbl in labels]
    if len(set(names)) != len(names):
        raise ValueError(f"labels collide after renaming: {sorted(labels)}")
    return names


def multi_hot(df: DataFrame, list_col: str, vocabulary: Sequence[str], prefix: str) -> DataFrame:
    """One 0/1 column ``<prefix><label>`` per vocabulary label; other labels are ignored."""
    return df.withColumns({f"{prefix}{v}": flag(F.array_contains(list_col, v)) for v in vocabulary})


def label_flags(labels: Sequence[tuple[str, str, str]]) -> dict[str, Column]:
    """One 0/1 column per ``(column, list column, label)``: 1 if the list contains the label.

    Columns whose names differ only in case become one, 1 if any of them is 1
    and named after the first in byte order, since Spark can't tell them apart.
    """
    alike = defaultdict(list)
    for column, list_col, label in labels:
        alike[column.lower()].append((column, flag(F.array_contains(list_col, F.lit(label)))))
    return {
        min((column for column, _ in same), key=str.encode): F.greatest(*(f for _, f in same), F.lit(0))
        for same in alike.values()
    }


def select_columns(df: DataFrame, base: Sequence[str] = (), prefixes: Sequence[str] = (), types: Sequence[str] = ()) -> list[str]:
    """Names of the ``base`` columns that exist, in the given order, then in byte order all others with one of
    the name ``prefixes`` or Spark ``types``."""
    first = [c for c in base if c in df.columns]
    others = [c for c, kind in df.dtypes if c not in first and (c.startswith(tuple(prefixes)) or kind in types)]
    return first + sorted(others, key=str.encode)


def topk_long(df: DataFrame, key: str, list_col: str, vocabulary: Sequence[tuple[str, int]], prefix: str) -> DataFrame:
    """Long form of top-k flags: ``(key, column, rank, flag)`` per row and chosen label."""
    names = check_slugs([v for v, _ in vocabulary], prefix)
    chosen = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(name).alias("column"), F.lit(rank).alias("rank"))
        for rank, ((label, _), name) in enumerate(zip(vocabulary, names), start=1)
    ]) if vocabulary else F.array().cast("array<struct<label:string,column:string,rank:int>>")
    exploded = df.select(key, list_col, F.explode(chosen).alias("_c"))
    return exploded.select(
        key,
        F.col("_c.column").alias("column"),
        F.col("_c.rank").cast("int").alias("rank"),
        flag(F.array_contains(list_col, F.col("_c.label"))).alias("flag"),
    )


def quantile_bounds(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, Column]:
    """Interpolated quantiles of each column as scalar subqueries."""
    return {c: exact_quantiles(df, [], c, probs).scalar() for c in cols}


def winsorize_report(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99) -> tuple[DataFrame, DataFrame]:
    """(report, clipped): bounds and counts strictly outside per column, and the clipped table.

    Absent columns are skipped; nulls stay null (``least``/``greatest`` would
    replace them by a bound).
    """
    present = [c for c in cols if c in df.columns]
    bounds = quantile_bounds(df, present, [lo, hi])
    stats = []
    for c in present:
        b = bounds[c]
        stats.append(
            F.struct(
                F.lit(c).alias("column"),
                b[0].alias("lo"),
                b[1].alias("hi"),
                F.count_if(F.col(c) < b[0]).cast("long").alias("n_below"),
                F.count_if(F.col(c) > b[1]).cast("long").alias("n_above"),
            )
        )
    report = df.agg(F.array(*stats).alias("_s")).select(F.explode("_s").alias("_r")).select("_r.*")
    clipped = df.withColumns(
        {
            c: F.when(F.col(c) < bounds[c][0], bounds[c][0]).when(F.col(c) > bounds[c][1], bounds[c][1]).otherwise(F.col(c))
            for c in present
        }
    )
    return report, clipped


def quartile_column(df: DataFrame, col: str, out: str = "quartile") -> DataFrame:
    """Equal-frequency quartile 1-4 from interpolated edges; right-closed, first bin includes the minimum.

    Equal values always share a quartile (``ntile`` could split ties).
    """
    e = quantile_bounds(df, [col], [0.25, 0.5, 0.75])[col]
    x = F.col(col)
    q = F.when(x.isNull(), None).when(x <= e[0], 1).when(x <= e[1], 2).when(x <= e[2], 3).otherwise(4)
    return df.withColumn(out, q.cast("int"))


def median_impute(df: DataFrame, col: str, fit_mask: Column, out: str) -> DataFrame:
    """Fills nulls with the median of the rows selected by ``fit_mask`` only."""
    m = exact_quantiles(df.where(fit_mask), [], col, [0.5]).scalar()[0]
    return df.withColumn(out, F.coalesce(F.col(col), m))


def standard_scale(df: DataFrame, cols: Sequence[str], fit_mask: Column, suffix: str = "_scaled") -> DataFrame:
    """(x - mean) / population sd, both from the ``fit_mask`` rows; a zero sd becomes 1."""
    fitted = df.where(fit_mask)
    out = df
    for c in cols:
        mean = fitted.select(F.avg(c)).scalar()
        sd = fitted.select(F.stddev_pop(c)).scalar()
        scale = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        out = out.withColumn(f"{c}{suffix}", (F.col(c) - mean) / scale)
    return out


def class_weights(df: DataFrame, label: str = "hit") -> DataFrame:
    """Per class: n, balanced weight N / (classes * n) and scale_pos_weight = negatives / positives."""
    counts = df.groupBy(label).agg(F.count("*").alias("n"))
    total = counts.select(F.sum("n")).scalar()
    classes = counts.select(F.count("*")).scalar()
    pos = counts.select(F.sum(F.when(F.col(label) == 1, F.col("n")))).scalar()
    neg = counts.select(F.sum(F.when(F.col(label) == 0, F.col("n")))).scalar()
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("n").cast("long"),
        (total / (classes * F.col("n"))).alias("balanced_weight"),
        F.try_divide(F.coalesce(neg, F.lit(0)).cast("double"), pos).alias("scale_pos_weight"),
    )


def recency_weights(df: DataFrame, year: str = "year") -> DataFrame:
    """Linear (t + 0.1) and exponential (exp(3t)) year weights, each rescaled to mean 1."""
    lo = df.select(F.min(year)).scalar()
    hi = df.select(F.max(year)).scalar()
    t = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(year) - lo) / (hi - lo))
    with_t = df.withColumn("_t", t)
    mean_lin = with_t.select(F.avg(F.col("_t") + 0.1)).scalar()
    mean_exp = with_t.select(F.avg(F.exp(3 * F.col("_t")))).scalar()
    return with_t.withColumns(
        {"w_linear": (F.col("_t") + 0.1) / mean_lin, "w_exp": F.exp(3 * F.col("_t")) / mean_exp}
    ).drop("_t")
