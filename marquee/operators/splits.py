"""Row splits and fold assignments: temporal, positional, stratified, k-fold,
expanding, multilabel and walk-forward.

Random-looking assignments use a seeded md5 hash of the key, so they are
repeatable and independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import seeded_hash
from marquee.operators.kernels import hash_bucket, join_groups, magnitude_bucket, ordered_positions

TRAIN_END_YEAR = 2013
VAL_END_YEAR = 2015


def temporal_split_column(year="year", train_end: int = TRAIN_END_YEAR, val_end: int = VAL_END_YEAR) -> Column:
    """'train' up to ``train_end``, 'val' up to ``val_end``, 'test' after; null for a null year."""
    y = F.col(year) if isinstance(year, str) else year
    return F.when(y <= train_end, "train").when(y <= val_end, "val").when(y.isNotNull(), "test")


def split_report(df: DataFrame, split: str = "split", label: str = "hit", year: str = "year") -> DataFrame:
    """Size, label rate and year range of each non-empty split."""
    return df.groupBy(split).agg(
        F.count("*").alias("n"),
        F.avg(label).alias("hit_rate"),
        F.min(year).cast("int").alias("min_year"),
        F.max(year).cast("int").alias("max_year"),
    )


# Mantissa bits of the key band inside one release date: each band spans a
# relative key width of 2^-10.
RELEASE_KEY_BITS = 10


def release_positions(df: DataFrame, date: str = "release_date", key: str = "id") -> DataFrame:
    """0-based position of each row in (date, key) order.

    Rows are numbered within their date, by bands of the key, so a date
    holding a large share of all rows is still numbered by many tasks. Only
    the number of rows of each date is added up in one task.
    """
    within = ordered_positions(df, [date], magnitude_bucket(F.col(key).cast("double"), RELEASE_KEY_BITS), [key], out="_within")
    earlier = Window.orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    dates = df.groupBy(date).agg(F.count("*").alias("_n")).select(date, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = join_groups(within, dates, [date])
    return placed.withColumn("position", F.col("_before") + F.col("_within")).drop("_before", "_within")


def positional_split(df: DataFrame, date: str = "release_date", key: str = "id", train: float = 0.70, val: float = 0.85) -> DataFrame:
    """'train' for p < int(0.70 n), 'val' for p < int(0.85 n), else 'test', in release order."""
    pos = release_positions(df, date, key)
    n = df.select(F.count("*")).scalar()
    return pos.withColumn(
        "split",
        F.when(F.col("position") < F.floor(n * F.lit(train)), "train")
        .when(F.col("position") < F.floor(n * F.lit(val)), "val")
        .otherwise("test"),
    )


def class_positions(df: DataFrame, strata: Sequence[str], key: str = "id", seed: int = 42) -> DataFrame:
    """Seeded shuffled position of each row within its stratum, plus the stratum size.

    Rows are ordered by ``md5(seed:key)``; hash buckets keep every window
    bounded even when one stratum holds most rows.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    pos = ordered_positions(hashed, list(strata), hash_bucket("_h"), ["_h", key], out="_pos")
    sizes = df.groupBy(*strata).agg(F.count("*").alias("_size"))
    return join_groups(pos, sizes, list(strata)).drop("_h")


def stratified_split(df: DataFrame, label: str = "hit", key: str = "id", seed: int = 42, test: float = 0.15, val: float = 0.15) -> DataFrame:
    """Seeded split with equal label rates: per class of c rows, round(0.15 c) test, as many val."""
    pos = class_positions(df, [label], key, seed)
    n_test = F.round(F.col("_size") * F.lit(test))
    n_val = F.round(F.col("_size") * F.lit(val))
    split = F.when(F.col("_pos") < n_test, "test").when(F.col("_pos") < n_test + n_val, "val").otherwise("train")
    return pos.withColumn("split", split).drop("_pos", "_size")


def kfold_assign(df: DataFrame, label: str | None = "hit", key: str = "id", k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    """Fold 0..k-1 from the seeded position within each class, so fold sizes differ by at most one.

    ``label=None`` gives plain (unstratified) shuffled folds, as for regression.
    """
    strata = [label] if label else []
    if strata:
        pos = class_positions(df, strata, key, seed)
    else:
        hashed = df.withColumn("_h", seeded_hash(seed, key))
        pos = ordered_positions(hashed, [], hash_bucket("_h"), ["_h", key], out="_pos").drop("_h")
    return pos.withColumn(out, (F.col("_pos") % k).cast("int")).drop("_pos", "_size")


def expanding_folds(df: DataFrame, date: str = "release_date", key: str = "id", k: int = 5) -> DataFrame:
    """Ordered folds: validation block i of b = n // (k + 1) rows, trained on every earlier row.

    One row per (fold, film) in that fold's train or validation part.
    """
    pos = release_positions(df, date, key)
    n = df.select(F.count("*")).scalar()
    b = F.floor(n / F.lit(k + 1))
    folds = F.sequence(F.lit(1), F.lit(k))
    exploded = pos.select(key, "position", F.explode(folds).alias("fold"))
    start = n - (F.lit(k) - F.col("fold") + 1) * b
    end = n - (F.lit(k) - F.col("fold")) * b
    role = F.when(F.col("position") < start, "train").when(F.col("position") < end, "val")
    return (
        exploded.withColumn("role", F.when(b > 0, role))
        .where(F.col("role").isNotNull())
        .select(F.col("fold").cast("int"), key, "role")
    )


def rarest_label_stratum(df: DataFrame, labels: str = "genres", key: str = "id", out: str = "stratum") -> DataFrame:
    """Each row's least frequent label (frequency = rows listing it), ties by name; '' if none."""
    pairs = df.select(key, F.explode(F.array_distinct(labels)).alias("_label"))
    freq = pairs.groupBy("_label").agg(F.count("*").alias("_freq"))
    ranked = pairs.join(freq, "_label").groupBy(key).agg(F.min(F.struct("_freq", "_label")).alias("_m"))
    return df.join(ranked, key, "left").withColumn(out, F.coalesce(F.col("_m._label"), F.lit(""))).drop("_m")


def multilabel_folds(df: DataFrame, labels: str = "genres", key: str = "id", k: int = 5, seed: int = 42) -> DataFrame:
    """Folds that balance every label by stratifying on each row's rarest label."""
    strat = rarest_label_stratum(df, labels, key)
    return kfold_assign(strat, "stratum", key, k, seed)


def walk_forward_folds(
    df: DataFrame,
    year: str = "year",
    label: str = "hit",
    train_window: int = 8,
    val_window: int = 2,
    step: int = 1,
    start_year: int | None = None,
    min_train: int = 150,
    min_val: int = 30,
) -> DataFrame:
    """Sliding year folds with sizes and label rates; ineligible folds are dropped.

    Per-year counts are reduced first (one row per year), folds are generated
    with ``sequence`` from the first and last year, and each fold sums the
    years of its windows, so nothing scans the rows once per fold.
    """
    per_year = df.groupBy(year).agg(F.count("*").alias("_n"), F.sum(label).alias("_pos"))
    span = per_year.agg(F.min(year).alias("_y0"), F.max(year).alias("_y1"))
    y0 = F.lit(start_year) if start_year is not None else F.col("_y0")
    last = F.floor((F.col("_y1") - y0 - train_window - val_window + 1) / step).cast("int")
    fold_ids = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    folds = span.select(F.explode(fold_ids).alias("fold"), y0.alias("_start"))
    folds = folds.select(
        "fold",
        (F.col("_start") + F.col("fold") * step).alias("train_start"),
    ).withColumns(
        {
            "train_end": F.col("train_start") + train_window - 1,
            "val_start": F.col("train_start") + train_window,
            "val_end": F.col("train_start") + train_window + val_window - 1,
        }
    )
    years = F.broadcast(per_year)
    joined = folds.join(years, (F.col(year) >= F.col("train_start")) & (F.col(year) <= F.col("val_end")))
    in_train = F.col(year) <= F.col("train_end")
    stats = joined.groupBy("fold", "train_start", "train_end", "val_start", "val_end").agg(
        F.sum(F.when(in_train, F.col("_n"))).alias("n_train"),
        F.sum(F.when(~in_train, F.col("_n"))).alias("n_val"),
        F.sum(F.when(in_train, F.col("_pos"))).alias("pos_train"),
        F.sum(F.when(~in_train, F.col("_pos"))).alias("pos_val"),
    ).fillna(0, ["n_train", "n_val", "pos_train", "pos_val"])
    eligible = (
        (F.col("n_train") >= min_train)
        & (F.col("n_val") >= min_val)
        & (F.col("pos_train") > 0) & (F.col("pos_train") < F.col("n_train"))
        & (F.col("pos_val") > 0) & (F.col("pos_val") < F.col("n_val"))
    )
    return stats.where(eligible).select(
        "fold",
        F.concat_ws("-", F.col("train_start").cast("string"), F.col("train_end").cast("string")).alias("train_period"),
        F.concat_ws("-", F.col("val_start").cast("string"), F.col("val_end").cast("string")).alias("val_period"),
        F.col("train_start").cast("int"), F.col("train_end").cast("int"),
        F.col("val_start").cast("int"), F.col("val_end").cast("int"),
        F.col("n_train").cast("long"), F.col("n_val").cast("long"),
        (F.col("pos_val") / F.col("n_val")).alias("hit_rate_val"),
    )
