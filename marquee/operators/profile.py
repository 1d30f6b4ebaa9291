"""Table profiles: missing values, coverage, near-constant columns,
measurement levels, numeric summaries, outliers, skew, histograms and label
rates by segment. Many-column statistics run as one aggregation over all
columns, or over a single long (column, value) form, never one pass per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.kernels import exact_quantiles
from marquee.operators.stats import long_values

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _long(wide: DataFrame, cols: Sequence[str], structs: Mapping[str, Column]) -> DataFrame:
    """Explode one wide aggregate row holding a struct per column into rows."""
    arr = F.array(*[structs[c] for c in cols])
    return wide.select(F.explode(arr).alias("_r")).select("_r.*")


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with nulls: n_null and pct_null, largest first, then by name."""
    cols = df.columns
    wide = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    structs = {
        c: F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("n_null"),
                    (F.lit(100.0) * F.col(c) / F.col("_rows")).alias("pct_null"))
        for c in cols
    }
    return _long(wide, cols, structs).where(F.col("n_null") > 0).orderBy(F.desc("n_null"), "column")


def coverage_report(df: DataFrame) -> DataFrame:
    """Per column: non-null %, non-zero % (numeric only; nulls count as non-zero), distinct count, type."""
    fields = df.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for f in fields:
        c = f.name
        aggs.append(F.count(c).alias(f"{c}__nn"))
        aggs.append(F.count_distinct(c).alias(f"{c}__nd"))
        if isinstance(f.dataType, NUMERIC):
            aggs.append(F.count_if(F.col(c) == 0).alias(f"{c}__z"))
    wide = df.agg(*aggs)
    structs = {}
    for f in fields:
        c = f.name
        nz = (F.lit(100.0) * (F.col("_rows") - F.col(f"{c}__z")) / F.col("_rows")) if isinstance(f.dataType, NUMERIC) else F.lit(None).cast("double")
        structs[c] = F.struct(
            F.lit(c).alias("column"),
            (F.lit(100.0) * F.col(f"{c}__nn") / F.col("_rows")).alias("pct_non_null"),
            nz.alias("pct_non_zero"),
            F.col(f"{c}__nd").cast("long").alias("n_distinct"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
        )
    return _long(wide, [f.name for f in fields], structs).orderBy("pct_non_null", "column")


def as_text_long(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Long form ``(column, value)`` with every value cast to text (nulls kept)."""
    cols = list(cols or df.columns)
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column", "value")


def constant_features(df: DataFrame, threshold: float = 0.97, cols: Sequence[str] | None = None) -> DataFrame:
    """Most frequent non-null value of each column (ties by smallest text) and its share of non-null rows."""
    long = as_text_long(df, cols).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count("*").alias("n"))
    per_col = counts.groupBy("column").agg(
        F.sum("n").alias("non_null"), F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("_top")
    )
    share = -F.col("_top.neg") / F.col("non_null")
    return per_col.select(
        "column", F.col("_top.value").alias("top_value"), share.alias("top_share"), (share >= threshold).alias("is_constant")
    )


def measurement_levels(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Nominal, interval or ratio per column, with distinct count, null %, and min / max as text.

    Nominal: booleans, strings, ``id`` / ``*_id`` and 0/1 numerics; interval:
    dates, timestamps and numerics with a negative minimum; else ratio.
    """
    overrides = dict(overrides or {})
    fields = df.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for f in fields:
        c = f.name
        aggs += [F.count_distinct(c).alias(f"{c}__nd"), F.count_if(F.col(c).isNull()).alias(f"{c}__nul")]
        if not isinstance(f.dataType, (T.StringType, T.BooleanType, T.ArrayType, T.MapType, T.StructType)):
            aggs += [F.min(c).cast("string").alias(f"{c}__min"), F.max(c).cast("string").alias(f"{c}__max")]
        if isinstance(f.dataType, NUMERIC):
            aggs += [F.bool_and(F.col(c).isin(0, 1)).alias(f"{c}__01"), F.min(c).alias(f"{c}__lo")]
    wide = df.agg(*aggs)
    structs = {}
    for f in fields:
        c, t = f.name, f.dataType
        if c in overrides:
            level = F.lit(overrides[c])
        elif isinstance(t, (T.StringType, T.BooleanType)) or c == "id" or c.endswith("_id"):
            level = F.lit("nominal")
        elif isinstance(t, NUMERIC):
            level = (
                F.when(F.coalesce(F.col(f"{c}__01"), F.lit(False)), "nominal")
                .when(F.col(f"{c}__lo") < 0, "interval")
                .otherwise("ratio")
            )
        elif isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            level = F.lit("interval")
        else:
            level = F.lit("nominal")
        has_range = f"{c}__min" in wide.columns
        structs[c] = F.struct(
            F.lit(c).alias("column"),
            level.alias("level"),
            F.col(f"{c}__nd").cast("long").alias("n_distinct"),
            (F.lit(100.0) * F.col(f"{c}__nul") / F.col("_rows")).alias("pct_null"),
            (F.col(f"{c}__min") if has_range else F.lit(None).cast("string")).alias("min"),
            (F.col(f"{c}__max") if has_range else F.lit(None).cast("string")).alias("max"),
        )
    return _long(wide, [f.name for f in fields], structs)


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column (non-null values)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
                F.max(x).alias("max"),
            ).alias(c)
        )
    wide = df.agg(*aggs)
    quartiles = exact_quantiles(long_values(df, cols, name="column"), ["column"], "value", [0.25, 0.5, 0.75], "_q")
    return _long(wide, cols, {c: F.col(c) for c in cols}).join(quartiles, "column", "left").select(
        "column", F.col("count").cast("long"), "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"), "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
    )


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Values strictly outside Q1 - k IQR, Q3 + k IQR per column, and rows with at least one ('*')."""
    quartiles = exact_quantiles(long_values(df, cols, name="column"), ["column"], "value", [0.25, 0.75])
    found = {r["column"]: r["quantiles"] for r in quartiles.collect()}
    fences = {}
    for c in cols:
        q1, q3 = (F.lit(q).cast("double") for q in found.get(c, (None, None)))
        fences[c] = (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    outside = {c: (F.col(c) < fences[c][0]) | (F.col(c) > fences[c][1]) for c in cols}
    any_out = None
    for c in cols:
        term = F.coalesce(outside[c], F.lit(False))
        any_out = term if any_out is None else (any_out | term)
    wide = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(outside[c]).alias(c) for c in cols],
        F.count_if(any_out).alias("_any"),
    )
    structs = [
        F.struct(F.lit(c).alias("column"), fences[c][0].alias("lower_fence"), fences[c][1].alias("upper_fence"),
                 F.col(c).cast("long").alias("n_outliers"), (F.lit(100.0) * F.col(c) / F.col("_rows")).alias("pct"))
        for c in cols
    ]
    structs.append(
        F.struct(F.lit("*").alias("column"), F.lit(None).cast("double").alias("lower_fence"),
                 F.lit(None).cast("double").alias("upper_fence"), F.col("_any").cast("long").alias("n_outliers"),
                 (F.lit(100.0) * F.col("_any") / F.col("_rows")).alias("pct"))
    )
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def corrected_skew(x: Column) -> tuple[Column, Column]:
    """(n, adjusted Fisher-Pearson skewness) of non-null values; null for n < 3 or no spread.

    Spark's ``skewness`` is the uncorrected g1; the factor sqrt(n (n-1)) / (n-2)
    turns it into the sample statistic.
    """
    n = F.count(x)
    real = n.cast("double")
    g1 = F.skewness(x)
    adj = F.when((n >= 3) & (F.stddev_pop(x) > 0), F.sqrt(real * (real - 1)) / (real - 2) * g1)
    return n, adj


def skew_report(df: DataFrame, cols: Sequence[str], ignore_zeros: bool = False) -> DataFrame:
    """Corrected skewness of each column before and after ln(1 + x)."""
    structs = []
    for c in cols:
        x = F.col(c).cast("double")
        if ignore_zeros:
            x = F.when(x != 0, x)
        n, s = corrected_skew(x)
        _, s_log = corrected_skew(F.when(x > -1, F.log1p(x)))
        structs.append(F.struct(F.lit(c).alias("column"), n.cast("long").alias("n"), s.alias("skew"), s_log.alias("skew_log")))
    return df.agg(F.array(*structs).alias("_s")).select(F.explode("_s").alias("_r")).select("_r.*")


def group_histogram(df: DataFrame, group: str, x: str, bins: int = 40) -> DataFrame:
    """Equal-width bins over each group's own [min, max] (last bin closed), empty bins included, plus the median."""
    middle = exact_quantiles(df, [group], x, [0.5]).select(group, F.col("quantiles")[0].alias("median"))
    stats = df.where(F.col(x).isNotNull()).groupBy(group).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi")).join(middle, group)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    joined = df.where(F.col(x).isNotNull()).join(stats, group)
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col(x) - F.col("_lo")) / width), F.lit(bins - 1))
    ).cast("int")
    counts = joined.groupBy(group, b.alias("bin")).agg(F.count("*").alias("count"))
    grid = stats.select(group, "_lo", "_hi", "median", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [group, "bin"], "left")
    return out.select(
        group, F.col("bin").cast("int"),
        (F.col("_lo") + F.col("bin") * width).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "median",
    )


def rate_by_segments(df: DataFrame, segments: Mapping[str, Column], label: str = "hit") -> DataFrame:
    """Label rate and count per value of several segmentations, all from one scan.

    Each row is expanded once per segmentation (a bounded fan-out) and a single
    aggregation groups by (segmentation, value); the overall rate is a scalar
    subquery.
    """
    overall = df.select(F.avg(label)).scalar()
    arr = F.array(*[F.struct(F.lit(name).alias("s"), col.cast("string").alias("v")) for name, col in segments.items()])
    long = df.select(label, F.explode(arr).alias("_g"))
    return long.groupBy(F.col("_g.s").alias("segmentation"), F.col("_g.v").alias("value")).agg(
        F.count("*").alias("n"), F.avg(label).alias("hit_rate")
    ).withColumn("overall_rate", overall)


def rate_by_flags(df: DataFrame, flags: Sequence[str], label: str = "hit", min_support: int = 20) -> DataFrame:
    """Label rate and count per flag and 0/1 value, with prevalence and a support flag."""
    arr = F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).cast("int").alias("v")) for f in flags])
    long = df.select(label, F.explode(arr).alias("_g")).select(F.col("_g.f").alias("flag"), F.col("_g.v").alias("value"), label)
    grouped = long.groupBy("flag", "value").agg(F.count("*").alias("n"), F.avg(label).alias("hit_rate"))
    prevalence = long.groupBy("flag").agg((F.sum(F.when(F.col("value") == 1, 1).otherwise(0)) / F.count("*")).alias("prevalence"))
    return grouped.join(prevalence, "flag").select(
        "flag", F.col("value").cast("int"), F.col("n").cast("long"), "hit_rate", "prevalence",
        (F.col("n") >= min_support).alias("supported"),
    )


def bridge_cardinality(bridges: Mapping[str, tuple[DataFrame, str]], parent: str = "movie_id") -> DataFrame:
    """Rows, distinct entities, distinct parents and rows per parent of each bridge table."""
    parts = []
    for name, (df, entity) in bridges.items():
        parts.append(
            df.agg(
                F.lit(name).alias("bridge"),
                F.count("*").alias("rows"),
                F.count_distinct(entity).alias("entities"),
                F.count_distinct(parent).alias("parents"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "bridge", F.col("rows").cast("long"), F.col("entities").cast("long"), F.col("parents").cast("long"),
        F.try_divide(F.col("rows").cast("double"), F.col("parents")).alias("per_parent"),
    )


def top_values(df: DataFrame, list_col: str, k: int = 10, kind: str | None = None) -> DataFrame:
    """k most frequent non-empty names of a list column, repeats counted; ties by name."""
    names = df.select(F.explode(list_col).alias("name")).where(F.col("name") != "")
    counts = names.groupBy("name").agg(F.count("*").alias("count"))
    top = counts.orderBy(F.desc("count"), "name").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), "name")))
    out = ranked.select(F.col("rank").cast("int"), "name", F.col("count").cast("long"))
    return out.select(F.lit(kind).alias("kind"), "*") if kind else out


def readiness_checks(df: DataFrame, label: str = "hit", key: str = "id", min_rows: int = 300, min_features: int = 5) -> DataFrame:
    """Checklist: enough rows, label present, label rate in [0.2, 0.8], no nulls, enough features."""
    cols = df.columns
    has_label = label in cols
    n_features = len([c for c in cols if c not in (key, label)])
    any_null = None
    for c in cols:
        term = F.col(c).isNull()
        any_null = term if any_null is None else (any_null | term)
    wide = df.agg(
        F.count("*").alias("rows"),
        (F.avg(label) if has_label else F.lit(None).cast("double")).alias("rate"),
        F.count_if(any_null).alias("null_rows"),
    )
    checks = F.array(
        F.struct(F.lit("min_rows").alias("check"), F.col("rows").cast("double").alias("value"), (F.col("rows") >= min_rows).alias("passed")),
        F.struct(F.lit("label_present").alias("check"), F.lit(1.0 if has_label else 0.0).alias("value"), F.lit(has_label).alias("passed")),
        F.struct(F.lit("label_balance").alias("check"), F.col("rate").alias("value"),
                 F.coalesce((F.col("rate") >= 0.2) & (F.col("rate") <= 0.8), F.lit(False)).alias("passed")),
        F.struct(F.lit("no_nulls").alias("check"), F.col("null_rows").cast("double").alias("value"), (F.col("null_rows") == 0).alias("passed")),
        F.struct(F.lit("min_features").alias("check"), F.lit(float(n_features)).alias("value"), F.lit(n_features >= min_features).alias("passed")),
    )
    return wide.select(F.explode(checks).alias("_c")).select(
        F.col("_c.check").alias("check"), F.col("_c.value").alias("value"), F.col("_c.passed").alias("passed")
    )
