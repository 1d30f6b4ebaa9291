"""Point-in-time entity history: what was known about an entity strictly
before each row's date.

All modes share one kernel. Running totals are split into (entity, year)
buckets whose offsets come from a small per-bucket table, so even an entity
holding a third of all rows is spread over many tasks. Rows on the same date never see each
other, and later rows never influence earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.kernels import join_groups

SMOOTH_K = 5
# Smoothing prior used when there is no history at all to average.
EMPTY_PRIOR = 4.7


def with_prior_totals(
    events: DataFrame,
    entity_cols: Sequence[str],
    date_col: str,
    value_col: str | None = None,
) -> DataFrame:
    """``events`` plus the totals of the same entity on strictly earlier dates.

    Adds ``n_before`` (earlier rows whatever their value), ``k_before``
    (earlier non-null values) and ``s_before`` (their sum, 0 when none).
    Inside an (entity, year) bucket a range frame ending one day before the
    row's date does the work; totals of earlier years come from a per-bucket
    table whose running sum is a window over at most one row per year.
    """
    ents = list(entity_cols)
    value = F.col(value_col) if value_col else F.lit(None).cast("double")
    ev = events.withColumns({"_bucket": F.year(date_col), "_day": F.unix_date(F.col(date_col).cast("date")), "_val": value})
    inside = Window.partitionBy(*ents, "_bucket").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    running = ev.withColumns(
        {
            "_in": F.count(F.lit(1)).over(inside),
            "_ik": F.count("_val").over(inside),
            "_is": F.sum("_val").over(inside),
        }
    )
    per_bucket = ev.groupBy(*ents, "_bucket").agg(
        F.count("*").alias("_bn"), F.count("_val").alias("_bk"), F.sum("_val").alias("_bs")
    )
    before = Window.partitionBy(*ents).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *ents, "_bucket",
        F.sum("_bn").over(before).alias("_on"),
        F.sum("_bk").over(before).alias("_ok"),
        F.sum("_bs").over(before).alias("_os"),
    )
    joined = join_groups(running, offsets, [*ents, "_bucket"])
    zero = F.lit(0)
    return joined.withColumns(
        {
            "n_before": (F.coalesce("_on", zero) + F.coalesce("_in", zero)).cast("long"),
            "k_before": (F.coalesce("_ok", zero) + F.coalesce("_ik", zero)).cast("long"),
            "s_before": F.coalesce("_os", F.lit(0.0)) + F.coalesce("_is", F.lit(0.0)),
        }
    ).drop("_bucket", "_day", "_val", "_in", "_ik", "_is", "_on", "_ok", "_os")


def smoothed_mean(k_before: Column, s_before: Column, prior: Column, k: int = SMOOTH_K) -> Column:
    """(sum + K prior) / (n + K); with K = 0 an empty history gives 0."""
    if k == 0:
        return F.when(k_before > 0, s_before / k_before).otherwise(F.lit(0.0))
    return (s_before + F.lit(float(k)) * prior) / (k_before + F.lit(k))


def prior_count(df: DataFrame, entity: str | Sequence[str], date_col: str, out: str, blank_is_zero: bool = True) -> DataFrame:
    """Number of earlier rows of the same entity (or entity tuple).

    Rows whose entity is blank ('' or null in any part) get 0 and are routed
    around the window, so an empty name never becomes one giant group.
    """
    ents = [entity] if isinstance(entity, str) else list(entity)
    blank = None
    for e in ents:
        term = F.col(e).isNull() | (F.col(e) == "")
        blank = term if blank is None else (blank | term)
    if blank_is_zero:
        present = with_prior_totals(df.where(~blank), ents, date_col).withColumn(out, F.col("n_before").cast("int"))
        absent = df.where(blank).withColumn(out, F.lit(0))
        return present.drop("n_before", "k_before", "s_before").unionByName(absent)
    joined = with_prior_totals(df, ents, date_col)
    return joined.withColumn(out, F.col("n_before").cast("int")).drop("n_before", "k_before", "s_before")


def prior_sum(df: DataFrame, entity_cols: Sequence[str], date_col: str, value_col: str, out: str) -> DataFrame:
    """Sum of the entity's earlier non-null values, 0 if none."""
    joined = with_prior_totals(df, entity_cols, date_col, value_col)
    return joined.withColumn(out, F.coalesce(F.col("s_before"), F.lit(0.0))).drop("n_before", "k_before", "s_before")


def prior_smoothed_mean(
    df: DataFrame, entity_cols: Sequence[str], date_col: str, value_col: str, out: str, prior: Column, k: int = SMOOTH_K
) -> DataFrame:
    """Smoothed mean of the entity's earlier non-null values: (sum + K prior) / (n + K)."""
    joined = with_prior_totals(df, entity_cols, date_col, value_col)
    kb = F.coalesce(F.col("k_before"), F.lit(0))
    sb = F.coalesce(F.col("s_before"), F.lit(0.0))
    return joined.withColumn(out, smoothed_mean(kb, sb, prior, k)).drop("n_before", "k_before", "s_before")


def cohort_share(df: DataFrame, cohort_cols: Sequence[str], flag_col: str, out: str) -> DataFrame:
    """Mean of a flag over the row's cohort, the row included.

    The cohort table is aggregated (map-side combined) and joined back by
    key rather than computed by a window, so a large cohort is never sorted.
    """
    shares = df.groupBy(*cohort_cols).agg(F.avg(flag_col).alias(out))
    return df.join(shares, list(cohort_cols), "left")


def latest_value(df: DataFrame, entity: str, value_col: str, date_col: str, key: str, out: str | None = None) -> DataFrame:
    """Each entity's value on its latest row (date, then key), keyed by the lower-cased entity."""
    return df.groupBy(F.lower(F.col(entity)).alias(entity)).agg(
        F.max_by(value_col, F.struct(date_col, key)).alias(out or value_col)
    )
