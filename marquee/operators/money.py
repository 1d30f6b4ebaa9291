"""Price index, inflation adjustment, labels, returns and money bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import as_col, flag, safe_div
from marquee.functions.numeric import BUDGET_BAND_EDGES_MILLIONS, log1p_col, right_closed_bin
from marquee.operators.kernels import exact_quantiles

BASE_YEAR = 2010
# Index value of the base year used when the index table lacks that year.
DEFAULT_BASE_INDEX = 218.1
HIT_THRESHOLD = 100_000_000.0
MONTHLY_PERIOD = r"^M(0[1-9]|1[0-2])$"


def annual_index(monthly: DataFrame) -> DataFrame:
    """Monthly index release -> ``(year int, cpi double)``, the yearly mean to one decimal.

    Only periods M01-M12 with a numeric value count (the published annual
    average M13 and unpublished '-' months are dropped). The mean is rounded
    half away from zero exactly: values are summed in thousandths as integers.
    """
    kept = monthly.where(F.col("period").rlike(MONTHLY_PERIOD)).select(
        F.col("year").try_cast("int").alias("year"),
        F.col("value").try_cast("decimal(18,3)").alias("v"),
    ).where(F.col("v").isNotNull() & F.col("year").isNotNull())
    per_year = kept.groupBy("year").agg(
        F.sum((F.col("v") * 1000).cast("long")).alias("milli"), F.count("*").alias("n")
    )
    # round(mean, 1) = floor((milli + 50 n) / (100 n)) / 10 for positive values;
    # negatives mirror it, so rounding is half away from zero either way.
    tenths = F.signum("milli") * F.floor((F.abs("milli") + 50 * F.col("n")) / (100 * F.col("n")))
    return per_year.select(F.col("year").cast("int"), (tenths / 10.0).alias("cpi"))


def adjust_to_base(
    df: DataFrame,
    index: DataFrame,
    year_col: str = "year",
    value_cols: Sequence[str] = ("budget", "revenue"),
    base_year: int = BASE_YEAR,
    suffix: str = "_adjusted",
) -> DataFrame:
    """Adds ``factor = index(base) / index(year)`` and ``<col>_adjusted = col * factor``.

    A null year or a year without an index gets factor 1; a missing base-year
    value defaults to 218.1. The index has one row per calendar year, so it is
    broadcast. The base value is a scalar subquery computed once.
    """
    base = index.where(F.col("year") == base_year).select(F.max("cpi")).scalar()
    base_value = F.coalesce(base, F.lit(DEFAULT_BASE_INDEX))
    idx = F.broadcast(index.select(F.col("year").alias("_iy"), F.col("cpi").alias("_cpi")))
    joined = df.join(idx, F.col(year_col) == F.col("_iy"), "left")
    factor = F.coalesce(base_value / F.col("_cpi"), F.lit(1.0))
    out = joined.withColumn("factor", factor).drop("_iy", "_cpi")
    return out.withColumns({f"{c}{suffix}": F.col(c) * F.col("factor") for c in value_cols})


def threshold_label(value, threshold: float = HIT_THRESHOLD) -> Column:
    """1 if value >= threshold, else 0; a null value is 0."""
    return flag(as_col(value) >= F.lit(threshold))


def roi(revenue="revenue", budget="budget") -> Column:
    """Return on budget, null unless the budget is positive."""
    return F.when(F.col(budget) > 0, safe_div(F.col(revenue).cast("double"), F.col(budget).cast("double")))


def cap_at_quantile(df: DataFrame, col: str, q: float = 0.99, out: str | None = None) -> DataFrame:
    """Caps ``col`` at its interpolated ``q`` quantile over the frame (nulls stay null)."""
    cap = exact_quantiles(df, [], col, [q]).scalar()[0]
    x = F.col(col)
    return df.withColumn(out or f"{col}_capped", F.when(x > cap, cap).otherwise(x))


def log_columns(df: DataFrame, cols: Sequence[str], suffix: str = "_log") -> DataFrame:
    """Adds ``<col>_log = ln(1 + col)`` beside each column."""
    return df.withColumns({f"{c}{suffix}": log1p_col(c) for c in cols})


def budget_band(col: str = "budget_adjusted", edges: Sequence[float] = BUDGET_BAND_EDGES_MILLIONS, scale: float = 1e6):
    """(ordinal, label) of the right-closed money band of a value, in ``scale`` units."""
    return right_closed_bin(F.col(col) / F.lit(scale), edges)
