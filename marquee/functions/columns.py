"""Small helpers shared by the column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """0/1 integer from a predicate; a null predicate gives 0."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def safe_div(num, den) -> Column:
    """Ratio that is null instead of failing when the denominator is zero."""
    return F.try_divide(as_col(num), as_col(den))


def div_or_zero(num, den) -> Column:
    """Ratio with zero (or null) denominators mapped to 0.0."""
    return F.coalesce(F.try_divide(as_col(num).cast("double"), as_col(den).cast("double")), F.lit(0.0))


def round_half_away(c, digits: int) -> Column:
    """Round a double half away from zero at ``digits`` decimals.

    Spark's ``round`` works on the shortest decimal text of the double; this
    form rounds the binary value itself, so it agrees with any engine that
    evaluates ``floor(|x| * 10^d + 0.5) / 10^d``.
    """
    x = as_col(c)
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / F.lit(scale)


def nan_to_null(c) -> Column:
    """Treat NaN as missing."""
    return F.nanvl(as_col(c), F.lit(None).cast("double"))
