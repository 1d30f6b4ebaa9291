"""Tail probabilities of test statistics.

Spark has no ``erfc`` or Kolmogorov distribution, so the tails are small
Arrow-batched helpers applied to tables that are already reduced to one row
per feature; the statistics themselves are computed by Spark aggregations.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT_KS_VALUES = 10_000

# Ship these helpers with each task so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _erfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: math.erfc(v) if v is not None and not pd.isna(v) else np.nan)


@F.pandas_udf(T.DoubleType())
def _normal_two_sided(z: pd.Series) -> pd.Series:
    return _erfc(z.abs() / math.sqrt(2.0))


@F.pandas_udf(T.DoubleType())
def _chi2_one_df_sf(x: pd.Series) -> pd.Series:
    return _erfc(np.sqrt(x.clip(lower=0.0) / 2.0))


def kolmogorov_sf(z: float) -> float:
    """Survival function of the limiting Kolmogorov distribution."""
    if z <= 0:
        return 1.0
    if z < 1.18:
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * z * z)) for k in range(1, 40))
        return max(0.0, min(1.0, 1.0 - math.sqrt(2 * math.pi) / z * s))
    s = sum((-1) ** (k - 1) * math.exp(-2 * k * k * z * z) for k in range(1, 100))
    return max(0.0, min(1.0, 2.0 * s))


def ks_exact_two_sided(d: float, n: int, m: int) -> float:
    """P(D >= d) for the two-sample statistic under the null, by lattice paths.

    A uniformly random interleaving of the two samples is a monotone path from
    (0, 0) to (n, m); D < d exactly when the path keeps |i m - j n| below
    d n m. The probability of staying inside is propagated one anti-diagonal
    at a time with step probabilities, which needs no huge binomials.
    """
    h = round(d * n * m)
    if h <= 0:
        return 1.0
    prob = np.zeros(n + 1)
    prob[0] = 1.0
    i = np.arange(n + 1)
    for s in range(1, n + m + 1):
        j = s - i
        valid = (j >= 0) & (j <= m)
        inside = valid & (np.abs(i * m - j * n) < h)
        nxt = np.zeros(n + 1)
        # arrive from (i - 1, j): an x-step taken with probability (n - i + 1) / (n + m - s + 1)
        rem = n + m - s + 1
        from_x = np.zeros(n + 1)
        from_x[1:] = prob[:-1] * (n - i[:-1]) / rem
        # arrive from (i, j - 1): a y-step with probability (m - j + 1) / rem
        from_y = prob * (m - (j - 1)) / rem
        from_y[(j - 1) < 0] = 0.0
        nxt = np.where(inside, from_x + from_y, 0.0)
        prob = nxt
    return float(min(1.0, max(0.0, 1.0 - prob[n])))


def ks_two_sided_p(d: float, n: int, m: int, exact_up_to: int = EXACT_KS_VALUES) -> float:
    """Two-sided p-value of the two-sample KS statistic.

    Exact for up to ``exact_up_to`` values in both samples together, otherwise the limiting
    Kolmogorov distribution at sqrt(n m / (n + m)) d; verdicts near the
    significance level can therefore differ slightly from exact small-sample
    tables on large batches.
    """
    if d is None or n is None or m is None or n == 0 or m == 0 or pd.isna(d):
        return np.nan
    if n + m <= exact_up_to:
        return ks_exact_two_sided(float(d), int(n), int(m))
    en = n * m / (n + m)
    return kolmogorov_sf(math.sqrt(en) * float(d))


@F.pandas_udf(T.DoubleType())
def _ks_p(d: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
    return pd.Series([ks_two_sided_p(a, b, c) for a, b, c in zip(d, n, m)], dtype="float64")


def chi2_sf(x: float, dof: int) -> float:
    """P(X > x) for a chi-square variable with an integer number of degrees of freedom."""
    if x is None or dof is None or pd.isna(x) or pd.isna(dof) or dof < 1:
        return np.nan
    dof = int(dof)
    if x <= 0:
        return 1.0
    half = x / 2.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, dof // 2):
            term *= half / i
            total += term
        return float(min(1.0, math.exp(-half) * total))
    root = math.sqrt(x)
    total = math.erfc(root / math.sqrt(2.0))
    term = root * math.sqrt(2.0 / math.pi) * math.exp(-half)
    for j in range(1, (dof - 1) // 2 + 1):
        total += term
        term *= x / (2 * j + 1)
    return float(min(1.0, max(0.0, total)))


@F.pandas_udf(T.DoubleType())
def _chi2_sf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(a, b) for a, b in zip(x, dof)], dtype="float64")


def chi2_sf_col(x, dof) -> Column:
    """Column form of :func:`chi2_sf`."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (x, dof)]
    return _chi2_sf(cols[0].cast("double"), cols[1].cast("long"))


def normal_two_sided_p(z) -> Column:
    """2 * P(Z > |z|) for a standard normal Z."""
    return _normal_two_sided(F.col(z) if isinstance(z, str) else z)


def chi2_one_df_sf(x) -> Column:
    """P(X > x) for a chi-square variable with one degree of freedom."""
    return _chi2_one_df_sf(F.col(x) if isinstance(x, str) else x)


def ks_p_value(d, n, m) -> Column:
    """Column form of :func:`ks_two_sided_p`."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (d, n, m)]
    return _ks_p(cols[0].cast("double"), cols[1].cast("long"), cols[2].cast("long"))
