"""The Poisson bootstrap equals a plain-Python replay of the same hashed weights; auto stays exact when small."""

import hashlib
import math

import numpy as np
import pytest

from marquee.operators import metrics


def poisson_from_uniform(u):
    k, cdf, term = 0, math.exp(-1), math.exp(-1)
    while u >= cdf and k < 13:
        k += 1
        term /= k
        cdf += term
    return k


def test_poisson_intervals_match_replay(spark):
    # made-up scored rows for the test, with tied scores
    rows = [(i, int(i % 3 == 0), round(((i * 37) % 100) / 100, 1)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, hit int, score double")
    seed, n_boot = 7, 40
    got = {r["metric"]: r for r in metrics.bootstrap_ci(df, n_boot=n_boot, seed=seed, method="poisson").collect()}
    f2s, precisions = [], []
    for b in range(1, n_boot + 1):
        tp = fp = fn = 0
        for i, y, s in rows:
            h = hashlib.md5(f"{seed}:poisson:{b}:{i}".encode()).hexdigest()[:8]
            w = poisson_from_uniform(int(h, 16) / 2 ** 32)
            pred = s >= 0.5
            tp += w * (pred and y == 1)
            fp += w * (pred and y == 0)
            fn += w * ((not pred) and y == 1)
        f2s.append(5 * tp / (5 * tp + 4 * fn + fp) if 5 * tp + 4 * fn + fp else 0.0)
        precisions.append(tp / (tp + fp) if tp + fp else 0.0)
    for name, values in (("f2", f2s), ("precision", precisions)):
        lo, hi = np.percentile(values, [2.5, 97.5])
        assert got[name]["ci_low"] == pytest.approx(lo) and got[name]["ci_high"] == pytest.approx(hi)


def test_auto_is_exact_for_small_tables(spark):
    rows = [(i, int(i % 4 == 0), ((i * 13) % 10) / 10) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, hit int, score double")
    auto = sorted(tuple(r) for r in metrics.bootstrap_ci(df, n_boot=30).collect())
    exact = sorted(tuple(r) for r in metrics.bootstrap_ci(df, n_boot=30, method="exact").collect())
    assert auto == exact
