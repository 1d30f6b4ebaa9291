"""Intervals from redrawn counts of scores equal those of a plain bootstrap over rows."""

import numpy as np
import pytest

from marquee.operators import metrics


def judged(hit, score):
    called = score >= 0.5
    tp, fp = (called & (hit == 1)).sum(), (called & (hit == 0)).sum()
    pos, neg = score[hit == 1], score[hit == 0]
    precision = [((pos >= s).sum()) / ((score >= s).sum()) for s in pos]
    wins = (pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2
    return {"f2": 5 * tp / (tp + 4 * len(pos) + fp), "precision": tp / (tp + fp), "recall": tp / len(pos),
            "avg_precision": np.mean(precision), "roc_auc": wins}


@pytest.mark.parametrize("digits", [1, 6])
def test_intervals_equal_those_of_redrawn_rows(spark, digits):
    rng = np.random.default_rng(digits)
    hit = np.repeat([1, 0], [120, 280])
    score = np.clip(rng.normal(0.4 + 0.2 * hit, 0.2), 0, 1).round(digits)
    rows = [(m, i, int(h), float(s)) for m in ("a", "b") for i, (h, s) in enumerate(zip(hit, score))]
    df = spark.createDataFrame(rows, "model string, id long, hit int, score double")
    found = {(r["model"], r["metric"]): r for r in metrics.bootstrap_ci(df, n_boot=2000, groups=["model"]).collect()}
    drawn = []
    for _ in range(2000):
        at = np.concatenate([rng.integers(0, 120, 120), rng.integers(120, 400, 280)])
        drawn.append(judged(hit[at], score[at]))
    for name, point in judged(hit, score).items():
        r = found["a", name]
        assert r["point"] == pytest.approx(point)
        assert [r["ci_low"], r["ci_high"]] == pytest.approx(np.percentile([d[name] for d in drawn], [2.5, 97.5]), abs=0.015)
        assert found["b", name]["ci_low"] == r["ci_low"]


def test_many_rows_of_few_scores_cost_no_draw_each(spark):
    rows = spark.range(3_000_000).selectExpr("id", "cast(id % 3 = 0 as int) hit", "(id * 7919 % 100) / 100 score")
    found = {r["metric"]: r for r in metrics.bootstrap_ci(rows, n_boot=1000).collect()}
    assert found["recall"]["ci_width"] == pytest.approx(2 * 1.96 * 0.5 / 1000, rel=0.15)


def test_missing_classes_have_no_intervals(spark):
    df = spark.createDataFrame([(i, 0, i / 10) for i in range(10)], "id long, hit int, score double")
    found = {r["metric"]: r for r in metrics.bootstrap_ci(df, n_boot=20).collect()}
    assert found["roc_auc"]["ci_low"] is None and found["avg_precision"]["ci_low"] is None and found["recall"]["ci_high"] == 0
