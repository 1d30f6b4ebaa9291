"""Experiments that refit the logistic hit model: feature versions, recency weights and gaps over time."""

import numpy as np
import pytest
from folders import data_dir
from pyspark.sql import functions as F

from marquee.operators import metrics
from marquee.plans import release_jobs


def test_paired_intervals_equal_resampled_rows(spark):
    rng = np.random.default_rng(4)
    hit = np.repeat([1, 0], [50, 120])
    before = np.clip(0.4 * hit + rng.random(170) * 0.6, 0, 1)
    score = np.clip(before + rng.normal(0, 0.1, 170), 0, 1)
    rows = spark.createDataFrame([(int(h), float(s), float(b)) for h, s, b in zip(hit, score, before)], "hit int, score double, before double")
    found = rows.agg(metrics.verdict_pairs(F.col("score"), F.col("before"), 0.5).alias("p")).select(metrics.paired_f2("p").alias("f")).first()["f"]

    def f2(called, h):
        return 5 * (called & (h == 1)).sum() / max(1, (called & (h == 1)).sum() + 4 * (h == 1).sum() + (called & (h == 0)).sum())

    drawn = []
    for _ in range(3000):
        rows = np.concatenate([rng.integers(0, 50, 50), rng.integers(50, 170, 120)])
        drawn.append([f2(score[rows] >= 0.5, hit[rows]), f2(before[rows] >= 0.5, hit[rows])])
    drawn = np.array(drawn)
    assert found["f2"] == pytest.approx(f2(score >= 0.5, hit)) and found["delta"] == pytest.approx(f2(score >= 0.5, hit) - f2(before >= 0.5, hit))
    assert (found["low"], found["high"]) == pytest.approx(np.percentile(drawn[:, 0], [2.5, 97.5]), abs=0.02)
    assert (found["delta_low"], found["delta_high"]) == pytest.approx(np.percentile(drawn[:, 0] - drawn[:, 1], [2.5, 97.5]), abs=0.02)


def test_versions_are_judged_one_after_the_other(spark):
    rows = {r["version"]: r for r in release_jobs.compare_feature_version(spark, data_dir("sf0.01")).collect()}
    base, history, full = rows["base"], rows["history"], rows["full"]
    assert [r["n_features"] for r in (base, history, full)] == [19, 24, 26]
    assert len({r["threshold"] for r in rows.values()}) == 1
    assert base["delta_test"] is base["decision"] is base["delta_low"] is None
    for before, now in ((base, history), (history, full)):
        change = now["test_f2"] - before["test_f2"]
        assert now["delta_test"] == pytest.approx(change) and now["delta_val"] == pytest.approx(now["val_f2"] - before["val_f2"])
        assert now["decision"] == ("better" if change >= 0.065 else "worse" if change <= -0.065 else "noise")
        assert now["delta_low"] <= change <= now["delta_high"]


def test_one_weighting_is_recommended(spark):
    rows = {r["mode"]: r for r in release_jobs.weighting_experiment(spark, data_dir("sf0.01")).collect()}
    gains = {m: r["test_f2"] - rows["none"]["test_f2"] for m, r in rows.items()}
    assert {m: r["delta"] for m, r in rows.items()} == pytest.approx(gains)
    best = max(["exponential", "linear"], key=lambda m: (gains[m], m))
    assert [m for m, r in rows.items() if r["recommended"]] == [best if gains[best] >= 0.07 else "none"]


def test_gaps_without_folds_and_with_them(spark, monkeypatch):
    none = release_jobs.gap_diagnosis(spark, data_dir("odd")).first().asDict()
    assert none.pop("n_folds") == 0 and set(none.values()) == {None}
    folds = []
    monkeypatch.setattr(release_jobs, "output_path", lambda spark, name, made=release_jobs.output_path: folds.append(made(spark, name)) or folds[-1])
    found = release_jobs.gap_diagnosis(spark, data_dir("sf0.1"), first_year=2003)
    written = spark.read.parquet(folds[0]).toPandas()
    row = found.first()
    gaps = written["f2_train"] - written["f2_val"]
    assert row["n_folds"] == len(written) > 1 and written["train_period"].min() >= "2003"
    assert (row["mean_gap"], row["sd_gap"], row["max_gap"]) == pytest.approx((gaps.mean(), gaps.std(), gaps.max()))
    assert row["corr_hit_rate"] == pytest.approx(np.corrcoef(gaps, written["hit_rate_val"])[0, 1])
    late, early = gaps[written["val_end"] >= 2010].mean(), gaps[written["val_end"] < 2010].mean()
    assert row["verdict"] == ("drift" if late > early + 0.05 else "steady" if gaps.std() < 0.05 else "noisy")
