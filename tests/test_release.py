"""Releasing a model: only the chosen candidate meets the test films, and what is written backs the result."""

import inspect
import random

import numpy as np
import pytest
from folders import data_dir
from pyspark.sql import functions as F

from marquee.operators import metrics
from marquee.plans import model_jobs, release_jobs
from marquee.session import output_path


#: A search and a re-tuning of few, small trees.
SHORT_SPACES = (
    {
        "logistic": model_jobs.SEARCH_SPACE["logistic"],
        "forest": lambda r: {"numTrees": r.choice([20, 40, 60]), "maxDepth": r.randint(3, 10), "minInstancesPerNode": r.choice([5, 10, 20])},
        "boosted": lambda r: {"maxDepth": r.randint(2, 4), "stepSize": 10 ** r.uniform(-1.5, -0.5), "maxIter": 10},
    },
    {
        "logistic": model_jobs.RECOVERY_SPACE["logistic"],
        "forest": lambda r: {"numTrees": r.choice([20, 40]), "maxDepth": r.randint(2, 5), "minInstancesPerNode": r.choice([20, 40])},
        "boosted": lambda r: {"maxDepth": 2, "stepSize": 10 ** r.uniform(-2, -1), "maxIter": 10},
    },
)


def test_boosters_are_searched_and_fitted_with_hundreds_of_trees(spark):
    rng = random.Random(0)
    trees = [model_jobs.SEARCH_SPACE["boosted"](rng)["maxIter"] for _ in range(500)]
    assert 100 <= min(trees) < 150 and 750 < max(trees) <= 800
    films = spark.createDataFrame([[1.0] * len(model_jobs.MODEL_FEATURES)], model_jobs.MODEL_FEATURES)
    for params in [None, model_jobs.SEARCH_SPACE["boosted"](rng)]:
        assert model_jobs.candidate("boosted", films, params).getStages()[-1].getMaxIter() >= 100
    assert model_jobs.candidate("forest", films, model_jobs.SEARCH_SPACE["forest"](rng)).getStages()[-1].getNumTrees() >= 100
    for job in (model_jobs.tune_models, release_jobs.model_release):
        assert inspect.signature(job).parameters["n_trials"].default == 50


def test_release_follows_from_what_it_writes(spark):
    out = output_path(spark, "release_test")
    rows = {r["model"]: r for r in release_jobs.model_release(spark, data_dir("sf0.01"), n_trials=1, k=2, out=out, spaces=SHORT_SPACES).collect()}
    assert set(rows) == {"best_single", "voting_top2", "voting_top3", "stacking", "blending"}
    ranked = sorted(rows.values(), key=lambda r: (-r["val_f2"], r["model"]))
    assert [r["val_rank"] for r in ranked] == [1, 2, 3, 4, 5]
    chosen = ranked[0]
    assert [r["model"] for r in rows.values() if r["selected"]] == [chosen["model"]]
    assert all((r["test_f2"] is None) == (r["decision"] is None) == (not r["selected"]) for r in rows.values())
    assert chosen["decision"] == ("promoted" if chosen["test_f2"] > chosen["champion_before"] else "staged")

    def f2(name):
        pdf = spark.read.parquet(f"{out}/{name}").toPandas()
        return {m: 5 * tp / max(1, tp + 4 * (g["hit"] == 1).sum() + ((g["score"] >= 0.5) & (g["hit"] == 0)).sum())
                for m, g in pdf.groupby("model") for tp in [((g["score"] >= 0.5) & (g["hit"] == 1)).sum()]}

    assert f2("validation_scores") == pytest.approx({m: r["val_f2"] for m, r in rows.items()})
    assert f2("test_scores") == pytest.approx({chosen["model"]: chosen["test_f2"]})
    run = spark.read.parquet(f"{out}/run").first()
    assert (run["model_type"], run["test_f2"], run["decision"]) == (chosen["model"], chosen["test_f2"], chosen["decision"])
    assert spark.read.parquet(f"{out}/run_features").count() == len(model_jobs.MODEL_FEATURES)


def test_champion_is_the_last_promoted_run(spark):
    runs = spark.createDataFrame(
        [(f"r{i}", f"2026-01-0{i}", "FINISHED", "test_evaluation", "v1", f2) for i, f2 in [(1, 0.5), (2, 0.7), (3, 0.6)]],
        "run_id string, day string, status string, run_type string, feature_version string, test_f2 double",
    ).withColumn("start_time", F.to_timestamp("day"))
    assert release_jobs.champion_f2(runs) == 0.7
    assert release_jobs.champion_f2(runs.limit(0)) == 0.0


def test_dropping_a_feature_changes_the_fit(spark):
    rows = {r["feature"]: r for r in release_jobs.feature_drop_test(spark, data_dir("sf0.01")).collect()}
    assert set(rows) == {"none", *model_jobs.LOGISTIC_FEATURES}
    films, model = model_jobs.fit_logistic(spark, data_dir("sf0.01"))
    scored = model_jobs.models.score(model, films)
    threshold = metrics.best_threshold(scored.where("split = 'val'")).first()["threshold"]
    test_f2 = metrics.binary_metrics(scored.where("split = 'test'"), threshold=threshold).first()["f2"]
    assert rows["none"]["threshold"] == pytest.approx(threshold) and rows["none"]["test_f2"] == pytest.approx(test_f2, abs=0.02)
    assert rows["none"]["delta"] == 0 and rows["none"]["decision"] is None
    for f in model_jobs.LOGISTIC_FEATURES:
        assert rows[f]["delta"] == pytest.approx(rows[f]["test_f2"] - rows["none"]["test_f2"])
        assert rows[f]["decision"] == ("drop" if abs(rows[f]["delta"]) < 0.065 else "keep")
        assert rows[f]["ci_low"] <= rows[f]["test_f2"] <= rows[f]["ci_high"]
    assert len({r["threshold"] for r in rows.values()}) > 5


def test_interval_from_counts_equals_one_from_resampled_rows(spark):
    rng = np.random.default_rng(2)
    hit = np.repeat([1, 0], [60, 140])
    called = rng.random(200) < np.where(hit == 1, 0.8, 0.3)
    counts = [int(n) for n in ((called & (hit == 1)).sum(), (called & (hit == 0)).sum(), (~called & (hit == 1)).sum(), (~called & (hit == 0)).sum())]
    drawn = []
    for _ in range(4000):
        tp, fp = rng.choice(called[:60], 60).sum(), rng.choice(called[60:], 140).sum()
        drawn.append(5 * tp / (tp + 4 * 60 + fp))
    table = spark.createDataFrame([tuple(counts), (0, 0, 0, 5)], "tp long, fp long, fn long, tn long")
    found, none = (r[0] for r in table.select(metrics.resampled_f2()).collect())
    assert found == pytest.approx(np.percentile(drawn, [2.5, 97.5]), abs=0.015) and none == [0, 0]
