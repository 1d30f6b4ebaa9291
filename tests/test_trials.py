"""The models that a search fits inside tasks, and the store of fitted models."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import models, trials
from marquee.plans import model_jobs


def grown_by_hand(x, y, w, depth, least):
    """One regression tree by trying every cut of every feature."""
    mean = (w @ y) / w.sum()
    best = (w.sum() * mean**2 + 1e-9, None)
    for f in range(x.shape[1]) if depth else ():
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            if min((w[left] > 0).sum(), (w[~left] > 0).sum()) >= least:
                explained = sum((w[s] @ y[s]) ** 2 / w[s].sum() for s in (left, ~left))
                if explained > best[0]:
                    best = (explained, left)
    if best[1] is None:
        return np.full(len(y), mean)
    found = np.empty(len(y))
    for side in (best[1], ~best[1]):
        found[side] = grown_by_hand(x[side], y[side], w[side], depth - 1, least)
    return found


@pytest.mark.parametrize("depth, least", [(0, 1), (1, 1), (3, 1), (5, 8), (12, 2)])
def test_trees_equal_hand_made_ones(depth, least):
    rng = np.random.default_rng(depth)
    x, y = rng.integers(0, trials.BINS, (150, 4)), rng.normal(size=150)
    weights = rng.poisson(1.0, (3, 150)) * rng.choice([0.5, 2.0], 150)
    for w, found in zip(weights, trials.leaf_means(x, y, weights, depth, least)):
        assert found[w > 0] == pytest.approx(grown_by_hand(x[w > 0], y[w > 0], w[w > 0], depth, least))


def test_only_drawn_rows_and_tried_features_are_counted(monkeypatch):
    counted, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, *rest: counted.append(len(x)) or count(x, *rest))
    rng = np.random.default_rng(1)
    bins, drawn = rng.integers(0, trials.BINS, (1000, 20)), np.repeat([1.0, 0.0], 500)
    found = trials.leaf_means(bins, bins[:, 0] * 1.0, drawn[None], 3, tried=2, rng=rng)
    assert len(np.unique(found)) > 4 and max(counted) == 1000


def test_long_fits_start_first():
    fits = [("logistic", {"C": 1.0}, 0), ("forest", {"numTrees": 100, "maxDepth": 5}, 0), ("boosted", {"maxIter": 800, "maxDepth": 6}, 0)]
    assert trials.longest_first(fits) == fits[::-1]


@pytest.fixture(scope="module")
def films(spark):
    rng = np.random.default_rng(0)
    x = (4 * rng.normal(size=(400, len(model_jobs.MODEL_FEATURES)))).round()
    hit = (4 * x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=400) * 8 > 8).astype(int)
    rows = [(i, int(h), i % 4, 1.0, *map(float, v)) for i, (h, v) in enumerate(zip(hit, x))]
    return spark.createDataFrame(rows, ["id", "hit", "fold", models.WEIGHT, *model_jobs.MODEL_FEATURES]).cache()


@pytest.mark.parametrize("model, params", [
    ("logistic", {"C": 0.5}), ("forest", {"numTrees": 60, "maxDepth": 6, "minInstancesPerNode": 5}),
    ("boosted", {"maxIter": 30, "stepSize": 0.1, "maxDepth": 3, "subsamplingRate": 1.0}),
])
def test_trials_judge_like_the_final_models(films, model, params):
    films = models.with_balanced_weights(films.drop(models.WEIGHT), films.where("fold <> 0"))
    data = trials.sample(films, model_jobs.MODEL_FEATURES)
    ours = dict(zip(data.ids.tolist(), trials.scores(model, params, data, 0)))
    train = films.where("fold <> 0").coalesce(1)
    fitted = model_jobs.candidate(model, train, params).fit(train)
    theirs = {r["id"]: r["score"] for r in models.score(fitted, films.where("fold = 0")).collect()}
    pairs = np.array([(ours[i], s) for i, s in theirs.items()])
    assert np.corrcoef(pairs.T)[0, 1] > {"logistic": 0.9999, "forest": 0.85, "boosted": 0.98}[model]
    assert abs(pairs[:, 0] - pairs[:, 1]).mean() < {"logistic": 0.001, "forest": 0.12, "boosted": 0.03}[model]


def test_counts_agree_with_scores_and_gaps_are_filled(spark, films):
    holes = films.withColumn("runtime", F.when(F.col("id") % 3 > 0, F.col("runtime")))
    data = trials.sample(holes, model_jobs.MODEL_FEATURES)
    params = {"numTrees": 5, "maxDepth": 3}
    scored = trials.fold_scores(spark, data, [("forest", params)], 4).toPandas()
    counted = trials.fold_counts(spark, data, [(7, "forest", params)], 4).toPandas()
    assert len(scored) == 1600 and set(counted["trial"]) == {7} and scored["score"].between(0, 1).all()
    for (fold, part), rows in scored.groupby(["fold", "part"]):
        got = counted[(counted["fold"] == fold) & (counted["part"] == part)].iloc[0]
        assert got["tp"] == ((rows["score"] >= 0.5) & (rows["hit"] == 1)).sum() and got["tp"] + got["fn"] == rows["hit"].sum()
    assert len(trials.sample(films, ["runtime"], max_rows=50).ids) == 50


def test_only_the_best_trials_go_on(films):
    space = {"logistic": lambda r: {"C": 10 ** r.uniform(-3, 1)}, "forest": lambda r: {"numTrees": 20, "maxDepth": r.randint(1, 6)},
             "boosted": lambda r: {"maxIter": 20, "stepSize": 0.1, "maxDepth": r.randint(1, 4)}}
    rows, best = model_jobs.search_models(films.drop("fold"), 9, 4, spaces=(space, space))
    for model in model_jobs.CANDIDATES:
        searched = [x for x in rows if (x.model, x.stage) == (model, "search")]
        assert sorted(x.rung for x in searched) == [1] * 6 + [2] * 2 + [3]
        assert {(x.rung, x.folds) for x in searched} == {(1, 2), (2, 3), (3, 4)}
        assert best[model].rung == 3
        if model != "logistic":
            assert {(x.rung, x.trees) for x in searched} == {(1, 2), (2, 8), (3, 20)}
    assert [x.params for x in rows if x.stage == "usual"] == [json.dumps(model_jobs.SETTINGS[m], sort_keys=True) for m in model_jobs.CANDIDATES]


def test_equal_fits_are_made_once(films, monkeypatch):
    made = []
    build = model_jobs.candidate
    monkeypatch.setattr(model_jobs, "candidate", lambda name, *rest: made.append(name) or build(name, *rest))
    few = films.where("id < 200").withColumn("runtime", F.col("runtime") + F.rand())
    few = few.checkpoint()
    params = {"forest": {"numTrees": 3, "maxDepth": 2}}
    first = model_jobs.fit_bases(few, params, ["logistic", "forest"])
    again = model_jobs.fit_bases(few.orderBy(F.desc("id")), params, ["logistic", "forest"])
    assert sorted(made) == ["forest", "logistic"]
    for name in first:
        scores = [{r["id"]: r["score"] for r in models.score(m[name], few).collect()} for m in (first, again)]
        assert scores[0] == scores[1]
    model_jobs.fit_bases(few, {"forest": {"numTrees": 4, "maxDepth": 2}}, ["forest"])
    model_jobs.fit_bases(few.where("id < 199"), params, ["forest"])
    assert len(made) == 4
