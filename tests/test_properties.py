"""Properties: no look-ahead in history features, complete and disjoint splits,
zero drift from itself, partition independence, and an exact logistic fit."""

import numpy as np
import pytest
from folders import data_dir
from pyspark.sql import functions as F

from marquee.operators import drift, history, splits, stats
from marquee.plans import analysis_jobs, model_jobs


def test_later_outcome_never_changes_earlier_history(spark):
    rows = [(i, "e" if i % 3 else "f", i, float(i % 5)) for i in range(40)]
    df = spark.createDataFrame(rows, "key long, entity string, day int, value double").withColumn(
        "d", F.date_add(F.lit("2000-01-01").cast("date"), F.col("day")))
    before = {r["key"]: r["s_before"] for r in history.with_prior_totals(df, ["entity"], "d", "value").collect()}
    changed = df.withColumn("value", F.when(F.col("key") == 39, F.lit(1000.0)).otherwise(F.col("value")))
    after = {r["key"]: r["s_before"] for r in history.with_prior_totals(changed, ["entity"], "d", "value").collect()}
    assert before == after


def test_history_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(i, f"e{rng.integers(0, 4)}", int(rng.integers(0, 900)), float(rng.integers(0, 9))) for i in range(200)]
    df = spark.createDataFrame(rows, "key long, entity string, day int, value double").withColumn(
        "d", F.date_add(F.lit("2000-01-01").cast("date"), F.col("day")))
    got = {r["key"]: (r["n_before"], r["s_before"]) for r in history.with_prior_totals(df, ["entity"], "d", "value").collect()}
    for k, e, day, v in rows:
        earlier = [w for _, e2, d2, w in rows if e2 == e and d2 < day]
        assert got[k] == (len(earlier), pytest.approx(sum(earlier)))


def test_splits_are_complete_and_disjoint(spark):
    root = data_dir("sf0.01")
    strat = analysis_jobs.stratified_split(spark, root).toPandas()
    folds = analysis_jobs.kfold_assign(spark, root).toPandas()
    usable = analysis_jobs._usable(spark, root).select("id").toPandas()
    assert sorted(strat["id"]) == sorted(usable["id"])
    assert strat["id"].is_unique and folds["id"].is_unique
    for _, g in folds.groupby("hit"):
        sizes = g["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1
    again = analysis_jobs.stratified_split(spark, root).toPandas()
    assert strat.sort_values("id").reset_index(drop=True).equals(again.sort_values("id").reset_index(drop=True))


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(500).select(F.col("id"), (F.col("id") % 7).alias("c"))
    a = splits.kfold_assign(df.repartition(1), "c", "id").orderBy("id").collect()
    b = splits.kfold_assign(df.repartition(13), "c", "id").orderBy("id").collect()
    assert a == b


def test_no_drift_from_itself(spark):
    root = data_dir("sf0.01")
    from marquee.plans import serving_jobs

    base = serving_jobs.drift_baseline(spark, root)
    rep = drift.drift_report(base, base, serving_jobs.DRIFT_FEATURES).collect()
    for r in rep:
        assert r["ks_stat"] == pytest.approx(0.0)
        assert r["psi"] == pytest.approx(0.0, abs=1e-12)
        assert r["drift"] is False
        assert r["mean_shift"] == 0


def test_spearman_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, 60).astype(float)
    y = x + rng.normal(0, 1, 60)
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "id long, x double, y double")
    rho = stats.spearman_with(df, "id", ["x"], "y").first()["rho"]

    def ranks(v):
        order = v.argsort(kind="stable")
        r = np.empty(len(v))
        r[order] = np.arange(1, len(v) + 1)
        for val in np.unique(v):
            r[v == val] = r[v == val].mean()
        return r

    assert rho == pytest.approx(np.corrcoef(ranks(x), ranks(y))[0, 1], abs=1e-9)


def test_logistic_fit_solves_its_objective(spark):
    """The coefficients minimise C * sum w logloss + 1/2 |beta|^2: the gradient vanishes."""
    root = data_dir("sf0.01")
    films, model = model_jobs.fit_logistic(spark, root)
    coefs = dict(model_jobs.models.logistic_coefficients(model, model_jobs.LOGISTIC_FEATURES))
    prep = model.stages[0].transform(films.where("split = 'train'"))
    cols = [model_jobs.models.prepared_name(f) for f in model_jobs.LOGISTIC_FEATURES]
    pdf = prep.select(*[F.col(model_jobs.models.quoted(c)) for c in cols], "hit", "_weight").toPandas()
    X = pdf[cols].to_numpy()
    y = pdf["hit"].to_numpy()
    w = pdf["_weight"].to_numpy()
    beta = np.array([coefs[f] for f in model_jobs.LOGISTIC_FEATURES])
    b = coefs["intercept"]
    p = 1 / (1 + np.exp(-(X @ beta + b)))
    grad_beta = 0.1 * X.T @ (w * (p - y)) + beta
    grad_b = 0.1 * np.sum(w * (p - y))
    assert np.max(np.abs(grad_beta)) < 1e-4
    assert abs(grad_b) < 1e-4
