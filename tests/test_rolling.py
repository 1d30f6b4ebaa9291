"""Models of overlapping windows of years, fitted in shared passes."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators import metrics, models, rolling, splits
from marquee.plans import model_jobs

FEATURES = ["budget", "runtime", "flag"]


@pytest.fixture(scope="module")
def films(spark):
    """Made-up films of 16 years; the flag is never set in the first ten."""
    rng, n = np.random.default_rng(3), 4000
    year, budget = rng.integers(1990, 2006, n), rng.lognormal(17, 1, n)
    runtime = np.where(rng.random(n) < 0.1, np.nan, rng.integers(80, 150, n))
    hit = np.log(budget) - 17 + rng.normal(size=n) + (year - 1998) / 8 > 0
    table = pd.DataFrame({"id": np.arange(n), "year": year, "budget": budget, "runtime": runtime, "flag": (year > 1999) & (rng.random(n) < 0.5), "hit": hit})
    rows = spark.createDataFrame(table.astype({"flag": int, "hit": int})).withColumn("runtime", F.nanvl("runtime", F.lit(None).cast("double")))
    return rows.repartition(3).checkpoint()


@pytest.mark.parametrize("weight", [None, "own"])
def test_each_window_equals_its_own_fit(spark, films, weight):
    rows = films.withColumn("own", F.when(F.col("hit") == 1, 3.0).otherwise(1.0))
    folds = splits.walk_forward_folds(rows, step=3).checkpoint()
    found = {r["fold"]: r for r in rolling.rolling_f2(rows, folds, FEATURES, 0.1, ["runtime"], weight=weight).collect()}
    assert len(found) == folds.count() == 3
    for fold in folds.collect():
        train = rows.where(F.col("year").between(fold["train_start"], fold["train_end"]))
        train = train.withColumn(models.WEIGHT, F.col(weight)) if weight else models.with_balanced_weights(train, train)
        model = models.logistic_estimator(train, FEATURES, 0.1, ["runtime"]).fit(train)
        window = rows.where(F.col("year").between(fold["train_start"], fold["val_end"]))
        part = F.when(F.col("year") <= fold["train_end"], "train").otherwise("val").alias("part")
        f2 = {r["part"]: r["f2"] for r in metrics.binary_metrics(models.score(model, window).select("hit", "score", part), groups=["part"]).collect()}
        assert (found[fold["fold"]]["f2_train"], found[fold["fold"]]["f2_val"]) == pytest.approx((f2["train"], f2["val"]), abs=1e-9)


def test_more_windows_need_no_more_jobs(spark, films, monkeypatch):
    renamed = films.withColumnRenamed("year", "release_year").withColumn(models.WEIGHT, F.lit(1.0))
    monkeypatch.setattr(model_jobs, "MODEL_FEATURES", FEATURES)
    jobs = []
    for last in (1999, 2005):
        monkeypatch.setattr(model_jobs, "model_frame", lambda spark, root: renamed.where(F.col("release_year") <= last))
        before = set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        assert model_jobs.walk_forward_cv(spark, "").count() == last - 1998
        jobs.append(len(set(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before))
    assert jobs[1] < 1.5 * jobs[0]
