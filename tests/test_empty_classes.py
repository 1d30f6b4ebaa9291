"""Metrics of groups that lack a class, and of a constant target."""

import pytest

from marquee.operators import metrics


@pytest.mark.parametrize("hit, missing", [(0, ["avg_precision", "roc_auc"]), (1, ["roc_auc"])])
def test_one_class(spark, hit, missing):
    df = spark.createDataFrame([(1, hit, 0.2), (2, hit, 0.9)], "id long, hit int, score double")
    row = metrics.binary_metrics(df).first()
    assert [m for m in ("avg_precision", "roc_auc") if row[m] is None] == missing
    assert {r.recall for r in metrics.pr_curve(df).collect()} == ({None} if hit == 0 else {0.5, 1.0})


def test_constant_target(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "y double, p double")
    row = metrics.regression_metrics(df, "y", "p").first()
    assert (row.r2, row.mae) == (None, 1.0)
