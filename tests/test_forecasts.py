"""Reasons beside forecasts, and drift of arriving requests by day and by batch."""

import numpy as np
import pytest
from folders import data_dir
from pyspark.sql import functions as F

from marquee.operators import drift, models
from marquee.plans import base, forecast_jobs, model_jobs, pipelines, serving_jobs
from marquee.plans.model_jobs import LOGISTIC_FEATURES
from marquee.streaming import requests as streams


def test_attributions_add_up_to_the_forecast(spark, monkeypatch):
    root = data_dir("odd")
    top = forecast_jobs.forecast_reasons(spark, root).toPandas()
    monkeypatch.setattr(forecast_jobs, "REASONS", len(LOGISTIC_FEATURES))
    every = forecast_jobs.forecast_reasons(spark, root).toPandas()
    _, model = model_jobs.fit_logistic(spark, root)
    log_odds = every.groupby("request_id")["attribution"].sum() + dict(models.logistic_coefficients(model, LOGISTIC_FEATURES))["intercept"]
    assert np.allclose(1 / (1 + np.exp(-log_odds)), every.groupby("request_id")["probability"].first())
    assert len(top) == 3 * serving_jobs.accepted_requests(spark, root).count()
    for request, rows in every.groupby("request_id"):
        largest = sorted(zip(-rows["attribution"].abs(), rows["feature"]))[:3]
        chosen = top[top["request_id"] == request].sort_values("rank")
        assert chosen["feature"].tolist() == [f for _, f in largest] and chosen["rank"].tolist() == [1, 2, 3]


def test_drift_by_group_equals_a_report_per_group(spark):
    rng = np.random.default_rng(3)
    ref = spark.createDataFrame([(float(rng.normal()), float(rng.random() < 0.3), float(i)) for i in range(300)], ["a", "b", "c"])
    rows = [(g, float(rng.normal(g)), float(rng.random() < 0.2 * g), None if g == 2 else float(i * g)) for g in range(4) for i in range(5 + 40 * g)]
    prod = spark.createDataFrame(rows, "g int, a double, b double, c double")
    found = drift.grouped_drift(drift.value_counts(ref, ["a", "b", "c"]), drift.value_counts(prod, ["a", "b", "c"], ["g"]), ["g"])
    got = {(r["g"], r["feature"]): r for r in found.collect()}
    checked = 0
    for g in range(4):
        for want in drift.drift_report(ref, prod.where(F.col("g") == g), ["a", "b", "c"]).collect():
            if want["n_prod"]:
                row = got[g, want["feature"]]
                for c in ("n_ref", "n_prod", "mean_ref", "mean_prod", "ks_stat", "ks_pvalue", "psi"):
                    assert row[c] == (want[c] if want[c] is None else pytest.approx(want[c])), (g, want["feature"], c)
                assert (row["psi_level"], row["drift"]) == (want["psi_level"], want["drift"])
                checked += 1
    assert checked == len(got) == 11


def test_days_of_the_stream_equal_the_table(spark):
    root = data_dir("odd")
    found = {(r["day"], r["feature"]): r for r in streams.daily_drift(spark, root).collect()}
    table = pipelines.request_columns(serving_jobs.accepted_requests(spark, root), base.yearly_index(spark, root))
    days = table.groupBy(F.to_date("received_at").alias("day")).agg(F.count("*").alias("n"), F.avg("num_genres").alias("genres")).collect()
    assert len(found) == len(days) * (len(LOGISTIC_FEATURES) + 1)
    for day in days:
        row = found[day["day"], "num_genres"]
        assert row["n_prod"] == day["n"] and row["mean_prod"] == pytest.approx(day["genres"], abs=1e-4)
        assert found[day["day"], "probability"]["importance"] is None and found[day["day"], "probability"]["risk"] == 0
    assert max(r["importance"] for r in found.values() if r["importance"] is not None) == pytest.approx(1)
