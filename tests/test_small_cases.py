"""Small hand-built inputs with answers worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from marquee.functions.flags import major_studio_flag
from marquee.functions.json_cells import json_field_list
from marquee.functions.numeric import right_closed_bin
from marquee.functions.tails import chi2_sf, ks_two_sided_p
from marquee.operators import bridges, clean, drift, encode, history, metrics, money, profile, stats

SCORES = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.6), (0, 0.5), (0, 0.3), (1, 0.2), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    rows = [(i, y, s) for i, (y, s) in enumerate(SCORES)]
    return spark.createDataFrame(rows, "id long, hit int, score double")


def test_json_lists(spark):
    cells = ['[{"name":"A"},{"id":2}]', "[{'name':'A'}]", '[{"name":"A"},3]', '{"name":"A"}', "oops", "[]", None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [r["n"] for r in df.orderBy("i").select(json_field_list("c").alias("n")).collect()]
    assert got == [["A", ""], ["A"], ["A"], [], [], [], []]


def test_json_objects_keep_their_place_among_other_elements(spark):
    cells = ['[{"id":1,"name":"A"},{"id":"x","name":5}]', '[7,{"name":"B"},null,"{oops",{"id":2}]', "[[{}]]", '{"a":[1]}']
    df = spark.createDataFrame(list(enumerate(cells)), "i int, c string")
    fields = {"id": ("id", "long", None), "name": ("name", "string", "")}
    got = [tuple(r) for r in bridges.explode_json(df, "i", "c", fields).orderBy("i", "pos").collect()]
    assert got == [(0, 0, 1, "A"), (0, 1, None, "5"), (1, 1, None, "B"), (1, 4, 2, "")]


def test_history_modes(spark):
    rows = [(1, "a", 1, 2.0), (2, "a", 2, None), (3, "a", 3, 10.0), (4, "a", 3, 4.0), (5, "b", 1, 7.0)]
    df = spark.createDataFrame(rows, "key long, entity string, day int, value double").withColumn(
        "d", F.date_add(F.lit("2020-01-01").cast("date"), F.col("day")))
    out = history.with_prior_totals(df, ["entity"], "d", "value")
    k0 = history.smoothed_mean(F.col("k_before"), F.col("s_before"), F.lit(3.0), 0)
    k5 = history.smoothed_mean(F.col("k_before"), F.col("s_before"), F.lit(3.0), 5)
    got = {r["key"]: r for r in out.select("key", "n_before", "s_before", k0.alias("m0"), k5.alias("m5")).collect()}
    # Rows on the same date do not see each other, so row 4 equals row 3.
    assert [got[k]["n_before"] for k in range(1, 6)] == [0, 1, 2, 2, 0]
    assert [got[k]["s_before"] for k in range(1, 6)] == [0, 2, 2, 2, 0]
    assert [got[k]["m0"] for k in range(1, 6)] == [0, 2, 2, 2, 0]
    assert got[1]["m5"] == pytest.approx(3.0)
    assert got[2]["m5"] == pytest.approx(17 / 6)
    assert got[4]["m5"] == pytest.approx(17 / 6)
    assert got[5]["m5"] == pytest.approx(3.0)


def test_binary_metrics(scored):
    r = metrics.binary_metrics(scored).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (3, 2, 1, 2)
    assert r["precision"] == pytest.approx(0.6)
    assert r["recall"] == pytest.approx(0.75)
    assert r["f2"] == pytest.approx(0.714286, abs=1e-6)
    assert r["avg_precision"] == pytest.approx(0.747024, abs=1e-6)
    assert r["roc_auc"] == pytest.approx(0.71875)


def test_best_threshold_and_brier(scored):
    best = metrics.best_threshold(scored).first()
    assert best["threshold"] == pytest.approx(0.6)
    assert best["fbeta"] == pytest.approx(0.75)
    cal = metrics.calibration_report(scored.withColumn("split", F.lit("test"))).first()
    assert cal["brier"] == pytest.approx(0.23)
    assert cal["brier_base"] == pytest.approx(0.25)


def test_mann_whitney_u(spark, scored):
    r = stats.mann_whitney(scored, ["score"]).first()
    assert r["u"] == pytest.approx(11.5)


def test_quantile_cases(spark):
    values = [1, 2, 2, 3, 7, 9, 10, 40]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, x double")
    s = profile.numeric_summary(df, ["x"]).first()
    assert (s["q50"], s["q25"], s["q75"]) == (5.0, 2.0, 9.25)
    o = {r["column"]: r for r in profile.iqr_outliers(df, ["x"]).collect()}
    assert o["x"]["lower_fence"] == pytest.approx(-8.875)
    assert o["x"]["upper_fence"] == pytest.approx(20.125)
    assert o["x"]["n_outliers"] == 1
    report, clipped = encode.winsorize_report(df, ["x"])
    w = report.first()
    assert (w["lo"], w["hi"]) == (pytest.approx(1.07), pytest.approx(37.9))
    assert w["n_below"] + w["n_above"] == 2
    assert profile.skew_report(df, ["x"]).first()["skew"] == pytest.approx(2.444148, abs=1e-6)


def test_drift_cases(spark):
    ref = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3)], "x double")
    prod = spark.createDataFrame([(float(v),) for v in (0, 0, 3, 9)], "x double")
    bins = drift.psi_continuous(stats.long_values(ref, ["x"]), stats.long_values(prod, ["x"]), bins=2).orderBy("bin").collect()
    assert [round(b["p"], 6) for b in bins] == [0.5, 0.5]
    assert [round(b["q"], 6) for b in bins] == [0.5, 0.25]
    assert bins[0]["psi"] == pytest.approx(0.173287, abs=1e-6)
    ks = stats.ks_two_sample(ref, prod, ["x"]).first()
    assert ks["statistic"] == pytest.approx(0.25)
    one = spark.range(1)
    assert one.select(drift.psi_binary_expr(F.lit(0.5), F.lit(0.75))).first()[0] == pytest.approx(0.274653, abs=1e-6)
    assert one.select(drift.psi_binary_expr(F.lit(0.5), F.lit(1.0))).first()[0] is None


def test_chi_square_case(spark):
    cells = [(0, 0, 10), (0, 1, 20), (1, 0, 20), (1, 1, 10)]
    rows = [(x, y) for x, y, n in cells for _ in range(n)]
    df = spark.createDataFrame(rows, "f int, hit int")
    r = stats.chi_square(df, ["f"]).first()
    assert r["statistic"] == pytest.approx(5.4)
    assert r["p_value"] == pytest.approx(0.020137, abs=1e-6)
    assert chi2_sf(5.4, 1) == pytest.approx(0.020137, abs=1e-6)


def test_scalars(spark):
    index = spark.createDataFrame([(1995, 152.4), (2010, 218.1)], "year int, cpi double")
    films = spark.createDataFrame([(1, 1995, 100), (2, 1980, 100)], "id int, year int, budget long")
    adj = {r["id"]: r["budget_adjusted"] for r in money.adjust_to_base(films, index, value_cols=["budget"]).collect()}
    assert adj[1] == pytest.approx(143.110236, abs=1e-6)
    assert adj[2] == pytest.approx(100.0)
    vals = spark.createDataFrame([(0.0,), (10.0,), (31.0,)], "x double")
    ordinal, _ = right_closed_bin(F.col("x"), [0, 10, 30])
    assert [r[0] for r in vals.select(ordinal).collect()] == [None, 0, None]
    lists = spark.createDataFrame([(["Cowboy Films"],), ([],)], "c array<string>")
    assert [r[0] for r in lists.select(major_studio_flag("c")).collect()] == [1, 0]
    runtimes = spark.createDataFrame([(1, 40.0), (2, 300.0), (3, None), (4, 39.0)], "id int, runtime double").withColumns(
        {"year": F.lit(2000), "vote_average": F.lit(5.0), "vote_count": F.lit(100)})
    kept = {r["id"]: r["kept"] for r in clean.apply_rules(runtimes, clean.plausibility_rules()).collect()}
    assert kept == {1: True, 2: True, 3: True, 4: False}


def test_ks_exact_small():
    # Identical samples never differ; fully separated samples of 5 give p = 2 / C(10, 5).
    assert ks_two_sided_p(0.0, 5, 5) == pytest.approx(1.0)
    assert ks_two_sided_p(1.0, 5, 5) == pytest.approx(2 / math.comb(10, 5))
