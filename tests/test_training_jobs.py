"""Columns chosen by name and type, and served features beside trained ones, on small hand-made tables."""

import math

import pytest
from pyspark.sql import functions as F

from marquee.operators import encode
from marquee.plans import training_jobs as tj


def test_labels_that_differ_in_case_share_a_column(spark):
    films = spark.createDataFrame([(1, ["Drama"], ["Noir"]), (2, ["drama", "Sci.Fi"], []), (3, [], None)],
                                  "id long, genres array<string>, keywords array<string>")
    flags = encode.label_flags(tj.label_names(films, 5))
    assert list(flags) == ["genre_Drama", "genre_Sci.Fi", "kw_noir"]
    matrix = films.select("id", F.lit(None).cast("double").alias("runtime"), *[c.alias(n) for n, c in flags.items()])
    selected = encode.select_columns(matrix, ["runtime", "absent"], ["kw_", "genre_"])
    assert selected == ["runtime", "genre_Drama", "genre_Sci.Fi", "kw_noir"]
    assert encode.select_columns(matrix, types=["double", "bigint"]) == ["id", "runtime"]
    report = [tuple(r) for r in tj.column_report(matrix, selected).collect()]
    assert report[0] == ("runtime", 1, "base", 3, None)
    assert [(r[0], r[2], r[3], round(r[4] * 3)) for r in report[1:]] == [
        ("genre_Drama", "prefix", 0, 2), ("genre_Sci.Fi", "prefix", 0, 1), ("kw_noir", "prefix", 0, 1)]


def test_served_values_follow_the_rules_of_serving(spark):
    films = spark.createDataFrame(
        [(1, "A: b", ["Independent Film"], [" ACME "], ["usa"], "Ann", ["Bo", "bo", "new"]),
         (2, "A", ["SEQUEL"], ["acme films"], ["FR", None], "", None)],
        "id long, title string, keywords array<string>, production_companies array<string>, "
        "production_countries array<string>, director string, lead_actors array<string>")
    snapshot = spark.createDataFrame([("actor", "bo", 2.0), ("company", "acme", 4.0)], "kind string, name string, value double")
    careers = spark.createDataFrame([("Ann", 3, 20)], "director string, credits int, distinct_cast long")
    got = {r["id"]: r for r in tj.served_values(films, snapshot, F.lit(1.0), careers).collect()}
    names = ["is_us_production", "is_franchise", "kw_independent_film", "kw_sequel", "director_film_count", "director_collab_count"]
    assert [got[1][f"served_{n}"] for n in names] == [1, 1, 1, 0, 3, 20]
    assert [got[2][f"served_{n}"] for n in names] == [0, 1, 0, 1, 0, 0]
    assert [got[i]["served_actor_hist_roi"] for i in (1, 2)] == pytest.approx([math.log(3), math.log(2)])
    assert [got[i]["served_company_hist_roi"] for i in (1, 2)] == pytest.approx([math.log(5), math.log(5)])


def test_skew_counts_nulls_against_numbers_only(spark):
    df = spark.createDataFrame([(1.0, 1.0 + 1e-9), (2.0, 3.0), (None, 0.0), (None, None)], "a double, b double")
    row = tj.skew_report(df, {"x": (F.col("a"), F.col("b"))}).first()
    assert (row["feature"], row["n_films"], row["n_differ"]) == ("x", 4, 2)
    assert row["mean_training"] == pytest.approx(1.5) and row["mean_serving"] == pytest.approx(4 / 3)
    assert tuple(tj.skew_report(df.limit(0), {"x": (F.col("a"), F.col("b"))}).first()) == ("x", 0, 0, None, None)
