"""Tree attributions equal brute-force Shapley values and add up to the model's own output."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from marquee.operators import attribution


def random_tree(rng, n_features, depth):
    """Nodes of a random tree in the saved-model layout; features may repeat along a path."""
    nodes = []

    def grow(cover, level):
        nid = len(nodes)
        node = {"id": nid, "prediction": float(rng.normal()), "cover": cover, "leftChild": -1, "rightChild": -1,
                "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}}
        nodes.append(node)
        if level < depth and rng.random() < 0.85:
            share = rng.uniform(0.1, 0.9)
            node["split"] = {"featureIndex": int(rng.integers(n_features)),
                             "leftCategoriesOrThreshold": [float(rng.normal())], "numCategories": -1}
            node["leftChild"] = grow(cover * share, level + 1)
            node["rightChild"] = grow(cover * (1 - share), level + 1)
        return nid

    grow(100.0, 0)
    return nodes


def conditional_value(nodes, x, known):
    """Expected leaf value given the features in ``known``: unknown splits average by cover."""
    def walk(nid):
        n = nodes[nid]
        if n["leftChild"] < 0:
            return n["prediction"]
        f = n["split"]["featureIndex"]
        if f in known:
            goes_left = x[f] <= n["split"]["leftCategoriesOrThreshold"][0]
            return walk(n["leftChild"] if goes_left else n["rightChild"])
        lc, rc = nodes[n["leftChild"]], nodes[n["rightChild"]]
        return (lc["cover"] * walk(lc["id"]) + rc["cover"] * walk(rc["id"])) / n["cover"]
    return walk(0)


def brute_force(nodes, x, n_features):
    phi = np.zeros(n_features)
    everyone = set(range(n_features))
    for i in range(n_features):
        others = sorted(everyone - {i})
        for size in range(len(others) + 1):
            w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
            for s in itertools.combinations(others, size):
                phi[i] += w * (conditional_value(nodes, x, set(s) | {i}) - conditional_value(nodes, x, set(s)))
    return phi


@pytest.mark.parametrize("seed", range(6))
def test_matches_brute_force_shapley(seed):
    rng = np.random.default_rng(seed)
    n_features = 4
    nodes = random_tree(rng, n_features, depth=4)
    tree = attribution.leaf_paths(nodes, lambda n: n["prediction"], lambda n: n["cover"])
    x = rng.normal(size=(7, n_features))
    x[0, 1] = np.nan  # a missing value goes right, as in MLlib
    got = attribution.tree_contributions(x, tree, n_features)
    for r in range(x.shape[0]):
        want = brute_force(nodes, x[r], n_features)
        assert np.allclose(got[r], want, atol=1e-9), (r, got[r], want)
    base = conditional_value(nodes, x[0], set())
    assert tree.expected == pytest.approx(base)
    assert np.allclose(got.sum(axis=1) + base, attribution.tree_predict(x, tree))


def test_values_looked_up_by_outcome_equal_those_of_each_row():
    rng = np.random.default_rng(3)
    trees = [attribution.leaf_paths(random_tree(rng, 5, depth), lambda n: n["prediction"], lambda n: n["cover"]) for depth in [3] * 20 + [6] * 3]
    weights = rng.uniform(size=len(trees)).tolist()
    assert sum(t.outcomes is not None for t in trees) >= 15 and any(t.outcomes is None for t in trees)
    x = rng.normal(size=(50, 5))
    x[::7, 2] = np.nan
    x[1, trees[0].feat[0, 0]] = trees[0].thr[0, 0]  # a value on the threshold goes left
    got = attribution.Explainer(trees, weights, 0.0, "log_odds")
    assert np.allclose(got.contributions(x), sum(w * attribution.tree_contributions(x, t, 5) for w, t in zip(weights, trees)), atol=1e-12)
    assert np.allclose(got.predict(x), sum(w * attribution.tree_predict(x, t) for w, t in zip(weights, trees)), atol=1e-12)


def test_single_leaf_tree_has_no_attribution():
    nodes = [{"id": 0, "prediction": 0.3, "cover": 5.0, "leftChild": -1, "rightChild": -1,
              "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}}]
    tree = attribution.leaf_paths(nodes, lambda n: n["prediction"], lambda n: n["cover"])
    got = attribution.tree_contributions(np.ones((3, 2)), tree, 2)
    assert np.allclose(got, 0.0) and tree.expected == pytest.approx(0.3)


@pytest.mark.parametrize("kind", ["boosted", "forest"])
def test_spark_attributions_add_up_to_model_output(spark, kind):
    # made-up rows for the test: three features, one with gaps (the fit skips them, scoring routes them right)
    rows = [(i, float(i % 7), float((i * 3) % 11) if i % 13 else None, float(i % 5), float((i % 7) + (i % 5) > 5))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, label double")
    assembler = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features", handleInvalid="keep")
    if kind == "boosted":
        est = GBTClassifier(maxIter=8, maxDepth=3, seed=1)
    else:
        est = RandomForestClassifier(numTrees=6, maxDepth=4, seed=1)
    model = Pipeline(stages=[assembler, est]).fit(df.where(F.col("b").isNotNull()))
    table = attribution.attribution_table(spark, model, df, ["id"], ["a", "b", "c"])
    per_row = table.groupBy("id").agg(F.sum("attribution").alias("s"), F.first("base_value").alias("base"),
                                      F.first("output").alias("output"), F.count("*").alias("n"))
    scored = model.transform(df).select("id", vector_to_array("rawPrediction")[1].alias("raw1"),
                                        vector_to_array("probability")[1].alias("p1"))
    got = per_row.join(scored, "id").toPandas()
    assert len(got) == 300 and (got["n"] == 3).all()
    assert np.allclose(got["s"] + got["base"], got["output"], atol=1e-8)
    if kind == "boosted":
        assert np.allclose(got["output"], 2 * got["raw1"], atol=1e-8)
    else:
        assert np.allclose(got["output"], got["p1"], atol=1e-8)
