"""Exact per-row Shapley attributions for MLlib tree ensembles (path-dependent TreeSHAP).

MLlib gives no per-row attributions for trees. A fitted ensemble's nodes
(split, children, leaf value and the training weight that reached each
node) are read back from the model's saved form, turned on the Spark driver
into one small table of root-to-leaf paths per tree, broadcast, and applied
to rows inside ``mapInPandas`` tasks: the row work is spread over the
cluster and the only state held anywhere whole is the model itself, whose
size is bounded by its parameters and checked before broadcasting.

For a leaf reached through the set U of distinct split features, let z_j be
the share of training weight that follows the path at the splits on feature
j (the product of child over parent covers) and o_j whether the row itself
follows them. The leaf adds to feature i

    v * (o_i - z_i) * sum_k c_k * k! (|U| - k - 1)! / |U|!

where c_k is the coefficient of t^k in prod over j in U, j != i, of
(z_j + o_j t). Summed over leaves and trees this is the path-dependent
TreeSHAP value of Lundberg, Erion and Lee (2018): the attributions of a row
add up to its model output minus the cover-weighted mean output.

All that a row adds to this is which way it goes at each split. A shallow
tree has few splits, so its values are worked out once for every outcome of
them, and rows only look theirs up.

Outputs are in the model's margin: log-odds for gradient-boosted trees
(MLlib's probability is sigmoid(2 * margin), so values are doubled) and
the positive-class probability for random forests (the mean of the trees'
leaf class shares).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from marquee.session import output_path

# Largest ensemble (total nodes) broadcast to every task; a forest of 300
# depth-10 trees has at most about 600,000.
MAX_NODES = 5_000_000
# Rows per vectorised step, scaled down for trees with many leaves so one
# step's working arrays stay a few million numbers.
STEP_CELLS = 2_000_000
# Trees with at most so many different splits get a table of all outcomes, at
# most 256; every tree of depth 3 is among them.
TABLE_SPLITS = 8

# Ship the kernel and path tables with each task so executors need no copy of
# the package; PySpark sends a task closure above 1 MB as a broadcast.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Outcomes:
    """What a tree gives for every outcome of its splits; bit j of an outcome tells that split j goes left.

    ``shapley`` is (``used`` features, outcomes), ``value`` the leaf reached.
    """

    feat: np.ndarray
    thr: np.ndarray
    used: np.ndarray
    shapley: np.ndarray
    value: np.ndarray

    def of(self, columns: np.ndarray) -> np.ndarray:
        """The outcome of each row, given the features as rows of ``columns``."""
        with np.errstate(invalid="ignore"):
            return np.packbits(columns[self.feat] <= self.thr[:, None], axis=0, bitorder="little")[0]


@dataclass
class LeafPaths:
    """Root-to-leaf paths of one tree, padded to the longest path.

    ``feat``, ``thr``, ``left``, ``valid`` and ``slot`` are (leaves, splits):
    the feature, threshold and direction of every split on the path, and the
    index of its feature among the path's distinct features. ``cats`` holds
    (leaf, split, categories) of categorical splits, whose left side is a
    set of category values. ``slot_feat``, ``slot_valid`` and ``zero`` are
    (leaves, distinct features); ``coef`` holds the Shapley weights
    k! (d - k - 1)! / d! of each leaf's d distinct features. ``outcomes`` is
    there for trees with few splits.
    """

    value: np.ndarray
    feat: np.ndarray
    thr: np.ndarray
    left: np.ndarray
    valid: np.ndarray
    slot: np.ndarray
    cats: list
    slot_feat: np.ndarray
    slot_valid: np.ndarray
    zero: np.ndarray
    coef: np.ndarray
    expected: float
    outcomes: Outcomes | None = None


def shapley_weights(d: int, width: int) -> np.ndarray:
    """k! (d - k - 1)! / d! for k < d, zero beyond, as a row of ``width`` numbers."""
    out = np.zeros(width)
    for k in range(d):
        out[k] = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
    return out


def leaf_paths(nodes: Sequence[dict], leaf_value, cover) -> LeafPaths:
    """Paths of one tree from its nodes.

    Each node is a mapping with ``id``, ``leftChild``, ``rightChild`` (-1 at
    leaves) and ``split`` (``featureIndex``, ``leftCategoriesOrThreshold``,
    ``numCategories``, -1 for a threshold split); ``leaf_value(node)`` and
    ``cover(node)`` give a leaf's output and a node's training weight.
    """
    by_id = {n["id"]: n for n in nodes}
    children = {c for n in nodes for c in (n["leftChild"], n["rightChild"]) if c >= 0}
    root = next(n for n in nodes if n["id"] not in children)
    root_cover = cover(root)
    leaves = []  # (value, cover, [(feature, threshold, goes_left, categories, ratio)])
    stack = [(root, [])]
    while stack:
        node, path = stack.pop()
        if node["leftChild"] < 0:
            leaves.append((leaf_value(node), cover(node), path))
            continue
        split = node["split"]
        feature = split["featureIndex"]
        values = list(split["leftCategoriesOrThreshold"])
        categorical = split["numCategories"] >= 0
        parent = cover(node)
        for child_id, goes_left in ((node["leftChild"], True), (node["rightChild"], False)):
            child = by_id[child_id]
            ratio = cover(child) / parent if parent > 0 else 0.0
            step = (feature, None if categorical else values[0], goes_left, values if categorical else None, ratio)
            stack.append((child, path + [step]))
    n_leaves = len(leaves)
    depth = max(1, max(len(p) for _, _, p in leaves))
    width = max(1, max(len({s[0] for s in p}) for _, _, p in leaves))
    feat = np.zeros((n_leaves, depth), dtype=np.int64)
    thr = np.zeros((n_leaves, depth))
    left = np.zeros((n_leaves, depth), dtype=bool)
    valid = np.zeros((n_leaves, depth), dtype=bool)
    slot = np.zeros((n_leaves, depth), dtype=np.int64)
    slot_feat = np.zeros((n_leaves, width), dtype=np.int64)
    slot_valid = np.zeros((n_leaves, width), dtype=bool)
    zero = np.ones((n_leaves, width))
    coef = np.zeros((n_leaves, width))
    value = np.zeros(n_leaves)
    cats = []
    expected = 0.0
    for li, (v, leaf_cover, path) in enumerate(leaves):
        value[li] = v
        expected += v * (leaf_cover / root_cover if root_cover > 0 else 0.0)
        slots: dict[int, int] = {}
        for p, (feature, threshold, goes_left, categories, ratio) in enumerate(path):
            s = slots.setdefault(feature, len(slots))
            feat[li, p], left[li, p], valid[li, p], slot[li, p] = feature, goes_left, True, s
            if categories is None:
                thr[li, p] = threshold
            else:
                cats.append((li, p, np.asarray(categories, dtype=float)))
            slot_feat[li, s], slot_valid[li, s] = feature, True
            zero[li, s] *= ratio
        coef[li] = shapley_weights(len(slots), width)
    tree = LeafPaths(value, feat, thr, left, valid, slot, cats, slot_feat, slot_valid, zero, coef, expected)
    tree.outcomes = all_outcomes(tree)
    return tree


def all_outcomes(tree: LeafPaths) -> Outcomes | None:
    """The table of a tree with few splits, all by a threshold; None for others."""
    splits, at = np.unique(np.column_stack([tree.feat[tree.valid], tree.thr[tree.valid]]), axis=0, return_inverse=True)
    if tree.cats or not 0 < len(splits) <= TABLE_SPLITS:
        return None
    outcomes = np.arange(1 << len(splits))
    go_left = np.zeros((len(outcomes), *tree.feat.shape), dtype=bool)
    go_left[:, tree.valid] = outcomes[:, None] >> at.ravel() & 1
    follows = follows_path(go_left, tree)
    feat = splits[:, 0].astype(np.int64)
    used = np.unique(feat)
    shapley = path_contributions(follows, tree, int(used[-1]) + 1)
    return Outcomes(feat, splits[:, 1], used, np.ascontiguousarray(shapley.T[used]), follows.all(axis=2).astype(float) @ tree.value)


def goes_left(x: np.ndarray, tree: LeafPaths) -> np.ndarray:
    """Whether each row goes left at each split of each path; NaN goes right as in MLlib."""
    with np.errstate(invalid="ignore"):
        go_left = x[:, tree.feat] <= tree.thr
    for li, p, categories in tree.cats:
        go_left[:, li, p] = np.isin(x[:, tree.feat[li, p]], categories)
    return go_left


def follows_path(go_left: np.ndarray, tree: LeafPaths) -> np.ndarray:
    return np.where(tree.left, go_left, ~go_left) | ~tree.valid


def tree_contributions(x: np.ndarray, tree: LeafPaths, n_features: int) -> np.ndarray:
    """Shapley values (rows, features) of one tree for the rows of ``x``."""
    return path_contributions(follows_path(goes_left(x, tree), tree), tree, n_features)


def path_contributions(follows: np.ndarray, tree: LeafPaths, n_features: int) -> np.ndarray:
    """Shapley values (rows, features) of one tree for rows that follow its paths as ``follows`` (rows, leaves, splits) tells."""
    n = follows.shape[0]
    n_leaves, depth = tree.feat.shape
    width = tree.zero.shape[1]
    one = np.ones((n, n_leaves, width), dtype=bool)
    rows_l = np.arange(n_leaves)
    for p in range(depth):
        one[:, rows_l, tree.slot[:, p]] &= follows[:, :, p]
    o = (one & tree.slot_valid).astype(float)
    z = tree.zero
    # prod_j (z_j + o_j t), coefficients of t^0 .. t^width; padding has z = 1, o = 0
    poly = np.zeros((n, n_leaves, width + 1))
    poly[..., 0] = 1.0
    for j in range(width):
        nxt = poly * z[None, :, j, None]
        nxt[..., 1:] += poly[..., :-1] * o[:, :, j, None]
        poly = nxt
    phi = np.zeros((n, n_features))
    for i in range(width):
        zi = z[None, :, i]
        oi = o[:, :, i]
        # divide out (z_i + o_i t): by z_i where o_i = 0, by synthetic division where o_i = 1
        q_one = np.zeros((n, n_leaves, width))
        q_one[..., width - 1] = poly[..., width]
        for k in range(width - 1, 0, -1):
            q_one[..., k - 1] = poly[..., k] - zi * q_one[..., k]
        with np.errstate(divide="ignore", invalid="ignore"):
            q_zero = np.where(zi[..., None] > 0, poly[..., :width] / zi[..., None], 0.0)
        q = np.where(oi[..., None] > 0, q_one, q_zero)
        w = (q * tree.coef[None]).sum(axis=-1)
        contrib = tree.value[None, :] * (oi - zi) * w * tree.slot_valid[None, :, i]
        spread = np.zeros((n_leaves, n_features))
        spread[rows_l, tree.slot_feat[:, i]] = tree.slot_valid[:, i]
        phi += contrib @ spread
    return phi


def ensemble_contributions(x: np.ndarray, trees: Sequence[LeafPaths], weights: Sequence[float],
                           n_features: int) -> np.ndarray:
    """Weighted sum of per-tree Shapley values: looked up for trees with few splits, else in row steps sized to the tree."""
    out, columns = np.zeros((x.shape[0], n_features)), np.ascontiguousarray(x.T)
    looked_up = np.zeros((n_features, x.shape[0]))
    for tree, w in zip(trees, weights):
        if tree.outcomes:
            looked_up[tree.outcomes.used] += (w * tree.outcomes.shapley)[:, tree.outcomes.of(columns)]
            continue
        cells = tree.feat.shape[0] * (tree.zero.shape[1] + 1) * max(tree.zero.shape[1], 1)
        step = max(1, STEP_CELLS // max(cells, 1))
        for start in range(0, x.shape[0], step):
            part = x[start:start + step]
            out[start:start + step] += w * tree_contributions(part, tree, n_features)
    return out + looked_up.T


def tree_predict(x: np.ndarray, tree: LeafPaths) -> np.ndarray:
    """Leaf value reached by each row."""
    reached = follows_path(goes_left(x, tree), tree).all(axis=2)
    return reached.astype(float) @ tree.value


def _boosted_leaf(node: dict) -> float:
    return float(node["prediction"])


def _boosted_cover(node: dict) -> float:
    return float(node["impurityStats"][0])


def _forest_leaf(node: dict) -> float:
    total = float(sum(node["impurityStats"]))
    return float(node["impurityStats"][1]) / total if total > 0 else 0.0


def _forest_cover(node: dict) -> float:
    return float(sum(node["impurityStats"]))


@dataclass
class Explainer:
    """A fitted ensemble as broadcastable paths, with output scale and base value."""

    trees: list
    weights: list
    base_value: float
    output: str

    def contributions(self, x: np.ndarray) -> np.ndarray:
        return ensemble_contributions(x, self.trees, self.weights, x.shape[1])

    def predict(self, x: np.ndarray) -> np.ndarray:
        out, columns = np.zeros(x.shape[0]), np.ascontiguousarray(x.T)
        for tree, w in zip(self.trees, self.weights):
            out += w * (tree.outcomes.value[tree.outcomes.of(columns)] if tree.outcomes else tree_predict(x, tree))
        return out


def explainer_for(spark: SparkSession, model) -> Explainer:
    """Paths of a fitted MLlib ``GBTClassificationModel`` or ``RandomForestClassificationModel``.

    The model is written once under the session's work folder and its node
    table read back with Spark; the node count is checked against
    ``MAX_NODES`` before anything is collected.
    """
    if isinstance(model, GBTClassificationModel):
        output, weights = "log_odds", [2.0 * w for w in model.treeWeights]
        leaf_value, cover = _boosted_leaf, _boosted_cover
    elif isinstance(model, RandomForestClassificationModel):
        output, weights = "probability", [1.0 / model.getNumTrees] * model.getNumTrees
        leaf_value, cover = _forest_leaf, _forest_cover
    else:
        raise TypeError(f"no tree attributions for {type(model).__name__}")
    if model.totalNumNodes > MAX_NODES:
        raise ValueError(f"ensemble has {model.totalNumNodes} nodes, above the broadcast limit {MAX_NODES}")
    path = output_path(spark, "tree_nodes")
    model.write().overwrite().save(path)
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    per_tree: dict[int, list] = {}
    for r in rows:
        d = r.asDict(recursive=True)
        per_tree.setdefault(d.pop("treeID"), []).append(d)
    trees = [leaf_paths(per_tree[t], leaf_value, cover) for t in sorted(per_tree)]
    base = float(sum(w * t.expected for w, t in zip(weights, trees)))
    return Explainer(trees, list(weights), base, output)


def attribution_table(spark: SparkSession, pipeline: PipelineModel, df: DataFrame, keep: Sequence[str],
                      features: Sequence[str]) -> DataFrame:
    """Long table: ``keep`` columns, feature, value, attribution, base value and model output per row.

    ``pipeline`` ends in a tree ensemble whose feature vector is built by
    the earlier stages; every row of ``df`` is explained where it lies, in
    Arrow batches, with the ensemble's paths shipped once per task.
    """
    explainer = explainer_for(spark, pipeline.stages[-1])
    prepared = PipelineModel(pipeline.stages[:-1]).transform(df)
    vector = pipeline.stages[-1].getFeaturesCol()
    rows = prepared.select(*keep, vector_to_array(vector).alias("_x"))
    names = np.asarray(list(features), dtype=object)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in keep)
    schema = f"{kept}, feature string, value double, attribution double, base_value double, output double"

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ex = explainer
        width = len(names)
        for pdf in batches:
            n = len(pdf)
            x = np.vstack(pdf["_x"].to_numpy()).astype(float) if n else np.zeros((0, width))
            phi = ex.contributions(x)
            out = pd.DataFrame({c: np.repeat(pdf[c].to_numpy(), width) for c in keep})
            out["feature"] = np.tile(names, n)
            out["value"] = x.reshape(-1)
            out["attribution"] = phi.reshape(-1)
            out["base_value"] = ex.base_value
            out["output"] = np.repeat(ex.predict(x), width)
            yield out

    return rows.mapInPandas(explain, schema)
