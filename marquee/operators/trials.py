"""Many settings of a model tried over folds, one fold of one trial in each task.

A search fits hundreds of small models to the same labelled rows. Those rows, a
bounded sample, travel to every task once, and a task fits and judges a model
without any further Spark job. The settings have the names and the meaning of
MLlib's, which fits the chosen ones to all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
#: Rows times features that are counted at once.
CELLS_AT_ONCE = 1 << 22
MAX_ROWS = 100_000


@dataclass
class Sample:
    """Labelled rows in memory: ``values`` is a row of features each, ``fold`` where a row is held out."""

    ids: np.ndarray
    hit: np.ndarray
    fold: np.ndarray
    values: np.ndarray


def sample(rows: DataFrame, features: Sequence[str], fold: str = "fold", max_rows: int = MAX_ROWS) -> Sample:
    """At most ``max_rows`` of ``rows``, chosen by the hash of their id."""
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    table = chosen.select("id", "hit", fold, *(F.col(f).cast("double") for f in features)).toArrow()
    hit, folds = (table[c].to_numpy().astype(np.int64) for c in ("hit", fold))
    values = [table[f].to_numpy().astype(np.float64) for f in features]
    return Sample(table["id"].to_numpy(), hit, folds, np.column_stack(values) if values else np.empty((len(hit), 0)))


def leaf_means(bins: np.ndarray, target: np.ndarray, weight: np.ndarray, depth: int, least: int = 1,
               tried: int | None = None, rng: np.random.Generator | None = None) -> np.ndarray:
    """Grow one regression tree per row of ``weight``, all level by level at once; returns the mean of each row's leaf.

    ``bins`` has a small whole number for each row and feature. A node splits
    where that explains most of the weighted variance of ``target``, if both
    sides keep ``least`` rows of positive weight. Each node looks at ``tried`` random features.
    Only those are counted, and only over rows of positive weight; the other rows just follow the splits.
    """
    trees, n = weight.shape
    features = bins.shape[1]
    looked_at = features if tried is None else min(tried, features)
    bins = bins.astype(np.int32)
    found, at = np.zeros(trees * n), np.arange(trees * n)
    node, row = np.divmod(at, n)
    w, wy = weight.ravel(), (weight * target).ravel()
    for level in range(depth + 1):
        nodes = int(node.max()) + 1
        total, total_y = np.bincount(node, w, nodes), np.bincount(node, wy, nodes)
        mean = total_y / np.maximum(total, 1e-300)
        if level == depth:
            found[at] = mean[node]
            break
        if looked_at < features:
            looked = np.nonzero(rng.random((nodes, features)).argsort(1) < looked_at)[1].reshape(nodes, looked_at)
        else:
            looked = np.tile(np.arange(features), (nodes, 1))
        counts = np.flatnonzero(w > 0)
        own, held = node[counts], row[counts]
        cells = bins[held[:, None], looked[own]] if looked_at < features else bins[held]
        key = (cells + ((own * looked_at)[:, None] + np.arange(looked_at)) * BINS).ravel()

        def left(amounts: np.ndarray | None) -> np.ndarray:
            each = None if amounts is None else np.repeat(amounts[counts], looked_at)
            return np.bincount(key, each, nodes * looked_at * BINS).reshape(nodes, looked_at, BINS).cumsum(2)

        rows, ws, ys = left(None), left(w), left(wy)
        rows_right = rows[..., -1:] - rows
        allowed = (rows >= max(least, 1)) & (rows_right >= max(least, 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            explained = ys**2 / ws + (ys[..., -1:] - ys) ** 2 / (ws[..., -1:] - ws)
        explained = np.where(allowed, explained, -np.inf).reshape(nodes, -1)
        best = explained.argmax(1)
        splits = explained[np.arange(nodes), best] > total_y * mean * (1 + 1e-12) + 1e-12
        stays = ~splits[node]
        found[at[stays]] = mean[node[stays]]
        at, node, row, w, wy = (a[~stays] for a in (at, node, row, w, wy))
        if not len(at):
            break
        place, cut = np.divmod(best, BINS)
        feature = looked[np.arange(nodes), place]
        right = bins[row, feature[node]] > cut[node]
        node = 2 * (splits.cumsum() - 1)[node] + right
    return found.reshape(trees, n)


def binned(values: np.ndarray, fit_on: np.ndarray) -> np.ndarray:
    """Each feature cut at quantiles of the distinct values of the rows in ``fit_on``."""
    bins = np.empty(values.shape, np.int64)
    for i, column in enumerate(values.T):
        distinct = np.unique(column[fit_on])
        if len(distinct) > BINS:
            distinct = np.unique(np.quantile(column[fit_on], np.arange(1, BINS) / BINS))
        else:
            distinct = (distinct[1:] + distinct[:-1]) / 2
        bins[:, i] = np.searchsorted(distinct, column)
    return bins


def features_tried(strategy: str, features: int) -> int:
    """How many features a node looks at: 'all', 'sqrt', 'log2' or a share."""
    named = {"all": features, "auto": features, "sqrt": math.sqrt(features), "log2": math.log2(features) if features > 1 else 1}
    share = named[strategy] if strategy in named else float(strategy) * features
    return max(1, math.ceil(share))


def fit_forest(bins: np.ndarray, hit: np.ndarray, weight: np.ndarray, params: Mapping, rng: np.random.Generator) -> np.ndarray:
    """The mean over trees, each grown on rows drawn with replacement, of the share of hits in a row's leaf."""
    tried = features_tried(params.get("featureSubsetStrategy", "sqrt"), bins.shape[1])
    trees, at_once = params["numTrees"], max(1, CELLS_AT_ONCE // max(bins.size, 1))
    total = np.zeros(len(hit))
    for start in range(0, trees, at_once):
        drawn = rng.poisson(1.0, (min(at_once, trees - start), len(hit))) * weight
        total += leaf_means(bins, hit, drawn, params["maxDepth"], params.get("minInstancesPerNode", 1), tried, rng).sum(0)
    return total / trees


def fit_boosted(bins: np.ndarray, hit: np.ndarray, weight: np.ndarray, params: Mapping, rng: np.random.Generator) -> np.ndarray:
    """Probabilities of trees that each follow the slope of the log loss of those before."""
    tried = features_tried(params.get("featureSubsetStrategy", "all"), bins.shape[1])
    sign, margin = 2.0 * hit - 1, np.zeros(len(hit))
    for tree in range(params["maxIter"]):
        slope = 4 * sign / (1 + np.exp(2 * sign * margin)) if tree else sign
        drawn = weight * (rng.random(len(hit)) < params.get("subsamplingRate", 0.8))
        step = params["stepSize"] if tree else 1.0
        margin += step * leaf_means(bins, slope, drawn[None], params["maxDepth"], params.get("minInstancesPerNode", 1), tried, rng)[0]
    return 1 / (1 + np.exp(-2 * margin))


def fit_logistic(values: np.ndarray, hit: np.ndarray, weight: np.ndarray, params: Mapping) -> np.ndarray:
    """Probabilities of the regression that minimises C times the weighted log loss plus half the squared coefficients, by Newton's steps."""
    known = weight > 0
    spread = values[known].std(0)
    x = np.column_stack([(values - values[known].mean(0)) / np.where(spread > 0, spread, 1), np.ones(len(hit))])
    penalty = np.append(np.full(values.shape[1], 1 / params["C"]), 1e-9)
    beta = np.zeros(x.shape[1])

    def loss(b: np.ndarray) -> float:
        return float(weight @ np.logaddexp(0, x @ b) - (weight * hit) @ (x @ b) + penalty @ b**2 / 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        slope = x.T @ (weight * (p - hit)) + penalty * beta
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + np.diag(penalty), slope)
        while loss(beta - step) > loss(beta) + 1e-12 and np.abs(step).max() > 1e-10:
            step /= 2
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    return 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))


def scores(model: str, params: Mapping, data: Sample, held_out: int, seed: int = 42) -> np.ndarray:
    """Probabilities of all rows by a model that saw none of the fold ``held_out``; both classes weigh the same."""
    fit_on = data.fold != held_out
    n, hits = int(fit_on.sum()), int(data.hit[fit_on].sum())
    if hits in (0, n):
        return np.full(len(data.hit), float(hits > 0))
    weight = np.where(data.hit == 1, n / (2 * hits), n / (2 * (n - hits))) * fit_on
    known = np.where(np.isnan(data.values[fit_on]).all(0), 0.0, data.values[fit_on])
    values = np.where(np.isnan(data.values), np.nanmedian(known, axis=0), data.values)
    if model == "logistic":
        return fit_logistic(values, data.hit, weight, params)
    fit = {"forest": fit_forest, "boosted": fit_boosted}[model]
    return fit(binned(values, fit_on), data.hit, weight, params, np.random.default_rng([seed, held_out]))


def longest_first(fits: list[tuple]) -> list[tuple]:
    """Fits ``(..., params, fold)`` by how many levels their trees have in all, so that no long one starts when the others end."""
    def levels(params: Mapping) -> int:
        return params.get("numTrees", params.get("maxIter", 0)) * params.get("maxDepth", 1)

    return sorted(fits, key=lambda fit: -levels(fit[-2]))


def _each(spark: SparkSession, fits: int, columns, schema: str) -> DataFrame:
    """The rows that ``columns`` gives for each number below ``fits``, every number in a task of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch["id"].to_pylist():
                yield pa.RecordBatch.from_pydict(columns(i))

    return spark.range(0, fits, 1, max(fits, 1)).mapInArrow(run, schema)


def fold_scores(spark: SparkSession, data: Sample, trials: Sequence[tuple[str, Mapping]], k: int, seed: int = 42) -> DataFrame:
    """``id, hit, score, model, fold, part`` of every row for each trial ``(model, params)`` and fold; ``part`` is 'val' where held out."""
    fits = longest_first([(*trial, fold) for trial in trials for fold in range(k)])

    def columns(i: int) -> dict:
        model, params, fold = fits[i]
        n = len(data.ids)
        return {"id": data.ids, "hit": data.hit.astype(np.int32), "score": scores(model, params, data, fold, seed), "model": [model] * n,
                "fold": np.full(n, fold, np.int32), "part": np.where(data.fold == fold, "val", "train").tolist()}

    return _each(spark, len(fits), columns, "id long, hit int, score double, model string, fold int, part string")


def fold_counts(spark: SparkSession, data: Sample, trials: Sequence[tuple[int, str, Mapping]], k: int, seed: int = 42) -> DataFrame:
    """``trial, fold, part, tp, fp, fn, tn`` at one half for each trial ``(trial, model, params)`` and the first ``k`` folds."""
    fits = longest_first([(*trial, fold) for trial in trials for fold in range(k)])

    def columns(i: int) -> dict:
        trial, model, params, fold = fits[i]
        called = scores(model, params, data, fold, seed) >= 0.5
        parts = {"val": data.fold == fold, "train": data.fold != fold}
        cells = {"tp": (True, 1), "fp": (True, 0), "fn": (False, 1), "tn": (False, 0)}
        counts = {name: [int((mask & (called == c) & (data.hit == h)).sum()) for mask in parts.values()] for name, (c, h) in cells.items()}
        return {"trial": np.full(2, trial, np.int32), "fold": np.full(2, fold, np.int32), "part": list(parts), **counts}

    return _each(spark, len(fits), columns, "trial int, fold int, part string, tp long, fp long, fn long, tn long")
