"""Logistic models of many overlapping windows of years, all fitted in the same passes over the rows.

Each pass is one Spark job: every task adds up, for each window, the loss, its
slope and its curvature over the rows that it holds, and the driver takes
Newton's next step for all windows. So the number of jobs depends on how many
steps the slowest window needs, not on how many windows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import metrics, models

MOST_STEPS, CLOSE = 100, 1e-8
#: What a window's sums hold of each part, training and validation.
COUNTS = ["tp", "fp", "fn", "tn"]


def rolling_f2(rows: DataFrame, windows: DataFrame, features: Sequence[str], c: float = 0.1, impute: Sequence[str] = (),
               year: str = "year", weight: str | None = None) -> DataFrame:
    """``fold, f2_train, f2_val`` of an L2 logistic regression fitted to the training years of each window.

    ``windows`` is a table like that of ``splits.walk_forward_folds``. The
    regression is that of ``models.logistic_estimator``: medians, means and
    deviations come from the window's training rows, and so do balanced class
    weights unless ``weight`` names a column. Missing values of features
    without a median count as the mean.
    """
    spans = windows.select("fold", "train_start", "train_end", "val_end").toPandas().sort_values("fold")
    folds, first, last, end = (spans[name].to_numpy(np.int64) for name in spans)
    state = _Preparation(rows, windows, folds, first, last, features, impute, year, weight is None)
    held = rows.select(F.col(year).cast("long").alias("year"), (F.col(models.LABEL) == 1).cast("double").alias("hit"),
                       (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight"),
                       *(F.col(models.quoted(f)).cast("double").alias(f"x{i}") for i, f in enumerate(features)))
    beta = _newton(held, first, last, state, c)

    def judged(i: int, x: np.ndarray, hit: np.ndarray, weight: np.ndarray, years: np.ndarray) -> np.ndarray:
        cell = np.where(x @ beta[i] >= 0, 1 - hit, 3 - hit) + np.where(years <= last[i], 0, len(COUNTS))
        return np.bincount(cell.astype(np.int64), minlength=2 * len(COUNTS))

    found = _summed(held, first, end, np.arange(len(folds)), state, judged, 2 * len(COUNTS)).astype(np.int64).tolist()
    counts = [(int(fold), part, *cells[at:at + len(COUNTS)]) for fold, cells in zip(folds, found) for part, at in (("train", 0), ("val", len(COUNTS)))]
    table = rows.sparkSession.createDataFrame(counts, "fold int, part string, " + ", ".join(f"{name} long" for name in COUNTS))
    return metrics.threshold_metrics(table).groupBy("fold").agg(
        *(F.max(F.when(F.col("part") == part, F.col("f2"))).alias(f"f2_{part}") for part in ("train", "val")))


class _Preparation:
    """What standardises the features of each window and weighs its classes, put together from sums per year."""

    def __init__(self, rows: DataFrame, windows: DataFrame, folds: np.ndarray, first: np.ndarray, last: np.ndarray,
                 features: Sequence[str], impute: Sequence[str], year: str, balanced: bool) -> None:
        columns = [F.col(models.quoted(f)).cast("double") for f in features]
        found = rows.where(F.col(year).isNotNull()).groupBy(F.col(year).cast("long").alias("year")).agg(
            F.count("*").alias("n"), F.count_if(F.col(models.LABEL) == 1).alias("hits"),
            F.array(*map(F.count, columns)).alias("known"), F.array(*(F.coalesce(F.avg(x), F.lit(0.0)) for x in columns)).alias("mean"),
            F.array(*(F.coalesce(F.var_pop(x), F.lit(0.0)) for x in columns)).alias("var")).toPandas()
        years, n, hits = (found[name].to_numpy(np.int64) for name in ("year", "n", "hits"))
        known, mean, var = (np.array(found[name].tolist(), float).reshape(-1, len(features)) for name in ("known", "mean", "var"))
        self.fill = np.full((len(folds), len(features)), np.nan)
        for name in impute:
            at = list(features).index(name)
            times = rows.groupBy(F.col(year).alias("_year"), F.col(models.quoted(name)).alias("_value")).agg(F.count("*").alias("_n"))
            within = F.col("_year").between(F.col("train_start"), F.col("train_end"))
            medians = times.join(F.broadcast(windows), within).groupBy("fold").agg(F.percentile("_value", 0.5, F.col("_n")).alias("median"))
            of_fold = {r["fold"]: r["median"] for r in medians.collect()}
            self.fill[:, at] = [of_fold.get(fold) or 0.0 for fold in folds.tolist()]
        self.mean, self.sd, self.of_hit, self.of_other = np.zeros_like(self.fill), np.ones_like(self.fill), np.ones(len(folds)), np.ones(len(folds))
        for i in range(len(folds)):
            own = (years >= first[i]) & (years <= last[i])
            missing = np.where(np.isnan(self.fill[i]), 0, n[own].sum() - known[own].sum(0))
            times = np.vstack([known[own], missing])
            means = np.vstack([mean[own], np.nan_to_num(self.fill[i])])
            total = np.maximum(times.sum(0), 1)
            self.mean[i] = (times * means).sum(0) / total
            sd = np.sqrt(((times * (means - self.mean[i]) ** 2).sum(0) + (known[own] * var[own]).sum(0)) / total)
            self.sd[i] = np.where(sd > 1e-12 * np.abs(self.mean[i]), sd, 1.0)
            if balanced and 0 < hits[own].sum() < n[own].sum():
                self.of_hit[i] = n[own].sum() / (2 * hits[own].sum())
                self.of_other[i] = n[own].sum() / (2 * (n[own] - hits[own]).sum())

    def standardised(self, i: int, values: np.ndarray) -> np.ndarray:
        """The features as window ``i`` sees them, and a last column of ones."""
        x = (np.where(np.isnan(values), self.fill[i], values) - self.mean[i]) / self.sd[i]
        return np.column_stack([np.nan_to_num(x), np.ones(len(x))])


def _newton(held: DataFrame, first: np.ndarray, last: np.ndarray, state: _Preparation, c: float) -> np.ndarray:
    """Coefficients and intercept of each window that minimise ``c`` times the weighted log loss plus half the squared coefficients."""
    size = state.mean.shape[1] + 1
    beta, step = np.zeros((len(first), size)), np.zeros((len(first), size))
    before, going = np.full(len(first), np.inf), np.arange(len(first))
    penalty = np.append(np.ones(size - 1), 1e-9)
    for _ in range(MOST_STEPS):
        if not len(going):
            return beta
        now = beta.copy()

        def slopes(i: int, x: np.ndarray, hit: np.ndarray, weight: np.ndarray, years: np.ndarray) -> np.ndarray:
            weight, margin = weight * np.where(hit == 1, state.of_hit[i], state.of_other[i]), x @ now[i]
            p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            loss = weight @ (np.logaddexp(0, margin) - hit * margin)
            return np.concatenate([[loss], x.T @ (weight * (p - hit)), ((x.T * (weight * p * (1 - p))) @ x).ravel()])

        sums = c * _summed(held, first, last, going, state, slopes, 1 + size + size * size)
        for i, found in zip(going, sums):
            loss = found[0] + penalty @ beta[i] ** 2 / 2
            if loss > before[i] + 1e-10 * abs(before[i]):  # too far: go half of the way back
                step[i] /= 2
                beta[i] += step[i]
                continue
            before[i] = loss
            step[i] = np.linalg.solve(found[1 + size:].reshape(size, size) + np.diag(penalty), found[1:1 + size] + penalty * beta[i])
            beta[i] -= step[i]
        going = going[np.abs(step[going]).max(1) >= CLOSE]
    return beta


def _summed(held: DataFrame, first: np.ndarray, last: np.ndarray, windows: np.ndarray, state: _Preparation,
            of_rows: Callable[..., np.ndarray], length: int) -> np.ndarray:
    """The sum of ``of_rows(window, x, hit, weight, years)`` over all rows, for each of ``windows`` from its ``first`` to its ``last`` year."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(windows), length))
        for batch in batches:
            years, hit, weight, *values = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            order = np.argsort(years, kind="stable")
            years, hit, weight, values = years[order], hit[order], weight[order], np.column_stack(values)[order]
            starts, ends = np.searchsorted(years, first[windows]), np.searchsorted(years, last[windows], "right")
            for at in np.flatnonzero(ends > starts):
                own = slice(starts[at], ends[at])
                sums[at] += of_rows(windows[at], state.standardised(windows[at], values[own]), hit[own], weight[own], years[own])
        used = np.flatnonzero(sums.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(sums[used]), pa.list_(pa.float64()))], ["window", "sums"])

    def total(parts: pa.Table) -> pa.Table:
        sums = parts["sums"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1).sum(0)
        return pa.table({"window": parts["window"][:1], "sums": pa.array([sums], pa.list_(pa.float64()))})

    schema, found = "window int, sums array<double>", np.zeros((len(windows), length))
    known = held.where("year is not null and hit is not null")
    for row in known.mapInArrow(added, schema).groupBy("window").applyInArrow(total, schema).toArrow().to_pylist():
        found[row["window"]] = row["sums"]
    return found
