"""Evaluation over scored tables ``(key, label, score, *groups)``.

One job covers every model, split, fold or bootstrap replicate: they are
grouping columns. Curves are built from counts per distinct score and a
descending prefix sum (the bucketed kernel), so a large table never passes
through one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import div_or_zero
from marquee.functions.numeric import seeded_hash
from marquee.operators.kernels import exact_quantiles, join_groups, prefix_sums
from marquee.operators.stats import long_values


def confusion(scored: DataFrame, label: str = "hit", score: str = "score", threshold: float | Column = 0.5,
              groups: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """tp, fp, fn, tn per group with prediction = score >= threshold (optionally weighted)."""
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    pred = F.col(score) >= thr
    y = F.col(label) == 1
    w = F.col(weight) if weight else F.lit(1)
    agg = [
        F.sum(F.when(pred & y, w).otherwise(0)).alias("tp"),
        F.sum(F.when(pred & ~y, w).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred & y, w).otherwise(0)).alias("fn"),
        F.sum(F.when(~pred & ~y, w).otherwise(0)).alias("tn"),
    ]
    out = scored.groupBy(*groups).agg(*agg)
    return out if weight else out.withColumns({c: F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")})


def threshold_metrics(conf: DataFrame, beta: float = 2.0) -> DataFrame:
    """Adds precision, recall, f1 and f-beta (default F2 = 5tp / (5tp + 4fn + fp)); zero denominators give 0."""
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    b2 = beta * beta
    return conf.withColumns(
        {
            "precision": div_or_zero(tp, tp + fp),
            "recall": div_or_zero(tp, tp + fn),
            "f1": div_or_zero(2 * tp, 2 * tp + fn + fp),
            f"f{int(beta) if float(beta).is_integer() else beta}": div_or_zero((1 + b2) * tp, (1 + b2) * tp + b2 * fn + fp),
        }
    )


def score_counts(scored: DataFrame, label: str = "hit", score: str = "score", groups: Sequence[str] = (),
                 weight: str | None = None) -> DataFrame:
    """Positive and negative (weighted) counts per group and distinct score."""
    w = F.col(weight) if weight else F.lit(1)
    return scored.groupBy(*groups, score).agg(
        F.sum(F.when(F.col(label) == 1, w).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(w)).cast("double").alias("neg"),
    )


def curve_points(counts: DataFrame, score: str = "score", groups: Sequence[str] = ()) -> DataFrame:
    """Per distinct score s: cumulative positives and negatives with score >= s, and class totals."""
    run = prefix_sums(counts, list(groups), score, ["pos", "neg"], descending=True)
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return _attach_totals(run, totals, groups)


def _attach_totals(run: DataFrame, totals: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Class totals beside each curve point: joined per group, or as two literals read once when ungrouped."""
    if groups:
        return run.join(totals, list(groups))
    row = totals.first()
    p, n = (row["P"], row["N"]) if row else (None, None)
    return run.withColumns({"P": F.lit(p).cast("double"), "N": F.lit(n).cast("double")})


ALL = "_all"


def _grouped(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Use a constant group when none is given, so totals join once instead of re-running as scalars."""
    if groups:
        return df, list(groups)
    return df.withColumn(ALL, F.lit(0)), [ALL]


def areas(points: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Average precision (sum of recall steps times precision) and ROC-AUC (ties count half) per group.

    Average precision is null without positives; ROC-AUC is null when a
    class is absent.
    """
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    ap_term = F.try_divide("pos", "P") * precision
    auc_term = F.col("neg") * (F.col("cum_pos") - F.col("pos") + 0.5 * F.col("pos"))
    agg = points.groupBy(*groups, "P", "N").agg(F.sum(ap_term).alias("_ap"), F.sum(auc_term).alias("_auc"))
    return agg.select(
        *groups,
        F.when(F.col("P") > 0, F.col("_ap")).alias("avg_precision"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
    )


def binary_metrics(scored: DataFrame, label: str = "hit", score: str = "score", threshold: float = 0.5,
                   groups: Sequence[str] = (), beta: float = 2.0) -> DataFrame:
    """Threshold metrics plus average precision and ROC-AUC, one row per group."""
    df, g = _grouped(scored, groups)
    conf = threshold_metrics(confusion(df, label, score, threshold, g), beta)
    area = areas(curve_points(score_counts(df, label, score, g), score, g), g)
    out = conf.join(area, g)
    return out if groups else out.drop(ALL)


def pr_curve(scored: DataFrame, label: str = "hit", score: str = "score", groups: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at every distinct score, with average precision repeated per row."""
    df, g = _grouped(scored, groups)
    pts = curve_points(score_counts(df, label, score, g), score, g)
    out = pts.select(
        *g, F.col(score).alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.try_divide(F.col("cum_pos"), F.col("P")).alias("recall"),
    ).join(areas(pts, g).drop("roc_auc"), g)
    return out if groups else out.drop(ALL)


def roc_curve(scored: DataFrame, label: str = "hit", score: str = "score", groups: Sequence[str] = ()) -> DataFrame:
    """False and true positive rates at every distinct score, with ROC-AUC repeated per row."""
    df, g = _grouped(scored, groups)
    pts = curve_points(score_counts(df, label, score, g), score, g)
    out = pts.select(
        *g, F.col(score).alias("threshold"),
        F.try_divide(F.col("cum_neg"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("cum_pos"), F.col("P")).alias("tpr"),
    ).join(areas(pts, g).drop("avg_precision"), g)
    return out if groups else out.drop(ALL)


def best_threshold(scored: DataFrame, label: str = "hit", score: str = "score", beta: float = 1.0,
                   groups: Sequence[str] = ()) -> DataFrame:
    """The distinct score maximising F-beta (default F1), lowest score on ties, per group."""
    df, g = _grouped(scored, groups)
    pts = curve_points(score_counts(df, label, score, g), score, g)
    b2 = beta * beta
    tp = F.col("cum_pos")
    fn = F.col("P") - F.col("cum_pos")
    fb = div_or_zero((1 + b2) * tp, (1 + b2) * tp + b2 * fn + F.col("cum_neg"))
    ranked = pts.withColumn("_f", fb)
    out = ranked.groupBy(*g).agg(
        F.max_by(F.col(score), F.struct(F.col("_f"), -F.col(score))).alias("threshold"),
        F.max("_f").alias("fbeta"),
    )
    return out if groups else out.drop(ALL)


CALIBRATION_EDGES = [i * 0.1 for i in range(1, 10)]


def calibration_report(scored: DataFrame, label: str = "hit", score: str = "score", split: str = "split") -> DataFrame:
    """Per split and non-empty uniform bin (0-9, right-closed): n, mean score, label rate; Brier scores."""
    b = None
    for e in CALIBRATION_EDGES:
        term = (F.col(score) > F.lit(e)).cast("int")
        b = term if b is None else b + term
    binned = scored.withColumn("bin", b)
    per_split = scored.groupBy(split).agg(
        F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"),
        F.avg(label).alias("_rate"),
        F.count("*").alias("_n"),
        F.sum(label).alias("_pos"),
    )
    # mean (rate - y)^2 = rate^2 - 2 rate^2 + rate = rate (1 - rate) for 0/1 labels
    per_split = per_split.withColumn("brier_base", F.col("_rate") * (1 - F.col("_rate"))).drop("_n", "_pos")
    bins = binned.groupBy(split, "bin").agg(F.count("*").alias("n"), F.avg(score).alias("mean_score"), F.avg(label).alias("hit_rate"))
    return bins.join(per_split, split).select(split, F.col("bin").cast("int"), "n", "mean_score", "hit_rate", "brier", "brier_base")


def tag_errors(scored: DataFrame, label: str = "hit", score: str = "score", threshold: float = 0.5, out: str = "tag") -> DataFrame:
    """TP, FP, FN or TN per row."""
    pred = F.col(score) >= threshold
    y = F.col(label) == 1
    return scored.withColumn(out, F.when(pred & y, "TP").when(pred, "FP").when(y, "FN").otherwise("TN"))


def error_profile(tagged: DataFrame, features: Sequence[str], tag: str = "tag") -> DataFrame:
    """Count, share and feature medians per error tag."""
    total = tagged.select(F.count("*")).scalar()
    middle = exact_quantiles(long_values(tagged, features, [tag]), [tag, "feature"], "value", [0.5])
    medians = middle.groupBy(tag).agg(
        *[F.max(F.when(F.col("feature") == f, F.col("quantiles")[0])).alias(f"median_{f}") for f in features])
    counts = tagged.groupBy(tag).agg(F.count("*").alias("n"), (F.count("*") / total).alias("share"))
    return counts.join(medians, tag, "left")


def regression_metrics(df: DataFrame, y: str, yhat: str, bins: int = 40) -> DataFrame:
    """Residual histogram (equal width over [min, max], last bin closed) with RMSE, MAE and R^2 on every row."""
    res = df.select((F.col(y) - F.col(yhat)).alias("r"), F.col(y).alias("y"))
    lo = res.select(F.min("r")).scalar()
    hi = res.select(F.max("r")).scalar()
    width = (hi - lo) / F.lit(bins)
    b = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.floor((F.col("r") - lo) / width), F.lit(bins - 1))).cast("int")
    mean_y = res.select(F.avg("y")).scalar()
    summary = res.agg(
        F.sqrt(F.avg(F.col("r") * F.col("r"))).alias("rmse"),
        F.avg(F.abs("r")).alias("mae"),
        (1 - F.try_divide(F.sum(F.col("r") * F.col("r")), F.sum(F.pow(F.col("y") - mean_y, 2)))).alias("r2"),
    )
    counts = res.groupBy(b.alias("bin")).agg(F.count("*").alias("count"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    hist = grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), (lo + F.col("bin") * width).alias("lo"), (lo + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )
    return hist.withColumns({c: summary.select(c).scalar() for c in ("rmse", "mae", "r2")})


BOOT_METRICS = ["f2", "avg_precision", "roc_auc", "precision", "recall"]


# P(X <= k) for X ~ Poisson(1), k = 0..12; the chance of a weight above 12 is below 1e-10.
POISSON_ONE_CDF = [math.exp(-1) * sum(1 / math.factorial(i) for i in range(k + 1)) for k in range(13)]


def poisson_weight(u: Column) -> Column:
    """A Poisson(1) draw from a uniform ``u`` in [0, 1) by the inverse distribution function."""
    return sum((u >= F.lit(c)).cast("int") for c in POISSON_ONE_CDF)


def bootstrap_ci(scored: DataFrame, key: str = "id", label: str = "hit", score: str = "score", threshold: float = 0.5,
                 n_boot: int = 1000, alpha: float = 0.05, seed: int = 42, groups: Sequence[str] = (),
                 method: str = "exact") -> DataFrame:
    """Percentile intervals of F2, average precision, ROC-AUC, precision and recall.

    ``method="exact"``: each replicate redraws every class with replacement
    at its own size. Rows of equal score are alike, so a replicate draws how
    often each distinct score occurs (:func:`_redrawn`), not single rows.

    ``method="poisson"``: each row enters replicate b with weight
    Poisson(1) drawn from ``md5(seed:poisson:b:key)``; the weights are made
    where the rows lie and only per-(replicate, score) counts are shuffled,
    so the cost no longer grows with a shuffle of rows times replicates.
    Class sizes then vary between replicates.

    The caller chooses; the size of the table changes nothing.
    """
    if method == "poisson":
        keys = [*groups, "rep"]
        u = seeded_hash(seed, F.lit("poisson"), "rep", key).cast("double") / float(1 << 32)
        reps = scored.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_boot))).alias("rep"))
        rows = reps.withColumn("_w", poisson_weight(u)).where(F.col("_w") > 0)
        conf = threshold_metrics(confusion(rows, label, score, threshold, keys, weight="_w"))
        per_rep = conf.join(areas(curve_points(score_counts(rows, label, score, keys, weight="_w"), score, keys), keys), keys)
        return _intervals(binary_metrics(scored, label, score, threshold, groups), per_rep, alpha, groups)
    df, g = _grouped(scored, groups)
    counts = score_counts(df, label, score, g).checkpoint()
    points, called = curve_points(counts, score, g), F.col(score) >= threshold
    cells = {"tp": (called, "pos"), "fp": (called, "neg"), "fn": (~called, "pos"), "tn": (~called, "neg")}
    conf = counts.groupBy(*g).agg(*(F.sum(F.when(where, F.col(c)).otherwise(0)).alias(name) for name, (where, c) in cells.items()))
    found = _intervals(threshold_metrics(conf).join(areas(points, g), g), _redrawn(points, score, threshold, n_boot, seed, g), alpha, g)
    return found if groups else found.drop(ALL)


#: The distinct scores of a group are cut into so many runs of about as many rows each.
SCORE_RUNS = 128
#: Replicates times distinct scores that are drawn at once.
DRAWS_AT_ONCE = 1 << 20


def _redrawn(points: DataFrame, score: str, threshold: float, n_boot: int, seed: int, groups: Sequence[str]) -> DataFrame:
    """The metrics of every replicate ``rep`` of :func:`curve_points`, each class redrawn at its own size.

    A replicate first draws how many rows fall to each run of neighbouring
    scores, then each run draws among its own scores. The first draw is small
    and every run repeats it, so no task needs the scores of a whole group.
    """
    g = list(groups)
    ahead = F.col("cum_pos") + F.col("cum_neg") - F.col("pos") - F.col("neg")
    runs = points.withColumn("run", F.floor(ahead * SCORE_RUNS / (F.col("P") + F.col("N"))).cast("int")).groupBy(*g, "run").agg(
        F.collect_list(F.struct(F.coalesce(F.col(score).cast("double"), F.lit(float("nan"))).alias("score"), "pos", "neg")).alias("points"),
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    sizes = runs.groupBy(*g).agg(F.sort_array(F.collect_list(F.struct("run", "pos", "neg"))).alias("runs"))

    def drawn(rng: np.random.Generator, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        out, some = np.zeros((len(n), len(counts)), np.int64), np.flatnonzero(counts)
        if len(some):
            out[:, some] = rng.multinomial(n, counts[some] / counts[some].sum())
        return out

    names = ["tp", "fp", "fn", "tn", "ap", "auc"]

    @F.pandas_udf(", ".join(f"{name} array<double>" for name in names))
    def redraw(run: pd.Series, scores: pd.Series, pos: pd.Series, neg: pd.Series, numbers: pd.Series, of_pos: pd.Series, of_neg: pd.Series) -> pd.DataFrame:
        found = []
        for number, *columns in zip(run, scores, pos, neg, numbers, of_pos, of_neg):
            s, p, n, all_runs, all_p, all_n = map(np.asarray, columns)
            order = np.argsort(-s, kind="stable")
            s, p, n = s[order], p[order], n[order]
            at = int(np.searchsorted(all_runs, number))
            in_runs = [drawn(np.random.default_rng([seed, c]), np.full(n_boot, int(x.sum())), x) for c, x in enumerate((all_p, all_n))]
            rng, step, sums = np.random.default_rng([seed, 2, number]), max(1, DRAWS_AT_ONCE // len(s)), []
            for start in range(0, n_boot, step):
                each = [x[start : start + step] for x in in_runs]
                hits, others = (drawn(rng, x[:, at], counts) for x, counts in zip(each, (p, n)))
                cum_hits, cum_others = (x[:, :at].sum(1)[:, None] + y.cumsum(1) for x, y in zip(each, (hits, others)))
                sums.append([hits[:, s >= threshold].sum(1), others[:, s >= threshold].sum(1), hits[:, s < threshold].sum(1), others[:, s < threshold].sum(1),
                             (hits * cum_hits / np.maximum(cum_hits + cum_others, 1)).sum(1), (others * (cum_hits - hits / 2)).sum(1)])
            found.append([np.concatenate(x).astype(float) for x in zip(*sums)])
        return pd.DataFrame(found, columns=names)

    shares = join_groups(runs, sizes, g).select(*g, redraw(
        "run", "points.score", "points.pos", "points.neg", "runs.run", "runs.pos", "runs.neg").alias("_r"), F.expr("aggregate(runs.pos, 0D, (a, x) -> a + x)").alias("P"),
        F.expr("aggregate(runs.neg, 0D, (a, x) -> a + x)").alias("N"))
    each = shares.select(*g, "P", "N", F.posexplode(F.arrays_zip(*(F.col(f"_r.{name}").alias(name) for name in names))).alias("rep", "_x")).select(*g, "P", "N", "rep", "_x.*")
    sums = each.groupBy(*g, "P", "N", "rep").agg(*(F.sum(name).alias(name) for name in names))
    return threshold_metrics(sums).select(
        *g, "rep", "f2", "precision", "recall", F.try_divide("ap", "P").alias("avg_precision"), F.try_divide("auc", F.col("P") * F.col("N")).alias("roc_auc"))


def _intervals(of_rows: DataFrame, per_rep: DataFrame, alpha: float, groups: Sequence[str]) -> DataFrame:
    """Percentile intervals over the replicates' metrics, beside the metrics of the rows themselves."""
    g = list(groups)
    long = per_rep.unpivot([*g, "rep"], BOOT_METRICS, "metric", "value").where(F.col("value").isNotNull())
    ci = long.groupBy(*g, "metric").agg(
        F.percentile("value", F.array(F.lit(alpha / 2), F.lit(1 - alpha / 2))).alias("_ci")
    )
    point = of_rows.unpivot(g, BOOT_METRICS, "metric", "point")
    return point.join(ci, [*g, "metric"], "left").select(
        *g, "metric", "point", F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"),
        (F.col("_ci")[1] - F.col("_ci")[0]).alias("ci_width"),
    )


def resampled_f2(n_boot: int = 1000, alpha: float = 0.05, seed: int = 42) -> Column:
    """Percentile interval ``[low, high]`` of F2 from the counts ``tp, fp, fn, tn``, each class resampled at its own size.

    At a fixed threshold, a resampled class is right or wrong a binomial number
    of times, so the counts are all that is needed, however many rows they stand for.
    """

    @F.pandas_udf("array<double>")
    def interval(tp: pd.Series, fp: pd.Series, fn: pd.Series, tn: pd.Series) -> pd.Series:
        found = []
        for counts in zip(tp, fp, fn, tn):
            hit, false, missed, right = map(int, counts)
            rng = np.random.default_rng([seed, *counts])
            hits = rng.binomial(hit + missed, hit / max(1, hit + missed), n_boot)
            falses = rng.binomial(false + right, false / max(1, false + right), n_boot)
            f2 = 5 * hits / np.maximum(1, hits + 4 * (hit + missed) + falses)
            found.append(np.percentile(f2, [100 * alpha / 2, 100 - 100 * alpha / 2]).tolist())
        return pd.Series(found)

    return interval("tp", "fp", "fn", "tn")


#: What a film is (1 for a hit), what a model calls it, and what the model before it called it.
VERDICT_PAIRS = [(hit, called, before) for hit in (1, 0) for called in (True, False) for before in (True, False)]


def verdict_pairs(score: Column, before: Column, threshold: Column | float, label: str = "hit") -> Column:
    """An aggregate: how many rows fall to each of ``VERDICT_PAIRS``."""
    called, earlier = score >= threshold, before >= threshold
    return F.array(*[F.count_if((F.col(label) == h) & (called == c) & (earlier == b)) for h, c, b in VERDICT_PAIRS])


def paired_f2(pairs: str | Column, n_boot: int = 1000, alpha: float = 0.05, seed: int = 42) -> Column:
    """``f2, delta`` (from the model before) and their percentile intervals ``low, high, delta_low, delta_high``.

    Each class is resampled at its own size. Both models are judged on the same
    draws: the counts of :func:`verdict_pairs` are redrawn together.
    """

    @F.pandas_udf("f2 double, low double, high double, delta double, delta_low double, delta_high double")
    def judged(counts: pd.Series) -> pd.DataFrame:
        hits = np.array([h for h, _, _ in VERDICT_PAIRS]) == 1
        called, before = (np.array([v[i] for v in VERDICT_PAIRS]) for i in (1, 2))
        found = []
        for row in counts:
            row = np.asarray(row, np.int64)
            rng = np.random.default_rng([seed, *row.tolist()])
            drawn = np.zeros((n_boot + 1, len(row)), np.int64)
            drawn[0] = row
            for of_class in (hits, ~hits):
                n = row[of_class].sum()
                if n:
                    drawn[1:, of_class] = rng.multinomial(n, row[of_class] / n, n_boot)

            def f2(positive: np.ndarray) -> np.ndarray:
                tp, fp = drawn[:, hits & positive].sum(1), drawn[:, ~hits & positive].sum(1)
                return 5 * tp / np.maximum(1, tp + 4 * row[hits].sum() + fp)

            values, deltas = f2(called), f2(called) - f2(before)
            ends = [100 * alpha / 2, 100 - 100 * alpha / 2]
            found.append((values[0], *np.percentile(values[1:], ends), deltas[0], *np.percentile(deltas[1:], ends)))
        return pd.DataFrame(found, columns=["f2", "low", "high", "delta", "delta_low", "delta_high"])

    return judged(pairs)


def classification_report(scored: DataFrame, label: str = "hit", score: str = "score", threshold: float = 0.5,
                          groups: Sequence[str] = ()) -> DataFrame:
    """Per group: one row per class (0, 1) with its confusion-matrix row, precision, recall, F1 and support,
    then accuracy, macro-average and support-weighted-average rows.

    ``pred_0`` and ``pred_1`` count the class's rows predicted 0 and 1; the
    accuracy row carries accuracy in ``f1`` and the row count in
    ``support``. Zero denominators give 0. One aggregation per group; the
    rows are laid out from its single result row.
    """
    g = list(groups)
    conf = confusion(scored, label, score, threshold, g)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n0, n1 = tn + fp, tp + fn
    total = n0 + n1
    p0, r0, f0 = div_or_zero(tn, tn + fn), div_or_zero(tn, n0), div_or_zero(2 * tn, 2 * tn + fn + fp)
    p1, r1, f1 = div_or_zero(tp, tp + fp), div_or_zero(tp, n1), div_or_zero(2 * tp, 2 * tp + fn + fp)

    def row(name, pred0, pred1, precision, recall, f, support):
        return F.struct(F.lit(name).alias("class"), pred0.cast("long").alias("pred_0"), pred1.cast("long").alias("pred_1"),
                        precision.cast("double").alias("precision"), recall.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), support.cast("long").alias("support"))

    none = F.lit(None)
    rows = F.array(
        row("0", tn, fp, p0, r0, f0, n0),
        row("1", fn, tp, p1, r1, f1, n1),
        row("accuracy", none, none, none, none, div_or_zero(tp + tn, total), total),
        row("macro avg", none, none, (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", none, none, div_or_zero(p0 * n0 + p1 * n1, total), div_or_zero(r0 * n0 + r1 * n1, total),
            div_or_zero(f0 * n0 + f1 * n1, total), total),
    )
    return conf.select(*g, F.inline(rows))


SIDE_BY_SIDE_METRICS = ["precision", "recall", "f1", "f2", "avg_precision", "roc_auc"]


def split_comparison(scored: DataFrame, label: str = "hit", score: str = "score", threshold: float = 0.5,
                     split: str = "split", parts: Sequence[str] = ("train", "val", "test")) -> DataFrame:
    """Each metric per split side by side, with validation minus train and test minus validation.

    All splits are evaluated by one grouped job; the result has one row per
    metric and one column per split.
    """
    per = binary_metrics(scored, label, score, threshold, [split])
    long = per.unpivot([split], SIDE_BY_SIDE_METRICS, "metric", "value")
    wide = long.groupBy("metric").agg(*[F.max(F.when(F.col(split) == p, F.col("value"))).alias(p) for p in parts])
    order = F.array_position(F.array(*[F.lit(m) for m in SIDE_BY_SIDE_METRICS]), F.col("metric")).cast("int")
    out = wide.withColumn("position", order)
    if "train" in parts and "val" in parts:
        out = out.withColumn("val_minus_train", F.col("val") - F.col("train"))
    if "val" in parts and "test" in parts:
        out = out.withColumn("test_minus_val", F.col("test") - F.col("val"))
    return out


def multiclass_metrics(scored: DataFrame, label: str, classes: Sequence, prob_cols: Sequence[str],
                       groups: Sequence[str] = ()) -> DataFrame:
    """Macro precision, recall and F1 of the arg-max prediction, accuracy, and support-weighted one-vs-rest ROC-AUC.

    ``prob_cols[i]`` holds the probability of ``classes[i]``; ties go to the
    earlier class. Per-class counts come from one aggregation; each class's
    one-vs-rest area from the shared curve kernel over a long
    ``(class, is_class, probability)`` table, so no class needs its own scan.
    A class absent from a group has no area and no weight.
    """
    df, g = _grouped(scored, groups)
    top = F.greatest(*[F.col(c) for c in prob_cols])
    pred = F.lit(None)
    for cls, col in reversed(list(zip(classes, prob_cols))):
        pred = F.when(F.col(col) == top, F.lit(cls)).otherwise(pred)
    df = df.withColumn("_pred", pred)
    counts = []
    for i, cls in enumerate(classes):
        y, p = F.col(label) == F.lit(cls), F.col("_pred") == F.lit(cls)
        counts += [F.count_if(y & p).cast("double").alias(f"tp{i}"), F.count_if(~y & p).cast("double").alias(f"fp{i}"),
                   F.count_if(y & ~p).cast("double").alias(f"fn{i}")]
    per = df.groupBy(*g).agg(F.count("*").cast("double").alias("n"), *counts)
    k = len(classes)
    prec = [div_or_zero(F.col(f"tp{i}"), F.col(f"tp{i}") + F.col(f"fp{i}")) for i in range(k)]
    rec = [div_or_zero(F.col(f"tp{i}"), F.col(f"tp{i}") + F.col(f"fn{i}")) for i in range(k)]
    f1 = [div_or_zero(2 * F.col(f"tp{i}"), 2 * F.col(f"tp{i}") + F.col(f"fp{i}") + F.col(f"fn{i}")) for i in range(k)]
    summary = per.select(
        *g, F.col("n").cast("long").alias("n"),
        (sum(prec) / k).alias("macro_precision"), (sum(rec) / k).alias("macro_recall"), (sum(f1) / k).alias("macro_f1"),
        div_or_zero(sum(F.col(f"tp{i}") for i in range(k)), F.col("n")).alias("accuracy"),
    )
    long = df.select(*g, F.explode(F.array(*[
        F.struct(F.lit(str(cls)).alias("_class"), (F.col(label) == F.lit(cls)).cast("int").alias("_is"), F.col(col).alias("_p"))
        for cls, col in zip(classes, prob_cols)
    ])).alias("_x")).select(*g, "_x.*")
    keys = [*g, "_class"]
    area = areas(curve_points(score_counts(long, "_is", "_p", keys), "_p", keys), keys)
    support = long.groupBy(*keys).agg(F.sum("_is").cast("double").alias("_support"))
    weighted = area.join(support, keys).groupBy(*g).agg(
        (F.sum(F.when(F.col("roc_auc").isNotNull(), F.col("roc_auc") * F.col("_support")))
         / F.sum(F.when(F.col("roc_auc").isNotNull(), F.col("_support")))).alias("weighted_roc_auc"))
    out = summary.join(weighted, g, "left")
    return out if groups else out.drop(ALL)


def multilabel_metrics(df: DataFrame, truth: str, predicted: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per-row precision, recall and F1 of a predicted label set against the true set, averaged over rows.

    Sets ignore repeats; a missing list counts as empty. Empty denominators
    give 0 (so two empty sets score 0), and ``exact_match`` is the share of
    rows whose sets are equal. One aggregation per group.
    """
    empty = F.array().cast("array<string>")
    t = F.array_distinct(F.array_compact(F.coalesce(F.col(truth), empty)))
    p = F.array_distinct(F.array_compact(F.coalesce(F.col(predicted), empty)))
    both = F.size(F.array_intersect(t, p)).cast("double")
    nt, np_ = F.size(t).cast("double"), F.size(p).cast("double")
    return df.groupBy(*groups).agg(
        F.count("*").alias("n"),
        F.avg(div_or_zero(both, np_)).alias("precision"),
        F.avg(div_or_zero(both, nt)).alias("recall"),
        F.avg(div_or_zero(2 * both, nt + np_)).alias("f1"),
        F.avg(((both == nt) & (both == np_)).cast("double")).alias("exact_match"),
    )
