"""Model jobs: fitting, attributions, cross-validation, walk-forward
validation, ensembles, experiments and scoring with a saved pipeline."""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import attribution, ensembles, metrics, models, rolling, runlog, splits, stats, trials
from marquee.plans import analysis_jobs, features
from marquee.session import output_path
from marquee.sources.tables import read_table

GENRE_FLAGS = analysis_jobs.GENRE_FLAGS
LOGISTIC_FEATURES = ["budget_adjusted", "runtime", "num_companies", "num_genres", "is_major_studio", "is_us_production",
                     "has_homepage", "is_franchise", "is_summer", "is_holiday", *GENRE_FLAGS]
MODEL_FEATURES = features.MODEL_FEATURES
SIGNIFICANT_CHANGE = 0.065


# ---- the scaled logistic model over catalogue features ----------------------

def logistic_frame(spark: SparkSession, root: str) -> DataFrame:
    """Usable films with the logistic features, hit, split and the balanced training weight."""
    films = analysis_jobs.flagged(spark, root).select("id", "split", "hit", "vote_average", *LOGISTIC_FEATURES)
    train = films.where(F.col("split") == "train")
    return models.with_balanced_weights(films, train)


def fit_logistic(spark: SparkSession, root: str, c: float = 0.1):
    films = logistic_frame(spark, root).checkpoint()
    train = films.where(F.col("split") == "train")
    model = models.fitted_once(train, LOGISTIC_FEATURES, {"model": "logistic", "C": c},
                               lambda rows: models.logistic_estimator(rows, LOGISTIC_FEATURES, c, impute=["runtime"]))
    return films, model


def train_logistic(spark: SparkSession, root: str, c: float = 0.1) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression; the fitted pipeline is saved."""
    films, model = fit_logistic(spark, root, c)
    models.save_model(spark, model, output_path(spark, "logistic_model"), "catalogue_v1", LOGISTIC_FEATURES)
    rows = models.logistic_coefficients(model, LOGISTIC_FEATURES)
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _standardised(films: DataFrame, model) -> DataFrame:
    """Films with each logistic feature standardised by the fitted preprocessing stage."""
    prep = model.stages[0].transform(films)
    return prep.select("id", "split", "hit", *[F.col(models.quoted(models.prepared_name(f))).alias(f) for f in LOGISTIC_FEATURES])


def coefficient_report(spark: SparkSession, root: str) -> DataFrame:
    films, model = fit_logistic(spark, root)
    coefs = dict(models.logistic_coefficients(model, LOGISTIC_FEATURES))
    z = _standardised(films, model).where(F.col("split") == "train")
    sd = z.agg(*[F.stddev_pop(models.quoted(f)).alias(f"s{i}") for i, f in enumerate(LOGISTIC_FEATURES)]).first()
    rows = [(f, coefs[f], coefs[f] * float(sd[f"s{i}"] or 0.0)) for i, f in enumerate(LOGISTIC_FEATURES)]
    df = spark.createDataFrame(rows, "feature string, coefficient double, impact double")
    from pyspark.sql import Window
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(F.abs("coefficient")), "feature")).cast("int"))


def linear_attributions_wide(spark: SparkSession, root: str) -> DataFrame:
    """Per usable film: coefficient x (standardised value - its train mean) for every logistic feature."""
    films, model = fit_logistic(spark, root)
    coefs = dict(models.logistic_coefficients(model, LOGISTIC_FEATURES))
    z = _standardised(films, model)
    means = z.where(F.col("split") == "train").agg(*[F.avg(models.quoted(f)).alias(f"m{i}") for i, f in enumerate(LOGISTIC_FEATURES)])
    centre = {f: means.select(f"m{i}").scalar() for i, f in enumerate(LOGISTIC_FEATURES)}
    return z.select("id", "split", "hit", *[(F.lit(coefs[f]) * (F.col(models.quoted(f)) - centre[f])).alias(f) for f in LOGISTIC_FEATURES])


def linear_attribution(spark: SparkSession, root: str) -> DataFrame:
    wide = linear_attributions_wide(spark, root)
    return wide.unpivot(["id"], LOGISTIC_FEATURES, "feature", "attribution")


def attribution_summary(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window
    wide = linear_attributions_wide(spark, root).where(F.col("split") == "test")
    long = wide.unpivot(["id", "hit"], LOGISTIC_FEATURES, "feature", "a")
    s = long.groupBy("feature").agg(
        F.avg(F.abs("a")).alias("mean_abs"), F.avg("a").alias("mean_signed"),
        F.avg(F.when(F.col("hit") == 1, F.col("a"))).alias("mean_hit"), F.avg(F.when(F.col("hit") == 0, F.col("a"))).alias("mean_non_hit"),
    )
    return s.select(
        "feature", "mean_abs", "mean_signed", F.when(F.col("mean_signed") > 0, "positive").otherwise("negative").alias("direction"),
        F.row_number().over(Window.orderBy(F.desc("mean_abs"), "feature")).cast("int").alias("rank"), "mean_hit", "mean_non_hit",
    )


def attribution_overlap(spark: SparkSession, root: str, threshold: float = 0.70) -> DataFrame:
    """Feature pairs whose test attributions have |Pearson r| above ``threshold``."""
    wide = linear_attributions_wide(spark, root).where(F.col("split") == "test")
    nd = wide.agg(*[F.count_distinct(models.quoted(f)).alias(f"d{i}") for i, f in enumerate(LOGISTIC_FEATURES)]).first()
    cand = sorted(f for i, f in enumerate(LOGISTIC_FEATURES) if nd[f"d{i}"] > 2)
    pairs = [(a, b) for i, a in enumerate(cand) for b in cand[i + 1:]]
    if not pairs:
        return spark.createDataFrame([], "feature_a string, feature_b string, r double")
    arr = F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), stats.pearson(F.col(models.quoted(a)), F.col(models.quoted(b))).alias("r"))
        for a, b in pairs
    ])
    out = wide.agg(arr.alias("_p")).select(F.explode("_p").alias("_x")).select("_x.*")
    return out.where(F.abs("r") > threshold)


def spearman_importance(spark: SparkSession, root: str) -> DataFrame:
    """|Spearman rho| of each logistic feature (runtime imputed) with the stand-in score on test films, over the maximum."""
    films = logistic_frame(spark, root)
    med = films.where(F.col("split") == "train").select(F.median("runtime")).scalar()
    test = films.where(F.col("split") == "test").withColumn("runtime", F.coalesce("runtime", med)).withColumn(
        "score", F.col("vote_average") / 10.0)
    rho = stats.spearman_with(test, "id", LOGISTIC_FEATURES, "score")
    names = spark.createDataFrame([(f,) for f in LOGISTIC_FEATURES], "feature string")
    full = names.join(rho, "feature", "left").withColumn("rho", F.coalesce("rho", F.lit(0.0)))
    top = full.select(F.max(F.abs("rho"))).scalar()
    return full.select("feature", "rho", F.coalesce(F.try_divide(F.abs("rho"), top), F.lit(0.0)).alias("importance"))


# ---- tree models over the 26 model features ---------------------------------

def model_frame(spark: SparkSession, root: str) -> DataFrame:
    """The feature table with split and balanced weights, checkpointed: repeated fits and scorings start from a short plan."""
    ft = features.feature_table(spark, root).withColumn("split", splits.temporal_split_column("release_year"))
    train = ft.where(F.col("split") == "train")
    return models.with_balanced_weights(ft, train).checkpoint()


def _fit_tree(kind: str, frame: DataFrame, preset: dict, train_mask=None):
    train = frame.where(train_mask if train_mask is not None else F.col("split") == "train")
    return models.tree_estimator(kind, train, MODEL_FEATURES, preset, impute=["runtime"]).fit(train)


def _split_metrics(model, frame: DataFrame, name: str) -> DataFrame:
    scored = models.score(model, frame)
    m = models.evaluate_splits(scored, ["split"])
    return m.select(F.lit(name).alias("model"), "*")


def train_forest(spark: SparkSession, root: str, preset: str = "baseline") -> DataFrame:
    """Class-balanced random forest: metrics per split; the pipeline is saved."""
    frame = model_frame(spark, root)
    model = _fit_tree("forest", frame, models.FOREST_PRESETS[preset])
    models.save_model(spark, model, output_path(spark, "forest_model"), features.FEATURE_VERSION, MODEL_FEATURES)
    return _split_metrics(model, frame, "forest")


def fit_boosted(spark: SparkSession, root: str, preset: str = "final_b"):
    """The model frame and boosted trees fitted on its training split, positives weighted by negatives / positives."""
    frame = model_frame(spark, root)
    train = frame.where(F.col("split") == "train")
    weighted = models.with_positive_weight(frame.drop(models.WEIGHT), train).checkpoint()
    fit_rows = weighted.where(F.col("split") == "train")
    settings = models.BOOSTED_PRESETS[preset]
    return frame, models.fitted_once(
        fit_rows, MODEL_FEATURES, {"model": "boosted", **settings},
        lambda rows: models.tree_estimator("boosted", rows, MODEL_FEATURES, settings, impute=["runtime"]))


def train_boosted(spark: SparkSession, root: str, preset: str = "final_b") -> DataFrame:
    """Class-weighted boosted trees: metrics per split; the pipeline is saved.

    Positives are weighted by negatives / positives of the training split.
    ``preset`` picks the settings: 'final_a' and 'final_b' are the depth-3
    pair of the final ensemble (999 and 605 trees); 'quick' keeps one run to
    a few dozen boosting rounds.
    """
    frame, model = fit_boosted(spark, root, preset)
    models.save_model(spark, model, output_path(spark, "boosted_model"), features.FEATURE_VERSION, MODEL_FEATURES)
    return _split_metrics(model, frame, "boosted").withColumn("trees", F.lit(model.stages[-1].getNumTrees))


def ensemble_importance(spark: SparkSession, root: str, top_n: int = 12, params: dict | None = None) -> DataFrame:
    """Importances of the forest and booster, each scaled to sum 1, averaged without weights; top ``top_n``."""
    fitted = fit_bases(model_frame(spark, root).where("split = 'train'"), params, ["forest", "boosted"])
    rows = []
    for name, model in fitted.items():
        imp = models.feature_importances(model, MODEL_FEATURES)
        total = sum(v for _, v in imp)
        rows += [(name, f, (v / total) if total > 0 else 0.0) for f, v in imp]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    from pyspark.sql import Window
    avg = df.groupBy("feature").agg(F.avg("importance").alias("importance"))
    ranked = avg.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int"))
    return ranked.where(F.col("rank") <= top_n)


# ---- candidates, cross-validation and search --------------------------------

#: The settings of a candidate where its ``params`` say nothing else.
SETTINGS = {"logistic": {"C": 0.1}, "forest": models.FOREST_PRESETS["baseline"], "boosted": models.BOOSTED_PRESETS["final_b"]}


def candidate(name: str, train: DataFrame, params: dict | None = None, feats=MODEL_FEATURES):
    """Estimator of a named candidate model fitted on ``train``'s preprocessing state."""
    params = {**SETTINGS[name], **(params or {})}
    if name == "logistic":
        return models.logistic_estimator(train, feats, params["C"], impute=["runtime"])
    return models.tree_estimator(name, train, feats, params, impute=["runtime"])


CANDIDATES = ["logistic", "forest", "boosted"]


def fold_scores(train: DataFrame, k: int, params: dict | None = None) -> DataFrame:
    """Scores of every (candidate, fold) fitted on its own train part and its held-out part, as one table.

    Large tables are represented by a sample (``trials.MAX_ROWS``).
    """
    params = params or {}
    data = trials.sample(splits.kfold_assign(train, "hit", "id", k), MODEL_FEATURES)
    return trials.fold_scores(train.sparkSession, data, [(m, {**SETTINGS[m], **params.get(m, {})}) for m in CANDIDATES], k)


def cv_summary(scores: DataFrame) -> DataFrame:
    """Mean and population deviation over folds of each metric, per model and part."""
    per_fold = metrics.binary_metrics(scores, groups=["model", "fold", "part"])
    long = per_fold.unpivot(["model", "fold", "part"], ["f2", "avg_precision", "roc_auc", "precision", "recall"], "metric", "value")
    return long.groupBy("model", "part", "metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def cross_validate(spark: SparkSession, root: str, k: int = 5, params: dict | None = None) -> DataFrame:
    """Five-fold CV metrics per candidate, a fit gate, and the validation-year metrics of a refit on all training films.

    A model is 'overfit' when mean train F2 exceeds mean validation F2 by
    more than 0.20, else 'underfit' below 0.50, else 'ok'; the best 'ok'
    model by validation F2 is marked. ``params`` has settings by model name.
    """
    params = params or {}
    frame = model_frame(spark, root)
    train = frame.where(F.col("split") == "train")
    summary = cv_summary(fold_scores(train, k, params).checkpoint()).checkpoint()
    f2 = summary.where(F.col("metric") == "f2").groupBy("model").agg(
        F.max(F.when(F.col("part") == "train", F.col("mean"))).alias("_tr"), F.max(F.when(F.col("part") == "val", F.col("mean"))).alias("_va"))
    gate = f2.select("model", F.when(F.col("_tr") - F.col("_va") > 0.20, "overfit").when(F.col("_va") < 0.50, "underfit").otherwise("ok").alias("gate"), "_va")
    best = gate.where(F.col("gate") == "ok").select(F.max_by("model", "_va")).scalar()
    refits = fit_bases(train, params)
    holdout = None
    for m, model in refits.items():
        part = models.score(model, frame.where(F.col("split") == "val")).withColumn("model", F.lit(m))
        holdout = part if holdout is None else holdout.unionByName(part)
    hold = metrics.binary_metrics(holdout, groups=["model"]).unpivot(["model"], ["f2", "avg_precision", "roc_auc", "precision", "recall"], "metric", "mean")
    hold = hold.select("model", F.lit("refit_val_years").alias("part"), "metric", "mean", F.lit(None).cast("double").alias("std"))
    out = summary.unionByName(hold).join(gate.drop("_va"), "model", "left")
    return out.withColumn("selected", F.coalesce(F.col("model") == best, F.lit(False)))


SEARCH_SPACE = {
    "logistic": lambda r: {"C": 10 ** r.uniform(-3, 1)},
    "forest": lambda r: {"numTrees": r.randint(100, 500), "maxDepth": r.randint(5, 20), "minInstancesPerNode": r.randint(5, 30),
                         "featureSubsetStrategy": r.choice(["sqrt", "log2"])},
    "boosted": lambda r: {"maxIter": r.randint(100, 800), "stepSize": 0.01 * 15 ** r.random(), "maxDepth": r.randint(4, 6),
                          "minInstancesPerNode": r.randint(20, 100), "subsamplingRate": r.uniform(0.5, 0.9),
                          "featureSubsetStrategy": f"{r.uniform(0.5, 0.9):.3f}"},
}


# Narrower, more regularised spaces for re-tuning models whose best trial overfits.
RECOVERY_SPACE = {
    "logistic": lambda r: {"C": 10 ** r.uniform(-3, -1)},
    "forest": lambda r: {"numTrees": r.randint(100, 500), "maxDepth": r.randint(2, 5), "minInstancesPerNode": r.randint(20, 40)},
    "boosted": lambda r: {"maxIter": r.randint(100, 800), "stepSize": 10 ** r.uniform(-2, -1), "maxDepth": 2},
}
OVERFIT_GAP = 0.20
#: The share of its trees and the number of folds that a trial gets on each rung of a search; the last has all.
RUNGS = [(0.1, 2), (0.4, 3), (1.0, None)]


class Trial(NamedTuple):
    """One set of parameters and what cross-validation found on the last rung that it reached."""

    model: str
    stage: str
    trial: int
    params: str
    cv_train_f2: float
    cv_val_f2: float
    gap: float
    objective: float
    cv_val_sd: float
    rung: int
    trees: int | None
    folds: int


def after_recovery(best: tuple, recovery: list, limit: float = OVERFIT_GAP) -> tuple:
    """The model's best trial after re-tuning: the best recovery trial (by objective, then earliest) replaces
    it only if its gap is within ``limit`` and its objective is higher. Trials are
    ``(model, stage, trial, params, cv_train_f2, cv_val_f2, gap, objective)``."""
    if not recovery:
        return best
    top = max(recovery, key=lambda x: (x[7], -x[2]))
    return top if abs(top[6]) <= limit and top[7] > best[7] else best


def search_models(train: DataFrame, n_trials: int, k: int, max_gap: float = 0.10, seed: int = 42,
                  spaces: tuple[dict, dict] = (SEARCH_SPACE, RECOVERY_SPACE)) -> tuple[list[Trial], dict[str, Trial]]:
    """All trials of a seeded random search by cross-validation on ``train``, and each model's best one, re-tuned if it overfits.

    Every trial of a model starts with a tenth of its trees on two folds. The
    best third go on with more of both, and the best third of those are judged
    in full; only they can win. ``spaces`` are those of the search and of the
    re-tuning. Each model's usual settings are judged in full as well.
    """
    spark = train.sparkSession
    data = trials.sample(splits.kfold_assign(train, "hit", "id", k), MODEL_FEATURES)
    rng = random.Random(seed)

    def judged(stage: str, entered: list[tuple[str, int, dict]], rung: int) -> list[Trial]:
        share, folds = RUNGS[rung]
        folds = min(folds or k, k)
        numbered = [(i, m, _with_fewer_trees(params, share)) for i, (m, _, params) in enumerate(entered)]
        counts = trials.fold_counts(spark, data, numbered, folds)
        f2 = metrics.threshold_metrics(counts).groupBy("trial", "part").agg(F.avg("f2").alias("f2"), F.stddev_pop("f2").alias("sd"))
        found = {(r["trial"], r["part"]): r for r in f2.collect()}
        out = []
        for i, m, fitted in numbered:
            on_train, on_val = found[i, "train"]["f2"], found[i, "val"]["f2"]
            gap = on_train - on_val
            out.append(Trial(m, stage, entered[i][1], json_dumps(entered[i][2]), on_train, on_val, gap, on_val - 4 * max(0.0, abs(gap) - max_gap),
                             found[i, "val"]["sd"], rung + 1, fitted.get("numTrees") or fitted.get("maxIter"), folds))
        return out

    def run(stage: str, names: list[str], space: dict) -> list[Trial]:
        entered = [(m, t, space[m](rng)) for m in names for t in range(n_trials)]
        last: dict[tuple[str, int], Trial] = {}
        for rung in range(len(RUNGS)):
            results = judged(stage, entered, rung) if entered else []
            last |= {(x.model, x.trial): x for x in results}
            if rung < len(RUNGS) - 1:
                kept = {(x.model, x.trial) for m in names for x in _best_first([x for x in results if x.model == m])[: -(-n_trials // 3 ** (rung + 1))]}
                entered = [e for e in entered if e[:2] in kept]
        return list(last.values())

    rows = judged("usual", [(m, 0, dict(SETTINGS[m])) for m in CANDIDATES], len(RUNGS) - 1) + run("search", CANDIDATES, spaces[0])

    def best_of(stage: str, m: str, among: list[Trial]) -> list[Trial]:
        return _best_first([x for x in among if (x.stage, x.model, x.rung) == (stage, m, len(RUNGS))])

    best = {m: best_of("search", m, rows)[0] for m in CANDIDATES}
    overfit = [m for m in CANDIDATES if abs(best[m].gap) > OVERFIT_GAP]
    rows += run("recovery", overfit, spaces[1])
    for m in overfit:
        best[m] = after_recovery(best[m], best_of("recovery", m, rows))
    return rows, best


def _best_first(found: list[Trial]) -> list[Trial]:
    return sorted(found, key=lambda x: (-x.objective, x.trial))


def _with_fewer_trees(params: dict, share: float) -> dict:
    return {name: max(1, round(value * share)) if name in ("numTrees", "maxIter") else value for name, value in params.items()}


def tune_models(spark: SparkSession, root: str, n_trials: int = 50, k: int = 5, max_gap: float = 0.10, seed: int = 42,
                spaces: tuple[dict, dict] = (SEARCH_SPACE, RECOVERY_SPACE)) -> DataFrame:
    """Seeded random search per model; objective = CV F2 - 4 max(0, |train - val| - max_gap).

    Returns every trial with its objective, how far it went (``rung``,
    ``trees``, ``folds``) and ``stage``: 'usual' for a model's settings without
    a search, 'search', or 'recovery'. A model whose best search trial overfits
    (gap above 0.20) is re-tuned in a narrower space; the best recovery trial
    replaces the model's best only if its gap is within 0.20 and its objective
    is higher. Per model the best trial is marked, with its gain in CV F2 over
    the usual settings; ``within_noise`` tells that the gain is below their
    deviation over the folds. The winner among the bests that don't overfit is
    marked, fitted to all training films and kept for later jobs.
    """
    frame = model_frame(spark, root)
    train = frame.where(F.col("split") == "train")
    rows, best = search_models(train, n_trials, k, max_gap, seed, spaces)
    usual = {x.model: x for x in rows if x.stage == "usual"}
    healthy = [x for x in best.values() if abs(x.gap) <= OVERFIT_GAP]
    winner = max(healthy, key=lambda x: (x.objective, x.model)) if healthy else None
    if winner:
        fit_bases(train, {winner.model: json.loads(winner.params)}, [winner.model])

    def marks(x: Trial) -> tuple:
        if x is not best[x.model]:
            return False, None, None, False
        gain = x.cv_val_f2 - usual[x.model].cv_val_f2
        return True, gain, gain < usual[x.model].cv_val_sd, x is winner

    return spark.createDataFrame(
        [(*x, abs(x.gap) > OVERFIT_GAP, *marks(x)) for x in rows],
        "model string, stage string, trial int, params string, cv_train_f2 double, cv_val_f2 double, gap double, objective double, "
        "cv_val_sd double, rung int, trees int, folds int, overfit boolean, best_for_model boolean, gain double, within_noise boolean, winner boolean")


def json_dumps(obj) -> str:
    return json.dumps(obj, sort_keys=True)


# ---- walk-forward validation -----------------------------------------------

def walk_forward_cv(spark: SparkSession, root: str, pivot_year: int = 2010) -> DataFrame:
    """Per eligible walk-forward fold: train and validation F2 of a logistic fit and their gap, plus a diagnosis.

    Drift when the mean gap of folds validating after ``pivot_year`` exceeds
    that of earlier folds by 0.05; else a steady overfit when the gap's
    sample deviation is below 0.05; else noisy.
    """
    frame = model_frame(spark, root).withColumn("year", F.col("release_year"))
    found = splits.walk_forward_folds(frame).checkpoint()
    folds = found.collect()
    if not folds:
        return spark.createDataFrame([], "train_period string, val_period string, val_end int, n_train long, n_val long, "
                                         "hit_rate_val double, f2_train double, f2_val double, gap double, verdict string")
    m = rolling.rolling_f2(frame, found, MODEL_FEATURES, SETTINGS["logistic"]["C"], ["runtime"], weight=models.WEIGHT)
    info = spark.createDataFrame([(fo["fold"], fo["train_period"], fo["val_period"], fo["val_end"], fo["n_train"], fo["n_val"], fo["hit_rate_val"]) for fo in folds],
                                 "fold int, train_period string, val_period string, val_end int, n_train long, n_val long, hit_rate_val double")
    per = info.join(m, "fold").withColumn("gap", F.col("f2_train") - F.col("f2_val"))
    diag = per.agg(
        F.avg(F.when(F.col("val_end") > pivot_year, F.col("gap"))).alias("_late"),
        F.avg(F.when(F.col("val_end") <= pivot_year, F.col("gap"))).alias("_early"),
        F.stddev_samp("gap").alias("_sd"),
    )
    verdict = diag.select(
        F.when(F.col("_late") > F.col("_early") + 0.05, "drift").when(F.coalesce(F.col("_sd"), F.lit(0.0)) < 0.05, "steady_overfit").otherwise("noisy")
    ).scalar()
    return per.drop("fold").withColumn("verdict", verdict)


# ---- ensembles and comparisons ----------------------------------------------

def fit_bases(rows: DataFrame, params: dict | None = None, names=CANDIDATES) -> dict:
    """Every named candidate fitted on ``rows``, with ``params`` by model name; fits that an earlier job made are loaded."""
    params = params or {}

    def fit(name: str):
        settings = {"model": name, **SETTINGS[name], **params.get(name, {})}
        return models.fitted_once(rows, MODEL_FEATURES, settings, lambda some: candidate(name, some, params.get(name)))

    with ThreadPoolExecutor(max_workers=models.FIT_THREADS) as pool:
        return dict(zip(names, pool.map(fit, names)))


def stacked(train: DataFrame, bases: dict, k: int = 5, params: dict | None = None) -> ensembles.Ensemble:
    """``bases``, fitted on all of ``train``, under a meta-model that learned from out-of-fold scores of models like them."""
    held_out = fold_scores(train, k, params).where("part = 'val'")
    table = held_out.groupBy("id", "hit").pivot("model", CANDIDATES).agg(F.first("score"))
    table = table.withColumnsRenamed({m: ensembles.score_column(m) for m in CANDIDATES}).checkpoint()
    return ensembles.Ensemble(bases, meta=ensembles.fit_meta(table, CANDIDATES))


def blended(train: DataFrame, params: dict | None = None) -> ensembles.Ensemble:
    """Candidates fitted on a stratified 80% of ``train``, under a meta-model that learned from their scores of the rest."""
    parts = splits.stratified_split(train.drop("split"), test=0.2, val=0.0).checkpoint()
    bases = fit_bases(parts.where("split = 'train'"), params)
    table = ensembles.base_scores(bases, parts.where("split = 'test'")).checkpoint()
    return ensembles.Ensemble(bases, meta=ensembles.fit_meta(table, CANDIDATES))


def fit_ensembles(train: DataFrame, k: int = 5, params: dict | None = None) -> tuple[dict, ensembles.Ensemble, ensembles.Ensemble]:
    """The candidates fitted on ``train``, and their stacking and blending; fits that don't need each other run side by side."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        blending = pool.submit(blended, train, params)
        bases = fit_bases(train, params)
        return bases, stacked(train, bases, k, params), blending.result()


def ensemble_scores(spark: SparkSession, root: str, k: int = 5, top: int = 2, params: dict | None = None) -> tuple[DataFrame, list]:
    """Scores of every film by each base model, a validation-F2-weighted soft vote of the top ``top``, stacking
    and blending, as one long table ``(id, hit, split, score, ensemble)``; also the vote's members."""
    frame = model_frame(spark, root)
    train = frame.where(F.col("split") == "train")
    bases, stacking, blending = fit_ensembles(train, k, params)
    columns = [ensembles.score_column(m) for m in CANDIDATES]
    table = ensembles.base_scores(bases, frame).select("id", "hit", "split", *columns).checkpoint()
    long = table.unpivot(["id", "hit", "split"], columns, "ensemble", "score").withColumn(
        "ensemble", F.regexp_replace("ensemble", "^score_", ""))
    val_f2 = {r["ensemble"]: r["f2"] for r in metrics.binary_metrics(long.where("split = 'val'"), groups=["ensemble"]).collect()}
    chosen = sorted(val_f2, key=lambda m: (-val_f2[m], m))[:top]
    vote = ensembles.Ensemble(bases, {m: val_f2[m] for m in chosen} or {m: 1.0 for m in CANDIDATES})
    joined = {"soft_vote": vote.join(table), "stacking": stacking.join(table), "blending": blending.score(frame)}
    for name, scored in joined.items():
        long = long.unionByName(scored.select("id", "hit", "split", F.lit(name).alias("ensemble"), "score"))
    return long, chosen


def ensemble_models(spark: SparkSession, root: str, k: int = 5, top: int = 2, params: dict | None = None) -> DataFrame:
    """Test metrics of each base model, a validation-F2-weighted soft vote of the top two, stacking and blending."""
    allrows, chosen = ensemble_scores(spark, root, k, top, params)
    test = allrows.where(F.col("split") == "test")
    out = metrics.binary_metrics(test, groups=["ensemble"]).select("ensemble", "f2", "avg_precision", "roc_auc", "precision", "recall")
    return out.withColumn("vote_members", F.lit(",".join(chosen)))


def ci_leaderboard(spark: SparkSession, root: str, n_boot: int = 1000, seed: int = 42, params: dict | None = None) -> DataFrame:
    """Test F2 with a class-stratified percentile bootstrap interval for every single model and ensemble.

    Sorted by point F2 (then name). ``differs_from_best`` marks models whose
    interval lies wholly below the best model's interval; overlapping
    intervals mean the data cannot tell the two apart.
    """
    from pyspark.sql import Window
    allrows, _ = ensemble_scores(spark, root, params=params)
    test = allrows.where(F.col("split") == "test").checkpoint()
    ci = metrics.bootstrap_ci(test, n_boot=n_boot, seed=seed, groups=["ensemble"]).where(F.col("metric") == "f2")
    ranked = ci.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("point"), "ensemble")).cast("int"))
    ranked = ranked.checkpoint()
    best = ranked.where(F.col("rank") == 1).select("ensemble", "ci_low").first()
    return ranked.select(
        "rank", "ensemble", F.col("point").alias("f2"), "ci_low", "ci_high", "ci_width",
        F.lit(best["ensemble"] if best else None).cast("string").alias("best"),
        (F.col("ci_high") < F.lit(best["ci_low"] if best else None).cast("double")).alias("differs_from_best"),
    ).orderBy("rank")


def error_jaccard(spark: SparkSession, root: str, threshold: float = 0.60, params: dict | None = None) -> DataFrame:
    """Overlap (intersection over union) of misclassified test films between the best model and each other model."""
    frame = model_frame(spark, root)
    table = ensembles.base_scores(fit_bases(frame.where(F.col("split") == "train"), params), frame)
    long = table.unpivot(["id", "hit", "split"], [f"score_{m}" for m in CANDIDATES], "model", "score").withColumn(
        "model", F.regexp_replace("model", "^score_", ""))
    val = metrics.binary_metrics(long.where("split = 'val'"), groups=["model"])
    best = val.select(F.max_by("model", F.struct("f2", F.col("model")))).scalar()
    wrong = long.where("split = 'test'").withColumn("wrong", ((F.col("score") >= 0.5).cast("int") != F.col("hit")))
    b = wrong.where(F.col("model") == best).select("id", F.col("wrong").alias("_bw"))
    pairs = wrong.join(b, "id").groupBy("model").agg(
        F.count_if(F.col("wrong") & F.col("_bw")).alias("both"), F.count_if(F.col("wrong") | F.col("_bw")).alias("either"))
    jac = F.when(F.col("either") == 0, F.lit(0.0)).otherwise(F.col("both") / F.col("either"))
    return pairs.where(F.col("model") != best).select(
        best.alias("best_model"), "model", F.col("both").cast("long"), F.col("either").cast("long"), jac.alias("jaccard"),
        (jac < threshold).alias("ensemble_candidate"))


def feature_experiments(spark: SparkSession, root: str, min_change: float = SIGNIFICANT_CHANGE) -> DataFrame:
    """Logistic refits without the actor history, with recency weights and under a 2x-return label.

    Each variant tunes its own best-F1 threshold on validation films; the
    change in test F2 against the base fit is 'better', 'worse' or 'noise'
    (below ``min_change`` in absolute value).
    """
    frame = model_frame(spark, root).withColumn("year", F.col("release_year"))
    films = analysis_jobs._usable(spark, root).select("id", (F.col("revenue") >= 2 * F.col("budget")).cast("int").alias("hit_roi_2x"))
    frame = frame.join(films, "id", "left")
    train = frame.where(F.col("split") == "train")
    lo, hi = train.select(F.min("year")).scalar(), train.select(F.max("year")).scalar()
    t = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("year") - lo) / (hi - lo))
    mean_lin = train.select(F.avg(t + 0.1)).scalar()
    mean_exp = train.select(F.avg(F.exp(3 * t))).scalar()
    relabelled = frame.withColumn("hit", F.coalesce("hit_roi_2x", F.lit(0))).drop(models.WEIGHT)
    variants = {
        "base": (MODEL_FEATURES, frame),
        "drop_actor_hist_roi": ([f for f in MODEL_FEATURES if f != "actor_hist_roi"], frame),
        "recency_linear": (MODEL_FEATURES, frame.withColumn(models.WEIGHT, F.col(models.WEIGHT) * (t + 0.1) / mean_lin)),
        "recency_exp": (MODEL_FEATURES, frame.withColumn(models.WEIGHT, F.col(models.WEIGHT) * F.exp(3 * t) / mean_exp)),
        "label_roi_2x": (MODEL_FEATURES, models.with_balanced_weights(relabelled, relabelled.where(F.col("split") == "train"))),
    }
    fitted = models.fit_many({
        name: (lambda f=f, d=d: (models.logistic_estimator(d.where("split = 'train'"), f, 0.1, impute=["runtime"]), d.where("split = 'train'")))
        for name, (f, d) in variants.items()
    })
    rows = []
    for name, (f, d) in variants.items():
        scored = models.score(fitted[name], d)
        thr = float(metrics.best_threshold(scored.where("split = 'val'")).first()["threshold"])
        m = metrics.binary_metrics(scored.where("split = 'test'"), threshold=thr).first()
        rows.append((name, thr, float(m["f2"]), float(m["avg_precision"] or 0.0), float(m["roc_auc"] or 0.0)))
    df = spark.createDataFrame(rows, "variant string, threshold double, test_f2 double, test_avg_precision double, test_roc_auc double")
    base_f2 = [r[2] for r in rows if r[0] == "base"][0]
    delta = F.col("test_f2") - F.lit(base_f2)
    return df.withColumn("delta_f2", delta).withColumn(
        "verdict", F.when(F.abs(delta) < min_change, "noise").when(delta > 0, "better").otherwise("worse"))


# ---- tree attributions and the feature-set audit ---------------------------

def tree_attribution(spark: SparkSession, root: str, preset: str = "final_b") -> DataFrame:
    """Per film and feature: the exact Shapley attribution (log-odds) of the boosted trees, for every usable film.

    The booster is fitted on the training years as in ``train_boosted``;
    every film of the feature table, in every split, is explained. Each
    row also carries the model's base value and the film's log-odds, which
    equal the base value plus the film's attributions.
    """
    frame, model = fit_boosted(spark, root, preset)
    return attribution.attribution_table(spark, model, frame, ["id", "split", "hit"], MODEL_FEATURES)


def feature_set_audit(spark: SparkSession, root: str) -> DataFrame:
    """Features of every logged test run and of the logistic model against the champion that each met."""
    current = attribution_summary(spark, root).select("feature", "mean_abs", "mean_hit", "mean_non_hit")
    return runlog.feature_set_audit(read_table(spark, root, "runs"), read_table(spark, root, "run_features"), current)


# ---- a multi-class model: revenue tiers -------------------------------------

# Revenue tiers in 2010 money: under 25 million, 25 to 100 million, and at
# least 100 million (the hit threshold).
REVENUE_TIERS = ["low", "mid", "high"]
TIER_EDGES = [25_000_000, 100_000_000]


def multiclass_metrics(spark: SparkSession, root: str, c: float = 0.1) -> DataFrame:
    """Macro precision, recall, F1, accuracy and weighted one-vs-rest ROC-AUC of a revenue-tier model, per split.

    A multinomial L2 logistic regression over the 26 standardised features
    is fitted on the training years and evaluated on every split.
    """
    from pyspark.ml.functions import vector_to_array
    revenue = analysis_jobs._usable(spark, root).select("id", "revenue_adjusted")
    tier = (F.when(F.col("revenue_adjusted") < TIER_EDGES[0], 0).when(F.col("revenue_adjusted") < TIER_EDGES[1], 1)
            .otherwise(2).cast("double"))
    frame = model_frame(spark, root).join(revenue, "id", "left").withColumn("_tier", tier).checkpoint()
    train = frame.where(F.col("split") == "train")
    state = models.fit_preprocessing(train, MODEL_FEATURES, ["runtime"])
    n = train.count()
    lr = LogisticRegression(featuresCol="_features", labelCol="_tier", family="multinomial", regParam=1.0 / (c * max(n, 1)),
                            standardization=False, maxIter=300, probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred")
    pipe = Pipeline(stages=[
        models.preprocessing_stage(state),
        VectorAssembler(inputCols=[models.prepared_name(f) for f in MODEL_FEATURES], outputCol="_features", handleInvalid="keep"),
        lr,
    ]).fit(train)
    probs = vector_to_array("_prob")
    scored = pipe.transform(frame).select(
        "split", F.element_at(F.array(*[F.lit(t) for t in REVENUE_TIERS]), F.col("_tier").cast("int") + 1).alias("tier"),
        *[F.coalesce(F.try_element_at(probs, F.lit(i + 1)), F.lit(0.0)).alias(f"p_{t}") for i, t in enumerate(REVENUE_TIERS)])
    return metrics.multiclass_metrics(scored, "tier", REVENUE_TIERS, [f"p_{t}" for t in REVENUE_TIERS], ["split"])
