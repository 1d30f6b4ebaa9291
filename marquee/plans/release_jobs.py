"""Jobs that decide about the hit model: which candidate to release, and which features it can do without."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import metrics, models, rolling, runlog, splits
from marquee.operators.ensembles import Ensemble
from marquee.plans import analysis_jobs, features, model_jobs
from marquee.plans.model_jobs import CANDIDATES, LOGISTIC_FEATURES, MODEL_FEATURES, RECOVERY_SPACE, SEARCH_SPACE, SIGNIFICANT_CHANGE
from marquee.session import output_path
from marquee.sources.tables import read_table

NO_FEATURE = "none"


def release_candidates(train: DataFrame, n_trials: int = 50, k: int = 5, seed: int = 42,
                       spaces: tuple[dict, dict] = (SEARCH_SPACE, RECOVERY_SPACE)) -> dict[str, Ensemble]:
    """The best tuned model, votes of the best two and three weighted by cross-validated F2, stacking and blending.

    Everything is tuned, weighted and fitted on ``train`` alone.
    """
    _, best = model_jobs.search_models(train, n_trials, k, seed=seed, spaces=spaces)
    params = {m: json.loads(best[m][3]) for m in CANDIDATES}
    f2 = {m: best[m][5] for m in CANDIDATES}
    order = sorted(CANDIDATES, key=lambda m: (-f2[m], m))
    bases, stacking, blending = model_jobs.fit_ensembles(train, k, params)

    def vote(n: int) -> Ensemble:
        return Ensemble({m: bases[m] for m in order[:n]}, {m: f2[m] for m in order[:n]})

    return {
        "best_single": vote(1), "voting_top2": vote(2), "voting_top3": vote(3),
        "stacking": stacking, "blending": blending,
    }


def champion_f2(runs: DataFrame) -> float:
    """Test F2 of the run that the log promoted last, 0 if it promoted none."""
    promoted = runlog.champion_history(runs).where("decision = 'promoted'").select("run_id")
    last = runs.join(promoted, "run_id", "left_semi").agg(F.max_by("test_f2", F.struct("start_time", "run_id"))).first()[0]
    return float(last or 0.0)


def _f2(scores: DataFrame) -> dict[str, float]:
    return {r["model"]: float(r["f2"]) for r in metrics.binary_metrics(scores, groups=["model"]).collect()}


def model_release(spark: SparkSession, root: str, n_trials: int = 50, k: int = 5, seed: int = 42,
                  out: str | None = None, spaces: tuple[dict, dict] = (SEARCH_SPACE, RECOVERY_SPACE)) -> DataFrame:
    """Fit the candidates, choose one on validation films, test it, and promote it if it beats the logged champion.

    Only the chosen model ever scores test films, as loaded back from where it
    was saved. ``out`` (a new folder if not given) receives ``model``,
    ``validation_scores``, ``test_scores``, ``run`` (a record in the run log's
    columns, with the decision) and ``run_features``; the run log stays as it is.
    """
    out = out or output_path(spark, "model_release")
    spark.createDataFrame([(root,)], "tables string").coalesce(1).write.json(f"{out}/started")  # fails if the folder was used before
    frame = model_jobs.model_frame(spark, root)
    candidates = release_candidates(frame.where(F.col("split") == "train"), n_trials, k, seed, spaces)

    def write_scores(scored: dict[str, DataFrame], name: str) -> dict[str, float]:
        for model, rows in scored.items():
            columns = rows.select("id", "hit", F.lit(model).alias("model"), "score")
            columns.write.mode("append").parquet(f"{out}/{name}")
        return _f2(spark.read.parquet(f"{out}/{name}"))

    validation = frame.where(F.col("split") == "val")
    val_f2 = write_scores({name: c.score(validation) for name, c in candidates.items()}, "validation_scores")
    ranked = sorted(candidates, key=lambda name: (-val_f2.get(name, 0.0), name))
    chosen = ranked[0]
    candidates[chosen].save(spark, f"{out}/model", features.FEATURE_VERSION, MODEL_FEATURES)
    saved = Ensemble.load(spark, f"{out}/model")
    test_f2 = write_scores({chosen: saved.score(frame.where(F.col("split") == "test"))}, "test_scores").get(chosen, 0.0)

    runs = read_table(spark, root, "runs")
    before = champion_f2(runs)
    decision = "promoted" if test_f2 > before else "staged"
    run_id = uuid.uuid4().hex
    record = spark.createDataFrame(
        [(run_id, "FINISHED", "test_evaluation", "test", chosen, features.FEATURE_VERSION, "val_based", val_f2.get(chosen, 0.0), test_f2, decision)],
        "run_id string, status string, run_type string, stage string, model_type string, feature_version string, "
        "selection_method string, val_f2 double, test_f2 double, decision string",
    ).withColumn("start_time", F.current_timestamp())
    runs.limit(0).unionByName(record, allowMissingColumns=True).write.parquet(f"{out}/run")
    spark.createDataFrame([(run_id, f) for f in MODEL_FEATURES], "run_id string, feature string").write.parquet(f"{out}/run_features")
    rows = [
        (name, val_f2.get(name, 0.0), i, name == chosen, test_f2 if name == chosen else None, before, decision if name == chosen else None)
        for i, name in enumerate(ranked, 1)
    ]
    return spark.createDataFrame(
        rows, "model string, val_f2 double, val_rank int, selected boolean, test_f2 double, champion_before double, decision string")


def feature_drop_test(spark: SparkSession, root: str, c: float = 0.1, min_change: float = SIGNIFICANT_CHANGE,
                      n_boot: int = 1000, seed: int = 42) -> DataFrame:
    """The logistic hit model without each of its features: test F2, its interval, and whether the feature can go.

    The row 'none' is the full model. Each fit takes its own threshold, the
    best F1 on validation films. A feature can be dropped if that changes test
    F2 by less than ``min_change``. All fits share the standardised features,
    and one pass over the films gives the scores of all of them.
    """
    films, full = model_jobs.fit_logistic(spark, root, c)
    train = films.where(F.col("split") == "train")
    state = models.fit_preprocessing(train, LOGISTIC_FEATURES, ["runtime"])
    without = {f: [other for other in LOGISTIC_FEATURES if other != f] for f in LOGISTIC_FEATURES}
    fitted = models.fit_many({
        f: (lambda kept=kept: (models.logistic_estimator(train, kept, c, state=state), train)) for f, kept in without.items()
    })
    fitted[NO_FEATURE], without[NO_FEATURE] = full, LOGISTIC_FEATURES

    def probability(name: str) -> Column:
        weights = dict(models.logistic_coefficients(fitted[name], without[name]))
        log_odds = F.lit(weights.pop("intercept"))
        for f, w in weights.items():
            log_odds = log_odds + F.lit(w) * F.col(models.quoted(models.prepared_name(f)))
        return F.struct(F.lit(name).alias("feature"), (1 / (1 + F.exp(-log_odds))).alias("score"))

    scores = models.preprocessing_stage(state).transform(films.where(F.col("split") != "train")).select(
        "split", "hit", F.inline(F.array(*map(probability, fitted))))
    chosen = metrics.best_threshold(scores.where(F.col("split") == "val"), groups=["feature"]).select("feature", "threshold")
    test = scores.where(F.col("split") == "test").join(F.broadcast(chosen), "feature")
    counts = metrics.threshold_metrics(metrics.confusion(test, threshold=F.col("threshold"), groups=["feature", "threshold"]))
    tested = counts.select("feature", "threshold", F.col("f2").alias("test_f2"), metrics.resampled_f2(n_boot=n_boot, seed=seed).alias("ci")).checkpoint()
    delta = F.col("test_f2") - tested.where(F.col("feature") == NO_FEATURE).select("test_f2").scalar()
    decision = F.when(F.col("feature") != NO_FEATURE, F.when(F.abs("delta") < min_change, "drop").otherwise("keep"))
    return tested.withColumn("delta", delta).select(
        "feature", "threshold", "test_f2", "delta", decision.alias("decision"),
        F.col("ci")[0].alias("ci_low"), F.col("ci")[1].alias("ci_high"))


HISTORY_FEATURES = ["director_film_count", "director_collab_count", "actor_hist_roi", "company_hist_roi", "monthly_franchise_density"]
KEYWORD_FEATURES = ["kw_independent_film", "kw_sequel"]
#: What each feature version adds to the one before it.
FEATURE_VERSIONS = {"base": LOGISTIC_FEATURES, "history": HISTORY_FEATURES, "full": KEYWORD_FEATURES}
CLEAR_GAIN = 0.07


def _compared(frame: DataFrame, fitted: dict, before: dict[str, str]) -> DataFrame:
    """Judge fitted models on validation and test films at the best-F1 threshold of the first one on validation films.

    One row ``(model, threshold, val, test)`` each, with the two splits'
    :func:`metrics.paired_f2` against the model that ``before`` names.
    """
    scored = frame.where(F.col("split") != "train")
    for name, model in fitted.items():
        scored = models.score(model, scored, f"score_{name}")
    scored = scored.select("split", "hit", *(f"score_{name}" for name in fitted)).checkpoint()
    first = next(iter(fitted))
    chosen = metrics.best_threshold(scored.where(F.col("split") == "val"), score=f"score_{first}").first()
    threshold = float(chosen["threshold"]) if chosen else 0.5
    each = F.inline(F.array(*(
        F.struct(F.lit(n).alias("model"), F.col(f"score_{n}").alias("score"), F.col(f"score_{before[n]}").alias("before")) for n in fitted)))
    pairs = scored.select("split", "hit", each).groupBy("model").agg(
        *(metrics.verdict_pairs(F.when(F.col("split") == s, F.col("score")), F.when(F.col("split") == s, F.col("before")), threshold).alias(s)
          for s in ("val", "test")))
    return pairs.select("model", F.lit(threshold).alias("threshold"), metrics.paired_f2("val").alias("val"), metrics.paired_f2("test").alias("test"))


def compare_feature_version(spark: SparkSession, root: str, c: float = 0.1, min_change: float = SIGNIFICANT_CHANGE) -> DataFrame:
    """The logistic hit model refitted on successive feature versions, each judged against the one before it.

    All versions use one threshold, the best F1 of the first on validation
    films. A step is 'better' or 'worse' if test F2 changes by ``min_change``,
    else 'noise'. The intervals resample test films, and that of the change
    judges both versions on the same draws.
    """
    frame = model_jobs.model_frame(spark, root)
    train = frame.where(F.col("split") == "train")
    columns: dict[str, list[str]] = {}
    before: dict[str, str] = {}
    for name, added in FEATURE_VERSIONS.items():
        last = next(reversed(columns), name)
        columns[name], before[name] = columns.get(last, []) + added, last
    state = models.fit_preprocessing(train, columns[name], ["runtime"])
    fitted = models.fit_many({
        v: (lambda f=f: (models.logistic_estimator(train, f, c, state=state), train)) for v, f in columns.items()})
    sizes = F.create_map(*(F.lit(x) for v, f in columns.items() for x in (v, len(f))))
    later = F.col("model") != next(iter(columns))
    delta = F.col("test.delta")
    decision = F.when(delta >= min_change, "better").when(delta <= -min_change, "worse").otherwise("noise")
    return _compared(frame, fitted, before).select(
        F.col("model").alias("version"), sizes[F.col("model")].alias("n_features"), "threshold",
        F.col("val.f2").alias("val_f2"), F.col("test.f2").alias("test_f2"),
        F.when(later, F.col("val.delta")).alias("delta_val"), F.when(later, delta).alias("delta_test"),
        F.col("test.low").alias("ci_low"), F.col("test.high").alias("ci_high"),
        F.when(later, F.col("test.delta_low")).alias("delta_low"), F.when(later, F.col("test.delta_high")).alias("delta_high"),
        F.when(later, decision).alias("decision"))


def weighting_experiment(spark: SparkSession, root: str, c: float = 0.1, min_gain: float = CLEAR_GAIN) -> DataFrame:
    """The logistic hit model refitted without and with two recency weights, and the weighting to use.

    A weighting is recommended only if it raises test F2 by ``min_gain``; all
    use the threshold chosen without weights. Films count in training by their
    class weight times their recency weight.
    """
    films = model_jobs.logistic_frame(spark, root)
    weights = analysis_jobs.recency_weights(spark, root)
    frame = films.join(weights, "id", "left").checkpoint()
    train = frame.where(F.col("split") == "train")
    state = models.fit_preprocessing(train, LOGISTIC_FEATURES, ["runtime"])
    modes = {"none": F.lit(1.0), "linear": F.col("w_linear"), "exponential": F.col("w_exp")}

    def build(weight: Column):
        rows = train.withColumn(models.WEIGHT, F.col(models.WEIGHT) * weight)
        return models.logistic_estimator(rows, LOGISTIC_FEATURES, c, state=state), rows

    fitted = models.fit_many({mode: (lambda w=w: build(w)) for mode, w in modes.items()})
    found = _compared(frame, fitted, dict.fromkeys(modes, "none")).checkpoint()
    best = found.where(F.col("test.delta") >= min_gain).select(F.max_by("model", F.struct("test.delta", "model"))).scalar()
    return found.select(
        F.col("model").alias("mode"), "threshold", F.col("val.f2").alias("val_f2"), F.col("test.f2").alias("test_f2"), F.col("test.delta").alias("delta"),
        F.col("test.low").alias("ci_low"), F.col("test.high").alias("ci_high"), (F.col("model") == F.coalesce(best, F.lit("none"))).alias("recommended"))


def gap_diagnosis(spark: SparkSession, root: str, c: float = 0.1, first_year: int = 1993, pivot_year: int = 2010, limit: float = 0.05) -> DataFrame:
    """Whether the logistic hit model drifts, overfits steadily or is noisy, from its gaps over walk-forward folds.

    The gap is F2 on a fold's training films minus that on its validation
    films. Median, scaling and class weights come from the training films of
    the fold. Each fold is written with its periods, sizes, F2 values and gap.
    """
    films = analysis_jobs.flagged(spark, root).select("id", "year", "hit", *LOGISTIC_FEATURES).checkpoint()
    folds = splits.walk_forward_folds(films).where(F.col("train_start") >= first_year).checkpoint()
    table = folds.select("fold", "train_period", "val_period", "val_end", "n_train", "n_val", "hit_rate_val")
    f2 = rolling.rolling_f2(films, folds, LOGISTIC_FEATURES, c, ["runtime"])
    path = output_path(spark, "gap_folds")
    table.join(f2, "fold").withColumn("gap", F.col("f2_train") - F.col("f2_val")).write.parquet(path)

    early = F.col("val_end") < pivot_year
    found = spark.read.parquet(path).agg(
        F.count("*").alias("n_folds"), F.avg("gap").alias("mean_gap"), F.stddev_samp("gap").alias("sd_gap"), F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"), F.nullif(F.corr("gap", "hit_rate_val"), F.lit(float("nan"))).alias("corr_hit_rate"),
        F.avg(F.when(early, F.col("gap"))).alias("early_gap"), F.avg(F.when(~early, F.col("gap"))).alias("late_gap"))
    verdict = F.when(F.col("late_gap") > F.col("early_gap") + limit, "drift").when(F.col("sd_gap") < limit, "steady").otherwise("noisy")
    return found.withColumn("verdict", F.when(F.col("n_folds") > 0, verdict))
