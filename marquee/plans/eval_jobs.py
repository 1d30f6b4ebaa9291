"""Evaluation jobs on the test split with a stand-in score.

The stand-in score is the audience rating scaled to [0, 1]
(``vote_average / 10``): a deterministic score every engine can compute, so
the metric machinery is checked independently of any model fit. The same
operators evaluate model scores in the model jobs.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numeric import log1p_col
from marquee.operators import encode, metrics
from marquee.plans import base
from marquee.session import output_path
from marquee.sources.tables import read_table


def scored_films(spark: SparkSession, root: str) -> DataFrame:
    """Usable films with split, hit and the stand-in ``score``."""
    return base.usable_labelled(spark, root).withColumn("score", F.col("vote_average") / 10.0)


def _test(spark: SparkSession, root: str) -> DataFrame:
    return scored_films(spark, root).where(F.col("split") == "test")


def binary_metrics(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    m = metrics.binary_metrics(_test(spark, root), threshold=threshold)
    return m.select("tp", "fp", "fn", "tn", "precision", "recall", "f1", "f2", "avg_precision", "roc_auc")


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pr_curve(_test(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve(_test(spark, root))


def _test_metrics_at(test: DataFrame, name: str, threshold) -> DataFrame:
    conf = metrics.threshold_metrics(metrics.confusion(test, threshold=threshold))
    return conf.select(F.lit(name).alias("threshold"), threshold.alias("value") if not isinstance(threshold, float) else F.lit(threshold).alias("value"),
                       "precision", "recall", "f1", "f2")


def optimal_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The validation score that maximises F1, and test metrics at it and at 0.5."""
    films = scored_films(spark, root)
    best = metrics.best_threshold(films.where(F.col("split") == "val"), beta=1.0).select("threshold").scalar()
    test = films.where(F.col("split") == "test")
    return _test_metrics_at(test, "best", best).unionByName(_test_metrics_at(test, "default", 0.5))


def calibration_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.calibration_report(scored_films(spark, root))


def bootstrap_ci(spark: SparkSession, root: str, n_boot: int = 1000, seed: int = 42) -> DataFrame:
    return metrics.bootstrap_ci(_test(spark, root), n_boot=n_boot, seed=seed)


def error_profile(spark: SparkSession, root: str) -> DataFrame:
    tagged = metrics.tag_errors(_test(spark, root))
    return metrics.error_profile(tagged, ["budget_adjusted", "runtime", "popularity"])


def error_slices(spark: SparkSession, root: str) -> DataFrame:
    """FP and FN counts and error rate per release year and per budget quartile of test films."""
    films = encode.quartile_column(scored_films(spark, root), "budget_adjusted")
    tagged = metrics.tag_errors(films.where(F.col("split") == "test"))
    arr = F.array(
        F.struct(F.lit("year").alias("kind"), F.col("year").cast("int").alias("value")),
        F.struct(F.lit("quartile").alias("kind"), F.col("quartile").cast("int").alias("value")),
    )
    long = tagged.select("tag", F.explode(arr).alias("_s")).select("_s.kind", "_s.value", "tag")
    out = long.groupBy("kind", "value").agg(
        F.count("*").alias("n"), F.count_if(F.col("tag") == "FP").alias("fp"), F.count_if(F.col("tag") == "FN").alias("fn")
    )
    return out.select("kind", "value", F.col("n").cast("long"), F.col("fp").cast("long"), F.col("fn").cast("long"),
                      ((F.col("fp") + F.col("fn")) / F.col("n")).alias("error_rate"))


def regression_metrics(spark: SparkSession, root: str, bins: int = 40) -> DataFrame:
    """Residuals of ln(1 + adjusted revenue) against ln(1 + adjusted budget) on test films."""
    test = _test(spark, root).select(log1p_col("revenue_adjusted").alias("y"), log1p_col("budget_adjusted").alias("yhat"))
    return metrics.regression_metrics(test, "y", "yhat", bins)


def isotonic_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Isotonic map from score to hit probability fitted on validation films.

    Returns the calibrated value of every distinct validation score. The
    threshold is retuned on the calibrated validation scores and the test
    metrics before and after calibration are written as a side table.
    """
    films = scored_films(spark, root)
    val = films.where(F.col("split") == "val")
    assembler = VectorAssembler(inputCols=["score"], outputCol="_x")
    model = IsotonicRegression(featuresCol="_x", labelCol="hit", predictionCol="calibrated", isotonic=True).fit(
        assembler.transform(val.withColumn("hit", F.col("hit").cast("double")))
    )

    def calibrate(df: DataFrame) -> DataFrame:
        out = model.transform(assembler.transform(df)).drop("_x")
        return out.withColumn("calibrated", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)))

    cal_val = calibrate(val)
    # The tuned thresholds are fitted state: one number each.
    best_raw = float(metrics.best_threshold(val).first()["threshold"])
    best_cal = float(metrics.best_threshold(cal_val, score="calibrated").first()["threshold"])
    test = calibrate(films.where(F.col("split") == "test"))
    before = metrics.threshold_metrics(metrics.confusion(test, threshold=best_raw)).select(
        F.lit("raw").alias("scores"), "precision", "recall", "f1", "f2")
    after = metrics.threshold_metrics(metrics.confusion(test, score="calibrated", threshold=best_cal)).select(
        F.lit("calibrated").alias("scores"), "precision", "recall", "f1", "f2")
    before.unionByName(after).write.mode("overwrite").parquet(output_path(spark, "isotonic_test_change"))
    return cal_val.groupBy("score").agg(F.first("calibrated").alias("calibrated"))


def classification_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Confusion matrix rows, per-class precision, recall, F1 and support, accuracy and averages on test films."""
    return metrics.classification_report(_test(spark, root), threshold=threshold)


def split_comparison(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Threshold metrics and areas of the score on train, validation and test films side by side, with gaps."""
    return metrics.split_comparison(scored_films(spark, root), threshold=threshold)


def multilabel_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 of the predicted genre sets of each model version, averaged over the catalogue's films."""
    films = base.catalogue(spark, root).select(F.col("id").alias("movie_id"), F.col("genres").alias("actual"))
    predicted = read_table(spark, root, "genre_predictions").dropDuplicates(["movie_id", "model_version"])
    found = metrics.multilabel_metrics(predicted.join(films, "movie_id"), "actual", "genres", ["model_version"])
    return found.select("model_version", F.col("n").alias("n_films"), "precision", "recall", "f1")
