"""The logistic hit model on scoring requests: reasons for each forecast, and what drift is measured against."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import drift, models, stats
from marquee.plans import base, model_jobs, pipelines, serving_jobs
from marquee.plans.model_jobs import LOGISTIC_FEATURES

REASONS = 3
PROBABILITY = "probability"


def forecast_reasons(spark: SparkSession, root: str) -> DataFrame:
    """The hit probability of every accepted request and the three features that move it most, strongest first.

    A feature moves the log-odds by its coefficient times its scaled value,
    which is 0 for the mean of the training films.
    """
    _, model = model_jobs.fit_logistic(spark, root)
    features = pipelines.request_columns(serving_jobs.accepted_requests(spark, root), base.yearly_index(spark, root))
    scaled = model.stages[0].transform(models.score(model, features, PROBABILITY))
    moved = F.array(*(
        F.struct((-F.abs(F.lit(w) * x)).alias("order"), F.lit(f).alias("feature"), (F.lit(w) * x).alias("attribution"))
        for f, w in models.logistic_coefficients(model, LOGISTIC_FEATURES) if f != "intercept"
        for x in [F.col(models.quoted(models.prepared_name(f)))]))
    strongest = scaled.select("request_id", PROBABILITY, F.posexplode(F.slice(F.array_sort(moved), 1, REASONS)).alias("place", "reason"))
    return strongest.select("request_id", (F.col("place") + 1).alias("rank"), "reason.feature", "reason.attribution", PROBABILITY)


def drift_sources(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The fitted model, a histogram of each feature and of the hit probability over training films, and each feature's importance.

    A feature matters as much as its ranks agree with those of the
    probability, relative to the feature where they agree most.
    """
    films, model = model_jobs.fit_logistic(spark, root)
    train = films.where(F.col("split") == "train")
    runtime = models.fit_preprocessing(train, ["runtime"], ["runtime"], scale=False)["medians"]["runtime"]
    scored = models.score(model, train, PROBABILITY).withColumn("runtime", F.coalesce("runtime", F.lit(runtime))).checkpoint()
    rho = stats.spearman_with(scored, "id", LOGISTIC_FEATURES, PROBABILITY)
    top = rho.select(F.max(F.abs("rho"))).scalar()
    importance = rho.select("feature", F.coalesce(F.try_divide(F.abs("rho"), top), F.lit(0.0)).alias("importance"))
    return model, drift.value_counts(scored, [*LOGISTIC_FEATURES, PROBABILITY]).checkpoint(), importance.checkpoint()
