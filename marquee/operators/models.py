"""MLlib model fitting, scoring and persistence.

Every fit is a distributed MLlib fit; the Spark driver only loops over
candidates (folds, trials, models), submitting independent fits from a small
thread pool. Fitted preprocessing (train medians, means and population
deviations) is baked into a ``SQLTransformer`` stage, so a saved pipeline
scores raw feature records exactly as it was trained.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import metrics
from marquee.session import work_dir

LABEL = "hit"
WEIGHT = "_weight"
FIT_THREADS = 4
#: A fit has hundreds of short jobs; more tasks than the rows need would only slow them down.
ROWS_PER_TASK = 50_000

# Booster presets: the depth-3 pair that formed the final ensemble, and a
# small preset for quick experiments.
BOOSTED_PRESETS = {
    "final_a": {"maxIter": 999, "stepSize": 0.02979, "maxDepth": 3},
    "final_b": {"maxIter": 605, "stepSize": 0.0218, "maxDepth": 3},
    "quick": {"maxIter": 20, "stepSize": 0.1, "maxDepth": 3},
}
FOREST_PRESETS = {
    "baseline": {"numTrees": 300, "maxDepth": 10, "minInstancesPerNode": 10},
    "quick": {"numTrees": 40, "maxDepth": 8, "minInstancesPerNode": 10},
}


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fit_preprocessing(train: DataFrame, features: Sequence[str], impute: Sequence[str] = (), scale: bool = True) -> dict:
    """Train medians of ``impute`` columns, then means and population deviations of every feature.

    One aggregation each; the result is small fitted state (two numbers per feature).
    """
    medians = {}
    if impute:
        row = train.agg(*[F.median(c).alias(c) for c in impute]).first()
        medians = {c: float(row[c]) if row[c] is not None else 0.0 for c in impute}
    filled = train.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in medians.items()})
    means, sds = {}, {}
    if scale:
        row = filled.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                         *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).first()
        for i, c in enumerate(features):
            means[c] = float(row[f"m{i}"] or 0.0)
            sd = float(row[f"s{i}"] or 0.0)
            sds[c] = sd if sd != 0 else 1.0
    return {"features": list(features), "medians": medians, "means": means, "sds": sds}


def prepared_name(feature: str) -> str:
    return f"{feature}__x"


def preprocessing_stage(state: Mapping) -> SQLTransformer:
    """Imputes with the train medians and standardises with train moments, as SQL over ``__THIS__``."""
    exprs = []
    for c in state["features"]:
        x = f"CAST({quoted(c)} AS DOUBLE)"
        if c in state["medians"]:
            x = f"coalesce({x}, {state['medians'][c]!r})"
        if state["means"]:
            x = f"(({x}) - {state['means'][c]!r}) / {state['sds'][c]!r}"
        exprs.append(f"{x} AS {quoted(prepared_name(c))}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def with_balanced_weights(df: DataFrame, train: DataFrame, label: str = LABEL, out: str = WEIGHT) -> DataFrame:
    """Adds the balanced class weight N / (classes * class size) fitted on ``train`` (two-row table, broadcast)."""
    counts = train.groupBy(label).agg(F.count("*").alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    classes = counts.select(F.count("*")).scalar()
    weights = counts.select(label, (total / (classes * F.col("_n"))).alias(out))
    return df.join(F.broadcast(weights), label, "left").withColumn(out, F.coalesce(F.col(out), F.lit(1.0)))


def with_positive_weight(df: DataFrame, train: DataFrame, label: str = LABEL, out: str = WEIGHT) -> DataFrame:
    """Weights positives by negatives / positives of ``train`` and negatives by 1."""
    ratio = train.select(F.try_divide(F.count_if(F.col(label) == 0).cast("double"), F.count_if(F.col(label) == 1))).scalar()
    return df.withColumn(out, F.when(F.col(label) == 1, F.coalesce(ratio, F.lit(1.0))).otherwise(F.lit(1.0)))


def logistic_estimator(train: DataFrame, features: Sequence[str], c: float = 0.1, impute: Sequence[str] = (),
                       weight: str = WEIGHT, scale: bool = True, state: Mapping | None = None) -> Pipeline:
    """L2 logistic regression minimising C * sum w logloss + 1/2 |beta|^2 (intercept free).

    ``state`` is preprocessing already fitted on ``train``, for these features or more.

    MLlib averages the weighted loss, so the objective above corresponds to
    ``regParam = 1 / (C * sum w)`` without MLlib's own standardisation.
    """
    state = state or fit_preprocessing(train, features, impute, scale)
    sum_w = train.select(F.sum(weight)).first()[0] if weight in train.columns else train.count()
    lr = LogisticRegression(
        featuresCol="_features", labelCol=LABEL, weightCol=weight if weight in train.columns else None,
        regParam=1.0 / (c * float(sum_w)), elasticNetParam=0.0, standardization=False, fitIntercept=True,
        maxIter=500, tol=1e-10, probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred",
    )
    return Pipeline(stages=[
        preprocessing_stage(state),
        VectorAssembler(inputCols=[prepared_name(f) for f in features], outputCol="_features", handleInvalid="keep"),
        lr,
    ])


def tree_estimator(kind: str, train: DataFrame, features: Sequence[str], params: Mapping, impute: Sequence[str] = (),
                   weight: str = WEIGHT, seed: int = 42, validation_col: str | None = None) -> Pipeline:
    """Random forest ('forest') or gradient-boosted trees ('boosted') over imputed raw features."""
    state = fit_preprocessing(train, features, impute, scale=False)
    common = dict(featuresCol="_features", labelCol=LABEL, weightCol=weight if weight in train.columns else None,
                  seed=seed, predictionCol="_pred")
    if kind == "forest":
        est = RandomForestClassifier(**{"featureSubsetStrategy": "sqrt", **common, **params})
    else:
        extra = {"validationIndicatorCol": validation_col} if validation_col else {}
        est = GBTClassifier(**{"subsamplingRate": 0.8, "featureSubsetStrategy": "all", "checkpointInterval": 40, **common, **extra, **params})
    est.setProbabilityCol("_prob").setRawPredictionCol("_raw")
    return Pipeline(stages=[
        preprocessing_stage(state),
        VectorAssembler(inputCols=[prepared_name(f) for f in features], outputCol="_features", handleInvalid="keep"),
        est,
    ])


def score(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Adds the positive-class probability and drops the model's working columns."""
    scored = model.transform(df).withColumn(out, vector_to_array("_prob")[1])
    drop = [c for c in scored.columns if (c.startswith("_") and c not in df.columns and c != out) or c.endswith("__x")]
    return scored.drop(*drop)


def fit_many(builders: Mapping[str, Callable[[], tuple[Pipeline, DataFrame]]]) -> dict[str, PipelineModel]:
    """Fits independent (estimator, data) pairs concurrently from a small driver thread pool."""
    def run(item):
        name, build = item
        est, data = build()
        return name, est.fit(data)

    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        return dict(pool.map(run, builders.items()))


def fitted_once(rows: DataFrame, features: Sequence[str], settings: Mapping, build: Callable[[DataFrame], Pipeline]) -> PipelineModel:
    """The model of ``settings`` for ``rows``: loaded if any earlier job fitted it to equal rows, else fitted and kept.

    Models lie in the shared work folder under a digest of their settings,
    features and training rows. Numbers that agree to six decimals count as equal.
    """
    spark = rows.sparkSession
    columns = [c for c in (*features, LABEL, WEIGHT) if c in rows.columns]
    row = F.xxhash64(*(F.round(F.col(quoted(c)).cast("double"), 6) for c in columns))
    n, *sums = rows.agg(F.count("*"), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first()
    told = json.dumps([dict(settings), columns, n, list(map(str, sums))], sort_keys=True)
    path = f"{work_dir(spark)}/marquee/models/{hashlib.sha256(told.encode()).hexdigest()}"
    try:
        return load_model(spark, path)[0]
    except AnalysisException:  # its metadata, which is written last, isn't there
        few = rows.coalesce(-(-n // ROWS_PER_TASK) or 1)
        model = build(few).fit(few)
        save_model(spark, model, path, "", features)
        return model


def logistic_coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    return [*zip(features, coefs), ("intercept", float(lr.intercept))]


def feature_importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances.toArray().tolist()
    return list(zip(features, imp))


def save_model(spark: SparkSession, model: PipelineModel, path: str, feature_version: str, features: Sequence[str],
               threshold: float = 0.5, model_version: str = "local") -> None:
    """Saves the pipeline and a one-row metadata table beside it."""
    model.write().overwrite().save(f"{path}/pipeline")
    meta = {"feature_version": feature_version, "features": json.dumps(list(features)),
            "threshold": float(threshold), "model_version": model_version}
    spark.createDataFrame([meta]).coalesce(1).write.mode("overwrite").json(f"{path}/metadata")


def load_model(spark, path: str) -> tuple[PipelineModel, dict]:
    meta = spark.read.json(f"{path}/metadata").first().asDict()
    model = PipelineModel.load(f"{path}/pipeline")
    meta["features"] = json.loads(meta["features"])
    return model, meta


def evaluate_splits(scored: DataFrame, groups: Sequence[str] = ("split",), threshold: float = 0.5) -> DataFrame:
    """Threshold metrics and areas per group (split, model, fold, ...)."""
    return metrics.binary_metrics(scored, LABEL, "score", threshold, list(groups))
