"""Ensembles: fitted base models whose scores are joined by weights or by a logistic meta-model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import models


def score_column(name: str) -> str:
    return f"score_{name}"


def base_scores(bases: dict[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Add each base model's score to the rows, in one pass over them."""
    for name, model in bases.items():
        df = models.score(model, df, score_column(name))
    return df


def fit_meta(table: DataFrame, names: Sequence[str]) -> PipelineModel:
    """A logistic regression over the base scores, minimising the summed log loss + 1/2 |beta|^2."""
    assembler = VectorAssembler(inputCols=[score_column(n) for n in names], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol=models.LABEL, regParam=1.0 / max(table.count(), 1), maxIter=200,
                            standardization=False, probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred")
    return Pipeline(stages=[assembler, lr]).fit(table)


@dataclass
class Ensemble:
    """``weights`` averages the base scores; with a ``meta`` model that joins them instead."""

    bases: dict[str, PipelineModel]
    weights: dict[str, float] = field(default_factory=dict)
    meta: PipelineModel | None = None

    def join(self, scored: DataFrame) -> DataFrame:
        """Add ``score`` to rows that have the base scores."""
        if self.meta is not None:
            return models.score(self.meta, scored)
        total = sum(self.weights.values())
        even = 1 / len(self.weights)
        share = {name: w / total if total else even for name, w in self.weights.items()}
        return scored.withColumn("score", sum(F.col(score_column(name)) * w for name, w in share.items()))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` to raw feature records."""
        return self.join(base_scores(self.bases, df)).drop(*map(score_column, self.bases))

    def save(self, spark: SparkSession, path: str, feature_version: str, features: Sequence[str]) -> None:
        """Write every base model, the meta-model if there is one, and how they are joined."""
        for name, model in self.bases.items():
            models.save_model(spark, model, f"{path}/bases/{name}", feature_version, features)
        if self.meta is not None:
            self.meta.write().overwrite().save(f"{path}/meta")
        recipe = [(list(self.bases), json.dumps(self.weights), self.meta is not None)]
        spark.createDataFrame(recipe, "bases array<string>, weights string, has_meta boolean").coalesce(1).write.json(f"{path}/recipe")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        recipe = spark.read.schema("bases array<string>, weights string, has_meta boolean").json(f"{path}/recipe").first()
        bases = {name: models.load_model(spark, f"{path}/bases/{name}")[0] for name in recipe["bases"]}
        meta = PipelineModel.load(f"{path}/meta") if recipe["has_meta"] else None
        return cls(bases, json.loads(recipe["weights"]), meta)
