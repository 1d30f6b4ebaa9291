"""Streaming ingestion, scoring and drift of scoring requests.

Each stream reads new files, drops requests that an earlier micro-batch
already stored, and hands the rest to the same batch functions the table jobs
use. However late a file arrives, its requests are kept. Outputs are written per batch id with
overwrite, so a restart that replays a batch from the checkpoint rewrites it
instead of appending duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import drift, models, requests
from marquee.operators.clean import distinct_by_key
from marquee.plans import base, forecast_jobs, model_jobs, pipelines
from marquee.session import output_path
from marquee.sources.tables import SCHEMAS


def table_glob(root: str, name: str) -> str:
    """A glob matching one table file; the file stream source needs a directory or a pattern."""
    path = os.path.join(root, f"{name}.parquet")
    return path[:-1] + "[" + path[-1] + "]"


def request_stream(spark: SparkSession, source: str) -> DataFrame:
    """Scoring requests as a stream, retries included."""
    return spark.readStream.schema(SCHEMAS["score_requests"]).parquet(source)


def new_requests(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The distinct requests of a micro-batch that no earlier one had; their ids are added to the table ``seen``.

    A retry repeats its request's arrival time, so only ids of the batch's own
    arrival times are compared. A replayed batch ignores what it wrote itself.
    """
    spark = batch.sparkSession
    fresh = distinct_by_key(batch, "request_id")
    if _exists(spark, seen):
        first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
        before = spark.read.schema("request_id long, received_at timestamp, batch_id long").parquet(seen).where(
            (F.col("batch_id") < batch_id) & F.col("received_at").between(first, last))
        fresh = fresh.join(before.select("request_id"), "request_id", "left_anti")
    fresh = fresh.checkpoint()
    fresh.select("request_id", "received_at").write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")
    return fresh


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest(spark: SparkSession, source: str, out: str) -> tuple[str, str]:
    """Validate arriving requests; accepted ones go to ``out/accepted``, rejected ones to ``out/quarantine``."""
    accepted_dir, quarantine_dir = f"{out}/accepted", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = requests.validate_requests(new_requests(batch, batch_id, f"{out}/_seen")).persist()
        checked.where("accepted").write.mode("overwrite").parquet(f"{accepted_dir}/batch_id={batch_id}")
        checked.where("NOT accepted").write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        checked.unpersist()

    _run(request_stream(spark, source), handle, f"{out}/_checkpoint")
    return accepted_dir, quarantine_dir


INGEST_COLUMNS = ["request_id", "received_at", "accepted", "reasons", "budget", "runtime"]


def ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct request read as a stream, accepted or rejected with reasons."""
    out = output_path(spark, "ingest_requests")
    accepted_dir, quarantine_dir = ingest(spark, table_glob(root, "score_requests"), out)
    parts = [spark.read.parquet(d).select(*INGEST_COLUMNS) for d in (accepted_dir, quarantine_dir) if _exists(spark, d)]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_score(spark: SparkSession, root: str) -> DataFrame:
    """Validates and scores requests as they arrive; equals the batch scores over the whole stream.

    The served model and the catalogue snapshots are prepared once before
    the stream starts; each micro-batch is scored by the batch functions.
    """
    model_path = pipelines.train_served_model(spark, root)
    lookups = pipelines.serving_lookups(spark, root)
    out = output_path(spark, "stream_score")

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = requests.validate_requests(new_requests(batch, batch_id, f"{out}/_seen")).where("accepted")
        feats = pipelines.request_feature_table(spark, root, accepted, lookups)
        pipelines.score_records(spark, feats, model_path).write.mode("overwrite").parquet(f"{out}/scores/batch_id={batch_id}")

    _run(request_stream(spark, table_glob(root, "score_requests")), handle, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/scores").drop("batch_id")


HIGH_RISK = 0.1


def _drift_by(spark: SparkSession, root: str, group: str) -> DataFrame:
    """Drift of arriving requests by ``day`` or ``batch_id``, against a baseline that is prepared once.

    A micro-batch adds a histogram of every feature and of the hit probability
    per day. Histograms merge by addition, so the report does not depend on how
    the stream is cut, and a batch that is replayed replaces its own.
    """
    model, baseline, importance = forecast_jobs.drift_sources(spark, root)
    index = base.yearly_index(spark, root).checkpoint()
    out = output_path(spark, "request_histograms")

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = requests.validate_requests(new_requests(batch, batch_id, f"{out}/_seen")).where("accepted")
        scored = models.score(model, pipelines.request_columns(accepted, index), forecast_jobs.PROBABILITY)
        dated = scored.withColumn("day", F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())))
        counts = drift.value_counts(dated, [*model_jobs.LOGISTIC_FEATURES, forecast_jobs.PROBABILITY], ["day"])
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")

    _run(request_stream(spark, table_glob(root, "score_requests")), handle, f"{out}/_checkpoint")
    stored = "day date, feature string, value double, n long, batch_id long"
    counts = spark.read.schema(stored).parquet(f"{out}/counts") if _exists(spark, f"{out}/counts") else spark.createDataFrame([], stored)
    merged = counts.groupBy(group, "feature", "value").agg(F.sum("n").alias("n"))
    report = drift.grouped_drift(baseline, merged, [group]).join(importance, "feature", "left")
    risk = F.coalesce("psi", F.lit(0.0)) * F.coalesce("importance", F.lit(0.0))
    return report.withColumn("risk", risk).withColumn("high_risk", F.col("risk") > HIGH_RISK)


def daily_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per day of arrival: drift of every model feature and of the hit probability, and the risk that it poses."""
    return _drift_by(spark, root, "day").select(
        "day", "feature", "n_prod", "mean_ref", "mean_prod", "ks_stat", "psi", "psi_level", "drift", "importance", "risk", "high_risk")


def stream_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per arriving batch: drift of every model feature and of the hit probability, with the batch's total risk."""
    totals = Window.partitionBy("batch_id")
    return _drift_by(spark, root, "batch_id").withColumns({
        "n_drifted": F.count_if("drift").over(totals), "n_high_risk": F.count_if("high_risk").over(totals), "total_risk": F.sum("risk").over(totals)})
