"""Jobs over scoring requests, served predictions and the run log: arrival
reports, serving lookups against catalogue snapshots, drift between the
catalogue baseline and production traffic, and run-log queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import parse_request_date
from marquee.functions.flags import has_text, list_size
from marquee.operators import drift, requests, runlog, stats
from marquee.plans import analysis_jobs, base, features
from marquee.sources.tables import read_table

DRIFT_FEATURES = ["budget", "runtime", "num_genres", "has_homepage"]


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_requests")


def accepted_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct, validated requests that pass every rule."""
    return requests.validate_requests(_requests(spark, root)).where("accepted")


def request_dedup_late(spark: SparkSession, root: str, late_after_hours: float = 1.0) -> DataFrame:
    return requests.arrival_report(_requests(spark, root), late_after_hours)


def snapshot_lookup(spark: SparkSession, root: str) -> DataFrame:
    snapshot, prior = analysis_jobs.entity_snapshot_table(spark, root)
    reqs = _requests(spark, root).dropDuplicates(["request_id"])
    return requests.snapshot_lookup(reqs, snapshot, prior)


def company_substring_lookup(spark: SparkSession, root: str) -> DataFrame:
    snapshot, prior = analysis_jobs.entity_snapshot_table(spark, root)
    reqs = _requests(spark, root).dropDuplicates(["request_id"])
    return requests.company_lookup(reqs, snapshot, prior)


def density_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(year, month, density) and (month, density) of franchise shares over usable films."""
    films = base.with_calendar(base.catalogue(spark, root)).where("budget > 0 AND revenue > 0 AND release_date IS NOT NULL")
    flagged = films.select("year", "month", features.franchise_flag("keywords", "title").alias("f"))
    ym = flagged.groupBy("year", "month").agg(F.avg("f").alias("density"))
    return ym, features.month_fallback(films)


def franchise_fallback(spark: SparkSession, root: str) -> DataFrame:
    ym, month = density_tables(spark, root)
    reqs = _requests(spark, root).dropDuplicates(["request_id"]).withColumn("_date", parse_request_date("release_date"))
    return requests.franchise_fallback(reqs, ym, month)


def match_actuals(spark: SparkSession, root: str) -> DataFrame:
    """True hit label of each served prediction by lower-cased title and release year."""
    preds = read_table(spark, root, "predictions")
    reqs = _requests(spark, root).dropDuplicates(["request_id"]).select(
        "request_id", F.lower("title").alias("_t"), F.year(parse_request_date("release_date")).alias("_y")
    )
    films = base.adjusted_films(spark, root).where(F.col("year").isNotNull()).groupBy(
        F.lower("title").alias("_t"), F.col("year").alias("_y")
    ).agg(F.min_by("hit", "id").alias("actual"))
    j = preds.join(reqs, "request_id", "left").join(films, ["_t", "_y"], "left")
    predicted = (F.col("probability") >= F.col("threshold")).cast("int")
    return j.select(
        "request_id", "scored_at", predicted.alias("predicted"), F.col("actual").cast("int"),
        F.when(F.col("actual").isNotNull(), predicted == F.col("actual")).alias("agree"),
    )


def drift_baseline(spark: SparkSession, root: str, cutoff: int = 2013) -> DataFrame:
    """Catalogue films up to ``cutoff`` with the drift features."""
    films = base.catalogue(spark, root).where(F.year("release_date") <= cutoff)
    return films.select(
        "id", F.col("budget").cast("double").alias("budget"), "runtime",
        list_size("genres").alias("num_genres"), has_text("homepage").alias("has_homepage"),
    )


def drift_production(accepted: DataFrame) -> DataFrame:
    """Drift features of accepted requests, computed the same way as the baseline's."""
    return accepted.select(
        "request_id", "budget", "runtime", list_size("genres").alias("num_genres"), has_text("homepage").alias("has_homepage")
    )


def psi_continuous(spark: SparkSession, root: str) -> DataFrame:
    ref = stats.long_values(drift_baseline(spark, root), ["runtime"])
    prod = stats.long_values(drift_production(accepted_requests(spark, root)), ["runtime"])
    return drift.psi_continuous(ref, prod).select("bin", "p", "q", "psi")


def psi_binary(spark: SparkSession, root: str) -> DataFrame:
    p = drift_baseline(spark, root).select(F.avg("has_homepage")).scalar()
    q = drift_production(accepted_requests(spark, root)).select(F.avg("has_homepage")).scalar()
    return spark.range(1).select(p.alias("p"), q.alias("q"), drift.psi_binary_expr(p, q).alias("psi"))


def ks_two_sample(spark: SparkSession, root: str) -> DataFrame:
    out = stats.ks_two_sample(drift_baseline(spark, root), drift_production(accepted_requests(spark, root)), ["budget"])
    return out.select("n_ref", "n_prod", "statistic", "p_value")


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    return drift.drift_report(drift_baseline(spark, root), drift_production(accepted_requests(spark, root)), DRIFT_FEATURES)


def prediction_drift(spark: SparkSession, root: str, reference_version: str = "v3.1", production_version: str = "v3.2") -> DataFrame:
    preds = read_table(spark, root, "predictions")
    return drift.prediction_drift(
        preds.where(F.col("model_version") == reference_version), preds.where(F.col("model_version") == production_version)
    )


def baseline_importance(spark: SparkSession, root: str) -> DataFrame:
    """Model-agnostic importance of the drift features on baseline films: |Spearman rho| with the score, scaled to the maximum.

    The score is the audience rating scaled to [0, 1], the stand-in score of the evaluation jobs.
    """
    films = drift_baseline(spark, root).join(
        base.catalogue(spark, root).select("id", (F.col("vote_average") / 10.0).alias("score")), "id"
    )
    rho = stats.spearman_with(films, "id", DRIFT_FEATURES, "score")
    top = rho.select(F.max(F.abs("rho"))).scalar()
    return rho.withColumn("importance", F.coalesce(F.try_divide(F.abs("rho"), top), F.lit(0.0)))


def drift_risk(spark: SparkSession, root: str) -> DataFrame:
    return drift.drift_risk(drift_report(spark, root), baseline_importance(spark, root))


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    return runlog.latest_runs(read_table(spark, root, "runs"))


def champion_history(spark: SparkSession, root: str) -> DataFrame:
    return runlog.champion_history(read_table(spark, root, "runs")).drop("start_time")


def run_retention(spark: SparkSession, root: str) -> DataFrame:
    return runlog.run_retention(read_table(spark, root, "runs"))


