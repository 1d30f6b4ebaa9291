"""Queries over an append-only experiment run log: latest runs, champion
promotion replay and retention flags. Nothing is deleted; retention only
marks runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.kernels import join_groups

REPORT_METRICS = ["cv_f2", "val_f2", "test_f2", "tuned_f2", "improvement"]


def latest_runs(runs: DataFrame) -> DataFrame:
    """Newest baseline and tuning run per model type and the newest test run overall (ties by run_id desc)."""
    order = F.struct("start_time", "run_id")
    cols = ["run_id", "start_time", *REPORT_METRICS]
    per_model = runs.where(F.col("run_type").isin("baseline", "tuning")).groupBy("run_type", "model_type").agg(
        F.max_by(F.struct(*cols), order).alias("_r")
    )
    test = runs.where(F.col("run_type") == "test_evaluation").groupBy("run_type").agg(
        F.max_by(F.struct("model_type", *cols), order).alias("_r")
    )
    a = per_model.select("run_type", "model_type", *[F.col(f"_r.{c}").alias(c) for c in cols])
    b = test.select("run_type", F.col("_r.model_type").alias("model_type"), *[F.col(f"_r.{c}").alias(c) for c in cols])
    return a.unionByName(b)


def max_before(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: str, bucket, out: str) -> DataFrame:
    """Maximum of ``value`` over earlier rows of the group in ``order_cols`` order (null if none).

    ``bucket`` must be non-decreasing in that order (for example the day of
    a timestamp); earlier buckets contribute through a small per-bucket table,
    so no window spans a whole group.
    """
    groups = list(group_cols)
    tagged = df.withColumn("_b", bucket)
    per_bucket = tagged.groupBy(*groups, "_b").agg(F.max(value).alias("_bm"))
    w_b = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*groups, "_b", F.max("_bm").over(w_b).alias("_om"))
    w_in = Window.partitionBy(*groups, "_b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    inside = tagged.withColumn("_im", F.max(value).over(w_in))
    joined = join_groups(inside, offsets, [*groups, "_b"])
    return joined.withColumn(out, F.greatest("_om", "_im")).drop("_b", "_om", "_im")


def champion_history(runs: DataFrame) -> DataFrame:
    """Replay finished test runs in time order: promoted if strictly above the champion score (0 at first).

    ``margin`` is the gap to the best earlier run of the same feature version.
    """
    tests = runs.where(
        (F.col("run_type") == "test_evaluation") & (F.col("status") == "FINISHED") & F.col("test_f2").isNotNull()
    ).select("run_id", "start_time", "feature_version", "test_f2")
    day = F.to_date("start_time")
    tagged = tests.withColumn("_all", F.lit(0))
    best = max_before(tagged, ["_all"], ["start_time", "run_id"], "test_f2", day, "_best")
    best_fv = max_before(best, ["feature_version"], ["start_time", "run_id"], "test_f2", day, "_best_fv")
    champion_before = F.greatest(F.coalesce("_best", F.lit(0.0)), F.lit(0.0))
    return best_fv.select(
        "run_id",
        F.when(F.col("test_f2") > champion_before, "promoted").otherwise("staged").alias("decision"),
        champion_before.alias("champion_before"),
        (F.col("test_f2") - F.col("_best_fv")).alias("margin"),
        "start_time",
    )


def run_retention(runs: DataFrame) -> DataFrame:
    """Keep reason per run: champion, leaky_test, best_tuning, newest_baseline, else remove."""
    history = champion_history(runs)
    champion = history.where(F.col("decision") == "promoted").agg(
        F.max_by("run_id", F.struct("start_time", "run_id")).alias("run_id")
    ).select("run_id", F.lit(True).alias("_champ"))
    best_tuning = runs.where((F.col("run_type") == "tuning") & F.col("tuned_f2").isNotNull()).groupBy("model_type").agg(
        F.max_by("run_id", F.struct("tuned_f2", "start_time", "run_id")).alias("run_id")
    ).select("run_id", F.lit(True).alias("_tune"))
    newest_base = runs.where(F.col("run_type") == "baseline").groupBy("model_type").agg(
        F.max_by("run_id", F.struct("start_time", "run_id")).alias("run_id")
    ).select("run_id", F.lit(True).alias("_base"))
    j = runs.select("run_id", "selection_method").join(champion, "run_id", "left").join(best_tuning, "run_id", "left").join(
        newest_base, "run_id", "left"
    )
    reason = (
        F.when(F.col("_champ"), "champion")
        .when(F.col("selection_method") == "leaky_test", "leaky_test")
        .when(F.col("_tune"), "best_tuning")
        .when(F.col("_base"), "newest_baseline")
        .otherwise("remove")
    )
    return j.select("run_id", reason.alias("reason"))


# Features known only after a film's release: audience response, scenes after
# the credits, and keywords that viewers add.
POST_RELEASE_FEATURES = [
    "popularity", "vote_average", "vote_count", "has_postcredit", "kw_aftercreditsstinger", "kw_duringcreditsstinger",
    "kw_murder", "kw_dystopia", "kw_rape", "kw_nudity", "kw_violence", "kw_torture", "kw_suicide",
]
CURRENT = "current"


def feature_set_audit(runs: DataFrame, run_features: DataFrame, current: DataFrame) -> DataFrame:
    """Each test run's features against those of the champion that it met, and its post-release features.

    ``run_features`` has (run_id, feature, mean_abs, mean_hit, mean_non_hit)
    and ``current`` the same for the model in use, audited after all runs.
    The champion is the last run promoted before. Rows are the features of
    either list: 'kept', 'added' or 'removed', or all 'unknown' where there is
    no champion or it logged no list.
    """
    history = champion_history(runs).withColumn("_all", F.lit(0)).withColumn(
        "_promoted", F.when(F.col("decision") == "promoted", F.struct("start_time", "run_id")))
    met = max_before(history, ["_all"], ["start_time", "run_id"], "_promoted", F.to_date("start_time"), "_champion")
    latest = history.agg(F.max("_promoted").alias("_last")).select(
        F.lit(CURRENT).alias("run_id"), F.col("_last.run_id").alias("champion_id"))
    lists = run_features.dropDuplicates(["run_id", "feature"])
    audited = met.select("run_id", F.col("_champion.run_id").alias("champion_id")).join(
        lists.select("run_id").distinct(), "run_id", "left_semi").unionByName(latest)
    values = ["mean_abs", "mean_hit", "mean_non_hit"]
    place = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("mean_abs"), "feature")
    own = lists.select("run_id", "feature", *values).unionByName(
        current.select(F.lit(CURRENT).alias("run_id"), "feature", *values)).withColumns(
        {"in_run": F.lit(True), "attribution_rank": F.when(F.col("mean_abs").isNotNull(), F.row_number().over(place))})
    theirs = lists.select(F.col("run_id").alias("champion_id"), "feature")
    against = audited.join(theirs, "champion_id").select("run_id", "feature", F.lit(True).alias("in_champion"))
    both = own.join(against, ["run_id", "feature"], "full").join(audited, "run_id")
    known = theirs.select("champion_id", F.lit(True).alias("listed")).distinct()
    change = (F.when(F.col("listed").isNull(), "unknown").when(F.col("in_run") & F.col("in_champion"), "kept")
              .when(F.col("in_run"), "added").otherwise("removed"))
    return both.join(known, "champion_id", "left").select(
        "run_id", "champion_id", "feature", change.alias("change"),
        F.col("feature").isin(POST_RELEASE_FEATURES).alias("post_release"), F.col("attribution_rank").cast("int"),
        "mean_hit", "mean_non_hit")
