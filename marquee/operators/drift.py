"""Feature and prediction drift between a baseline table and a production table.

Both sides are unpivoted once to ``(feature, value)`` and every statistic is
a grouped aggregation by feature: stability indices over baseline bins,
two-sample KS over value counts, and mean shifts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import round_half_away
from marquee.functions.tails import ks_p_value
from marquee.operators.kernels import prefix_sums
from marquee.operators.stats import ks_two_sample, long_values

PSI_BINS = 10
PSI_FLOOR = 1e-6
EDGE_PAD = 1e-9


def psi_level(psi: Column) -> Column:
    return F.when(psi.isNull(), "unknown").when(psi >= 0.25, "high").when(psi >= 0.10, "medium").otherwise("low")


def psi_bins(ref_long: DataFrame, prod_long: DataFrame, bins: int = PSI_BINS) -> DataFrame:
    """Per feature and bin: baseline and production shares over equal-width baseline bins.

    Bins span [baseline min - 1e-9, baseline max + 1e-9]; production values
    outside fall in no bin but stay in the denominator; shares below 1e-6
    become 1e-6.
    """
    rng = ref_long.groupBy("feature").agg(
        (F.min("value") - EDGE_PAD).alias("_lo"), (F.max("value") + EDGE_PAD).alias("_hi"), F.count("*").alias("_nr")
    )
    n_prod = prod_long.groupBy("feature").agg(F.count("*").alias("_np"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    edges = [F.col("_lo") + F.lit(i) * width for i in range(1, bins)]

    def binned(long: DataFrame, side: str) -> DataFrame:
        j = long.join(F.broadcast(rng), "feature")
        idx = None
        for e in edges:
            term = (F.col("value") >= e).cast("int")
            idx = term if idx is None else idx + term
        inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
        return j.where(inside).groupBy("feature", idx.alias("bin")).agg(F.count("*").alias(side))

    grid = rng.select("feature", "_nr", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = (
        grid.join(binned(ref_long, "_cr"), ["feature", "bin"], "left")
        .join(binned(prod_long, "_cp"), ["feature", "bin"], "left")
        .join(n_prod, "feature", "left")
    )
    p = F.greatest(F.coalesce(F.col("_cr"), F.lit(0)) / F.col("_nr"), F.lit(PSI_FLOOR))
    q = F.greatest(F.coalesce(F.try_divide(F.coalesce(F.col("_cp"), F.lit(0)).cast("double"), F.col("_np")), F.lit(0.0)), F.lit(PSI_FLOOR))
    return out.select("feature", F.col("bin").cast("int"), p.alias("p"), q.alias("q"), (F.col("_np") > 0).alias("_has_prod"))


def psi_continuous(ref_long: DataFrame, prod_long: DataFrame, bins: int = PSI_BINS) -> DataFrame:
    """(feature, bin, p, q, psi) with psi = sum (q - p) ln(q / p) repeated on each bin row."""
    b = psi_bins(ref_long, prod_long, bins)
    term = (F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))
    total = b.groupBy("feature").agg(F.sum(term).alias("psi"), F.bool_and("_has_prod").alias("_ok"))
    return b.drop("_has_prod").join(total, "feature").withColumn("psi", F.when(F.col("_ok"), F.col("psi"))).drop("_ok")


def psi_binary_expr(p: Column, q: Column) -> Column:
    """Two-cell stability index of two means; null unless both lie strictly inside (0, 1)."""
    value = (q - p) * F.log(q / p) + (p - q) * F.log((1 - q) / (1 - p))
    return F.when((p > 0) & (p < 1) & (q > 0) & (q < 1), value)


def drift_report(ref: DataFrame, prod: DataFrame, features: Sequence[str], ks_alpha: float = 0.05,
                 bins: int = PSI_BINS) -> DataFrame:
    """Per feature: sizes, rounded means and shift, KS, PSI (binary rule for 0/1 baselines), level and verdict.

    Features absent from either side are skipped. An empty side gives null
    statistics, level 'unknown' and no drift.
    """
    feats = [f for f in features if f in ref.columns and f in prod.columns]
    r = long_values(ref, feats)
    p = long_values(prod, feats)
    names = ref.sparkSession.createDataFrame([(f,) for f in feats], "feature string")
    ref_stats = r.groupBy("feature").agg(
        F.count("*").alias("n_ref"), F.avg("value").alias("_mr"), F.bool_and(F.col("value").isin(0.0, 1.0)).alias("_binary")
    )
    prod_stats = p.groupBy("feature").agg(F.count("*").alias("n_prod"), F.avg("value").alias("_mp"))
    cont = psi_continuous(r, p, bins).groupBy("feature").agg(F.first("psi").alias("_psi_c"))
    ks = ks_two_sample(ref, prod, feats).select("feature", F.col("statistic").alias("ks_stat"), F.col("p_value").alias("ks_pvalue"))
    j = (
        names.join(ref_stats, "feature", "left").join(prod_stats, "feature", "left")
        .join(cont, "feature", "left").join(ks, "feature", "left")
    )
    both = (F.coalesce(F.col("n_ref"), F.lit(0)) > 0) & (F.coalesce(F.col("n_prod"), F.lit(0)) > 0)
    mean_ref = round_half_away(F.col("_mr"), 4)
    mean_prod = round_half_away(F.col("_mp"), 4)
    psi = F.when(both, F.when(F.col("_binary"), psi_binary_expr(F.col("_mr"), F.col("_mp"))).otherwise(F.col("_psi_c")))
    out = j.select(
        "feature",
        F.coalesce(F.col("n_ref"), F.lit(0)).cast("long").alias("n_ref"),
        F.coalesce(F.col("n_prod"), F.lit(0)).cast("long").alias("n_prod"),
        F.when(both, mean_ref).alias("mean_ref"),
        F.when(both, mean_prod).alias("mean_prod"),
        F.when(both, round_half_away(mean_prod - mean_ref, 4)).alias("mean_shift"),
        F.when(both, F.col("ks_stat")).alias("ks_stat"),
        F.when(both, F.col("ks_pvalue")).alias("ks_pvalue"),
        psi.alias("psi"),
    )
    level = psi_level(F.col("psi"))
    drift = F.coalesce(level.isin("medium", "high") | (F.col("ks_pvalue") < ks_alpha), F.lit(False))
    return out.withColumn("psi_level", level).withColumn("drift", drift)


def prediction_drift(ref_scores: DataFrame, prod_scores: DataFrame, score: str = "probability",
                     threshold: float = 0.5, ks_alpha: float = 0.05) -> DataFrame:
    """Drift of model scores: means, share at or above ``threshold``, KS, continuous PSI, level and verdict."""
    rep = drift_report(
        ref_scores.select(F.col(score).alias("score")), prod_scores.select(F.col(score).alias("score")), ["score"], ks_alpha
    )
    cont = psi_continuous(long_values(ref_scores.select(F.col(score).alias("score")), ["score"]),
                          long_values(prod_scores.select(F.col(score).alias("score")), ["score"])).select("psi").limit(1)
    hit_ref = ref_scores.select(F.avg((F.col(score) >= threshold).cast("double"))).scalar()
    hit_prod = prod_scores.select(F.avg((F.col(score) >= threshold).cast("double"))).scalar()
    out = rep.drop("psi", "psi_level", "drift").withColumn("psi", cont.scalar())
    level = psi_level(F.col("psi"))
    return out.select(
        "mean_ref", "mean_prod", "mean_shift", hit_ref.alias("pct_hit_ref"), hit_prod.alias("pct_hit_prod"),
        "ks_stat", "ks_pvalue", "psi", level.alias("psi_level"),
        F.coalesce(level.isin("medium", "high") | (F.col("ks_pvalue") < ks_alpha), F.lit(False)).alias("drift"),
    )


def drift_risk(report: DataFrame, importance: DataFrame) -> DataFrame:
    """Risk = PSI x importance (nulls as 0), highest first, with totals on every row."""
    j = report.join(importance.select("feature", "importance"), "feature", "left")
    risk = F.coalesce(F.col("psi"), F.lit(0.0)) * F.coalesce(F.col("importance"), F.lit(0.0))
    scored = j.withColumn("risk_score", risk)
    totals = scored.agg(
        F.count("*").alias("n_features"), F.count_if("drift").alias("n_drifted"), F.count_if(F.col("risk_score") > 0.1).alias("n_high_risk")
    )
    return scored.select("feature", "psi", "psi_level", "importance", "risk_score", "drift").withColumns(
        {c: totals.select(F.col(c).cast("long")).scalar() for c in ("n_features", "n_drifted", "n_high_risk")}
    ).orderBy(F.desc("risk_score"), "feature")


def value_counts(rows: DataFrame, features: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """``(*groups, feature, value, n)``: a histogram of every feature; those of several tables merge by adding ``n``."""
    return long_values(rows, features, list(groups)).groupBy(*groups, "feature", "value").agg(F.count("*").alias("n"))


def grouped_drift(ref: DataFrame, prod: DataFrame, groups: Sequence[str], ks_alpha: float = 0.05, bins: int = PSI_BINS) -> DataFrame:
    """The statistics of :func:`drift_report` for each group of production values against the whole baseline.

    ``ref`` has :func:`value_counts` of the baseline and ``prod`` those of every
    group. The gap between two distributions is largest at a production value or
    just below one, so the baseline is ranked once, together with the values that occur in production.
    """
    g = [*groups, "feature"]
    both = ref.select("feature", "value", "n").unionByName(prod.select("feature", "value", F.lit(0).cast("long").alias("n")))
    ranked = prefix_sums(both.groupBy("feature", "value").agg(F.sum("n").alias("n")), ["feature"], "value", ["n"])
    ranked = ranked.select("feature", "value", F.col("cum_n").alias("_ref"), F.col("n").alias("_ref_own"))
    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    whole = ref.groupBy("feature").agg(
        F.sum("n").alias("n_ref"), mean.alias("_mr"), F.bool_and(F.col("value").isin(0.0, 1.0)).alias("_binary"),
        (F.min("value") - EDGE_PAD).alias("_lo"), (F.max("value") + EDGE_PAD).alias("_hi"))
    sizes = prod.groupBy(*g).agg(F.sum("n").alias("n_prod"), mean.alias("_mp"))
    held = prefix_sums(prod, g, "value", ["n"]).join(ranked, ["feature", "value"]).join(sizes, g).join(F.broadcast(whole), "feature")
    at = F.abs(F.col("_ref") / F.col("n_ref") - F.col("cum_n") / F.col("n_prod"))
    below = F.abs((F.col("_ref") - F.col("_ref_own")) / F.col("n_ref") - (F.col("cum_n") - F.col("n")) / F.col("n_prod"))
    ks = held.groupBy(*g).agg(F.max(F.greatest(at, below)).alias("ks_stat"))

    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    place = sum((F.col("value") >= F.col("_lo") + F.lit(i) * width).cast("int") for i in range(1, bins))
    inside = F.col("value").between(F.col("_lo"), F.col("_hi"))

    def shares(counts: DataFrame, by: list[str], out: str) -> DataFrame:
        placed = counts.join(F.broadcast(whole), "feature").where(inside)
        return placed.groupBy(*by, place.alias("bin")).agg(F.sum("n").alias(out))

    grid = sizes.join(F.broadcast(whole), "feature").select(*g, "n_ref", "n_prod", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    filled = grid.join(shares(ref, ["feature"], "_r"), ["feature", "bin"], "left").join(shares(prod, g, "_p"), [*g, "bin"], "left")
    p, q = (F.greatest(F.coalesce(c, F.lit(0)) / n, F.lit(PSI_FLOOR)) for c, n in ((F.col("_r"), F.col("n_ref")), (F.col("_p"), F.col("n_prod"))))
    continuous = filled.groupBy(*g).agg(F.sum((q - p) * F.log(q / p)).alias("_psi"))

    out = sizes.join(F.broadcast(whole), "feature").join(ks, g).join(continuous, g)
    psi = F.when(F.col("_binary"), psi_binary_expr(F.col("_mr"), F.col("_mp"))).otherwise(F.col("_psi"))
    level = psi_level(F.col("psi"))
    return out.withColumns({"psi": psi, "ks_pvalue": ks_p_value("ks_stat", "n_ref", "n_prod")}).select(
        *g, "n_ref", "n_prod", round_half_away(F.col("_mr"), 4).alias("mean_ref"), round_half_away(F.col("_mp"), 4).alias("mean_prod"),
        "ks_stat", "ks_pvalue", "psi", level.alias("psi_level"),
        F.coalesce(level.isin("medium", "high") | (F.col("ks_pvalue") < ks_alpha), F.lit(False)).alias("drift"))
