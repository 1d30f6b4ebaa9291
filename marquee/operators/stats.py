"""Significance tests and rank statistics: chi-square, Mann-Whitney U,
univariate screening, two-sample Kolmogorov-Smirnov and Spearman correlation.

Statistics are computed by Spark over value counts; ranks come from the
bucketed prefix-sum kernel, never from a window over a whole column. Tail
probabilities use asymptotic distributions (normal, chi-square, Kolmogorov),
so p-values of very small samples can differ from exact tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.tails import chi2_sf_col, ks_p_value, normal_two_sided_p
from marquee.operators.kernels import prefix_sums


def long_values(df: DataFrame, features: Sequence[str], extra: Sequence[str] = (), name: str = "feature") -> DataFrame:
    """``(feature, value, *extra)`` with values as doubles and nulls dropped."""
    arr = F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).cast("double").alias("v")) for f in features])
    return (
        df.select(*extra, F.explode(arr).alias("_x"))
        .select(F.col("_x.f").alias(name), F.col("_x.v").alias("value"), *extra)
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def midranks(long: DataFrame, group_cols: Sequence[str], value_col: str = "value", count_cols: Sequence[str] = ()) -> DataFrame:
    """Per distinct (group, value): the tie count ``t``, the mid-rank and cumulative counts.

    ``count_cols`` are 0/1 columns of ``long`` summed per value and returned
    with their running totals.
    """
    groups = list(group_cols)
    counts = long.groupBy(*groups, value_col).agg(
        F.count("*").alias("t"), *[F.sum(c).alias(c) for c in count_cols]
    )
    run = prefix_sums(counts, groups, value_col, ["t", *count_cols])
    return run.withColumn("midrank", F.col("cum_t") - F.col("t") + (F.col("t") + 1) / 2.0)


def mann_whitney(df: DataFrame, features: Sequence[str], label: str = "hit") -> DataFrame:
    """Two-sided U test per feature between label 1 and label 0 (nulls dropped).

    ``u`` is the U statistic of the label-1 group from mid-ranks; the p-value is
    the normal approximation with tie-corrected variance and continuity
    correction 0.5. Null when a group is empty.
    """
    long = long_values(df, features, [label]).withColumn("_pos", F.col(label).cast("long"))
    ranks = midranks(long, ["feature"], "value", ["_pos"])
    per = ranks.groupBy("feature").agg(
        F.sum("t").cast("double").alias("n"), F.sum("_pos").cast("double").alias("n1"),
        F.sum(F.col("_pos") * F.col("midrank")).alias("r1"),
        F.sum(F.pow("t", 3) - F.col("t")).alias("ties"),
    ).withColumn("n0", F.col("n") - F.col("n1"))
    u1 = F.col("r1") - F.col("n1") * (F.col("n1") + 1) / 2.0
    mu = F.col("n1") * F.col("n0") / 2.0
    var = F.col("n1") * F.col("n0") / 12.0 * ((F.col("n") + 1) - F.try_divide(F.col("ties"), F.col("n") * (F.col("n") - 1)))
    z = (F.abs(u1 - mu) - 0.5) / F.sqrt(var)
    valid = (F.col("n1") > 0) & (F.col("n0") > 0)
    stats = per.select("feature", F.when(valid, u1).alias("u"), F.when(valid & (var > 0), z).alias("_z"), valid.alias("_ok"))
    return stats.select(
        "feature", "u",
        F.when(F.col("_ok"), F.coalesce(F.least(F.lit(1.0), normal_two_sided_p("_z")), F.lit(1.0))).alias("p_value"),
    )


def chi_square(df: DataFrame, features: Sequence[str], label: str = "hit", name: str = "feature") -> DataFrame:
    """Pearson chi-square test of independence of each feature against a 0/1 label.

    The contingency table holds the feature's observed values against the two
    label values, counted by one aggregation per (feature, value). With one
    degree of freedom the Yates correction applies (|O - E| reduced by 0.5,
    not below 0). A table with a single row or an empty label column gives
    statistic 0 and p-value 1.
    """
    long = long_values(df, features, [label], name=name).withColumn("_y", F.col(label).cast("int"))
    cells = long.groupBy(name, "value").agg(
        F.count_if(F.col("_y") == 0).cast("double").alias("o0"), F.count_if(F.col("_y") == 1).cast("double").alias("o1")
    )
    totals = cells.groupBy(name).agg(
        F.sum("o0").alias("c0"), F.sum("o1").alias("c1"), F.count("*").alias("r")
    )
    joined = cells.join(totals, name).withColumn("_n", F.col("c0") + F.col("c1")).withColumn("_row", F.col("o0") + F.col("o1"))
    corr = F.when(F.col("r") == 2, F.lit(0.5)).otherwise(F.lit(0.0))
    terms = None
    for o, c in (("o0", "c0"), ("o1", "c1")):
        e = F.col("_row") * F.col(c) / F.col("_n")
        t = F.try_divide(F.pow(F.greatest(F.abs(F.col(o) - e) - corr, F.lit(0.0)), 2), e)
        terms = t if terms is None else terms + t
    per = joined.groupBy(name, "r", "c0", "c1").agg(F.sum(terms).alias("_stat"))
    degenerate = (F.col("r") < 2) | (F.col("c0") == 0) | (F.col("c1") == 0)
    out = per.select(name, F.when(degenerate, F.lit(0.0)).otherwise(F.col("_stat")).alias("statistic"),
                     (F.col("r") - 1).alias("_dof"), degenerate.alias("_d"))
    return out.select(
        name, "statistic", F.when(F.col("_d"), F.lit(1.0)).otherwise(chi2_sf_col("statistic", "_dof")).alias("p_value")
    )


def ks_two_sample(ref: DataFrame, prod: DataFrame, features: Sequence[str]) -> DataFrame:
    """Largest gap between the two empirical CDFs per feature, with sizes and a two-sided p-value."""
    r = long_values(ref, features).withColumns({"_r": F.lit(1), "_p": F.lit(0)})
    p = long_values(prod, features).withColumns({"_r": F.lit(0), "_p": F.lit(1)})
    counts = r.unionByName(p).groupBy("feature", "value").agg(F.sum("_r").alias("_r"), F.sum("_p").alias("_p"))
    run = prefix_sums(counts, ["feature"], "value", ["_r", "_p"])
    sizes = counts.groupBy("feature").agg(F.sum("_r").alias("n_ref"), F.sum("_p").alias("n_prod"))
    gap = run.join(sizes, "feature").groupBy("feature", "n_ref", "n_prod").agg(
        F.max(F.abs(F.try_divide(F.col("cum__r"), F.col("n_ref")) - F.try_divide(F.col("cum__p"), F.col("n_prod")))).alias("statistic")
    )
    ok = (F.col("n_ref") > 0) & (F.col("n_prod") > 0)
    return gap.select(
        "feature", F.col("n_ref").cast("long"), F.col("n_prod").cast("long"),
        F.when(ok, F.col("statistic")).alias("statistic"),
        F.when(ok, ks_p_value("statistic", "n_ref", "n_prod")).alias("p_value"),
    )


def ranked_long(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """``(key, feature, value, rank)``: average ranks of each feature's values."""
    long = long_values(df, features, [key])
    ranks = midranks(long, ["feature"], "value").select("feature", "value", F.col("midrank").alias("rank"))
    return long.join(ranks, ["feature", "value"])


def pearson(x: Column, y: Column) -> Column:
    """Population Pearson r; 0 when either side is constant (instead of an error)."""
    return F.coalesce(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)), F.lit(0.0))


def spearman_with(df: DataFrame, key: str, features: Sequence[str], target: str) -> DataFrame:
    """Spearman rho of each feature with ``target`` over rows where both are present."""
    feats = ranked_long(df, key, features)
    targ = ranked_long(df, key, [target]).select(key, F.col("rank").alias("_trank"))
    joined = feats.join(targ, key)
    return joined.groupBy("feature").agg(pearson(F.col("rank"), F.col("_trank")).alias("rho"))
