"""Jobs over usable films: splits and folds, fitted encoders, point-in-time
history features, entity snapshots, profiles, label rates and significance
screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.flags import MODEL_GENRES, franchise_flag
from marquee.functions.numeric import log1p_col
from marquee.operators import bridges, clean, encode, history, money, profile, splits, stats
from marquee.plans import base, features
from marquee.session import output_path
from marquee.sources.tables import read_table

PROFILE_NUMERICS = ["budget", "revenue", "runtime", "popularity", "vote_average", "vote_count"]
SKEWED = ["budget", "revenue", "popularity", "vote_count", "runtime"]
WINSOR_COLUMNS = ["budget", "revenue", "runtime", "popularity", "vote_count"]
GENRE_FLAGS = [f"genre_{g}" for g in MODEL_GENRES]
FLAGS = [*GENRE_FLAGS, "is_major_studio", "is_us_production", "has_homepage", "is_franchise",
         "is_summer", "is_holiday", "kw_sequel", "kw_independent_film"]
SCREEN_NUMERICS = ["budget_adjusted", "runtime", "num_companies", "num_genres", "popularity", "vote_count"]


def _usable(spark: SparkSession, root: str) -> DataFrame:
    return base.usable_labelled(spark, root)


def _train(spark: SparkSession, root: str) -> DataFrame:
    return _usable(spark, root).where(F.col("split") == "train")


# ---- splits and folds ------------------------------------------------------

def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Per split: size, hit rate and year range; the per-film split is written to a side table."""
    films = _usable(spark, root)
    films.select("id", "year", "hit", "split").write.mode("overwrite").parquet(output_path(spark, "film_split"))
    return splits.split_report(films)


def positional_split(spark: SparkSession, root: str) -> DataFrame:
    films = clean.usable_films(base.catalogue(spark, root)).select("id", "release_date")
    return splits.positional_split(films).select("id", "position", "split")


def stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    films = _usable(spark, root).select("id", "hit")
    return splits.stratified_split(films, "hit", "id", seed).select("id", "hit", "split")


def kfold_assign(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    films = _train(spark, root).select("id", "hit")
    return splits.kfold_assign(films, "hit", "id", k, seed).select("id", "hit", "fold")


def expanding_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    films = clean.usable_films(base.catalogue(spark, root)).select("id", "release_date")
    return splits.expanding_folds(films, k=k)


def multilabel_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    films = clean.usable_films(base.catalogue(spark, root)).select("id", "genres")
    return splits.multilabel_folds(films, "genres", "id", k, seed).select("id", "stratum", "fold")


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    folds = splits.walk_forward_folds(_usable(spark, root))
    return folds.select("train_period", "val_period", "val_end", "n_train", "n_val", "hit_rate_val")


# ---- fitted encoders -------------------------------------------------------

def keyword_topk_hot(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Flags of the k most frequent keywords per usable film, in long form."""
    films = clean.usable_films(base.catalogue(spark, root)).select("id", "keywords")
    vocab = encode.fit_vocabulary(films, "keywords", k)
    return encode.topk_long(films, "id", "keywords", vocab, "kw_")


def winsorize(spark: SparkSession, root: str) -> DataFrame:
    """1st / 99th percentile bounds and clipped counts; the clipped film table is written."""
    films = clean.usable_films(base.catalogue(spark, root)).select("id", *WINSOR_COLUMNS)
    report, clipped = encode.winsorize_report(films, WINSOR_COLUMNS)
    clipped.write.mode("overwrite").parquet(output_path(spark, "winsorized_films"))
    return report


def budget_quartiles(spark: SparkSession, root: str) -> DataFrame:
    films = _usable(spark, root).select("id", "budget_adjusted")
    return encode.quartile_column(films, "budget_adjusted")


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    films = _usable(spark, root).select("id", "split", "runtime")
    return encode.median_impute(films, "runtime", F.col("split") == "train", "runtime_filled").select(
        "id", "split", "runtime_filled"
    )


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    films = _usable(spark, root).select("id", "split", "budget_adjusted", "runtime")
    scaled = encode.standard_scale(films, ["budget_adjusted", "runtime"], F.col("split") == "train")
    return scaled.select("id", "budget_adjusted_scaled", "runtime_scaled")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return encode.class_weights(_train(spark, root), "hit")


def recency_weights(spark: SparkSession, root: str) -> DataFrame:
    return encode.recency_weights(_train(spark, root).select("id", "year")).select("id", "w_linear", "w_exp")


# ---- history features ------------------------------------------------------

def _history_base(spark: SparkSession, root: str) -> DataFrame:
    return base.usable_with_roi(spark, root)


def director_film_count(spark: SparkSession, root: str) -> DataFrame:
    films = base.film_roles(spark, root, clean.usable_films(base.catalogue(spark, root)).select("id", "release_date"))
    counted = history.prior_count(films, "director", "release_date", "director_film_count")
    return counted.select("id", "director", "director_film_count")


def director_collab_count(spark: SparkSession, root: str) -> DataFrame:
    films = base.film_roles(spark, root, clean.usable_films(base.catalogue(spark, root)).select("id", "release_date"))
    counted = history.prior_count(films, ["director", "cinematographer"], "release_date", "director_collab_count")
    return counted.select("id", "director_collab_count")


def actor_hist_roi(spark: SparkSession, root: str) -> DataFrame:
    films = _history_base(spark, root)
    leads = features.lead_appearances(spark, root, films)
    return features.actor_hist_roi(films, leads, features.lead_prior(leads))


def company_hist_roi(spark: SparkSession, root: str) -> DataFrame:
    films = _history_base(spark, root)
    leads = features.lead_appearances(spark, root, films)
    return features.company_hist_roi(films, features.lead_prior(leads))


def monthly_franchise_density(spark: SparkSession, root: str) -> DataFrame:
    """Franchise share of each film's (year, month); the per-month fallback table is written."""
    films = base.with_calendar(clean.usable_films(base.catalogue(spark, root)))
    features.month_fallback(films).write.mode("overwrite").parquet(output_path(spark, "month_franchise_fallback"))
    return features.monthly_density(films).withColumnRenamed("monthly_franchise_density", "density")


def entity_appearances(spark: SparkSession, root: str, films: DataFrame) -> DataFrame:
    """``(kind, name, movie_id, roi_capped)`` for lead actors, directors and companies, names lower-cased."""
    roi = films.select(F.col("id").alias("movie_id"), "roi_capped")
    cast = bridges.cast_bridge(base.credits_table(spark, root)).where(F.col("cast_order") <= 2)
    actors = cast.join(roi, "movie_id").select(F.lit("actor").alias("kind"), F.lower("name").alias("name"), "movie_id", "roi_capped")
    roles = base.film_roles(spark, root, films.select("id", "roi_capped"))
    directors = roles.where(F.col("director").rlike(r"\S")).select(
        F.lit("director").alias("kind"), F.lower("director").alias("name"), F.col("id").alias("movie_id"), "roi_capped"
    )
    companies = films.select(F.col("id").alias("movie_id"), "roi_capped", F.explode("companies").alias("name")).where(
        F.col("name") != ""
    ).select(F.lit("company").alias("kind"), F.lower("name").alias("name"), "movie_id", "roi_capped")
    return actors.unionByName(directors).unionByName(companies)


def entity_snapshot_table(spark: SparkSession, root: str) -> tuple[DataFrame, object]:
    """(snapshot, prior): all-time smoothed ROI per (kind, lower-cased name) and the film-mean prior."""
    films = _history_base(spark, root).checkpoint()
    mean = films.select(F.avg("roi_capped")).first()[0]
    prior = F.lit(float(mean) if mean is not None else history.EMPTY_PRIOR)
    apps = entity_appearances(spark, root, films)
    snap = apps.groupBy("kind", "name").agg(F.count("*").alias("n"), F.sum("roi_capped").alias("_s"))
    k = float(history.SMOOTH_K)
    return snap.select("kind", "name", F.col("n").cast("long"), ((F.col("_s") + k * prior) / (F.col("n") + k)).alias("value")), prior


def entity_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return entity_snapshot_table(spark, root)[0]


def career_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per director: earlier credits (films directed - 1, not below 0) and distinct cast names."""
    films = clean.usable_films(base.catalogue(spark, root)).select("id")
    roles = base.film_roles(spark, root, films).where(F.col("director").rlike(r"\S")).select("id", "director")
    credits = roles.groupBy("director").agg(F.count("*").alias("_films"))
    cast = bridges.cast_bridge(base.credits_table(spark, root)).where(F.col("name") != "").select(
        F.col("movie_id").alias("id"), "name"
    )
    distinct_cast = roles.join(cast, "id").groupBy("director").agg(F.count_distinct("name").alias("distinct_cast"))
    out = credits.join(distinct_cast, "director", "left")
    return out.select(
        "director",
        F.greatest(F.col("_films") - 1, F.lit(0)).cast("int").alias("credits"),
        F.coalesce("distinct_cast", F.lit(0)).cast("long").alias("distinct_cast"),
    )


# ---- profiles --------------------------------------------------------------

def _distinct_raw(spark: SparkSession, root: str) -> DataFrame:
    return clean.distinct_by_key(read_table(spark, root, "movies"), "id")


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_report(_distinct_raw(spark, root))


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return profile.coverage_report(_distinct_raw(spark, root))


def constant_features(spark: SparkSession, root: str, threshold: float = 0.97) -> DataFrame:
    return profile.constant_features(_distinct_raw(spark, root), threshold)


def measurement_levels(spark: SparkSession, root: str) -> DataFrame:
    return profile.measurement_levels(_distinct_raw(spark, root))


def _usable_raw(spark: SparkSession, root: str) -> DataFrame:
    return clean.usable_films(base.catalogue(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.numeric_summary(_usable_raw(spark, root), PROFILE_NUMERICS)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return profile.iqr_outliers(_usable_raw(spark, root), PROFILE_NUMERICS)


def skew_report(spark: SparkSession, root: str, ignore_zeros: bool = False) -> DataFrame:
    return profile.skew_report(_usable_raw(spark, root), SKEWED, ignore_zeros)


def group_histogram(spark: SparkSession, root: str, bins: int = 40) -> DataFrame:
    films = _usable(spark, root).select("hit", log1p_col("budget_adjusted").alias("x"))
    return profile.group_histogram(films, "hit", "x", bins)


def flagged(spark: SparkSession, root: str) -> DataFrame:
    return features.structural_columns(_usable(spark, root))


def rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    films = encode.quartile_column(_usable(spark, root), "budget_adjusted", "budget_quartile")
    _, band = money.budget_band("budget_adjusted")
    segments = {
        "budget_quartile": F.col("budget_quartile"),
        "season": F.col("season"),
        "decade": F.col("decade"),
        "split": F.col("split"),
        "budget_band": F.coalesce(band, F.lit("null")),
    }
    return profile.rate_by_segments(films, segments)


def rate_by_flag(spark: SparkSession, root: str) -> DataFrame:
    return profile.rate_by_flags(flagged(spark, root), FLAGS)


def rate_pivot(spark: SparkSession, root: str) -> DataFrame:
    films = encode.quartile_column(_usable(spark, root), "budget_adjusted")
    return films.groupBy("quartile", "season").agg(F.count("*").alias("n"), F.avg("hit").alias("hit_rate"))


def bridge_cardinality(spark: SparkSession, root: str) -> DataFrame:
    credits = base.credits_table(spark, root)
    movies = read_table(spark, root, "movies")
    return profile.bridge_cardinality(
        {
            "cast": (bridges.cast_bridge(credits), "person_id"),
            "crew": (bridges.crew_bridge(credits), "person_id"),
            "keywords": (bridges.keyword_bridge(movies), "keyword_id"),
            "companies": (bridges.company_bridge(movies), "company_id"),
        }
    )


READINESS_COLUMNS = [
    "id", "factor", "budget_adjusted", "revenue_adjusted",
    "num_companies", "num_genres", "num_countries", "num_languages", "is_us_production", "is_english",
    "kw_sequel", "kw_independent_film", "has_homepage", "is_franchise", *GENRE_FLAGS, "hit",
]


def readiness_report(spark: SparkSession, root: str) -> DataFrame:
    return profile.readiness_checks(flagged(spark, root).select(*READINESS_COLUMNS))


def label_shift(spark: SparkSession, root: str) -> DataFrame:
    """Label rate overall and per split under three hit definitions, with the test - train gap."""
    films = _usable(spark, root)
    defs = {
        "adjusted_100m": F.col("hit"),
        "nominal_100m": (F.col("revenue") >= 100_000_000).cast("int"),
        "roi_2x": (F.col("revenue") >= 2 * F.col("budget")).cast("int"),
    }
    arr = F.array(*[F.struct(F.lit(n).alias("d"), c.alias("y")) for n, c in defs.items()])
    long = films.select("split", F.explode(arr).alias("_l")).select(F.col("_l.d").alias("definition"), "split", F.col("_l.y").alias("y"))
    rate = {s: F.avg(F.when(F.col("split") == s, F.col("y"))) for s in ("train", "val", "test")}
    out = long.groupBy("definition").agg(
        F.avg("y").alias("overall"), rate["train"].alias("train"), rate["val"].alias("val"), rate["test"].alias("test")
    )
    return out.withColumn("gap_points", 100 * (F.col("test") - F.col("train")))


def top_values(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    films = _usable_raw(spark, root)
    return profile.top_values(films, "keywords", k, "keyword").unionByName(profile.top_values(films, "companies", k, "company"))


# ---- significance screens --------------------------------------------------

def chi_square_screen(spark: SparkSession, root: str) -> DataFrame:
    return stats.chi_square(flagged(spark, root), FLAGS, "hit", name="flag")


def mann_whitney_screen(spark: SparkSession, root: str) -> DataFrame:
    return stats.mann_whitney(flagged(spark, root), SCREEN_NUMERICS, "hit")


def univariate_screening(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Chi-square for features with at most 10 distinct values, else the rank test; Bonferroni cut."""
    films = flagged(spark, root)
    feats = [*FLAGS, *SCREEN_NUMERICS]
    long = stats.long_values(films, feats, ["hit"])
    distinct = long.groupBy("feature").agg(
        F.count_distinct("value").alias("_nd"),
        F.avg(F.when(F.col("value") == 1, F.col("hit"))).alias("_rate_eq1"),
        F.avg(F.when(F.col("value") > 0, F.col("hit"))).alias("_rate_pos"),
    )
    chi = stats.chi_square(films, feats, "hit").select("feature", F.col("p_value").alias("_p_chi"))
    mw = stats.mann_whitney(films, feats, "hit").select("feature", F.col("p_value").alias("_p_mw"))
    joined = distinct.join(chi, "feature", "left").join(mw, "feature", "left")
    use_chi = F.col("_nd") <= 10
    p = F.when(use_chi, F.col("_p_chi")).otherwise(F.col("_p_mw"))
    return joined.select(
        "feature",
        F.when(use_chi, "chi_square").otherwise("mann_whitney").alias("test"),
        p.alias("p_value"),
        F.coalesce(p < F.lit(alpha / len(feats)), F.lit(False)).alias("significant"),
        F.when(use_chi, F.col("_rate_eq1")).otherwise(F.col("_rate_pos")).alias("pos_hit_rate"),
    )
