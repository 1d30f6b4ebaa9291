"""The training feature table: 26 pre-release features, the hit label, release
year and month per usable film, built as one lazy plan.

History features look only at films released strictly earlier, so a film's
features never depend on its own outcome or on later films (the ROI cap and
the smoothing prior are all-time statistics, as in the original recipe).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.flags import (
    MODEL_GENRES,
    contains_flag,
    franchise_flag,
    genre_columns,
    has_text,
    list_size,
    major_studio_flag,
)
from marquee.operators import bridges, history
from marquee.operators.splits import temporal_split_column
from marquee.plans import base

MODEL_FEATURES = [
    "budget_adjusted", "runtime", "num_companies",
    "is_major_studio", "is_us_production", "has_homepage",
    "num_genres", "is_franchise", "is_summer", "is_holiday",
    "director_film_count", "director_collab_count",
    "actor_hist_roi", "company_hist_roi", "monthly_franchise_density",
    *[f"genre_{g}" for g in MODEL_GENRES],
    "kw_independent_film", "kw_sequel",
]
FEATURE_VERSION = "v14"


def list_feature_columns() -> dict[str, Column]:
    return {
        "num_companies": list_size("companies"),
        "num_genres": list_size("genres"),
        "num_countries": list_size("countries"),
        "num_languages": list_size("languages"),
        "is_us_production": contains_flag("countries", "US"),
        "is_english": contains_flag("languages", "en"),
        "kw_sequel": contains_flag("keywords", "sequel"),
        "kw_independent_film": contains_flag("keywords", "independent film"),
    }


def structural_columns(films: DataFrame) -> DataFrame:
    """List counts, membership flags, studio, homepage, franchise and genre flags."""
    return films.withColumns(
        {
            **list_feature_columns(),
            "is_major_studio": major_studio_flag("companies"),
            "has_homepage": has_text("homepage"),
            "is_franchise": franchise_flag("keywords", "title"),
            **genre_columns("genres"),
        }
    )


def lead_appearances(spark: SparkSession, root: str, films: DataFrame) -> DataFrame:
    """Lead cast (billing order 0-2, known person) of the given films, with date and capped ROI."""
    cast = bridges.cast_bridge(base.credits_table(spark, root))
    leads = cast.where((F.col("cast_order") <= 2) & F.col("person_id").isNotNull()).select("movie_id", "person_id")
    return leads.join(films.select(F.col("id").alias("movie_id"), "release_date", "roi_capped"), "movie_id", "inner")


def lead_prior(leads: DataFrame) -> Column:
    """Mean capped ROI over lead appearances (4.7 if none), computed once and used as a literal."""
    value = leads.select(F.avg("roi_capped")).first()[0]
    return F.lit(float(value) if value is not None else history.EMPTY_PRIOR)


def actor_hist_roi(films: DataFrame, leads: DataFrame, prior: Column, k: int = history.SMOOTH_K) -> DataFrame:
    """(id, actor_hist_roi): mean over a film's leads of their smoothed earlier ROI."""
    valued = history.prior_smoothed_mean(leads, ["person_id"], "release_date", "roi_capped", "_v", prior, k)
    per_film = valued.groupBy(F.col("movie_id").alias("id")).agg(F.avg("_v").alias("actor_hist_roi"))
    return films.select("id").join(per_film, "id", "left").select(
        "id", F.coalesce("actor_hist_roi", prior).alias("actor_hist_roi")
    )


def company_appearances(films: DataFrame) -> DataFrame:
    """Each non-empty company name of each film (a name listed twice counts twice)."""
    exploded = films.select(F.col("id").alias("movie_id"), "release_date", "roi_capped", F.explode("companies").alias("company_name"))
    return exploded.where(F.col("company_name") != "")


def company_hist_roi(films: DataFrame, prior: Column, k: int = history.SMOOTH_K) -> DataFrame:
    """(id, company_hist_roi): the strongest company's smoothed earlier ROI."""
    apps = company_appearances(films)
    valued = history.prior_smoothed_mean(apps, ["company_name"], "release_date", "roi_capped", "_v", prior, k)
    per_film = valued.groupBy(F.col("movie_id").alias("id")).agg(F.max("_v").alias("company_hist_roi"))
    return films.select("id").join(per_film, "id", "left").select(
        "id", F.coalesce("company_hist_roi", prior).alias("company_hist_roi")
    )


def director_counts(films_with_roles: DataFrame) -> DataFrame:
    """(id, director, cinematographer, director_film_count, director_collab_count)."""
    f = films_with_roles.select("id", "release_date", "director", "cinematographer")
    f = history.prior_count(f, "director", "release_date", "director_film_count")
    f = history.prior_count(f, ["director", "cinematographer"], "release_date", "director_collab_count")
    return f.select("id", "director", "cinematographer", "director_film_count", "director_collab_count")


def monthly_density(films: DataFrame) -> DataFrame:
    """(id, monthly_franchise_density) over films of the same year and month."""
    flagged = films.select("id", "year", "month", franchise_flag("keywords", "title").alias("is_franchise"))
    return history.cohort_share(flagged, ["year", "month"], "is_franchise", "monthly_franchise_density").select(
        "id", "monthly_franchise_density"
    )


def month_fallback(films: DataFrame) -> DataFrame:
    """(month, density): franchise share over films of that month in any year."""
    flagged = films.select("month", franchise_flag("keywords", "title").alias("is_franchise"))
    return flagged.groupBy("month").agg(F.avg("is_franchise").alias("density"))


def history_frame(spark: SparkSession, root: str) -> DataFrame:
    """Usable films with calendar columns, capped ROI, adjusted money, hit and split."""
    return base.adjusted_films(spark, root, base.usable_with_roi(spark, root)).withColumn(
        "split", temporal_split_column("year")
    )


def history_events(films: DataFrame, leads: DataFrame, roles: DataFrame) -> DataFrame:
    """All appearance kinds as one long table ``(kind, entity, movie_id, release_date, value)``.

    Lead actors and companies carry capped ROI; directors and
    director-cinematographer pairs only count, and blank names are left out.
    One history pass over this union serves every history feature.
    """
    actor = leads.select(F.lit("actor").alias("kind"), F.col("person_id").cast("string").alias("entity"),
                         "movie_id", "release_date", F.col("roi_capped").alias("value"))
    company = company_appearances(films).select(F.lit("company").alias("kind"), F.col("company_name").alias("entity"),
                                                "movie_id", "release_date", F.col("roi_capped").alias("value"))
    r = roles.where(F.col("director") != "")
    director = r.select(F.lit("director").alias("kind"), F.col("director").alias("entity"),
                        F.col("id").alias("movie_id"), "release_date", F.lit(None).cast("double").alias("value"))
    pair = r.where(F.col("cinematographer") != "").select(
        F.lit("pair").alias("kind"), F.to_json(F.array("director", "cinematographer")).alias("entity"),
        F.col("id").alias("movie_id"), "release_date", F.lit(None).cast("double").alias("value"))
    return actor.unionByName(company).unionByName(director).unionByName(pair)


def history_features(events: DataFrame, prior: Column, k: int = history.SMOOTH_K) -> DataFrame:
    """Per film: actor mean, company max of smoothed earlier ROI; director and pair counts."""
    valued = history.with_prior_totals(events, ["kind", "entity"], "release_date", "value")
    smooth = history.smoothed_mean(F.col("k_before"), F.col("s_before"), prior, k)
    kind = F.col("kind")
    return valued.groupBy(F.col("movie_id").alias("id")).agg(
        F.avg(F.when(kind == "actor", smooth)).alias("actor_hist_roi"),
        F.max(F.when(kind == "company", smooth)).alias("company_hist_roi"),
        F.max(F.when(kind == "director", F.col("n_before"))).cast("int").alias("director_film_count"),
        F.max(F.when(kind == "pair", F.col("n_before"))).cast("int").alias("director_collab_count"),
    )


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw catalogue, credits and price index -> 26 features, hit, release year and month.

    The usable-film base is checkpointed once into the shared work folder
    because five branches read it (history events, the two scalar statistics
    and the final projection): the catalogue's JSON cells are parsed once,
    every branch plans against a short scan, and a lost executor's share is
    read back rather than recomputed from the raw tables. So are the lead cast
    and the films' directors, which the history reads several times.
    """
    films = structural_columns(history_frame(spark, root)).checkpoint()
    leads = lead_appearances(spark, root, films).checkpoint()
    prior = lead_prior(leads)
    roles = base.film_roles(spark, root, films.select("id", "release_date")).checkpoint()
    hist = history_features(history_events(films, leads, roles), prior)
    density = monthly_density(films)
    out = films.join(hist, "id", "left").join(density, "id", "left").withColumns(
        {
            "actor_hist_roi": F.coalesce("actor_hist_roi", prior),
            "company_hist_roi": F.coalesce("company_hist_roi", prior),
            "director_film_count": F.coalesce("director_film_count", F.lit(0)),
            "director_collab_count": F.coalesce("director_collab_count", F.lit(0)),
        }
    )
    return out.select(
        "id",
        *MODEL_FEATURES,
        "hit",
        F.col("year").alias("release_year"),
        F.col("month").alias("release_month"),
    )
