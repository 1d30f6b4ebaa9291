"""Jobs around the training table: the model's input matrix, and how far served features are from it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import flag
from marquee.functions.flags import US_SPELLINGS, franchise_flag
from marquee.operators import bridges, clean, encode, requests
from marquee.operators.models import quoted
from marquee.plans import analysis_jobs, base, features
from marquee.session import output_path

BASE_COLUMNS = features.MODEL_FEATURES[:15]
LABEL_PREFIXES = ("genre_", "kw_")
#: Values that differ by at most this share of the larger one count as equal.
TOLERANCE = 1e-6


def label_names(films: DataFrame, top_k: int) -> list[tuple[str, str, str]]:
    """``(column, list column, label)`` for every genre and the ``top_k`` most frequent keywords of the films."""
    genres = encode.fit_vocabulary(films, "genres")
    keywords = encode.fit_vocabulary(films, "keywords", top_k)
    return [(f"genre_{g}", "genres", g) for g, _ in genres] + [(encode.slug(k, "kw_"), "keywords", k) for k, _ in keywords]


def training_matrix(spark: SparkSession, root: str, top_k: int = 20) -> DataFrame:
    """The selected columns of the training matrix with their order, origin, nulls and mean.

    Genres and frequent keywords are encoded as they occur and selected by
    name prefix, so new labels join without a change of code. The matrix
    itself is written with ``id`` and ``hit``.
    """
    films = clean.usable_films(base.catalogue(spark, root)).select("id", "genres", "keywords")
    flags = encode.label_flags(label_names(films, top_k))
    table = features.feature_table(spark, root).select("id", "hit", *BASE_COLUMNS)
    encoded = films.select("id", *[value.alias(name) for name, value in flags.items()])
    matrix = table.join(encoded, "id")
    selected = encode.select_columns(matrix, BASE_COLUMNS, LABEL_PREFIXES)
    path = output_path(spark, "training_matrix")
    matrix.select("id", "hit", *map(quoted, selected)).write.parquet(path)
    return column_report(spark.read.parquet(path), selected)


def column_report(matrix: DataFrame, selected: list[str]) -> DataFrame:
    """``column, position, source, nulls, mean`` of each selected column, from one pass over the matrix."""
    rows = [
        F.struct(
            F.lit(name).alias("column"), F.lit(i).alias("position"),
            F.lit("base" if name in BASE_COLUMNS else "prefix").alias("source"),
            F.count_if(F.col(quoted(name)).isNull()).alias("nulls"), F.avg(quoted(name)).alias("mean"),
        )
        for i, name in enumerate(selected, 1)
    ]
    return matrix.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def films_as_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every usable film in the form of a scoring request, keyed by ``id``."""
    films = clean.usable_films(base.catalogue(spark, root)).select(
        "id", "title", "keywords", F.col("companies").alias("production_companies"), F.col("countries").alias("production_countries"))
    leads = bridges.cast_bridge(base.credits_table(spark, root)).where(F.col("cast_order") <= 2).groupBy(
        F.col("movie_id").alias("id")).agg(F.collect_list("name").alias("lead_actors"))
    return base.film_roles(spark, root, films).join(leads, "id", "left")


def served_values(films: DataFrame, snapshot: DataFrame, prior: Column, careers: DataFrame) -> DataFrame:
    """Per film, the features that serving works out in its own way, named ``served_<feature>``.

    Serving sees names and keywords in any case, looks returns up in the
    all-time ``snapshot`` and takes a director's counts from ``careers``.
    """
    keywords = F.transform("keywords", F.lower)
    values = {
        "is_us_production": flag(F.arrays_overlap(F.transform("production_countries", F.upper), F.array(*map(F.lit, US_SPELLINGS)))),
        "is_franchise": franchise_flag(keywords, "title"),
        "kw_independent_film": flag(F.array_contains(keywords, "independent film")),
        "kw_sequel": flag(F.array_contains(keywords, "sequel")),
        "director_film_count": F.coalesce("credits", F.lit(0)),
        "director_collab_count": F.coalesce("distinct_cast", F.lit(0)),
        "actor_hist_roi": F.col("actor_roi"),
        "company_hist_roi": F.col("company_roi"),
    }
    actors = requests.snapshot_lookup(films, snapshot, prior, "id").select("id", "actor_roi")
    companies = requests.company_lookup(films, snapshot, prior, "id").select("id", "company_roi")
    known = films.join(actors, "id").join(companies, "id").join(careers, "director", "left")
    return known.select("id", *[value.alias(f"served_{name}") for name, value in values.items()])


def skew_report(films: DataFrame, pairs: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """``feature, n_films, n_differ, mean_training, mean_serving`` for each feature's two values.

    A null differs from any number but not from a null.
    """
    rows = []
    for name, (trained, served) in pairs.items():
        trained, served = trained.cast("double"), served.cast("double")
        apart = F.abs(trained - served) > TOLERANCE * F.greatest(F.abs(trained), F.abs(served))
        rows.append(F.struct(
            F.lit(name).alias("feature"), F.count("*").alias("n_films"),
            F.count_if(F.coalesce(apart, trained.isNull() != served.isNull())).alias("n_differ"),
            F.avg(trained).alias("mean_training"), F.avg(served).alias("mean_serving"),
        ))
    return films.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """For each model feature, how many films the served model would see otherwise than in training."""
    films = films_as_requests(spark, root).checkpoint()
    snapshot, prior = analysis_jobs.entity_snapshot_table(spark, root)
    served = served_values(films, snapshot.checkpoint(), prior, analysis_jobs.career_counts(spark, root))
    both = features.feature_table(spark, root).join(served, "id").withColumn("served_runtime", F.coalesce("runtime", F.lit(0.0)))
    pairs = {}
    for name in features.MODEL_FEATURES:
        own = f"served_{name}"
        pairs[name] = F.col(quoted(name)), F.col(quoted(own if own in both.columns else name))
    return skew_report(both, pairs)
