"""End-to-end pipelines: the cleaned catalogue with its bridges, raw request
records to model features, and scoring with a saved pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import round_half_away
from marquee.functions.dates import parse_request_date
from marquee.functions.flags import MODEL_GENRES, US_SPELLINGS, has_text, list_size, major_studio_flag
from marquee.functions.columns import flag
from marquee.operators import bridges, clean, encode, history, models, money, requests
from marquee.plans import analysis_jobs, base, features, serving_jobs
from marquee.plans.features import MODEL_FEATURES
from marquee.session import output_path
from marquee.sources.tables import read_table

MODEL_VERSION = "marquee-logistic-1"


def clean_catalogue(spark: SparkSession, root: str, top_k: int = 20) -> DataFrame:
    """Raw catalogue and credits -> cleaned film table plus four bridge tables, written side by side.

    Order matters: plausibility rules, log columns and winsorising run on
    the distinct catalogue first; then the usable-film filter, bridges of the
    surviving films, genre and top-k keyword flags and the label. Returns
    the per-rule counts and the size of every written table.
    """
    films = base.with_calendar(base.catalogue(spark, root))
    flagged = clean.apply_rules(films, clean.plausibility_rules())
    kept = flagged.where("kept").drop("broken_rule", "kept")
    logged = money.log_columns(kept, ["budget", "revenue", "popularity", "vote_count"])
    _, clipped = encode.winsorize_report(logged, ["budget", "revenue", "runtime", "popularity", "vote_count"])
    usable = clean.usable_films(clipped).withColumn("roi", money.roi())
    labelled = base.adjusted_films(spark, root, usable.drop("year", "month", "decade", "is_summer", "is_holiday", "season"))
    genres = [g for g, _ in encode.fit_vocabulary(labelled, "genres")]
    keywords = encode.fit_vocabulary(labelled, "keywords", top_k)
    table = features.structural_columns(labelled)
    table = encode.multi_hot(table, "genres", genres, "genre_")
    kw_names = encode.check_slugs([k for k, _ in keywords], "kw_")
    table = table.withColumns({n: flag(F.array_contains("keywords", k)) for (k, _), n in zip(keywords, kw_names)})
    credits = clean.distinct_by_key(base.credits_table(spark, root), "movie_id")
    survivors = bridges.semi_join_children(credits, table)
    movies = read_table(spark, root, "movies")
    outputs = {
        "movies": table.drop(*[c for c in table.columns if c.endswith("_json")], "release_date_text"),
        "cast": bridges.explode_json(survivors, "movie_id", "cast", bridges.CAST_FIELDS),
        "crew": bridges.explode_json(survivors, "movie_id", "crew", bridges.CREW_FIELDS),
        "keywords": bridges.semi_join_children(bridges.keyword_bridge(movies), table),
        "companies": bridges.semi_join_children(bridges.company_bridge(movies), table),
    }
    sizes = []
    for name, df in outputs.items():
        path = output_path(spark, f"clean_{name}")
        df.write.mode("overwrite").parquet(path)
        sizes.append((f"table:{name}", spark.read.parquet(path).count()))
    counts = [(f"rule:{r['rule']}", r["n"]) for r in clean.rule_counts(flagged).collect()]
    return spark.createDataFrame(counts + sizes, "item string, n long")


def serving_lookups(spark: SparkSession, root: str) -> dict:
    """The catalogue-side tables every request lookup reads, built once and checkpointed.

    Entity snapshot, smoothed towards the same prior as the training
    features, films per director, franchise shares by (year, month) and by
    month, and the yearly price index. A stream
    prepares them before it starts, so micro-batches only join against them.
    """
    snapshot, film_prior = analysis_jobs.entity_snapshot_table(spark, root)
    films = base.usable_with_roi(spark, root).select("id", "release_date", "roi_capped").checkpoint()
    prior = features.lead_prior(features.lead_appearances(spark, root, films))
    k = float(history.SMOOTH_K)
    snapshot = snapshot.withColumn("value", F.col("value") + k * (prior - film_prior) / (F.col("n") + k))
    name = F.lower(F.trim("director"))
    directed = base.film_roles(spark, root, films.select("id")).where(name != "").groupBy(name.alias("_director")).agg(
        F.count("*").cast("int").alias("director_film_count"))
    ym, month = serving_jobs.density_tables(spark, root)
    return {
        "snapshot": snapshot.checkpoint(), "prior": prior,
        "directed": directed.checkpoint(),
        "year_month": ym.checkpoint(), "month": month.checkpoint(),
        "index": base.yearly_index(spark, root).checkpoint(),
    }


def request_columns(accepted: DataFrame, index: DataFrame) -> DataFrame:
    """Validated requests with the features that need nothing but the request and the yearly price ``index``."""
    dated = accepted.withColumn("_date", parse_request_date("release_date")).withColumns(
        {"year": F.year("_date"), "month": F.month("_date")}
    )
    adj = money.adjust_to_base(dated, index, "year", ["budget"])
    keywords = F.transform("keywords", lambda k: F.lower(k))
    countries = F.transform("production_countries", lambda c: F.upper(c))
    return adj.select(
        "request_id", "received_at", "budget_adjusted", "runtime", "_date", "director", "lead_actors", "production_companies",
        list_size("production_companies").alias("num_companies"),
        major_studio_flag("production_companies").alias("is_major_studio"),
        flag(F.arrays_overlap(countries, F.array(*[F.lit(s) for s in US_SPELLINGS]))).alias("is_us_production"),
        has_text("homepage").alias("has_homepage"),
        list_size("genres").alias("num_genres"),
        flag(F.col("belongs_to_collection") | F.array_contains(keywords, "sequel") | F.col("title").contains(":")).alias("is_franchise"),
        flag(F.col("month").isin(6, 7, 8)).alias("is_summer"),
        flag(F.col("month").isin(11, 12)).alias("is_holiday"),
        *[flag(F.array_contains("genres", g)).alias(f"genre_{g}") for g in MODEL_GENRES],
        flag(F.array_contains(keywords, "independent film")).alias("kw_independent_film"),
        flag(F.array_contains(keywords, "sequel")).alias("kw_sequel"),
    )


def request_feature_table(spark: SparkSession, root: str, accepted: DataFrame, lookups: dict | None = None) -> DataFrame:
    """Validated requests -> the 26 model features, in the training table's scale.

    The history features follow the training table's rules, with all films of
    the catalogue as earlier ones and names matched without regard to case or
    outer spaces. A request names no cinematographer, so its pair count is 0.
    The yearly price index and monthly franchise shares complete them (``lookups``, from
    :func:`serving_lookups` when not given). The requests' base columns are
    checkpointed, since four lookups read them.
    """
    lk = lookups if lookups is not None else serving_lookups(spark, root)
    snapshot, prior, directed, ym, month = lk["snapshot"], lk["prior"], lk["directed"], lk["year_month"], lk["month"]
    base_cols = request_columns(accepted, lk["index"]).checkpoint()
    actors = requests.lead_history(base_cols, snapshot, prior)
    company = requests.strongest_company(base_cols, snapshot, prior)
    density = requests.franchise_fallback(base_cols, ym, month).select("request_id", F.col("density").alias("monthly_franchise_density"))
    out = (
        base_cols.join(actors, "request_id", "left").join(company, "request_id", "left")
        .join(density, "request_id", "left").join(directed, F.lower(F.trim("director")) == F.col("_director"), "left")
        .withColumn("director_collab_count", F.lit(0))
    )
    return out.select(
        "request_id",
        *[
            F.coalesce(F.col(c), prior).alias(c) if c == "actor_hist_roi"
            else F.coalesce(F.col(c), F.lit(0)).alias(c) if c == "director_film_count"
            else F.col(c)
            for c in MODEL_FEATURES
        ],
    )


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """Accepted scoring requests -> the 26 model features."""
    return request_feature_table(spark, root, serving_jobs.accepted_requests(spark, root))


def train_served_model(spark: SparkSession, root: str, path: str | None = None) -> str:
    """Fits the served logistic pipeline on the training split of the feature table and saves it."""
    frame = features.feature_table(spark, root).where(F.col("release_year") <= 2013)
    weighted = models.with_balanced_weights(frame, frame).checkpoint()
    model = models.fitted_once(weighted, MODEL_FEATURES, {"model": "logistic", "C": 0.1},
                               lambda rows: models.logistic_estimator(rows, MODEL_FEATURES, 0.1, impute=["runtime"]))
    target = path or output_path(spark, "served_model")
    models.save_model(spark, model, target, features.FEATURE_VERSION, MODEL_FEATURES, 0.5, MODEL_VERSION)
    return target


def score_records(spark: SparkSession, records: DataFrame, model_path: str, key: str = "request_id") -> DataFrame:
    """Scores feature records with a saved pipeline.

    probability is rounded to 4 decimals for reporting; the class uses the
    unrounded probability. A feature-version mismatch is flagged per row.
    """
    model, meta = models.load_model(spark, model_path)
    scored = models.score(model, records, "_p")
    return scored.select(
        key,
        round_half_away(F.col("_p"), 4).alias("probability"),
        (F.col("_p") >= F.lit(meta["threshold"])).cast("int").alias("hit"),
        F.lit(float(meta["threshold"])).alias("threshold"),
        F.lit(meta["model_version"]).alias("model_version"),
        (F.lit(meta["feature_version"]) != F.lit(features.FEATURE_VERSION)).alias("feature_version_mismatch"),
    )


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests scored by a pipeline that is trained, saved and loaded back."""
    path = train_served_model(spark, root)
    return score_records(spark, request_features(spark, root), path)
