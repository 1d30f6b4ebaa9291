"""Jobs over the raw catalogue and credits: parsing, cleaning, bridges and
per-film columns. Each job takes a Spark session and the folder holding the
tables and returns a lazy DataFrame; side tables go to the session's shared
work folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import parse_iso_date
from marquee.functions.flags import has_text, franchise_flag, major_studio_flag
from marquee.operators import bridges, clean, money
from marquee.plans import base
from marquee.plans.features import list_feature_columns
from marquee.session import output_path
from marquee.sources.tables import read_csv_table, read_table, write_csv_table

PARSED_COLUMNS = ["id", "title", "release_date", "budget", "revenue", "runtime",
                  "genres", "keywords", "companies", "countries", "languages"]


def catalogue_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated catalogue with parsed dates and JSON lists.

    Also writes the number of malformed JSON cells per column to a side table.
    """
    movies = read_table(spark, root, "movies")
    clean.malformed_json_counts(movies).write.mode("overwrite").parquet(output_path(spark, "malformed_json_counts"))
    return clean.parse_catalogue(movies).select(*PARSED_COLUMNS)


def annual_index(spark: SparkSession, root: str) -> DataFrame:
    """Yearly price index from the raw monthly release."""
    return base.yearly_index(spark, root)


def usable_films(spark: SparkSession, root: str) -> DataFrame:
    """Counts of films dropped for zero budget, zero revenue or a bad date, and of survivors.

    The surviving films are written to a side table.
    """
    films = base.catalogue(spark, root)
    clean.usable_films(films).select(*PARSED_COLUMNS).write.mode("overwrite").parquet(output_path(spark, "usable_films"))
    return clean.usable_report(films)


def rule_filter(spark: SparkSession, root: str) -> DataFrame:
    """The first plausibility rule each film breaks (null if none); per-rule counts are written."""
    films = base.with_calendar(base.catalogue(spark, root))
    flagged = clean.apply_rules(films, clean.plausibility_rules()).select("id", "broken_rule", "kept")
    clean.rule_counts(flagged).write.mode("overwrite").parquet(output_path(spark, "rule_counts"))
    return flagged


def cast_bridge(spark: SparkSession, root: str) -> DataFrame:
    return bridges.cast_bridge(base.credits_table(spark, root))


def crew_bridge(spark: SparkSession, root: str) -> DataFrame:
    return bridges.crew_bridge(base.credits_table(spark, root))


def keyword_bridge(spark: SparkSession, root: str) -> DataFrame:
    return bridges.keyword_bridge(read_table(spark, root, "movies"))


def company_bridge(spark: SparkSession, root: str) -> DataFrame:
    return bridges.company_bridge(read_table(spark, root, "movies"))


def children_of_survivors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct credits rows of usable films only."""
    usable = clean.usable_films(base.catalogue(spark, root))
    credits = clean.distinct_by_key(base.credits_table(spark, root), "movie_id")
    return bridges.semi_join_children(credits, usable)


def first_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Each film's first-listed director and director of photography."""
    films = base.catalogue(spark, root).select("id")
    return base.film_roles(spark, root, films).select("id", "director", "cinematographer")


def reference_slice(
    spark: SparkSession,
    root: str,
    cutoff: int = 2013,
    features: Sequence[str] = ("budget", "runtime", "popularity", "vote_count", "unknown_col"),
) -> DataFrame:
    """Drift baseline: films released up to ``cutoff`` with the requested columns of ``movies`` that exist, unchanged."""
    films = clean.distinct_by_key(read_table(spark, root, "movies"), "id")
    present = [f for f in features if f in films.columns and f != "id"]
    return films.where(F.year(parse_iso_date("release_date")) <= cutoff).select("id", *present)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    films = base.with_calendar(base.catalogue(spark, root))
    return films.select("id", "year", "month", "decade", "is_summer", "is_holiday", "season")


def list_features(spark: SparkSession, root: str) -> DataFrame:
    cols = list_feature_columns()
    return base.catalogue(spark, root).select("id", *[c.alias(n) for n, c in cols.items()])


def major_studio_flag_job(spark: SparkSession, root: str) -> DataFrame:
    return base.catalogue(spark, root).select("id", major_studio_flag("companies").alias("is_major_studio"))


def text_flags(spark: SparkSession, root: str) -> DataFrame:
    return base.catalogue(spark, root).select(
        "id", has_text("homepage").alias("has_homepage"), franchise_flag("keywords", "title").alias("is_franchise")
    )


def capped_roi(spark: SparkSession, root: str, quantile: float = 0.99) -> DataFrame:
    """Return on budget of usable films, capped at the ``quantile`` over usable films."""
    return base.usable_with_roi(spark, root, quantile).select("id", "roi", "roi_capped")


def log_columns(spark: SparkSession, root: str) -> DataFrame:
    cols = ["budget", "revenue", "popularity", "vote_count"]
    return money.log_columns(base.catalogue(spark, root), cols).select("id", *[f"{c}_log" for c in cols])


def budget_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Budget and revenue of every film in base-year money."""
    return base.adjusted_films(spark, root).select("id", "factor", "budget_adjusted", "revenue_adjusted")


def hit_label(spark: SparkSession, root: str, threshold: float = money.HIT_THRESHOLD) -> DataFrame:
    """Hit label from adjusted revenue and the threshold in each film's own year's money."""
    films = base.adjusted_films(spark, root)
    return films.select(
        "id",
        "revenue_adjusted",
        money.threshold_label("revenue_adjusted", threshold).alias("hit"),
        (F.lit(threshold) / F.col("factor")).alias("nominal_threshold"),
    )


def budget_bins(spark: SparkSession, root: str) -> DataFrame:
    """Labelled right-closed bands of adjusted budget in millions."""
    films = base.adjusted_films(spark, root)
    ordinal, label = money.budget_band("budget_adjusted")
    return films.select("id", label.alias("band"), ordinal.alias("band_ordinal"))


def composite_key_match(spark: SparkSession, root: str) -> DataFrame:
    """Recover each usable film's revenue from the catalogue without its key.

    Usable films are matched to catalogue films on (budget, release year,
    release month, runtime), a missing value matching a missing value; the
    first match (smallest id) gives the revenue, and ``matches`` counts the
    candidates, so ambiguous keys are visible rather than silently resolved.
    """
    keys = ["budget", "year", "month", "runtime"]
    all_films = base.with_calendar(base.catalogue(spark, root)).select("id", *keys, "revenue")
    usable = base.with_calendar(clean.usable_films(base.catalogue(spark, root))).select("id", *keys)
    return clean.composite_key_match(usable, all_films, keys, ["revenue"], "id")


def csv_exchange(spark: SparkSession, root: str) -> DataFrame:
    """The raw catalogue handed on as CSV with a header, as the reader of that CSV gets it."""
    path = output_path(spark, "movies_csv")
    write_csv_table(read_table(spark, root, "movies"), path)
    return read_csv_table(spark, path, "movies")
