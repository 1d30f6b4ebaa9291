"""Shared lazy building blocks of the film jobs.

Each function returns a lazy DataFrame; jobs compose them and Catalyst
prunes the columns and pushes the filters each job does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import flag
from marquee.functions.dates import calendar_columns
from marquee.functions.flags import franchise_flag, has_text
from marquee.operators import bridges, clean, money
from marquee.operators.splits import temporal_split_column
from marquee.sources.tables import read_table


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films with typed dates and parsed lists (``parse_catalogue``)."""
    return clean.parse_catalogue(read_table(spark, root, "movies"))


def yearly_index(spark: SparkSession, root: str) -> DataFrame:
    return money.annual_index(read_table(spark, root, "price_index_monthly"))


def with_calendar(films: DataFrame, date_col: str = "release_date") -> DataFrame:
    return films.withColumns(calendar_columns(date_col))


def adjusted_films(spark: SparkSession, root: str, films: DataFrame | None = None) -> DataFrame:
    """Films with calendar columns, the inflation factor, adjusted money and the hit label."""
    films = with_calendar(films if films is not None else catalogue(spark, root))
    adj = money.adjust_to_base(films, yearly_index(spark, root))
    return adj.withColumn("hit", money.threshold_label("revenue_adjusted"))


def usable_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Usable films with calendar, adjusted money, ``hit`` and temporal ``split``."""
    films = clean.usable_films(catalogue(spark, root))
    return adjusted_films(spark, root, films).withColumn("split", temporal_split_column("year"))


def usable_with_roi(spark: SparkSession, root: str, q: float = 0.99) -> DataFrame:
    """Usable films with ``roi`` and ``roi_capped`` at the ``q`` quantile over usable films."""
    films = clean.usable_films(catalogue(spark, root)).withColumn("roi", money.roi())
    return money.cap_at_quantile(films, "roi", q)


def text_flag_columns(films: DataFrame) -> DataFrame:
    return films.withColumns(
        {
            "has_homepage": has_text("homepage"),
            "is_franchise": franchise_flag("keywords", "title"),
        }
    )


def credits_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "credits")


def film_roles(spark: SparkSession, root: str, films: DataFrame) -> DataFrame:
    """Films with their first-listed ``director`` and ``cinematographer`` ('' if none)."""
    crew = bridges.crew_bridge(credits_table(spark, root))
    return bridges.attach_roles(films, crew)


def is_positive(col: str):
    return flag(F.col(col) > 0)
