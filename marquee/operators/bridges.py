"""JSON arrays exploded into long bridge tables, and per-role picks from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.json_cells import json_objects
from marquee.operators.clean import distinct_by_key

# Bridge layouts: output column -> (JSON field, Spark type, default when missing).
CAST_FIELDS = {
    "person_id": ("id", "long", None),
    "name": ("name", "string", ""),
    "character": ("character", "string", ""),
    "gender": ("gender", "int", 0),
    "cast_order": ("order", "int", 999),
}
CREW_FIELDS = {
    "person_id": ("id", "long", None),
    "name": ("name", "string", ""),
    "department": ("department", "string", ""),
    "job": ("job", "string", ""),
    "gender": ("gender", "int", 0),
}
KEYWORD_FIELDS = {"keyword_id": ("id", "long", None), "keyword_name": ("name", "string", "")}
COMPANY_FIELDS = {"company_id": ("id", "long", None), "company_name": ("name", "string", "")}


def explode_json(
    df: DataFrame,
    parent_key: str,
    json_col: str,
    fields: Mapping[str, tuple[str, str, object]],
    parent_alias: str | None = None,
) -> DataFrame:
    """One row per JSON object of an array cell, keyed by parent and position.

    ``pos`` is the 0-based position of the element in the array, so non-object
    elements leave gaps but never shift positions. Missing fields take the
    default of their layout (lenient cast: bad text becomes the default too).
    Null, malformed and empty cells give no rows.
    """
    exploded = df.select(F.col(parent_key).alias(parent_alias or parent_key), F.posexplode(json_objects(json_col)).alias("pos", "_e"))
    objects = exploded.where(F.col("_e").isNotNull())
    cols = []
    for out, (field, typ, default) in fields.items():
        raw = F.col("_e")[field].try_cast(typ)
        value = raw if default is None else F.coalesce(raw, F.lit(default).cast(typ))
        cols.append(value.alias(out))
    return objects.select(parent_alias or parent_key, F.col("pos").cast("int").alias("pos"), *cols)


def cast_bridge(credits: DataFrame) -> DataFrame:
    return explode_json(distinct_by_key(credits, "movie_id"), "movie_id", "cast", CAST_FIELDS)


def crew_bridge(credits: DataFrame) -> DataFrame:
    return explode_json(distinct_by_key(credits, "movie_id"), "movie_id", "crew", CREW_FIELDS)


def keyword_bridge(movies: DataFrame) -> DataFrame:
    return explode_json(distinct_by_key(movies, "id"), "id", "keywords", KEYWORD_FIELDS, "movie_id")


def company_bridge(movies: DataFrame) -> DataFrame:
    return explode_json(distinct_by_key(movies, "id"), "id", "production_companies", COMPANY_FIELDS, "movie_id")


def semi_join_children(children: DataFrame, parents: DataFrame, child_key: str = "movie_id", parent_key: str = "id") -> DataFrame:
    """Children whose key is among the parents' keys; no parent column is added."""
    keys = parents.select(F.col(parent_key).alias(child_key))
    return children.join(keys, child_key, "left_semi")


def first_by_job(crew: DataFrame, jobs: Mapping[str, str], key: str = "movie_id") -> DataFrame:
    """Per parent, the name of the lowest-position crew element for each job.

    ``jobs`` maps an output column to the exact job title. One aggregation
    serves all roles; films without the role get null here.
    """
    aggs = [
        F.min_by("name", F.when(F.col("job") == title, F.col("pos"))).alias(out) for out, title in jobs.items()
    ]
    return crew.where(F.col("job").isin(list(jobs.values()))).groupBy(key).agg(*aggs)


ROLE_JOBS = {"director": "Director", "cinematographer": "Director of Photography"}


def attach_roles(films: DataFrame, crew: DataFrame, jobs: Mapping[str, str] = ROLE_JOBS, key: str = "id") -> DataFrame:
    """Left-join each film's first-listed person per role; absent roles become ''."""
    roles = first_by_job(crew, jobs).withColumnRenamed("movie_id", key)
    joined = films.join(roles, key, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in jobs})

