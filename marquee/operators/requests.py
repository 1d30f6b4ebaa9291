"""Scoring requests: validation with reasons, serving-time lookups against
catalogue snapshots, and arrival reports.

Requests are the large, skewed table (one upcoming title can be a tenth of
all traffic). Lookups therefore reduce requests to their distinct names
before any theta-style matching, and equi-joins are left to adaptive query
execution, which broadcasts a side only after measuring it and splits
skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.clean import distinct_by_key

LIST_FIELDS = ["genres", "production_companies", "production_countries", "lead_actors", "keywords"]


def empty_list() -> Column:
    return F.array().cast("array<string>")


MAX_RUNTIME = 600.0
# Defaults of absent request fields.
REQUEST_DEFAULTS = {"title": "", "release_date": "2010-01-01", "belongs_to_collection": False}


def validate_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Distinct requests with defaults applied, ``accepted`` and the ordered failed-rule ``reasons``.

    budget and runtime default to 0; a negative budget fails
    'budget_negative', a runtime below 0 or above 600 fails
    'runtime_out_of_range'. Values are not trimmed or case-folded here.
    """
    df = distinct_by_key(requests, key)
    filled = df.withColumns(
        {
            "budget": F.coalesce(F.col("budget"), F.lit(0.0)),
            "runtime": F.coalesce(F.col("runtime"), F.lit(0.0)),
            **{c: F.coalesce(F.col(c), F.lit(v)) for c, v in REQUEST_DEFAULTS.items()},
            **{c: F.coalesce(F.col(c), empty_list()) for c in LIST_FIELDS},
        }
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("budget") < 0, F.lit("budget_negative")),
            F.when((F.col("runtime") < 0) | (F.col("runtime") > MAX_RUNTIME), F.lit("runtime_out_of_range")),
        )
    )
    return filled.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def arrival_report(requests: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per day of arrival: rows, distinct requests, exact retries and late arrivals.

    A row is late when the client clock is more than ``late_after_hours``
    behind the arrival time. Retries are exact repeats of a request row.
    """
    lag_hours = (F.col("received_at").cast("double") - F.col("sent_at").cast("double")) / 3600.0
    day = F.to_date("received_at").alias("day")
    per_row = requests.select(day, "request_id", lag_hours.alias("_lag"))
    daily = per_row.groupBy("day").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("request_id").alias("n_requests"),
        F.count_if(F.col("_lag") > late_after_hours).alias("n_late_rows"),
        F.count_if(F.col("_lag").isNull()).alias("n_without_client_clock"),
        F.max("_lag").alias("max_lag_hours"),
    )
    return daily.select(
        "day", F.col("n_rows").cast("long"), F.col("n_requests").cast("long"),
        (F.col("n_rows") - F.col("n_requests")).cast("long").alias("n_retries"),
        F.col("n_late_rows").cast("long"), F.col("n_without_client_clock").cast("long"), "max_lag_hours",
    )


def clean_names(arr) -> Column:
    """Trimmed, lower-cased, non-empty names of a list."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.filter(F.transform(F.coalesce(a, empty_list()), lambda n: F.lower(F.trim(n))), lambda n: n != "")


def mean_snapshot_value(requests: DataFrame, key: str, names: Column, snapshot: DataFrame, out: str) -> DataFrame:
    """(key, out): mean snapshot value over a request's names found in the snapshot, repeats counted."""
    exploded = requests.select(key, F.explode(names).alias("name"))
    found = exploded.join(snapshot.select("name", "value"), "name")
    return found.groupBy(key).agg(F.avg("value").alias(out))


def snapshot_lookup(requests: DataFrame, snapshot: DataFrame, prior: Column, key: str = "request_id") -> DataFrame:
    """ln(1 + mean actor value) and ln(1 + director value); ln(1 + prior) when nothing matches."""
    actors = snapshot.where(F.col("kind") == "actor")
    directors = snapshot.where(F.col("kind") == "director")
    base = requests.select(key, clean_names("lead_actors").alias("_actors"), F.lower(F.trim("director")).alias("_director"))
    actor_mean = mean_snapshot_value(base, key, F.col("_actors"), actors, "_a")
    director = base.join(directors.select(F.col("name").alias("_director"), F.col("value").alias("_d")), "_director", "left")
    out = director.join(actor_mean, key, "left")
    return out.select(
        key,
        F.log1p(F.coalesce("_a", prior)).alias("actor_roi"),
        F.log1p(F.coalesce("_d", prior)).alias("director_roi"),
    )


def all_substrings(s: Column) -> Column:
    """Every distinct non-empty substring of a string (O(length^2) of them)."""
    n = F.length(s)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    nested = F.transform(starts, lambda i: F.transform(F.sequence(i, F.greatest(n, i)), lambda j: F.substring(s, i, j - i + 1)))
    return F.filter(F.array_distinct(F.flatten(nested)), lambda x: x != "")


def substring_matches(names: DataFrame, keys: DataFrame) -> DataFrame:
    """For each distinct name, the first key (ascending) that contains it or that it contains.

    Both directions become equi-joins on exploded substrings, so no pair of
    unrelated strings is ever compared. Key substrings are first reduced to
    their smallest key, so a short name contained in many keys joins one
    row rather than all of them.
    """
    key_subs = keys.select("key", F.explode(all_substrings(F.col("key"))).alias("name"))
    inside_key = names.join(key_subs.groupBy("name").agg(F.min("key").alias("key")), "name")
    name_subs = names.select("name", F.explode(all_substrings(F.col("name"))).alias("key"))
    key_inside = name_subs.join(keys.select("key"), "key")
    both = inside_key.select("name", "key").unionByName(key_inside.select("name", "key"))
    return both.groupBy("name").agg(F.min("key").alias("key"))


def company_lookup(requests: DataFrame, snapshot: DataFrame, prior: Column, key: str = "request_id",
                   combine: Callable[[str], Column] = F.avg) -> DataFrame:
    """Company return per request: exact matches if any, else substring matches, else the prior.

    ``combine`` joins the values of a request's companies.
    """
    companies = snapshot.where(F.col("kind") == "company").select(F.col("name").alias("key"), "value")
    names = requests.select(key, F.explode(clean_names("production_companies")).alias("name"))
    exact = names.join(companies.withColumnRenamed("key", "name"), "name")
    exact_mean = exact.groupBy(key).agg(combine("value").alias("_exact"))
    misses = names.join(exact_mean.select(key), key, "left_anti")
    distinct_misses = misses.select("name").distinct()
    matched = substring_matches(distinct_misses, companies.select("key")).join(companies, "key")
    sub_mean = misses.join(matched.select("name", "value"), "name").groupBy(key).agg(combine("value").alias("_sub"))
    out = requests.select(key).join(exact_mean, key, "left").join(sub_mean, key, "left")
    return out.select(
        key,
        F.log1p(F.coalesce("_exact", "_sub", prior)).alias("company_roi"),
        F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_sub").isNotNull(), "substring").otherwise("none").alias("match"),
    )


LEAD_ACTORS = 3


def lead_history(requests: DataFrame, snapshot: DataFrame, prior: Column, key: str = "request_id") -> DataFrame:
    """(key, actor_hist_roi): mean return of the lead actors; one without earlier films counts as the prior."""
    leads = requests.select(key, F.explode(F.slice(clean_names("lead_actors"), 1, LEAD_ACTORS)).alias("name"))
    known = snapshot.where(F.col("kind") == "actor").select("name", "value")
    return leads.join(known, "name", "left").groupBy(key).agg(F.avg(F.coalesce("value", prior)).alias("actor_hist_roi"))


def strongest_company(requests: DataFrame, snapshot: DataFrame, prior: Column, key: str = "request_id") -> DataFrame:
    """(key, company_hist_roi): the best return among a request's companies; a new company counts as the prior.

    Names are matched in part only where none matches exactly.
    """
    known = snapshot.where(F.col("kind") == "company").select("name")
    names = requests.select(key, F.explode(clean_names("production_companies")).alias("name"))
    new = names.join(known, "name", "left_anti").select(key).distinct().withColumn("_new", F.lit(True))
    best = company_lookup(requests, snapshot, prior, key, F.max).join(new, key, "left")
    value = F.expm1("company_roi")
    beside_new = F.col("_new") & (F.col("match") == "exact")
    return best.select(key, F.when(beside_new, F.greatest(value, prior)).otherwise(value).alias("company_hist_roi"))


FALLBACK_DENSITY = 0.3


def franchise_fallback(requests: DataFrame, year_month: DataFrame, month: DataFrame, key: str = "request_id",
                       date_col: str = "_date") -> DataFrame:
    """Catalogue franchise share for the request's (year, month), else its month, else 0.3.

    Both density tables have at most one row per calendar month, so they are
    broadcast.
    """
    dated = requests.select(key, F.year(date_col).alias("_y"), F.month(date_col).alias("_m"))
    ym = F.broadcast(year_month.select(F.col("year").alias("_y"), F.col("month").alias("_m"), F.col("density").alias("_ym")))
    mo = F.broadcast(month.select(F.col("month").alias("_m"), F.col("density").alias("_mo")))
    joined = dated.join(ym, ["_y", "_m"], "left").join(mo, "_m", "left")
    return joined.select(
        key,
        F.coalesce("_ym", "_mo", F.lit(FALLBACK_DENSITY)).alias("density"),
        F.when(F.col("_ym").isNotNull(), "year_month").when(F.col("_mo").isNotNull(), "month").otherwise("default").alias("source"),
    )
