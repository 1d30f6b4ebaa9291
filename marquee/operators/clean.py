"""Catalogue parsing, deduplication, usability and plausibility filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import parse_iso_date
from marquee.functions.json_cells import is_malformed_array, json_field_list

# JSON cells of the catalogue: (source column, field, parsed list column).
CATALOGUE_LISTS = [
    ("genres", "name", "genres"),
    ("keywords", "name", "keywords"),
    ("production_companies", "name", "companies"),
    ("production_countries", "iso_3166_1", "countries"),
    ("spoken_languages", "iso_639_1", "languages"),
]


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Collapse rows repeated under a key (the repeats are exact copies)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def parse_catalogue(movies: DataFrame, key: str = "id") -> DataFrame:
    """Distinct films with a typed release date and list columns.

    ``release_date`` becomes a DATE (null unless a real ``YYYY-MM-DD`` date);
    the five JSON cells become ``genres``, ``keywords``, ``companies``,
    ``countries`` and ``languages``. The raw text keeps its name with a
    ``_json`` suffix; other columns are unchanged.
    """
    films = distinct_by_key(movies, key)
    parsed = {dst: json_field_list(src, field) for src, field, dst in CATALOGUE_LISTS}
    raw = {f"{src}_json": F.col(src) for src, _, _ in CATALOGUE_LISTS}
    return films.withColumns({**raw, "release_date_text": F.col("release_date")}).withColumns(
        {"release_date": parse_iso_date("release_date_text"), **parsed}
    ).drop(*[src for src, _, dst in CATALOGUE_LISTS if src != dst])


def malformed_json_counts(movies: DataFrame, key: str = "id") -> DataFrame:
    """Per JSON column of distinct films: cells that are present but not a JSON array."""
    films = distinct_by_key(movies, key)
    aggs = [F.count_if(is_malformed_array(src)).alias(src) for src, _, _ in CATALOGUE_LISTS]
    wide = films.agg(*aggs)
    return wide.unpivot([], [src for src, _, _ in CATALOGUE_LISTS], "column", "n_malformed")


def usable_condition(budget="budget", revenue="revenue", date="release_date") -> Column:
    return (F.col(budget) > 0) & (F.col(revenue) > 0) & F.col(date).isNotNull()


def usable_films(films: DataFrame) -> DataFrame:
    """Films with a known budget and revenue (0 means unknown) and a valid date."""
    return films.where(usable_condition())


def usable_report(films: DataFrame) -> DataFrame:
    """How many films have a zero budget, a zero revenue or a bad date, and how many survive.

    A film counts under every condition it meets; ``kept`` counts survivors.
    All counts come from one aggregation.
    """
    wide = films.agg(
        F.count_if(F.col("budget") == 0).alias("budget_zero"),
        F.count_if(F.col("revenue") == 0).alias("revenue_zero"),
        F.count_if(F.col("release_date").isNull()).alias("bad_date"),
        F.count_if(usable_condition()).alias("kept"),
    )
    reasons = ["budget_zero", "revenue_zero", "bad_date", "kept"]
    long = wide.unpivot([], reasons, "reason", "n")
    order = F.array_position(F.array(*[F.lit(r) for r in reasons]), F.col("reason"))
    return long.orderBy(order).select("reason", F.col("n").cast("long").alias("n"))


def plausibility_rules(runtime="runtime", year="year", rating="vote_average", votes="vote_count"):
    """Ordered (name, predicate) rules; a null operand never breaks a rule."""
    return [
        ("runtime_range", (F.col(runtime) < 40) | (F.col(runtime) > 300)),
        ("year_min", F.col(year) < 1900),
        ("low_rating", (F.col(rating) < 1) & (F.col(votes) < 10)),
    ]


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate is true, null when none is.

    ``coalesce(pred, false)`` keeps rows with null operands, which
    ``where(~pred)`` would silently drop.
    """
    expr = None
    for name, pred in rules:
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def apply_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Adds ``broken_rule`` and ``kept`` columns."""
    return df.withColumn("broken_rule", first_broken_rule(rules)).withColumn(
        "kept", F.col("broken_rule").isNull()
    )


def rule_counts(flagged: DataFrame) -> DataFrame:
    """Films charged to each rule, plus the kept count, from ``apply_rules`` output."""
    return (
        flagged.groupBy(F.coalesce("broken_rule", F.lit("kept")).alias("rule"))
        .agg(F.count("*").alias("n"))
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object], casts: Mapping[str, str] | None = None) -> DataFrame:
    """Lenient numeric casts (bad text becomes null) followed by constant fills."""
    out = df
    for col, typ in (casts or {}).items():
        out = out.withColumn(col, F.col(col).try_cast(typ))
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def composite_key_match(left: DataFrame, right: DataFrame, keys: list[str], take: list[str], order: str) -> DataFrame:
    """Left rows with ``take`` columns of the first right row whose ``keys`` all match, null matching null.

    "First" is the smallest ``order`` value among the matches. The right side
    is first reduced to one row per distinct key (with the number of
    matches), so the join never multiplies left rows and a popular key costs
    one reduced row; the null-safe equality stays an equi-join.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in [order, *take]]), F.col(order))
    reduced = right.groupBy(*keys).agg(first.alias("_first"), F.count("*").alias("matches"))
    reduced = reduced.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first", "matches")
    cond = [left[k].eqNullSafe(reduced[f"_k_{k}"]) for k in keys]
    joined = left.join(reduced, cond, "left")
    return joined.select(*[left[c] for c in left.columns],
                         *[F.col("_first")[c].alias(c if c not in left.columns else f"matched_{c}") for c in [order, *take]],
                         F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"))
