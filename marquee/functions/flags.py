"""List lengths, membership flags, studio alias matching and text flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.columns import as_col, flag

# Lower-case parts of the names of the eight major studios. They match anywhere
# in the space-joined company names, so "wb" also matches "Cowboy".
MAJOR_STUDIOS = [
    "warner bros", "wb", "universal", "disney", "paramount", "sony", "columbia",
    "20th century", "twentieth century fox", "lionsgate", "lions gate",
]

# Genres that get their own 0/1 model column, in model order.
MODEL_GENRES = [
    "Action", "Adventure", "Animation", "Documentary", "Drama",
    "Family", "Fantasy", "Horror", "Science Fiction",
]

# Spellings of the United States accepted in scoring requests (upper-cased).
US_SPELLINGS = ["US", "USA", "UNITED STATES OF AMERICA"]


def list_size(arr) -> Column:
    """Length of a list; a null list counts as empty."""
    return F.size(F.coalesce(as_col(arr), F.array().cast("array<string>"))).cast("int")


def contains_flag(arr, value: str) -> Column:
    """1 if the list holds ``value`` exactly (case-sensitive), else 0."""
    return flag(F.array_contains(as_col(arr), F.lit(value)))


def major_studio_flag(companies) -> Column:
    """1 if any part of a studio name is a substring of the lower-cased, space-joined names."""
    joined = F.lower(F.array_join(F.coalesce(as_col(companies), F.array().cast("array<string>")), " "))
    hit = None
    for studio in MAJOR_STUDIOS:
        term = joined.contains(studio)
        hit = term if hit is None else (hit | term)
    return flag(hit)


def has_text(value) -> Column:
    """1 if the string is not null and holds a non-whitespace character."""
    return flag(as_col(value).rlike(r"\S"))


def franchise_flag(keywords, title, collection=None) -> Column:
    """1 for a 'sequel' keyword, a colon in the title or (if given) a collection flag."""
    cond = F.coalesce(F.array_contains(as_col(keywords), F.lit("sequel")), F.lit(False)) | F.coalesce(
        as_col(title).contains(":"), F.lit(False)
    )
    if collection is not None:
        cond = cond | F.coalesce(as_col(collection), F.lit(False))
    return flag(cond)


def genre_columns(genres, vocabulary=MODEL_GENRES, prefix: str = "genre_") -> dict[str, Column]:
    """One 0/1 column per label of a fixed vocabulary; unknown labels are ignored."""
    return {f"{prefix}{g}": contains_flag(genres, g) for g in vocabulary}
