"""JSON-array cells as typed lists.

A cell of objects is parsed at once, each object as a map of its fields. A
cell that also holds other things is parsed as ``array<string>``: each element
comes back as its raw JSON text, so objects can be told apart from bare numbers
or strings. A bare object or malformed text gives null, and single-quoted keys
are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.columns import as_col


FIELDS = "map<string,string>"


def _array_text(cell) -> Column:
    text = as_col(cell)
    return F.when(text.rlike(r"\]\s*$"), text)


def json_elements(cell) -> Column:
    """Raw JSON text of each element of a JSON array cell; null unless the cell is an array."""
    return F.from_json(_array_text(cell), "array<string>")


def json_objects(cell) -> Column:
    """The fields of each element of a JSON array cell, null for one that is no object; null unless the cell is an array."""
    one_by_one = F.transform(json_elements(cell), lambda e: F.when(e.startswith("{"), F.from_json(e, FIELDS)))
    # An array of one, so that the cell is parsed once for both the test and the result.
    at_once = F.array(F.from_json(_array_text(cell), f"array<{FIELDS}>"))
    return F.transform(at_once, lambda found: F.when(found.isNull() | F.exists(found, F.isnull), one_by_one).otherwise(found))[0]


def json_field_list(cell, field: str = "name", missing: str | None = "") -> Column:
    """One field of every object of a JSON array cell, in cell order.

    Objects without the field (or with a JSON null) give ``missing``;
    non-object elements are skipped; a null, malformed or non-array cell
    gives an empty list.
    """
    fill = F.lit(missing) if missing is not None else F.lit(None).cast("string")
    picked = F.transform(F.filter(json_objects(cell), F.isnotnull), lambda e: F.coalesce(e[field], fill))
    return F.coalesce(picked, F.array().cast("array<string>"))


def is_malformed_array(cell) -> Column:
    """True for a non-null cell that is not a JSON array."""
    c = as_col(cell)
    return c.isNotNull() & json_elements(c).isNull()
