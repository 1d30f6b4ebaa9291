"""Release dates and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.columns import as_col, flag

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text) -> Column:
    """A DATE only for a real calendar date written exactly ``YYYY-MM-DD``.

    Impossible dates (``2010-02-30``), other layouts (``08/27/2012``), blanks
    and nulls give null.
    """
    t = as_col(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_request_date(text) -> Column:
    """Lenient date of a scoring request.

    The first ten characters parsed as ``YYYY-MM-DD`` (a time suffix is
    ignored); a bare four-digit year means 1 January of it; anything else is
    null.
    """
    t = as_col(text)
    head = F.substring(t, 1, 10)
    return (
        F.when(t.rlike(r"^[0-9]{4}$"), F.make_date(t.cast("int"), F.lit(1), F.lit(1)))
        .when(F.length(t) >= 10, parse_iso_date(head))
    )


def season(month) -> Column:
    """Meteorological season label of a month number."""
    m = as_col(month)
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .when(m.isin(9, 10, 11), "autumn")
    )


def calendar_columns(date) -> dict[str, Column]:
    """Year, month, decade, summer and holiday flags and season of a date.

    Every value is null when the date is null.
    """
    d = as_col(date)
    year = F.year(d)
    month = F.month(d)
    present = d.isNotNull()
    return {
        "year": year.cast("int"),
        "month": month.cast("int"),
        "decade": (F.floor(year / 10) * 10).cast("int"),
        "is_summer": F.when(present, flag(month.isin(6, 7, 8))),
        "is_holiday": F.when(present, flag(month.isin(11, 12))),
        "season": season(month),
    }
