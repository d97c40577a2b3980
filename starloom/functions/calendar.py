"""Calendar attributes of a date column, for the date dimension.

All return NULL for a NULL date.  ``date_iso_week`` is the ISO-8601 week
while ``date_year`` is the calendar year, so 2005-01-01 is year 2005 and
week 53.  Names are the full English words; Spark's ``dayname`` and
``monthname`` abbreviate, so ``date_format`` patterns are used instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_year(c: str | Column) -> Column:
    return F.year(_col(c))


def date_quarter(c: str | Column) -> Column:
    return F.quarter(_col(c))


def date_month(c: str | Column) -> Column:
    return F.month(_col(c))


def date_day(c: str | Column) -> Column:
    return F.dayofmonth(_col(c))


def date_iso_week(c: str | Column) -> Column:
    return F.weekofyear(_col(c))


def date_day_name(c: str | Column) -> Column:
    return F.date_format(_col(c), "EEEE")


def date_month_name(c: str | Column) -> Column:
    return F.date_format(_col(c), "MMMM")


def calendar_columns(c: str | Column) -> dict[str, Column]:
    """The seven calendar attributes of the date dimension, in order."""
    return {
        "year": date_year(c),
        "quarter": date_quarter(c),
        "month": date_month(c),
        "day": date_day(c),
        "week": date_iso_week(c),
        "day_name": date_day_name(c),
        "month_name": date_month_name(c),
    }
