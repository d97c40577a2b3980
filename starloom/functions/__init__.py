"""Column-level helpers built only from Spark's built-in functions."""

from starloom.functions.calendar import (
    date_day,
    date_day_name,
    date_iso_week,
    date_month,
    date_month_name,
    date_quarter,
    date_year,
)
from starloom.functions.measures import sales_amount
from starloom.functions.text import digits_only, normalize_text

__all__ = [
    "date_day",
    "date_day_name",
    "date_iso_week",
    "date_month",
    "date_month_name",
    "date_quarter",
    "date_year",
    "digits_only",
    "normalize_text",
    "sales_amount",
]
