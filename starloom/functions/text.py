"""Text normalisation used by the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces, then upper-case.

    Tabs, no-break spaces and inner spaces are kept; Spark's ``upper``
    applies the full Unicode mapping, so ``ß`` becomes ``SS``.  NULL stays
    NULL.
    """
    return F.upper(F.trim(_col(c)))


def digits_only(c: str | Column) -> Column:
    """Keep only the characters 0-9 (for matching phone numbers)."""
    return F.regexp_replace(_col(c), "[^0-9]", "")
