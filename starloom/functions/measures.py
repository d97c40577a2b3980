"""Fact measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sales_amount(quantity: str | Column, price: str | Column) -> Column:
    """Quantity times unit price, unrounded, in whatever type arrives.

    NULL when either side is NULL.  A double price gives a double; a
    decimal price gives Spark's widened decimal.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p
