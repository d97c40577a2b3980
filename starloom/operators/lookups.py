"""Joins of the star schema: enrichment, key lookups, denormalisation.

All joins are single-column equi-joins; NULL keys never match.  Spark picks
the join strategy from the sizes of stored tables, and adaptive execution
corrects it at run time and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(
    df: DataFrame,
    other: DataFrame,
    on: str | tuple[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Left join adding ``columns`` of ``other``; rows without a match get
    NULLs, and several matches give several rows."""
    left_on, right_on = (on, on) if isinstance(on, str) else on
    right = other.select(F.col(right_on).alias("_enrich_key"), *columns)
    joined = df.join(right, F.col(left_on) == F.col("_enrich_key"), "left")
    return joined.drop("_enrich_key")


def lookup_key(
    df: DataFrame,
    dimension: DataFrame,
    on: str | tuple[str, str],
    key: str,
    *,
    required: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a dimension's surrogate ``key`` (and ``carry`` columns) by its
    natural key.  ``required`` drops rows with no match (inner join);
    otherwise they keep a NULL key (left join)."""
    left_on, right_on = (on, on) if isinstance(on, str) else on
    right = dimension.select(F.col(right_on).alias("_lookup_key"), key, *carry)
    how = "inner" if required else "left"
    return df.join(right, F.col(left_on) == F.col("_lookup_key"), how).drop("_lookup_key")


def denormalize(base: DataFrame, steps: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Chain inner USING joins: each ``(table, key)`` joins on ``key``, which
    then appears once.  Repeated keys on any side multiply rows."""
    out = base
    for table, key in steps:
        out = out.join(table, key, "inner")
    return out


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Pick, order and alias columns."""
    return df.select(*columns)
