"""Pick one row per natural key, and distinct values.

``dedup_by_key`` keeps, for each key, the row that sorts first on a list
of preference columns (ascending, NULLs first, text by code point).  It
is written as an aggregate of ``min(struct(...))`` rather than a
``row_number`` window: the aggregate combines map-side, so a key that
holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the first in ``prefer`` order.

    Only ``keys`` and ``prefer`` columns are returned, in that order.
    Rows that tie on every preference column are identical in the
    returned columns, so the result does not depend on row order.
    """
    keys = list(keys)
    prefer = [c for c in prefer if c not in keys]
    if not prefer:
        return df.select(*keys).distinct()
    best = F.min(F.struct(*[F.col(c) for c in prefer])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in prefer])


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``, NULL included."""
    return df.select(*columns).distinct()
