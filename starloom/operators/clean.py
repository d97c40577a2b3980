"""Cleaning steps for one raw table, driven by a small frozen spec.

A table is cleaned in a fixed order: rename, cast, whole-row dedup,
required-key filter, derived columns, NULL defaults.  Raw columns are
kept; derived columns are added after them.  The whole-row dedup runs
before anything is projected, so rows that differ only in a column no
later step reads still count as different rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import normalize_text


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; a name missing from ``df`` is ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns with ``try_cast``: bad values (NaN, infinite, out of
    range, unparsable text) become NULL instead of failing the job.
    A double cast to an integer type drops the fraction toward zero."""
    if not types:
        return df
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def dedup_rows(df: DataFrame, together: str | None = None) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL).  Rows with the
    same value of ``together`` stay in one partition, so that a join on this
    column needs no further shuffle; few rows should share a value."""
    return (df.repartition(together) if together else df).distinct()


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``.  NaN is not NULL."""
    if not columns:
        return df
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def derive(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Add (or replace) columns in one projection."""
    return df.withColumns(dict(expressions)) if expressions else df


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL (only NULL: a blank stays blank) with a default."""
    if not defaults:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


@dataclass(frozen=True)
class CleanSpec:
    """How one raw table is cleaned.

    ``renames`` maps raw lower-case names to their business names,
    ``casts`` gives target types (after renaming), ``required`` lists the
    columns that must be non-NULL, ``normalized`` maps new column ->
    source column for ``normalize_text`` copies, ``copies`` maps new
    column -> source column for unconverted copies, and ``defaults`` maps
    derived column -> value replacing NULL.  ``together`` is a column that
    the table is usually joined on next.
    """

    table: str
    renames: Mapping[str, str] = field(default_factory=dict)
    casts: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = ()
    normalized: Mapping[str, str] = field(default_factory=dict)
    copies: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    together: str | None = None


def clean(df: DataFrame, spec: CleanSpec) -> DataFrame:
    """Apply ``spec`` to a raw table."""
    out = rename(df, spec.renames)
    out = cast_columns(out, spec.casts)
    out = dedup_rows(out, spec.together)
    out = require(out, list(spec.required))
    derived: dict[str, Column] = {}
    for new, src in spec.copies.items():
        derived[new] = F.col(src)
    for new, src in spec.normalized.items():
        derived[new] = normalize_text(src)
    out = derive(out, derived)
    return fill_defaults(out, spec.defaults)
