"""Surrogate keys.

``dense_key`` numbers rows 1..N in a total order, exactly as
``row_number() OVER (ORDER BY ...)`` would, but without sending the
whole table through one task.  The plan:

1. Count the rows of a sample source and draw a bounded Bernoulli sample
   of the ordering columns (two small actions).
2. On the driver, turn the sorted sample into cut values on the leading
   column and freeze them as literals.  A leading value that holds more
   than about two buckets' worth of rows is *hot*: its rows get several
   sub-buckets, cut on the remaining ordering columns, so one key never
   ends up in a single task.
3. Tag every row with its bucket.  The bucket is a pure function of the
   row's values (a balanced tree of comparisons against literals), and it
   never decreases along the requested order, so re-running a lost task
   gives the same bucket.
4. Shuffle once by bucket.  From that one exchange, Spark computes both
   ``row_number`` within each bucket and the row count of each bucket
   (the exchange is reused).  Running offsets over the bucket counts form
   a table with one row per bucket, which is broadcast and added.

Cut values only balance the work; they never change the result.  The
broadcast table has at most ``max_buckets * (1 + max_hot_split)`` rows.

``sparse_key`` gives unique but non-consecutive 64-bit keys with no
shuffle at all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.storage import materialize

_BUCKET = "_key_bucket"
_RN = "_key_rn"
_OFFSET = "_key_offset"
_COUNT = "_key_rows"


def _sort_key(value: Any) -> tuple:
    """Python ordering that matches Spark's ascending NULLS FIRST order.

    Text compares by code point (Spark compares UTF-8 bytes, which is the
    same order), NaN is larger than every other double.
    """
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    if isinstance(value, tuple):
        return (1, tuple(_sort_key(v) for v in value))
    return (1, value)


def _tuple_key(row: tuple) -> tuple:
    return tuple(_sort_key(v) for v in row)


def _literal(value: Any, dtype: T.DataType) -> Column:
    return F.lit(value).cast(dtype)


def _count_le_tree(expr: Column, cuts: list[Column]) -> Column:
    """Number of ``cuts`` that are <= ``expr`` (cuts sorted, distinct),
    as a balanced tree of comparisons: depth log2(len(cuts))."""

    def rec(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(expr < cuts[mid], rec(lo, mid)).otherwise(rec(mid + 1, hi))

    return rec(0, len(cuts))


def _pick_cuts(sorted_rows: list, parts: int) -> list:
    """Values at ``parts - 1`` evenly spaced ranks, deduplicated, in order."""
    n = len(sorted_rows)
    cuts: list = []
    for i in range(1, parts):
        v = sorted_rows[min(n - 1, (i * n) // parts)]
        if not cuts or _sort_key(v) != _sort_key(cuts[-1]):
            cuts.append(v)
    return cuts


def plan_buckets(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    sample_from: DataFrame | None = None,
    rows_per_bucket: int = 1_000_000,
    max_buckets: int = 4096,
    oversample: int = 16,
    max_hot_split: int = 64,
    seed: int = 17,
    parallel_from_rows: int = 100_000,
) -> tuple[Column, int]:
    """Bucket expression for ``dense_key`` and the number of buckets.

    The expression is monotone (never decreasing) in the lexicographic
    ascending NULLS FIRST order of ``order_by``.  Inputs of at least
    ``parallel_from_rows`` rows get at least one bucket per core.
    """
    source = sample_from if sample_from is not None else df
    prefix: list[str] = []
    for c in order_by:
        if c not in source.columns:
            break
        prefix.append(c)
    if not prefix:
        return F.lit(0), 1
    rows = source.select(*prefix).count()
    parts = math.ceil(rows / max(1, rows_per_bucket))
    if rows >= parallel_from_rows:
        # at least one bucket per core, so mid-sized inputs use the cluster
        parts = max(parts, df.sparkSession.sparkContext.defaultParallelism)
    parts = max(1, min(max_buckets, parts))
    if parts == 1:
        return F.lit(0), 1
    fraction = min(1.0, oversample * parts / rows)
    sample = [tuple(r) for r in source.select(*prefix).sample(False, fraction, seed).collect()]
    if len(sample) < 2:
        return F.lit(0), 1
    sample.sort(key=_tuple_key)
    types = {f.name: f.dataType for f in df.schema.fields}
    lead = prefix[0]
    lead_col = F.col(lead)
    lead_values = [r[0] for r in sample]
    width = len(sample) / parts

    # hot leading values: more than two buckets' worth of sampled rows
    freq = Counter(_sort_key(v) for v in lead_values)
    hot: dict[tuple, int] = {}
    if len(prefix) > 1:
        for k, cnt in freq.items():
            if cnt > 2 * width:
                hot[k] = min(max_hot_split, math.ceil(cnt / width))

    non_null = [v for v in lead_values if v is not None]
    cuts = [v for v in _pick_cuts(non_null, parts) if v is not None] if non_null else []
    for k in hot:
        if k != (0,):
            value = next(v for v in non_null if _sort_key(v) == k)
            if all(_sort_key(c) != k for c in cuts):
                cuts.append(value)
    cuts.sort(key=_sort_key)

    # level-1 bucket: 0 for NULL, 1 + number of cuts <= value otherwise
    b1 = F.when(lead_col.isNull(), F.lit(0)).otherwise(
        F.lit(1) + _count_le_tree(lead_col, [_literal(c, types[lead]) for c in cuts])
    )
    n_b1 = len(cuts) + 2
    hot_by_b1: dict[int, tuple[Any, int]] = {}
    if (0,) in hot:
        hot_by_b1[0] = (None, hot[(0,)])
    for i, c in enumerate(cuts):
        if _sort_key(c) in hot:
            hot_by_b1[i + 2] = (c, hot[_sort_key(c)])

    widths = [hot_by_b1[b][1] + 1 if b in hot_by_b1 else 1 for b in range(n_b1)]
    base = [0] * n_b1
    for b in range(1, n_b1):
        base[b] = base[b - 1] + widths[b - 1]
    total = base[-1] + widths[-1]
    if not hot_by_b1:
        return b1, total

    rest = prefix[1:]
    rest_struct = F.struct(*[F.col(c) for c in rest])
    rest_type = T.StructType([T.StructField(c, types[c]) for c in rest])
    sub = None
    tail = [0] * n_b1
    for b, (value, split) in hot_by_b1.items():
        tail[b] = split
        members = [r[1:] for r in sample if _sort_key(r[0]) == _sort_key(value)]
        sub_cuts = _pick_cuts(members, split)
        cut_cols = [
            F.struct(*[_literal(v, types[c]).alias(c) for v, c in zip(cut, rest)]).cast(rest_type)
            for cut in sub_cuts
        ]
        match = lead_col.isNull() if value is None else (lead_col == _literal(value, types[lead]))
        tree = _count_le_tree(rest_struct, cut_cols)
        sub = F.when(match, tree) if sub is None else sub.when(match, tree)
    tail_arr = F.array(*[F.lit(t) for t in tail])
    base_arr = F.array(*[F.lit(x) for x in base])
    sub = sub.otherwise(F.element_at(tail_arr, b1 + 1))
    return F.element_at(base_arr, b1 + 1) + sub, total


def dense_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    *,
    sample_from: DataFrame | None = None,
    rows_per_bucket: int = 1_000_000,
    max_buckets: int = 4096,
    seed: int = 17,
) -> DataFrame:
    """Add ``name``: 1..N by ascending ``order_by`` (NULLS FIRST), as a
    bigint with no gaps, computed in parallel.

    ``sample_from`` may name a cheaper frame whose leading ordering
    columns are distributed like ``df``'s (for a fact, its line table); it
    affects only how the work is balanced.  Rows tied on every ordering
    column get consecutive keys in an unspecified order, so pass enough
    columns to make ties identical rows.
    """
    order_by = list(order_by)
    bucket, buckets = plan_buckets(
        df,
        order_by,
        sample_from=sample_from,
        rows_per_bucket=rows_per_bucket,
        max_buckets=max_buckets,
        seed=seed,
    )
    columns = df.columns
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    if buckets == 1:
        # small input (below ``rows_per_bucket`` and the parallel threshold):
        # one ordered window is the cheapest plan
        return df.select(*columns, F.row_number().over(Window.orderBy(*ordering)).cast("bigint").alias(name))
    tagged = df.withColumn(_BUCKET, bucket.cast("int")).repartition(_BUCKET)
    within = Window.partitionBy(_BUCKET).orderBy(*ordering)
    numbered = tagged.withColumn(_RN, F.row_number().over(within))
    # The unused hash of every column keeps the count branch's input
    # identical to the numbering branch's (no column is pruned), so Spark
    # reuses the one bucket exchange for both instead of computing ``df``
    # a second time.
    every = F.max(F.xxhash64(*[F.col(c) for c in tagged.columns])).alias("_key_all")
    sizes = tagged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_COUNT), every)
    running = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # ``_key_all * 0`` is always 0 (the hash is never NULL); it keeps the
    # hash, and so every column, referenced.
    offsets = sizes.select(
        _BUCKET,
        (F.coalesce(F.sum(_COUNT).over(running), F.lit(0)) + F.col("_key_all") * F.lit(0)).alias(_OFFSET),
    )
    return numbered.join(F.broadcast(offsets), _BUCKET).select(
        *[F.col(c) for c in columns], (F.col(_OFFSET) + F.col(_RN)).cast("bigint").alias(name)
    )


def sparse_key(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: unique, non-consecutive 64-bit keys, no shuffle.

    The values depend on partitioning, so a table keyed this way must be
    written once and referenced from its stored copy.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def carried_key(rows: DataFrame, name: str, natural: str, stored: DataFrame) -> DataFrame:
    """Add ``name`` as the ``stored`` table has it: a ``natural`` key found
    there keeps its key, and new ones get the next keys in ascending order.
    Stored rows whose natural key is missing from ``rows`` are added
    unchanged.  NULL counts as a natural key of its own."""
    given = stored.select(F.col(natural).alias("_natural"), name)
    matched = materialize(rows.join(given, F.col(natural).eqNullSafe(F.col("_natural")), "left").drop("_natural"), "carried-keys")
    top = stored.agg(F.max(name)).first()[0] or 0
    new = dense_key(matched.where(F.col(name).isNull()).drop(name), name, [natural]).withColumn(name, F.col(name) + F.lit(top))
    present = matched.select(F.col(natural).alias("_natural"))
    gone = stored.join(present, F.col(natural).eqNullSafe(F.col("_natural")), "left_anti")
    return matched.where(F.col(name).isNotNull()).unionByName(new).unionByName(gone.select(*matched.columns))
