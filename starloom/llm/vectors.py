"""Vectors of an Arrow list column as one matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is not null or empty, has only finite components and
    is not zero."""
    v = F.col(vector).cast("array<double>")
    infinite = F.lit(float("inf"))
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(fine & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long vectors, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, len(flat) // n if n else 0)


def with_dimension(vectors: DataFrame, vector: str) -> DataFrame:
    """Usable vectors with their number of components, ``dims``: only
    vectors of one length can be compared."""
    return vectors.where(usable(vector)).withColumn("dims", F.size(vector))


def summed(rows: DataFrame, matrices: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray | None:
    """Sum of small, equally large ``matrices`` over all ``rows``, if any.

    Each task adds up its own; these sums are added in groups first, so no
    task gets all of them."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for found in matrices(batch):
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist())], ["line", "sums"])

    def add(key: tuple, part: pa.Table) -> pa.Table:
        return pa.table({"line": [key[0]], "sums": [matrix(part["sums"]).sum(axis=0).tolist()]})

    kind = "line bigint, sums array<double>"
    parts = rows.mapInArrow(gather, kind).withColumn("deal", F.spark_partition_id() % 64)
    lines = parts.groupBy("line", "deal").applyInArrow(add, kind).groupBy("line").applyInArrow(add, kind).toArrow().sort_by("line")
    return matrix(lines["sums"]) if len(lines) else None
