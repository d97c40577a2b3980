"""Exact nearest neighbours of many queries by a block matrix join.

Queries and candidates are dealt to blocks; each pair of blocks meets in one
task, as two matrices.  There, vectors rounded to 8-bit whole numbers are
multiplied first.  Rounding errors are bounded by the lengths of what
rounding cut off, so every product has a lower and an upper limit, and only
candidates whose upper limit reaches the query's k-th best lower limit are
multiplied again in double precision.  Each task returns at most k rows per
query; heaps merge them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.vectors import matrix, with_dimension

#: Products of 8-bit numbers are summed exactly in single precision up to
#: this many components at a time.
EXACT_COMPONENTS = 1024


class _Rounded:
    """A matrix in 8-bit steps, with the lengths its error limits need."""

    def __init__(self, rows: np.ndarray):
        self.step = np.abs(rows).max(axis=1) / 127
        self.whole = np.rint(rows / self.step[:, None]).astype(np.float32)
        near = self.whole * self.step[:, None]
        self.length = np.linalg.norm(near, axis=1)
        self.cut = np.linalg.norm(rows - near, axis=1)

    def limits(self, other: "_Rounded", some: slice) -> tuple[np.ndarray, np.ndarray]:
        """Estimated products of some rows with all of ``other``, and how far
        they can be off."""
        total = 0.0
        for lo in range(0, self.whole.shape[1], EXACT_COMPONENTS):
            part = slice(lo, lo + EXACT_COMPONENTS)
            total = total + (self.whole[some, part] @ other.whole[:, part].T).astype(np.float64)
        total *= self.step[some, None] * other.step[None, :]
        off = self.length[some, None] * other.cut + self.cut[some, None] * (other.length + other.cut)
        return total, off * (1 + 1e-9) + 1e-12 * self.length[some, None] * other.length


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, at_once: int = 128
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and inner product of each query's ``k`` best
    candidates of a block; ties go to smaller ids."""
    left, right = _Rounded(queries), _Rounded(rows)
    found = []
    for lo in range(0, len(queries), at_once):
        some = slice(lo, lo + at_once)
        near, off = left.limits(right, some)
        own = query_ids[some, None] == ids[None, :]
        near[own] = -np.inf
        if len(ids) > k:
            least = np.partition(near - off, len(ids) - k, axis=1)[:, len(ids) - k]
            q, c = np.nonzero((near + off >= least[:, None]) & ~own)
        else:
            q, c = np.nonzero(~own)
        score = np.einsum("ij,ij->i", queries[some][q], rows[c])
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        keep = rank < k
        found.append((query_ids[some][q[keep]], ids[c[keep]], score[keep]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    query_block: int = 4096,
    block: int = 8192,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; every
    row but the query's own is a candidate, if it has as many components.
    Vectors that are null, empty, zero or hold null or non-finite components
    take no part.  Returns ``query_id, rank, vec_id, score``, ranks from 1;
    equal scores go by smaller id.  Other columns are ignored.
    """
    chosen = vectors.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")
    ).where(F.col("id").isNotNull())
    chosen = with_dimension(chosen, "v")
    rows, asking = chosen.agg(F.count("*"), F.count_if("asks")).first()
    across, down = max(1, -(-rows // block)), max(1, -(-asking // query_block))
    # Every task has one block of queries and one of candidates.
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = chosen.select("dims", dealt(across).alias("col"), each(down).alias("row"), "id", "v")
    queries = chosen.where("asks").select("dims", each(across).alias("col"), dealt(down).alias("row"), "id", "v")

    def meet(asked: pa.Table, there: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not there.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        return pa.table(
            best_of_block(asked["id"].to_numpy(), matrix(asked["v"]), there["id"].to_numpy(), matrix(there["v"]), k), names
        )

    keys = ["dims", "col", "row"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(meet, "query_id bigint, vec_id bigint, score double")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, other, score in zip(*(c.to_pylist() for c in batch.columns)):
                heap = heaps.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -other))
        rows = [(q, i + 1, -o, s) for q, h in heaps.items() for i, (s, o) in enumerate(sorted(h, reverse=True))]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, kinds)], ["query_id", "rank", "vec_id", "score"]
        )

    return found.repartition("query_id").mapInArrow(merge, "query_id bigint, rank int, vec_id bigint, score double")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows for every 20th embedding, by inner product."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
