"""Group nearly equal vectors by counting collisions of projections.

Vectors are projected on many random lines and sorted along each.  Two
vectors collide on a line when the second lies in a window around the first;
near vectors do so on most lines, others on few.  The window and the least number of collisions
are set so that a pair at the wanted similarity is missed with a chance of
``MISSED``.  Pairs that pass are multiplied in double precision.

Only vectors with equal labels meet.  Equal vectors are merged first.  A
label's vectors are dealt to blocks and each two blocks meet in one task,
which returns a row per vector, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.vectors import matrix, with_dimension
from starloom.sources.storage import materialize

LINES = 40
MISSED = 1e-7
#: Half a window, in units of the distance of two vectors at the threshold.
REACH = 1.5


def least_collisions(lines: int = LINES, reach: float = REACH, missed: float = MISSED) -> int:
    """The largest number of collisions that a pair at the threshold reaches
    with a chance of ``1 - missed``."""
    inside = math.erf(reach / math.sqrt(2))
    chance = 0.0
    for hits in range(lines + 1):
        chance += math.comb(lines, hits) * inside**hits * (1 - inside) ** (lines - hits)
        if chance > missed:
            return hits
    return lines


def close_pairs(left: np.ndarray, right: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs of rows with at least the cosine ``similarity``.

    The rows of ``right`` are sorted along every line; what lies in the
    windows around a row of ``left`` is a run of each order."""
    units = [m / np.linalg.norm(m, axis=1, keepdims=True) for m in (left, right)]
    lines = np.random.default_rng(11).normal(size=(left.shape[1], LINES))
    centres, others = ((u @ lines).T for u in units)
    half = REACH * math.sqrt(2 - 2 * similarity)
    orders = np.argsort(others, axis=1)
    places = [line[order] for line, order in zip(others, orders)]
    starts = np.stack([np.searchsorted(x, c - half) for x, c in zip(places, centres)], axis=1).tolist()
    ends = np.stack([np.searchsorted(x, c + half, "right") for x, c in zip(places, centres)], axis=1).tolist()
    least, found = least_collisions(), []
    for i, windows in enumerate(zip(starts, ends)):
        hits = np.bincount(np.concatenate([order[lo:hi] for order, lo, hi in zip(orders, *windows)]), minlength=len(right))
        j = np.flatnonzero(hits >= least)
        cosine = right[j] @ left[i] / (np.linalg.norm(right[j], axis=1) * np.linalg.norm(left[i]))
        j = j[cosine >= similarity]
        found.append(np.stack([np.full(len(j), i), j]))
    return tuple(np.concatenate(found, axis=1))


def linked_vectors(vectors: DataFrame, similarity: float = 0.93, block: int = 4096) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``
    (``vec_id``, ``embedding``, ``label``).

    Rows link when their labels are equal and not null and the cosine of
    their vectors is at least ``similarity``.  ``component_id`` is the
    smallest id reachable by links; the row with that id is ``kept``.  Vectors
    that are null, empty, zero or hold null or non-finite components link
    with nothing.  Ids must be unique; rows with a null id are left out.
    """
    chosen = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("v"), "label").where("vec_id is not null")
    rows = with_dimension(chosen.where("label is not null"), "v").withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))
    firsts = materialize(rows.groupBy("label", "dims", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    blocks = firsts.groupBy("label", "dims").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = firsts.join(blocks, ["label", "dims"]).withColumn("mine", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    keys = ["label", "dims", "i", "j"]
    again = [F.col(c).alias(c) for c in ("label", "dims", "first", "v", "copies")]  # columns of their own on either side
    one = dealt.select(F.col("mine").alias("i"), F.explode(F.sequence("mine", F.col("blocks") - 1)).alias("j"), *again)
    two = dealt.select(F.explode(F.sequence(F.lit(0), "mine")).alias("i"), F.col("mine").alias("j"), *again)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["first", "links", "least"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        same = left["i"][0].as_py() == left["j"][0].as_py()
        a, b = close_pairs(matrix(left["v"]), matrix(right["v"]), similarity)
        ids = np.concatenate([left["first"].to_numpy(), right["first"].to_numpy()])
        copies = np.concatenate([left["copies"].to_numpy(), right["copies"].to_numpy()])
        ids, number = np.unique(ids, return_inverse=True)
        many = np.zeros(len(ids), np.int64)
        many[number] = copies
        a, b = number[a], number[b + left.num_rows]
        a, b = a[a != b], b[a != b]
        links = np.bincount(a, many[b], len(ids))
        if not same:
            links += np.bincount(b, many[a], len(ids))
        least, before = np.arange(len(ids)), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, a, before[b])
            np.minimum.at(least, b, before[a])
            least = least[least]
        some = links > 0
        return pa.table([ids[some], links[some].astype(np.int64), ids[least[some]]], names)

    found = materialize(one.groupBy(*keys).cogroup(two.groupBy(*keys)).applyInArrow(meet, "first bigint, links bigint, least bigint"), "vector-links")
    groups = components(found.select(F.col("first").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "first")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    summed = firsts.join(links, "first", "left").join(groups, "first", "left").select(
        "label", "dims", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    placed = rows.join(summed, ["label", "dims", "v"]).select("id", "n_links", "component_id")
    return chosen.select("id").join(placed, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
