"""Link documents whose sets of word shingles are nearly equal.

Two sets that are similar enough differ in at most a known number of
shingles.  Hashing shingles into more segments than that leaves one segment
in which both sets are equal; a segment that also lists its contents without
each one of its members still matches after one difference, and so counts
for two.  Sets of like size share a scheme of segments, chosen by its
expected cost: longer keys are more, but fewer of them meet by chance.

Equal sets are merged first.  Sets that share a segment's contents are
compared exactly with the segment's first set, which joins most of them.
Only where a segment still holds sets of different components are these
compared among each other, by bit sketches that can't hide a similar pair,
and what passes is compared exactly.  So no group is written out as pairs,
and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.words import joined, mixed, words
from starloom.sources.storage import materialize

SKETCH_BITS = 512
BAND = 1.25
COMMON = 0.01  # share of texts assumed to hold a common shingle


def band_of(size: int) -> int:
    """Sizes of a band differ by a factor of ``BAND`` at most."""
    band = int(np.log(size) / np.log(BAND))
    return band + (BAND ** (band + 1) <= size) - (BAND**band > size)


@lru_cache(maxsize=4096)
def segments_of(band: int, percent: int, sets: int) -> tuple[int, int, int]:
    """A band's scheme: how many segments it has, how many of them list
    one-deletion neighbours, and how many shingles similar sets differ by at
    most.

    Of the schemes that nearly every set of the band can use without its
    empty segments, it is the cheapest: keys, plus chance matches of
    segments that hold nothing but a common shingle, with ``sets`` sets in
    a band."""
    largest = int(np.ceil(BAND ** (band + 1)))
    differ = largest * (100 - percent) // percent
    margin = np.sqrt(2 * np.log(sets + 100))
    best = (np.inf, differ // 2 + 1, min(differ, differ // 2 + 1))  # for small sets
    for share in np.linspace(0, 1, 9):
        count = int(np.ceil((differ + 1) / (1 + share)))
        while count <= 2 * differ + 2:
            double = int(np.ceil(share * count))
            each = BAND**band / count
            none, one = np.exp(-each), each * np.exp(-each)
            weight = (count - double) * (1 - none) + double * (2 - 2 * none - one)
            spread = (count - double) * none * (1 - none) + double * (4 - 4 * none - 3 * one - (2 - 2 * none - one) ** 2)
            if weight - margin * np.sqrt(max(0, spread)) > differ:
                met = COMMON * sets
                plain = 1 - none + one * met * none
                near = 1 - none + each + one * (1 + each) * met * (none + one)
                best = min(best, ((count - double) * plain + double * near, count, double))
                break
            count += 1 + count // 50
    return best[1], best[2], differ


def keys_of(shingles: np.ndarray, percent: int, sets: int) -> np.ndarray:
    """Keys of a set of shingle codes; similar sets share one at least.

    A segment weighs the differences it takes to hide it: one, or two where
    one-deletion neighbours of two or more shingles are listed.  A set whose
    segments weigh more than similar sets differ by needs no empty ones; any
    other set lists these as well."""
    size = len(shingles)
    bands = {band_of(size), band_of(max(1, -(-size * percent // 100)))}
    found = []
    for band in bands:
        count, double, differ = segments_of(band, percent, sets)
        segment = ((shingles >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
        held = np.bincount(segment, minlength=count)
        sums = np.zeros(count, np.uint64)
        np.add.at(sums, segment, shingles)
        salt = mixed(np.arange(count, dtype=np.uint64) + np.uint64(band << 32))
        least = 1 if np.minimum(held, 1 + (np.arange(count) < double)).sum() > differ else 0
        found.append(mixed(sums ^ salt)[held >= least])
        near = (segment < double) & (held[segment] > least)
        found.append(mixed((sums[segment[near]] - shingles[near]) ^ salt[segment[near]]))
    return np.unique(np.concatenate(found))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle codes; a text with fewer words has
    one for all of them, a text without words has none."""
    for part in words(texts, lower=True):
        runs = joined(part.codes, size)
        for a, b in zip(part.offsets.tolist(), part.offsets[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            else:
                yield joined(part.codes[a:b], b - a) if b > a else part.codes[:0]


def _described(docs: DataFrame, size: int, percent: int, sets: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, shingles in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), size)):
                if not len(shingles):
                    rows.append((doc, 0, 0, 0, b"", []))
                    continue
                odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                codes = [int(mixed(shingles + np.uint64(i)).sum(dtype=np.uint64).view(np.int64)) for i in (1, 2)]
                rows.append((doc, len(shingles), *codes, np.packbits(odd.astype(bool)).tobytes(), keys_of(shingles, percent, sets).view(np.int64)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_shingles", "code_a", "code_b", "sketch", "keys"])

    return docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, code_a bigint, code_b bigint, sketch binary, keys array<bigint>")


def _similar(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose whole sets are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size)):
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def text(c: str) -> DataFrame:
        """Texts of the documents in column ``c`` of the pairs; no others travel."""
        return docs.join(pairs.select(F.col(c).alias("doc_id")).distinct(), "doc_id", "left_semi").select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))

    return pairs.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def _maybe_similar(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those that their sketches prove dissimilar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(batch), -1) for c in ("sketch_a", "sketch_b"))
            apart = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
            may = (100 + percent) * apart <= (100 - percent) * batch.column("n").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(may))

    side = lambda c: facts.select(F.col("doc").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return both.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "sketch_a", "sketch_b").mapInArrow(compare, "a bigint, b bigint")


def _across(rows: DataFrame, percent: int, block: int = 8192, at_once: int = 1024) -> DataFrame:
    """Pairs of different components that share a key and may be similar, by
    ``key, size, doc, component, n, sketch``, ``size`` being the key's rows.

    A key's rows are dealt into blocks of about ``block``, and each two blocks
    meet in a group of their own, so no task holds a whole large key."""
    def pairs(key: tuple, part: pa.Table) -> pa.Table:
        doc, component, n, own = (part[c].to_numpy() for c in ("doc", "component", "n", "own"))
        sketch = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint64).reshape(len(doc), -1)
        _, x, y = (k.as_py() for k in key)
        left, right = np.flatnonzero(own == x), np.flatnonzero(own == y)
        found = [np.zeros((2, 0), np.int64)]
        for lo in range(0, len(left), at_once):
            for other in range(lo if x == y else 0, len(right), at_once):
                a, b = left[lo : lo + at_once], right[other : other + at_once]
                apart = sum(np.bitwise_count(sketch[a, None, i] ^ sketch[None, b, i]).astype(np.int32) for i in range(sketch.shape[1]))
                may = (100 + percent) * apart <= (100 - percent) * (n[a, None] + n[None, b])
                i, j = np.nonzero(may & (component[a, None] != component[None, b]))
                found.append(np.stack([doc[a][i], doc[b][j]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table([np.minimum(a, b), np.maximum(a, b)], ["a", "b"])

    blocks = F.ceil(F.col("size") / block)
    dealt = rows.withColumn("own", F.pmod(F.xxhash64("doc"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    dealt = dealt.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")}).drop("other", "size")
    return dealt.groupBy("key", "x", "y").applyInArrow(pairs, "a bigint, b bigint").distinct()


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    A document's set holds its distinct runs of ``size`` words, A-Z read as
    a-z; a shorter text is one run.  Documents link when their common
    shingles are at least ``percent`` of all they have; ``component_id`` is
    the smallest id reachable by links.  Texts that are null or have no words
    link with nothing.  Rows with a null id are left out; rows with equal ids
    should have equal texts.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    sets = max(1, docs.count() // 20)
    described = materialize(_described(docs, size, percent, sets), "shingle-sets")
    same = ["code_a", "code_b", "n_shingles"]
    firsts = described.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = firsts.where("first != last").drop("last")
    copies = described.select("doc_id", *same).join(repeated, same).where("doc_id != first").select("doc_id", "first").distinct()
    copies = materialize(copies, "equal-sets")
    unique = described.join(copies, "doc_id", "left_anti")
    facts = unique.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "sketch")
    keyed = unique.select(F.explode("keys").alias("key"), F.col("doc_id").alias("doc"))
    by_key = Window.partitionBy("key")  # keys travel once; rows of shared ones are kept
    met = keyed.withColumns({"hub": F.min("doc").over(by_key), "last": F.max("doc").over(by_key)}).where("hub != last")
    met = materialize(met.select("key", "doc", "hub").distinct(), "shared-keys")
    pairs = met.where("doc != hub").select(F.col("hub").alias("a"), F.col("doc").alias("b")).distinct()
    pairs = materialize(_maybe_similar(pairs, facts, percent), "pairs")
    links = materialize(_similar(pairs, docs, size, percent), "links")
    found = components(links)

    placed = met.join(found.withColumnRenamed("node", "doc"), "doc", "left").select("key", "doc", F.coalesce("component", "doc").alias("component"))
    held = [F.bit_xor(F.xxhash64("doc", F.lit(i))).alias(f"held_{i}") for i in (1, 2)]
    open_keys = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("size"), *held).where("x != y")
    open_keys = open_keys.groupBy("size", "held_1", "held_2").agg(F.min("key").alias("key"))  # of keys with the same documents, one will do
    left = materialize(_across(placed.join(open_keys.select("key", "size"), "key").join(facts, "doc"), percent), "pairs")
    more = _similar(left, docs, size, percent)
    found = components(links.union(more))

    first = described.select("doc_id", "n_shingles").join(copies, "doc_id", "left").withColumn("first", F.coalesce("first", "doc_id"))
    return first.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def near_copies_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=90)
