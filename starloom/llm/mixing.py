"""Sample documents so that sources, languages and topics get wanted shares.

Tokens are counted by source, language and topic.  Iterative proportional
fitting scales these counts to one target after the other until all hold at
once; the scale of a document's cell, relative to the largest, is the
probability that the document stays.  Topics are clusters of word
frequencies, fitted on and assigned to every document.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.vectors import summed
from starloom.llm.words import words
from starloom.sources.storage import materialize

WORD_CLASSES = 256
REST = "(rest)"
#: What the training corpus should hold: every source alike, and languages by
#: these weights.
WEIGHTS = {"source": {f"src{i}": 1.0 for i in range(20)}, "lang": {"en": 5.5, "de": 1.8, "fr": 1.7, "es": 1.0}}

log = logging.getLogger(__name__)


def word_frequencies(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unit vectors of hashed word frequencies of texts, and their words."""
    for part in words(texts, lower=True):
        n = len(part.offsets) - 1
        text = np.repeat(np.arange(n), np.diff(part.offsets))
        cell = text * WORD_CLASSES + (part.codes % np.uint64(WORD_CLASSES)).astype(np.int64)
        counts = np.sqrt(np.bincount(cell, minlength=n * WORD_CLASSES).reshape(n, -1))
        yield counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1), np.diff(part.offsets)


def first_centres(texts: list[str], topics: int) -> np.ndarray:
    """Texts' vectors to start clusters from, drawn so that a text is likelier
    the less it is like those before."""
    if not texts:
        return np.zeros((1, WORD_CLASSES))
    rows, rng = np.concatenate([v for v, _ in word_frequencies(pa.array(texts, pa.string()))]), np.random.default_rng(0)
    centres = rows[:1]
    while len(centres) < topics:
        apart = np.clip(1 - (rows @ centres.T).max(axis=1), 0, None) ** 2
        at = rng.choice(len(rows), p=apart / apart.sum()) if apart.sum() > 0 else 0
        centres = np.vstack([centres, rows[at]])
    return centres


def fit_topics(docs: DataFrame, centres: np.ndarray, rounds: int) -> np.ndarray:
    """Move each centre to the mean of all texts nearest to it, in turns."""
    def sums(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for rows, _ in word_frequencies(batch.column(0)):
            member = np.argmax(rows @ centres.T, axis=1)[None, :] == np.arange(len(centres))[:, None]
            yield member.astype(float) @ rows

    for _ in range(rounds):
        found = summed(docs.select("text"), sums)
        length = np.linalg.norm(found, axis=1, keepdims=True) if found is not None else np.zeros((1, 1))
        centres = np.where(length > 0, found / np.maximum(length, 1e-300), centres) if length.any() else centres
    return centres


def with_topic(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """``docs`` with ``topic`` and ``n_tokens`` (words and one end)."""
    docs = docs.drop("topic", "n_tokens")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.argmax(v @ centres.T, axis=1), n + 1) for v, n in word_frequencies(batch.column("text"))]
            topic, tokens = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
            columns = [*batch.columns, pa.array(topic, pa.int32()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "topic", "n_tokens"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(assign, f"{fields}, topic int, n_tokens bigint")


def shares_of(table: np.ndarray) -> list[np.ndarray]:
    """Shares of a table's sum along each of its axes."""
    axes = range(table.ndim)
    return [table.sum(axis=tuple(a for a in axes if a != axis)) / max(table.sum(), 1e-300) for axis in axes]


def rake(counts: np.ndarray, targets: list[np.ndarray | None], rounds: int = 1000, tolerance: float = 1e-9) -> tuple[np.ndarray, float]:
    """Scale a table of counts until its sums along each axis have the target
    shares; returns each cell's scale, and how far the farthest share is from
    its target.

    An axis without targets is free.  Empty classes can't be filled, so their
    targets are shared out among the others.  Targets that contradict each
    other leave a distance."""
    fitted = counts / max(counts.sum(), 1e-300)
    held = {axis: np.where(have > 0, t, 0) for axis, (t, have) in enumerate(zip(targets, shares_of(counts))) if t is not None}
    held = {axis: t / max(t.sum(), 1e-300) for axis, t in held.items()}
    apart = lambda: max([np.abs(shares_of(fitted)[axis] - t).max(initial=0) for axis, t in held.items()], default=0.0)
    for _ in range(rounds):
        if apart() < tolerance:
            break
        for axis, target in held.items():
            have = shares_of(fitted)[axis] * fitted.sum()
            factor = np.divide(target, have, out=np.ones_like(have), where=have > 0)
            fitted = fitted * factor.reshape([-1 if a == axis else 1 for a in range(counts.ndim)])
    return np.divide(fitted * counts.sum(), counts, out=np.zeros_like(fitted), where=counts > 0), float(apart())


def sampling_chances(counts: np.ndarray, scale: np.ndarray, tolerance: float) -> np.ndarray:
    """Chances to stay, in proportion to each cell's scale.

    Of the cells most in demand all is kept; others follow them.  A few small
    cells in very high demand would cost most of the corpus, so as many reach
    a chance of 1 early as move no share by more than ``tolerance``."""
    wanted = shares_of(counts * scale)
    tops = np.unique(scale[counts > 0])
    low, high = 0, len(tops) - 1
    while low < high:
        middle = (low + high) // 2
        have = shares_of(counts * np.minimum(1, scale / max(tops[middle], 1e-300)))
        if max(np.abs(h - w).max() for h, w in zip(have, wanted)) <= tolerance:
            high = middle
        else:
            low = middle + 1
    return np.minimum(1, scale / max(tops[low], 1e-300)) if len(tops) else scale


def wanted_shares(names: list[str], have: np.ndarray, targets: dict[str, float]) -> np.ndarray:
    """Wanted shares of classes: those without a target keep their present
    share, and those with one divide the rest by their weights."""
    weight = np.array([targets.get(k, np.nan) for k in names], float)
    weight[have <= 0] = np.where(np.isnan(weight[have <= 0]), np.nan, 0)
    kept = np.where(np.isnan(weight), have, 0)
    weight = np.nan_to_num(weight)
    return kept + weight / weight.sum() * (1 - kept.sum()) if weight.sum() > 0 else have


def mix(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    topics: int = 8,
    power: float = 0.9,
    least_share: float = 0.005,
    tolerance: float = 0.005,
    rounds: int = 2,
    start_from: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, ``probability`` and ``sampled``.

    ``targets`` has weights by column (``source``, ``lang``, ``topic``) and
    value.  Values without a weight keep their present share of tokens, and
    those with one divide the rest.  A column without any weights gets the
    shares that those of the others leave it, drawn towards each other by a
    ``power`` below 1.  Values that have no weight and less than
    ``least_share`` of all tokens form one class, so there are few cells
    whatever the input's size; null is a value.  Expected shares lie within
    ``tolerance`` of the wanted ones; if targets contradict each other, the
    log says how far off they stay.  Whether a document is sampled depends on
    its id and ``seed`` only.  Topics are clusters of all texts, moved for
    some ``rounds`` from ``start_from`` of them.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = docs.where("length(text) between 1 and 20000").select("doc_id").orderBy(*order).limit(start_from)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked.distinct()), "doc_id").where("length(text) between 1 and 20000").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    centres = fit_topics(docs, first_centres([r.text for r in rows[:start_from]], topics), rounds)

    names, targets = ("source", "lang", "topic"), targets or {}
    value = {c: F.coalesce(F.col(c).cast("string"), F.lit("(null)")) for c in names}
    counted = with_topic(docs.select("source", "lang", "text"), centres)
    cells = materialize(counted.groupBy(*[v.alias(c) for c, v in value.items()]).agg(F.sum("n_tokens").alias("n")), "token-counts")
    total = cells.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    classes = {}
    for c in names:
        large = cells.groupBy(c).agg(F.sum("n").alias("n")).where(F.col("n") >= least_share * total)
        classes[c] = sorted({r[0] for r in large.select(c).collect()} | set(map(str, targets.get(c, {})))) + [REST]
    class_of = {c: F.when(v.isin(classes[c][:-1]), v).otherwise(REST).alias(f"class_{c}") for c, v in value.items()}
    table = np.zeros([len(classes[c]) for c in names])
    for r in cells.groupBy(*class_of.values()).agg(F.sum("n").alias("n")).collect():
        table[tuple(classes[c].index(r[i]) for i, c in enumerate(names))] = r.n
    have = shares_of(table)
    given = [{str(k): v for k, v in targets.get(c, {}).items()} for c in names]
    wanted = [wanted_shares(classes[c], h, g) if g else None for c, h, g in zip(names, have, given)]
    left = [share**power for share in shares_of(table * rake(table, wanted)[0])]
    scale, apart = rake(table, [share if w is None else w for w, share in zip(wanted, left)])
    if apart > tolerance:
        log.warning("targets contradict each other: a share stays %.3f from its target", apart)
    chance = sampling_chances(table, scale, tolerance)
    for c, before, after in zip(names, have, shares_of(table * chance)):
        log.info("token shares by %s, before and after: %s", c, {k: (round(x, 4), round(y, 4)) for k, x, y in zip(classes[c], before, after)})
    cell_rows = [(*(classes[c][i] for c, i in zip(names, at)), float(chance[at])) for at in np.ndindex(*table.shape) if table[at]]
    schema = ", ".join(f"class_{c} string" for c in names) + ", probability double"
    chances = docs.sparkSession.createDataFrame(cell_rows, schema)

    described = with_topic(docs.drop("probability", "sampled"), centres)
    keyed = described.select("*", *class_of.values())
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    joined = keyed.join(F.broadcast(chances), [f"class_{c}" for c in names], "left")
    return joined.select(*described.columns, "probability", (draw < F.col("probability")).alias("sampled"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its probability in a mixture of even sources and
    fewer English texts."""
    docs = mix(spark.read.parquet(f"{sf_dir}/documents.parquet"), WEIGHTS)
    return docs.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")
