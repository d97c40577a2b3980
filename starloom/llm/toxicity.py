"""Score texts for toxicity with a small recurrent network.

Each word enters as the sum of a word vector and the mean of vectors of its
character groups, both looked up by hash, so unseen forms of a word are
close to known ones.  Two gated recurrent layers read a window of words
forwards and backwards, attention sums up their states, and a text's odds
are the sum of the odds of all its overlapping windows.  The network is
trained with numpy on a bounded sample of labelled texts and then sent to
the workers, which score every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import Words, span_codes, words

WORD_ROWS, GROUP_ROWS = 1 << 14, 1 << 15
GROUP_SIZES = (4, 5)
WIDTH, STATE = 12, 8
WINDOW, STRIDE = 32, 16


class Vocabulary:
    """Different words of some texts, with their character groups."""

    def __init__(self, part: Words):
        _, first, self.number = np.unique(part.codes, return_index=True, return_inverse=True)
        starts, lengths = part.starts[first], (part.ends - part.starts)[first]
        ends = np.cumsum(lengths)
        begins = ends - lengths
        spelled = part.data[np.repeat(starts - begins, lengths) + np.arange(lengths.sum())]
        self.rows = (part.codes[first] % np.uint64(WORD_ROWS)).astype(np.int64)
        room = np.repeat(ends, lengths) - np.arange(len(spelled))
        owner = np.repeat(np.arange(len(first)), lengths)
        of, codes = [], []
        for size in GROUP_SIZES:
            at = np.flatnonzero(room >= size)
            of.append(owner[at])
            codes.append(span_codes(spelled, at, at + size) % np.uint64(GROUP_ROWS))
        order = np.argsort(np.concatenate(of), kind="stable")
        self.owner = np.concatenate(of)[order]
        self.groups = np.concatenate(codes)[order].astype(np.int64)
        self.share = 1 / np.maximum(np.bincount(self.owner, minlength=len(first)), 1).astype(np.float32)


def windows(offsets: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows, plus one and filled up with 0, and the
    position of each window's text.  A text has one window at least."""
    lengths = np.diff(offsets)
    count = np.maximum(1, -(-(lengths - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (offsets[text] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    inside = at < offsets[text + 1][:, None]
    padded = np.append(numbers, 0)
    return np.where(inside, padded[np.minimum(at, len(numbers))] + 1, 0), text


def _sums(values: np.ndarray, sorted_keys: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros((size, values.shape[1]), np.float32)
    if len(sorted_keys):
        first = np.flatnonzero(np.r_[True, np.diff(sorted_keys) > 0])
        out[sorted_keys[first]] = np.add.reduceat(values, first, axis=0)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _odds_sum(logits: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Log of the summed odds of each text's windows."""
    first = np.flatnonzero(np.r_[True, np.diff(text) > 0])
    return np.logaddexp.reduceat(logits.astype(np.float64), first)


class Network:
    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        make = lambda *shape: (draw(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {
            "words": make(WORD_ROWS, WIDTH), "groups": make(GROUP_ROWS, WIDTH),
            "in": make(WIDTH, 6 * STATE), "bias": np.zeros(6 * STATE, np.float32),
            "forward": make(STATE, 3 * STATE), "backward": make(STATE, 3 * STATE),
            "attend": make(2 * STATE), "out": make(2 * STATE), "level": np.full(1, -3, np.float32),
        }

    def inputs(self, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of words, and what they add to the gates; row 0 of the
        latter stands for no word."""
        p = self.p
        of_groups = _sums(p["groups"][known.groups], known.owner, len(known.rows)) * known.share[:, None]
        vectors = p["words"][known.rows] + of_groups
        return vectors, np.vstack([p["bias"], vectors @ p["in"] + p["bias"]])

    def _read(self, gates: np.ndarray, numbers: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States after each word, read in one direction."""
        side = slice(0, 3 * STATE) if way == "forward" else slice(3 * STATE, 6 * STATE)
        gates = np.ascontiguousarray(gates[:, side])
        state = np.zeros((len(numbers), STATE), np.float32)
        states = np.empty((WINDOW, len(numbers), STATE), np.float32)
        for t in range(WINDOW) if way == "forward" else range(WINDOW - 1, -1, -1):
            x, h = gates[numbers[:, t]], state @ self.p[way]
            zr = _sigmoid(x[:, : 2 * STATE] + h[:, : 2 * STATE])
            z, r = zr[:, :STATE], zr[:, STATE:]
            new = np.tanh(x[:, 2 * STATE :] + r * h[:, 2 * STATE :])
            if keep is not None:
                keep.append((t, state, z, r, new, h[:, 2 * STATE :]))
            state = new + z * (state - new)
            states[t] = state
        return states

    def logits(self, gates: np.ndarray, numbers: np.ndarray, keep: dict | None = None) -> np.ndarray:
        p = self.p
        steps = {"forward": [], "backward": []} if keep is not None else {}
        both = np.concatenate([self._read(gates, numbers, way, steps.get(way)) for way in ("forward", "backward")], axis=2)
        weight = both @ p["attend"]
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        summed = np.einsum("tb,tbs->bs", weight, both)
        if keep is not None:
            keep.update(steps=steps, both=both, weight=weight, summed=summed)
        return summed @ p["out"] + p["level"][0]

    def scores(self, part: Words, at_once: int = 4096) -> np.ndarray:
        """Probability for each text of some words."""
        known = Vocabulary(part)
        _, gates = self.inputs(known)
        numbers, text = windows(part.offsets, known.number)
        logits = np.concatenate([self.logits(gates, numbers[i : i + at_once]) for i in range(0, len(numbers), at_once)])
        return 1 / (1 + np.exp(-_odds_sum(logits, text)))

    def gradients(self, part: Words, labels: np.ndarray, at_once: int = 4096) -> dict[str, np.ndarray]:
        """Of the mean log loss over some texts, ``at_once`` windows at a time."""
        p, known = self.p, Vocabulary(part)
        vectors, gates = self.inputs(known)
        numbers, text = windows(part.offsets, known.number)
        slices = [slice(i, i + at_once) for i in range(0, len(numbers), at_once)]
        keep = {} if len(slices) == 1 else None
        logits = np.concatenate([self.logits(gates, numbers[s], keep) for s in slices])
        total = _odds_sum(logits, text)
        wrong = (1 / (1 + np.exp(-total)) - labels) / len(labels)
        d_logit = (wrong[text] * np.exp(logits - total[text])).astype(np.float32)
        g, by_word = {}, np.zeros_like(gates)
        for s in slices:
            if len(slices) > 1:
                keep = {}
                self.logits(gates, numbers[s], keep)
            of_slice, words_of_slice = self._backward(len(gates), numbers[s], d_logit[s], keep)
            g = {k: g.get(k, 0) + v for k, v in of_slice.items()}
            by_word += words_of_slice
        g["bias"], by_word = by_word.sum(axis=0), by_word[1:]
        g["in"] = vectors.T @ by_word
        d_vectors = by_word @ p["in"].T
        order = np.argsort(known.rows, kind="stable")
        g["words"] = _sums(d_vectors[order], known.rows[order], WORD_ROWS)
        order = np.argsort(known.groups, kind="stable")
        d_groups = (d_vectors * known.share[:, None])[known.owner]
        g["groups"] = _sums(d_groups[order], known.groups[order], GROUP_ROWS)
        return g

    def _backward(self, n_words: int, numbers: np.ndarray, d_logit: np.ndarray, keep: dict) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the layers after the gates, and of each word's gates."""
        p, both, weight = self.p, keep["both"], keep["weight"]
        g = {"out": d_logit @ keep["summed"], "level": d_logit.sum(keepdims=True)}
        d_summed = d_logit[:, None] * p["out"]
        d_weight = np.einsum("bs,tbs->tb", d_summed, both)
        d_attend = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attend"] = np.einsum("tb,tbs->s", d_attend, both)
        d_both = weight[:, :, None] * d_summed + d_attend[:, :, None] * p["attend"]
        d_gates = np.zeros((WINDOW, len(numbers), 6 * STATE), np.float32)
        for side, way in enumerate(("forward", "backward")):
            u, d_state = p[way], np.zeros((len(numbers), STATE), np.float32)
            g[way] = np.zeros_like(u)
            for t, before, z, r, new, h in reversed(keep["steps"][way]):
                d_state = d_state + d_both[t, :, side * STATE : (side + 1) * STATE]
                d_new = d_state * (1 - z) * (1 - new * new)
                d_z = d_state * (before - new) * z * (1 - z)
                d_r = d_new * h * r * (1 - r)
                d_h = np.hstack([d_z, d_r, d_new * r])
                d_gates[t, :, side * 3 * STATE : (side + 1) * 3 * STATE] = np.hstack([d_z, d_r, d_new])
                g[way] += before.T @ d_h
                d_state = d_state * z + d_h @ u.T
        flat = numbers.T.ravel()
        order = np.argsort(flat, kind="stable")
        return g, _sums(d_gates.reshape(-1, 6 * STATE)[order], flat[order], n_words)


def train(texts: list[str | None], labels: list[int], updates: int = 300, batch: int = 16, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network by Adam on batches with as many texts of either label.
    With one label only there is nothing to tell apart, and every text of
    whatever length scores 0."""
    net, rng = Network(seed), np.random.default_rng(seed)
    marked = np.asarray(labels)
    kinds = [np.flatnonzero(marked == k) for k in (0, 1)]
    if not all(map(len, kinds)):
        net.p["level"][:] = -np.inf
        return net
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    for step in range(1, updates + 1):
        chosen = np.concatenate([rng.choice(k, batch // 2) for k in kinds])
        (part,) = words(pa.array([texts[i] for i in chosen], pa.string()), lower=True, slice_bytes=1 << 62)
        for k, g in net.gradients(part, marked[chosen]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            now = rate * min(1.0, 3 * (1 - step / updates))
            net.p[k] -= now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return net


def training_sample(docs: DataFrame, labels: DataFrame, each: int = 1500, mean_chars: int = 20_000) -> tuple[list[str], list[int]]:
    """At most ``each`` texts of either label, chosen by a hash of their ids.
    Long texts are among them as far as the mean length, counted over 50
    texts at least, stays within ``mean_chars``."""
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    lengths = docs.where("text is not null").select("doc_id", F.length("text").alias("chars")).join(marked, "doc_id")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = []
    for k in (0, 1):
        found = lengths.where(F.col("toxic") == k).orderBy(*order).limit(each).collect()
        room = mean_chars * max(len(found), 50)
        for r in sorted(found, key=lambda r: r.chars):
            room -= r.chars
            if room >= 0:
                chosen.append((r.doc_id, k))
    ids = docs.sparkSession.createDataFrame(chosen, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic int")
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(ids.distinct()), "doc_id").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: r.doc_id)
    return [r.text for r in rows], [r.toxic for r in rows]


def score_texts(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), from each row's whole ``text``; null
    and empty texts get the score of a window without words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [net.scores(part) for part in words(batch.column("text"), lower=True)]
            column = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "score"])

    docs = docs.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, score double")


def without_toxic_texts(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` that score below ``threshold`` by a network trained on the
    ``labels`` of ``labelled`` documents."""
    net = train(*training_sample(labelled, labels))
    return score_texts(docs, net).where(F.col("score") < threshold).select(docs.columns)


def held_out(buckets: int, bucket: int):
    """Whether a document belongs to the part that is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets == bucket


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Train on the labelled documents outside the held-out quarter and score
    all: ``doc_id, held_out, score, predicted``."""
    net = train(*training_sample(docs.where(~held_out(4, 2)), labels))
    scored = score_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), net)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
