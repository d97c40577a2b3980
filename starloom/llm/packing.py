"""Pack tokenised documents into training sequences of a fixed length.

Documents stay whole unless they are longer than a sequence.  Only lengths
matter for packing, so the work is done on histograms of lengths: patterns
of a few lengths that fill a sequence are enumerated once, a non-negative
least-squares fit says how often each pattern is used, and the pieces that
rounding leaves over go, longest first, into the tightest gap.

Pieces are dealt to shards at random and each shard is packed by itself.
Shards have some ten thousand pieces whatever the input's size, so a task's
memory is bounded, all tasks are alike, and a lost one is simply run again;
the price is less than one part-filled sequence per shard.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.storage import materialize

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A string that the vocabulary has as one token, and its id.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256

_RUN_OF_SPACE = re.compile(r"\s\s")


class _Ids(dict):
    """Token ids (unsigned 32-bit, little-endian) of text between spaces.

    A single space between other characters always starts a new token, so
    texts split there can be encoded part by part, and most parts repeat.
    """

    def __init__(self, encode, most: int = 300_000):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        found = self[part] = np.asarray(self.encode(part), dtype="<u4").tobytes()
        return found

    def of(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return np.asarray([END_OF_TEXT_ID], dtype="<u4").tobytes().join([self.of(part) for part in text.split(END_OF_TEXT)])
        if not text:
            return b""
        if _RUN_OF_SPACE.search(text):
            return np.asarray(self.encode(text), dtype="<u4").tobytes()
        first, *rest = text.split(" ")
        if not first and rest:
            return b"".join([self[" " + x] for x in rest])
        return b"".join([self[first] if first else b"", *[self[" " + x] for x in rest]])


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> _Ids:
    import base64

    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _Ids(encoding.encode_ordinary)


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut each document's token ids, followed by ``end_id``, into pieces of
    at most ``length``.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty.  Only
    documents longer than ``length`` are cut; then the first piece takes the
    odd rest and all others are full.  Returns ``doc_id, piece, start,
    length, ids_crc32``.
    """
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _vocabulary(vocabulary).of
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = ids_of(text.as_py() or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % length or length, total + 1, length)]
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def enumerate_patterns(bins: int) -> np.ndarray:
    """Ways to fill ``bins`` units with one to three lengths of whole units.
    One column per pattern, holding counts by length."""
    found = {(bins,)}
    for a in range(1, bins):
        if 2 * a >= bins:
            found.add((a, bins - a))
        for b in range((bins - a + 1) // 2, min(a, bins - a - 1) + 1):
            found.add((a, b, bins - a - b))
    out = np.zeros((bins, len(found)))
    for j, pattern in enumerate(sorted(found)):
        for size in pattern:
            out[size - 1, j] += 1
    return out


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Non-negative least squares by the active-set method: how often each
    pattern is used so that their lengths add up to the histogram."""
    used = np.zeros(patterns.shape[1], bool)
    x = np.zeros(patterns.shape[1])
    scale = max(1.0, float(np.abs(histogram).max()))
    for _ in range(rounds):
        gain = patterns.T @ (histogram - patterns @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-7 * scale:
            break
        used[best] = True
        while True:
            active = np.flatnonzero(used)
            solved = np.linalg.lstsq(patterns[:, active], histogram, rcond=None)[0]
            if solved.min(initial=1.0) > 0:
                x[:] = 0
                x[active] = solved
                break
            old = x[active]
            falling = solved <= 0
            step = np.min(old[falling] / np.maximum(old[falling] - solved[falling], 1e-300))
            x[active] = old + step * (solved - old)
            used[active[x[active] <= 1e-12 * scale]] = False
            x[~used] = 0
    return x


@lru_cache(maxsize=4)
def _patterns(bins: int) -> np.ndarray:
    return enumerate_patterns(bins)


def pack_lengths(lengths: np.ndarray, capacity: int, bins: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece, given the pieces' lengths.

    The fit works on lengths rounded up to a ``bins``-th of the capacity.
    When a pattern is filled, its last place goes to the longest piece that
    still fits, which takes back what rounding would waste.
    """
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    unit = -(-capacity // bins)
    room = capacity // unit
    sizes = -(-np.arange(capacity + 1) // unit)
    histogram = np.bincount(sizes, left, minlength=room + 2)[1 : room + 1]
    sequences: list[list[int]] = []  # lengths, in order of their offsets
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]

    def longest(most: int, above: int) -> int:
        return next((x for x in range(min(most, capacity), max(above, 0), -1) if left[x]), 0)

    patterns = _patterns(room)
    counts = fit_counts(patterns, histogram)
    for j in np.argsort(-counts, kind="stable"):
        parts = [k + 1 for k in np.flatnonzero(patterns[:, j])[::-1] for _ in range(int(patterns[k, j]))]
        for _ in range(round(counts[j])):
            gap, chosen = capacity, []
            for i, k in enumerate(parts):
                found = longest(gap if i == len(parts) - 1 else k * unit, (k - 1) * unit)
                if not found:
                    break
                left[found] -= 1
                gap -= found
                chosen.append(found)
            if len(chosen) == len(parts):
                gaps[gap].append(len(sequences))
                sequences.append(chosen)
            else:  # rounding asked for more pieces than there are
                for x in chosen:
                    left[x] += 1
                break
    # What rounding left over: longest first, each into the tightest gap.
    for length in range(capacity, 0, -1):
        gap = length
        for _ in range(left[length]):
            while gap < capacity and not gaps[gap]:
                gap += 1
            if gaps[gap]:
                at = gaps[gap].pop()
                sequences[at].append(length)
            else:
                at = len(sequences)
                sequences.append([length])
            gaps[gap - length].append(at)
            if gap - length >= length:  # no gap between them is open
                gap -= length
    sizes_in = np.array([len(x) for x in sequences], np.int64)
    placed = np.array([x for s in sequences for x in s], np.int64)
    before = np.cumsum(placed) - placed
    firsts = np.cumsum(sizes_in) - sizes_in
    number = np.repeat(np.arange(len(sequences)), sizes_in)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    pieces, places = np.argsort(lengths, kind="stable"), np.argsort(placed, kind="stable")
    sequence[pieces] = number[places]
    offset[pieces] = (before - before[firsts][number])[places]
    return sequence, offset


def pack_pieces(pieces: DataFrame, length: int = 2048, rows_per_shard: int = 25_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length``.

    ``pieces`` must be stored, as it is counted first.  Sequence ids are
    unique, not consecutive; a sequence's pieces lie without gaps from 0.
    """
    shards = max(1, -(-pieces.count() // rows_per_shard))
    schema = pieces.schema

    def pack(part: pa.Table) -> pa.Table:
        part = part.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])  # the same result if the task runs again
        sequence, offset = pack_lengths(part["length"].to_numpy(), length)
        sequence = sequence * shards + part["shard"][0].as_py()
        return part.drop_columns("shard").append_column("sequence_id", [sequence]).append_column("offset", [offset])

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return dealt.repartition(shards, "shard").groupBy("shard").applyInArrow(pack, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = 2048) -> DataFrame:
    """Tokenise and pack ``docs`` (``doc_id``, ``text``) into sequences of
    ``length`` tokens.  Other columns are ignored; no documents give no rows;
    documents with equal ids or texts are packed each for itself."""
    pieces = materialize(token_pieces(docs, vocabulary or vocabulary_path(), length), "token-pieces")
    return pack_pieces(pieces, length)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
