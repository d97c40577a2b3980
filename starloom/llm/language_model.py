"""Score texts with n-gram counts kept in a Bloom filter.

Counts of word pairs over the training texts are rounded down to steps of a
geometric scale.  The filter holds one key per pair and step up to its own,
so asking for steps 1, 2, 3 ... until one is missing gives the count back.

What is sent to the workers is bounded: a filter of a fixed largest size with
the most frequent pairs, and the exact counts of the most frequent words.
Counts of all other words and pairs of a text come from a join with the full
table of counts, so the model grows with its training texts.

Beside the model's score, each text gets an exact baseline from word counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import Words, mixed, words
from starloom.sources.storage import materialize

#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0x5D0F_1D2C_77A1_93E6)
#: Counts are known to within this factor.
SCALE = 1.5
#: The scale's step for a count of 2.
TWICE = 2
SEGMENT_BITS = 1 << 23
PROBES = 5
#: Shares that a pair's own frequency may get in a word's probability, and the
#: number of history frequencies (powers of ten) that choose theirs apart.
SHARES = (0.0, 0.05, 0.15, 0.35, 0.6, 0.85)
HISTORIES = 6


def tokens(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of words and of pairs with the word before, text ends included,
    and each token's text.  Odd codes are pairs, even ones single words."""
    texts = len(part.offsets) - 1
    text = np.repeat(np.arange(texts), np.diff(part.offsets) + 1)
    codes = np.full(len(text), END)
    codes[np.arange(len(part.codes)) + np.repeat(np.arange(texts), np.diff(part.offsets))] = part.codes
    before = np.empty_like(codes)
    before[:1], before[1:] = END, codes[:-1]  # a text's last token is its end
    pairs = mixed(before * np.uint64(3) + mixed(codes))
    return codes & ~np.uint64(1), pairs | np.uint64(1), text


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``code`` and count ``n`` of every word and pair of ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(0), lower=True):
                single, pairs, _ = tokens(part)
                for codes in (single, pairs):
                    found, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["code", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def step_of(n: Column) -> Column:
    """Largest step of the scale up to a count; a count of 1 has step 1."""
    return (F.floor(F.log(n.cast("double") + 1e-9) / math.log(SCALE)) + 1).cast("int")


class CountFilter:
    """Steps of pairs from ``floor`` on, in segments of a bit array."""

    def __init__(self, bits: np.ndarray, floor: int):
        self.bits, self.floor = bits, floor
        self.segments = len(bits) * 8 // SEGMENT_BITS

    @staticmethod
    def places(codes: np.ndarray, step: np.ndarray | int, probe: int) -> np.ndarray:
        key = mixed(codes + np.asarray(step).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
        return (key + np.uint64(probe) * (key >> np.uint64(32) | np.uint64(1))) % np.uint64(SEGMENT_BITS)

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Least count of each code's step, 0 if it has none."""
        out = np.zeros(len(codes))
        if not self.segments:
            return out
        start = mixed(codes) % np.uint64(self.segments) * np.uint64(SEGMENT_BITS)
        left, step = np.arange(len(codes)), self.floor
        while len(left):
            for probe in range(PROBES):
                at = start[left] + self.places(codes[left], step, probe)
                left = left[(self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            out[left] = math.ceil(SCALE ** (step - 1) - 1e-6)
            step += 1
        return out

    def holds(self, codes: np.ndarray) -> np.ndarray:
        """Whether each code may be in the filter; true for all that are."""
        if not self.segments:
            return np.zeros(len(codes), bool)
        start, found = mixed(codes) % np.uint64(self.segments) * np.uint64(SEGMENT_BITS), np.ones(len(codes), bool)
        for probe in range(PROBES):
            at = start + self.places(codes, self.floor, probe)
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def build_filter(counts: DataFrame, steps: dict[int, int], most_bytes: int, bits_per_key: int = 10) -> CountFilter:
    """Fill a filter from ``code`` and ``n``; ``steps`` has the number of
    pairs by step and decides how many of the rarest must stay out.  Those
    that occur once always do."""
    floor = TWICE
    keys = lambda floor: sum(n * (s - floor + 1) for s, n in steps.items() if s >= floor)
    while keys(floor) * bits_per_key > most_bytes * 8:
        floor += 1
    keyed = counts.select("code", step_of(F.col("n")).alias("step")).where(F.col("step") >= floor)
    return fill_filter(keyed, floor, -(-keys(floor) * bits_per_key // SEGMENT_BITS))


def fill_filter(keyed: DataFrame, floor: int, segments: int) -> CountFilter:
    """A filter of ``segments`` segments with every ``code`` of ``keyed`` at
    each step from ``floor`` to its own."""
    if not segments:
        return CountFilter(np.zeros(0, np.uint8), floor)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            code, step, segment = (batch.column(i).to_numpy() for i in range(3))
            for s in np.unique(segment).tolist():
                bits = parts.setdefault(s, np.zeros(SEGMENT_BITS, bool))
                codes, last = code[segment == s].view(np.uint64), step[segment == s]
                for now in range(floor, int(last.max()) + 1):
                    for probe in range(PROBES):
                        bits[CountFilter.places(codes[last >= now], now, probe)] = True
        for s, bits in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([s]), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["segment", "bits"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = mixed(batch.column(0).to_numpy().view(np.uint64)) % np.uint64(segments)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment.astype(np.int64))], ["code", "step", "segment"])

    dealt = keyed.mapInArrow(place, "code bigint, step int, segment bigint").repartition(segments, "segment")
    bits = np.zeros((segments, SEGMENT_BITS // 8), np.uint8)
    for row in dealt.mapInArrow(fill, "segment bigint, bits binary").toLocalIterator():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return CountFilter(bits.ravel(), floor)


def log_sums(text: np.ndarray, texts: int, word: np.ndarray, pair: np.ndarray, past: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probabilities of tokens, summed by text, history frequency and
    share; and the same with each token left out of the counts.  Tokens have
    the counts of their word, their pair and the word before."""
    history = np.clip(np.log10(np.maximum(past, 1)), 0, HISTORIES - 1).astype(np.int64)
    cell = text * HISTORIES + history

    def sums(word: np.ndarray, pair: np.ndarray, past: np.ndarray) -> np.ndarray:
        alone = (word + 0.5) / scale
        paired = pair / np.maximum(np.maximum(past, pair), 1)
        logs = [np.bincount(cell, np.log10(alone + s * (paired - alone)), texts * HISTORIES) for s in SHARES]
        return np.stack(logs, axis=1).reshape(texts, -1)

    return sums(word, pair, past), sums(*(np.maximum(x - 1, 0) for x in (word, pair, past)))


def score_documents(docs: DataFrame, training: Column, filter_bytes: int = 48 << 20, frequent_words: int = 1_000_000) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) by a model of the
    rows for which ``training`` holds.

    A text's tokens are its words, A-Z read as a-z, and one end; a null text
    is empty.  Returns ``doc_id, trained, n_tokens, n_known, train_tokens,
    base_score, score``: ``n_known`` tokens occur in training texts,
    ``base_score`` is the exact smoothed log10 probability from word counts,
    and ``score`` the log10 probability by word and pair counts.  In ``score``
    the frequency of a word after the one before it is mixed with the word's
    own; how much each counts is chosen on the training texts, each token
    left out of the counts that predict it.  Counts of pairs in the filter
    are rounded down, all others are exact.
    """
    spark = docs.sparkSession
    is_pair = F.col("code") % 2 != 0
    counts = materialize(count_ngrams(docs.where(training)), "ngram-counts")
    summary = counts.groupBy(is_pair.alias("pair"), step_of(F.col("n")).alias("step")).agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).collect()
    total = sum(r.n for r in summary if not r.pair)
    kinds = sum(r.kinds for r in summary if not r.pair)
    held = build_filter(counts.where(is_pair), {r.step: r.kinds for r in summary if r.pair}, filter_bytes)
    floor, model = held.floor, spark.sparkContext.broadcast(held)
    least, room = max((r.step for r in summary), default=0) + 1, frequent_words
    for r in sorted((r for r in summary if not r.pair), key=lambda r: -r.step):
        room -= r.kinds
        if room < 0:
            break
        least = r.step
    end = int(END & ~np.uint64(1))
    is_frequent = (step_of(F.col("n")) >= least) | (F.col("code") == end)
    frequent = counts.where(~is_pair & is_frequent).toArrow()
    codes, known = frequent["code"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(codes)
    table = spark.sparkContext.broadcast((codes[order], known[order].astype(np.float64)))
    texts_learned = float(known[codes == end].sum())
    scale = total + 0.5 * (kinds + 1)
    listed = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over tokens whose counts are at hand; of the others, the
        counts at hand (NaN for the rest) and the codes to ask for."""
        frequent, count = table.value
        for batch in batches:
            for part in words(batch.column("text"), lower=True):
                single, pairs, text = tokens(part)
                texts = len(part.offsets) - 1
                at = np.minimum(np.searchsorted(frequent, single), max(len(frequent) - 1, 0))
                sure = frequent[at] == single if len(frequent) else np.zeros(len(single), bool)
                word = np.where(sure, count[at], np.nan) if len(frequent) else np.full(len(single), np.nan)
                pair = model.value.counts(pairs)
                # A training text's own pair occurs; with only single ones
                # outside the filter, it occurs once.
                own = pc.fill_null(batch.column("trained").slice(part.first, texts), False).to_numpy(zero_copy_only=False)
                pair[pair == 0] = np.where(own[text[pair == 0]], 1.0, np.nan) if floor == TWICE else np.nan
                past = np.concatenate([[0.0], word[:-1]])
                past[part.offsets[:-1] + np.arange(texts)] = texts_learned
                is_open = np.isnan(word + pair + past)
                done, left = np.flatnonzero(~is_open), np.flatnonzero(is_open)
                logs, left_out = log_sums(text[done], texts, word[done], pair[done], past[done], scale)
                asked = np.isnan(np.stack([word[left], pair[left]], axis=1))
                wanted = np.stack([single[left], pairs[left]], axis=1)[asked].view(np.int64)
                by_text = lambda owner, values: pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, texts),
                        batch.column("trained").slice(part.first, texts),
                        pa.array(np.diff(part.offsets) + 1),
                        pa.array(np.bincount(text, sure, texts).astype(np.int64)),
                        pa.array(np.bincount(text[sure], np.log10((word[sure] + 0.5) / scale), texts), pa.float64()),
                        listed(logs),
                        listed(left_out),
                        *[by_text(text[left], x[left].astype(np.float32)) for x in (word, pair, past)],
                        by_text(np.repeat(text[left], asked.sum(axis=1)), wanted),
                    ],
                    ["doc_id", "trained", "n_tokens", "n_known", "base", "logs", "left_out", "word", "pair", "past", "asked"],
                )

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the tokens that were left, with the counts ``found`` for them:
        each is a number in the text's list of codes and, from bit 31 on, n."""
        for batch in batches:
            texts = batch.num_rows
            lengths = lambda name: pc.fill_null(pc.list_value_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
            flat = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(texts), lengths("word"))
            both = np.stack([flat("word"), flat("pair")], axis=1).astype(np.float64)
            past = flat("past").astype(np.float64)
            asked = np.isnan(both)
            places = np.flatnonzero(asked)
            first = np.searchsorted(text[places // 2], np.arange(texts))
            found = flat("found").astype(np.int64)
            both[asked] = 0
            both.reshape(-1)[places[np.repeat(first, lengths("found")) + (found & (1 << 31) - 1)]] = found >> 31
            word, pair = both.T
            after_asked = np.flatnonzero(np.isnan(past))
            past[after_asked] = word[after_asked - 1]  # the token before was left too
            rare = asked[:, 0]
            logs, left_out = log_sums(text, texts, word, pair, past, scale)
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in ("doc_id", "trained", "n_tokens")],
                    pa.array(column("n_known") + np.bincount(text, rare & (word > 0), texts).astype(np.int64)),
                    pa.array(column("base") + np.bincount(text[rare], np.log10((word[rare] + 0.5) / scale), texts)),
                    listed(logs + flat("logs").reshape(texts, -1)),
                    listed(left_out + flat("left_out").reshape(texts, -1)),
                ],
                ["doc_id", "trained", "n_tokens", "n_known", "base", "logs", "left_out"],
            )

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), training.alias("trained"))
    sums = "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, base double, logs array<double>, left_out array<double>"
    looked_up = chosen.mapInArrow(look_up, f"{sums}, word array<float>, pair array<float>, past array<float>, asked array<bigint>")
    # The row number keeps rows with equal ids apart.
    begun = materialize(looked_up.withColumn("row", F.monotonically_increasing_id()), "texts-begun")
    others = counts.where(F.when(is_pair, step_of(F.col("n")) < floor).otherwise(~is_frequent))
    found = begun.select("row", F.posexplode("asked").alias("at", "code")).join(others, "code")
    found = found.select("row", F.shiftleft("n", 31).bitwiseOR(F.col("at").cast("bigint")).alias("found"))
    by_row = found.repartition("row").groupBy("row").agg(F.collect_list("found").alias("found"))
    scored = materialize(begun.drop("asked").join(by_row, "row", "left").drop("row").mapInArrow(settle, sums), "scored-texts")

    fits = scored.where("trained").agg(*[F.coalesce(F.sum(F.col("left_out")[i]), F.lit(0.0)) for i in range(HISTORIES * len(SHARES))]).first()
    best = np.reshape(fits, (HISTORIES, len(SHARES))).argmax(axis=1)
    log_sum = sum((F.col("logs")[i * len(SHARES) + int(b)] for i, b in enumerate(best)), F.lit(0.0))
    return scored.select("doc_id", "trained", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), log_sum.alias("score"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by a model that leaves out a fifth of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(docs, ~held_out).select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
