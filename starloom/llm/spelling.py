"""Group spelling variants: words that differ by a single edit.

Two different words are one inserted, deleted or replaced letter apart exactly
if their common beginning and their common end together reach the longer
word's length less one.  Words are laid out as a matrix of code points, one
row each, once from the front and once from the back, and two matrices are
compared at once, letter by letter.

An edit falls into one part of a word and leaves the rest as it is, so only
words that share two thirds of their letters are compared.  What many words
share is dealt into blocks, and each two blocks meet in a group of their own.
Only pairs that are near are written out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.storage import materialize

LETTERS = re.compile("[a-zÀ-ÿ]+")
_SMALL = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def words_of_texts(docs: DataFrame, least_length: int = 5) -> DataFrame:
    """``doc_id, word, n``: how often each text has each word.

    A word is a longest run of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    read as a-z.  Words of fewer than ``least_length`` letters are left out;
    null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                found = Counter(LETTERS.findall((text.as_py() or "").encode().translate(_SMALL).decode()))
                rows = [(w, n) for w, n in found.items() if len(w) >= least_length]
                if rows:
                    word, n = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.repeat(doc, len(rows)), pa.array(word), pa.array(n, pa.int64())], ["doc_id", "word", "n"])

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(count, "doc_id bigint, word string, n bigint")


def _common_start(a: np.ndarray, b: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row of ``a`` with each row of
    ``b``, where ``wanted``."""
    length, equal = np.zeros(wanted.shape, np.int32), wanted.copy()
    for i in range(a.shape[1]):
        equal &= a[:, i, None] == b[None, :, i]
        if not equal.any():
            break
        length += equal
    return length


def single_edits(words: list[str], size: int, group: np.ndarray, wanted: Callable, tile: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``words`` one edit apart whose shorter word
    has ``size`` letters, and the length of their common beginning.

    Words have ``size`` letters or one more and are sorted by ``group``; only
    words of a group are compared, where ``wanted`` (of two ranges) holds.  A
    tile of words meets all words up to the end of its last one's group."""
    width = size + 1
    points = lambda rows: np.frombuffer("".join([w.ljust(width, "\0") for w in rows]).encode("utf-32-le"), np.uint32).reshape(-1, width)
    longer = np.array([len(w) > size for w in words])
    ends = np.searchsorted(group, group, side="right")
    tile = max(1, min(tile, (1 << 22) // width))
    for lo in range(0, len(words), tile):
        own = slice(lo, min(lo + tile, len(words)))
        for at in range(lo, ends[own.stop - 1], tile):
            other = slice(at, min(at + tile, len(words)))
            may = (group[own, None] == group[None, other]) & ~(longer[own, None] & longer[None, other]) & wanted(own, other)
            may &= np.arange(lo, own.stop)[:, None] < np.arange(at, other.stop)
            if not may.any():
                continue
            sides = [words[own], words[other]]
            start = _common_start(*map(points, sides), may)
            end = _common_start(*[points([w[::-1] for w in side]) for side in sides], may)
            # Of two equally long words, one letter may be left over: a replaced one.
            short = ~longer[own, None] & ~longer[None, other]
            i, j = np.nonzero(may & (start + end >= size - short))
            yield i + lo, j + at, start[i, j]


def near_words(words: DataFrame, block: int = 2048, rows_at_once: int = 50_000) -> DataFrame:
    """``word, n, other, other_n``: every ordered pair of words of ``words``
    (``word, n``, each word once) that are one edit apart.

    With ``size`` letters in the shorter word, a pair's common beginning and
    end have all of these or all but one.  So a pair shares one of three keys:
    some two thirds of these letters at the front, at the back, or divided
    between both.  It is reported for the key that its common beginning names.
    """
    sized = words.where("word != ''").select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    third = F.floor((F.col("size") - 1) / 3).cast("int") + 1
    most = F.col("size") - third
    parts = [(F.left("word", most), F.lit("")), (F.left("word", third), F.right("word", third)), (F.lit(""), F.right("word", most))]
    keys = F.array(*[F.struct(F.lit(i).alias("kind"), F.xxhash64("size", F.lit(i), *part).alias("key")) for i, part in enumerate(parts)])
    keyed = sized.where("size > 0").select("word", "n", "size", F.inline(keys))
    held = keyed.groupBy("key").agg(F.count("*").alias("held"), F.min(F.length("word") - F.col("size")).alias("over")).where("held > 1 and over = 0")
    held = materialize(held.select("key", F.ceil(F.col("held") / block).alias("blocks"), "held"), "shared-parts")
    deals = int(held.agg(F.coalesce(F.sum(F.col("held") * F.col("blocks")), F.lit(0))).first()[0]) // rows_at_once + 1
    dealt = keyed.join(held.drop("held"), "key").withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("to")).withColumn("across", F.col("own") != F.col("to"))
    cell = F.xxhash64("key", F.least("own", "to"), F.greatest("own", "to"))
    dealt = dealt.select("word", "n", "size", "kind", "own", "across", cell.alias("cell")).withColumn("deal", F.pmod("cell", F.lit(deals)))

    def compare(part: pa.Table) -> pa.Table:
        part = part.sort_by([("size", "ascending"), ("cell", "ascending")])
        n, size, kind, own, across, cell = (part[c].to_numpy() for c in ("n", "size", "kind", "own", "across", "cell"))
        word, pairs = np.array(part["word"].to_pylist(), object), [np.zeros((2, 0), np.int64)]
        for lo, letters in zip(*np.unique(size, return_index=True)[::-1]):
            rows = slice(lo, np.searchsorted(size, letters, side="right"))
            mine, crossing, which = own[rows], across[rows], kind[rows]
            wanted = lambda a, b: ~crossing[a, None] | (mine[a, None] != mine[None, b])
            for i, j, start in single_edits(word[rows].tolist(), int(letters), cell[rows], wanted):
                third = (letters - 1) // 3 + 1
                named = np.where(start >= letters - third, 0, np.where(start >= third, 1, 2)) == which[i]
                pairs.append(np.stack([i[named], j[named]]) + lo)
        a, b = np.concatenate(pairs, axis=1)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        column = lambda values, kind: pa.array(values, kind)
        return pa.table({"word": column(word[a], pa.string()), "n": n[a], "other": column(word[b], pa.string()), "other_n": n[b]})

    return dealt.groupBy("deal").applyInArrow(compare, "word string, n bigint, other string, other_n bigint")


def spelling_variants(words: DataFrame, least_count: int = 3, least_length: int = 5, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that occurs
    ``least_count`` times and has ``least_length`` letters.

    ``words`` has ``word`` and ``n``; a word's rows are added up, and null
    words or counts are left out.  ``n_near`` words are one edit away.  The
    most frequent of them (of equals, the first in code-point order) is the
    word's ``form``, if it occurs ``times`` as often or more; ``root`` is
    where following forms ends, the word itself if it has none.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").cast("bigint").alias("n")).where(F.col("n") >= least_count)
    counts = materialize(counts, "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(counts).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    near = near.select("word", "n_near", F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"))
    near = materialize(near, "near-words")

    roots, changed = near.where("form is not null").select("word", F.col("form").alias("root")), 1
    while changed:  # each turn doubles the forms passed; counts grow along them, so they end
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        changed = roots.where("moved").limit(1).count()
        roots = roots.drop("moved")
    found = counts.join(near, "word", "left").join(roots, "word", "left")
    n_near = F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", n_near, "form_n")
