"""Remove passages of several lines that repeat across documents.

A document is cut into chunks of whole lines.  A chunk ends after a line
whose hash is smaller than those of the lines around it, so cuts depend on
nearby lines only: text added above a shared passage does not shift the cuts
inside it.  Two such lines are never neighbours, so a chunk has two lines at
least, unless its text has just one.  Chunks that occur more than once are grouped by their text itself, which compares all bytes; every
occurrence but the first is removed.

Only DataFrame functions are used.  Work on a very common chunk is summed on
the map side before it is shuffled, and its later join is one that Spark can
split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _stored(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once a row, even if later expressions
    use them for each element of an array."""
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def with_chunks(texts: DataFrame) -> DataFrame:
    """Add ``chunks`` to rows with ``text``: consecutive chunks of whole
    lines, in order; joined by line ends they give the text back.

    Chunks have three lines on average, and two at least if the text has.  A
    null text has null chunks, an empty one has one empty chunk.
    """
    columns = texts.columns
    split = _stored(texts, lines=F.split("text", "\n"))
    hashed = _stored(split, hashes=F.transform("lines", lambda x: F.xxhash64(x)), n=F.size("lines"))
    shifted = lambda array, first: F.concat(F.array(first), F.slice(array, 1, F.greatest(F.size(array) - 1, F.lit(0))))
    inner = lambda i: (i > 0) & (i < F.col("n") - 2)
    least = lambda x, i: (x < F.get("hashes", i - 1)) & (x < F.get("hashes", i + 1))
    numbered = F.transform("hashes", lambda x, i: F.when((i == F.col("n") - 1) | (inner(i) & least(x, i)), i + 1))
    cut = _stored(hashed, ends=F.filter(numbered, lambda x: x.isNotNull()))
    spans = F.zip_with(shifted("ends", F.lit(0)), "ends", lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    chunks = F.transform(spans, lambda s: F.array_join(F.slice("lines", s.a + 1, s.b - s.a), "\n"))
    return _stored(cut, chunks=chunks).select(*columns, "chunks")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of chunks of two or more lines cut out of
    ``text``; all rows and other columns stay, a text may become empty.

    The first copy is the one in the document with the smallest ``doc_id``,
    nearest its start.  Chunks with nothing but white space, null texts and
    rows with a null id are left alone.  Rows equal in id and text count as
    one document.  Adds ``n_chunks`` and ``n_removed``, replacing columns of
    these names.
    """
    key = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where("doc_id is not null and text is not null")
    rows = with_chunks(texts).select(*key, F.posexplode("chunks").alias("pos", "chunk"))
    rows = rows.withColumn("hash", F.xxhash64("chunk"))
    several = rows.where(F.col("chunk").contains("\n") & F.col("chunk").rlike(r"\S"))
    repeated = several.groupBy("hash", "chunk").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).where("n > 1")
    # One row per hash; texts that share a hash stay apart in its list.
    copies = repeated.groupBy("hash").agg(F.collect_list(F.struct("chunk", "first_doc")).alias("copies"))
    found = rows.select(*key, "pos", "hash").distinct().join(copies, "hash", "left").repartition("doc_id")
    nth = F.row_number().over(Window.partitionBy(*key, "hash").orderBy("pos"))
    marks = found.withColumn("nth", nth).groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("pos", "nth", "copies"))).alias("marks"))
    counts = ("n_chunks", "n_removed")
    others = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c != "text" and c not in counts}
    whole = docs.select(*[F.col(c).alias(name) for c, name in others.items()], "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    marked = with_chunks(whole.join(marks, key, "left"))

    def later_copy(chunk: Column, mark: Column) -> Column:
        same = F.exists(mark.copies, lambda c: (c.chunk == chunk) & ((c.first_doc != F.col("doc_id")) | (mark.nth > 1)))
        return F.coalesce(same, F.lit(False))

    kept = F.filter(F.zip_with("chunks", "marks", lambda c, m: F.when(~later_copy(c, m), c)), lambda c: c.isNotNull())
    done = _stored(marked, kept=F.when(F.col("marks").isNull(), F.col("chunks")).otherwise(kept))
    n_chunks = F.coalesce(F.size("chunks"), F.lit(0))
    n_removed = F.coalesce(F.size("chunks") - F.size("kept"), F.lit(0))
    result = done.select(
        *[F.col(name).alias(c) for c, name in others.items()], F.array_join("kept", "\n").alias("text"), n_chunks.alias("n_chunks"), n_removed.alias("n_removed")
    )
    return result.select(*[c for c in docs.columns if c not in counts], *counts)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without passages of lines that an earlier one has."""
    return remove_repeated_chunks(spark.read.parquet(f"{sf_dir}/documents.parquet"))
