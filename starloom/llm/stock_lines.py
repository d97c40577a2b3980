"""Reject documents of which little is left without their host's stock lines.

Menus, notices and licence lines stand in many documents of a host.  Lines are
normalised and hashed, and for each host the documents that hold a line are
counted.  Lines in too large a share of a host's documents are removed; a
document that loses most of its words that way, or has few or mostly repeated
words to begin with, is rejected.

Copies are not told from each other: documents count as one if the smallest
hash among their *other* lines is the same.  So an article stays an article
however often it was copied, and only a line that stands among different texts
is a stock line.

Only DataFrame functions are used.  Texts are read once and never shuffled;
what travels are line hashes, summed on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.storage import materialize

#: Characters between words, as listed in a regular expression.
SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _with(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once a row, even if later expressions use
    them for each element of an array."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _repeated_words(words: str) -> tuple[dict[str, Column], Column]:
    """Hashes of all windows of ``words``, and how many words lie in windows
    whose hash occurs twice or more."""
    count = F.size(words) - WINDOW + 1
    hashes = F.when(count > 1, F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
    windows = F.col("windows")
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(rows: Column) -> Column:
        """Windows with an equal neighbour in order of hashes, by place; each
        adds the words up to the next one's start, or all of its own."""
        same = lambda i, j: F.coalesce(F.get(rows, i).h == F.get(rows, j).h, F.lit(False))
        places = F.array_sort(F.filter(F.transform(rows, lambda r, i: F.when(same(i, i - 1) | same(i, i + 1), r.i)), lambda p: p.isNotNull()))
        start = F.struct(F.lit(0).alias("sum"), F.lit(-WINDOW).alias("last"))
        add = lambda s, p: F.struct((s.sum + F.least(p - s.last, F.lit(WINDOW))).alias("sum"), p.alias("last"))
        return F.aggregate(places, start, add, lambda s: s.sum)

    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    total = F.when(repeats, F.transform(F.array(placed), covered)[0]).otherwise(0)
    return {"windows": hashes}, F.coalesce(total, F.lit(0)).cast("bigint")


def describe_texts(docs: DataFrame) -> DataFrame:
    """Counts of every text's words, symbols and repetitions, and its distinct
    normalised ``lines`` as hashes with their number of words.

    Reads ``doc_id``, ``host`` and ``text``; a null text is empty.  Lines are
    normalised by small letters, ``0`` for every digit and single spaces.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = _with(docs.select("doc_id", "host", text.alias("text")), words=F.array_remove(F.split("text", f"[{SPACE}]+"), ""))
    hashes, n_repeat_words = _repeated_words("words")
    rows = _with(rows, **hashes)
    full = F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    normal = F.translate(F.regexp_replace(F.lower("text"), r"[\x20\x09\x0B-\x0D]+", " "), "123456789", "0" * 9)
    plain = F.filter(F.array_distinct(F.transform(F.split(normal, "\n"), lambda x: F.trim(x))), lambda x: x != "")
    rows = _with(rows, full=full, plain=plain)
    counted = F.transform("plain", lambda x: F.struct(F.xxhash64(x).alias("line"), (F.length(x) - F.length(F.replace(x, F.lit(" "))) + 1).alias("n")))
    return rows.select(
        "doc_id",
        "host",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("bigint").alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        F.sort_array(counted).alias("lines"),
    )


def stock_lines(described: DataFrame, share: float, least_documents: int) -> DataFrame:
    """``host, line`` of lines in at least ``least_documents`` documents of a
    host and more than ``share`` of them.

    A host has at most (lines per document / ``share``) such lines."""
    others = F.when(F.col("at") == 0, F.col("second")).otherwise(F.col("first"))
    first, second = F.get("lines", F.lit(0)).line, F.get("lines", F.lit(1)).line
    rows = described.where(F.size("lines") > 0).select("host", first.alias("first"), second.alias("second"), F.posexplode("lines").alias("at", "l"))
    lines = rows.select("host", F.col("l.line").alias("line"), F.coalesce(others, F.lit(0)).alias("others"))
    held = lines.groupBy("host", "line").agg(F.count_distinct("others").alias("documents")).where(F.col("documents") >= least_documents)
    hosts = described.groupBy(F.col("host").alias("of")).agg(F.count_distinct(first).alias("all"))
    return held.join(hosts, F.col("host").eqNullSafe(F.col("of"))).where(F.col("documents") > share * F.col("all")).select("host", "line")


def judge_documents(
    docs: DataFrame, share: float = 0.05, least_documents: int = 10, least_words: int = 20, least_left: float = 0.5, most_repeated: int = 30
) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``host``, ``text``) with its counts
    and a verdict.

    ``base_failed`` marks texts with fewer than ``least_words`` words, or with
    more than ``most_repeated`` percent of their words in windows of eight
    words that occur twice or more.  ``kept`` is true for the others, unless
    without their host's stock lines (``n_stock_words`` words in them, each
    line counted once) fewer than ``least_words`` words or than ``least_left``
    of all words are left.  Null texts are empty and fail; documents without a
    host form one host.  Repeated rows stay, each judged alike.
    """
    described = materialize(describe_texts(docs).withColumn("row", F.monotonically_increasing_id()), "described-texts")
    stock = stock_lines(described, share, least_documents).select(F.col("host").alias("of"), "line")
    lines = described.select("row", "host", F.inline("lines"))
    same = (lines["line"] == stock["line"]) & lines["host"].eqNullSafe(stock["of"])
    lost = lines.join(stock, same).groupBy("row").agg(F.sum("n").cast("bigint").alias("n_stock_words"))
    rows = described.drop("lines").join(lost, "row", "left").drop("row").withColumn("n_stock_words", F.coalesce("n_stock_words", F.lit(0).cast("bigint")))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("n_stock_words")
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= least_words) & (left >= least_left * F.col("n_words")))


def quality_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its quality counts and verdict; its source is its host."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    judged = judge_documents(docs.select("doc_id", F.col("source").alias("host"), "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stock_words")
