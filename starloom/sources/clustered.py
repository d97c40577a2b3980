"""Tables stored so that filters on either of two columns skip most files.

A table sorted by one column helps filters on that column only.  Here each
column's value becomes a place between 0 and 255 by its quantiles, and rows are
sorted along a Hilbert curve through the square of both places.  Neighbours on
the curve are neighbours in the square, so a file covers a small range of either
column, and the minima and maxima in its footer rule it out for most values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.storage import materialize

BITS = 8


def along_curve(x: Column, y: Column, bits: int = BITS) -> Column:
    """Where the curve meets the cell ``x``, ``y`` of a square of ``2**bits``
    cells a side.  Each step picks a quarter of the square, then turns the
    square so that the quarter's curve begins where the last one ended."""
    whole = F.lit(2**bits - 1)

    def step(at: Column, side: Column) -> Column:
        right, upper = at.x.bitwiseAND(side) != 0, at.y.bitwiseAND(side) != 0
        quarter = F.when(right, F.when(upper, 2).otherwise(3)).otherwise(F.when(upper, 1).otherwise(0))
        turned = lambda same, other: F.when(upper, same).when(right, whole - other).otherwise(other).cast("int")
        return F.struct(turned(at.x, at.y).alias("x"), turned(at.y, at.x).alias("y"), (at.d * 4 + quarter).cast("int").alias("d"))

    start = F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"), F.lit(0).alias("d"))
    return F.aggregate(F.lit([2**i for i in reversed(range(bits))]), start, step, lambda at: at.d)


def with_position(rows: DataFrame, columns: Sequence[str], position: str) -> DataFrame:
    """``rows`` with their ``position`` on the curve through two
    numeric ``columns``.  NULLs come last in their column."""
    shares = [i / (2**BITS - 1) for i in range(1, 2**BITS - 1)]
    cuts = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 10_000) for c in columns]).first()
    # a value that many rows share is several cuts in one: those above it keep their places
    ends = [{cut: place for place, cut in enumerate(found or [0.0], 1)} for found in cuts]
    splits = [[float("-inf"), *sorted(e), float("inf")] for e in ends]
    values, places = ([f"{position}_{kind}{i}" for i in range(len(columns))] for kind in ("value", "place"))
    valued = rows.withColumns({v: F.col(c).cast("double") for v, c in zip(values, columns)})
    placed = Bucketizer(splitsArray=splits, inputCols=values, outputCols=places, handleInvalid="keep").transform(valued)
    spread = {p: F.get(F.lit([0, *sorted(e.values()), 2**BITS - 1]), F.col(p).cast("int")) for p, e in zip(places, ends)}
    # the curve is followed once for each cell of the square, not for each row
    cell, side = f"{position}_cell", 2**BITS
    cells = rows.sparkSession.range(side * side).select(
        F.col("id").cast("int").alias(cell), along_curve((F.col("id") / side).cast("int"), F.col("id") % side).alias(position)
    )
    located = placed.withColumns(spread).withColumn(cell, (F.col(places[0]) * side + F.col(places[1])).cast("int"))
    return located.join(F.broadcast(cells), cell, "left").drop(cell, *values, *places)


def write_clustered(rows: DataFrame, path: str, columns: Sequence[str], files: int = 64) -> None:
    """Replace the table at ``path`` by ``rows`` in about ``files`` files of
    like size, clustered by two ``columns``.  A value that very many rows
    share is spread over several files, by the other column first.  ``rows``
    are stored first, since quantiles, ranges and files each read them."""
    placed = with_position(materialize(rows, "to-cluster"), columns, "_position")
    ranges = placed.repartitionByRange(files, "_position", F.xxhash64(*rows.columns))
    ranges.sortWithinPartitions("_position", *columns).drop("_position").write.mode("overwrite").parquet(path)


def file_ranges(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows, and least and greatest value of each column, by file."""
    ends = [end(c).alias(f"{name}_{c}") for c in columns for name, end in (("min", F.min), ("max", F.max))]
    return stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("rows"), *ends)
