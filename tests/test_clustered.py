"""Clustered tables: the curve, the rows kept, and the files a filter needs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.sources import clustered


def test_curve_meets_every_cell_by_single_steps(spark):
    cells = spark.range(1024).select((F.col("id") % 32).alias("x"), F.floor(F.col("id") / 32).alias("y"))
    path = sorted((d, x, y) for x, y, d in cells.select("x", "y", clustered.along_curve(F.col("x"), F.col("y"), 5)).collect())
    assert [d for d, _, _ in path] == list(range(1024))
    assert all(abs(a[1] - b[1]) + abs(a[2] - b[2]) == 1 for a, b in zip(path, path[1:]))


def test_filters_on_either_column_need_few_files(spark, scratch):
    rng = random.Random(4)
    # made up for the test: customer 7 and product 3 hold a quarter of the rows each
    key = lambda hot, n: hot if rng.random() < 0.25 else rng.randrange(1, n)
    data = [(key(7, 500), key(3, 300), i) for i in range(40_000)] + [(None, 5, -1), (5, None, -2), (None, None, -3), (None, None, -3)]
    rows = spark.createDataFrame(data, "customer int, product long, line long")
    clustered.write_clustered(rows, scratch, ["customer", "product"])
    stored = spark.read.parquet(scratch)
    assert stored.schema == rows.schema
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))
    files = clustered.file_ranges(stored, ["customer", "product"]).collect()
    assert 50 <= len(files) <= 64 and max(f["rows"] for f in files) < 3 * len(data) / len(files)
    for column, values in (("customer", 500), ("product", 300)):
        needed = [sum(f[f"min_{column}"] <= v <= f[f"max_{column}"] for f in files if f[f"min_{column}"] is not None) for v in range(1, values)]
        assert sum(needed) / len(needed) < len(files) / 5


def test_no_rows_and_only_nulls(spark, scratch):
    for data in ([], [(None, 1.5)]):
        rows = spark.createDataFrame(data, "a long, b double")
        clustered.write_clustered(rows, scratch, ["a", "b"])
        assert spark.read.schema(rows.schema).parquet(scratch).where(F.col("b") > 0).count() == len(data)


def test_rows_are_computed_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def number(i):
        seen.add(1)
        return i % 10

    rows = spark.range(1000).select("id", F.udf(number, "long")("id").alias("a"))
    clustered.write_clustered(rows, scratch, ["id", "a"])
    assert seen.value == 1000 and spark.read.parquet(scratch).count() == 1000
