"""Dense keys equal a global row_number, whatever the bucketing."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.keys import dense_key, sparse_key


def _expected(df, order_by):
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.withColumn("k", F.row_number().over(w).cast("bigint"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _check(df, order_by, **kw):
    got = dense_key(df, "k", order_by, **kw)
    want = _expected(df, order_by)
    assert got.columns == want.columns
    # rows tied on every ordering column are identical, so multisets match
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    keys = sorted(r["k"] for r in got.select("k").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_numeric_with_hot_key_ties_and_nulls(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        lead = 7 if i % 3 == 0 else (None if i % 41 == 0 else rnd.randint(0, 500))
        rows.append((lead, rnd.choice(["b", "a", None, "é", "ß"]), rnd.randint(0, 3)))
    df = spark.createDataFrame(rows, "a bigint, b string, c int")
    _check(df, ["a", "b", "c"], rows_per_bucket=100)


def test_string_dates_and_hot_null_lead(spark):
    rnd = random.Random(7)
    base = dt.date(2021, 1, 4)
    rows = []
    for i in range(2000):
        lead = None if i % 4 == 0 else f"S{rnd.randint(0, 99):02d}_{rnd.randint(0, 9)}"
        rows.append((lead, base + dt.timedelta(days=rnd.randint(0, 900)) if i % 13 else None, float(i % 5)))
    df = spark.createDataFrame(rows, "a string, d date, x double")
    _check(df, ["a", "d", "x"], rows_per_bucket=50)
    _check(df, ["d", "a", "x"], rows_per_bucket=50)


def test_text_order_is_code_point(spark):
    df = spark.createDataFrame([("2",), ("10",), ("1",), ("Z",), ("a",), ("é",)], "code string")
    got = dense_key(df, "k", ["code"], rows_per_bucket=1)
    order = [r["code"] for r in got.orderBy("k").collect()]
    assert order == ["1", "10", "2", "Z", "a", "é"]


def test_empty_input(spark):
    df = spark.createDataFrame([], "a bigint, b string")
    got = dense_key(df, "k", ["a", "b"], rows_per_bucket=1)
    assert got.count() == 0
    assert got.columns == ["a", "b", "k"]


def test_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") * 7 % 13).alias("b"))
    one = dense_key(df.repartition(3), "k", ["a", "b"], rows_per_bucket=200)
    two = dense_key(df.repartition(11).orderBy(F.rand(3)), "k", ["a", "b"], rows_per_bucket=300)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


def test_one_shuffle_feeds_numbering_and_counts(spark):
    df = spark.range(0, 20000).select((F.col("id") % 1000).alias("a"), F.col("id").alias("b"))
    keyed = dense_key(df, "k", ["a", "b"], rows_per_bucket=1000)
    keyed.collect()
    plan = keyed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # the count branch reads the numbering branch's exchange
    assert "ReusedExchange" in plan
    # the only single-partition exchange is over per-bucket counts
    assert plan.count("SinglePartition") == 1


def test_sparse_keys_unique(spark):
    df = spark.range(0, 1000).repartition(7)
    keyed = sparse_key(df, "k")
    assert keyed.select("k").distinct().count() == 1000


@pytest.mark.parametrize("n", [1, 2, 3])
def test_tiny_inputs(spark, n):
    df = spark.createDataFrame([(i,) for i in range(n)], "a int")
    _check(df, ["a"], rows_per_bucket=1)
