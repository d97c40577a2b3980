"""Writes, overwrites and read-back with declared schemas."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starloom.plans import steps
from starloom.sources.parquet import land_raw, read_raw, read_table, write_partitioned, write_table
from starloom.sources.schemas import RAW_SCHEMAS, parse_schema

SCHEMA = parse_schema("id bigint, day date, value double")


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_dynamic_overwrite_replaces_only_present_days(spark, scratch):
    path = os.path.join(scratch, "t")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    write_partitioned(_frame(spark, [(1, d1, 1.0), (2, d2, 2.0)]), path, ["day"], "dynamic")
    write_partitioned(_frame(spark, [(3, d2, 3.0)]), path, ["day"], "dynamic")
    assert _ids(read_table(spark, path, SCHEMA)) == [1, 3]
    write_partitioned(_frame(spark, []), path, ["day"], "dynamic")
    assert _ids(read_table(spark, path, SCHEMA)) == [1, 3]


def test_static_overwrite_replaces_everything(spark, scratch):
    path = os.path.join(scratch, "t")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    write_partitioned(_frame(spark, [(1, d1, 1.0), (2, d2, 2.0)]), path, ["day"], "static")
    write_partitioned(_frame(spark, [(3, d2, 3.0)]), path, ["day"], "static")
    assert _ids(read_table(spark, path, SCHEMA)) == [3]


def test_read_back_keeps_declared_order_and_types(spark, scratch):
    path = os.path.join(scratch, "t")
    write_partitioned(_frame(spark, [(1, dt.date(2024, 1, 1), 1.5)]), path, ["day"], "static")
    back = read_table(spark, path, SCHEMA)
    assert back.schema.simpleString() == SCHEMA.simpleString()
    empty = os.path.join(scratch, "empty")
    write_partitioned(_frame(spark, []), empty, ["day"], "static")
    none = read_table(spark, empty, SCHEMA)
    assert none.count() == 0 and none.schema.simpleString() == SCHEMA.simpleString()


def test_date_filter_prunes_folders(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = [(i, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(10)]
    write_partitioned(_frame(spark, rows), path, ["day"], "static")
    df = read_table(spark, path, SCHEMA).where(F.col("day").between(dt.date(2024, 1, 3), dt.date(2024, 1, 4)))
    assert _ids(df) == [2, 3]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_hot_day_is_written_by_several_tasks(spark, scratch):
    path = os.path.join(scratch, "t")
    hot = dt.date(2024, 1, 1)
    day = F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(F.date_add(F.lit(hot), (F.col("id") % 20).cast("int")))
    rows = spark.range(0, 200_000, 1, 8).select("id", day.alias("day"), F.rand(1).alias("value"))
    write_partitioned(rows, path, ["day"], "static")
    files = {d: len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]) for d in os.listdir(path) if "=" in d}
    assert files.pop(f"day={hot}") > 2 and max(files.values()) <= 2
    assert read_table(spark, path, SCHEMA).count() == 200_000


def test_land_raw_round_trip_twice_leaves_one_copy(spark, sf001, scratch):
    payments = read_raw(spark, sf001, "payments")
    land_raw(payments, scratch, "payments")
    land_raw(payments, scratch, "payments")
    back = spark.read.parquet(os.path.join(scratch, "raw", "payments"))
    assert back.schema == RAW_SCHEMAS["payments"] or back.dtypes == payments.dtypes
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, payments.collect()), key=repr)


def test_plain_overwrite(spark, scratch):
    path = os.path.join(scratch, "flat")
    write_table(_frame(spark, [(1, None, None)]), path)
    write_table(_frame(spark, [(2, None, None)]), path)
    assert _ids(spark.read.parquet(path)) == [2]


def test_rep_number_cast(spark):
    from starloom.operators.clean import cast_columns

    df = spark.createDataFrame([(7.0,), (7.9,), (float("nan"),), (None,), (-2.5,)], "x double")
    got = [r["x"] for r in cast_columns(df, {"x": "bigint"}).collect()]
    assert got == [7, 7, None, None, -2]


def test_month_is_rewritten_from_the_stored_table(spark, sf001, monkeypatch):
    sources, write = [], steps.parquet.write_partitioned
    monkeypatch.setattr(steps.parquet, "write_partitioned", lambda df, *rest: (sources.append(df.inputFiles()), write(df, *rest)))
    rows = steps.sink_partitioned_overwrite(spark, sf001)
    assert rows.count() == rows.select("fact_order_key").distinct().count() > 0
    assert len(sources) == 2 and not any("order_details" in file for file in sources[1])
