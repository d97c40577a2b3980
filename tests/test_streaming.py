"""The streaming fact build equals the batch fact on the same input."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from starloom.plans.star import model_star
from starloom.streaming import order_lines as streams


def test_stream_facts_equal_batch_facts(spark, sf001):
    streamed = streams.stream_fact_order_lines(spark, sf001)
    batch = model_star(spark, sf001).fact_rows.select(*streams.FACT_STREAM_COLUMNS)
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_stream_daily_revenue_equals_batch(spark, sf001):
    daily = streams.stream_daily_revenue(spark, sf001)
    batch = model_star(spark, sf001).fact_rows.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("r")
    )
    got = {r["order_date"]: (r["order_lines"], round(r["revenue"], 4)) for r in daily.collect()}
    want = {r["order_date"]: (r["n"], round(r["r"], 4)) for r in batch.collect()}
    assert got == want


def test_stream_dedup_keeps_each_distinct_line_once(spark, sf001):
    out = streams.stream_dedup_order_lines(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/order_details.parquet")
    assert out.count() == raw.distinct().count()
    assert out.exceptAll(raw.distinct()).count() == 0


def test_lines_that_came_before_are_dropped_without_state(spark, scratch):
    kinds = "ordernumber long, productcode string, quantityordered long, priceeach double, orderlinenumber long"
    a, b, c, none = (1, "P", 2, 1.5, 1), (1, "P", 2, None, 2), (2, "Q", 1, 3.0, 1), (None, "P", 1, 1.0, None)
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    for i, rows in enumerate(([a, a, b, none], [b, c, none], [c, a, (1, "P", 3, 1.5, 1)])):
        spark.createDataFrame(rows, kinds).write.parquet(f"{scratch}/lines/{i}")
        streams.run_to_end(streams.start_dedup_lines(spark, f"{scratch}/lines/*/*.parquet", out, checkpoint))
    got = spark.read.parquet(out)
    assert sorted(map(str, got.drop("batch_id").collect())) == sorted(map(str, spark.createDataFrame([a, b, c, none, (1, "P", 3, 1.5, 1)], kinds).collect()))
    assert got.where("batch_id = 0").count() == 3 and got.where("batch_id = 1").count() == 1
    assert not os.path.exists(f"{checkpoint}/state")


def test_only_batches_that_share_an_order_are_read_again(spark, scratch):
    # Order 2 comes in two batches; order 3 has a line twice.  The checkpoint of the second run has lost its list of keys.
    kinds = "ordernumber long, orderlinenumber long"
    batches = [[(1, 1), (None, 1)], [(2, 1)], [(2, 1), (2, 2), (3, 1), (3, 1)], [(4, 1)], [(None, 1), (None, None), (1, 1)]]
    want = [(set(), [(1, 1), (None, 1)]), (set(), [(2, 1)]), ({"1"}, [(2, 2), (3, 1)]), (set(), [(4, 1)]), ({"0"}, [(None, None)])]
    passed = []

    def sink(new, batch_id):
        plan = new._jdf.queryExecution().executedPlan().toString()
        passed.append((batch_id, set(re.findall(r"batch_id#\d+L? >= (\d+)", plan)), sorted(map(str, new.collect()))))

    for lost in (False, True):
        passed.clear()
        for k, rows in enumerate(batches):
            for _ in range(2):  # the second time, the batch is replayed
                write = streams.each_once(spark, f"{scratch}/{lost}", "ordernumber", sink)
                write(spark.createDataFrame(rows, kinds), k)
            if lost and k == 1:
                os.rename(f"{scratch}/{lost}/came-keys", f"{scratch}/lost")
        shown = lambda rows: sorted(map(str, spark.createDataFrame(list(rows), kinds).collect()))
        assert passed == [(k, first, shown(rows)) for k, (first, rows) in enumerate(want) for _ in range(2)]
