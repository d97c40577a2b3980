"""Reports on hand-made facts, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans import approx, basket, quality, revenue, staff
from starloom.plans.customers import rfm_scores
from starloom.plans.warehouse import refresh_fact_orders, write_fact_orders
from starloom.sources.schemas import RAW_SCHEMAS, WAREHOUSE_SCHEMAS
from starloom.streaming import order_lines as streams

PRODUCTS = "product_key long, productCode string, product_line string"


def products(spark):
    return spark.createDataFrame([(1, "A", "CARS"), (2, "B", "CARS"), (3, "C", "SHIPS")], PRODUCTS)


def test_pairs_count_orders_not_lines(spark):
    baskets = {10: [1, 2], 11: [2, 1, 1], 12: [1, 2, 3], 13: [1, 3], 14: [2, 2]}
    fact = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "orderNumber long, product_key long")
    got = {tuple(r) for r in basket.product_pairs(fact, products(spark), 2).collect()}
    assert got == {("A", "B", 3, 3 / 5), ("A", "C", 2, 2 / 5)}


def test_heavy_products_hold_their_share_of_all_units(spark):
    fact = spark.createDataFrame([(1, 60), (1, 30), (2, 5), (3, 4), (3, None), (None, 1)], "product_key long, quantity_ordered long")
    got = {tuple(r) for r in approx.heavy_products(fact, products(spark), 0.05).collect()}
    assert got == {("A", 90.0, 0.9), ("B", 5.0, 0.05)}


def test_quantiles_are_of_whole_orders(spark):
    fact = spark.range(1, 101).select(F.col("id").alias("orderNumber"), F.explode(F.array(F.col("id") - 0.5, F.lit(0.5))).alias("sales_amount"))
    assert tuple(approx.order_value_quantiles(fact).first()) == (100, 50.0, 90.0, 99.0)


def test_customers_of_a_month_count_once(spark):
    dates = spark.createDataFrame([(1, 2024, 1), (2, 2024, 1), (3, 2024, 2)], "date_key long, year int, month int")
    fact = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (3, 9), (None, 6)], "date_key long, customer_key long")
    assert {tuple(r) for r in approx.distinct_customers_by_month(fact, dates).collect()} == {(2024, 1, 2.0), (2024, 2, 1.0)}


def test_sample_is_the_same_however_rows_are_dealt(spark):
    rows = spark.range(100_000).select(F.col("id").alias("fact_order_key"), F.lit(dt.date(2024, 1, 1)).alias("order_date"), F.col("id").alias("orderNumber"), (F.col("id") % 3 + 1).alias("product_key"), F.lit(1.0).alias("sales_amount"))
    once, again = ({r.fact_order_key for r in approx.sample_lines(r, products(spark)).collect()} for r in (rows, rows.repartition(5)))
    assert once == again and 850 < len(once) < 1150


def test_customer_scores_rank_all_customers(spark):
    customers = spark.createDataFrame([(k, 100 + k) for k in range(1, 7)], "customer_key long, customerNumber long")
    day = lambda d: dt.date(2024, 1, d)
    rows = [(1, day(1), 1, 5.0), (2, day(2), 2, 50.0), (3, day(3), 3, 7.0), (3, day(31), 4, 1.0), (4, day(31), 5, None), (5, day(5), 6, 9.0), (5, day(5), 6, 9.0)]
    fact = spark.createDataFrame(rows, "customer_key long, order_date date, orderNumber long, sales_amount double")
    got = {r.customerNumber: tuple(r)[1:] for r in rfm_scores(fact, customers).collect()}
    assert got == {
        101: (30, 1, 5.0, 1, 1, 2),
        102: (29, 1, 50.0, 2, 2, 5),
        103: (0, 2, 8.0, 4, 5, 3),
        104: (0, 1, 0.0, 5, 3, 1),
        105: (26, 1, 18.0, 3, 4, 4),
    }


def test_price_lines_need_two_list_prices(spark):
    dim = spark.createDataFrame([(1, "CARS", 10.0), (2, "CARS", 20.0), (3, "SHIPS", 5.0), (4, "TRAINS", 1.0), (5, "TRAINS", 2.0), (6, "CARS", None)], "product_key long, product_line string, MSRP double")
    prices = [(1, 9.0), (2, 17.0), (2, None), (3, 4.0), (3, 5.0), (4, 3.0), (5, 3.0), (6, 99.0)]
    got = {r.product_line: tuple(r)[1:] for r in revenue.line_price_regression(spark.createDataFrame(prices, "product_key long, product_price double"), dim).collect()}
    assert got["CARS"] == pytest.approx((2, 0.8, 1.0, 1.0))
    assert got["SHIPS"] == (2, None, None, None)
    assert got["TRAINS"][:3] == pytest.approx((2, 0.0, 3.0)) and got["TRAINS"][3] is None


def test_team_revenue_adds_up_everyone_below(spark):
    staff_rows = spark.createDataFrame([(1, None), (2, 1.0), (3, 2.0), (4, 2.0), (5, None)], "employeeNumber long, reportsTo double")
    dim = spark.createDataFrame([(10 + n, n) for n in range(1, 6)], "employee_key long, employeeNumber long")
    fact = spark.createDataFrame([(12, 5.0), (13, 7.0), (13, 1.0), (None, 100.0), (14, None)], "employee_key long, sales_amount double")
    got = {tuple(r) for r in staff.team_revenue(staff.reporting_chain(staff_rows), fact, dim).collect()}
    assert got == {(1, 0.0, 3, 13.0), (2, 5.0, 2, 13.0), (3, 8.0, 0, 8.0), (4, 0.0, 0, 0.0), (5, 0.0, 0, 0.0)}


def test_key_integrity_counts_null_unknown_and_repeated_keys(spark):
    frame = lambda columns, *rows: spark.createDataFrame(list(rows), ", ".join(f"{c} long" for c in columns.split()))
    tables = {
        "dim_customer": frame("customer_key", (1,), (2,), (2,)),
        "dim_product": frame("product_key", (1,)),
        "dim_office": frame("office_key", (1,)),
        "dim_date": frame("date_key", (1,)),
        "dim_employee": frame("employee_key office_key", (1, None), (2, 1), (3, 8)),
        "fact_orders": frame("fact_order_key customer_key product_key employee_key date_key", (1, 1, 1, None, 1), (2, 9, 1, 1, 1), (2, 1, None, 4, 1), (None, 1, 1, 1, 1)),
        "fact_payments": frame("payment_key customer_key", (1, 1), (2, 3)),
    }
    assert {tuple(r) for r in quality.key_integrity(tables).collect()} == {
        ("fact_orders", "customer_key", 4, 0, 1),
        ("fact_orders", "product_key", 4, 1, 0),
        ("fact_orders", "employee_key", 4, 1, 1),
        ("fact_orders", "date_key", 4, 0, 0),
        ("fact_payments", "customer_key", 2, 0, 1),
        ("dim_employee", "office_key", 3, 1, 1),
        ("fact_orders", "fact_order_key", 4, 1, 2),
        ("fact_payments", "payment_key", 2, 0, 0),
    }


def test_refresh_replaces_only_the_dates_of_a_batch(spark, scratch):
    schema, path = WAREHOUSE_SCHEMAS["fact_orders"], f"{scratch}/fact_orders"
    fact = lambda *rows: spark.createDataFrame([tuple({"fact_order_key": k, "order_date": d}.get(c) for c in schema.names) for k, d in rows], schema)
    first, second, third = (dt.date(2024, 12, d) for d in (1, 2, 3))
    stored = lambda df: {(r.fact_order_key, r.order_date) for r in df.collect()}
    write_fact_orders(spark, fact((1, first), (2, second), (3, second), (4, None)), path)
    want = {(1, first), (5, second), (6, third), (4, None)}
    assert stored(refresh_fact_orders(spark, fact((5, second), (6, third)), path)) == want
    assert stored(refresh_fact_orders(spark, fact(), path)) == want


def test_payment_totals_of_a_stream_in_parts(spark, scratch):
    rows = [(1, "A", dt.date(2024, 1, 5), 10.0), (1, "A", dt.date(2024, 1, 5), 10.0), (2, "B", None, None), (None, "C", dt.date(2024, 1, 1), 5.0)]
    later = [(1, "D", dt.date(2024, 1, 2), -2.5), (1, "A", dt.date(2024, 1, 5), 10.0)]
    for i, part in enumerate((rows, later)):
        spark.createDataFrame(part, RAW_SCHEMAS["payments"]).coalesce(1).write.parquet(f"{scratch}/in/part={i}")
    query = streams.start_payment_totals(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/progress", files_per_batch=1)
    streams.run_to_end(query)
    got = {tuple(r) for r in streams.read_latest(spark, f"{scratch}/out", streams.payments_totals_schema(), ["customerNumber"]).collect()}
    assert got == {(1, 2, 7.5, dt.date(2024, 1, 5)), (2, 1, 0.0, None)}


def test_baskets_are_paired_within_their_row(spark):
    fact = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 2)], "orderNumber long, product_key long")
    pairs = basket.product_pairs(fact, products(spark), 2)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1  # only the one that drops rare products
    assert [r.orders_together for r in pairs.collect()] == [2]


def test_baskets_are_spread_by_their_pairs(spark, monkeypatch):
    # 20 orders with three pairs each, one line twice; lines without an order give no pairs, but count as one order.
    monkeypatch.setattr(basket, "PAIRS_PER_TASK", 5)
    rows = [(o, p) for o in range(20) for p in (1, 2, 3, 3)] + [(None, 1), (None, 2), (None, 3)]
    pairs = basket.product_pairs(spark.createDataFrame(rows, "orderNumber long, product_key long"), products(spark), 3)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(orderNumber#\d+L, 12\), REPARTITION_BY_NUM", plan)
    assert {tuple(r) for r in pairs.collect()} == {(a, b, 20, 20 / 21) for a, b in ("AB", "AC", "BC")}
