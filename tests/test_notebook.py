"""The sparse-key star and its joins, with rows worked out by hand from the
tables of the hand-sized warehouse."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from starloom.plans import steps
from starloom.plans.customers import cohort_retention
from starloom.plans.staff import employee_reporting_chain
from tests.test_golden import RAW, raw_frames

D = dt.date.fromisoformat

# Repeated customers (20 and 10, twice each) and headers (order 2) multiply lines.
SALES = {
    (1, 20, "A", D("2005-01-01"), 2, 10.5): 4,
    (1, 20, "B", D("2005-01-01"), 1, 4.0): 2,
    (2, 10, "A", D("2003-12-29"), 3, 1.25): 4,
    (3, 30, "B", D("2004-02-29"), None, 4.0): 1,
    (4, 20, "A", None, None, None): 2,
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("raw"))
    employees = [{"employeenumber": 1}, {"employeenumber": 2, "reportsto": 1.0}, {"employeenumber": 3, "reportsto": 2.0}, {"employeenumber": 4, "reportsto": 9.0}]
    for table, df in raw_frames(spark, RAW | {"employees": employees}).items():
        df.write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_keyed_join(spark, root):
    rows = steps.join_sales_keyed(spark, root).select("ordernumber", "customer_id", "productcode", "orderdate", "quantityordered", "priceeach")
    assert Counter(map(tuple, rows.collect())) == SALES


def test_reporting_chain(spark, root):
    rows = {tuple(r) for r in employee_reporting_chain(spark, root).collect()}
    assert {(r[0], r[1], r[2]) for r in rows} >= {(2, 1, 1), (3, 2, 1), (3, 1, 2)}


def test_cohorts(spark):
    # Made-up orders: customers 1 and 2 begin in January, 3 in March; only 1 comes back.
    rows = [(1, D("2021-01-05")), (1, D("2021-01-09")), (1, D("2021-03-01")), (2, D("2021-01-31")), (3, D("2021-03-02"))]
    got = cohort_retention(spark.createDataFrame(rows, "customer_key long, order_date date")).collect()
    assert {tuple(r) for r in got} == {
        (D("2021-01-01"), 0, 2, 2, 1.0),
        (D("2021-01-01"), 2, 1, 2, 0.5),
        (D("2021-03-01"), 0, 1, 1, 1.0),
    }
