"""A hand-sized warehouse with expected rows worked out by hand.

The input covers: a repeatable survivor for a repeated key, a blank that
is not defaulted, exact duplicates, a tie broken by product, text order
of keys ('10' < '2', 'K10' < 'K9'), a tab that survives trimming, a sales
rep with no employee row, a product line matched on its raw text only,
two versions of one header doubling its line, orphans on every side and
orders whose date keys exist although the order never reaches the fact.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starloom.plans.cleaning import clean_all
from starloom.plans.customers import settle_orders
from starloom.plans.revenue import office_month_revenue
from starloom.plans.star import build_star
from starloom.plans.warehouse import daily_cash, load_warehouse
from starloom.sources.schemas import RAW_SCHEMAS

D = dt.date.fromisoformat

# Every row below is made up for the test.
RAW = {
    "customers": [
        {"customernumber": 20, "customername": "  acme ", "city": "lyon", "salesrepemployeenumber": 7.0},
        {"customernumber": 20, "customername": "  acme ", "city": "lyon", "salesrepemployeenumber": 7.0},
        {"customernumber": 10, "customername": "zeta", "state": "  "},
        {"customernumber": 10, "customername": "beta", "state": "  "},
        {"customernumber": 30, "customername": "\tgamma", "salesrepemployeenumber": 99.0},
        {"customername": "no key"},
    ],
    "offices": [{"officecode": "2", "city": "paris"}, {"officecode": "10"}],
    "employees": [
        {"employeenumber": 7, "officecode": "2"},
        {"employeenumber": 8, "officecode": "9", "jobtitle": "rep"},
    ],
    "product_lines": [{"productline": "Cars", "textdescription": " road "}],
    "products": [{"productcode": "A", "productline": "Cars"}, {"productcode": "B", "productline": "cars"}],
    "order_headers": [
        {"ordernumber": 1, "customernumber": 20, "orderdate": D("2005-01-01")},
        {"ordernumber": 2, "customernumber": 10, "orderdate": D("2003-12-29")},
        {"ordernumber": 2, "customernumber": 10, "orderdate": D("2003-12-29"), "shippeddate": D("2004-01-02")},
        {"ordernumber": 3, "customernumber": 30, "orderdate": D("2004-02-29")},
        {"ordernumber": 4, "customernumber": 20},
        {"ordernumber": 5, "customernumber": 77, "orderdate": D("2004-06-15")},
    ],
    "order_details": [
        {"ordernumber": 1, "orderlinenumber": 1, "productcode": "B", "quantityordered": 1, "priceeach": 4.0},
        {"ordernumber": 1, "orderlinenumber": 1, "productcode": "A", "quantityordered": 2, "priceeach": 10.5},
        {"ordernumber": 1, "orderlinenumber": 1, "productcode": "A", "quantityordered": 2, "priceeach": 10.5},
        {"ordernumber": 1, "orderlinenumber": 2, "productcode": "Z"},
        {"ordernumber": 1, "orderlinenumber": 3},
        {"ordernumber": 2, "orderlinenumber": 1, "productcode": "A", "quantityordered": 3, "priceeach": 1.25},
        {"ordernumber": 3, "orderlinenumber": 1, "productcode": "B", "priceeach": 4.0},
        {"ordernumber": 4, "orderlinenumber": 1, "productcode": "A"},
        {"ordernumber": 5, "orderlinenumber": 1, "productcode": "A"},
        {"ordernumber": 6, "orderlinenumber": 1, "productcode": "A"},
    ],
    "payments": [
        {"customernumber": 20, "checknumber": "K9", "amount": 5.0},
        {"customernumber": 20, "checknumber": "K10", "amount": 20.0},
        {"customernumber": 10, "amount": 3.75},
        {"customernumber": 77, "checknumber": "X"},
        {"checknumber": "Y"},
    ],
}

EXPECTED = {
    "dim_customer": (
        ["customer_key", "customerNumber", "customer_name", "city_clean", "state_clean", "salesRepEmployeeNumber"],
        [
            (1, 10, "BETA", "UNKNOWN", "", None),
            (2, 20, "ACME", "LYON", "UNKNOWN", 7),
            (3, 30, "\tGAMMA", "UNKNOWN", "UNKNOWN", 99),
        ],
    ),
    "dim_office": (
        ["office_key", "officeCode", "city_clean", "territory_clean"],
        [(1, "10", None, "UNKNOWN"), (2, "2", "PARIS", "UNKNOWN")],
    ),
    "dim_employee": (
        ["employee_key", "employeeNumber", "job_title_clean", "office_key"],
        [(1, 7, "UNKNOWN", 2), (2, 8, "REP", None)],
    ),
    "dim_product": (
        ["product_key", "productCode", "product_line", "product_description", "product_line_description"],
        [(1, "A", "CARS", "UNKNOWN", "ROAD"), (2, "B", "CARS", "UNKNOWN", None)],
    ),
    "dim_date": (
        ["date_key", "order_date", "year", "quarter", "week", "day_name", "month_name"],
        [
            (1, None, None, None, None, None, None),
            (2, D("2003-12-29"), 2003, 4, 1, "Monday", "December"),
            (3, D("2004-02-29"), 2004, 1, 9, "Sunday", "February"),
            (4, D("2004-06-15"), 2004, 2, 25, "Tuesday", "June"),
            (5, D("2005-01-01"), 2005, 1, 53, "Saturday", "January"),
        ],
    ),
    "fact_orders": (
        ["fact_order_key", "orderNumber", "customer_key", "product_key", "employee_key", "date_key", "sales_amount", "shipped_date"],
        [
            (1, 1, 2, 1, 1, 5, 21.0, None),
            (2, 1, 2, 2, 1, 5, 4.0, None),
            (3, 2, 1, 1, None, 2, 3.75, None),
            (4, 2, 1, 1, None, 2, 3.75, D("2004-01-02")),
            (5, 3, 3, 2, None, 3, None, None),
        ],
    ),
    "fact_payments": (
        ["payment_key", "customer_key", "checkNumber", "amount"],
        [(1, 1, None, 3.75), (2, 2, "K10", 20.0), (3, 2, "K9", 5.0)],
    ),
}


def raw_frames(spark, tables):
    raw = {}
    for table, rows in tables.items():
        schema = RAW_SCHEMAS[table]
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        raw[table] = spark.createDataFrame(tuples, schema)
    return raw


@pytest.fixture(scope="module")
def golden_raw(spark):
    return raw_frames(spark, RAW)


@pytest.fixture(scope="module")
def golden_star(golden_raw):
    return build_star(clean_all(golden_raw))


@pytest.mark.parametrize("table", list(EXPECTED))
def test_golden_table(golden_star, table):
    columns, rows = EXPECTED[table]
    got = golden_star.tables()[table].select(*columns).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(rows, key=repr)


def test_load_time_is_one_value(golden_star):
    stamps = golden_star.fact_orders.select("etl_load_timestamp").distinct().collect()
    assert len(stamps) == 1


def test_revenue_by_office_and_month(golden_star):
    got = office_month_revenue(golden_star.fact_rows, golden_star.dim_employee, golden_star.dim_office).collect()
    assert {tuple(r) for r in got} == {
        ("2", "PARIS", 2005, 1, 25.0, 1, 2),
        (None, None, 2003, 12, 7.5, 1, 2),
        (None, None, 2004, 2, None, 1, 1),
    }


def test_payments_settle_oldest_orders_first(spark, golden_star):
    got = settle_orders(golden_star.fact_rows, golden_star.fact_payments_rows, golden_star.dim_customer).collect()
    assert [tuple(r) for r in got] == [(10, 2, D("2003-12-29"), 7.5, 3.75, 369)]

    orders = [
        (1, 5, D("2024-01-01"), 10.0),
        (1, 4, D("2024-01-02"), 10.0),
        (1, 3, D("2024-01-02"), 4.0),
        (1, 3, D("2024-01-02"), 6.0),
        (1, 6, D("2024-01-03"), -50.0),
        (1, 7, D("2024-01-11"), 1.0),
        (2, 8, D("2024-01-11"), 2.5),
    ]
    fact = spark.createDataFrame(orders, "customer_key long, orderNumber long, order_date date, sales_amount double")
    paid = spark.createDataFrame([(1, 30.0), (1, -5.0), (2, -9.0)], "customer_key long, amount double")
    names = spark.createDataFrame([(1, 100), (2, 200)], "customer_key long, customerNumber long")
    assert {tuple(r) for r in settle_orders(fact, paid, names).collect()} == {
        (100, 4, D("2024-01-02"), 10.0, 5.0, 9),
        (100, 7, D("2024-01-11"), 1.0, 1.0, 0),
        (200, 8, D("2024-01-11"), 2.5, 2.5, 0),
    }


def test_decimal_money_stays_exact(golden_raw, spark, scratch):
    money = {"customers": "creditlimit", "products": "buyprice", "order_details": "priceeach", "payments": "amount"}
    raw = {t: df.withColumn(money[t], df[money[t]].cast("decimal(18,2)")) if t in money else df for t, df in golden_raw.items()}
    rows, tables = load_warehouse(spark, raw, scratch)
    assert {(t, n) for stage, t, n in rows if stage == "written"} >= {("fact_orders", 5), ("fact_payments", 3)}
    assert dict(tables["fact_orders"].dtypes)["product_price"] == "decimal(18,2)"
    assert dict(tables["fact_payments"].dtypes)["amount"] == "decimal(18,2)"
    assert {tuple(r) for r in daily_cash(tables["fact_orders"], tables["fact_payments"]).collect()} == {
        (D("2005-01-01"), Decimal("25.00"), Decimal("0.00")),
        (D("2003-12-29"), Decimal("7.50"), Decimal("0.00")),
        (D("2004-02-29"), Decimal("0.00"), Decimal("0.00")),
        (None, Decimal("0.00"), Decimal("28.75")),
    }
