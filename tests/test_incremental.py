"""Merges into stored tables, versions of customers and what rests on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.plans.history import credited_revenue, customer_versions, extract_changes
from starloom.sources.parquet import read_raw, read_table

D = dt.date.fromisoformat


def test_customer_versions(spark, scratch):
    # Made-up extracts: customer 1 changes rep and back, 2 misses a load, 3 is only padded once.
    loads = [D(f"{y}-01-01") for y in (2021, 2022, 2023)]
    rows = [(1, "a", 7.0, loads[0]), (1, "a", 8.0, loads[1]), (1, "a", 7.0, loads[2]), (2, "b", 7.0, loads[0]), (2, "b", 7.0, loads[2])]
    rows += [(3, name, None, day) for name, day in zip(("c", " C ", "c"), loads)]
    extracts = spark.createDataFrame(rows, "customernumber long, customername string, salesrepemployeenumber double, loaddate date")
    others = "contactlastname contactfirstname phone addressline1 addressline2 city state postalcode country".split()
    extracts = extracts.withColumns({c: F.lit("x") for c in others} | {"creditlimit": F.lit(1.0)})
    versions = customer_versions(extracts)
    got = {tuple(r) for r in versions.select("customerNumber", "version", "salesRepEmployeeNumber", "valid_from", "valid_to", "is_current").collect()}
    assert got == {
        (1, 1, 7, loads[0], loads[1], False),
        (1, 2, 8, loads[1], loads[2], False),
        (1, 3, 7, loads[2], None, True),
        (2, 1, 7, loads[0], loads[1], False),
        (2, 2, 7, loads[2], None, True),
        (3, 1, None, loads[0], None, True),
    }
    fact = [(10, D("2020-05-05"), 1.0), (10, D("2022-05-05"), 2.0), (10, D("2022-05-05"), None), (20, D("2022-05-05"), 4.0), (40, D("2022-05-05"), 8.0)]
    facts = spark.createDataFrame(fact, "customer_key long, order_date date, sales_amount double")
    dim = spark.createDataFrame([(10, 1, 7), (20, 2, 7), (40, 4, 9)], "customer_key long, customerNumber long, salesRepEmployeeNumber long")
    assert {tuple(r) for r in credited_revenue(facts, dim, versions).collect()} == {
        (7, 2020, 1.0, 1.0),
        (8, 2022, 2.0, 0.0),
        (7, 2022, 0.0, 6.0),
        (None, 2022, 12.0, 0.0),
        (9, 2022, 0.0, 8.0),
    }


def test_extract_changes(spark):
    # Made-up extracts: customer 1 moves, 2 misses a load, 3 is only padded, 4 comes last, 5 leaves.
    loads = [D(f"{y}-01-01") for y in (2021, 2022, 2023)]
    rows = [(1, "a", "Rome", 5.0, loads[0]), (1, "a", "Oslo", None, loads[1]), (1, "a", "Oslo", None, loads[2])]
    rows += [(2, "b", None, 1.0, loads[0]), (2, "b", None, 1.0, loads[2]), (4, "d", "Bonn", 1.0, loads[2]), (5, "e", "Bern", 1.0, loads[0])]
    rows += [(3, name, "Graz", 1.0, day) for name, day in zip(("c", " C ", "c"), loads)]
    extracts = spark.createDataFrame(rows, "customernumber long, customername string, city string, creditlimit double, loaddate date")
    for c in "contactlastname contactfirstname phone addressline1 addressline2 state postalcode country".split():
        extracts = extracts.withColumn(c, F.lit(None).cast("string"))
    extracts = extracts.withColumn("salesrepemployeenumber", F.lit(None).cast("double"))
    got = {tuple(r) if r.changed_columns is None else (*r[:3], ",".join(r.changed_columns)) for r in extract_changes(extracts).collect()}
    assert got == {
        (loads[1], 1, "changed", "city_clean,creditLimit"),
        (loads[1], 2, "gone", None),
        (loads[2], 2, "new", None),
        (loads[2], 4, "new", None),
        (loads[1], 5, "gone", None),
    }
