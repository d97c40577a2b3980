"""Keep each office's revenue current as customer extracts arrive.

A load adds what was sold since the one before, and moves the earlier revenue
of those customers whose sales rep now sits in another office: out of the old
office, into the new one.  Nothing else is added up again.  A load's totals and
its offices by customer are stored in a folder of its own, so a repeated load
finds its result and changes nothing, and one that stopped half way is redone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.history import customer_snapshots
from starloom.plans.star import model_star
from starloom.sources.parquet import read_raw, write_table
from starloom.sources.storage import fresh_folder, is_complete, materialize

MEASURES = ("revenue", "new_sales", "moved", "lines", "lines_before")


def sales_by_day(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue and number of fact rows per customer and order date."""
    daily = fact_orders.where("order_date is not null").groupBy("customer_key", "order_date")
    daily = daily.agg(F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("revenue"), F.count("*").alias("lines"))
    return daily.join(dim_customer.select("customer_key", "customerNumber"), "customer_key").drop("customer_key")


def offices_of_customers(extract: DataFrame, dim_employee: DataFrame, dim_office: DataFrame) -> DataFrame:
    """``customerNumber, officeCode`` of an extract's customers, by their sales
    rep; those without a known rep or office are left out."""
    reps = dim_employee.select(F.col("employeeNumber").alias("salesRepEmployeeNumber"), "office_key")
    rows = customer_snapshots(extract).select("customerNumber", "salesRepEmployeeNumber").join(reps, "salesRepEmployeeNumber")
    return rows.join(dim_office.select("office_key", "officeCode"), "office_key").select("customerNumber", "officeCode")


def load_extract(sales: DataFrame, offices: DataFrame, root: str, load: dt.date, before: dt.date | None) -> DataFrame:
    """Bring the totals under ``root`` from load ``before`` (none for the first)
    to ``load`` and return them: ``officeCode`` and ``MEASURES``.

    ``sales`` has revenue by customer and day, ``offices`` this load's office
    by customer.  Sales on or after the load's date are left for later."""
    spark, path = sales.sparkSession, f"{root}/{load:%Y-%m-%d}"
    if is_complete(spark, f"{path}/totals"):
        return spark.read.parquet(f"{path}/totals")
    write_table(offices, f"{path}/offices")
    now = spark.read.parquet(f"{path}/offices")
    sales = sales.where(F.col("order_date") < F.lit(load))
    zero = {"revenue": F.lit(0.0), "new_sales": F.lit(0.0), "moved": F.lit(0.0), "lines": F.lit(0), "lines_before": F.lit(0)}
    change = lambda rows, **own: rows.select("officeCode", *[(zero | own)[m].alias(m) for m in MEASURES])
    revenue, lines = F.col("revenue"), F.col("lines")

    new = sales if before is None else sales.where(F.col("order_date") >= F.lit(before))
    changes = change(new.join(now, "customerNumber", "left"), revenue=revenue, new_sales=revenue, lines=lines)
    if before is not None:
        last = f"{root}/{before:%Y-%m-%d}"
        changes = changes.union(change(spark.read.parquet(f"{last}/totals"), revenue=revenue, lines=lines, lines_before=lines))
        then = spark.read.parquet(f"{last}/offices").withColumnRenamed("officeCode", "from")
        movers = now.withColumnRenamed("officeCode", "to").join(then, "customerNumber", "full").where("not (`from` <=> `to`)")
        side = lambda office, sign: F.struct(F.col(office).alias("officeCode"), F.lit(sign).alias("sign"))
        sides = F.array(side("from", -1), side("to", 1))
        old = sales.where(F.col("order_date") < F.lit(before)).join(movers, "customerNumber").select("revenue", "lines", F.inline(sides))
        changes = changes.union(change(old, revenue=revenue * F.col("sign"), moved=revenue * F.col("sign"), lines=lines * F.col("sign")))
    totals = changes.groupBy("officeCode").agg(*[F.sum(m).alias(m) for m in MEASURES])
    write_table(totals.where("lines > 0 or lines_before > 0"), f"{path}/totals")
    return spark.read.parquet(f"{path}/totals")


def office_revenue_by_load(spark: SparkSession, raw_root: str) -> DataFrame:
    """Offices' revenue after each customer extract, and what changed it."""
    star, extracts = model_star(spark, raw_root), read_raw(spark, raw_root, "customer_extracts")
    sales = materialize(sales_by_day(star.fact_rows, star.dim_customer), "daily-sales")
    root, before, found = fresh_folder(spark, "office-revenue"), None, None
    for load in sorted(r.loaddate for r in extracts.select("loaddate").distinct().collect()):
        offices = offices_of_customers(extracts.where(F.col("loaddate") == F.lit(load)), star.dim_employee, star.dim_office)
        totals = load_extract(sales, offices, root, load, before)
        rows = totals.select(F.lit(load).alias("loaddate"), "officeCode", *[(F.round(m, 2) + 0.0).alias(m) for m in MEASURES[:3]])
        found, before = rows if found is None else found.union(rows), load
    return found
