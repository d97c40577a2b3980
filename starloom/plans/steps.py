"""Each operator of the build, applied on its own to the whole raw tables.

These are the building blocks that the cleaning, dimension and fact jobs
compose; exposing them one by one lets a data team inspect or reuse any
single step (a rename, a lookup, a key) on real tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import calendar, measures, text
from starloom.operators import audit, clean, keys, lookups, survivors
from starloom.plans import cleaning, notebook
from starloom.plans.star import DEFAULT_LOADED_AT, build_dim_office, enrich_products, model_star, order_lines, read_clean
from starloom.plans.warehouse import table_path
from starloom.sources import parquet
from starloom.sources.schemas import RAW_TABLES, WAREHOUSE_SCHEMAS
from starloom.sources.storage import fresh_folder, materialize


def _raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    return parquet.read_raw(spark, root, table)


def _renamed(spark: SparkSession, root: str, table: str) -> DataFrame:
    return clean.rename(_raw(spark, root, table), cleaning.SPECS[table].renames)


# -- scans and sinks


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The largest raw table, read whole."""
    return _raw(spark, root, "order_details")


def sink_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Land raw order lines in a raw zone and read the copy back."""
    zone = fresh_folder(spark, "raw-zone")
    path = parquet.land_raw(_raw(spark, root, "order_details"), zone, "order_details")
    return spark.read.parquet(path)


def land_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """Land raw payments twice (the second replaces the first) and read back."""
    zone = fresh_folder(spark, "raw-zone")
    payments = _raw(spark, root, "payments")
    parquet.land_raw(payments, zone, "payments")
    path = parquet.land_raw(payments, zone, "payments")
    return spark.read.parquet(path)


def sink_parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write the office dimension twice over one path; one copy remains."""
    path = f"{fresh_folder(spark, 'sink')}/dim_office"
    dim = build_dim_office(cleaning.clean_offices(spark, root))
    parquet.write_table(dim, path)
    parquet.write_table(dim, path)
    return parquet.read_table(spark, path, WAREHOUSE_SCHEMAS["dim_office"])


def sink_partitioned_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write fact rows by order date, then rewrite only the dates of one
    month (dynamic overwrite); the table is read back whole."""
    star = model_star(spark, root)
    path = table_path(fresh_folder(spark, "sink"), "fact_orders")
    parquet.write_partitioned(star.fact_orders, path, ["order_date"], "static")
    fact = parquet.read_table(spark, path, WAREHOUSE_SCHEMAS["fact_orders"])  # built once, then read
    first = fact.agg(F.min("order_date")).first()[0]
    if first is not None:
        month = fact.where((F.year("order_date") == first.year) & (F.month("order_date") == first.month))
        parquet.write_partitioned(materialize(month, "month"), path, ["order_date"], "dynamic")
    return parquet.read_table(spark, path, WAREHOUSE_SCHEMAS["fact_orders"])


def scan_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Write the payment fact and read it back with its declared schema."""
    star = model_star(spark, root)
    path = table_path(fresh_folder(spark, "warehouse"), "fact_payments")
    parquet.write_table(star.fact_payments, path)
    return parquet.read_table(spark, path, WAREHOUSE_SCHEMAS["fact_payments"])


# -- projections and filters


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    return _renamed(spark, root, "customers")


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    return clean.cast_columns(_renamed(spark, root, "customers"), cleaning.CUSTOMERS.casts)


def filter_required_keys(spark: SparkSession, root: str) -> DataFrame:
    return clean.require(_renamed(spark, root, "order_details"), cleaning.ORDER_DETAILS.required)


def copy_columns(spark: SparkSession, root: str) -> DataFrame:
    spec = cleaning.ORDERS
    return clean.derive(_renamed(spark, root, "order_headers"), {n: F.col(s) for n, s in spec.copies.items()})


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    spec = cleaning.CUSTOMERS
    normalised = clean.derive(_renamed(spark, root, "customers"), {n: text.normalize_text(s) for n, s in spec.normalized.items()})
    return clean.fill_defaults(normalised, spec.defaults)


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    cols = [c for c in WAREHOUSE_SCHEMAS["dim_office"].names if c != "office_key"]
    return lookups.project(cleaning.clean_offices(spark, root), cols)


# -- joins


def join_product_line(spark: SparkSession, root: str) -> DataFrame:
    return enrich_products(cleaning.clean_products(spark, root), cleaning.clean_product_lines(spark, root))


def join_employee_office(spark: SparkSession, root: str) -> DataFrame:
    offices = build_dim_office(cleaning.clean_offices(spark, root))
    return lookups.enrich(cleaning.clean_employees(spark, root), offices, "officeCode", ["office_key"])


def join_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return order_lines(cleaning.clean_orders(spark, root), cleaning.clean_order_details(spark, root))


def _lines(spark: SparkSession, root: str):
    star = model_star(spark, root)
    return star, order_lines(star.clean["order_headers"], star.clean["order_details"])


def lookup_customer_key(spark: SparkSession, root: str) -> DataFrame:
    star, lines = _lines(spark, root)
    return lookups.lookup_key(lines, star.dim_customer, "customerNumber", "customer_key", carry=["salesRepEmployeeNumber"])


def lookup_product_key(spark: SparkSession, root: str) -> DataFrame:
    star, lines = _lines(spark, root)
    return lookups.lookup_key(lines, star.dim_product, "productCode", "product_key")


def lookup_employee_key(spark: SparkSession, root: str) -> DataFrame:
    star, lines = _lines(spark, root)
    with_rep = lookups.lookup_key(lines, star.dim_customer, "customerNumber", "customer_key", carry=["salesRepEmployeeNumber"])
    return lookups.lookup_key(with_rep, star.dim_employee, ("salesRepEmployeeNumber", "employeeNumber"), "employee_key", required=False)


def lookup_date_key(spark: SparkSession, root: str) -> DataFrame:
    star, lines = _lines(spark, root)
    return lookups.lookup_key(lines, star.dim_date, "order_date", "date_key")


def lookup_payment_customer(spark: SparkSession, root: str) -> DataFrame:
    star = model_star(spark, root)
    return lookups.lookup_key(star.clean["payments"], star.dim_customer, "customerNumber", "customer_key")


def join_sales_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Raw headers, lines, the stored sparse customer dimension and
    products, joined on their keys (before the fact projection)."""
    dim = notebook.write_sparse_customers(spark, root, fresh_folder(spark, "notebook"))
    headers = _raw(spark, root, "order_headers").withColumnRenamed("customernumber", "customer_id")
    return lookups.denormalize(
        headers, [(_raw(spark, root, "order_details"), "ordernumber"), (dim, "customer_id"), (_raw(spark, root, "products"), "productcode")]
    )


# -- aggregations


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean.dedup_rows(_raw(spark, root, "order_details"))


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    cols = [c for c in WAREHOUSE_SCHEMAS["dim_customer"].names if c not in ("customer_key", "customerNumber")]
    return survivors.dedup_by_key(cleaning.clean_customers(spark, root), ["customerNumber"], cols)


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return survivors.distinct_values(cleaning.clean_orders(spark, root), ["order_date"])


def audit_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw and cleaned row counts of every table, from one query."""
    raw = parquet.read_raw_tables(spark, root, RAW_TABLES)
    cleaned = read_clean(spark, root)
    return audit.audit_frame(spark, audit.audit_stages({"raw": raw, "cleaned": cleaned}))


# -- keys


def key_dense(spark: SparkSession, root: str) -> DataFrame:
    """Customers numbered 1..N by customer number."""
    return keys.dense_key(dedup_by_key(spark, root), "customer_key", ["customerNumber"])


def key_dense_composite(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order lines numbered 1..N by order, line and the other
    columns as tie-breakers."""
    lines = cleaning.clean_order_details(spark, root)
    return keys.dense_key(lines, "line_key", ["orderNumber", "orderLineNumber", "productCode", "quantityOrdered", "priceEach"])


def key_sparse(spark: SparkSession, root: str) -> DataFrame:
    return keys.sparse_key(_raw(spark, root, "customers"), "customer_key")


# -- scalar functions


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root, "customers")
    return raw.select("customernumber", "customername", text.normalize_text("customername").alias("customer_name"))


def _dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_orders(spark, root).select("order_date").distinct()


def date_year(spark: SparkSession, root: str) -> DataFrame:
    return _dates(spark, root).select("order_date", calendar.date_year("order_date").alias("year"))


def date_quarter(spark: SparkSession, root: str) -> DataFrame:
    return _dates(spark, root).select("order_date", calendar.date_quarter("order_date").alias("quarter"))


def date_month(spark: SparkSession, root: str) -> DataFrame:
    return _dates(spark, root).select("order_date", calendar.date_month("order_date").alias("month"))


def date_day(spark: SparkSession, root: str) -> DataFrame:
    return _dates(spark, root).select("order_date", calendar.date_day("order_date").alias("day"))


def date_iso_week(spark: SparkSession, root: str) -> DataFrame:
    return _dates(spark, root).select("order_date", calendar.date_iso_week("order_date").alias("week"))


def date_day_name(spark: SparkSession, root: str) -> DataFrame:
    return _dates(spark, root).select("order_date", calendar.date_day_name("order_date").alias("day_name"))


def date_month_name(spark: SparkSession, root: str) -> DataFrame:
    return _dates(spark, root).select("order_date", calendar.date_month_name("order_date").alias("month_name"))


def measure_sales_amount(spark: SparkSession, root: str) -> DataFrame:
    lines = cleaning.clean_order_details(spark, root)
    return lines.withColumn("sales_amount", measures.sales_amount("quantityOrdered", "priceEach"))


def stamp_load_time(spark: SparkSession, root: str) -> DataFrame:
    rows = model_star(spark, root).fact_rows
    return rows.withColumn("etl_load_timestamp", F.lit(DEFAULT_LOADED_AT).cast("timestamp"))
