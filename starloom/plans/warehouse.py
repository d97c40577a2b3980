"""The warehouse job: raw tables in, seven Parquet tables out.

``build_warehouse`` runs the whole build as a full rebuild:

1. Read the eight raw tables and check their declared columns; a missing
   column stops the job before anything is written.
2. Clean them.  Cleaned tables that feed several outputs are written once
   to the shared checkpoint folder, so a lost executor recomputes nothing.
3. Count raw and cleaned tables in one query.
4. Write the dimensions, all at once, then read them back: facts look keys up in the
   stored copies, which cuts lineage and guarantees that every fact key
   refers to a written dimension row.
5. Write the facts; ``fact_orders`` gets one folder per order date.
6. Read all seven back with their declared schemas (money keeps the
   decimal type it arrived in) and count them in one
   query.  Modelled counts are observed during the writes themselves, so
   they cost no extra pass; a read-back count that differs fails the job.

Every table is replaced with Spark's overwrite mode, so a rerun after a
stopped attempt discards that attempt's partial output and leaves exactly
what one uninterrupted run leaves.  Plain Parquet has no multi-table
transaction: while a run is in progress, readers may see tables of two
runs; once it finishes, all seven come from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.audit import audit_frame, audit_stages
from starloom.plans.cleaning import clean_all
from starloom.plans.star import (
    DEFAULT_LOADED_AT,
    build_dim_customer,
    build_dim_date,
    build_dim_employee,
    build_dim_office,
    build_dim_product,
    build_fact_orders,
    build_fact_payments,
    enrich_products,
    model_star,
)
from starloom.plans.validation import require_raw_columns
from starloom.sources.clustered import file_ranges, write_clustered
from starloom.sources.parquet import RAW_FILE, read_raw_tables, read_table, write_partitioned, write_table
from starloom.sources.schemas import PARTITION_COLUMNS, RAW_TABLES, WAREHOUSE_SCHEMAS, stored_schema
from starloom.sources.storage import fresh_folder, materialize, side_by_side

CLEANED_STAGE_TABLES = (
    "customers",
    "employees",
    "offices",
    "order_headers",
    "order_details",
    "products",
    "payments",
)


class ReadBackMismatch(RuntimeError):
    """A table read back with a row count other than the one written."""


def table_path(warehouse_root: str, table: str) -> str:
    return f"{warehouse_root.rstrip('/')}/{table}"


def _write_observed(df: DataFrame, path: str, table: str, overwrite: str) -> int:
    observation = Observation(f"{table}_rows")
    by = PARTITION_COLUMNS.get(table)
    if by:
        write_partitioned(df, path, by, overwrite, observation)
    else:
        write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    return int(observation.get["rows"])


def read_warehouse(
    spark: SparkSession, warehouse_root: str, schemas: Mapping[str, T.StructType] = WAREHOUSE_SCHEMAS
) -> dict[str, DataFrame]:
    """All seven tables read back with their schemas."""
    return {t: read_table(spark, table_path(warehouse_root, t), s) for t, s in schemas.items()}


def write_warehouse(
    spark: SparkSession,
    clean: Mapping[str, DataFrame],
    warehouse_root: str,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
    overwrite: str = "static",
    stored: Mapping[str, DataFrame] = MappingProxyType({}),
) -> tuple[dict[str, int], dict[str, T.StructType]]:
    """Build and write the seven tables, dimensions first; return the row
    count and the schema of each table as written.  ``stored`` dimensions
    pass their keys on."""
    modelled: dict[str, int] = {}
    schemas: dict[str, T.StructType] = {}

    def write(name: str, df: DataFrame) -> None:
        schemas[name] = stored_schema(name, df.schema)
        modelled[name] = _write_observed(df, table_path(warehouse_root, name), name, overwrite)

    def write_dimension(name: str, df: DataFrame) -> DataFrame:
        write(name, df)
        return read_table(spark, table_path(warehouse_root, name), schemas[name])

    def write_employees() -> DataFrame:
        dim_office = write_dimension("dim_office", build_dim_office(clean["offices"], stored.get("dim_office")))
        return write_dimension("dim_employee", build_dim_employee(clean["employees"], dim_office, stored.get("dim_employee")))

    dim_customer, dim_product, dim_employee, dim_date = side_by_side(
        spark,
        lambda: write_dimension("dim_customer", build_dim_customer(clean["customers"], stored.get("dim_customer"))),
        lambda: write_dimension("dim_product", build_dim_product(clean["products"], clean["product_lines"], stored.get("dim_product"))),
        write_employees,
        lambda: write_dimension("dim_date", build_dim_date(clean["order_headers"], stored.get("dim_date"))),
    )
    lines = clean["order_headers"], clean["order_details"]
    side_by_side(
        spark,
        lambda: write("fact_orders", build_fact_orders(*lines, dim_customer, dim_product, dim_employee, dim_date, loaded_at)),
        lambda: write("fact_payments", build_fact_payments(clean["payments"], dim_customer, loaded_at)),
    )
    return modelled, schemas


def load_warehouse(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    warehouse_root: str,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
    overwrite: str = "static",
    stored: Mapping[str, DataFrame] = MappingProxyType({}),
) -> tuple[list[tuple[str, str, int]], dict[str, DataFrame]]:
    """Clean, model and write raw tables and read the warehouse back.

    Returns the rows of the audit (stage, table, row count) and the seven
    tables as read back.  A read-back count that differs is an error.
    Keys of ``stored`` dimensions stay as they are.
    """
    require_raw_columns(raw)
    cleaned = clean_all(raw)
    clean = dict(zip(cleaned, side_by_side(spark, *[partial(materialize, df, f"clean-{t}") for t, df in cleaned.items()])))
    stages = {t: clean[t] for t in CLEANED_STAGE_TABLES}
    stages["products"] = enrich_products(clean["products"], clean["product_lines"])
    rows = audit_stages({"raw": raw, "cleaned": stages})
    modelled, schemas = write_warehouse(spark, clean, warehouse_root, loaded_at, overwrite, stored)
    rows += [("modelled", t, modelled[t]) for t in WAREHOUSE_SCHEMAS]
    tables = read_warehouse(spark, warehouse_root, schemas)
    written = audit_stages({"written": tables})
    bad = [(t, modelled[t], n) for _, t, n in written if n != modelled[t]]
    if bad and overwrite == "static":
        raise ReadBackMismatch(f"read-back counts differ from written counts: {bad}")
    return rows + written, tables


def run_warehouse_build(
    spark: SparkSession,
    raw_root: str,
    warehouse_root: str,
    loaded_at: dt.datetime | None = None,
    raw_layout: str = RAW_FILE,
    overwrite: str = "static",
) -> DataFrame:
    """Read, clean, model, write, read back and audit the warehouse.

    Returns one row per (stage, table_name) with its row count: stage
    ``raw`` (8 tables), ``cleaned`` (7; products after the line join),
    ``modelled`` (7) and ``written`` (7).  ``overwrite="static"`` (the
    default) makes the run a full rebuild: no partition of an earlier run
    survives.
    """
    raw = read_raw_tables(spark, raw_root, RAW_TABLES, raw_layout)
    rows, _ = load_warehouse(spark, raw, warehouse_root, loaded_at or DEFAULT_LOADED_AT, overwrite)
    return audit_frame(spark, rows)


def daily_cash(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Exact sales and payments per day of a warehouse with decimal money.
    A day is an order date or a payment date; a missing date is one day."""
    cents = "decimal(38,2)"
    none = F.lit(0).cast(cents)
    moves = fact_orders.select(F.col("order_date").alias("day"), F.col("sales_amount").cast(cents).alias("sales"), none.alias("paid"))
    moves = moves.union(fact_payments.select("payment_date", none, F.col("amount").cast(cents)))
    total = lambda c: F.coalesce(F.sum(c), none).cast(cents).alias(c)
    return moves.groupBy("day").agg(total("sales"), total("paid"))


def build_warehouse(spark: SparkSession, raw_root: str) -> DataFrame:
    """Full rebuild of the warehouse from the raw tables under ``raw_root``
    into a new folder under the session's shared checkpoint folder."""
    return run_warehouse_build(spark, raw_root, fresh_folder(spark, "warehouse"))


def write_fact_orders(
    spark: SparkSession, fact: DataFrame, path: str, overwrite: str = "static"
) -> int:
    """Write order-line fact rows, one folder per order date."""
    return _write_observed(fact, path, "fact_orders", overwrite)


def refresh_fact_orders(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Replace only the order-date folders present in ``batch``; all other
    dates keep their rows.  Applying a batch twice gives the same table,
    and an empty batch removes nothing.  Returns the table read back."""
    write_partitioned(batch.select(*[f.name for f in WAREHOUSE_SCHEMAS["fact_orders"].fields]), path, ["order_date"], "dynamic")
    return read_table(spark, path, WAREHOUSE_SCHEMAS["fact_orders"])


def read_fact_orders(
    spark: SparkSession, path: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Read ``fact_orders`` with its declared schema, optionally only the
    order dates in ``[start, end]`` (only those folders are listed)."""
    df = read_table(spark, path, WAREHOUSE_SCHEMAS["fact_orders"])
    if start is not None:
        df = df.where(F.col("order_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("order_date") <= F.lit(end))
    return df


def cluster_fact_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store order-line facts for readers that pick customers or products, and
    show which of either each file holds.  The fact by date serves the rest."""
    path = f"{fresh_folder(spark, 'warehouse')}/fact_orders_by_customer_and_product"
    keys = ["customer_key", "product_key"]
    write_clustered(model_star(spark, raw_root).fact_orders, path, keys)
    return file_ranges(spark.read.parquet(path), keys)


def read_warehouse_table(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write ``fact_orders`` as the warehouse build does and read it back
    with its declared schema and column order."""
    path = table_path(fresh_folder(spark, "warehouse"), "fact_orders")
    write_fact_orders(spark, model_star(spark, raw_root).fact_orders, path)
    return read_fact_orders(spark, path)
