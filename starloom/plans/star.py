"""The sales star schema: five dimensions and two facts.

Builders take cleaned tables (and dimensions) as DataFrames and return
DataFrames in the declared column order of ``WAREHOUSE_SCHEMAS``.

* Survivors per natural key are chosen by ``dedup_by_key`` (an aggregate
  that combines map-side), so the choice is repeatable and a hot key
  never lands whole in one task.
* Dense keys come from ``dense_key``, which numbers rows in parallel.
* Dimension lookups are plain joins; Spark picks their strategy by size.

Keys hold only within one build: a new natural key shifts later keys.  A
builder that is given the ``stored`` dimension keeps the keys found there.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.calendar import calendar_columns
from starloom.functions.measures import sales_amount
from starloom.operators.keys import carried_key, dense_key
from starloom.operators.lookups import enrich, lookup_key
from starloom.operators.survivors import dedup_by_key, distinct_values
from starloom.plans.cleaning import clean_table
from starloom.sources.parquet import RAW_FILE, read_raw
from starloom.sources.schemas import RAW_TABLES, WAREHOUSE_SCHEMAS
from starloom.sources.storage import materialize, side_by_side

# The load time used when a caller gives none (keeps runs repeatable).
DEFAULT_LOADED_AT = dt.datetime(2025, 2, 1, 0, 0, 0)

DIM_CUSTOMER_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["dim_customer"].fields]
DIM_PRODUCT_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["dim_product"].fields]
DIM_OFFICE_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["dim_office"].fields]
DIM_EMPLOYEE_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["dim_employee"].fields]
FACT_ORDERS_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["fact_orders"].fields]
FACT_PAYMENTS_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["fact_payments"].fields]


def _keyed_dimension(clean: DataFrame, columns: list[str], natural: str, stored: DataFrame | None) -> DataFrame:
    key = columns[0]
    attrs = [c for c in columns[1:] if c != natural]
    survivors = dedup_by_key(clean, [natural], attrs)
    if stored is None:
        keyed = dense_key(survivors, key, [natural], sample_from=clean.select(natural))
    else:
        keyed = carried_key(survivors, key, natural, stored)
    return keyed.select(*columns)


def build_dim_customer(customers: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One keyed row per customerNumber of the cleaned customers."""
    return _keyed_dimension(customers, DIM_CUSTOMER_COLUMNS, "customerNumber", stored)


def enrich_products(products: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Cleaned products with their line description, matched on the raw
    (uncleaned) line text; several matching lines give several rows."""
    return enrich(products, product_lines, "productLine", ["product_line_description"])


def build_dim_product(products: DataFrame, product_lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One keyed row per productCode, keyed in code-point order."""
    return _keyed_dimension(enrich_products(products, product_lines), DIM_PRODUCT_COLUMNS, "productCode", stored)


def build_dim_office(offices: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One keyed row per officeCode, keyed in text order ('10' < '2')."""
    return _keyed_dimension(offices, DIM_OFFICE_COLUMNS, "officeCode", stored)


def build_dim_employee(employees: DataFrame, dim_office: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One keyed row per employeeNumber with the key of its office (NULL
    when the raw officeCode names no office)."""
    with_office = enrich(employees, dim_office, "officeCode", ["office_key"])
    return _keyed_dimension(with_office, DIM_EMPLOYEE_COLUMNS, "employeeNumber", stored)


def build_dim_date(orders: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Observed order dates (NULL included, keyed first) with calendar parts."""
    dates = distinct_values(orders, ["order_date"])
    if stored is None:
        keyed = dense_key(dates, "date_key", ["order_date"])
    else:
        keyed = carried_key(dates, "date_key", "order_date", stored.select("order_date", "date_key"))
    return keyed.withColumns(calendar_columns("order_date")).select(
        *[f.name for f in WAREHOUSE_SCHEMAS["dim_date"].fields]
    )


def order_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Cleaned headers paired with their cleaned lines (inner join): two
    versions of one header double its lines, orphans vanish."""
    h = orders.select("orderNumber", "customerNumber", "order_date", "required_date", "shipped_date")
    d = details.select("orderNumber", "orderLineNumber", "productCode", "quantityOrdered", "priceEach")
    return d.join(h, "orderNumber", "inner")


def keyed_headers(orders: DataFrame, dim_customer: DataFrame, dim_employee: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Cleaned headers of known customers with all the keys that an order's
    lines share, so that these are looked up once an order, not once a line."""
    h = orders.select("orderNumber", "customerNumber", "order_date", "required_date", "shipped_date")
    h = lookup_key(h, dim_customer, "customerNumber", "customer_key", carry=["salesRepEmployeeNumber"])
    h = lookup_key(h, dim_employee, ("salesRepEmployeeNumber", "employeeNumber"), "employee_key", required=False)
    h = lookup_key(h, dim_date, "order_date", "date_key")
    return h.drop("customerNumber", "salesRepEmployeeNumber")


def keyed_lines(headers: DataFrame, details: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows of cleaned lines whose ``headers`` have their keys."""
    d = details.select("orderNumber", "orderLineNumber", "productCode", "quantityOrdered", "priceEach")
    lines = lookup_key(d.join(headers, "orderNumber"), dim_product, "productCode", "product_key")
    return lines.select(
        "orderNumber",
        "orderLineNumber",
        "customer_key",
        "product_key",
        "employee_key",
        "date_key",
        F.col("quantityOrdered").alias("quantity_ordered"),
        F.col("priceEach").alias("product_price"),
        sales_amount("quantityOrdered", "priceEach").alias("sales_amount"),
        "order_date",
        "required_date",
        "shipped_date",
    )


def fact_order_rows(
    orders: DataFrame,
    details: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_employee: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Fact rows with their four dimension keys and measures, before the
    fact key is assigned."""
    return keyed_lines(keyed_headers(orders, dim_customer, dim_employee, dim_date), details, dim_product)


def build_fact_orders(
    orders: DataFrame,
    details: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_employee: DataFrame,
    dim_date: DataFrame,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
    line_sample: DataFrame | None = None,
) -> DataFrame:
    """One row per cleaned order line joined to its header, with a dense
    fact key ordered by order, line, then every other column.

    ``line_sample`` (order and line numbers of the raw lines, say) is where
    the key's bucket boundaries are sampled; it defaults to ``details``.
    """
    rows = fact_order_rows(orders, details, dim_customer, dim_product, dim_employee, dim_date)
    order = [c for c in rows.columns]
    sample = line_sample if line_sample is not None else details.select("orderNumber", "orderLineNumber")
    keyed = dense_key(rows, "fact_order_key", order, sample_from=sample)
    return keyed.withColumn("etl_load_timestamp", F.lit(loaded_at).cast("timestamp")).select(*FACT_ORDERS_COLUMNS)


def payment_rows(payments: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return lookup_key(payments, dim_customer, "customerNumber", "customer_key").select(
        "customer_key", "checkNumber", "payment_date", "amount"
    )


def build_fact_payments(
    payments: DataFrame, dim_customer: DataFrame, loaded_at: dt.datetime = DEFAULT_LOADED_AT
) -> DataFrame:
    """One row per cleaned payment of a known customer, with a dense key."""
    rows = payment_rows(payments, dim_customer)
    keyed = dense_key(rows, "payment_key", ["customer_key", "checkNumber", "payment_date", "amount"])
    return keyed.withColumn("etl_load_timestamp", F.lit(loaded_at).cast("timestamp")).select(*FACT_PAYMENTS_COLUMNS)


class Star:
    """Cleaned tables, dimensions and facts of one build, all lazy.

    Each is built on first use, so a report that needs one dimension, or only
    fact rows, never pays for the others or for numbering facts.
    """

    def __init__(
        self,
        clean: dict[str, DataFrame],
        loaded_at: dt.datetime = DEFAULT_LOADED_AT,
        line_sample: DataFrame | None = None,
    ):
        self.clean = clean
        self.loaded_at = loaded_at
        self.line_sample = line_sample

    # Each dimension is written once to the shared checkpoint folder: facts
    # and reports reuse it without recomputing its keys, and a lost executor
    # re-reads it instead of renumbering.

    @cached_property
    def dim_customer(self) -> DataFrame:
        return materialize(build_dim_customer(self.clean["customers"]), "dim_customer")

    @cached_property
    def dim_product(self) -> DataFrame:
        return materialize(build_dim_product(self.clean["products"], self.clean["product_lines"]), "dim_product")

    @cached_property
    def dim_office(self) -> DataFrame:
        return materialize(build_dim_office(self.clean["offices"]), "dim_office")

    @cached_property
    def dim_employee(self) -> DataFrame:
        return materialize(build_dim_employee(self.clean["employees"], self.dim_office), "dim_employee")

    @cached_property
    def dim_date(self) -> DataFrame:
        return materialize(build_dim_date(self.clean["order_headers"]), "dim_date")

    def _order_dimensions(self) -> list[DataFrame]:
        """The dimensions of order lines, those still missing built at once."""
        names = ("dim_customer", "dim_product", "dim_employee", "dim_date")
        return side_by_side(self.clean["customers"].sparkSession, *[partial(getattr, self, name) for name in names])

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Order-line fact rows with dimension keys, without the fact key."""
        return fact_order_rows(self.clean["order_headers"], self.clean["order_details"], *self._order_dimensions())

    @cached_property
    def fact_orders(self) -> DataFrame:
        return build_fact_orders(
            self.clean["order_headers"],
            self.clean["order_details"],
            *self._order_dimensions(),
            self.loaded_at,
            self.line_sample,
        )

    @cached_property
    def fact_payments_rows(self) -> DataFrame:
        """Payment fact rows with the customer key, without the payment key."""
        return payment_rows(self.clean["payments"], self.dim_customer)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return build_fact_payments(self.clean["payments"], self.dim_customer, self.loaded_at)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_office": self.dim_office,
            "dim_employee": self.dim_employee,
            "dim_date": self.dim_date,
            "fact_orders": self.fact_orders,
            "fact_payments": self.fact_payments,
        }


def read_clean(spark: SparkSession, raw_root: str, layout: str = RAW_FILE) -> dict[str, DataFrame]:
    """Read and clean all eight raw tables (lazily)."""
    return {t: clean_table(read_raw(spark, raw_root, t, layout), t) for t in RAW_TABLES}


def build_star(
    clean: dict[str, DataFrame], loaded_at: dt.datetime = DEFAULT_LOADED_AT, line_sample: DataFrame | None = None
) -> Star:
    """Model the star from cleaned tables; only dimensions are materialised."""
    return Star(clean, loaded_at, line_sample)


def raw_line_sample(spark: SparkSession, raw_root: str, layout: str = RAW_FILE) -> DataFrame:
    """Order and line numbers of the raw lines: a two-column scan that
    stands in for the cleaned lines when sampling fact key boundaries."""
    return read_raw(spark, raw_root, "order_details", layout).select(
        F.col("ordernumber").alias("orderNumber"), F.col("orderlinenumber").alias("orderLineNumber")
    )


def model_star(spark: SparkSession, raw_root: str, loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> Star:
    return build_star(read_clean(spark, raw_root), loaded_at, raw_line_sample(spark, raw_root))


def dim_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    return build_dim_customer(clean_table(read_raw(spark, raw_root, "customers"), "customers"))


def dim_product(spark: SparkSession, raw_root: str) -> DataFrame:
    clean = {t: clean_table(read_raw(spark, raw_root, t), t) for t in ("products", "product_lines")}
    return build_dim_product(clean["products"], clean["product_lines"])


def dim_office(spark: SparkSession, raw_root: str) -> DataFrame:
    return build_dim_office(clean_table(read_raw(spark, raw_root, "offices"), "offices"))


def dim_employee(spark: SparkSession, raw_root: str) -> DataFrame:
    offices = build_dim_office(clean_table(read_raw(spark, raw_root, "offices"), "offices"))
    return build_dim_employee(clean_table(read_raw(spark, raw_root, "employees"), "employees"), offices)


def dim_date(spark: SparkSession, raw_root: str) -> DataFrame:
    return build_dim_date(clean_table(read_raw(spark, raw_root, "order_headers"), "order_headers"))


def fact_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    return model_star(spark, raw_root).fact_orders


def fact_payments(spark: SparkSession, raw_root: str) -> DataFrame:
    clean = {t: clean_table(read_raw(spark, raw_root, t), t) for t in ("customers", "payments")}
    return build_fact_payments(clean["payments"], build_dim_customer(clean["customers"]))
