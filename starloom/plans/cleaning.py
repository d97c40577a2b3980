"""Cleaning of the eight raw sales tables.

Each raw table has one ``CleanSpec``.  Cleaned tables keep every raw
column under its business name and add normalised or copied columns;
nothing is stored, so a cleaned table is a lazy plan over the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.clean import CleanSpec, clean
from starloom.sources.parquet import RAW_FILE, read_raw
from starloom.sources.schemas import RAW_SCHEMAS

CUSTOMERS = CleanSpec(
    table="customers",
    renames={
        "customernumber": "customerNumber",
        "customername": "customerName",
        "contactlastname": "contactLastName",
        "contactfirstname": "contactFirstName",
        "phone": "phone",
        "addressline1": "addressLine1",
        "addressline2": "addressLine2",
        "city": "city",
        "state": "state",
        "postalcode": "postalCode",
        "country": "country",
        "salesrepemployeenumber": "salesRepEmployeeNumber",
        "creditlimit": "creditLimit",
    },
    casts={"salesRepEmployeeNumber": "bigint"},
    required=("customerNumber",),
    normalized={
        "customer_name": "customerName",
        "customer_first_name": "contactFirstName",
        "customer_last_name": "contactLastName",
        "phone_clean": "phone",
        "address_line_1": "addressLine1",
        "address_line_2": "addressLine2",
        "postal_code": "postalCode",
        "city_clean": "city",
        "state_clean": "state",
        "country_clean": "country",
    },
    defaults={"city_clean": "UNKNOWN", "state_clean": "UNKNOWN", "country_clean": "UNKNOWN"},
)

EMPLOYEES = CleanSpec(
    table="employees",
    renames={
        "employeenumber": "employeeNumber",
        "lastname": "lastName",
        "firstname": "firstName",
        "extension": "extension",
        "email": "email",
        "officecode": "officeCode",
        "reportsto": "reportsTo",
        "jobtitle": "jobTitle",
    },
    required=("employeeNumber",),
    normalized={
        "employee_first_name": "firstName",
        "employee_last_name": "lastName",
        "job_title_clean": "jobTitle",
        "email_clean": "email",
    },
    defaults={"job_title_clean": "UNKNOWN"},
)

OFFICES = CleanSpec(
    table="offices",
    renames={"officecode": "officeCode", "postalcode": "postalCode"},
    required=("officeCode",),
    normalized={
        "city_clean": "city",
        "state_clean": "state",
        "country_clean": "country",
        "postal_code": "postalCode",
        "territory_clean": "territory",
    },
    defaults={"state_clean": "UNKNOWN", "territory_clean": "UNKNOWN"},
)

PRODUCT_LINES = CleanSpec(
    table="product_lines",
    renames={
        "productline": "productLine",
        "textdescription": "textDescription",
        "htmldescription": "htmlDescription",
        "image": "image",
    },
    required=("productLine",),
    normalized={"product_line_clean": "productLine", "product_line_description": "textDescription"},
)

PRODUCTS = CleanSpec(
    table="products",
    renames={
        "productcode": "productCode",
        "productname": "productName",
        "productline": "productLine",
        "productscale": "productScale",
        "productvendor": "productVendor",
        "productdescription": "productDescription",
        "quantityinstock": "quantityInStock",
        "buyprice": "buyPrice",
        "msrp": "MSRP",
    },
    required=("productCode",),
    normalized={
        "product_name": "productName",
        "product_line": "productLine",
        "product_scale": "productScale",
        "product_vendor": "productVendor",
        "product_description": "productDescription",
    },
    defaults={"product_description": "UNKNOWN"},
)

ORDERS = CleanSpec(
    table="order_headers",
    renames={
        "ordernumber": "orderNumber",
        "orderdate": "orderDate",
        "requireddate": "requiredDate",
        "shippeddate": "shippedDate",
        "status": "status",
        "comments": "comments",
        "customernumber": "customerNumber",
    },
    required=("orderNumber",),
    together="orderNumber",
    copies={"order_date": "orderDate", "required_date": "requiredDate", "shipped_date": "shippedDate"},
)

ORDER_DETAILS = CleanSpec(
    table="order_details",
    renames={
        "ordernumber": "orderNumber",
        "productcode": "productCode",
        "quantityordered": "quantityOrdered",
        "priceeach": "priceEach",
        "orderlinenumber": "orderLineNumber",
    },
    required=("orderNumber", "productCode"),
    together="orderNumber",
)

PAYMENTS = CleanSpec(
    table="payments",
    renames={
        "customernumber": "customerNumber",
        "checknumber": "checkNumber",
        "paymentdate": "paymentDate",
        "amount": "amount",
    },
    required=("customerNumber",),
    copies={"payment_date": "paymentDate"},
)

SPECS: dict[str, CleanSpec] = {
    s.table: s
    for s in (CUSTOMERS, EMPLOYEES, OFFICES, PRODUCT_LINES, PRODUCTS, ORDERS, ORDER_DETAILS, PAYMENTS)
}


def cleaned_columns(spec: CleanSpec) -> list[str]:
    """Declared output columns: renamed raw columns, then derived ones."""
    raw = [spec.renames.get(f.name, f.name) for f in RAW_SCHEMAS[spec.table].fields]
    return raw + list(spec.copies) + list(spec.normalized)


def clean_table(raw: DataFrame, table: str) -> DataFrame:
    """Clean one raw table by its spec, in declared column order."""
    spec = SPECS[table]
    return clean(raw, spec).select(*cleaned_columns(spec))


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: clean_table(df, t) for t, df in raw.items()}


def _clean_from_root(spark: SparkSession, raw_root: str, table: str, layout: str) -> DataFrame:
    return clean_table(read_raw(spark, raw_root, table, layout), table)


def clean_customers(spark: SparkSession, raw_root: str, layout: str = RAW_FILE) -> DataFrame:
    """Raw customers with the sales-rep number as bigint, exact duplicates
    and keyless rows dropped, and normalised text copies with defaults."""
    return _clean_from_root(spark, raw_root, "customers", layout)


def clean_employees(spark: SparkSession, raw_root: str, layout: str = RAW_FILE) -> DataFrame:
    return _clean_from_root(spark, raw_root, "employees", layout)


def clean_offices(spark: SparkSession, raw_root: str, layout: str = RAW_FILE) -> DataFrame:
    return _clean_from_root(spark, raw_root, "offices", layout)


def clean_product_lines(spark: SparkSession, raw_root: str, layout: str = RAW_FILE) -> DataFrame:
    return _clean_from_root(spark, raw_root, "product_lines", layout)


def clean_products(spark: SparkSession, raw_root: str, layout: str = RAW_FILE) -> DataFrame:
    return _clean_from_root(spark, raw_root, "products", layout)


def clean_orders(spark: SparkSession, raw_root: str, layout: str = RAW_FILE) -> DataFrame:
    return _clean_from_root(spark, raw_root, "order_headers", layout)


def clean_order_details(spark: SparkSession, raw_root: str, layout: str = RAW_FILE) -> DataFrame:
    return _clean_from_root(spark, raw_root, "order_details", layout)


def clean_payments(spark: SparkSession, raw_root: str, layout: str = RAW_FILE) -> DataFrame:
    return _clean_from_root(spark, raw_root, "payments", layout)
