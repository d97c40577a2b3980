"""Declared schemas of the raw sales tables and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
    "boolean": T.BooleanType(),
}


def parse_schema(spec: str) -> T.StructType:
    """Parse ``"a bigint, b string"`` into a StructType (all nullable)."""
    fields = []
    for part in spec.split(","):
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[dtype.strip()], True))
    return T.StructType(fields)


# Raw sales zone: lower-case names, as a full extract of the source lands them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": parse_schema(
        "customernumber bigint, customername string, contactlastname string, contactfirstname string, "
        "phone string, addressline1 string, addressline2 string, city string, state string, "
        "postalcode string, country string, salesrepemployeenumber double, creditlimit double"
    ),
    "employees": parse_schema(
        "employeenumber bigint, lastname string, firstname string, extension string, email string, "
        "officecode string, reportsto double, jobtitle string"
    ),
    "offices": parse_schema(
        "officecode string, city string, phone string, addressline1 string, addressline2 string, "
        "state string, country string, postalcode string, territory string"
    ),
    "product_lines": parse_schema(
        "productline string, textdescription string, htmldescription string, image binary"
    ),
    "products": parse_schema(
        "productcode string, productname string, productline string, productscale string, "
        "productvendor string, productdescription string, quantityinstock bigint, buyprice double, msrp double"
    ),
    "order_headers": parse_schema(
        "ordernumber bigint, orderdate date, requireddate date, shippeddate date, status string, "
        "comments string, customernumber bigint"
    ),
    "order_details": parse_schema(
        "ordernumber bigint, productcode string, quantityordered bigint, priceeach double, orderlinenumber bigint"
    ),
    "payments": parse_schema("customernumber bigint, checknumber string, paymentdate date, amount double"),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Warehouse outputs, in their declared column order.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": parse_schema(
        "customer_key bigint, customerNumber bigint, customer_name string, customer_first_name string, "
        "customer_last_name string, salesRepEmployeeNumber bigint, phone_clean string, address_line_1 string, "
        "address_line_2 string, postal_code string, city_clean string, state_clean string, "
        "country_clean string, creditLimit double"
    ),
    "dim_product": parse_schema(
        "product_key bigint, productCode string, product_name string, product_line string, "
        "product_scale string, product_vendor string, product_description string, "
        "product_line_description string, buyPrice double, MSRP double"
    ),
    "dim_office": parse_schema(
        "office_key bigint, officeCode string, city_clean string, state_clean string, country_clean string, "
        "postal_code string, territory_clean string"
    ),
    "dim_employee": parse_schema(
        "employee_key bigint, employeeNumber bigint, employee_first_name string, employee_last_name string, "
        "job_title_clean string, email_clean string, office_key bigint"
    ),
    "dim_date": parse_schema(
        "order_date date, date_key bigint, year int, quarter int, month int, day int, week int, "
        "day_name string, month_name string"
    ),
    "fact_orders": parse_schema(
        "orderNumber bigint, orderLineNumber bigint, customer_key bigint, product_key bigint, "
        "employee_key bigint, date_key bigint, quantity_ordered bigint, product_price double, "
        "sales_amount double, order_date date, required_date date, shipped_date date, "
        "fact_order_key bigint, etl_load_timestamp timestamp"
    ),
    "fact_payments": parse_schema(
        "customer_key bigint, checkNumber string, payment_date date, amount double, payment_key bigint, "
        "etl_load_timestamp timestamp"
    ),
}

DIMENSIONS = ("dim_customer", "dim_product", "dim_office", "dim_employee", "dim_date")
FACTS = ("fact_orders", "fact_payments")
PARTITION_COLUMNS = {"fact_orders": ("order_date",)}


def stored_schema(table: str, columns: T.StructType) -> T.StructType:
    """The declared schema of a warehouse table whose rows have ``columns``:
    money that arrives as decimal stays decimal."""
    found = {f.name: f.dataType for f in columns.fields}
    return T.StructType(
        [
            T.StructField(f.name, found[f.name] if isinstance(found[f.name], T.DecimalType) else f.dataType, True)
            for f in WAREHOUSE_SCHEMAS[table].fields
        ]
    )
