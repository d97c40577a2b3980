"""Data-quality reports on raw tables and on the built warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import normalize_text
from starloom.plans.cleaning import clean_table
from starloom.plans.star import build_star
from starloom.sources.parquet import read_raw, read_raw_tables
from starloom.sources.schemas import RAW_TABLES
from starloom.sources.storage import fresh_folder

# Natural keys of the raw tables (raw column names).
RAW_NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customernumber",),
    "employees": ("employeenumber",),
    "offices": ("officecode",),
    "products": ("productcode",),
    "product_lines": ("productline",),
    "order_headers": ("ordernumber",),
    "order_details": ("ordernumber", "orderlinenumber"),
    "payments": ("customernumber", "checknumber"),
}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- key conflicts


def key_conflicts(table: str, raw: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Keys held by two or more distinct rows, with the columns that
    disagree.  Uses min/max/count aggregates (combined map-side) instead
    of collecting the versions of a key."""
    rows = raw.distinct()
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    others = sorted(c for c in raw.columns if c not in keys)
    aggs = [F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(others):
        aggs += [F.min(c).alias(f"_mn{i}"), F.max(c).alias(f"_mx{i}"), F.count(c).alias(f"_n{i}")]
    grouped = rows.groupBy(*keys).agg(*aggs).where(F.col("versions") >= 2)
    flags = []
    for i, c in enumerate(others):
        differs = (~F.col(f"_mn{i}").eqNullSafe(F.col(f"_mx{i}"))) | (
            (F.col(f"_n{i}") > 0) & (F.col(f"_n{i}") < F.col("versions"))
        )
        flags.append(F.when(differs, F.lit(c)))
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return grouped.select(
        F.lit(table).alias("table_name"),
        key_text.alias("key_text"),
        F.col("versions").cast("bigint").alias("versions"),
        differing.alias("differing_columns"),
    )


def key_conflict_report(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = read_raw_tables(spark, raw_root, RAW_TABLES)
    return _union_all([key_conflicts(t, raw[t], RAW_NATURAL_KEYS[t]) for t in RAW_TABLES])


# ---------------------------------------------------------------- null profile

_PADDED = "^[ \\t\\u00A0]|[ \\t\\u00A0]\\z"


def null_profile(table: str, raw: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values and padded text per column,
    in one aggregation over the table."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    strings = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)}
    for i, c in enumerate(raw.columns):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(F.countDistinct(F.col(c)).alias(f"_d{i}"))
        if c in strings:
            aggs.append(F.count(F.when(F.col(c).rlike(_PADDED), 1)).alias(f"_p{i}"))
    one = raw.agg(*aggs)
    entries = []
    for i, c in enumerate(raw.columns):
        padded = F.col(f"_p{i}") if c in strings else F.lit(None).cast("bigint")
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                F.col(f"_d{i}").cast("bigint").alias("distinct_count"),
                padded.cast("bigint").alias("padded_count"),
            )
        )
    exploded = one.select(F.col("_rows"), F.explode(F.array(*entries)).alias("_e"))
    return exploded.select(
        F.lit(table).alias("table_name"),
        F.col("_e.column_name").alias("column_name"),
        F.col("_rows").cast("bigint").alias("row_count"),
        F.col("_e.null_count").cast("bigint").alias("null_count"),
        F.col("_e.distinct_count").alias("distinct_count"),
        F.col("_e.padded_count").alias("padded_count"),
    )


def raw_null_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = read_raw_tables(spark, raw_root, RAW_TABLES)
    return _union_all([null_profile(t, raw[t]) for t in RAW_TABLES])


# ---------------------------------------------------------------- payments


def check_anomalies(payments: DataFrame) -> DataFrame:
    """One row per cleaned payment and each anomaly it shows."""
    norm = normalize_text("checkNumber")
    shared = (
        payments.where(F.col("checkNumber").isNotNull())
        .groupBy(norm.alias("_norm"))
        .agg(F.countDistinct("customerNumber").alias("_customers"))
        .where(F.col("_customers") > 1)
        .select("_norm", F.lit(True).alias("_shared"))
    )
    rows = payments.withColumn("_norm", norm).join(shared, "_norm", "left")
    flags = F.array(
        F.when(F.col("checkNumber").isNull(), F.lit("null_check")),
        F.when(F.col("checkNumber") != F.col("_norm"), F.lit("unnormalised_check")),
        F.when(F.col("_shared"), F.lit("shared_check")),
        F.when(F.col("amount").isNull(), F.lit("null_amount")),
        F.when(F.col("amount") <= 0, F.lit("non_positive_amount")),
    )
    out = rows.select(
        "customerNumber", "checkNumber", "payment_date", "amount", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("anomaly")
    )
    return out


def payment_check_anomalies(spark: SparkSession, raw_root: str) -> DataFrame:
    return check_anomalies(clean_table(read_raw(spark, raw_root, "payments"), "payments"))


# ---------------------------------------------------------------- product lines


def line_mismatches(products: DataFrame, product_lines: DataFrame) -> DataFrame:
    lines = product_lines.select("productLine").distinct()
    unmatched = products.select("productCode", "productLine").distinct().join(lines, "productLine", "left_anti")
    by_norm = lines.groupBy(normalize_text("productLine").alias("_norm")).agg(F.min("productLine").alias("matched_line"))
    rows = unmatched.withColumn("_norm", normalize_text("productLine")).join(by_norm, "_norm", "left")
    return rows.select("productCode", "productLine", "matched_line")


def product_line_mismatch_report(spark: SparkSession, raw_root: str) -> DataFrame:
    clean = {t: clean_table(read_raw(spark, raw_root, t), t) for t in ("products", "product_lines")}
    return line_mismatches(clean["products"], clean["product_lines"])


# ---------------------------------------------------------------- quarantine

QUARANTINE_KEYS = ("ordernumber", "orderlinenumber", "productcode", "customernumber", "checknumber")
QUARANTINE_TYPES = {
    "ordernumber": "bigint",
    "orderlinenumber": "bigint",
    "productcode": "string",
    "customernumber": "bigint",
    "checknumber": "string",
}
REQUIRED_RAW = {
    "customers": ("customernumber",),
    "employees": ("employeenumber",),
    "offices": ("officecode",),
    "order_headers": ("ordernumber",),
    "products": ("productcode",),
    "product_lines": ("productline",),
    "order_details": ("ordernumber", "productcode"),
    "payments": ("customernumber",),
}


def _any_null(cols: tuple[str, ...]) -> Column:
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def rejected_rows(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame], dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every distinct raw row the build drops, with its reason and number
    of raw copies."""
    parts = []
    for table in RAW_TABLES:
        df = raw[table]
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        null_key = _any_null(REQUIRED_RAW[table])
        reason: Column = F.when(null_key, F.lit("null_key"))
        if table == "order_details":
            headers = clean["order_headers"]
            known = dim_customer.select("customerNumber").withColumn("_known", F.lit(True))
            per_order = (
                headers.join(known, "customerNumber", "left")
                .groupBy(F.col("orderNumber").alias("ordernumber"))
                .agg(
                    F.max(F.col("_known").isNotNull()).alias("_has_customer"),
                    F.max(F.col("_known").isNotNull() & F.col("order_date").isNotNull()).alias("_has_dated"),
                )
            )
            products = dim_product.select(F.col("productCode").alias("productcode"), F.lit(True).alias("_product"))
            distinct = distinct.join(per_order, "ordernumber", "left").join(products, "productcode", "left")
            reason = (
                reason.when(F.col("_has_customer").isNull(), F.lit("no_header"))
                .when(~F.col("_has_customer"), F.lit("unknown_customer"))
                .when(F.col("_product").isNull(), F.lit("unknown_product"))
                .when(~F.col("_has_dated"), F.lit("null_order_date"))
            )
        elif table == "payments":
            known = dim_customer.select(F.col("customerNumber").alias("customernumber"), F.lit(True).alias("_known"))
            distinct = distinct.join(known, "customernumber", "left")
            reason = reason.when(F.col("_known").isNull(), F.lit("unknown_customer"))
        keys = [
            (F.col(k) if k in df.columns else F.lit(None)).cast(QUARANTINE_TYPES[k]).alias(k) for k in QUARANTINE_KEYS
        ]
        parts.append(
            distinct.select(F.lit(table).alias("table_name"), reason.alias("reason"), *keys, F.col("copies").cast("bigint"))
            .where(F.col("reason").isNotNull())
        )
    return _union_all(parts)


def quarantine_rejected_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the rejected rows to a quarantine folder and read them back."""
    raw = read_raw_tables(spark, raw_root, RAW_TABLES)
    clean = {t: clean_table(raw[t], t) for t in RAW_TABLES}
    star = build_star(clean)
    rejected = rejected_rows(raw, clean, star.dim_customer, star.dim_product)
    path = fresh_folder(spark, "quarantine")
    rejected.write.mode("overwrite").partitionBy("table_name").parquet(path)
    back = spark.read.schema(rejected.schema).parquet(path)
    return back.select(*rejected.columns)


# ---------------------------------------------------------------- fact key integrity

FOREIGN_KEYS = (
    ("fact_orders", "customer_key", "dim_customer"),
    ("fact_orders", "product_key", "dim_product"),
    ("fact_orders", "employee_key", "dim_employee"),
    ("fact_orders", "date_key", "dim_date"),
    ("fact_payments", "customer_key", "dim_customer"),
    ("dim_employee", "office_key", "dim_office"),
)
OWN_KEYS = (("fact_orders", "fact_order_key"), ("fact_payments", "payment_key"))


def key_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULL keys and bad keys per checked column, one aggregation
    each: foreign keys through a left join with the distinct dimension
    keys, own keys through a count per key value."""
    parts = []
    for table, column, dim in FOREIGN_KEYS:
        dim_keys = tables[dim].select(F.col(column).alias("_k")).distinct()
        joined = tables[table].select(column).join(dim_keys, F.col(column) == F.col("_k"), "left")
        parts.append(
            joined.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col(column).isNull(), 1)).alias("null_count"),
                F.count(F.when(F.col(column).isNotNull() & F.col("_k").isNull(), 1)).alias("bad_count"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows", "null_count", "bad_count")
        )
    for table, column in OWN_KEYS:
        per_value = tables[table].groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_value.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).alias("null_count"),
                F.coalesce(F.sum(F.when(F.col(column).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias(
                    "bad_count"
                ),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows", "null_count", "bad_count")
        )
    return _union_all(parts).select(
        "table_name",
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("bad_count").cast("bigint"),
    )


def fact_key_integrity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build and write the warehouse, then check the keys of the tables
    as read back from storage."""
    from starloom.plans.warehouse import read_warehouse, run_warehouse_build

    root = fresh_folder(spark, "warehouse")
    run_warehouse_build(spark, raw_root, root)
    return key_integrity(read_warehouse(spark, root))

