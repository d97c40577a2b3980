"""Order operations reports on the cleaned headers and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import normalize_text
from starloom.plans.cleaning import clean_table
from starloom.plans.star import model_star
from starloom.sources.parquet import read_raw


def _clean(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    return clean_table(read_raw(spark, raw_root, table), table)


def late_shipments(orders: DataFrame) -> DataFrame:
    rows = orders.where(F.col("order_date").isNotNull())
    shipped = F.col("shipped_date").isNotNull()
    late = shipped & F.col("required_date").isNotNull() & (F.col("shipped_date") > F.col("required_date"))
    agg = rows.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(shipped, 1)).alias("shipped"),
        F.count(F.when(late, 1)).alias("late"),
    )
    share = F.when(F.col("shipped") > 0, F.col("late") / F.col("shipped"))
    return agg.select("year", "month", "orders", "shipped", "late", share.alias("late_share"))


def late_shipments_by_month(spark: SparkSession, raw_root: str) -> DataFrame:
    return late_shipments(_clean(spark, raw_root, "order_headers"))


def shipping_times(orders: DataFrame) -> DataFrame:
    rows = orders.where(F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull())
    days = F.datediff("shipped_date", "order_date")
    agg = rows.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("shipped"),
        F.avg(F.when(days >= 0, days)).alias("avg_days"),
        F.max(days).alias("max_days"),
        F.count(F.when(days < 0, 1)).alias("negative"),
    )
    return agg.select("year", "month", "shipped", "avg_days", F.col("max_days").cast("int"), "negative")


def shipping_time_stats(spark: SparkSession, raw_root: str) -> DataFrame:
    return shipping_times(_clean(spark, raw_root, "order_headers"))


def status_summary(orders: DataFrame) -> DataFrame:
    return orders.groupBy(normalize_text("status").alias("status"), F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("header_rows"), F.countDistinct("orderNumber").alias("orders")
    )


def order_status_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return status_summary(_clean(spark, raw_root, "order_headers"))


OPEN_STATUSES = ("IN PROCESS", "ON HOLD")


def open_orders(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Open orders with their age at the latest order date and the value
    of their lines.  The version reported is the one with the earliest
    order date (NULL last), ties by status."""
    as_of = orders.agg(F.max("order_date")).first()[0]
    status = normalize_text("status")
    open_rows = orders.where(status.isin(*OPEN_STATUSES) & F.col("shipped_date").isNull()).select(
        "orderNumber", status.alias("status"), "order_date"
    )
    first = open_rows.groupBy("orderNumber").agg(
        F.min(F.struct(F.col("order_date").isNull().alias("_nulls_last"), "order_date", "status")).alias("_v")
    )
    first = first.select("orderNumber", F.col("_v.status").alias("status"), F.col("_v.order_date").alias("order_date"))
    value = (
        details.where(F.col("quantityOrdered").isNotNull() & F.col("priceEach").isNotNull())
        .join(first.select("orderNumber"), "orderNumber", "left_semi")
        .groupBy("orderNumber")
        .agg(F.sum(F.col("quantityOrdered") * F.col("priceEach")).alias("_value"))
    )
    rows = first.join(value, "orderNumber", "left")
    age = F.datediff(F.lit(as_of), F.col("order_date")) if as_of is not None else F.lit(None)
    return rows.select(
        "orderNumber",
        "status",
        "order_date",
        age.cast("int").alias("age_days"),
        F.coalesce(F.col("_value"), F.lit(0.0)).alias("open_value"),
    )


def open_orders_aging(spark: SparkSession, raw_root: str) -> DataFrame:
    return open_orders(_clean(spark, raw_root, "order_headers"), _clean(spark, raw_root, "order_details"))


def line_gaps(details: DataFrame) -> DataFrame:
    """Line numbers missing between 1 and each order's highest line."""
    lines = details.select("orderNumber", "orderLineNumber").distinct()
    top = lines.groupBy("orderNumber").agg(F.max("orderLineNumber").alias("max_line"))
    candidates = top.where(F.col("max_line") >= 1).select(
        "orderNumber", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("max_line"))).alias("missing_line"), "max_line"
    )
    present = lines.select("orderNumber", F.col("orderLineNumber").alias("missing_line"))
    return candidates.join(present, ["orderNumber", "missing_line"], "left_anti")


def order_line_gaps(spark: SparkSession, raw_root: str) -> DataFrame:
    return line_gaps(_clean(spark, raw_root, "order_details"))


def reconciliation(orders: DataFrame, details: DataFrame, fact: DataFrame) -> DataFrame:
    """Per order date: lines and revenue of the cleaned sources against
    what reached the fact."""
    h = orders.where(F.col("order_date").isNotNull()).select("orderNumber", "order_date")
    d = details.select(
        "orderNumber",
        F.when(F.col("quantityOrdered").isNotNull() & F.col("priceEach").isNotNull(), F.col("quantityOrdered") * F.col("priceEach")).alias("_v"),
    )
    # aggregate lines per order first: the header join then sees one row per order
    per_order = d.groupBy("orderNumber").agg(F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_v"))
    source = h.join(per_order, "orderNumber").groupBy("order_date").agg(
        F.sum("_n").cast("bigint").alias("source_lines"), F.coalesce(F.sum("_v"), F.lit(0.0)).alias("source_revenue")
    )
    reached = fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("_fl"), F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("_fr")
    )
    rows = source.join(reached, "order_date", "left")
    fl = F.coalesce(F.col("_fl"), F.lit(0)).cast("bigint")
    fr = F.coalesce(F.col("_fr"), F.lit(0.0))
    return rows.select(
        "order_date",
        "source_lines",
        "source_revenue",
        fl.alias("fact_lines"),
        fr.alias("fact_revenue"),
        (F.col("source_lines") - fl).alias("dropped_lines"),
        (F.col("source_revenue") - fr).alias("dropped_revenue"),
    )


def warehouse_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return reconciliation(star.clean["order_headers"], star.clean["order_details"], star.fact_rows)
