"""Customers as they were: versions over successive extracts, and sales
credited to the sales rep of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.clean import clean
from starloom.operators.survivors import dedup_by_key
from starloom.plans.cleaning import CUSTOMERS
from starloom.plans.star import DIM_CUSTOMER_COLUMNS, model_star
from starloom.sources.parquet import read_raw


def customer_snapshots(extracts: DataFrame) -> DataFrame:
    """Of each extract (``loaddate``), one cleaned row per customer, chosen as
    for the customer dimension."""
    return dedup_by_key(clean(extracts, CUSTOMERS), ["loaddate", "customerNumber"], DIM_CUSTOMER_COLUMNS[1:])


def customer_versions(extracts: DataFrame) -> DataFrame:
    """Every version of every customer over all ``extracts`` at once.

    A version lasts as long as successive extracts hold the customer with the
    same cleaned attributes; ``valid_to`` is the first extract without it.  A
    customer who is missing from an extract has no version until the next one
    that holds them."""
    attrs = DIM_CUSTOMER_COLUMNS[2:]
    by_date, own = Window.orderBy("loaddate"), Window.partitionBy("customerNumber").orderBy("loaddate")
    loads = extracts.select("loaddate").distinct().select(
        "loaddate", F.lag("loaddate").over(by_date).alias("_before"), F.lead("loaddate").over(by_date).alias("_after")
    )
    rows = customer_snapshots(extracts).join(F.broadcast(loads), "loaddate")  # one row per day at most
    same = F.lag(F.struct(*attrs)).over(own).eqNullSafe(F.struct(*attrs))
    rows = rows.withColumn("_begins", F.when(same & F.lag("loaddate").over(own).eqNullSafe(F.col("_before")), 0).otherwise(1))
    rows = rows.withColumn("version", F.sum("_begins").over(own).cast("int"))
    found = rows.groupBy("customerNumber", *attrs, "version").agg(
        F.min("loaddate").alias("valid_from"), F.max_by("_after", "loaddate").alias("valid_to")
    )
    return found.select("customerNumber", *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "version")


def customer_history_scd2(spark: SparkSession, raw_root: str) -> DataFrame:
    return customer_versions(read_raw(spark, raw_root, "customer_extracts"))


def with_version(rows: DataFrame, versions: DataFrame, attributes: dict[str, str]) -> DataFrame:
    """``rows`` (``customerNumber``, ``order_date``) with some ``attributes`` of
    the customer on that date, under the given names.

    Dates before a customer's first version take that version; while a
    customer has none, attributes are NULL."""
    then = versions.select(
        F.col("customerNumber").alias("_number"),
        F.when(F.col("version") > 1, F.col("valid_from")).alias("_from"),
        F.col("valid_to").alias("_to"),
        *[F.col(c).alias(name) for c, name in attributes.items()],
    )
    day = F.col("order_date")
    valid = (F.col("_from").isNull() | (F.col("_from") <= day)) & (F.col("_to").isNull() | (F.col("_to") > day))
    return rows.join(then, (F.col("customerNumber") == F.col("_number")) & valid, "left").drop("_number", "_from", "_to")


def credited_revenue(fact: DataFrame, dim_customer: DataFrame, versions: DataFrame) -> DataFrame:
    """Yearly revenue per sales rep: of customers who had the rep on the order
    date, and of those who have the rep today.

    Orders while a customer has no version are credited to no rep (NULL)."""
    daily = fact.groupBy("customer_key", "order_date").agg(F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("revenue"))
    today = dim_customer.select("customer_key", "customerNumber", F.col("salesRepEmployeeNumber").alias("today"))
    sales = with_version(daily.join(today, "customer_key"), versions, {"salesRepEmployeeNumber": "then"})
    credit = lambda rep, at_sale, now: F.struct(F.col(rep).alias("rep"), at_sale.alias("at_sale"), now.alias("now"))
    both = F.array(credit("then", F.col("revenue"), F.lit(0.0)), credit("today", F.lit(0.0), F.col("revenue")))
    rows = sales.select(F.year("order_date").alias("year"), F.explode(both).alias("c"))
    return rows.groupBy(F.col("c.rep").alias("salesRepEmployeeNumber"), "year").agg(
        F.sum("c.at_sale").alias("revenue_at_sale"), F.sum("c.now").alias("revenue_today")
    )


def rep_revenue_at_time_of_sale(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return credited_revenue(star.fact_rows, star.dim_customer, customer_history_scd2(spark, raw_root))


def extract_changes(extracts: DataFrame) -> DataFrame:
    """Customers that are new, gone or changed in each extract against the one
    before: ``loaddate, customerNumber, change, changed_columns``.

    Cleaned attributes are compared, so spaces and case don't count.  All
    extracts are compared in one pass: a customer's rows stand side by side,
    and a gap between them means gone, then new."""
    attrs = DIM_CUSTOMER_COLUMNS[2:]
    by_date, own = Window.orderBy("loaddate"), Window.partitionBy("customerNumber").orderBy("loaddate")
    loads = extracts.select("loaddate").distinct().select(
        "loaddate", F.lag("loaddate").over(by_date).alias("_before"), F.lead("loaddate").over(by_date).alias("_after")
    )
    rows = customer_snapshots(extracts).select("loaddate", "customerNumber", F.struct(*attrs).alias("_now"))
    rows = rows.withColumns({"_last": F.lag("loaddate").over(own), "_next": F.lead("loaddate").over(own), "_then": F.lag("_now").over(own)})
    rows = rows.join(loads, "loaddate")
    differs = [F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_then.{c}")), F.lit(c)) for c in sorted(attrs)]
    changed = F.filter(F.array(*differs), lambda c: c.isNotNull())
    event = lambda load, change, columns: F.struct(load.alias("loaddate"), F.lit(change).alias("change"), columns.alias("changed_columns"))
    none = F.lit(None).cast("array<string>")
    stayed = F.col("_last").eqNullSafe(F.col("_before"))
    here = F.when(~stayed, event(F.col("loaddate"), "new", none)).when(F.size(changed) > 0, event(F.col("loaddate"), "changed", changed))
    here = F.when(F.col("_before").isNotNull(), here)
    left = F.when(F.col("_after").isNotNull() & ~F.col("_next").eqNullSafe(F.col("_after")), event(F.col("_after"), "gone", none))
    events = rows.select("customerNumber", F.explode(F.array(here, left)).alias("e")).where("e is not null")
    return events.select("e.loaddate", "customerNumber", "e.change", "e.changed_columns")


def customer_extract_changes(spark: SparkSession, raw_root: str) -> DataFrame:
    return extract_changes(read_raw(spark, raw_root, "customer_extracts"))
