"""Customer reports: order summaries, balances, RFM scores, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.keys import dense_key
from starloom.plans.star import model_star
from starloom.sources.storage import materialize, shared_root


def order_summary(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_customer = fact.groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("orderNumber").alias("orders"),
        F.count(F.lit(1)).alias("order_lines"),
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("revenue"),
    )
    rows = per_customer.join(dim_customer.select("customer_key", "customerNumber"), "customer_key")
    return rows.select(
        "customerNumber",
        "first_order_date",
        "last_order_date",
        "orders",
        "order_lines",
        "revenue",
        (F.col("revenue") / F.col("orders")).alias("avg_order_value"),
    )


def customer_order_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return order_summary(star.fact_rows, star.dim_customer)


def balances(dim_customer: DataFrame, fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Ordered, paid and outstanding totals for every dimension customer;
    each fact is aggregated per customer before the join."""
    ordered = fact_orders.groupBy("customer_key").agg(F.sum("sales_amount").alias("_ordered"))
    paid = fact_payments.groupBy("customer_key").agg(F.sum("amount").alias("_paid"))
    rows = (
        dim_customer.select("customer_key", "customerNumber", "customer_name", "creditLimit")
        .join(ordered, "customer_key", "left")
        .join(paid, "customer_key", "left")
    )
    o = F.coalesce(F.col("_ordered"), F.lit(0.0))
    p = F.coalesce(F.col("_paid"), F.lit(0.0))
    return rows.select(
        "customerNumber",
        "customer_name",
        o.alias("ordered_total"),
        p.alias("paid_total"),
        (o - p).alias("balance"),
        "creditLimit",
    )


def customer_balance(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return balances(star.dim_customer, star.fact_rows, star.fact_payments_rows).drop("creditLimit")


def over_credit_limit(balance_rows: DataFrame) -> DataFrame:
    rows = balance_rows.where(F.col("creditLimit").isNotNull() & (F.col("balance") > F.col("creditLimit")))
    return rows.select("customerNumber", "creditLimit", "balance", (F.col("balance") - F.col("creditLimit")).alias("excess"))


def customers_over_credit_limit(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return over_credit_limit(balances(star.dim_customer, star.fact_rows, star.fact_payments_rows))


def rfm_scores(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 by rank among the
    customers with orders (ties by customerNumber).  Ranks come from
    ``dense_key``, so no step sorts all customers in one task."""
    shared_root(fact.sparkSession)
    as_of = fact.agg(F.max("order_date")).first()[0]
    per_customer = fact.groupBy("customer_key").agg(
        F.max("order_date").alias("_last"),
        F.countDistinct("orderNumber").alias("frequency"),
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("monetary"),
    )
    rows = per_customer.join(dim_customer.select("customer_key", "customerNumber"), "customer_key").select(
        "customerNumber",
        F.datediff(F.lit(as_of), F.col("_last")).alias("recency_days"),
        "frequency",
        "monetary",
    )
    # one row per customer, materialised once for the three rankings
    rows = materialize(rows.withColumn("_neg_recency", -F.col("recency_days")), "rfm")
    n = rows.count()
    rows = materialize(dense_key(rows, "_ri", ["_neg_recency", "customerNumber"]), "rfm")
    rows = materialize(dense_key(rows, "_fi", ["frequency", "customerNumber"]), "rfm")
    rows = dense_key(rows, "_mi", ["monetary", "customerNumber"])

    def score(c: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(c) - 1) / F.lit(max(n, 1)))).cast("int")

    return rows.select(
        "customerNumber",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        score("_ri").alias("r_score"),
        score("_fi").alias("f_score"),
        score("_mi").alias("m_score"),
    )


def customer_rfm_scores(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return rfm_scores(star.fact_rows, star.dim_customer)


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of each cohort
    order in each later month."""
    month_idx = F.year("order_date") * 12 + F.month("order_date") - 1
    active = fact.select("customer_key", month_idx.alias("_m")).distinct()
    first = active.groupBy("customer_key").agg(F.min("_m").alias("_c"))
    rows = active.join(first, "customer_key")
    counts = rows.groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = first.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "_c")
    cohort_month = F.make_date((F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"), F.lit(1))
    return out.select(
        cohort_month.alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_cohort_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return cohort_retention(star.fact_rows)


def settle_orders(fact_orders: DataFrame, fact_payments: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """What remains unpaid of each order once its customer's payments have
    settled the customer's orders, oldest first.

    Running totals are taken per customer over days, then within a day, so
    no task holds all orders of a large customer.
    """
    orders = fact_orders.groupBy("customer_key", "orderNumber").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("order_total"),
        F.min("order_date").alias("order_date"),
        F.max("order_date").alias("_last"),
    )
    orders = materialize(orders.withColumn("_due", F.greatest("order_total", F.lit(0.0))), "order-totals")
    latest = orders.agg(F.max("_last")).first()[0]
    days = orders.groupBy("customer_key", "order_date").agg(F.sum("_due").alias("_day"))
    earlier = Window.partitionBy("customer_key").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_key", "order_date", F.coalesce(F.sum("_day").over(earlier), F.lit(0.0)).alias("_before"))
    same_day = Window.partitionBy("customer_key", "order_date").orderBy("orderNumber").rowsBetween(Window.unboundedPreceding, 0)
    money = fact_payments.groupBy("customer_key").agg(F.greatest(F.sum("amount"), F.lit(0.0)).alias("_money"))
    rows = (
        orders.withColumn("_through", F.sum("_due").over(same_day))
        .join(days, ["customer_key", "order_date"])
        .join(money, "customer_key", "left")
        .join(dim_customer.select("customer_key", "customerNumber"), "customer_key")
    )
    open_amount = F.col("_before") + F.col("_through") - F.coalesce("_money", F.lit(0.0))
    return rows.select(
        "customerNumber",
        "orderNumber",
        "order_date",
        "order_total",
        F.round(F.least("_due", F.greatest(open_amount, F.lit(0.0))), 2).alias("unpaid"),
        F.date_diff(F.lit(latest).cast("date"), "order_date").alias("age_days"),
    ).where("unpaid >= 0.01")


def unpaid_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return settle_orders(star.fact_rows, star.fact_payments_rows, star.dim_customer)
