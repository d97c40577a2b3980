"""Customer accounts over time: what was ordered, paid and owed at each
month's end and at each order.

Running balances are taken over days or months, of which a customer has few,
and only then within a day.  So a customer with a large share of all orders
takes no more room in a task than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.history import customer_history_scd2, with_version
from starloom.plans.star import model_star
from starloom.sources.parquet import write_table
from starloom.sources.storage import fresh_folder, materialize


def _through(*keys: str, until: int = 0) -> Window:
    """Rows of the first keys up to (``until`` rows from) this one, in order
    of the last key."""
    return Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, until)


def limits_at_orders(fact_orders: DataFrame, fact_payments: DataFrame, dim_customer: DataFrame, versions: DataFrame) -> DataFrame:
    """For every order, what its customer owed once it was placed, and the
    credit limit that was valid on its date.

    Orders count by date, then number; payments count from their own date on.
    ``over_limit`` is NULL where no limit is known."""
    orders = fact_orders.groupBy("customer_key", "orderNumber").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("order_total"), F.min("order_date").alias("order_date")
    )
    orders = materialize(orders, "order-totals")
    moves = orders.select("customer_key", F.col("order_date").alias("day"), F.col("order_total").alias("ordered"), F.lit(0.0).alias("paid"))
    paid = fact_payments.where("payment_date is not null").select("customer_key", "payment_date", F.lit(0.0), F.coalesce("amount", F.lit(0.0)))
    days = moves.union(paid).groupBy("customer_key", "day").agg(F.sum("ordered").alias("ordered"), F.sum("paid").alias("paid"))
    before = F.coalesce(F.sum("ordered").over(_through("customer_key", "day", until=-1)), F.lit(0.0))
    days = days.select("customer_key", "day", (before - F.sum("paid").over(_through("customer_key", "day"))).alias("owed"))
    same_day = F.sum("order_total").over(_through("customer_key", "order_date", "orderNumber"))
    on_day = (F.col("o.customer_key") == F.col("d.customer_key")) & F.col("order_date").eqNullSafe(F.col("day"))
    rows = orders.withColumn("today", same_day).alias("o").join(days.alias("d"), on_day).select("o.*", "owed")
    rows = rows.join(dim_customer.select("customer_key", "customerNumber"), "customer_key")
    rows = with_version(rows, versions, {"creditLimit": "credit_limit"})
    balance = F.round(F.col("owed") + F.col("today"), 2)
    return rows.select(
        "customerNumber",
        "orderNumber",
        "order_date",
        F.round("order_total", 2).alias("order_total"),
        balance.alias("balance_after"),
        "credit_limit",
        (balance > F.col("credit_limit")).alias("over_limit"),
    )


def credit_limit_at_order(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return limits_at_orders(star.fact_rows, star.fact_payments_rows, star.dim_customer, customer_history_scd2(spark, raw_root))


def monthly_accounts(fact_orders: DataFrame, fact_payments: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each customer's ``ordered``, ``paid`` and ``balance`` at every month's
    end, from their first order or payment to the latest month of all."""
    moves = fact_orders.select("customer_key", F.last_day("order_date").alias("month_end"), F.coalesce("sales_amount", F.lit(0.0)).alias("ordered"), F.lit(0.0).alias("paid"))
    moves = moves.union(fact_payments.select("customer_key", F.last_day("payment_date"), F.lit(0.0), F.coalesce("amount", F.lit(0.0))))
    months = moves.where("month_end is not null").groupBy("customer_key", "month_end").agg(F.sum("ordered").alias("ordered"), F.sum("paid").alias("paid"))
    months = materialize(months, "active-months")
    latest = F.lit(months.agg(F.max("month_end")).first()[0]).cast("date")
    # An active month stands for itself and the quiet months up to the next one.
    following = F.lead("month_end").over(Window.partitionBy("customer_key").orderBy("month_end"))
    quiet = F.months_between(F.coalesce(following, F.last_day(F.add_months(latest, 1))), "month_end").cast("int") - 1
    owed = F.sum(F.col("ordered") - F.col("paid")).over(_through("customer_key", "month_end"))
    rows = months.select("*", owed.alias("balance"), F.sequence(F.lit(0), quiet).alias("later"))
    rows = rows.join(dim_customer.select("customer_key", "customerNumber"), "customer_key").select("*", F.explode("later").alias("by"))
    own = lambda c: F.round(F.when(F.col("by") == 0, F.col(c)).otherwise(0.0), 2).alias(c)
    month_end = F.last_day(F.add_months("month_end", F.col("by"))).alias("month_end")
    return rows.select("customerNumber", month_end, own("ordered"), own("paid"), F.round("balance", 2).alias("balance"))


def account_monthly_snapshot(spark: SparkSession, raw_root: str) -> DataFrame:
    """The snapshot as a table of a warehouse, read back."""
    star = model_star(spark, raw_root)
    path = f"{fresh_folder(spark, 'warehouse')}/fact_accounts"
    write_table(monthly_accounts(star.fact_rows, star.fact_payments_rows, star.dim_customer), path)
    return spark.read.parquet(path)
