"""How soon customers pay after they order, known while both keep arriving.

For each day on which a customer ordered, the job finds the customer's first
payment from that day on.  A payment is reported once it arrives; that none came
is reported once the time to pay is over in both streams.

Both streams are cut down to one row per customer and day before they meet.  So
the largest customer adds no more than a row a day to either side, and an order
day meets at most one payment for each day of the time to pay.  Rows are
forgotten once the watermark has passed them, so that the state doesn't grow
with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.schemas import RAW_SCHEMAS
from starloom.streaming.order_lines import append_sink, read_appended

DAYS_TO_PAY = 30
MATCHES = "customerNumber bigint, order_date date, payment_date date"


def payments_after_orders(headers: DataFrame, payments: DataFrame, days: int = DAYS_TO_PAY, lateness: str = "7 days") -> DataFrame:
    """Days on which a customer ordered, each with the days on which the same
    customer paid within ``days`` days, or with NULL if there are none.

    Takes raw order headers and payments, both streams or both tables.  Rows
    without a customer or date are left out.  In streams, rows that come more
    than ``lateness`` behind the latest date may be left out too."""
    def one_a_day(rows: DataFrame, date: str, customer: str, moment: str) -> DataFrame:
        found = rows.where(F.col("customernumber").isNotNull() & F.col(date).isNotNull())
        found = found.select(F.col("customernumber").alias(customer), F.col(date).cast("timestamp").alias(moment))
        return found.withWatermark(moment, lateness).dropDuplicates([customer, moment])

    ordered = one_a_day(headers, "orderdate", "customerNumber", "ordered")
    paid = one_a_day(payments, "paymentdate", "payer", "paid")
    in_time = F.expr(f"payer = customerNumber and paid >= ordered and paid <= ordered + interval {int(days)} days")
    matched = ordered.join(paid, in_time, "left_outer")
    return matched.select("customerNumber", F.col("ordered").cast("date").alias("order_date"), F.col("paid").cast("date").alias("payment_date"))


def first_payments(matches: DataFrame) -> DataFrame:
    """The first payment after each order day, and how many days it took."""
    first = matches.groupBy("customerNumber", "order_date").agg(F.min("payment_date").alias("first_payment_date"))
    return first.withColumn("days_to_payment", F.date_diff("first_payment_date", "order_date"))


def run_payment_matching(spark: SparkSession, headers: str, payments: str, out: str, checkpoint: str) -> None:
    """Take all new files of both sources and append what is settled to
    ``out``.  A run that was stopped and is repeated leaves the same rows."""
    read = lambda table, path: spark.readStream.schema(RAW_SCHEMAS[table]).parquet(path)
    matches = payments_after_orders(read("order_headers", headers), read("payments", payments))
    query = matches.writeStream.foreachBatch(append_sink(out)).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def read_first_payments(spark: SparkSession, out: str) -> DataFrame:
    schema = spark.createDataFrame([], MATCHES).schema
    return first_payments(read_appended(spark, out, schema))
