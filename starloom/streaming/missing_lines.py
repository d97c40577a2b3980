"""Alerts for orders whose lines don't arrive.

Order lines come in numbered deliveries.  An order is judged once, at the end
of the delivery after the one that brought its first line: if a number between
1 and its highest line number is missing then, an alert is appended.

The job runs once a delivery is complete and takes what is new; deliveries that
came while it was down are taken together.  Orders still to be judged go from
run to run with their lines, in a table; of orders judged before, a run reads the
numbers only.  Nothing is kept in executors' memory.  Each run writes folders of
its own, so one that was stopped and is repeated leaves the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES = "ordernumber bigint, orderlinenumber bigint, batchnumber bigint"
HELD = "ordernumber bigint, first bigint, lines array<struct<batch: bigint, number: bigint>>, last bigint, run int"
ALERTS = "ordernumber bigint, alert_batch bigint, missing_lines bigint"


def missing_lines(orders: DataFrame) -> DataFrame:
    """Alerts for ``orders`` (as ``HELD``), by the lines that came up to the
    delivery after the first."""
    in_time = F.filter("lines", lambda x: (x.batch <= F.col("first") + 1) & (x.number >= 1))
    numbers = F.array_distinct(F.transform(in_time, lambda x: x.number))
    missing = F.coalesce(F.array_max("numbers"), F.lit(0)) - F.size("numbers")
    rows = orders.withColumn("numbers", numbers).select("ordernumber", (F.col("first") + 1).alias("alert_batch"), missing.cast("bigint").alias("missing_lines"))
    return rows.where("missing_lines > 0")


def run_missing_line_alerts(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Take all new deliveries in ``source`` and append alerts under ``out``."""
    def judge(new: DataFrame, run: int) -> None:
        held = spark.read.schema(HELD)
        past = held.parquet(f"{out}/held").where(F.col("run") < run) if run else spark.createDataFrame([], HELD)
        before = past.agg(F.max("last")).first()[0] or 0  # the last delivery of earlier runs
        last = max(new.agg(F.max("batchnumber")).first()[0] or 0, before)
        lines = new.select("ordernumber", F.struct(F.col("batchnumber").alias("batch"), F.col("orderlinenumber").alias("number")).alias("line"))
        lines = lines.join(past.where("first < last").select("ordernumber"), "ordernumber", "left_anti")
        waiting = past.where((F.col("run") == run - 1) & (F.col("first") == F.col("last")))
        lines = lines.union(waiting.select("ordernumber", F.explode("lines")))
        orders = lines.groupBy("ordernumber").agg(F.min("line.batch").alias("first"), F.collect_set("line").alias("lines"))
        orders.withColumn("last", F.lit(last).cast("bigint")).write.mode("overwrite").parquet(f"{out}/held/run={run}")
        ready = held.parquet(f"{out}/held").where((F.col("run") == run) & (F.col("first") >= before) & (F.col("first") < last))
        missing_lines(ready).write.mode("overwrite").parquet(f"{out}/alerts/run={run}")

    lines = spark.readStream.schema(LINES).parquet(source).where("ordernumber is not null and orderlinenumber is not null")
    query = lines.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(f"{out}/alerts").select("ordernumber", "alert_batch", "missing_lines")
