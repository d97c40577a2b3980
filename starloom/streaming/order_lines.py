"""Structured Streaming jobs over arriving order lines and payments.

Sources are Parquet file streams read in file order.  Every query keeps
its progress in a checkpoint folder and writes through ``foreachBatch``
sinks that are idempotent per batch id (a replayed batch rewrites the same
folder with the same rows), which together give exactly-once output after
a restart.

Order lines are dropped if they came before, anywhere in the stream.  The
lines that came are kept as a table in the checkpoint folder, not in the
stream's state, which would hold every line of the past in the executors'
memory.  A batch reads from it only the orders that it has lines of, in one
scan; so take large batches where the past is long.  Which orders these are
is looked up in a shorter table of the order numbers of each batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.cleaning import SPECS, cleaned_columns
from starloom.plans.star import build_star, keyed_headers, keyed_lines, read_clean
from starloom.sources.parquet import RAW_FILE, raw_path
from starloom.sources.schemas import RAW_SCHEMAS, WAREHOUSE_SCHEMAS
from starloom.sources.storage import fresh_folder, is_complete, materialize

FACT_STREAM_COLUMNS = [
    "orderNumber",
    "orderLineNumber",
    "customer_key",
    "product_key",
    "employee_key",
    "date_key",
    "quantity_ordered",
    "product_price",
    "sales_amount",
    "order_date",
    "required_date",
    "shipped_date",
]


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is; a single
    file as a glob matching only that file."""
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(path))


def clean_stream(raw: DataFrame, table: str, once: bool = True) -> DataFrame:
    """Streaming form of the cleaning step: a row equal in every column
    to an earlier row (anywhere in the stream) is dropped, unless ``once`` is
    false, then rows missing a required key."""
    spec = SPECS[table]
    out = raw.withColumnsRenamed({k: v for k, v in spec.renames.items() if k in raw.columns})
    if spec.casts:
        out = out.withColumns({c: F.col(c).try_cast(t) for c, t in spec.casts.items()})
    out = out.dropDuplicates() if once else out
    for c in spec.required:
        out = out.where(F.col(c).isNotNull())
    derived = {new: F.col(src) for new, src in spec.copies.items()}
    if derived:
        out = out.withColumns(derived)
    return out.select(*cleaned_columns(spec))


# ------------------------------------------------------------------ sinks


def append_sink(out: str):
    """foreachBatch sink appending each batch under ``batch_id=<n>``;
    a replayed batch overwrites its own folder, so nothing doubles."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def changelog_sink(out: str):
    """foreachBatch sink for running aggregates in update mode: each batch
    writes the new values of the keys it changed under ``batch_id=<n>``;
    the current table is the latest value of every key."""
    return append_sink(out)


def read_appended(spark: SparkSession, out: str, schema, keep_batch: bool = False) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).parquet(out)
    return rows if keep_batch else rows.drop("batch_id")


def read_latest(spark: SparkSession, out: str, schema, keys: list[str]) -> DataFrame:
    """Current rows of a changelog: per key, the row of the latest batch."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(full).parquet(out)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# ------------------------------------------------------------------ order lines


def new_rows(rows: DataFrame, earlier: DataFrame, shared: DataFrame, key: str) -> DataFrame:
    """Distinct ``rows`` that equal no ``earlier`` row.  Only rows whose ``key``
    is among the ``shared`` ones, found in both, are compared; few should be.
    Store these keys first, so that Spark knows whether they are few: then it
    picks the earlier rows in place instead of moving them all."""
    again = earlier.join(shared, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    both = rows.withColumn("_came", F.lit(False)).unionByName(again.withColumn("_came", F.lit(True)))
    found = both.repartition(key).groupBy(*rows.columns).agg(F.max("_came").alias("_came"))
    return found.where(~F.col("_came")).drop("_came")


def list_keys(stored: DataFrame, key: str, path: str, batch_id: int) -> DataFrame:
    """List the distinct keys of a batch of the ``stored`` rows at ``path``, and
    return the list of all batches.  A missing list is made for all of them."""
    spark = stored.sparkSession
    if is_complete(spark, path):
        stored.where(F.col("batch_id") == batch_id).select(key).distinct().write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    else:
        stored.select(key, "batch_id").distinct().write.mode("overwrite").partitionBy("batch_id").parquet(path)
    return read_appended(spark, path, T.StructType([stored.schema[key]]), keep_batch=True)


def each_once(spark: SparkSession, checkpoint: str, key: str, sink: Callable[[DataFrame, int], None]):
    """foreachBatch sink that passes on to ``sink`` only rows that did not
    come before.  What came is kept by batch in the ``checkpoint`` folder; a
    replayed batch is compared with the batches before it, so it passes on
    the same rows.  A list of each batch's keys tells which of them came
    before, and from which batch on earlier rows need to be read."""
    came, keys = f"{checkpoint}/came", f"{checkpoint}/came-keys"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{came}/batch_id={batch_id}")
        stored = read_appended(spark, came, batch.schema, keep_batch=True)
        now, before = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        listed = list_keys(stored, key, keys, batch_id).withColumnRenamed(key, "_key")
        own = listed.where(now).select(F.col("_key").alias("_own"))
        shared = materialize(listed.where(before).join(own, F.col("_key").eqNullSafe(F.col("_own")), "left_semi"), "shared-keys")
        first = shared.agg(F.min("batch_id")).first()[0]
        earlier = stored.where(before & (F.col("batch_id") >= F.lit(first)))
        sink(new_rows(stored.where(now).drop("batch_id"), earlier.drop("batch_id"), shared, key), batch_id)

    return write


def fact_lines(static_clean: dict[str, DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """A function that joins cleaned lines to static headers and dimensions,
    as the order-line fact defines (without the fact key).  Headers are
    cleaned, given their keys and stored once, when the stream starts."""
    columns = ["orderNumber", "customerNumber", "order_date", "required_date", "shipped_date"]
    headers = materialize(static_clean["order_headers"].select(*columns), "order-headers")
    star = build_star({**static_clean, "order_headers": headers})
    keyed = materialize(keyed_headers(headers, star.dim_customer, star.dim_employee, star.dim_date), "keyed-headers")
    return lambda lines: keyed_lines(keyed, lines, star.dim_product).select(*FACT_STREAM_COLUMNS)


def start_line_stream(
    spark: SparkSession, raw_root: str, checkpoint: str, files_per_batch: int | None, source: str | None, sink: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Pass the fact rows of each batch's new order lines to ``sink``."""
    facts = fact_lines(read_clean(spark, raw_root))
    src = source or raw_path(raw_root, "order_details", RAW_FILE)
    lines = clean_stream(read_stream(spark, src, "order_details", files_per_batch), "order_details", once=False)
    write = each_once(spark, checkpoint, "orderNumber", lambda new, batch_id: sink(facts(new), batch_id))
    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def by_order_date(facts: DataFrame) -> DataFrame:
    return facts.groupBy("order_date").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("order_lines")
    )


def start_fact_stream(
    spark: SparkSession, raw_root: str, out: str, checkpoint: str, files_per_batch: int | None = None, source: str | None = None
) -> StreamingQuery:
    return start_line_stream(spark, raw_root, checkpoint, files_per_batch, source, append_sink(out))


FACT_STREAM_SCHEMA = T.StructType([WAREHOUSE_SCHEMAS["fact_orders"][c] for c in FACT_STREAM_COLUMNS])


def stream_fact_order_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Fact rows built continuously as order lines stream in."""
    root = fresh_folder(spark, "stream-facts")
    run_to_end(start_fact_stream(spark, raw_root, f"{root}/out", f"{root}/checkpoint"))
    return read_appended(spark, f"{root}/out", FACT_STREAM_SCHEMA)


def start_daily_revenue(
    spark: SparkSession, raw_root: str, out: str, checkpoint: str, files_per_batch: int | None = None, source: str | None = None
) -> StreamingQuery:
    """Append what each batch adds to the revenue and lines of order dates."""
    append = append_sink(out)
    return start_line_stream(
        spark, raw_root, checkpoint, files_per_batch, source, lambda facts, batch_id: append(by_order_date(facts), batch_id)
    )


def daily_revenue_schema():
    return T.StructType(
        [
            T.StructField("order_date", T.DateType()),
            T.StructField("revenue", T.DoubleType()),
            T.StructField("order_lines", T.LongType()),
        ]
    )


def read_daily_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Revenue and lines per order date, summed over all batches."""
    rows = read_appended(spark, out, daily_revenue_schema())
    return rows.groupBy("order_date").agg(F.sum("revenue").alias("revenue"), F.sum("order_lines").alias("order_lines"))


def stream_daily_revenue(spark: SparkSession, raw_root: str) -> DataFrame:
    """Revenue and lines per order date, kept up to date as lines stream in."""
    root = fresh_folder(spark, "stream-daily")
    run_to_end(start_daily_revenue(spark, raw_root, f"{root}/out", f"{root}/checkpoint"))
    return read_daily_revenue(spark, f"{root}/out")


def start_dedup_lines(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    raw = read_stream(spark, source, "order_details", files_per_batch)
    write = each_once(spark, checkpoint, "ordernumber", append_sink(out))
    return raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def stream_dedup_order_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each distinct raw order line once, at its first arrival."""
    root = fresh_folder(spark, "stream-dedup")
    run_to_end(start_dedup_lines(spark, raw_path(raw_root, "order_details"), f"{root}/out", f"{root}/checkpoint"))
    return read_appended(spark, f"{root}/out", RAW_SCHEMAS["order_details"])


# ------------------------------------------------------------------ payments


def payments_totals_schema():
    return T.StructType(
        [
            T.StructField("customerNumber", T.LongType()),
            T.StructField("payments", T.LongType()),
            T.StructField("paid_total", T.DoubleType()),
            T.StructField("last_payment_date", T.DateType()),
        ]
    )


def start_payment_totals(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    payments = clean_stream(read_stream(spark, source, "payments", files_per_batch), "payments")
    totals = payments.groupBy("customerNumber").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("paid_total"),
        F.max("paymentDate").alias("last_payment_date"),
    )
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(changelog_sink(out))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def stream_customer_payments_total(spark: SparkSession, raw_root: str) -> DataFrame:
    """Running payment totals per customer as payments stream in."""
    root = fresh_folder(spark, "stream-payments")
    run_to_end(start_payment_totals(spark, raw_path(raw_root, "payments"), f"{root}/out", f"{root}/checkpoint"))
    return read_latest(spark, f"{root}/out", payments_totals_schema(), ["customerNumber"])


# ------------------------------------------------------------------ late lines

LATE_AFTER = dt.timedelta(days=60)


def start_late_routing(
    spark: SparkSession,
    raw_root: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    source: str | None = None,
    delay: dt.timedelta = LATE_AFTER,
) -> StreamingQuery:
    """Aggregate fact lines per order date while routing lines whose order
    date is older than the watermark to a side folder.

    The watermark of a batch is the latest order date of all earlier
    batches minus ``delay``, read from the main output (so it survives a
    restart with the checkpoint).  Late lines go to ``<out>/late``; the
    rest update ``<out>/daily``.
    """
    daily_out, late_out, marks = f"{out}/daily", f"{out}/late", f"{out}/watermark"

    def route(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = None
        try:
            prior = session.read.parquet(marks).where(F.col("batch_id") < batch_id)
            seen = prior.agg(F.max("max_order_date")).first()[0]
        except AnalysisException:
            seen = None
        watermark = seen - delay if seen is not None else None
        is_late = F.col("order_date") < F.lit(watermark) if watermark is not None else F.lit(False)
        tagged = batch.withColumn("_late", is_late).persist()
        try:
            tagged.where(F.col("_late")).drop("_late").withColumn(
                "watermark", F.lit(watermark).cast("date")
            ).write.mode("overwrite").parquet(f"{late_out}/batch_id={batch_id}")
            on_time = tagged.where(~F.col("_late"))
            by_order_date(on_time).write.mode("overwrite").parquet(f"{daily_out}/batch_id={batch_id}")
            on_time.agg(F.max("order_date").alias("max_order_date")).write.mode("overwrite").parquet(
                f"{marks}/batch_id={batch_id}"
            )
        finally:
            tagged.unpersist()

    return start_line_stream(spark, raw_root, checkpoint, files_per_batch, source, route)


def read_late_lines(spark: SparkSession, out: str, fact_schema) -> DataFrame:
    schema = T.StructType(list(fact_schema.fields) + [T.StructField("watermark", T.DateType())])
    return read_appended(spark, f"{out}/late", schema)


def read_on_time_daily(spark: SparkSession, out: str) -> DataFrame:
    """Per order date, the on-time lines summed over all batches."""
    return read_daily_revenue(spark, f"{out}/daily")
