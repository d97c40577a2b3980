"""Approximate and sampled reports that stay cheap at large scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.star import model_star
from starloom.sources.storage import materialize


def distinct_customers_by_month(fact: DataFrame, dim_date: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month; at
    ``rsd=0.01`` a 5% error is five standard errors away."""
    rows = fact.join(dim_date.select("date_key", "year", "month"), "date_key")
    return rows.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers")
    )


def approx_distinct_customers_by_month(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return distinct_customers_by_month(star.fact_rows, star.dim_date)


def order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order value with rank error at
    most 1/accuracy of the number of orders."""
    values = fact.groupBy("orderNumber").agg(F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("_v"))
    q = F.percentile_approx("_v", [0.5, 0.9, 0.99], accuracy)
    return values.agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_order_value_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    return order_value_quantiles(model_star(spark, raw_root).fact_rows)


def heavy_products(fact: DataFrame, dim_product: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all units.  Units per
    product are summed exactly (the aggregate combines map-side and has one
    row per product), which is within any approximation bound."""
    per_product = fact.groupBy("product_key").agg(F.sum("quantity_ordered").alias("_u"))
    total = per_product.agg(F.sum("_u")).first()[0] or 0
    rows = per_product.where(F.col("_u") >= F.lit(min_share * total)).join(
        dim_product.select("product_key", "productCode"), "product_key"
    )
    share = F.col("_u") / F.lit(total) if total else F.lit(None).cast("double")
    return rows.select("productCode", F.col("_u").cast("double").alias("approx_units"), share.alias("share"))


def approx_top_products_by_quantity(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return heavy_products(star.fact_rows, star.dim_product)


SAMPLE_RATE = 0.01
SAMPLE_SEED = 20240101


def sample_lines(fact_orders: DataFrame, dim_product: DataFrame, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each fact row independently with probability ``rate``.  The
    draw is a hash of the seed and the row's fact key, so it is the same
    for the same seed and input whatever the partitioning."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("fact_order_key")), F.lit(scale))
    kept = fact_orders.where(u < F.lit(int(rate * scale)))
    rows = kept.join(dim_product.select("product_key", "product_line"), "product_key")
    return rows.select("fact_order_key", "orderNumber", "product_key", "sales_amount", "product_line")


def sample_order_lines_by_line(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return sample_lines(star.fact_orders, star.dim_product)


def daily_customers(fact: DataFrame, precision: int = 14) -> DataFrame:
    """One sketch of the distinct customers per order date.  With 2**14 cells
    its estimates are off by less than 1% as a rule, however many days are
    merged; a day's sketch takes 16 KB at most."""
    dated = fact.where("order_date is not null")
    return dated.groupBy("order_date").agg(F.hll_sketch_agg("customer_key", precision).alias("customers"))


def customers_between_months(daily: DataFrame) -> DataFrame:
    """Estimated distinct customers of every range of months that the stored
    ``daily`` sketches span.

    Merging a sketch twice changes nothing, so a range is the merger of two
    overlapping spans whose length is a power of two.  Only these spans are
    built, each from two of half its length."""
    month = F.trunc("order_date", "month")
    at = lambda day: F.year(day) * 12 + F.month(day) - 1
    found = daily.groupBy(at(month).alias("m")).agg(F.hll_union_agg("customers").alias("s"))
    first, last = found.agg(F.min("m"), F.max("m")).first()
    every = found.sparkSession.range(first or 0, (last or 0) + 1 if first is not None else 0).select(F.col("id").cast("int").alias("m"))
    either = F.coalesce(F.hll_union("s", "t"), "s", "t")
    spans = [every.join(found, "m", "left")]
    while first is not None and 2 ** len(spans) <= last - first + 1:
        after = spans[-1].select((F.col("m") - 2 ** (len(spans) - 1)).alias("m"), F.col("s").alias("t"))
        spans.append(materialize(spans[-1].join(after, "m").select("m", either.alias("s")), "month-spans"))
    table = None
    for k, span in enumerate(spans):
        part = span.select(F.lit(k).alias("k"), "m", "s")
        table = part if table is None else table.union(part)
    ranges = every.select(F.col("m").alias("a")).join(every.select(F.col("m").alias("b")), F.col("a") <= F.col("b"))
    ranges = ranges.withColumn("k", F.floor(F.log2(F.col("b") - F.col("a") + 1.5)).cast("int"))  # one row per pair of months
    ends = ranges.withColumn("c", F.col("b") + 1 - F.pow(F.lit(2), "k").cast("int"))
    merged = ends.join(table.select("k", F.col("m").alias("a"), "s"), ["k", "a"]).join(table.select("k", F.col("m").alias("c"), F.col("s").alias("t")), ["k", "c"])
    day = lambda m: F.make_date(F.floor(F.col(m) / 12).cast("int"), F.col(m) % 12 + 1, F.lit(1))
    count = F.coalesce(F.hll_sketch_estimate(either), F.lit(0)).cast("double")
    return merged.select(day("a").alias("first_month"), day("b").alias("last_month"), count.alias("approx_customers"))


def approx_customers_any_period(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers of any range of months, from summaries stored per day."""
    return customers_between_months(materialize(daily_customers(model_star(spark, raw_root).fact_rows), "daily-customers"))
