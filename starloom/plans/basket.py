"""Market-basket pairs: products bought together in one order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.star import model_star
from starloom.sources.storage import materialize

MIN_ORDERS = 3
PAIRS_PER_TASK = 500_000


def product_pairs(fact: DataFrame, dim_product: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Pairs of distinct products in one order's basket, with the number
    of orders holding both, for pairs in at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if each of its products does, so
    baskets are first pruned to products in at least that many orders
    (the Apriori property); only the surviving items are paired.  A basket
    is one sorted list, paired within its row, so no task sorts pairs.  Lists
    are far smaller than their pairs, so baskets are spread by the number of
    pairs that they give: each task counts few enough to hold in memory.
    """
    found = fact.join(dim_product.select("product_key", "productCode"), "product_key")
    baskets = materialize(found.select("orderNumber", "productCode").distinct(), "baskets")
    sizes = baskets.groupBy("orderNumber").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    orders, expected = sizes.agg(F.count(F.lit(1)), F.sum(F.when(F.col("orderNumber").isNotNull(), F.col("_n") * (F.col("_n") - 1) / 2))).first()
    tasks = max(min(orders, math.ceil((expected or 0) / PAIRS_PER_TASK)), baskets.sparkSession.sparkContext.defaultParallelism)
    frequent = baskets.groupBy("productCode").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
    pruned = baskets.join(frequent.select("productCode"), "productCode", "left_semi")
    spread = pruned.where("orderNumber is not null").repartition(tasks, "orderNumber")
    items = spread.groupBy("orderNumber").agg(F.array_sort(F.collect_list("productCode")).alias("items"))
    firsts = items.select("items", F.posexplode("items").alias("place", "product_a"))
    later = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    return counted.where(F.col("orders_together") >= min_orders).select(
        "product_a", "product_b", "orders_together", (F.col("orders_together") / F.lit(max(orders, 1))).alias("support")
    )


def product_pairs_in_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return product_pairs(star.fact_rows, star.dim_product)
