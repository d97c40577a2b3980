"""Probable duplicate customers, found as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import digits_only
from starloom.operators.graph import group_components
from starloom.plans.star import dim_customer as build_customer_dimension

MIN_PHONE_DIGITS = 7


def duplicate_clusters(dim_customer: DataFrame) -> DataFrame:
    """Customers linked by equal phone digits (at least 7) or by equal
    name and postal code, grouped transitively.  Each shared value is a
    group that customers join; groups are never expanded into pairs."""
    digits = digits_only("phone_clean")
    by_phone = dim_customer.where(F.length(digits) >= MIN_PHONE_DIGITS).select(
        "customerNumber", F.concat(F.lit("p:"), digits).alias("_g")
    )
    by_name = dim_customer.where(F.col("customer_name").isNotNull() & F.col("postal_code").isNotNull()).select(
        "customerNumber", F.to_json(F.array("customer_name", "postal_code")).alias("_g")
    )
    members = by_phone.unionByName(by_name)
    comps = group_components(members, "customerNumber", "_g")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        "customerNumber", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )


def customer_duplicate_clusters(spark: SparkSession, raw_root: str) -> DataFrame:
    return duplicate_clusters(build_customer_dimension(spark, raw_root))
