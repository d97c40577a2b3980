"""Reporting lines and team revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.graph import walk_up
from starloom.plans.cleaning import clean_table
from starloom.plans.star import model_star
from starloom.sources.parquet import read_raw


def reporting_chain(employees: DataFrame) -> DataFrame:
    """Each employee with every direct and indirect manager and the
    distance.  An employee's manager is its smallest non-NULL reportsTo
    over its cleaned rows, as a whole number."""
    managers = employees.groupBy("employeeNumber").agg(
        F.min(F.col("reportsTo").try_cast("bigint")).alias("managerNumber")
    )
    chain = walk_up(managers, "employeeNumber", "managerNumber")
    return chain.select("employeeNumber", F.col("ancestor").alias("managerNumber"), "depth")


def employee_reporting_chain(spark: SparkSession, raw_root: str) -> DataFrame:
    return reporting_chain(clean_table(read_raw(spark, raw_root, "employees"), "employees"))


def team_revenue(chain: DataFrame, fact: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Own revenue and the revenue of everyone below each employee."""
    own = fact.groupBy("employee_key").agg(F.sum("sales_amount").alias("_own"))
    people = dim_employee.select("employee_key", "employeeNumber").join(own, "employee_key", "left").select(
        "employeeNumber", F.coalesce(F.col("_own"), F.lit(0.0)).alias("own_revenue")
    )
    below = (
        chain.join(people.withColumnRenamed("own_revenue", "_r"), "employeeNumber", "left")
        .groupBy(F.col("managerNumber").alias("employeeNumber"))
        .agg(F.count(F.lit(1)).alias("_size"), F.sum(F.coalesce(F.col("_r"), F.lit(0.0))).alias("_team"))
    )
    rows = people.join(below, "employeeNumber", "left")
    return rows.select(
        "employeeNumber",
        "own_revenue",
        F.coalesce(F.col("_size"), F.lit(0)).cast("bigint").alias("team_size"),
        (F.col("own_revenue") + F.coalesce(F.col("_team"), F.lit(0.0))).alias("team_revenue"),
    )


def employee_hierarchy_revenue(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    chain = reporting_chain(star.clean["employees"])
    return team_revenue(chain, star.fact_rows, star.dim_employee)
