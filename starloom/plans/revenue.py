"""Revenue reports over the order-line fact and its dimensions.

Each report is a function of DataFrames (fact rows and dimensions, from
an in-memory build or from the written warehouse) plus a function of
``(spark, raw_root)`` that builds the star from raw tables first.

Facts are aggregated before they meet a dimension wherever the grouping
allows it, so the join sees one row per key instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.star import model_star


def _attach(fact: DataFrame, dim: DataFrame, key: str, columns: list[str], how: str = "inner") -> DataFrame:
    return fact.join(dim.select(key, *columns), key, how)


# ---------------------------------------------------------------- line x quarter


def product_line_quarter_revenue(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, lines and units per normalised product line and quarter."""
    per_key = fact.groupBy("product_key", "date_key").agg(
        F.sum("sales_amount").alias("revenue"),
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity_ordered").alias("units"),
    )
    joined = _attach(_attach(per_key, dim_product, "product_key", ["product_line"]), dim_date, "date_key", ["year", "quarter"])
    return joined.groupBy("product_line", "year", "quarter").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("order_lines").cast("bigint").alias("order_lines"),
        F.sum("units").cast("bigint").alias("units"),
    )


def revenue_by_product_line_quarter(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return product_line_quarter_revenue(star.fact_rows, star.dim_product, star.dim_date)


# ---------------------------------------------------------------- country x year


def country_year_revenue(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    joined = _attach(_attach(fact, dim_customer, "customer_key", ["country_clean"]), dim_date, "date_key", ["year"])
    return joined.groupBy(F.col("country_clean").alias("country"), "year").agg(
        F.sum("sales_amount").alias("revenue"),
        F.countDistinct("orderNumber").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
    )


def revenue_by_country_year(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return country_year_revenue(star.fact_rows, star.dim_customer, star.dim_date)


# ---------------------------------------------------------------- sales reps


def rep_year_revenue(fact: DataFrame, dim_employee: DataFrame, dim_date: DataFrame) -> DataFrame:
    with_year = _attach(fact, dim_date, "date_key", ["year"])
    grouped = with_year.groupBy("employee_key", "year").agg(
        F.sum("sales_amount").alias("revenue"),
        F.countDistinct("orderNumber").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
    )
    named = _attach(grouped, dim_employee, "employee_key", ["employeeNumber", "employee_last_name"], "left")
    return named.select(
        "employee_key", "employeeNumber", "employee_last_name", "year", "revenue", "orders", "customers"
    )


def sales_rep_revenue_by_year(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return rep_year_revenue(star.fact_rows, star.dim_employee, star.dim_date)


# ---------------------------------------------------------------- territory rollup and cube


def _with_office(fact: DataFrame, dim_employee: DataFrame, dim_office: DataFrame) -> DataFrame:
    offices = dim_employee.select("employee_key", "office_key").join(
        dim_office.select("office_key", "officeCode", "territory_clean", "country_clean"),
        "office_key",
        "left",
    )
    return fact.join(offices, "employee_key", "left")


def territory_rollup(fact: DataFrame, dim_employee: DataFrame, dim_office: DataFrame) -> DataFrame:
    """Revenue per office, office country, territory and in total."""
    per_emp = fact.groupBy("employee_key").agg(
        F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("order_lines")
    )
    rows = _with_office(per_emp, dim_employee, dim_office)
    rolled = rows.rollup("territory_clean", "country_clean", "officeCode").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("order_lines").cast("bigint").alias("order_lines"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "office")
        .when(F.col("_gid") == 1, "country")
        .when(F.col("_gid") == 3, "territory")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        F.col("territory_clean").alias("territory"),
        F.col("country_clean").alias("country"),
        "officeCode",
        "revenue",
        "order_lines",
    )


def territory_revenue_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return territory_rollup(star.fact_rows, star.dim_employee, star.dim_office)


def territory_country_cube(
    fact: DataFrame, dim_customer: DataFrame, dim_employee: DataFrame, dim_office: DataFrame
) -> DataFrame:
    per_pair = fact.groupBy("employee_key", "customer_key").agg(
        F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("order_lines")
    )
    rows = _with_office(per_pair, dim_employee, dim_office).withColumnRenamed("country_clean", "office_country")
    rows = _attach(rows, dim_customer, "customer_key", ["country_clean"])
    rows = rows.withColumnsRenamed({"territory_clean": "territory", "country_clean": "customer_country"})
    cubed = rows.cube("territory", "customer_country").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("order_lines").cast("bigint").alias("order_lines"),
        F.grouping("territory").alias("_gt"),
        F.grouping("customer_country").alias("_gc"),
    )
    return cubed.select(
        (F.col("_gt") == 0).alias("by_territory"),
        (F.col("_gc") == 0).alias("by_country"),
        "territory",
        "customer_country",
        "revenue",
        "order_lines",
    )


def revenue_cube_territory_country(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return territory_country_cube(star.fact_rows, star.dim_customer, star.dim_employee, star.dim_office)


# ---------------------------------------------------------------- pivot and year over year

PIVOT_YEARS = (2021, 2022, 2023, 2024)


def line_year_pivot(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame, years=PIVOT_YEARS) -> DataFrame:
    per_key = fact.groupBy("product_key", "date_key").agg(F.sum("sales_amount").alias("revenue"))
    rows = _attach(_attach(per_key, dim_product, "product_key", ["product_line"]), dim_date, "date_key", ["year"])
    return rows.groupBy("product_line").agg(
        *[F.sum(F.when(F.col("year") == y, F.col("revenue"))).alias(f"rev_{y}") for y in years],
        F.sum("revenue").alias("total"),
    )


def revenue_pivot_line_by_year(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return line_year_pivot(star.fact_rows, star.dim_product, star.dim_date)


def line_yoy(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_key = fact.groupBy("product_key", "date_key").agg(F.sum("sales_amount").alias("revenue"))
    rows = _attach(_attach(per_key, dim_product, "product_key", ["product_line"]), dim_date, "date_key", ["year"])
    yearly = rows.groupBy("product_line", "year").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    w = Window.partitionBy("product_line").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("revenue").over(w))
    out = yearly.withColumn("prev_revenue", prev)
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return out.select("product_line", "year", "revenue", "prev_revenue", growth.alias("yoy_growth"))


def revenue_yoy_by_product_line(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return line_yoy(star.fact_rows, star.dim_product, star.dim_date)


# ---------------------------------------------------------------- running totals


def monthly_running_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_date = fact.groupBy("date_key").agg(F.sum("sales_amount").alias("revenue"))
    rows = _attach(per_date, dim_date, "date_key", ["year", "month"])
    monthly = rows.groupBy("year", "month").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    # one row per calendar month: the running windows see a few hundred rows
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    allt = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year",
        "month",
        "revenue",
        F.sum("revenue").over(ytd).alias("ytd_revenue"),
        F.sum("revenue").over(allt).alias("cumulative_revenue"),
    )


def monthly_revenue_running_total(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return monthly_running_totals(star.fact_rows, star.dim_date)


# ---------------------------------------------------------------- products


def product_revenue_top(fact: DataFrame, dim_product: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products by revenue in each normalised line.  The
    ``row_number() <= k`` filter lets Spark keep only the top rows per
    line on each task before the shuffle."""
    per_product = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("revenue")).where(
        F.col("revenue").isNotNull()
    )
    rows = _attach(per_product, dim_product, "product_key", ["product_line", "productCode", "product_name"])
    w = Window.partitionBy("product_line").orderBy(F.col("revenue").desc(), F.col("productCode").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("product_line", "rank", "productCode", "product_name", "revenue")


def top_products_by_line(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return product_revenue_top(star.fact_rows, star.dim_product)


def product_margins(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    counted = fact.where(F.col("sales_amount").isNotNull())
    per_product = counted.groupBy("product_key").agg(
        F.sum("quantity_ordered").alias("units"), F.sum("sales_amount").alias("revenue")
    )
    rows = _attach(per_product, dim_product, "product_key", ["productCode", "buyPrice"])
    cost = F.col("units") * F.col("buyPrice")
    out = rows.select("productCode", "units", "revenue", cost.alias("cost"))
    margin = F.col("revenue") - F.col("cost")
    pct = F.when((F.col("revenue") != 0) & F.col("cost").isNotNull(), margin / F.col("revenue"))
    return out.select("productCode", "units", "revenue", "cost", margin.alias("margin"), pct.alias("margin_pct"))


def product_margin(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return product_margins(star.fact_rows, star.dim_product)


def line_discounts(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    rows = _attach(
        fact.where(F.col("product_price").isNotNull() & F.col("quantity_ordered").isNotNull()),
        dim_product,
        "product_key",
        ["product_line", "MSRP"],
    ).where(F.col("MSRP").isNotNull() & (F.col("MSRP") != 0))
    agg = rows.groupBy("product_line").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(1 - F.col("product_price") / F.col("MSRP")).alias("avg_discount"),
        F.sum(F.col("quantity_ordered") * F.col("product_price")).alias("_paid"),
        F.sum(F.col("quantity_ordered") * F.col("MSRP")).alias("_list"),
    )
    weighted = F.when(F.col("_list") != 0, 1 - F.col("_paid") / F.col("_list"))
    return agg.select("product_line", "lines", "avg_discount", weighted.alias("weighted_discount"))


def discount_vs_msrp_by_line(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return line_discounts(star.fact_rows, star.dim_product)


def line_price_regression(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Least-squares line y = intercept + slope * x per product line, with
    x = list price (MSRP) and y = realised unit price, from moments that
    Spark aggregates map-side (no per-line data in one task)."""
    pts = _attach(fact.where(F.col("product_price").isNotNull()), dim_product, "product_key", ["product_line", "MSRP"])
    pts = pts.where(F.col("MSRP").isNotNull())
    x, y = F.col("MSRP"), F.col("product_price")
    agg = pts.groupBy("product_line").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.min(x).alias("_x0"),
        F.max(x).alias("_x1"),
        F.min(y).alias("_y0"),
        F.max(y).alias("_y1"),
    )
    has_slope = (F.col("n") >= 2) & (F.col("_x0") != F.col("_x1"))
    slope = F.when(has_slope, F.col("_cxy") / F.col("_vx"))
    intercept = F.when(has_slope, F.col("_my") - F.col("_cxy") / F.col("_vx") * F.col("_mx"))
    r2 = F.when(
        has_slope & (F.col("_y0") != F.col("_y1")),
        F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")),
    )
    return agg.select("product_line", "n", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def price_vs_msrp_regression(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return line_price_regression(star.fact_rows, star.dim_product)


def vendor_scale_sales(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    per_product = fact.groupBy("product_key").agg(
        F.sum("sales_amount").alias("revenue"), F.sum("quantity_ordered").alias("units")
    )
    rows = _attach(per_product, dim_product, "product_key", ["product_vendor", "product_scale"])
    return rows.groupBy("product_vendor", "product_scale").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.countDistinct("product_key").alias("products"),
    )


def sales_by_vendor_scale(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return vendor_scale_sales(star.fact_rows, star.dim_product)


# ---------------------------------------------------------------- office x month


def office_month_revenue(fact: DataFrame, dim_employee: DataFrame, dim_office: DataFrame) -> DataFrame:
    """Revenue, orders and lines per office of the sales rep and month; sales
    without a rep or office form one group.  Lines are summed per order
    before they meet their office."""
    orders = fact.groupBy("employee_key", "orderNumber", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("order_lines")
    )
    offices = _attach(dim_employee.select("employee_key", "office_key"), dim_office, "office_key", ["officeCode", "city_clean"])
    placed = _attach(orders, offices, "employee_key", ["officeCode", "city_clean"], "left")
    return placed.groupBy("officeCode", F.col("city_clean").alias("city"), "year", "month").agg(
        F.sum("revenue").alias("revenue"),
        F.countDistinct("orderNumber").alias("orders"),
        F.sum("order_lines").alias("order_lines"),
    )


def revenue_by_office_month(spark: SparkSession, raw_root: str) -> DataFrame:
    star = model_star(spark, raw_root)
    return office_month_revenue(star.fact_rows, star.dim_employee, star.dim_office)
