"""Reference SQL (DuckDB dialect) for the reports, over the star CTEs of
``star_sql`` (cleaned tables c_*, dimensions, ``fact_rows`` and the
facts).  Tests run each statement in DuckDB and compare with Spark."""

from __future__ import annotations

from starloom.plans.star_sql import with_star

REVENUE_BY_PRODUCT_LINE_QUARTER_SQL = with_star("""
SELECT p.product_line, CAST(d.year AS INTEGER) AS year, CAST(d.quarter AS INTEGER) AS quarter,
       sum(f.sales_amount) AS revenue, count(*) AS order_lines, CAST(sum(f.quantity_ordered) AS BIGINT) AS units
FROM fact_rows f JOIN dim_product p ON f.product_key = p.product_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1, 2, 3""")

REVENUE_BY_COUNTRY_YEAR_SQL = with_star("""
SELECT c.country_clean AS country, CAST(d.year AS INTEGER) AS year, sum(f.sales_amount) AS revenue,
       count(DISTINCT f.orderNumber) AS orders, count(DISTINCT f.customer_key) AS customers
FROM fact_rows f JOIN dim_customer c ON f.customer_key = c.customer_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1, 2""")

SALES_REP_REVENUE_BY_YEAR_SQL = with_star("""
SELECT f.employee_key, e.employeeNumber, e.employee_last_name, CAST(d.year AS INTEGER) AS year,
       sum(f.sales_amount) AS revenue, count(DISTINCT f.orderNumber) AS orders, count(DISTINCT f.customer_key) AS customers
FROM fact_rows f LEFT JOIN dim_employee e ON f.employee_key = e.employee_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1, 2, 3, 4""")

CUSTOMER_ORDER_SUMMARY_SQL = with_star("""
SELECT c.customerNumber, min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       count(DISTINCT f.orderNumber) AS orders, count(*) AS order_lines, coalesce(sum(f.sales_amount), 0) AS revenue,
       coalesce(sum(f.sales_amount), 0) / count(DISTINCT f.orderNumber) AS avg_order_value
FROM fact_rows f JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.customerNumber""")

_BALANCE = """
balance AS (
  SELECT c.customerNumber, c.customer_name, coalesce(o.t, 0) AS ordered_total, coalesce(p.t, 0) AS paid_total,
         coalesce(o.t, 0) - coalesce(p.t, 0) AS balance, c.creditLimit
  FROM dim_customer c
  LEFT JOIN (SELECT customer_key, sum(sales_amount) AS t FROM fact_rows GROUP BY 1) o ON o.customer_key = c.customer_key
  LEFT JOIN (SELECT customer_key, sum(amount) AS t FROM fact_payments GROUP BY 1) p ON p.customer_key = c.customer_key
)"""

CUSTOMER_BALANCE_SQL = with_star(
    ", " + _BALANCE + " SELECT customerNumber, customer_name, ordered_total, paid_total, balance FROM balance"
)
CUSTOMERS_OVER_CREDIT_LIMIT_SQL = with_star(
    ", " + _BALANCE + """ SELECT customerNumber, creditLimit, balance, balance - creditLimit AS excess FROM balance
    WHERE creditLimit IS NOT NULL AND balance > creditLimit"""
)

LATE_SHIPMENTS_BY_MONTH_SQL = with_star("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, count(*) AS orders,
       count(shipped_date) AS shipped,
       count(*) FILTER (WHERE shipped_date IS NOT NULL AND required_date IS NOT NULL AND shipped_date > required_date) AS late,
       CASE WHEN count(shipped_date) > 0 THEN
         (count(*) FILTER (WHERE shipped_date IS NOT NULL AND required_date IS NOT NULL AND shipped_date > required_date))
         / count(shipped_date) END AS late_share
FROM c_orders WHERE order_date IS NOT NULL GROUP BY 1, 2""")

SHIPPING_TIME_STATS_SQL = with_star("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, count(*) AS shipped,
       avg(shipped_date - order_date) FILTER (WHERE shipped_date - order_date >= 0) AS avg_days,
       CAST(max(shipped_date - order_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE shipped_date - order_date < 0) AS negative
FROM c_orders WHERE order_date IS NOT NULL AND shipped_date IS NOT NULL GROUP BY 1, 2""")

ORDER_STATUS_SUMMARY_SQL = with_star("""
SELECT replace(upper(trim(status, ' ')), 'ẞ', 'SS') AS status, CAST(year(order_date) AS INTEGER) AS year,
       count(*) AS header_rows, count(DISTINCT orderNumber) AS orders
FROM c_orders GROUP BY 1, 2""")

ORDER_LINE_GAPS_SQL = with_star("""
SELECT o.orderNumber, CAST(g.missing_line AS BIGINT) AS missing_line, o.max_line
FROM (SELECT orderNumber, max(orderLineNumber) AS max_line FROM c_order_details GROUP BY 1) o,
     LATERAL (SELECT unnest(generate_series(1, o.max_line)) AS missing_line) g
WHERE NOT EXISTS (SELECT 1 FROM c_order_details d WHERE d.orderNumber = o.orderNumber AND d.orderLineNumber = g.missing_line)""")

PRODUCT_MARGIN_SQL = with_star("""
SELECT p.productCode, CAST(sum(f.quantity_ordered) AS BIGINT) AS units, sum(f.sales_amount) AS revenue,
       sum(f.quantity_ordered * p.buyPrice) AS cost, sum(f.sales_amount) - sum(f.quantity_ordered * p.buyPrice) AS margin,
       CASE WHEN sum(f.sales_amount) <> 0 AND sum(f.quantity_ordered * p.buyPrice) IS NOT NULL
            THEN (sum(f.sales_amount) - sum(f.quantity_ordered * p.buyPrice)) / sum(f.sales_amount) END AS margin_pct
FROM fact_rows f JOIN dim_product p ON f.product_key = p.product_key
WHERE f.sales_amount IS NOT NULL GROUP BY p.productCode""")

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = with_star("""
SELECT year, month, revenue,
       sum(revenue) OVER (PARTITION BY year ORDER BY month ROWS UNBOUNDED PRECEDING) AS ytd_revenue,
       sum(revenue) OVER (ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS cumulative_revenue
FROM (SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month, coalesce(sum(f.sales_amount), 0) AS revenue
      FROM fact_rows f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2) m""")

REVENUE_PIVOT_LINE_BY_YEAR_SQL = with_star("""
SELECT p.product_line,
       sum(f.sales_amount) FILTER (WHERE d.year = 2021) AS rev_2021, sum(f.sales_amount) FILTER (WHERE d.year = 2022) AS rev_2022,
       sum(f.sales_amount) FILTER (WHERE d.year = 2023) AS rev_2023, sum(f.sales_amount) FILTER (WHERE d.year = 2024) AS rev_2024,
       sum(f.sales_amount) AS total
FROM fact_rows f JOIN dim_product p ON f.product_key = p.product_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1""")

TOP_PRODUCTS_BY_LINE_SQL = with_star("""
SELECT product_line, CAST(rank AS INTEGER) AS rank, productCode, product_name, revenue FROM (
  SELECT p.product_line, p.productCode, p.product_name, r.revenue,
         row_number() OVER (PARTITION BY p.product_line ORDER BY r.revenue DESC, p.productCode) AS rank
  FROM (SELECT product_key, sum(sales_amount) AS revenue FROM fact_rows GROUP BY 1) r
  JOIN dim_product p ON r.product_key = p.product_key WHERE r.revenue IS NOT NULL) t
WHERE rank <= 5""")

WAREHOUSE_RECONCILIATION_SQL = with_star("""
SELECT s.order_date, s.source_lines, s.source_revenue, coalesce(f.n, 0) AS fact_lines, coalesce(f.r, 0) AS fact_revenue,
       s.source_lines - coalesce(f.n, 0) AS dropped_lines, s.source_revenue - coalesce(f.r, 0) AS dropped_revenue
FROM (SELECT h.order_date, count(*) AS source_lines, coalesce(sum(d.quantityOrdered * d.priceEach), 0) AS source_revenue
      FROM c_orders h JOIN c_order_details d ON h.orderNumber = d.orderNumber
      WHERE h.order_date IS NOT NULL GROUP BY 1) s
LEFT JOIN (SELECT order_date, count(*) AS n, coalesce(sum(sales_amount), 0) AS r FROM fact_rows GROUP BY 1) f
  ON s.order_date = f.order_date""")

PAYMENT_CHECK_ANOMALIES_SQL = with_star("""
SELECT customerNumber, checkNumber, payment_date, amount, anomaly FROM (
  SELECT p.*, 'null_check' AS anomaly FROM c_payments p WHERE checkNumber IS NULL
  UNION ALL SELECT p.*, 'unnormalised_check' FROM c_payments p
    WHERE checkNumber <> replace(upper(trim(checkNumber, ' ')), 'ẞ', 'SS')
  UNION ALL SELECT p.*, 'shared_check' FROM c_payments p
    WHERE replace(upper(trim(checkNumber, ' ')), 'ẞ', 'SS') IN (
      SELECT replace(upper(trim(checkNumber, ' ')), 'ẞ', 'SS') FROM c_payments WHERE checkNumber IS NOT NULL
      GROUP BY 1 HAVING count(DISTINCT customerNumber) > 1)
  UNION ALL SELECT p.*, 'null_amount' FROM c_payments p WHERE amount IS NULL
  UNION ALL SELECT p.*, 'non_positive_amount' FROM c_payments p WHERE amount <= 0) t""")

PRODUCT_LINE_MISMATCH_REPORT_SQL = with_star("""
SELECT DISTINCT p.productCode, p.productLine,
       (SELECT min(l.productLine) FROM c_product_lines l
        WHERE replace(upper(trim(l.productLine, ' ')), 'ẞ', 'SS') = replace(upper(trim(p.productLine, ' ')), 'ẞ', 'SS'))
         AS matched_line
FROM c_products p
WHERE p.productLine IS NULL OR p.productLine NOT IN (SELECT productLine FROM c_product_lines)""")

SALES_BY_VENDOR_SCALE_SQL = with_star("""
SELECT p.product_vendor, p.product_scale, sum(f.sales_amount) AS revenue, CAST(sum(f.quantity_ordered) AS BIGINT) AS units,
       count(DISTINCT f.product_key) AS products
FROM fact_rows f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2""")

DISCOUNT_VS_MSRP_BY_LINE_SQL = with_star("""
SELECT p.product_line, count(*) AS lines, avg(1 - f.product_price / p.MSRP) AS avg_discount,
       CASE WHEN sum(f.quantity_ordered * p.MSRP) <> 0
            THEN 1 - sum(f.quantity_ordered * f.product_price) / sum(f.quantity_ordered * p.MSRP) END AS weighted_discount
FROM fact_rows f JOIN dim_product p ON f.product_key = p.product_key
WHERE f.product_price IS NOT NULL AND f.quantity_ordered IS NOT NULL AND p.MSRP IS NOT NULL AND p.MSRP <> 0
GROUP BY 1""")

TERRITORY_REVENUE_ROLLUP_SQL = with_star("""
SELECT CASE grouping(o.territory_clean, o.country_clean, o.officeCode) WHEN 0 THEN 'office' WHEN 1 THEN 'country'
            WHEN 3 THEN 'territory' ELSE 'total' END AS level,
       o.territory_clean AS territory, o.country_clean AS country, o.officeCode, sum(f.sales_amount) AS revenue,
       count(*) AS order_lines
FROM fact_rows f LEFT JOIN dim_employee e ON f.employee_key = e.employee_key
LEFT JOIN dim_office o ON e.office_key = o.office_key
GROUP BY ROLLUP (o.territory_clean, o.country_clean, o.officeCode)""")

REVENUE_CUBE_TERRITORY_COUNTRY_SQL = with_star("""
SELECT grouping(o.territory_clean) = 0 AS by_territory, grouping(c.country_clean) = 0 AS by_country,
       o.territory_clean AS territory, c.country_clean AS customer_country, sum(f.sales_amount) AS revenue,
       count(*) AS order_lines
FROM fact_rows f JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_employee e ON f.employee_key = e.employee_key LEFT JOIN dim_office o ON e.office_key = o.office_key
GROUP BY CUBE (o.territory_clean, c.country_clean)""")

REVENUE_YOY_BY_PRODUCT_LINE_SQL = with_star("""
SELECT a.product_line, a.year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS yoy_growth
FROM (SELECT p.product_line, CAST(d.year AS INTEGER) AS year, coalesce(sum(f.sales_amount), 0) AS revenue
      FROM fact_rows f JOIN dim_product p ON f.product_key = p.product_key JOIN dim_date d ON f.date_key = d.date_key
      GROUP BY 1, 2) a
LEFT JOIN (SELECT p.product_line, CAST(d.year AS INTEGER) AS year, coalesce(sum(f.sales_amount), 0) AS revenue
      FROM fact_rows f JOIN dim_product p ON f.product_key = p.product_key JOIN dim_date d ON f.date_key = d.date_key
      GROUP BY 1, 2) b
  ON a.product_line IS NOT DISTINCT FROM b.product_line AND b.year = a.year - 1""")

OPEN_ORDERS_AGING_SQL = with_star("""
SELECT o.orderNumber, o.status, o.order_date,
       CAST(o.order_date - (SELECT max(order_date) FROM c_orders) AS INTEGER) * -1 AS age_days,
       coalesce(v.value, 0) AS open_value
FROM (SELECT orderNumber, status, order_date FROM (
        SELECT orderNumber, replace(upper(trim(status, ' ')), 'ẞ', 'SS') AS status, order_date,
               row_number() OVER (PARTITION BY orderNumber ORDER BY order_date ASC NULLS LAST,
                                  replace(upper(trim(status, ' ')), 'ẞ', 'SS')) AS rn
        FROM c_orders
        WHERE replace(upper(trim(status, ' ')), 'ẞ', 'SS') IN ('IN PROCESS', 'ON HOLD') AND shipped_date IS NULL) t
      WHERE rn = 1) o
LEFT JOIN (SELECT orderNumber, sum(quantityOrdered * priceEach) AS value FROM c_order_details
           WHERE quantityOrdered IS NOT NULL AND priceEach IS NOT NULL GROUP BY 1) v ON o.orderNumber = v.orderNumber""")

JOIN_SALES_WIDE_SQL = """
SELECT h.customernumber, h.ordernumber, d.productcode, h.orderdate, h.requireddate, h.shippeddate, h.status, h.comments,
       c.customername, c.contactlastname, c.contactfirstname, c.phone, c.addressline1, c.addressline2, c.city, c.state,
       c.postalcode, c.country, c.salesrepemployeenumber, c.creditlimit, d.quantityordered, d.priceeach,
       d.orderlinenumber, p.productname, p.productline, p.productscale, p.productvendor, p.productdescription,
       p.quantityinstock, p.buyprice, p.msrp
FROM order_headers h JOIN customers c ON h.customernumber = c.customernumber
JOIN order_details d ON h.ordernumber = d.ordernumber JOIN products p ON d.productcode = p.productcode"""

REPORT_SQL = {
    "revenue_by_product_line_quarter": REVENUE_BY_PRODUCT_LINE_QUARTER_SQL,
    "revenue_by_country_year": REVENUE_BY_COUNTRY_YEAR_SQL,
    "sales_rep_revenue_by_year": SALES_REP_REVENUE_BY_YEAR_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "customer_balance": CUSTOMER_BALANCE_SQL,
    "customers_over_credit_limit": CUSTOMERS_OVER_CREDIT_LIMIT_SQL,
    "late_shipments_by_month": LATE_SHIPMENTS_BY_MONTH_SQL,
    "shipping_time_stats": SHIPPING_TIME_STATS_SQL,
    "order_status_summary": ORDER_STATUS_SUMMARY_SQL,
    "order_line_gaps": ORDER_LINE_GAPS_SQL,
    "product_margin": PRODUCT_MARGIN_SQL,
    "monthly_revenue_running_total": MONTHLY_REVENUE_RUNNING_TOTAL_SQL,
    "revenue_pivot_line_by_year": REVENUE_PIVOT_LINE_BY_YEAR_SQL,
    "top_products_by_line": TOP_PRODUCTS_BY_LINE_SQL,
    "warehouse_reconciliation": WAREHOUSE_RECONCILIATION_SQL,
    "payment_check_anomalies": PAYMENT_CHECK_ANOMALIES_SQL,
    "product_line_mismatch_report": PRODUCT_LINE_MISMATCH_REPORT_SQL,
    "sales_by_vendor_scale": SALES_BY_VENDOR_SCALE_SQL,
    "discount_vs_msrp_by_line": DISCOUNT_VS_MSRP_BY_LINE_SQL,
    "territory_revenue_rollup": TERRITORY_REVENUE_ROLLUP_SQL,
    "revenue_cube_territory_country": REVENUE_CUBE_TERRITORY_COUNTRY_SQL,
    "revenue_yoy_by_product_line": REVENUE_YOY_BY_PRODUCT_LINE_SQL,
    "open_orders_aging": OPEN_ORDERS_AGING_SQL,
}
