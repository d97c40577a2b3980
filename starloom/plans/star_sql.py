"""Reference SQL (DuckDB dialect) for the cleaned tables and the star.

Each constant is one complete statement over the raw tables registered
as views under their names (customers, employees, offices,
product_lines, products, order_headers, order_details, payments).  The
tests run them in DuckDB and compare with the Spark results.

DuckDB differs from Spark in a few places, handled here: ``trim`` is
given an explicit ' ' (DuckDB would also strip other blanks), ``upper``
maps 'ß' to 'ẞ' (Spark gives 'SS'), a double cast to bigint rounds
(Spark truncates), NULLs sort last by default, and ``row_number`` is
BIGINT.
"""

from __future__ import annotations

from starloom.plans.star import DEFAULT_LOADED_AT

LOADED_AT_LITERAL = f"TIMESTAMP '{DEFAULT_LOADED_AT:%Y-%m-%d %H:%M:%S}'"


def _norm(c: str) -> str:
    return f"replace(upper(trim({c}, ' ')), 'ẞ', 'SS')"


CLEAN_CTES = f"""
c_customers AS (
  SELECT customernumber AS customerNumber, customername AS customerName, contactlastname AS contactLastName,
         contactfirstname AS contactFirstName, phone, addressline1 AS addressLine1, addressline2 AS addressLine2,
         city, state, postalcode AS postalCode, country, salesRepEmployeeNumber, creditlimit AS creditLimit,
         {_norm('customername')} AS customer_name, {_norm('contactfirstname')} AS customer_first_name,
         {_norm('contactlastname')} AS customer_last_name, {_norm('phone')} AS phone_clean,
         {_norm('addressline1')} AS address_line_1, {_norm('addressline2')} AS address_line_2,
         {_norm('postalcode')} AS postal_code, coalesce({_norm('city')}, 'UNKNOWN') AS city_clean,
         coalesce({_norm('state')}, 'UNKNOWN') AS state_clean, coalesce({_norm('country')}, 'UNKNOWN') AS country_clean
  FROM (SELECT DISTINCT customernumber, customername, contactlastname, contactfirstname, phone, addressline1,
               addressline2, city, state, postalcode, country,
               TRY_CAST(trunc(salesrepemployeenumber) AS BIGINT) AS salesRepEmployeeNumber, creditlimit
        FROM customers) t
  WHERE customernumber IS NOT NULL
),
c_employees AS (
  SELECT employeenumber AS employeeNumber, lastname AS lastName, firstname AS firstName, extension, email,
         officecode AS officeCode, reportsto AS reportsTo, jobtitle AS jobTitle,
         {_norm('firstname')} AS employee_first_name, {_norm('lastname')} AS employee_last_name,
         coalesce({_norm('jobtitle')}, 'UNKNOWN') AS job_title_clean, {_norm('email')} AS email_clean
  FROM (SELECT DISTINCT * FROM employees) t WHERE employeenumber IS NOT NULL
),
c_offices AS (
  SELECT officecode AS officeCode, city, phone, addressline1, addressline2, state, country,
         postalcode AS postalCode, territory,
         {_norm('city')} AS city_clean, coalesce({_norm('state')}, 'UNKNOWN') AS state_clean,
         {_norm('country')} AS country_clean, {_norm('postalcode')} AS postal_code,
         coalesce({_norm('territory')}, 'UNKNOWN') AS territory_clean
  FROM (SELECT DISTINCT * FROM offices) t WHERE officecode IS NOT NULL
),
c_product_lines AS (
  SELECT productline AS productLine, textdescription AS textDescription, htmldescription AS htmlDescription,
         image, {_norm('productline')} AS product_line_clean, {_norm('textdescription')} AS product_line_description
  FROM (SELECT DISTINCT * FROM product_lines) t WHERE productline IS NOT NULL
),
c_products AS (
  SELECT productcode AS productCode, productname AS productName, productline AS productLine,
         productscale AS productScale, productvendor AS productVendor, productdescription AS productDescription,
         quantityinstock AS quantityInStock, buyprice AS buyPrice, msrp AS MSRP,
         {_norm('productname')} AS product_name, {_norm('productline')} AS product_line,
         {_norm('productscale')} AS product_scale, {_norm('productvendor')} AS product_vendor,
         coalesce({_norm('productdescription')}, 'UNKNOWN') AS product_description
  FROM (SELECT DISTINCT * FROM products) t WHERE productcode IS NOT NULL
),
c_orders AS (
  SELECT ordernumber AS orderNumber, orderdate AS orderDate, requireddate AS requiredDate,
         shippeddate AS shippedDate, status, comments, customernumber AS customerNumber,
         orderdate AS order_date, requireddate AS required_date, shippeddate AS shipped_date
  FROM (SELECT DISTINCT * FROM order_headers) t WHERE ordernumber IS NOT NULL
),
c_order_details AS (
  SELECT ordernumber AS orderNumber, productcode AS productCode, quantityordered AS quantityOrdered,
         priceeach AS priceEach, orderlinenumber AS orderLineNumber
  FROM (SELECT DISTINCT * FROM order_details) t WHERE ordernumber IS NOT NULL AND productcode IS NOT NULL
),
c_payments AS (
  SELECT customernumber AS customerNumber, checknumber AS checkNumber, paymentdate AS paymentDate, amount,
         paymentdate AS payment_date
  FROM (SELECT DISTINCT * FROM payments) t WHERE customernumber IS NOT NULL
)"""

STAR_CTES = (
    CLEAN_CTES
    + """,
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customerNumber) AS BIGINT) AS customer_key, customerNumber,
         customer_name, customer_first_name, customer_last_name, salesRepEmployeeNumber, phone_clean,
         address_line_1, address_line_2, postal_code, city_clean, state_clean, country_clean, creditLimit
  FROM (SELECT *, row_number() OVER (PARTITION BY customerNumber ORDER BY customer_name NULLS FIRST,
               customer_first_name NULLS FIRST, customer_last_name NULLS FIRST, salesRepEmployeeNumber NULLS FIRST,
               phone_clean NULLS FIRST, address_line_1 NULLS FIRST, address_line_2 NULLS FIRST,
               postal_code NULLS FIRST, city_clean NULLS FIRST, state_clean NULLS FIRST,
               country_clean NULLS FIRST, creditLimit NULLS FIRST) AS rn
        FROM c_customers) t WHERE rn = 1
),
p_enriched AS (
  SELECT p.*, l.product_line_description
  FROM c_products p LEFT JOIN c_product_lines l ON p.productLine = l.productLine
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY productCode) AS BIGINT) AS product_key, productCode, product_name,
         product_line, product_scale, product_vendor, product_description, product_line_description, buyPrice, MSRP
  FROM (SELECT *, row_number() OVER (PARTITION BY productCode ORDER BY product_name NULLS FIRST,
               product_line NULLS FIRST, product_scale NULLS FIRST, product_vendor NULLS FIRST,
               product_description NULLS FIRST, product_line_description NULLS FIRST, buyPrice NULLS FIRST,
               MSRP NULLS FIRST) AS rn
        FROM p_enriched) t WHERE rn = 1
),
dim_office AS (
  SELECT CAST(row_number() OVER (ORDER BY officeCode) AS BIGINT) AS office_key, officeCode, city_clean,
         state_clean, country_clean, postal_code, territory_clean
  FROM (SELECT *, row_number() OVER (PARTITION BY officeCode ORDER BY city_clean NULLS FIRST,
               state_clean NULLS FIRST, country_clean NULLS FIRST, postal_code NULLS FIRST,
               territory_clean NULLS FIRST) AS rn
        FROM c_offices) t WHERE rn = 1
),
e_enriched AS (
  SELECT e.*, o.office_key FROM c_employees e LEFT JOIN dim_office o ON e.officeCode = o.officeCode
),
dim_employee AS (
  SELECT CAST(row_number() OVER (ORDER BY employeeNumber) AS BIGINT) AS employee_key, employeeNumber,
         employee_first_name, employee_last_name, job_title_clean, email_clean, office_key
  FROM (SELECT *, row_number() OVER (PARTITION BY employeeNumber ORDER BY employee_first_name NULLS FIRST,
               employee_last_name NULLS FIRST, job_title_clean NULLS FIRST, email_clean NULLS FIRST,
               office_key NULLS FIRST) AS rn
        FROM e_enriched) t WHERE rn = 1
),
dim_date AS (
  SELECT order_date, CAST(row_number() OVER (ORDER BY order_date NULLS FIRST) AS BIGINT) AS date_key,
         CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
         CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day,
         CAST(week(order_date) AS INTEGER) AS week, dayname(order_date) AS day_name,
         monthname(order_date) AS month_name
  FROM (SELECT DISTINCT order_date FROM c_orders) t
),
fact_rows AS (
  SELECT d.orderNumber, d.orderLineNumber, c.customer_key, p.product_key, e.employee_key, dd.date_key,
         d.quantityOrdered AS quantity_ordered, d.priceEach AS product_price,
         d.quantityOrdered * d.priceEach AS sales_amount, h.order_date, h.required_date, h.shipped_date
  FROM c_order_details d
  JOIN c_orders h ON d.orderNumber = h.orderNumber
  JOIN dim_customer c ON h.customerNumber = c.customerNumber
  JOIN dim_product p ON d.productCode = p.productCode
  LEFT JOIN dim_employee e ON c.salesRepEmployeeNumber = e.employeeNumber
  JOIN dim_date dd ON h.order_date = dd.order_date
),
fact_orders AS (
  SELECT *, CAST(row_number() OVER (ORDER BY orderNumber, orderLineNumber, customer_key NULLS FIRST,
             product_key NULLS FIRST, employee_key NULLS FIRST, date_key NULLS FIRST,
             quantity_ordered NULLS FIRST, product_price NULLS FIRST, sales_amount NULLS FIRST,
             order_date NULLS FIRST, required_date NULLS FIRST, shipped_date NULLS FIRST) AS BIGINT)
             AS fact_order_key, """
    + LOADED_AT_LITERAL
    + """ AS etl_load_timestamp
  FROM fact_rows
),
fact_payments AS (
  SELECT c.customer_key, p.checkNumber, p.payment_date, p.amount,
         CAST(row_number() OVER (ORDER BY c.customer_key, p.checkNumber NULLS FIRST, p.payment_date NULLS FIRST,
              p.amount NULLS FIRST) AS BIGINT) AS payment_key, """
    + LOADED_AT_LITERAL
    + """ AS etl_load_timestamp
  FROM c_payments p JOIN dim_customer c ON p.customerNumber = c.customerNumber
)"""
)


def _over(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


CLEAN_CUSTOMERS_SQL = _over(CLEAN_CTES, "SELECT * FROM c_customers")
CLEAN_EMPLOYEES_SQL = _over(CLEAN_CTES, "SELECT * FROM c_employees")
CLEAN_OFFICES_SQL = _over(CLEAN_CTES, "SELECT * FROM c_offices")
CLEAN_PRODUCT_LINES_SQL = _over(CLEAN_CTES, "SELECT * FROM c_product_lines")
CLEAN_PRODUCTS_SQL = _over(CLEAN_CTES, "SELECT * FROM c_products")
CLEAN_ORDERS_SQL = _over(CLEAN_CTES, "SELECT * FROM c_orders")
CLEAN_ORDER_DETAILS_SQL = _over(CLEAN_CTES, "SELECT * FROM c_order_details")
CLEAN_PAYMENTS_SQL = _over(CLEAN_CTES, "SELECT * FROM c_payments")

DIM_CUSTOMER_SQL = _over(STAR_CTES, "SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _over(STAR_CTES, "SELECT * FROM dim_product")
DIM_OFFICE_SQL = _over(STAR_CTES, "SELECT * FROM dim_office")
DIM_EMPLOYEE_SQL = _over(STAR_CTES, "SELECT * FROM dim_employee")
DIM_DATE_SQL = _over(STAR_CTES, "SELECT * FROM dim_date")
FACT_ORDERS_SQL = _over(STAR_CTES, "SELECT * FROM fact_orders")
FACT_PAYMENTS_SQL = _over(STAR_CTES, "SELECT * FROM fact_payments")


def with_star(select: str) -> str:
    """A statement over the star CTEs (cleaned tables, dimensions, facts)."""
    return _over(STAR_CTES, select)
