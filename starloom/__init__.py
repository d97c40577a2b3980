"""starloom: build an analytics-ready sales star schema with Spark.

The library turns raw operational tables (customers, orders, order lines,
products, payments, staff and offices) into cleaned tables, five
dimensions with dense surrogate keys and two facts, written as Parquet.
Every step is a plain DataFrame -> DataFrame function so that Catalyst
plans the whole job and the work spreads over the cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
