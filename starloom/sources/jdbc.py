"""Relational sources over JDBC.

``read_jdbc`` reads a table in parallel slices on a numeric column: Spark
issues one query per slice with a WHERE range, and the first and last
slices are open-ended, so rows outside the bounds and rows with a NULL
split value are still read exactly once.  ``ingest_schema`` lists a
schema's base tables from the database catalog and lands each whole in
the raw zone; rows go from executors straight to storage.

Every executor must reach the database.  Parallel slices share no
snapshot; for a consistent copy, read from a replica that is not being
written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.parquet import RAW_FOLDER, land_raw

# Source table names that land under another raw name.
RAW_NAMES = {"orders": "order_headers", "orderdetails": "order_details", "productlines": "product_lines"}

# Catalog query listing base tables (not views) of a schema, per dialect.
CATALOG_QUERIES = {
    "postgresql": (
        "SELECT table_name FROM information_schema.tables "
        "WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE'"
    ),
    "mysql": (
        "SELECT table_name FROM information_schema.tables "
        "WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE'"
    ),
    "derby": (
        "SELECT t.tablename AS table_name FROM sys.systables t JOIN sys.sysschemas s "
        "ON t.schemaid = s.schemaid WHERE s.schemaname = '{schema}' AND t.tabletype = 'T'"
    ),
}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every row of ``table``, in ``slices`` parallel range queries on
    ``split_column`` when given.  Bounds only shape the slices; those not
    given are the column's least and greatest value, asked of the database."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    sliced = split_column is not None and slices is not None and slices > 1
    if sliced and (lower is None or upper is None):
        ends = reader.option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}").load().first()
        lower, upper = (given if given is not None else found for given, found in zip((lower, upper), ends))
        reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if sliced and lower is not None and upper is not None and lower < upper:
        reader = reader.options(partitionColumn=split_column, lowerBound=str(lower), upperBound=str(upper), numPartitions=str(slices))
    return reader.option("dbtable", table).load()


def list_tables(spark: SparkSession, url: str, schema: str, dialect: str, properties: Mapping[str, str] | None = None) -> list[str]:
    """Base tables of ``schema`` from the catalog (a small driver-side list)."""
    query = CATALOG_QUERIES[dialect].format(schema=schema)
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return sorted(r[0] for r in reader.load().collect())


def ingest_schema(
    spark: SparkSession,
    url: str,
    schema: str,
    root: str,
    dialect: str = "postgresql",
    rename: Mapping[str, str] = RAW_NAMES,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Land every base table of ``schema`` under ``root/raw/<name>``
    (lower-case column names, values unchanged, earlier copies replaced)
    and return ``(table_name, row_count)`` per landed table."""
    rows = []
    for source in list_tables(spark, url, schema, dialect, properties):
        df = read_jdbc(spark, url, f"{schema}.{source}", properties=properties)
        df = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
        name = rename.get(source.lower(), source.lower())
        path = land_raw(df, root, name, RAW_FOLDER)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
