"""Parquet raw zone and warehouse tables.

Paths are always passed in.  Writes replace a table with Spark's
overwrite modes; nothing is deleted by hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a raw table is found under a root: a folder per table (as
# ``land_raw`` writes it) or a single ``<table>.parquet`` file/folder.
RAW_FOLDER = "{root}/raw/{table}"
RAW_FILE = "{root}/{table}.parquet"


def raw_path(root: str, table: str, layout: str = RAW_FILE) -> str:
    return layout.format(root=root.rstrip("/"), table=table)


def read_raw(spark: SparkSession, root: str, table: str, layout: str = RAW_FILE) -> DataFrame:
    """Read a whole raw table; the schema comes from the Parquet footers."""
    return spark.read.parquet(raw_path(root, table, layout))


def read_raw_tables(
    spark: SparkSession, root: str, tables: Sequence[str], layout: str = RAW_FILE
) -> dict[str, DataFrame]:
    return {t: read_raw(spark, root, t, layout) for t in tables}


def land_raw(df: DataFrame, root: str, table: str, layout: str = RAW_FOLDER) -> str:
    """Land ``df`` as Snappy Parquet under the raw zone, replacing the
    previous copy.  Rows go from executors to storage, never through the
    driver.  Returns the folder written."""
    path = raw_path(root, table, layout)
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table with Snappy Parquet."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], overwrite: str = "dynamic", observation: Observation | None = None
) -> None:
    """Write with one folder per value of ``by``.

    ``overwrite="dynamic"`` replaces only the partitions present in
    ``df`` (an empty ``df`` removes nothing); ``"static"`` replaces the
    whole table.  Tasks write ranges of about equal size, in order of ``by``
    and then of a hash of the row, so most folders get one file, and a hot
    value gets several, written in parallel.  ``observation`` receives the
    number of ``rows`` written.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(width, *by, F.xxhash64(*df.columns))
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .option("compression", "snappy")
        .partitionBy(*by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema and column order.

    Partition columns are recovered from folder names with their declared
    types (not re-inferred), and moved back to their declared place.  An
    empty table (no data files) reads as zero rows with the same schema.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_table_between(
    spark: SparkSession, path: str, schema: T.StructType, column: str, low, high
) -> DataFrame:
    """``read_table`` restricted to ``low <= column <= high``; on a table
    partitioned by ``column`` only the folders in range are listed."""
    return read_table(spark, path, schema).where(F.col(column).between(F.lit(low), F.lit(high)))
