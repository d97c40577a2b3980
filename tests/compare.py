"""Compare a Spark DataFrame with a DuckDB statement as row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

RAW_VIEWS = (
    "customers",
    "employees",
    "offices",
    "product_lines",
    "products",
    "order_headers",
    "order_details",
    "payments",
)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_VIEWS:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return _norm_value(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df: DataFrame, sql: str, root: str, check_names: bool = True) -> None:
    names, expected = duck_rows(sql, root)
    got = [tuple(r) for r in df.collect()]
    if check_names:
        assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    a, b = normalized(got), normalized(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: {x} != {y}"
