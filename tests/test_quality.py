"""Quality reports against brute-force answers computed in Python."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from starloom.plans import quality
from starloom.plans.cleaning import clean_table
from starloom.plans.star import build_star, read_clean
from starloom.sources.parquet import read_raw_tables
from starloom.sources.schemas import RAW_TABLES


def test_key_conflicts_match_brute_force(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/payments.parquet")
    got = {r["key_text"]: (r["versions"], list(r["differing_columns"])) for r in quality.key_conflicts("payments", raw, ("customernumber", "checknumber")).collect()}
    versions = defaultdict(set)
    for r in raw.distinct().collect():
        if r["customernumber"] is not None and r["checknumber"] is not None:
            versions[(r["customernumber"], r["checknumber"])].add(tuple(r))
    want = {}
    cols = raw.columns
    for (c, k), rows in versions.items():
        if len(rows) > 1:
            differ = sorted(col for i, col in enumerate(cols) if col not in ("customernumber", "checknumber") and len({row[i] for row in rows}) > 1)
            want[f"{c}|{k}"] = (len(rows), differ)
    assert got == want


def test_quarantine_and_kept_rows_cover_every_raw_row(spark, sf01):
    raw = read_raw_tables(spark, sf01, RAW_TABLES)
    clean = {t: clean_table(raw[t], t) for t in RAW_TABLES}
    star = build_star(clean)
    rejected = quality.rejected_rows(raw, clean, star.dim_customer, star.dim_product)
    counts = {r["table_name"]: r["n"] for r in rejected.groupBy("table_name").agg(F.sum("copies").alias("n")).collect()}
    # a raw line is kept if a fact row has its order, number, product, quantity and price
    fact = star.fact_rows.join(star.dim_product.select("product_key", "productCode"), "product_key")
    same = {"ordernumber": "orderNumber", "orderlinenumber": "orderLineNumber", "productcode": "productCode", "quantityordered": "quantity_ordered", "priceeach": "product_price"}
    fact_lines = fact.select(*[F.col(c).alias(f"kept_{r}") for r, c in same.items()]).distinct()
    details = raw["order_details"]
    equal = [details[r].eqNullSafe(fact_lines[f"kept_{r}"]) for r in same]
    kept = details.join(fact_lines, equal, "left_semi")
    assert counts.get("order_details", 0) + kept.count() == details.count()
    for table in ("customers", "employees", "offices", "products", "product_lines", "order_headers"):
        nulls = raw[table].where(F.col(quality.REQUIRED_RAW[table][0]).isNull()).count()
        assert counts.get(table, 0) == nulls


def test_null_profile_counts(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/offices.parquet")
    rows = {r["column_name"]: r for r in quality.null_profile("offices", raw).collect()}
    data = [r.asDict() for r in raw.collect()]
    for col in raw.columns:
        values = [d[col] for d in data]
        assert rows[col]["row_count"] == len(values)
        assert rows[col]["null_count"] == sum(v is None for v in values)
        assert rows[col]["distinct_count"] == len({v for v in values if v is not None})
        padded = sum(v is not None and (v[:1] in (" ", "\t", " ") or v[-1:] in (" ", "\t", " ")) for v in values)
        assert rows[col]["padded_count"] == padded


def test_star_reads_clean_tables(spark, sf01):
    assert set(read_clean(spark, sf01)) == set(RAW_TABLES)
