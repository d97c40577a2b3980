"""Cleaned tables, dimensions and facts equal their DuckDB reference SQL
on the sf0.01 raw tables."""

from __future__ import annotations

import pytest

from starloom.plans import cleaning, star, star_sql
from tests.compare import assert_same_rows

CLEAN = [
    "clean_customers",
    "clean_employees",
    "clean_offices",
    "clean_product_lines",
    "clean_products",
    "clean_orders",
    "clean_order_details",
    "clean_payments",
]
MODELLED = ["dim_customer", "dim_product", "dim_office", "dim_employee", "dim_date", "fact_orders", "fact_payments"]


@pytest.mark.parametrize("name", CLEAN)
def test_cleaned_tables(spark, sf01, name):
    assert_same_rows(getattr(cleaning, name)(spark, sf01), getattr(star_sql, f"{name.upper()}_SQL"), sf01)


@pytest.mark.parametrize("name", MODELLED)
def test_star_tables(spark, sf01, name):
    assert_same_rows(getattr(star, name)(spark, sf01), getattr(star_sql, f"{name.upper()}_SQL"), sf01)


def test_fact_key_numbering_in_buckets_matches(spark, sf01):
    """Force many buckets on the fact: the keys still equal the SQL ones."""
    from starloom.operators import keys

    clean = star.read_clean(spark, sf01)
    model = star.build_star(clean)
    rows = model.fact_rows
    keyed = keys.dense_key(rows, "fact_order_key", rows.columns, rows_per_bucket=2_000)
    want = star_sql.with_star("SELECT * EXCLUDE (etl_load_timestamp) FROM fact_orders")
    assert_same_rows(keyed, want, sf01)
