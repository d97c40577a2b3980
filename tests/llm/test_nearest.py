"""Nearest neighbours against brute force, odd vectors included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, dims int"


@pytest.mark.parametrize("block", [7, 1000])
def test_equals_brute_force(spark, block):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(120, 8)).astype(np.float32)
    rows[40:60] = rows[40]  # repeated rows tie
    rows[61] = rows[60] * 1e-3
    data = {i: v.tolist() for i, v in enumerate(rows)}
    odd = {200: None, 210: [], 220: [0.0] * 8, 230: [float("nan")] * 8, 240: [1.0, None] * 4, 250: [float("inf")] * 8}
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in (data | odd).items()], SCHEMA)
    got = nearest_neighbours(df, F.col("vec_id") % 10 == 0, 5, query_block=block, block=block).collect()
    products = rows.astype(float) @ rows.astype(float).T
    want = set()
    for q in range(0, 120, 10):
        best = sorted((i for i in range(120) if i != q), key=lambda i: (-np.einsum("i,i->", *rows[[q, i]].astype(float)), i))
        want |= {(q, rank + 1, i) for rank, i in enumerate(best[:5])}
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == want
    assert all(abs(r.score - products[r.query_id, r.vec_id]) < 1e-9 for r in got)


def test_few_or_no_rows(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], "", 1), (10, [0.5, 0.5], "", 1), (20, [1.0], "", 1)], SCHEMA)
    found = nearest_neighbours(two, F.col("vec_id") % 10 == 0).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 10), (10, 0)}
    assert nearest_neighbours(two.limit(0), F.lit(True)).count() == 0
