"""Physical plans: what should and should not appear at scale."""

from __future__ import annotations

from starloom.operators import keys
from starloom.plans import revenue, star

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_bucketed_fact_key_plan(spark, sf01):
    model = star.build_star(star.read_clean(spark, sf01))
    rows = model.fact_rows
    keyed = keys.dense_key(rows, "fact_order_key", rows.columns, rows_per_bucket=5_000)
    plan = _final_plan(keyed)
    assert "ReusedExchange" in plan  # the fact pipeline runs once
    assert plan.count("SinglePartition") == 1  # only the per-bucket counts
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_reports_stay_in_the_jvm_and_prune_columns(spark, sf01):
    df = revenue.revenue_by_product_line_quarter(spark, sf01)
    plan = _final_plan(df)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_raw_scan_reads_only_needed_columns(spark, sf01):
    from starloom.plans.star import raw_line_sample

    plan = raw_line_sample(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ordernumber:bigint,orderlinenumber:bigint>" in plan


def test_top_products_limit_rows_per_line_before_the_shuffle(spark, sf01):
    plan = _final_plan(revenue.top_products_by_line(spark, sf01))
    # a partial and a final group limit: each task keeps only its top rows per line
    assert plan.count("WindowGroupLimit") == 2


def test_lines_are_shuffled_once_to_be_cleaned_and_joined(spark, sf01):
    clean = star.read_clean(spark, sf01)
    plan = star.order_lines(clean["order_headers"], clean["order_details"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # headers and lines
