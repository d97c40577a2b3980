"""First payments after orders, from streams that are stopped and restarted,
against a replay of all rows."""

from __future__ import annotations

import datetime as dt
import random

from starloom.sources.schemas import RAW_SCHEMAS
from starloom.streaming.first_payments import first_payments, payments_after_orders, read_first_payments, run_payment_matching

START, PARTS, DAYS = dt.date(2024, 1, 1), 2, 120
FIELDS = {"order_headers": "orderdate", "payments": "paymentdate"}


def made_up_rows() -> dict[str, list[tuple]]:
    """Customer 0 orders and pays several times a day, customer 9 never pays."""
    rng = random.Random(5)
    customers = [0] * 20 + list(range(1, 10))
    rows = {table: [(rng.choice(customers), START + dt.timedelta(rng.randrange(PARTS * DAYS))) for _ in range(n)] for table, n in (("order_headers", 250), ("payments", 90))}
    rows["payments"] = [r for r in rows["payments"] if r[0] != 9]
    odd = [(None, START), (3, None), (None, None)]
    return {table: found + odd + found[:5] for table, found in rows.items()}


def replay(rows: dict[str, list[tuple]]) -> set[tuple]:
    want = set()
    for customer, day in rows["order_headers"]:
        if customer is not None and day:
            paid = [(p - day).days for c, p in rows["payments"] if c == customer and p and 0 <= (p - day).days <= 30]
            want.add((customer, day, day + dt.timedelta(min(paid)) if paid else None, min(paid) if paid else None))
    return want


def frame(spark, table: str, rows: list[tuple]):
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple({"customernumber": c, FIELDS[table]: d}.get(name) for name in schema.names) for c, d in rows], schema)


def test_streams_tell_what_a_replay_tells(spark, scratch):
    rows = made_up_rows()
    for part in range(PARTS):
        for table, found in rows.items():
            new = [r for r in found if (r[1] or START) >= START and ((r[1] or START) - START).days // DAYS == part]
            frame(spark, table, new).write.parquet(f"{scratch}/{table}/part={part}")
        run_payment_matching(spark, *[f"{scratch}/{t}/*/*.parquet" for t in FIELDS], f"{scratch}/out", f"{scratch}/progress")
    got = {tuple(r) for r in read_first_payments(spark, f"{scratch}/out").collect()}
    want = replay(rows)
    # Both streams have passed this day by the week that rows may be late.
    passed = min(max(d for _, d in found if d) for found in rows.values()) - dt.timedelta(7)
    settled = {r for r in want if r[2] or r[1] + dt.timedelta(30) < passed}
    assert got == settled and len({r for r in settled if not r[2]}) > 10 and len(want) > len(settled)


def test_tables_give_the_same(spark):
    rows = made_up_rows()
    tables = [frame(spark, table, found) for table, found in rows.items()]
    assert {tuple(r) for r in first_payments(payments_after_orders(*tables)).collect()} == replay(rows)
    assert first_payments(payments_after_orders(*[t.limit(0) for t in tables])).count() == 0
