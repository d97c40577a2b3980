"""Balances, office totals and customer ranges against plain replays of
made-up sales in which one customer has half of all orders."""

from __future__ import annotations

import calendar
import datetime as dt
import random
from collections import defaultdict

import pytest

from starloom.plans.accounts import limits_at_orders, monthly_accounts
from starloom.plans.approx import customers_between_months, daily_customers
from starloom.plans.office_totals import load_extract, sales_by_day

ORDERS = "customer_key long, orderNumber long, order_date date, sales_amount double"
PAYMENTS = "customer_key long, payment_date date, amount double"
VERSIONS = "customerNumber long, creditLimit double, version int, valid_from date, valid_to date"
START = dt.date(2021, 1, 1)


@pytest.fixture(scope="module")
def sales():
    rng = random.Random(7)
    day = lambda: START + dt.timedelta(rng.randrange(700))
    customer = lambda: 1 if rng.random() < 0.5 else rng.randrange(2, 12)
    orders = []
    for number in range(300):
        who, when = customer(), day() if rng.random() < 0.8 else START + dt.timedelta(50)
        orders += [(who, number, when, rng.choice([None, rng.randrange(10_000) / 100])) for _ in range(rng.randrange(1, 4))]
    payments = [(customer(), day() if rng.random() < 0.95 else None, rng.choice([None, rng.randrange(-2000, 20_000) / 100])) for _ in range(200)]
    return orders, payments + [(99, START, 5.0)]


@pytest.fixture(scope="module")
def frames(spark, sales):
    dim = spark.createDataFrame([(k, 1000 + k) for k in range(1, 100)], "customer_key long, customerNumber long")
    return spark.createDataFrame(sales[0], ORDERS), spark.createDataFrame(sales[1], PAYMENTS), dim


def test_limits_at_orders(spark, sales, frames):
    change, gap = START + dt.timedelta(300), START + dt.timedelta(500)
    versions = [(1001, 900.0, 1, START + dt.timedelta(100), change), (1001, None, 2, change, gap), (1002, 50.0, 1, START, gap)]
    got = {r.orderNumber: tuple(r) for r in limits_at_orders(*frames, spark.createDataFrame(versions, VERSIONS)).collect()}
    totals, dates = defaultdict(float), {}
    for who, number, day, amount in sales[0]:
        totals[number] += amount or 0
        dates[number] = who, day
    assert len(got) == len(totals)
    for number, (who, day) in dates.items():
        owed = sum(t for n, t in totals.items() if dates[n][0] == who and (dates[n][1], n) <= (day, number))
        owed -= sum(a or 0 for w, d, a in sales[1] if w == who and d and d <= day)
        limit = {1: 900.0 if day < change else None, 2: 50.0 if day < gap else None}.get(who)
        want = (1000 + who, number, day, pytest.approx(totals[number], abs=0.006), pytest.approx(owed, abs=0.006), limit)
        assert got[number][:6] == want
        assert got[number][6] == (None if limit is None else got[number][4] > limit)


def test_monthly_accounts(sales, frames):
    moves = [(w, d, a or 0, 0) for w, _, d, a in sales[0]] + [(w, d, 0, a or 0) for w, d, a in sales[1] if d]
    latest, want = max(d for _, d, _, _ in moves), {}
    for who in {w for w, *_ in moves}:
        own = [m for m in moves if m[0] == who]
        year, month = min(d for _, d, _, _ in own).timetuple()[:2]
        while (year, month) <= (latest.year, latest.month):
            end = dt.date(year, month, calendar.monthrange(year, month)[1])
            here = [m for m in own if (m[1].year, m[1].month) == (year, month)]
            balance = sum(o - p for _, d, o, p in own if d <= end)
            want[1000 + who, end] = [pytest.approx(x, abs=0.006) for x in (sum(m[2] for m in here), sum(m[3] for m in here), balance)]
            year, month = (year, month + 1) if month < 12 else (year + 1, 1)
    got = monthly_accounts(*frames).collect()
    assert len(got) == len(want) and {(r[0], r[1]): list(r[2:]) for r in got} == want
    assert monthly_accounts(frames[0].limit(0), frames[1].limit(0), frames[2]).count() == 0


def test_office_totals(spark, sales, frames, scratch):
    daily, rng = sales_by_day(frames[0], frames[2]), random.Random(3)
    loads = [START + dt.timedelta(x) for x in (30, 200, 400, 900)]
    offices = [{1000 + k: rng.choice("AB") for k in range(1, 12) if rng.random() < 0.8} for _ in loads]
    before, last = None, {}
    for load, own in zip(loads, offices):
        frame = spark.createDataFrame(list(own.items()), "customerNumber long, officeCode string")
        again = load_extract(daily, frame, scratch, load, before)
        rows = {r.officeCode: tuple(r)[1:4] for r in again.collect()}
        found = defaultdict(lambda: [0.0, 0.0])
        for who, _, day, amount in sales[0]:
            if day < load:
                found[own.get(1000 + who)][0] += amount or 0
                found[own.get(1000 + who)][1] += (amount or 0) * (before is None or day >= before)
        assert set(rows) == set(found) | {k for k, v in last.items()}
        for office in rows:
            revenue, new = found[office]
            assert rows[office] == pytest.approx((revenue, new, revenue - new - last.get(office, 0)), abs=1e-6)
        changed = load_extract(daily.limit(0), frame.limit(0), scratch, load, before)  # this load is done
        assert {r.officeCode: tuple(r)[1:4] for r in changed.collect()} == rows
        before, last = load, {k: v[0] for k, v in found.items()}


def test_customers_between_months(sales, frames):
    gap = [o for o in sales[0] if not dt.date(2021, 5, 1) <= o[2] < dt.date(2021, 8, 1)]
    got = customers_between_months(daily_customers(frames[0].where("order_date not between '2021-05-01' and '2021-07-31'"))).collect()
    months = sorted({o[2].replace(day=1) for o in gap} | {dt.date(2021, m, 1) for m in (5, 6, 7)})
    assert len(got) == len(months) * (len(months) + 1) // 2
    for r in got:
        want = {o[0] for o in gap if r.first_month <= o[2].replace(day=1) <= r.last_month}
        assert r.approx_customers == pytest.approx(len(want), rel=0.05)
    assert customers_between_months(daily_customers(frames[0].limit(0))).count() == 0
