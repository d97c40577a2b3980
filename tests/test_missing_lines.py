"""Alerts of a stream that is stopped, restarted and late, against a replay."""

from __future__ import annotations

import os
import random

import pytest

from starloom.streaming.missing_lines import LINES, read_alerts, run_missing_line_alerts


@pytest.mark.parametrize("runs", [[[1], [2], [], [3], [4], [5], [7]], [[1, 2, 3], [4], [5, 7]]], ids=["each", "together"])
def test_alerts(spark, scratch, runs):
    rng = random.Random(9)  # made-up deliveries
    rows = []
    for order in range(80):
        first = rng.choice([1, 2, 3, 4, 5, 7])
        rows += [(order, n, min(7, first + rng.choice([0, 0, 0, 1, 2]))) for n in range(1, rng.randrange(2, 7)) if rng.random() < 0.9]
    rows = [(o, n, 5 if b == 6 else b) for o, n, b in rows] + [(None, 3, 1), (900, 1, 1), (900, 1, 1), (900, 1, 2)]
    want = set()
    for order in {r[0] for r in rows} - {None}:
        first = min(b for o, _, b in rows if o == order)
        numbers = {n for o, n, b in rows if o == order and b <= first + 1}
        if first < 7 and len(numbers) < max(numbers):
            want.add((order, first + 1, max(numbers) - len(numbers)))
    for i, run in enumerate(runs):
        part = [r for r in rows if r[2] in run]
        if part:
            spark.createDataFrame(part, LINES).write.parquet(f"{scratch}/feed/{i}")
        run_missing_line_alerts(spark, f"{scratch}/feed/*/*.parquet", f"{scratch}/out", f"{scratch}/progress")
    got = [tuple(r) for r in read_alerts(spark, f"{scratch}/out").collect()]
    assert not os.path.exists(f"{scratch}/progress/state")  # lines of the past stay out of memory
    assert len(want) > 5 and len(got) == len(want) and set(got) == want
