"""Groups of similar documents against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm.components import components
from starloom.llm.jaccard import _across, keys_of, similar_documents


def _groups(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    group = {n: n for n in nodes}
    for _ in group:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
        if not changed:
            break
    return group


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(300)] + [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)] + [(900, 900)]
    rng.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _groups(links, {n for a, b in links if a != b for n in (a, b)} | {900})
    del want[900]
    assert got == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 40), 100, 333, 900] * 3:
        base = rng.integers(1 << 63, size=size, dtype=np.uint64)
        common = base[: max(1, -(-size * percent // 100))]
        grown = np.concatenate([base, rng.integers(1 << 63, size=size * (100 - percent) // percent, dtype=np.uint64)])
        for other in (common, grown):
            if 100 * min(len(base), len(other)) >= percent * max(len(base), len(other)):
                for sets in (1, 100_000):
                    assert np.intersect1d(keys_of(base, percent, sets), keys_of(other, percent, sets)).size


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_against_brute_force(spark, size, percent):
    rng = random.Random(size)
    make = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    texts: dict[int, str | None] = {}
    for length in (2, 4, 12, 40, 90, 150):
        base = make(length)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10_000)}"
            texts[len(texts) * 7 % 1009] = rng.choice([" ", "\n"]).join(copy).upper()
    texts |= {2000: None, 2001: "", 2002: " ", 2003: " ".join(make(3000))}
    df = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, component long")
    runs = {}
    for k, v in texts.items():
        w = (v or "").lower().split()
        runs[k] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    keys = list(runs)
    links = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1 :] if runs[a] and runs[b] and 100 * len(runs[a] & runs[b]) >= percent * len(runs[a] | runs[b])]
    want = _groups(links, keys)
    got = similar_documents(df, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(runs[k]), want[k]) for k in keys}
    assert similar_documents(df.limit(0)).count() == 0


def test_large_keys_are_compared_in_blocks(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(1 << 62, size=(20, 8), dtype=np.uint64)
    sketches = [base[i % 20] ^ np.uint64(int(rng.integers(8))) for i in range(150)]
    rows = [(1, 150, i, i % 3, 30, bytearray(s.tobytes())) for i, s in enumerate(sketches)] + [(2, 1, 900, 900, 30, bytearray(64))]
    df = spark.createDataFrame(rows, "key long, size long, doc long, component long, n long, sketch binary")
    apart = lambda a, b: int(np.bitwise_count(sketches[a] ^ sketches[b]).sum())
    want = {(a, b) for a in range(150) for b in range(a + 1, 150) if a % 3 != b % 3 and 190 * apart(a, b) <= 10 * 60}
    for block in (7, 1000):
        assert {tuple(r) for r in _across(df, 90, block, at_once=4).collect()} == want
