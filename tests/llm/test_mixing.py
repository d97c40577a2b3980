"""Raking against known sums, and sampled shares against targets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starloom.llm.mixing import mix, mixed_documents, rake, sampling_chances, shares_of, WEIGHTS


def test_raking_meets_all_targets():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 1000, size=(4, 3, 5)).astype(float)
    targets = [x / x.sum() for x in (rng.random(n) + 0.2 for n in counts.shape)]
    scale, apart = rake(counts, targets)
    fitted = counts * scale
    assert apart < 1e-8
    for axis, target in enumerate(targets):
        have = fitted.sum(axis=tuple(a for a in range(3) if a != axis))
        assert have / fitted.sum() == pytest.approx(target, abs=1e-6)
    assert not rake(np.zeros((2, 2, 2)), [np.full(2, 0.5)] * 3)[0].any()
    together = np.diag([3.0, 1.0])  # the first class of one axis is the first of the other
    assert rake(together, [np.array([0.5, 0.5]), np.array([0.9, 0.1])])[1] > 0.1


def test_small_cells_in_demand_cost_little():
    counts, scale = np.array([[1000.0, 1.0], [1000.0, 1.0]]), np.array([[1.0, 50.0], [1.1, 50.0]])
    chance = sampling_chances(counts, scale, 0.05)
    assert chance[0, 0] > 0.9 and chance.max() == 1
    for have, want in zip(shares_of(counts * chance), shares_of(counts * scale)):
        assert np.abs(have - want).max() <= 0.05


def test_documents_get_the_stated_shares(spark, data_root):
    rows = mixed_documents(spark, f"{data_root}/sf0.1").where("sampled").groupBy("source", "lang").sum("n_tokens").collect()
    total = sum(r[2] for r in rows)
    for at, column in enumerate(("source", "lang")):
        for k, weight in WEIGHTS[column].items():
            assert abs(sum(r[2] for r in rows if r[at] == k) / total - weight / sum(WEIGHTS[column].values())) < 0.015, k


def test_sampled_shares(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=20)), "en" if rng.random() < 0.7 else "de", "big" if rng.random() < 0.8 else "small", 1) for i in range(6000)]
    odd = [(7000, None, None, None, 1), (7001, "", "en", "big", 1), (7001, "", "en", "big", 1), (None, "x", "en", "big", 1)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, topic int")
    got = mix(df, {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.6, "de": 0.4}}).collect()
    assert len(got) == len(rows) + len(odd)
    kept = [r for r in got if r.sampled]
    for column, target in (("source", {"big": 0.5, "small": 0.5}), ("lang", {"en": 0.6, "de": 0.4})):
        tokens = Counter()
        for r in kept:
            tokens[r[column]] += r.n_tokens
        for k, share in target.items():
            assert tokens[k] / sum(tokens.values()) == pytest.approx(share, abs=0.04)
    assert mix(df.limit(0)).count() == 0
