"""Components against a reference solver, and whitened rows by hand."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm.whitening import polar_factor, principal_components, whiten


def _spectra():
    rng = np.random.default_rng(2)
    yield "spread", np.logspace(0, 9, 40)
    yield "clustered", np.r_[np.full(10, 3.0), np.full(5, 3.0 + 1e-9), rng.random(9)]
    yield "equal", np.full(7, 2.0)
    yield "lacking rank", np.r_[np.zeros(12), rng.random(8)]
    yield "single", np.array([4.0])
    yield "nothing", np.zeros(5)
    yield "symmetric around the middle", np.r_[1.0, 2.0, 3.0, 4.0, 5.0]


@pytest.mark.parametrize("values", [pytest.param(v, id=name) for name, v in _spectra()])
def test_components(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))
    for a in ((turn * values) @ turn.T, np.diag(values)):
        a = (a + a.T) / 2
        found, vectors = principal_components(a)
        scale = max(np.abs(values).max(), 1e-300)
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * len(a) * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
        assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * len(a) * scale)


def test_polar_factor_has_signs():
    turn, _ = np.linalg.qr(np.random.default_rng(4).normal(size=(6, 6)))
    values = np.array([-5, -1e-9, 1e-12, 1, 2, 1e3])
    assert np.allclose(polar_factor((turn * values) @ turn.T), (turn * np.sign(values)) @ turn.T, atol=1e-3)
    assert np.allclose(polar_factor(np.diag(values)), np.diag(np.sign(values)), atol=1e-12)


def test_whitened_rows(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), 1.5) for i, v in enumerate(data)]
    odd = [None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [3e38] * 6]
    same = [(900, data[0].tolist(), 1.5)] * 2 + [(901, [0.0] * 6, None)]
    df = spark.createDataFrame(rows + [(1000 + i, v, 0.0) for i, v in enumerate(odd)] + same, "vec_id long, v array<float>, n double")
    got = whiten(df, "v", components=4).collect()
    x = np.floor(64 * np.vstack([data, data[:1], data[:1], np.zeros((1, 6))]).astype(float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for k in range(4):
        own = sorted((r for r in got if r.component == k + 1), key=lambda r: r.vec_id)
        want = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        have = np.array([r.whitened for r in own])
        assert np.allclose(have * np.sign(have[0] * want[0]), want, atol=1e-9)
        assert [int(r.deviation) for r in own] == ((n * x - total) ** 2).sum(axis=1).tolist()
        assert own[0].explained == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9) and own[0].identity_error < 1e-9
    assert whiten(df.limit(0), "v").count() == 0
    assert whiten(df.where("vec_id = 900"), "v").count() == 0  # no variance, no component
