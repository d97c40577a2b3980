"""Linked vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm.vector_copies import close_pairs, linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links int, first string"


@pytest.mark.parametrize("block", [40, 4096])
def test_against_brute_force(spark, block):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = (centres[rng.integers(12, size=300)] + 0.25 * rng.normal(size=(300, 16))).astype(np.float32)
    rows[50:90] = rows[50]
    labels = [None if i % 17 == 0 else i % 3 for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16, [1.0] * 3]
    data = [(i, rows[i].tolist(), labels[i], 1, "x") for i in range(300)] + [(900 + i, v, 1, 1, "x") for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(data, SCHEMA), 0.93, block).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    keys = np.array([-1 - i if x is None else x for i, x in enumerate(labels)])
    near &= keys[:, None] == keys[None, :]
    np.fill_diagonal(near, False)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(near, group[None, :], 300).min(axis=1))
    assert {i: (got[i].n_links, got[i].component_id, got[i].kept) for i in range(300)} == {
        i: (near[i].sum(), group[i], group[i] == i) for i in range(300)
    }
    assert all(got[900 + i].n_links == 0 and got[900 + i].kept for i in range(len(odd)))
    assert len(got) == len(data)


def test_no_rows(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_windows_on_sorted_lines_find_all_near_pairs():
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(40, 64))[rng.integers(40, size=1500)] + 0.2 * rng.normal(size=(1500, 64))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    got = close_pairs(rows[:700], rows[700:], 0.93)
    assert set(zip(*map(np.ndarray.tolist, got))) == set(zip(*map(np.ndarray.tolist, np.nonzero(unit[:700] @ unit[700:].T >= 0.93))))
