"""Toxicity scores on held-out texts and against numeric gradients."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.toxicity import Network, score_documents, without_toxic_texts
from starloom.llm.words import words


def test_gradients():
    (part,) = words(pa.array(["ab cde fghi " * 15, "xyzw qwe", "", "foo bar " * 40]), True, 1 << 60)
    net, labels = Network(1), np.array([1, 0, 0, 1])

    def loss() -> float:
        s = net.scores(part)
        return -np.mean(labels * np.log(s) + (1 - labels) * np.log(1 - s))

    in_slices = net.gradients(part, labels, at_once=3)
    for name, g in net.gradients(part, labels).items():
        assert in_slices[name] == pytest.approx(g, rel=1e-3, abs=1e-6)
        at = np.unravel_index(np.argmax(abs(g)), g.shape)
        around = []
        start = net.p[name][at]
        for step in (3e-3, -3e-3):
            net.p[name][at] = start + step
            around.append(loss())
        net.p[name][at] = start
        assert (around[0] - around[1]) / 6e-3 == pytest.approx(float(g[at]), rel=0.1, abs=1e-5)


def test_held_out_accuracy(spark):
    """The marked words are made up for the test; their endings vary, so held-out forms are new."""
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(300)]
    rows, labels = [], []
    for i in range(900):
        text = rng.choices(plain, k=rng.randrange(5, 120))
        toxic = int(i % 3 == 0)
        for _ in range(toxic * (1 + len(text) // 20)):
            text.insert(rng.randrange(len(text)), rng.choice(["grumzo", "vexakk"]) + "".join(rng.choices("klmnop", k=2)))
        rows.append((i, " ".join(text), "x"))
        labels.append((i, toxic))
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "word " * 200_000, "x"), (5, rows[5][1], "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    marked = spark.createDataFrame(labels + [(1000, None)], "doc_id long, toxic int")
    got = score_documents(docs, marked).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
    tested = [(r.predicted, labels[r.doc_id][1]) for r in got if r.held_out and r.doc_id < 900]
    assert len(tested) > 150 and np.mean([a == b for a, b in tested]) > 0.95


@pytest.mark.parametrize("label", [0, 1, None])
def test_long_texts_stay_without_both_labels(spark, label):
    docs = spark.createDataFrame([(i, "some clean words " * 10**i) for i in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i in range(6)], "doc_id long, toxic int")
    assert without_toxic_texts(docs, docs, labels).count() == 6


def test_long_clean_texts_stay(spark):
    """The marked word is made up for the test."""
    rng = random.Random(6)
    plain = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(300)]
    text = lambda n, *more: " ".join([*rng.choices(plain, k=n), *more])
    rows = [(i, text(rng.randrange(5, 120), *["grumzo"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(600)]
    rows += [(1000 + i, text(6000), 0) for i in range(20)] + [(2000 + i, text(8000), None) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    kept = {r.doc_id for r in without_toxic_texts(docs.drop("toxic"), docs, docs.drop("text")).select("doc_id").collect()}
    assert kept >= set(range(2000, 2010)) and len(kept & set(range(0, 600, 3))) < 10


def test_no_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in score_documents(docs, labels).collect()] == [0]
    assert score_documents(docs.limit(0), labels).count() == 0
