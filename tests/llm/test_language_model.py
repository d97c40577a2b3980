"""The model's baseline against exact counts, and its filter's counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm.language_model import HISTORIES, SHARES, score_documents


@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_scores(spark, frequent):
    rng = random.Random(2)
    nouns = [f"Noun{i}" for i in range(40)]
    phrase = lambda: " ".join(f"the {rng.choice(nouns)} of\t{rng.choice(nouns)}" for _ in range(rng.randrange(1, 30)))
    texts = {i: phrase() for i in range(200)} | {300: None, 301: "", 302: "never seen words", 303: "never seen words"}
    df = spark.createDataFrame([(k, v, 1, "x") for k, v in texts.items()], "doc_id long, text string, n long, code string")
    df = df.union(df.where("doc_id = 7"))
    trained = lambda i: i < 150
    got = score_documents(df, F.col("doc_id") < 150, frequent_words=frequent).collect()
    assert len(got) == len(texts) + 1
    tokens = {k: (v or "").lower().split() + [None] for k, v in texts.items()}
    counts = Counter(t for k, v in tokens.items() if trained(k) for t in v * (1 + (k == 7)))
    total = sum(counts.values())
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.trained == trained(r.doc_id) and r.score <= 0
    new = [r for r in got if 150 <= r.doc_id < 200]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) * 0.9  # pairs tell more than single words


@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_pairs_outside_the_filter_count(spark, frequent):
    """With no room in the filter, every count is exact, also that of a pair seen once."""
    rng = random.Random(3)
    phrase = lambda: (lambda n: f"w{n} v{n * 7 % 50} w{rng.randrange(99)}")(int(rng.paretovariate(0.7)))
    texts = {i: " ".join(phrase() for _ in range(rng.randrange(15))) for i in range(120)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_documents(df, F.col("doc_id") < 90, filter_bytes=0, frequent_words=frequent).collect()}
    tokens = {k: v.split() + [None] for k, v in texts.items()}
    pairs = {k: list(zip([None] + v[:-1], v)) for k, v in tokens.items()}
    one = Counter(t for k in range(90) for t in tokens[k])
    two = Counter(p for k in range(90) for p in pairs[k])
    scale = sum(one.values()) + 0.5 * (len(one) + 1)
    history = lambda pair: min(int(math.log10(max(one[pair[0]], 1))), HISTORIES - 1)

    def log(pair, share, less=0):
        word, both, past = (max(n - less, 0) for n in (one[pair[1]], two[pair], one[pair[0]]))
        alone = (word + 0.5) / scale
        return math.log10(alone + share * (both / max(past, both, 1) - alone))

    learned = [p for k in range(90) for p in pairs[k]]
    best = [max(SHARES, key=lambda s: sum(log(p, s, 1) for p in learned if history(p) == h)) for h in range(HISTORIES)]
    assert max(best) > 0 and min(two.values()) == 1
    assert got == pytest.approx({k: sum(log(p, best[history(p)]) for p in v) for k, v in pairs.items()}, rel=1e-6)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = score_documents(df, F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in rows} == {(1, 3, 0), (2, 1, 0)}
    assert score_documents(df.limit(0), F.lit(True)).count() == 0
