"""Near words against edit distances of all pairs, and forms by hand."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starloom.llm.spelling import near_words, spelling_variants, words_of_texts


def _is_near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter apart, by trying all edits."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block, rows_at_once", [(2048, 50_000), (7, 40)])
def test_near_words(spark, block, rows_at_once):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé\U0001f600"[:kinds]) for _ in range(rng.randrange(1, 13))) for kinds in (1, 2, 2, 3, 4) for _ in range(70)}
    words |= {"inter" + "".join(rng.choice("abc") for _ in range(5)) for _ in range(150)} | {"x" * 70_000, "x" * 69_999 + "y", "x" * 70_001}
    df = spark.createDataFrame([(w, i, 1) for i, w in enumerate(sorted(words))], "word string, n long, size int")
    got = near_words(df, block, rows_at_once).collect()
    short = sorted(w for w in words if len(w) < 50)
    want = {(a, b) for a in short for b in short if a != b and _is_near(a, b)}
    want |= {(a, b) for a in words for b in words if a != b and min(len(a), len(b)) > 50 and (len(a) == len(b) or {a[-1], b[-1]} == {"x"})}
    assert Counter((r.word, r.other) for r in got) == Counter(dict.fromkeys(want, 1))
    number = {w: i for i, w in enumerate(sorted(words))}
    assert all((r.n, r.other_n) == (number[r.word], number[r.other]) for r in got)


def test_words_of_texts(spark):
    texts = ["Straße STRASSE naïve-Über x1worlds Äpfel äpfel", None, "", "abcd 12345", "again Again AGAIN again\U0001f600again", "z" * 300_000]
    rows = words_of_texts(spark.createDataFrame([(i, t, "w", 3) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")).collect()
    small = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    want = Counter((i, w) for i, t in enumerate(texts) for w in re.findall("[a-zÀ-ÿ]+", small(t)) if len(w) >= 5)
    assert {(r.doc_id, r.word): r.n for r in rows} == want and len(rows) == len(want)


def test_forms_and_roots(spark):
    counts = {"house": 100, "housee": 40, "houseee": 20, "houseeee": 3, "mouse": 100, "moose": 60, "apple": 9, "appel": 4, "tiny": 50, "rarer": 2, "lines": 8, "fines": 8, "dines": 4}
    rows = [(w, n) for w, n in counts.items()] + [("apple", 1), (None, 5), ("nulls", None)]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == {
        "house": (None, "house", 100, 2, None),
        "housee": ("house", "house", 40, 2, 100),
        "houseee": ("housee", "house", 20, 2, 40),
        "houseeee": ("houseee", "house", 3, 1, 20),
        "mouse": (None, "mouse", 100, 2, None),
        "moose": (None, "moose", 60, 1, None),
        "apple": (None, "apple", 10, 0, None),
        "appel": (None, "appel", 4, 0, None),
        "lines": (None, "lines", 8, 2, None),
        "fines": (None, "fines", 8, 2, None),
        "dines": ("fines", "fines", 4, 2, 8),
    }
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
