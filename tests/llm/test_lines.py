"""Repeated chunks of lines against a plain Python version."""

from __future__ import annotations

import random

from starloom.llm.lines import remove_repeated_chunks, with_chunks

SCHEMA = "doc_id long, text string, lines string, n_chunks int"


def test_against_plain_version(spark):
    rng = random.Random(1)
    shared = [f"shared line {i}" for i in range(12)]
    texts = {}
    for i in range(60):
        own = [f"own {i} {j}" for j in range(rng.randrange(4))]
        texts[i] = "\n".join(own + shared[: rng.choice([0, 8, 12])] + own + own)
    texts |= {90: None, 91: "", 92: "\n\n\n\n\n", 93: texts[5], 94: "one line", 95: "one line"}
    df = spark.createDataFrame([(k, v, f"kept {k}", 5) for k, v in texts.items()], SCHEMA)
    chunks = {r.doc_id: r.chunks for r in with_chunks(df.select("doc_id", "text")).collect()}
    assert all(chunks[k] is None if v is None else "\n".join(chunks[k]) == v for k, v in texts.items())
    seen, want = set(), {}
    for k in sorted(texts):
        kept = []
        for chunk in chunks[k] or []:
            if not ("\n" in chunk and chunk.strip() and chunk in seen):
                kept.append(chunk)
            seen.add(chunk)
        want[k] = (None if texts[k] is None else "\n".join(kept), len(chunks[k] or []) - len(kept))
    got = remove_repeated_chunks(df)
    assert got.columns == ["doc_id", "text", "lines", "n_chunks", "n_removed"]
    rows = got.collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in rows} == want
    assert all(r.lines == f"kept {r.doc_id}" for r in rows)
    assert sum(r.n_removed for r in rows) > 20


def test_shift_does_not_move_cuts(spark):
    passage = "\n".join(f"common {i}" for i in range(30))
    df = spark.createDataFrame([(1, passage), (2, "new first line\n" + passage), (None, passage)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_chunks(df).collect()}
    assert got[1] == passage == got[None]
    assert len(got[2].split("\n")) < 12


def test_copies_leave_no_lines(spark):
    texts = ["\n".join(f"line {i} {j}" for j in range(2 + i % 30)) for i in range(90)]
    df = spark.createDataFrame([(i + 1000 * copy, t) for i, t in enumerate(texts) for copy in (0, 1)], "doc_id long, text string")
    assert all(c.count("\n") for r in with_chunks(df).collect() for c in r.chunks)
    got = {r.doc_id: r.text for r in remove_repeated_chunks(df).collect()}
    assert all(got[i] == t and got[i + 1000] == "" for i, t in enumerate(texts))


def test_repeated_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a\nb\nc\nd\ne\nf\ng")] * 2, "doc_id long, text string")
    assert {r.text for r in remove_repeated_chunks(df).collect()} == {"a\nb\nc\nd\ne\nf\ng"}
    assert remove_repeated_chunks(df.limit(0)).count() == 0
