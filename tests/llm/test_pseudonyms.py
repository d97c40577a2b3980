"""Pseudonyms keep formats, checks and links.  All personal data here is
made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from starloom.llm.pseudonyms import check_sum, permuted_pair, permuted_text, replace_personal_data


def _valid_card(number: str) -> bool:
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_permutations(spark):
    pairs = spark.range(21 * 487).select(permuted_pair(F.floor(F.col("id") / 487), F.col("id") % 487, (21, 487), "k").alias("p")).distinct()
    assert pairs.count() == 21 * 487
    assert pairs.where("p.a between 0 and 20 and p.b between 0 and 486").count() == 21 * 487
    texts = spark.range(1000).select(permuted_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("t")).distinct()
    assert texts.count() == 1000 and texts.where(r"t rlike '^\\d{3}$'").count() == 1000


def test_formats_and_links(spark):
    lines = [
        "mail anna.b-7@mail.example.com or Anna.B@x.example.org.",
        "card 4111 1111 1111 1111, again 4111111111111111; wrong 4111111111111112",
        "from 10.0.0.1 to 255.255.255.255, not 300.1.1.1, version 1.2.3",
        "born 2001-02-28, not 2001-02-30, call +1 (212) 555-0199!",
        "123-45-6789", "nothing here 12", "", None,
    ]
    rows = [(i, t, 3, "x") for i, t in enumerate(lines + lines)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_replaced int, spans string")
    got = [r.text for r in replace_personal_data(df, "k").orderBy("doc_id").collect()]
    assert got[:8] == got[8:]
    shape = lambda t: t and re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", t)))
    for i in (0, 1, 3, 4, 5, 6, 7):
        assert shape(got[i]) == shape(lines[i])
    assert got[5:8] == lines[5:8]
    assert "anna" not in got[0].lower() and got[0].endswith("@x.example.org.") and "@mail.example.com or " in got[0]
    first, second = re.search(r"card ([\d ]+), again (\d+)", got[1]).groups()
    assert first.replace(" ", "") == second != "4111111111111111" and _valid_card(second)
    assert got[1].endswith("wrong 4111111111111112")
    a, b = re.search(r"from (\S+) to (\S+),", got[2]).groups()
    assert all(0 <= int(x) <= 255 for x in (a + "." + b).split(".")) and a != "10.0.0.1"
    assert got[2].endswith("not 300.1.1.1, version 1.2.3")
    born = dt.date.fromisoformat(got[3][5:15])
    assert dt.date(1998, 1, 1) <= born <= dt.date(2026, 1, 1) and "not 2001-02-30" in got[3] and "212" not in got[3][30:]
    other = replace_personal_data(df, "other key").orderBy("doc_id").first().text
    assert other != got[0]
    counts = [r.n_replaced for r in replace_personal_data(df, "k").orderBy("doc_id").limit(8).collect()]
    assert counts == [2, 2, 2, 2, 1, 0, 0, 0]
    assert replace_personal_data(df.limit(0), "k").count() == 0


def test_check_sum(spark):
    row = spark.range(1).select(check_sum(F.lit("4111111111111111")).alias("a"), check_sum(F.lit("4111111111111112")).alias("b")).first()
    assert row.a % 10 == 0 and row.b % 10 == 1


def test_very_long_spans(spark):
    long = ["a@" + "x." * 20_000 + "y", "a" * 50_000 + "@x.org", "1" * 50_000, "1-" * 30_000, "+1" + " 23" * 30_000, "1." * 30_000, "@" * 50_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(long)], "doc_id long, text string")
    rows = replace_personal_data(df, "k").orderBy("doc_id").collect()
    assert [len(r.text) for r in rows] == [len(t) for t in long] and rows[0].text.endswith("x.y")
