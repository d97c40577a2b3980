"""Quality counts against a plain count, and verdicts on stock lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from starloom.llm.stock_lines import judge_documents


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts(spark):
    rng = random.Random(4)
    words = lambda n, kinds: " ".join(rng.choice(["é", "a#", "b", "\U0001f600", "<x>", "w1", "w2 "][:kinds]) for _ in range(n))
    texts = [None, "", " \n\t", "a", "a\n a\n\na\r\na", "\x0b\x0c", "one two three four five six seven eight " * 2, "x " * 9, "x " * 8]
    texts += ["\n".join(words(rng.randrange(30), rng.randrange(1, 8)) for _ in range(rng.randrange(1, 8))) for _ in range(150)]
    texts += [" ".join(str(i % 9000) for i in range(30_000))]
    rows = [(i, f"h{i % 3}" if i % 5 else None, t, "x", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, host string, text string, lines string, row int")
    got = judge_documents(df.union(df.where("doc_id = 9"))).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        want = _counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r.kept and r.base_failed)
    assert judge_documents(df.limit(0)).count() == 0


def test_verdicts(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    notice = "Copyright 20{} by the  Example Press, all rights reserved, see the terms of use on our pages for all that is allowed"
    rows = [(i, "news", f"{prose(40)}\n{notice.format(i)}") for i in range(30)]
    rows += [(100, "news", f"{prose(15)}\n{notice.format(7)}"), (101, "blog", f"{prose(15)}\n{notice.format(7)}")]
    article = [prose(30) for _ in range(4)]
    rows += [(200 + i, "news", "\n".join(article)) for i in range(300)]  # one article, copied often
    rows += [(600 + i, "news", "\n".join([*article[:3], prose(30)])) for i in range(20)]  # near copies
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id long, host string, text string")).collect()}
    assert [k for k, v in kept.items() if not v] == [100]
