"""The stages one after the other over small test data."""

from __future__ import annotations

import corpus_pipeline


def test_one_of_many_copies_stays(spark):
    texts = ["a b c\nd e f\ng h i\nj k l\n\n\n\nm n o\np q r", "one line of words", "two words", "x\ny"]
    rows = [(i * 100 + copy, t, len(t)) for i, t in enumerate(texts) for copy in range(20)] + [(900, "", 0), (901, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    cut = corpus_pipeline.materialize(corpus_pipeline.drop_repeated_lines(spark, docs, ""), "cut")
    assert {r.doc_id for r in cut.where("doc_id not between 100 and 299").collect()} == {0, 300, 900, 901}
    kept = corpus_pipeline.drop_near_copies(spark, cut, "").collect()
    assert {r.doc_id: r.text for r in kept} == {0: texts[0], 100: texts[1], 200: texts[2], 300: texts[3], 900: "", 901: None}
