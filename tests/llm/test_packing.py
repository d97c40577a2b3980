"""Packing: exact round trip of tokens, gapless places and few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from starloom.llm.packing import enumerate_patterns, fit_counts, pack_documents, pack_lengths


@pytest.mark.parametrize("mean", [3.0, 5.0, 6.5, 7.5])
def test_few_sequences(mean):
    drawn = np.exp(np.random.default_rng(3).normal(mean, 1, 5000)).astype(int)
    lengths = np.clip(drawn, 1, 2048)
    sequence, offset = pack_lengths(lengths, 2048)
    assert np.bincount(sequence, lengths).max() <= 2048
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    first = np.r_[True, np.diff(sequence[order]) > 0]
    assert (offset[order][first] == 0).all()
    assert (offset[order][~first] == ends[:-1][~first[1:]]).all()
    least = max(lengths.sum() / 2048, (lengths > 1024).sum())
    assert sequence.max() + 1 <= 1.01 * least + 2


def test_no_pieces_and_full_pieces():
    assert len(pack_lengths(np.zeros(0, np.int64), 16)[0]) == 0
    sequence, offset = pack_lengths(np.array([16, 16, 1]), 16)
    assert len(set(sequence)) == 3 and not offset.any()


def test_fit_finds_an_exact_mixture():
    patterns = enumerate_patterns(12)
    assert (patterns.T @ np.arange(1, 13) == 12).all()
    used = np.zeros(patterns.shape[1])
    used[[2, 5, 9]] = 40, 7, 12
    x = fit_counts(patterns, patterns @ used)
    assert x.min() >= 0 and np.allclose(patterns @ x, patterns @ used)


def test_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " ", "one", " two  three\n\n four ", "don't stop", "é ß   日本 \U0001f600", "a b " * 90, "word " * 64, "one", "<|endoftext|> x", "a <|endoftext|><|endoftext|>  b<|endoftext", "long " * 100_000]
    rows = [(i, t, "extra", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, length int")
    got = pack_documents(docs, length=64).collect()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    pieces = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id].append(r)
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert r.ids_crc32 == zlib.crc32(part)
    for i, whole in enumerate(ids):
        assert sum(r.length for r in pieces[i]) == len(whole)
        assert all(r.length == 64 for r in pieces[i][1:])
        assert len(pieces[i]) == -(-len(whole) // 64)
    assert pack_documents(docs.limit(0)).count() == 0
