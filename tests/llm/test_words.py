"""Word codes against Python's own splitting."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.words import joined, words

TEXTS = st.lists(st.none() | st.text(alphabet="ab Zé\t\n\x0b \x1f", max_size=12), max_size=8)


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.booleans(), st.sampled_from([1, 7, 1000]))
def test_words_equal_split(texts, lower, slice_bytes):
    want = [[w.lower() if lower else w for w in (t or "").encode().split()] for t in texts]
    got, codes = [], {}
    for part in words(pa.array(texts, pa.string()), lower, slice_bytes):
        assert part.first == len(got)
        spelled = [bytes(part.data[a:b]) for a, b in zip(part.starts, part.ends)]
        got += [spelled[a:b] for a, b in zip(part.offsets, part.offsets[1:])]
        for word, code in zip(spelled, part.codes.tolist()):
            assert codes.setdefault(word, code) == code
    assert got == want
    assert len(set(codes.values())) == len(codes)


def test_codes_do_not_depend_on_position():
    text = "x" * 70_000 + " tail " + "y " * 70_000 + "tail"
    (part,) = words(pa.array([text]))
    assert part.codes[1] == part.codes[-1] != part.codes[0]


def test_joined_codes_depend_on_order():
    (part,) = words(pa.array(["a b a b b a"]))
    pairs = joined(part.codes, 2).tolist()
    assert pairs[0] == pairs[2] and len(set(pairs)) == 3
    assert len(joined(part.codes, 7)) == 0
