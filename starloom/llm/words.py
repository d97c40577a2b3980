"""Words of whole texts as arrays of 64-bit codes.

A word is a run of bytes other than space and the control characters 9 to
13, the characters ``bytes.split()`` splits on.  All functions work on Arrow
text columns with numpy, without a Python step per word.

A word's code is a polynomial of its bytes modulo 2**64, mixed once more.
Equal words have equal codes; two different words share one with a chance of
about 2**-64, so operators use codes as the identity of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_STEP = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_MOD = 1 << 64


def _powers(base: int) -> np.ndarray:
    steps = np.full(_STEP + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, _MOD))
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (a bijection)."""
    x = codes.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def joined(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of all runs of ``size`` consecutive codes, by first position."""
    n = max(0, len(codes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mixed(out + codes[i : i + n] * np.uint64(2 * i + 3))
    return out


class Words(NamedTuple):
    """Words of some consecutive texts of a column."""

    first: int  # position of the first text
    offsets: np.ndarray  # text i has words offsets[i] to offsets[i + 1]
    codes: np.ndarray  # one uint64 per word
    data: np.ndarray  # bytes of the texts
    starts: np.ndarray  # where words start and end in ``data``
    ends: np.ndarray


def _prefix_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of byte codes times powers of the base, over the bytes before each
    of the ascending positions ``at``."""
    out = np.empty(len(at), np.uint64)
    base, scale, done = 0, 1, 0
    for lo in range(0, len(data) + 1, _STEP):
        part = data[lo : lo + _STEP]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * _POWERS[: len(part)], out=sums[1:])
        end = int(np.searchsorted(at, lo + _STEP))
        out[done:end] = np.uint64(base) + np.uint64(scale) * sums[at[done:end] - lo]
        base = (base + scale * int(sums[-1])) % _MOD
        scale = scale * int(_POWERS[_STEP]) % _MOD
        done = end
    return out


def _shift_back(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Divide by the power of the base that belongs to each start."""
    block, within = np.divmod(starts, _STEP)
    steps = [1]
    for _ in range(int(block[-1]) if len(block) else 0):
        steps.append(steps[-1] * int(_INVERSES[_STEP]) % _MOD)
    return values * np.array(steps, np.uint64)[block] * _INVERSES[within]


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Codes of the byte spans ``data[start:end]``; both ends ascending."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        sums = _prefix_at(data, ends) - _prefix_at(data, starts)
        return mixed(_shift_back(sums, starts) + (ends - starts).astype(np.uint64))


def words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, slice_bytes: int = 4_000_000) -> Iterator[Words]:
    """Words of a text column, for some texts at a time: as many as have
    ``slice_bytes`` bytes, and one at least.  Null texts have no words.
    ``lower`` reads A-Z as a-z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, where, content = texts.buffers()
    bounds = np.frombuffer(where, np.int64)[texts.offset : texts.offset + n + 1]
    whole = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + slice_bytes, side="right")) - 1)
        hi = min(hi, n)
        data = whole[bounds[lo] : bounds[hi]]
        if lower:
            data = _LOWER[data]
        edges = bounds[lo : hi + 1] - bounds[lo]
        inside = ~_SPACE[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        before[edges] = False  # a text's first word starts with the text
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        after[edges] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        yield Words(lo, np.searchsorted(starts, edges), span_codes(data, starts, ends), data, starts, ends)
        lo = hi
