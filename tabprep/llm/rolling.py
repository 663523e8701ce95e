"""Hashes of runs of tokens, and anchors that equal windows have in common.

A token is a byte or the hash of a word. Everything here works on NumPy arrays
that hold the tokens of many documents one after another; ``bounds`` (one more
entry than documents) says where each document starts and ends.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C13
POSITION_BITS = 24
#: Texts are handled in blocks of about so many bytes, which keeps their arrays in the processor's cache.
BLOCK_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    out = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RunHasher:
    """Hash of any run of tokens in constant time, from one running sum."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(int(len(values) + 1).bit_length(), 16)
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, n: int) -> np.ndarray:
        """Hashes of all runs of n tokens, by first token."""
        count = max(len(self.sums) - n, 0)
        return mix((self.sums[n:] - self.sums[:count]) * self.inverse[:count])


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES):
    """Yields (index of the first document, bytes, bounds) for stretches of a string column.

    A null text counts as empty. A document is never split, so a block is
    larger than ``block_bytes`` only where one text is.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(at, at[first] + block_bytes, "right")) - 1, first + 1)
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def word_spans(data: np.ndarray, bounds: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each document's words start in these lists."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~space[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    s, e = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return s, e, np.searchsorted(s, bounds)


class Anchors(NamedTuple):
    """Stretches of windows that share an anchor; positions count from the start of the block."""

    first: np.ndarray  # first token of the stretch's first window
    last: np.ndarray  # first token of its last window
    doc: np.ndarray
    at: np.ndarray  # first token of the anchor
    anchor: np.ndarray  # hash of the anchor
    content: np.ndarray  # hash of all tokens that the stretch's windows cover, and of the anchor's place in them


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours: running minima from both ends of aligned stretches."""
    n = len(x) - width + 1
    rows = -(-len(x) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(values: np.ndarray, bounds: np.ndarray, window: int, gram: int, hasher: RunHasher | None = None) -> Anchors:
    """Groups every window of ``window`` tokens by the least-hashed ``gram`` tokens inside it.

    The choice depends on the window's own tokens only (the first of equals
    wins), so equal windows have equal anchors at equal places, wherever they
    stand. Windows don't cross documents.
    """
    none = np.zeros(0, np.int64)
    if len(values) < window:
        return Anchors(none, none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    hasher = hasher or RunHasher(values)
    bits = np.uint64(max(POSITION_BITS, int(len(values)).bit_length()))
    grams = hasher.every(gram)
    keyed = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    least = _sliding_minimum(keyed, window - gram + 1)
    at = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    lengths = np.diff(bounds)
    fits = np.zeros(len(values) + 1, np.int32)
    whole = lengths >= window
    np.add.at(fits, bounds[:-1][whole], 1)
    np.add.at(fits, bounds[1:][whole] - window + 1, -1)
    valid = np.cumsum(fits)[: len(at)] > 0
    change = np.ones(len(at), bool)
    change[1:] = (at[1:] != at[:-1]) | (valid[1:] != valid[:-1])
    begin = np.flatnonzero(change)
    end = np.append(begin[1:], len(at)) - 1
    keep = valid[begin]
    begin, end = begin[keep], end[keep]
    at = at[begin]
    doc = np.searchsorted(bounds, begin, "right") - 1
    content = mix(hasher(begin, end + window) + (at - begin).astype(np.uint64))
    return Anchors(begin, end, doc, at, grams[at], content)
