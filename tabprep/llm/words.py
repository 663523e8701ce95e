"""Words of whole texts as hashes, for operators that count, compare or look up words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tabprep.llm.rolling import RunHasher, byte_values, word_spans

#: Bytes with A to Z as small letters.
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32


def gaps(*kept: str) -> np.ndarray:
    """Which bytes end a word when words have the bytes in ``kept`` and all characters beyond ASCII."""
    out = np.ones(256, bool)
    out[128:] = False
    out[list("".join(kept).encode())] = False
    return out


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"
NO_LETTER = gaps(CAPITALS, CAPITALS.lower())
NO_LETTER_OR_DIGIT = gaps(CAPITALS, CAPITALS.lower(), DIGITS)
#: ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    hashes: np.ndarray
    start: np.ndarray  # first byte of each word
    end: np.ndarray
    first: np.ndarray  # where each text's words start in these lists; one entry more than texts

    @property
    def text(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray) -> Words:
    """Words of a block of texts, the same for capital and small letters of A to Z."""
    start, end, first = word_spans(data, bounds, gap)
    return Words(RunHasher(byte_values(SMALL[data]))(start, end), start, end, first)
