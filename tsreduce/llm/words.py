"""Words of many texts at once, as 64-bit codes computed with NumPy over the UTF-8 bytes.

Separators are single ASCII characters, so words can be cut on bytes.  Equal
words (after lower-casing A-Z where asked) have equal codes on every machine;
different words share a code with a chance of about 2**-64 for each pair.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: All of ASCII but digits and lower-case letters (upper case is lowered first).
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


class Words(NamedTuple):
    codes: np.ndarray   # uint64, all words of all texts in order
    bounds: np.ndarray  # words of text i: codes[bounds[i]:bounds[i + 1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=1)
def _factors(size: int) -> np.ndarray:
    """An odd factor for each place in a word, as if drawn at random."""
    return mix(np.arange(1, size + 1, dtype=np.uint64) * _U(_BASE)) | _U(1)


@lru_cache(maxsize=4)
def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: whether it belongs to a word, and its value in a code."""
    values = np.arange(256)
    values[ord("A"):ord("Z") + 1] += 32
    inside = ~np.isin(values, np.frombuffer(separators, np.uint8))
    return inside, mix(values.astype(np.uint64) + _U(1))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of ``texts`` and where each begins and the last ends."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_codes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Codes of the words of each text, with A-Z lower-cased; ``texts`` has no nulls."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside, values = _tables(separators)
    word = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.empty_like(word), np.empty_like(word)
    before[0], before[1:] = False, word[:-1]
    after[-1], after[:-1] = False, word[1:]
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    letters = data[word]
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    factors = _factors(1 << max(10, int(lengths.max(initial=0)).bit_length()))
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(values[letters] * factors[place], out=sums[1:])
    codes = mix(sums[first + lengths] - sums[first] + lengths.astype(np.uint64))
    return Words(codes, np.searchsorted(starts, offsets))


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the words of each text."""
    total = np.zeros(len(values) + 1, dtype=np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
