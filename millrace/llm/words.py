"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a maximal run of bytes other than ASCII white space (space, tab, line breaks), which
is also what ``bytes.split()`` returns, unless the caller names other bytes that end a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: What ends a word of ASCII letters, digits and anything beyond ASCII; and one without digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = U64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a column of texts: bytes of all texts, and for each word where it lies."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def position(self) -> np.ndarray:
        """Each word's position in its own text, from 0."""
        return np.arange(len(self.text)) - self.first[self.text]


def slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Cuts a column into runs of rows holding about ``max_bytes`` each (one row at least)."""
    lengths = np.asarray(pc.binary_length(texts).fill_null(0))
    begin = size = 0
    for i, n in enumerate(lengths):
        if i > begin and size + n > max_bytes:
            yield begin, i
            begin, size = i, 0
        size += int(n)
    if begin < len(lengths):
        yield begin, len(lengths)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, breaks: np.ndarray = _IS_SPACE, lower: bool = False) -> Words:
    """Locates the words of every text in the column; ``lower`` turns A to Z into a to z first."""
    data, offsets = utf8_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(breaks[data], out=inside[:-1])
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    joints = offsets[1:-1]
    joints = joints[joints < len(data)]
    starts[joints] = inside[joints]  # a text's first byte starts a word even right after another text
    start = np.flatnonzero(starts)
    last = inside[:-1] & ~inside[1:]
    before = joints[joints > 0] - 1
    last[before] = inside[before]
    end = np.flatnonzero(last) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    first = np.searchsorted(start, offsets[:-1])
    return Words(data, start, end, text, first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    length = words.end - words.start
    begin = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(begin, length)
    powers = np.cumprod(np.full(int(length.max()), _STEP | U64(1)))
    letters = _BYTE_CODES[words.data[place + np.repeat(words.start, length)]]
    return mix(np.add.reduceat(letters * powers[place], begin) + length.astype(np.uint64))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= _STEP | U64(1)
        total += hashes[k : k + n]
    return mix(total)
