"""Context-triggered piecewise hashes: fingerprints that stay alike where texts do.

A rolling hash over seven bytes ends a chunk where its value hits the block size, so an edit moves only
the chunks it touches. Each chunk adds two characters to the signature. A fingerprint has the block
size, which follows from the text's length, and the signatures at that size and at its double. Two
fingerprints are compared by edit distance where they share a block size.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from millrace.llm.words import mix
from millrace.session import arrow_udf

WINDOW = 7
SMALLEST_BLOCK = 2
#: The block size is the smallest power of two of which a text holds at most so many. In repetitive
#: texts, where the hash hits always or never, a chunk has an eighth of a block at least and four at most.
BLOCKS = 64
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_PAIRS = [a + b for a in ALPHABET for b in ALPHABET]


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte, a hash of it and the six before it (zeros before the first)."""
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), data.astype(np.uint64)])
    total = np.zeros(len(data), np.uint64)
    for k in range(WINDOW):
        total = (total << np.uint64(8)) | padded[k : k + len(data)]
    return mix(total + np.uint64(1))


def signature(data: bytes, hits: np.ndarray, block: int) -> str:
    """Two characters for each chunk; ``hits`` are the places where a chunk may end."""
    places, out, begin = hits.tolist(), [], 0
    at = 0
    while begin < len(data):
        at = bisect_left(places, begin + max(1, block // 8), at)
        end = min(places[at] if at < len(places) else len(data), begin + 4 * block, len(data))
        out.append(_PAIRS[zlib.crc32(data[begin:end]) & 4095])
        begin = end
    return "".join(out)


def fingerprint_text(data: bytes) -> str:
    """``block:signature:signature at the double block``; an empty text has empty signatures."""
    block = SMALLEST_BLOCK
    while len(data) > BLOCKS * block:
        block *= 2
    hashes = rolling_hashes(np.frombuffer(data, np.uint8))
    once = np.flatnonzero((hashes & np.uint64(block - 1)) == 0)
    double = once[(hashes[once] & np.uint64(2 * block - 1)) == 0]
    return f"{block}:{signature(data, once + 1, block)}:{signature(data, double + 1, 2 * block)}"


def common_chunks(a: str, b: str) -> int:
    """Length of the longest common subsequence of two signatures, in chunks, with whole rows of
    the dynamic programme as the bits of an integer."""
    where: dict[str, int] = {}
    for i in range(0, len(a), 2):
        where[a[i : i + 2]] = where.get(a[i : i + 2], 0) | (1 << (i // 2))
    row = every = (1 << (len(a) // 2)) - 1
    for j in range(0, len(b), 2):
        hit = row & where.get(b[j : j + 2], 0)
        row = ((row + hit) | (row - hit)) & every
    return (every ^ row).bit_count()


def compare(a: str, b: str) -> float:
    """Likeness from 0 to 1: one minus the edit distance (chunks added or removed) over all chunks.

    Equal fingerprints have 1. Block sizes that differ by more than a factor of two have 0.
    """
    if a == b:
        return 1.0
    (size_a, one_a, two_a), (size_b, one_b, two_b) = a.split(":"), b.split(":")
    sizes = int(size_a), int(size_b)
    if sizes[0] == sizes[1]:
        pairs = [(one_a, one_b)]
    elif sizes[0] == 2 * sizes[1]:
        pairs = [(one_a, two_b)]
    elif sizes[1] == 2 * sizes[0]:
        pairs = [(two_a, one_b)]
    else:
        return 0.0
    return max((4 * common_chunks(x, y) / (len(x) + len(y)) if x and y else 0.0) for x, y in pairs)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a whole text column; a null text counts as empty."""

    @arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(t.as_py() or b"") for t in texts.cast(pa.binary())], pa.string())

    return fingerprints(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprint columns are, from 0 to 1; null if either is null."""

    @arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array([None if x is None or y is None else compare(x, y) for x, y in pairs], pa.float64())

    return compared(a, b)
