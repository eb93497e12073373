"""Byte-level BPE as a monoid: a text's tokens are those of its halves, mended where they meet.

Halves are encoded recursively. Where two meet, a window over the joint is encoded again. It
grows token by token until it begins and ends where a visible ASCII character is followed by ASCII
white space: the split pattern ends a match there whatever stands further on, so tokens outside
the window can't depend on the other half. Text without any such place is encoded again whole.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column

from millrace.session import arrow_udf

#: Splits text before merging: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded, and tokens decoded, without cutting them into halves.
LEAF = 1024


class TreeEncoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file, without special tokens."""

    def __init__(self, ranks_file: str, leaf: int = LEAF):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.codec = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf = leaf
        self.ends_visible = {i for token, i in ranks.items() if 0x20 < token[-1] < 0x7F}
        self.starts_blank = {i for token, i in ranks.items() if token[0] in b" \t\n\r"}

    def encode(self, text: str) -> list[int]:
        """The text's token ids, the same as if it were encoded in one go."""
        if len(text) <= self.leaf:
            return self.codec.encode_ordinary(text)
        half = len(text) // 2
        return self.join(self.encode(text[:half]), self.encode(text[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of two neighbouring texts taken as one text."""
        begin, end = len(left), min(1, len(right))
        while begin > 0 and not self._settled(left, begin):
            begin -= 1
        while end < len(right) and not self._settled(right, end):
            end += 1
        window = self.codec.decode_bytes(left[begin:] + right[:end]).decode()
        return left[:begin] + self.codec.encode_ordinary(window) + right[end:]

    def _settled(self, tokens: list[int], at: int) -> bool:
        """Whether the tokens before and from ``at`` are independent of each other."""
        return at < len(tokens) and tokens[at] in self.starts_blank and tokens[at - 1] in self.ends_visible

    def decode(self, tokens: list[int]) -> bytes:
        """The bytes of the tokens, joined up the tree."""
        if len(tokens) <= self.leaf:
            return self.codec.decode_bytes(tokens)
        half = len(tokens) // 2
        return self.decode(tokens[:half]) + self.decode(tokens[half:])


@lru_cache(maxsize=2)
def tree_encoder(ranks_file: str) -> TreeEncoder:
    """One encoder for each Python worker and file."""
    return TreeEncoder(ranks_file)


def encode(text: str | Column, ranks_file: str) -> Column:
    """The token ids of a text column as an array; a null text has none, like an empty one."""

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = tree_encoder(ranks_file)
        found = [np.array(encoder.encode(t.as_py() or ""), np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return ids(text)


def decode(ids: str | Column, ranks_file: str) -> Column:
    """The bytes that an array of token ids stands for; null for null."""

    @arrow_udf("binary")
    def data(tokens: pa.Array) -> pa.Array:
        encoder, ids = tree_encoder(ranks_file), tokens.flatten().to_numpy()
        counts = pc.list_value_length(tokens).to_pylist()
        found, at = [], 0
        for n in counts:
            found.append(None if n is None else encoder.decode(ids[at : at + n].tolist()))
            at += n or 0
        return pa.array(found, pa.binary())

    return data(ids)
