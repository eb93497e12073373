"""Packs tokenised documents into training sequences of a fixed length with little padding.

Documents are cut into pieces of one sequence length; the pieces left over are packed by
first-fit decreasing, with a tournament tree over the free space of all open sequences. Groups of
documents, dealt at random by a hash, are packed independently, so no task sees the whole corpus.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType
from tokenizers import Tokenizer

from millrace.llm.bpe import SPLIT_PATTERN
from millrace.session import ship_package

#: Encoded words remembered by a Python worker.
REMEMBERED = 600_000
#: Characters of text whose pieces one task packs at once, on average.
GROUP_CHARS = 64 << 20
PIECES = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"


def byte_ranks(model: dict) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE model as ranks of byte strings.

    Such files write bytes as letters: visible ones as themselves, the others from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    value = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    joined = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if joined != sorted(joined):
        raise ValueError("the ids of this vocabulary don't follow its merges")
    return {bytes(value[c] for c in token): i for token, i in model["vocab"].items() if all(c in value for c in token)}


class WordEncoder:
    """Encodes texts as a byte-level BPE file of the tokenizers library does, remembering the tokens of
    words seen before.

    The split pattern always ends a match where a space follows another character, so the stretches
    between such places are encoded independently. Texts with runs of spaces or a space at the end
    are encoded whole, and those that hold one of the file's special tokens by the library itself.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            stored = json.load(file)
        self.special = [token["content"] for token in stored["added_tokens"]]
        ranks = byte_ranks({"vocab": {t: i for t, i in stored["model"]["vocab"].items() if t not in self.special}, "merges": stored["model"]["merges"]})
        self.codec = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        if any(token in text for token in self.special):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if "  " in text or text.endswith(" "):
            return array("I", self.codec.encode_ordinary(text)).tobytes()
        first, *rest = text.split(" ")
        known, parts = self.known, []
        if len(known) > REMEMBERED:
            known.clear()
        for word in [first, *[" " + w for w in rest]]:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = array("I", self.codec.encode_ordinary(word)).tobytes()
            parts.append(ids)
        return b"".join(parts)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each Python worker and file, so that its memory serves many tasks."""
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, sequence_tokens: int = 1024) -> DataFrame:
    """Tokenises every whole text, appends ``end_id`` and cuts it into pieces of a sequence at most.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers, as memory-mapped training
    files hold them). A null or empty text has the end token only. Other columns are ignored.
    """
    end, step = np.array([end_id], "<u4").tobytes(), 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows: list[tuple] = []
                part = batch.slice(at, 500)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encoder.encode(text or "") + end
                    rows += [(doc, i // 4, min(step, len(ids) - i) // 4, len(ids) // 4, ids[i : i + step]) for i in range(0, len(ids), step)]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def first_fit(lengths: Iterable[int], capacity: int) -> tuple[list[int], list[int]]:
    """Puts each length into the first bin with room; returns each one's bin and its offset there.

    A tournament tree keeps the largest free space below every node, so that the first bin with
    room is found by walking down from the root. Lengths are taken in the given order.
    """
    lengths = list(lengths)
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for n in lengths:
        node = 1
        while node < leaves:
            node = 2 * node if free[2 * node] >= n else 2 * node + 1
        bins.append(node - leaves)
        offsets.append(capacity - free[node])
        free[node] -= n
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def group_count(docs: DataFrame, group_chars: int = GROUP_CHARS) -> int:
    """Groups in which to pack the texts of ``docs``: as many as shuffle partitions, and more for so much
    text that a group would have over ``group_chars`` characters on average."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-chars // group_chars))


def pack(pieces: DataFrame, sequence_tokens: int = 1024, groups: int | None = None) -> DataFrame:
    """Assigns every piece a ``sequence_id`` and its ``offset`` in that sequence, without gaps.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``sequence_tokens``); its other
    columns are kept, but for old ones named ``sequence_id`` or ``offset``. Pieces are dealt to
    ``groups`` groups by a hash of their numbers and texts, so that documents without an id spread too.
    A group is packed by one task: ``group_count`` gives a number that fits the documents, which is that
    of shuffle partitions unless given. The order of rows doesn't matter.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    groups = groups or int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mark = "_group"
    while mark in kept:
        mark += "_"
    told = [f.name for f in pieces.select(*kept).schema if isinstance(f.dataType, (IntegralType, StringType, BinaryType))]
    dealt = pieces.select(*kept, F.pmod(F.xxhash64(*told), F.lit(groups)).alias(mark))
    kind = pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, group: pa.Table) -> pa.Table:
        order = group.select(["length", "doc_id", "start"]).to_pandas()
        order = order.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        bins, offsets = first_fit(order["length"].tolist(), sequence_tokens)
        placed = group.take(pa.array(order.index.to_numpy())).drop_columns([mark])
        ids = np.array(bins, np.int64) * groups + key[0].as_py()
        return placed.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets, pa.int64()))

    ship_package(pieces.sparkSession)
    return dealt.groupBy(mark).applyInArrow(place, kind)
