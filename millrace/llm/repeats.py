"""Finds runs of words that repeat across documents, and removes all but the first document's copy.

Every word position begins a suffix of its document. Suffixes are split into groups by prefixes of
growing length, and a group goes on only while it holds more than one document:

1. Of the suffixes inside a run of ``n`` words, the one whose short prefix has the smallest hash
   stands for the run, so equal runs have equal representatives. Documents that share none of
   their representatives with others hold no repeat and drop out here.
2. The runs around shared representatives are grouped by their whole prefix of ``n`` words. Each
   group is a node of the suffix tree at depth ``n``, and the smallest doc_id below it keeps the text.

Groups are dealt to tasks by hash in memory-sized shares. A task first settles what its own
documents have in common and sends one document for each prefix, so that a passage found in a third
of the corpus reaches its group a few times only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import Words, find_words, run_hashes, slices, word_hashes
from millrace.session import arrow_udf, ship_package, staged

#: Words of the short prefix, and bytes of text that are hashed at once.
SHORT_PREFIX = 5
SLICE_BYTES = 8 << 20
#: Documents without an id come after all others, in order of their rows.
NO_ID = 2**63 - 2**48
FOUND = "row BIGINT, positions BINARY"
_SHARES = "share INT, settled BOOLEAN, rows BINARY, docs BINARY, counts BINARY, positions BINARY, hashes BINARY"


class Prefixes(NamedTuple):
    """Prefixes of one slice of documents: for each its row, document's id, word position and hash."""

    row: np.ndarray
    doc: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    home: np.ndarray


def representatives(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every run of ``n`` words inside one text: its first word, and its representative's word
    and hash. The leftmost smallest hash counts, so equal runs choose alike."""
    size = min(SHORT_PREFIX, n)
    hashes = word_hashes(words)
    runs = len(hashes) - n + 1
    if runs <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    short = run_hashes(hashes, size)
    least, where = short[:runs].copy(), np.zeros(runs, np.int64)
    for k in range(1, n - size + 1):
        other = short[k : k + runs]
        less = other < least
        np.copyto(least, other, where=less)
        where[less] = k
    begin = np.flatnonzero(words.text[:runs] == words.text[n - 1 :])
    return begin, (begin + where[begin]), least[begin]


def _pack(values: np.ndarray) -> bytes:
    """Bytes of an integer array, all first bytes first, so that small numbers compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _runs(doc: np.ndarray) -> np.ndarray:
    """Where the value changes in an array, its beginning included."""
    return np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.zeros(0, np.int64)


def _owners(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each prefix, the smallest document with the same hash, and whether there are others."""
    order = np.lexsort((doc, hashes))
    ordered, docs = hashes[order], doc[order]
    begin = _runs(ordered)
    length = np.diff(np.append(begin, len(ordered)))
    owner, shared = np.empty_like(doc), np.empty(len(doc), bool)
    owner[order] = np.repeat(docs[begin], length)
    shared[order] = np.repeat(docs[begin] != docs[begin + length - 1], length)
    return owner, shared


def _rows(share: np.ndarray, found: Prefixes, settled: bool) -> Iterator[dict]:
    """Packs prefixes by share; inside, they lie by row and position."""
    order = np.argsort(share, kind="stable")
    share = share[order]
    borders = np.append(_runs(share), len(share))
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        at = order[a:b]
        row = found.row[at]
        begin = _runs(row)
        yield {
            "share": int(share[a]),
            "settled": settled,
            "rows": _pack(np.diff(row[begin], prepend=np.int64(0))),
            "docs": _pack(np.diff(found.doc[at][begin], prepend=np.int64(0))),
            "counts": _pack(np.diff(np.append(begin, len(row))).astype(np.uint32)),
            "positions": _pack(np.diff(found.position[at].astype(np.int32), prepend=np.int32(0))),
            "hashes": b"" if settled else _pack(found.hash[at]),
        }


def _group(find: Callable[[pa.RecordBatch], Iterator[Prefixes]], docs: DataFrame, shares: int, smaller_only: bool) -> DataFrame:
    """Positions of the prefixes that ``find`` gives and that other documents have too.

    With ``smaller_only``, just those that a document with a smaller id has. Returns the positions
    of each row of ``docs`` (by its column ``row``) and share that has some.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("share", pa.int32()), ("settled", pa.bool_()), *((c, pa.binary()) for c in ("rows", "docs", "counts", "positions", "hashes"))])
        for batch in batches:
            for found in find(batch):
                owner, shared = _owners(found.doc, found.hash)
                share = (found.home % np.uint64(shares)).astype(np.int32)
                own = owner == found.doc
                known = ~own if smaller_only else shared
                for use, settled in ((own, False), (known, True)):
                    if use.any():
                        part = Prefixes(*(x[use] for x in found))
                        yield pa.RecordBatch.from_pylist(list(_rows(share[use], part, settled)), schema)

    def settle(group: pa.Table) -> pa.Table:
        rows, docs, positions, hashes, settled = [], [], [], [], []
        for row in group.to_pylist():
            counts = _unpack(row["counts"], np.uint32)
            rows.append(np.repeat(np.cumsum(_unpack(row["rows"], np.int64)), counts))
            docs.append(np.repeat(np.cumsum(_unpack(row["docs"], np.int64)), counts))
            positions.append(np.cumsum(_unpack(row["positions"], np.int32), dtype=np.int32))
            (settled if row["settled"] else hashes).append((len(docs) - 1, row["hashes"]))
        repeated = [(rows[i], positions[i]) for i, _ in settled]
        if hashes:
            row, doc, position = (np.concatenate([x[i] for i, _ in hashes]) for x in (rows, docs, positions))
            owner, shared = _owners(doc, np.concatenate([_unpack(h, np.uint64) for _, h in hashes]))
            use = owner != doc if smaller_only else shared
            repeated.append((row[use], position[use]))
        row, position = (np.concatenate(x) for x in zip(*repeated, strict=True))
        order = np.argsort(row, kind="stable")
        row, position = row[order], position[order]
        borders = np.append(_runs(row), len(row))
        parts = [position[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)]
        return pa.table({"row": pa.array(row[borders[:-1]]), "positions": pa.array(parts, pa.binary())})

    ship_package(docs.sparkSession)
    return docs.mapInArrow(send, _SHARES).groupBy("share").applyInArrow(settle, FOUND)


def _gathered(found: DataFrame) -> DataFrame:
    """All positions of a text in one row."""
    return found.groupBy("row").agg(F.collect_list("positions").alias("positions"))


def _members(positions: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(positions or []), np.int32)


def repeated_runs(docs: DataFrame, n: int = 13, share_chars: int = 16 << 20) -> DataFrame:
    """Runs of ``n`` words that a document with a smaller doc_id has too.

    ``docs`` needs ``row``, different for each row and the same whenever it is read, ``doc_id``, not null,
    and ``text``. Returns ``row`` and ``positions``: an array of binaries, each holding 32-bit word positions
    at which such runs begin. Only texts with such runs have a row. ``share_chars`` is the text whose
    prefixes one task groups at once.
    """
    source = docs.select("row", "doc_id", "text")
    chars = source.agg(F.sum(F.length("text"))).first()[0] or 0
    shares = int(chars // share_chars) + 8

    def short(batch: pa.RecordBatch) -> Iterator[Prefixes]:
        rows, ids, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
        for a, b in slices(texts, SLICE_BYTES):
            words = find_words(texts.slice(a, b - a))
            _, chosen, hashes = representatives(words, n)
            first = _runs(chosen)
            chosen, hashes = chosen[first], hashes[first]
            text = a + words.text[chosen]
            yield Prefixes(rows[text], ids[text], words.position()[chosen], hashes, hashes)

    def whole(batch: pa.RecordBatch) -> Iterator[Prefixes]:
        rows, ids, texts, shared = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2), batch.column(3).to_pylist()
        texts = pa.array([zstandard.decompress(t) for t in texts.to_pylist()], pa.binary()).cast(pa.string())
        for a, b in slices(texts, SLICE_BYTES):
            words = find_words(texts.slice(a, b - a))
            begin, chosen, home = representatives(words, n)
            flag = np.zeros(len(words.start) + 1, bool)
            size = np.diff(np.append(words.first, len(words.start)))
            for i in range(a, b):
                members = _members(shared[i])
                flag[words.first[i - a] + members[members < size[i - a]]] = True
            use = flag[chosen]
            begin, home = begin[use], home[use]
            text = a + words.text[begin]
            yield Prefixes(rows[text], ids[text], words.position()[begin], run_hashes(word_hashes(words), n)[begin], home)

    candidates = _gathered(_group(short, source, shares, smaller_only=False))
    return _gathered(_group(whole, _joined(source, candidates, "inner"), shares, smaller_only=True))


def _compressed(text: str) -> Column:
    """A text column packed tightly for a shuffle; null becomes empty."""

    @arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=1).compress
        return pa.array([pack(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    return packed(text)


def _joined(source: DataFrame, found: DataFrame, how: str, others: Sequence[str] = ()) -> DataFrame:
    """Compressed texts and other columns, with the positions found for them."""
    packed = source.select("row", "doc_id", _compressed("text").alias("text"), *others)
    return packed.join(found.withColumnRenamed("positions", "_found"), "row", how).select("row", "doc_id", "text", "_found", *others)


def _cut(text: bytes, positions: list[bytes] | None, n: int) -> tuple[bytes, int, int]:
    """The text without its repeated runs, its number of words, and how many of them went."""
    if not positions:
        return text, len(text.split()), 0
    words = re.findall(rb"\S+\s*", text)
    begin = _members(positions)
    begin = begin[begin <= len(words) - n]
    keep = np.ones(len(words), bool)
    for k in range(n):
        keep[begin + k] = False
    return b"".join(compress(words, keep.tolist())), len(words), int((~keep).sum())


def remove_repeats(docs: DataFrame, n: int = 13) -> DataFrame:
    """Removes every word in a run of ``n`` words that a document with a smaller doc_id has too.

    Runs are judged on the given texts, not on what is left of them. Returns the columns of ``docs``
    with the shorter ``text``, and ``n_words`` and ``n_removed`` (in place of columns of those names).
    A removed word takes the white space after it along. A null text has no words and becomes empty;
    a text of fewer than ``n`` words stays. Rows that share a doc_id keep what they have in common.
    Rows without one come last and count as different documents. Texts are written to the shared
    scratch folder first, so that every row keeps its number.
    """
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    @arrow_udf("struct<text string, n_words bigint, n_removed bigint>")
    def shortened(texts: pa.Array, positions: pa.Array) -> pa.Array:
        rows = (_cut(zstandard.decompress(t), p, n) for t, p in zip(texts.to_pylist(), positions.to_pylist(), strict=True))
        columns = [list(c) for c in zip(*rows, strict=True)] or [[], [], []]
        columns = [pa.array(columns[0], pa.binary()).cast(pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])]
        return pa.StructArray.from_arrays(columns, fields=list(kind))

    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    # As fields of one column, the caller's columns can't clash with those of the join.
    row = F.monotonically_increasing_id()
    kept = F.struct("doc_id", *others).alias("others")
    keyed = staged(docs.select(row.alias("row"), "doc_id", "text", kept), "texts_with_repeats")
    keyed = keyed.withColumn("doc_id", F.coalesce("doc_id", F.col("row") + NO_ID))
    result = _joined(keyed, repeated_runs(keyed, n), "left", ["others"]).withColumn("_result", shortened("text", "_found"))
    columns = {c: F.col("others")[c] for c in ("doc_id", *others)} | {"text": F.col("_result.text")}
    return result.select(*[columns[c].alias(c) for c in docs.columns if c in columns], "_result.n_words", "_result.n_removed")
