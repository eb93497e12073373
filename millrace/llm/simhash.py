"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked when few bits differ.

Links are found by a self-join of a binary trie. Two fingerprints that differ in at most k bits
agree on at least two of k + 2 blocks of bits, so for each pair of blocks the fingerprints are
rewritten with those blocks in front and grouped by them; below each group the trie is
traversed by pairs of nodes, which adds up differing bits and drops a pair once they exceed k.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.session import arrow_udf, scratch_path, ship_package

U64 = np.uint64
#: Node pairs handled at a time, and leaf pairs below which two nodes are compared leaf by leaf.
FRONTIER = 500_000
LEAF_PAIRS = 16


def shingle_fingerprint(text: bytes, shingle_words: int) -> int:
    """The majority bits of the XXH64 values (seed 42) of all shingles of ASCII-lower-cased words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle_words - 1 :] or [len(joined)]
    ones, count, digest = np.zeros(64, np.int64), len(last), xxhash.xxh64_intdigest
    for at in range(0, count, 65536):
        part = [digest(joined[a:b], 42) for a, b in zip(starts[at : at + 65536], last[at : at + 65536], strict=False)]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def simhash(text: str | Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a text column as a BIGINT with the same 64 bits; 0 for null or no words."""

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = (shingle_fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist())
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprints(text)


def block_orders(max_bits: int) -> list[list[tuple[int, int]]]:
    """For each pair of blocks: all blocks as (offset from the top bit, width), that pair first."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [[x, y, *(z for z in blocks if z not in (x, y))] for x, y in combinations(blocks, 2)]


def to_front(values: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """Rewrites 64-bit values with their blocks in the given order."""
    out = np.zeros_like(values)
    for offset, width in order:
        out = (out << U64(width)) | ((values >> U64(64 - offset - width)) & U64(2**width - 1))
    return out


def from_front(codes: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """Undoes ``to_front``."""
    out, place = np.zeros_like(codes), 64
    for offset, width in order:
        place -= width
        out |= ((codes >> U64(place)) & U64(2**width - 1)) << U64(64 - offset - width)
    return out


def trie_links(codes: np.ndarray, shared_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (indexes a, b) that connect all of the sorted distinct ``codes`` which agree on the
    first ``shared_bits`` and differ in at most ``max_bits``, directly or through each other.

    Neighbours in sorted order are linked first. A node pair whose leaves all hang together
    already can add nothing, so a large group of near copies isn't compared pair by pair.
    """
    near = np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits
    chain = np.flatnonzero(near)
    links = [(chain, chain + 1)]
    hang = np.concatenate([[0], np.cumsum(~near)])
    prefix = codes >> U64(64 - shared_bits)
    low = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
    high = np.append(low[1:], len(codes))
    stack = [(64 - shared_bits, low, high, low, high, np.zeros(len(low), np.int64))]
    while stack:
        bit, a0, a1, b0, b1, differing = stack.pop()
        use = (a1 > a0) & (b1 > b0) & (differing <= max_bits)
        use &= (a1 - a0 > 1) | (a0 != b0)
        a0, a1, b0, b1, differing = (x[use] for x in (a0, a1, b0, b1, differing))
        same = (hang[a0] == hang[a1 - 1]) & (hang[b0] == hang[b1 - 1]) & (hang[a0] == hang[b0])
        a0, a1, b0, b1, differing = (x[~same] for x in (a0, a1, b0, b1, differing))
        few = (a1 - a0) * (b1 - b0) <= LEAF_PAIRS if bit else np.ones(len(a0), bool)
        if few.any():
            links.append(_near_leaves(codes, a0[few], a1[few], b0[few], b1[few], max_bits))
        a0, a1, b0, b1, differing = (x[~few] for x in (a0, a1, b0, b1, differing))
        if not len(a0):
            continue
        bit -= 1
        a, b = (_split(codes, lo, hi, bit) for lo, hi in ((a0, a1), (b0, b1)))
        other = a0 != b0  # a node paired with itself has one mixed pair of children, not two
        pairs = [
            (a0, a, b0, b, differing),
            (a, a1, b, b1, differing),
            (a0, a, b, b1, differing + 1),
            (a[other], a1[other], b0[other], b[other], differing[other] + 1),
        ]
        joined = [np.concatenate(x) for x in zip(*pairs, strict=True)]
        for at in range(0, len(joined[0]), FRONTIER):
            stack.append((bit, *(x[at : at + FRONTIER] for x in joined)))
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def _split(codes: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where the leaves of each node (``low`` to ``high``) turn from 0 to 1 at the given bit."""
    border = ((codes[low] >> U64(bit)) | U64(1)) << U64(bit)
    return np.clip(np.searchsorted(codes, border), low, high)


def _near_leaves(codes, a0, a1, b0, b1, max_bits) -> tuple[np.ndarray, np.ndarray]:
    width = b1 - b0
    count = (a1 - a0) * width
    pair = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    a, b = a0[pair] + nth // width[pair], b0[pair] + nth % width[pair]
    good = (a != b) & (np.bitwise_count(codes[a] ^ codes[b]) <= max_bits)
    return a[good], b[good]


def spanning_links(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the smallest item that the links (a, b) connect it with."""
    label = np.arange(count)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def near_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between the distinct values of a one-column BIGINT table of fingerprints.

    They connect everything that differs in at most ``max_bits`` bits, directly or through
    others; there are fewer links than fingerprints for each pair of blocks.
    """
    orders = block_orders(max_bits)
    shared = [order[0][1] + order[1][1] for order in orders]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            for k, order in enumerate(orders):
                codes = to_front(values, order)
                first = (codes >> U64(64 - shared[k])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), k, np.int8)), pa.array(first), pa.array(codes.view(np.int64))], ["blocks", "first", "code"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, codes in whole_groups(batches):
            a, b = trie_links(codes, shared[k], max_bits)
            label = spanning_links(len(codes), a, b)
            linked = np.flatnonzero(label != np.arange(len(label)))
            values = from_front(codes, orders[k]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[label[linked]])], ["a", "b"])

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        """Sorted codes of one pair of blocks at a time, never cutting a group of equal first blocks."""
        k, last, parts = -1, None, []
        for batch in batches:
            blocks, codes = np.asarray(batch.column(0)), np.asarray(batch.column(1)).view(np.uint64)
            for now in np.unique(blocks).tolist():
                part = codes[blocks == now]
                first = part >> U64(64 - shared[now])
                if parts and (now, first[0]) != (k, last):
                    yield k, np.sort(np.concatenate(parts))
                    parts = []
                k, last = now, first[-1]
                whole = len(part) - int((first == last).sum())
                if whole:
                    yield k, np.sort(np.concatenate([*parts, part[:whole]]))
                    parts = []
                parts.append(part[whole:])
        if parts:
            yield k, np.sort(np.concatenate(parts))

    ship_package(fingerprints.sparkSession)
    return (
        fingerprints.mapInArrow(spread, "blocks TINYINT, first BIGINT, code BIGINT")
        .repartition("blocks", "first")
        .select("blocks", "code")
        .sortWithinPartitions("blocks", "code")
        .mapInArrow(join, "a BIGINT, b BIGINT")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each row's fingerprint and the smallest doc_id among all near-duplicates that links reach.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``fingerprint`` (BIGINT) and ``component_id``, a row for each input row. Texts that are null or
    without words have fingerprint 0 and are linked like any other. A component whose doc_ids are
    all null has a null ``component_id``.
    """
    path = scratch_path(spark, "simhash")
    docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")).write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(spark, near_links(distinct.select("fingerprint"), max_bits))
    root = F.coalesce("component", "fingerprint")
    placed = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", root.alias("root"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = placed.join(least, "root").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
