"""Approximate nearest neighbours by several shifted Hilbert curves.

Each curve orders all vectors by a projection of theirs, cut into blocks of neighbouring keys. A
query is compared with the blocks around its own on every curve, and the nearest of all windows are
merged. How far a window reaches is measured: the true neighbours of some queries, found by one pass
over all vectors, tell how many blocks away they lie. Clustered vectors need few blocks; vectors
without any structure need most of the table, since no order can bring their neighbours together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.session import ship_package

CURVES, AXES, KEY_BITS = 3, 8, 56
#: Vectors that curves and blocks are fitted on, and queries whose windows are measured.
SAMPLE, PROBES = 10_000, 100
#: Share of the probes' true neighbours that their windows must hold.
REACHED = 0.96
#: Vectors in one task's comparison, and queries compared with them at a time.
CELL_ROWS, QUERY_ROWS = 4096, 64
CANDIDATE, QUERY = 0, 1
ROWS = "cell BIGINT, kind INT, vec_id BIGINT, query STRING, vector BINARY"
FOUND = "query STRING, score DOUBLE, vec_id BIGINT"
NEAR_PROBES = "probe INT, score DOUBLE, vec_id BIGINT, vector BINARY"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of every row of grid coordinates below 2**bits."""
    axes = cells.shape[1]
    x = [cells[:, i].astype(np.uint64) for i in range(axes)]
    for bit in range(bits - 1, 0, -1):  # undo the turns and reflections of each level, coarsest first
        lower = np.uint64((1 << bit) - 1)
        for i in range(axes):
            far = (x[i] >> np.uint64(bit)) & np.uint64(1) == 1
            swap = np.where(far, np.uint64(0), (x[0] ^ x[i]) & lower)
            x[0] = np.where(far, x[0] ^ lower, x[0] ^ swap)
            x[i] = x[0] if i == 0 else x[i] ^ swap
    for i in range(1, axes):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= ((x[-1] >> np.uint64(bit)) & np.uint64(1)) * np.uint64((1 << bit) - 1)
    key = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = (key << np.uint64(1)) | (((x[i] ^ turn) >> np.uint64(bit)) & np.uint64(1))
    return key


class Curve(NamedTuple):
    """One order of all vectors: a projection to few axes, evened out and shifted, along a Hilbert
    curve. Blocks begin at ``borders``; a block too large for one comparison is dealt to ``parts``."""

    projection: np.ndarray
    quantiles: np.ndarray
    shift: np.ndarray
    borders: np.ndarray
    parts: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        bits = min(16, KEY_BITS // len(self.shift))
        projected = (vectors @ self.projection).T
        even = np.array([np.searchsorted(q, y) for q, y in zip(self.quantiles, projected, strict=True)]).T / self.quantiles.shape[1]
        return hilbert_keys(((even + self.shift) / 2 * (2**bits - 1)).astype(np.uint64), bits)

    def blocks(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, self.keys(vectors), side="right")


def fit_curve(sample: np.ndarray, count: int, seed: int) -> Curve:
    """Fits a curve's blocks to a sample of the ``count`` vectors."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    projection = np.linalg.qr(rng.normal(size=(width, width)))[0][:, :AXES]
    quantiles = np.quantile(sample @ projection, np.linspace(0, 1, 1024), axis=0).T
    curve = Curve(projection, quantiles, rng.random(len(quantiles)), np.zeros(0, np.uint64), np.ones(1, np.int64))
    keys = np.sort(curve.keys(sample))
    blocks = min(math.ceil(count / CELL_ROWS), math.ceil(len(keys) / 8))
    borders = np.unique(keys[np.arange(1, blocks) * len(keys) // blocks])
    held = np.bincount(np.searchsorted(borders, keys, side="right"), minlength=len(borders) + 1)
    return curve._replace(borders=borders, parts=np.maximum(1, np.ceil(held * (count / len(keys) / CELL_ROWS)).astype(np.int64)))


class Candidates(NamedTuple):
    """Distinct vectors, and for each one the smallest ids that have it."""

    vectors: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    count: np.ndarray


def distinct_vectors(ids: np.ndarray, vectors: np.ndarray, most: int) -> Candidates:
    """Copies of a vector are equally far from everything, so more than ``most`` of them never count."""
    same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)[1].ravel()
    order = np.lexsort((ids, same))
    first = np.flatnonzero(np.diff(same[order], prepend=-1))
    count = np.minimum(np.diff(np.append(first, len(order))), most)
    return Candidates(vectors[order[first]].astype(float), ids[order], first, count)


def nearest(queries: np.ndarray, found: Candidates, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` nearest candidates of every query, ties to smaller ids: the query, the id, the
    exact distance and the candidate's index."""
    squares, others = (queries**2).sum(axis=1)[:, None], (found.vectors**2).sum(axis=1)
    rough = squares + others - 2 * queries @ found.vectors.T
    last = min(most, len(others)) - 1
    bound = np.partition(rough, last, axis=1)[:, last : last + 1] + 1e-9 * (squares + others.max())
    query, near = np.nonzero(rough <= bound)
    exact = np.sqrt(((queries[query] - found.vectors[near]) ** 2).sum(axis=1))
    copies = found.count[near]
    pair = np.repeat(np.arange(len(near)), copies)
    ids = found.ids[found.first[near][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(copies) - copies, copies)]
    kept = first_of_each(query[pair], exact[pair], ids, most)
    return query[pair][kept], ids[kept], exact[pair][kept], near[pair][kept]


def first_of_each(query: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Indexes of each query's ``most`` lowest scores, in order."""
    order = np.lexsort((ids, score, query))
    begins = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - begins < most]


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def byte_rows(vectors: np.ndarray) -> pa.Array:
    size = vectors.itemsize * vectors.shape[1]
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * np.int32(size)
    return pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(vectors))])


def probe_neighbours(vectors: DataFrame, probes: np.ndarray, most: int) -> DataFrame:
    """The true neighbours of a few probes, by comparing them with every vector."""
    width = probes.shape[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros((0, width))]
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), matrix(batch.column(1), width)
            for at in range(0, len(ids), CELL_ROWS):
                found = distinct_vectors(ids[at : at + CELL_ROWS], rows[at : at + CELL_ROWS], most)
                query, near, score, index = nearest(probes, found, most)
                best = [np.concatenate(x) for x in zip(best, (query, near, score, found.vectors[index]), strict=True)]
                kept = first_of_each(best[0], best[2], best[1], most)
                best = [x[kept] for x in best]
        query, near, score, rows = best
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(score), pa.array(near), byte_rows(rows)], ["probe", "score", "vec_id", "vector"])

    place = Window.partitionBy("probe").orderBy("score", "vec_id")
    return vectors.mapInArrow(compare, NEAR_PROBES).withColumn("place", F.row_number().over(place)).where(F.col("place") <= most)


def window_reach(curves: list[Curve], vectors: DataFrame, queries: DataFrame, neighbours: int) -> int:
    """How many blocks a window must reach to either side of a query's own."""
    sampled = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).toPandas()
    if sampled.empty:
        return 0
    probes = np.array(sampled["vector"].tolist(), float)
    found = probe_neighbours(vectors, probes, neighbours + 1).toPandas()
    found = found[found["vec_id"].to_numpy() != sampled["vec_id"].to_numpy()[found["probe"]]]
    if found.empty:
        return 0
    rows = np.frombuffer(b"".join(found["vector"]), float).reshape(-1, probes.shape[1])
    away = [np.abs(c.blocks(rows) - c.blocks(probes)[found["probe"]]) for c in curves]
    return int(np.quantile(np.min(away, axis=0), REACHED, method="higher"))


def place_vectors(vectors: DataFrame, curves: list[Curve], width: int) -> DataFrame:
    """Every vector once on each curve, in the cell of its block that its id falls to."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0), matrix(batch.column(1), width)
            for n, curve in enumerate(curves):
                block = curve.blocks(rows)
                part = ids.to_numpy() // 7 % curve.parts[block]
                yield _rows(cell_id(n, block, part), CANDIDATE, ids, None, rows)

    return vectors.mapInArrow(place, ROWS)


def place_queries(queries: DataFrame, curves: list[Curve], width: int, reach: int) -> DataFrame:
    """Every query in all cells of its windows."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            names, rows = batch.column(0), matrix(batch.column(1), width)
            for n, curve in enumerate(curves):
                own = curve.blocks(rows)
                for block in range(int(own.min()) - reach, int(own.max()) + reach + 1):
                    near = np.flatnonzero(np.abs(own - block) <= reach)
                    if 0 <= block < len(curve.parts) and len(near):
                        for part in range(curve.parts[block]):
                            cell = np.full(len(near), cell_id(n, block, part))
                            yield _rows(cell, QUERY, None, names.take(pa.array(near)), rows[near])

    return queries.mapInArrow(place, ROWS)


def cell_id(curve: int, block: np.ndarray | int, part: np.ndarray | int) -> np.ndarray | int:
    return (curve << 60) + (block << 40) + part


def _rows(cell: np.ndarray, kind: int, ids: pa.Array | None, names: pa.Array | None, vectors: np.ndarray) -> pa.RecordBatch:
    ids = pa.nulls(len(cell), pa.int64()) if ids is None else ids
    names = pa.nulls(len(cell), pa.string()) if names is None else names
    columns = [pa.array(cell, pa.int64()), pa.array(np.full(len(cell), kind, np.int32)), ids, names, byte_rows(vectors)]
    return pa.RecordBatch.from_arrays(columns, ["cell", "kind", "vec_id", "query", "vector"])


def search_cells(placed: DataFrame, width: int, kind: str, most: int) -> DataFrame:
    """The nearest candidates of each query in each of its cells.

    Rows come sorted by cell, candidates first, so a task holds the candidates of one cell only.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, found = None, [], None
        for batch in batches:
            cells, kinds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            borders = 1 + np.flatnonzero((np.diff(cells) != 0) | (np.diff(kinds) != 0))
            for a, b in zip([0, *borders], [*borders, len(cells)], strict=True):
                if b > a and cells[a] != cell:
                    cell, held, found = cells[a], [], None
                if b == a or (kinds[a] == QUERY and not held):
                    continue
                rows = np.frombuffer(b"".join(batch.column(4).slice(a, b - a).to_pylist()), kind).reshape(-1, width)
                if kinds[a] == CANDIDATE:
                    held.append((batch.column(2).slice(a, b - a).to_numpy(), rows))
                    continue
                found = found or distinct_vectors(*(np.concatenate(x) for x in zip(*held, strict=True)), most)
                for at in range(0, b - a, QUERY_ROWS):
                    query, ids, score, _ = nearest(rows[at : at + QUERY_ROWS].astype(float), found, most)
                    names = batch.column(3).take(pa.array(a + at + query))
                    yield pa.RecordBatch.from_arrays([names, pa.array(score), pa.array(ids)], ["query", "score", "vec_id"])

    return placed.repartition("cell").sortWithinPartitions("cell", "kind").mapInArrow(search, FOUND)


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """The ``neighbours`` nearest rows of ``vectors`` by Euclidean distance for every row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, ``rank`` (from 1,
    nearest first, ties to the smaller id), ``vec_id`` and ``score``, the distance in double precision.
    A query isn't its own neighbour. Rows that repeat both id and vector count once; an id with several
    vectors gets one list for each. Left out are rows without an id, vectors that are null, zero or
    hold null or non-finite components, and those of another length than most.
    """
    columns = [F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector")]
    vectors, queries = (t.select(*columns).where(F.col("vec_id").isNotNull() & usable("vector")) for t in (vectors, queries))
    count = vectors.count()
    sample = vectors.select("vector").sample(min(1.0, SAMPLE / max(count, 1)), 1).toPandas()["vector"]
    lengths = sample.map(len)
    ship_package(spark)
    if sample.empty:
        return spark.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    width = int(lengths.mode()[0])
    vectors, queries = (t.where(F.size("vector") == width) for t in (vectors, queries))
    fitted = np.array(sample[lengths == width].tolist(), float)
    curves = [fit_curve(fitted, count, seed) for seed in range(CURVES)]
    reach = window_reach(curves, vectors, queries, neighbours)

    named = queries.withColumn("query", F.md5(F.array_join(F.col("vector").cast("array<string>"), ",")))
    distinct = named.groupBy("query").agg(F.first("vector").alias("vector"))
    placed = place_vectors(vectors, curves, width).unionByName(place_queries(distinct, curves, width, reach))
    kind = {"float": "f4", "double": "f8"}[vectors.schema["vector"].dataType.elementType.simpleString()]
    found = search_cells(placed, width, kind, neighbours + 1)
    place = F.dense_rank().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    merged = found.withColumn("place", place).where(F.col("place") <= neighbours + 1)
    lists = merged.groupBy("query").agg(F.array_sort(F.collect_set(F.struct("score", "vec_id"))).alias("found"))
    own = F.struct(F.lit(0.0).alias("score"), F.col("query_id").alias("vec_id"))
    others = F.slice(F.array_remove("found", own), 1, neighbours)
    asked = named.select(F.col("vec_id").alias("query_id"), "query").distinct()
    ranked = asked.join(lists, "query").select("query_id", F.posexplode(others).alias("rank", "near"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score")
