"""Importance resampling: draws the documents of a corpus that look most like a target collection.

Texts are compared by hashed runs of one and two words. A bucket weighs by how much more frequent it
is in the target than in the corpus, a document by the mean over its runs, and Gumbel noise from a
hash of its id turns the highest scores into a weighted draw without replacement. The cutoff is found
by narrowing an interval of scores with exact counts, so no task or driver ever sorts all scores.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.ordering import with_position
from millrace.llm.words import NOT_ALPHANUMERIC, Words, find_words, slices
from millrace.session import arrow_udf, scratch_path, ship_package

BUCKETS = 10_000
#: Thresholds counted in one pass over the scores.
THRESHOLDS = 31
#: Bytes of text whose words are held at once, and words left at which the rest are hashed one by one.
SLICE_BYTES = 4 << 20
FEW_WORDS = 32
NO_ID = 2**63 - 1


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc_onward(state: np.ndarray, words: Words, which: np.ndarray) -> np.ndarray:
    """Feeds the bytes of the words ``which`` to running CRC-32 registers, one for each word."""
    start, length = words.start[which], (words.end - words.start)[which]
    order = np.argsort(-length, kind="stable")
    state, start, length = state[order], start[order], length[order]
    longest = int(length[0]) if len(length) else 0
    still = len(length) - np.searchsorted(length[::-1], np.arange(longest), side="right")  # longer than 0, 1, ...
    for k, n in enumerate(still.tolist()):
        if n <= FEW_WORDS:
            for i in range(n):
                rest = words.data[start[i] + k : start[i] + length[i]].tobytes()
                state[i] = zlib.crc32(rest, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
            break
        state[:n] = _CRC[(state[:n] ^ words.data[start[:n] + k]) & 255] ^ (state[:n] >> 8)
    out = np.empty_like(state)
    out[order] = state
    return out


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every word and pair of neighbouring words, the row each belongs to, and the
    number of words of every row."""
    words = find_words(texts, NOT_ALPHANUMERIC, lower=True)
    everyone = np.arange(len(words.text))
    single = crc_onward(np.full(len(everyone), 0xFFFFFFFF, np.uint32), words, everyone)
    second = 1 + np.flatnonzero(words.text[1:] == words.text[:-1])
    after_space = _CRC[(single[second - 1] ^ 32) & 255] ^ (single[second - 1] >> 8)
    pairs = crc_onward(after_space, words, second)
    found = (np.concatenate([single, pairs]) ^ np.uint32(0xFFFFFFFF)) % buckets
    return found, np.concatenate([words.text, words.text[second]]), np.bincount(words.text, minlength=len(texts))


def count_buckets(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts (the first column) fall into each bucket.

    Each task sums its own part; what reaches the driver is one number for each bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            column = batch.column(0)
            for begin, end in slices(column, SLICE_BYTES):
                total += np.bincount(feature_buckets(column.slice(begin, end - begin), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    ship_package(texts.sparkSession)
    counted = texts.mapInArrow(count, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[counted["bucket"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and corpus, floored."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (float((t + 1) * (all_corpus + n)) / float((s + 1) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def text_weights(text: str | Column, gains: np.ndarray) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``weight``, the floored mean gain of the features."""
    kinds = [pa.field(name, pa.int64()) for name in ("n_words", "n_features", "weight")]

    @arrow_udf("struct<n_words bigint, n_features bigint, weight bigint>")
    def weights(texts: pa.Array) -> pa.Array:
        rows = []
        for begin, end in slices(texts, SLICE_BYTES):
            found, row, n_words = feature_buckets(texts.slice(begin, end - begin), len(gains))
            order = np.argsort(row, kind="stable")
            sums = np.concatenate([[0], np.cumsum(gains[found[order]])])
            ends = np.cumsum(np.bincount(row, minlength=end - begin))
            n_features = np.diff(ends, prepend=0)
            rows.append((n_words, n_features, (sums[ends] - sums[ends - n_features]) // np.maximum(n_features, 1)))
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=kinds)

    return weights(text)


def gumbel_noise(doc_id: str | Column, seed: int) -> Column:
    """A thousand times standard Gumbel noise, floored, drawn by a hash of the seed and the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id, F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def smallest_reaching(count_up_to: Callable[[list[int]], list[int]], low: int, high: int, wanted: int) -> int:
    """The smallest value in ``low`` to ``high`` up to which there are at least ``wanted`` rows.

    ``count_up_to`` counts the rows up to each of several values exactly; every call narrows the
    interval to the part between two of them.
    """
    while low < high:
        step = max(1, -(-(high - low) // (THRESHOLDS + 1)))
        tried = [v for v in range(low, high, step)][:THRESHOLDS]
        for value, count in zip(tried, count_up_to(tried), strict=True):
            if count >= wanted:
                high = value
                break
            low = value + 1
    return low


def highest_rows(scored: DataFrame, wanted: int) -> Column:
    """A condition that holds for exactly the ``wanted`` rows first by falling ``score``, then by
    ``doc_id`` (none last), then by ``row``, which must differ between rows."""
    place, rows = ["-score", f"coalesce(doc_id, {NO_ID})", "row"], scored
    chosen = F.lit(False)
    if wanted <= 0:
        return chosen
    tied = F.lit(True)
    for name in place:
        value, group = F.expr(name), rows.where(tied)

        def count_up_to(tried: list[int], value=value, group=group) -> list[int]:
            return list(group.agg(*[F.count_if(value <= v) for v in tried]).first())

        low, high, total = group.agg(F.min(value), F.max(value), F.count(F.lit(1))).first()
        if total <= wanted:
            return chosen | tied
        cut = smallest_reaching(count_up_to, low, high, wanted)
        chosen = chosen | (tied & (value < cut))
        wanted -= count_up_to([cut - 1])[0]
        tied = tied & (value == cut)
    return chosen | tied


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Scores every document of ``docs`` (``doc_id``, ``text``) by its likeness to the ``text`` of
    ``target`` and draws ``percent`` in a hundred of those with ``min_words`` words or more.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1 by falling score; null
    if not drawn), one row for each row of ``docs``. A null text is empty and has weight 0. Rows
    without an id share their noise and come last among equal scores; repeated rows are drawn one by
    one. Other columns are ignored, and an empty target weighs every bucket by its rarity alone.
    """
    gains = bucket_gains(count_buckets(docs.select("text")), count_buckets(target.select("text")))
    weighed = docs.select("doc_id", text_weights("text", gains).alias("w"))
    path = scratch_path(spark, "resampling_scores")
    weighed.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "w.*",
        (F.col("w.weight") + gumbel_noise("doc_id", seed)).alias("score"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(path)
    scored = spark.read.parquet(path)
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = F.coalesce((F.col("n_words") >= min_words) & highest_rows(eligible, percent * eligible.count() // 100), F.lit(False))
    columns = ["doc_id", "n_features", "weight", "score"]
    order = [F.col("score").desc(), F.coalesce("doc_id", F.lit(NO_ID)), F.col("row")]
    ranked = with_position(scored.where(drawn), order, "rank").select(*columns, "rank")
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))
