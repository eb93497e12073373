"""Audit of how the sources of a corpus differ in their use of terms, language by language.

Occurrences are counted by sorting pointers: every slice of texts gets an array of pointers to the
starts of its terms, which a multikey quicksort brings into the order of the terms they point at. An
equal run is then a term; since the texts of a slice lie in order of language and source, the run's
length, its changes of text and its changes of source are the counts, without a table of terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.words import NOT_LETTERS, Words, find_words, slices
from millrace.session import ship_package, staged

#: Bytes of text whose terms are sorted at once, and terms whose shares are compared in one group.
SLICE_BYTES = 8 << 20
BLOCK_TERMS = 2048
#: Shares compared at a time in a group.
MATRIX_CELLS = 2_000_000
COUNTS = "lang STRING, source STRING, term STRING, n BIGINT, docs BIGINT"
#: A term's smoothed share of a group's terms, in billionths; exact for counts of any size.
SHARE = "1 + (CAST(1000000000 AS DECIMAL(20, 0)) * ({n} + 2)) div ({total} + 2 * n_terms)"


def sort_pointers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words' indexes in order of their bytes, equal words in order of place, and for each
    position whether another word begins there.

    Eight bytes count as one character of the multikey quicksort: after each one, only runs that are
    still equal and go on are sorted by the next.
    """
    length = words.end - words.start
    padded = np.concatenate([words.data, np.zeros(16, np.uint8)])
    eight = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    order, begins = np.arange(len(length)), np.zeros(len(length), bool)
    begins[:1] = True
    still, depth = order.copy(), 0
    while len(still):
        pointers = order[still]
        left = np.clip(length[pointers] - depth, 0, 8)
        spare = (64 - 8 * np.maximum(left, 1)).astype(np.uint64)
        character = eight[np.where(left > 0, words.start[pointers] + depth, 0)].astype(np.uint64) >> spare << spare
        character[left == 0] = 0
        run = np.cumsum(begins[still]) - 1
        place = np.lexsort((character, run)) if depth else np.argsort(character, kind="stable")
        order[still], character = pointers[place], character[place]
        begins[still[1:]] |= character[1:] != character[:-1]
        depth += 8
        run = np.cumsum(begins[still]) - 1
        goes_on = (np.bincount(run) > 1) & (np.bincount(run, length[order[still]] > depth) > 0)
        still = still[goes_on[run]]
    return order, begins


def slice_counts(group: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """For every term of every group: the group, the term, its occurrences and the texts with it.
    ``group`` numbers the texts' groups and must ascend."""
    words = find_words(texts, NOT_LETTERS, lower=True)
    order, begins = sort_pointers(words)
    text = words.text[order]
    new_text, new_group = begins.copy(), begins.copy()
    new_text[1:] |= text[1:] != text[:-1]
    new_group[1:] |= group[text[1:]] != group[text[:-1]]
    first = np.flatnonzero(new_group)
    data, pointer = words.data.tobytes(), order[first]
    terms = [data[a:b] for a, b in zip(words.start[pointer].tolist(), words.end[pointer].tolist(), strict=True)]
    n_texts = np.add.reduceat(new_text.astype(np.int64), first) if len(first) else first
    return group[text[first]], terms, np.diff(np.append(first, len(order))), n_texts


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n, docs: occurrences of each term and documents with it, by language and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(2), SLICE_BYTES):
                part = batch.slice(begin, end - begin)
                part = part.take(pc.sort_indices(part, [(part.schema.names[0], "ascending"), (part.schema.names[1], "ascending")]))
                lang, source = (part.column(i).dictionary_encode() for i in (0, 1))
                code = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
                group = np.cumsum(np.diff(code, prepend=code[0]) != 0)
                found, terms, n, n_docs = slice_counts(group, part.column(2))
                row = pa.array(np.searchsorted(group, found))
                columns = [part.column(0).take(row), part.column(1).take(row), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n), pa.array(n_docs)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    ship_package(docs.sparkSession)
    counted = docs.select("lang", "source", "text").mapInArrow(count, COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def block_differences(block: pa.Table) -> pa.Table:
    """The summed differences of every two sources over the terms of one block.

    The block holds ``lang``, ``source``, ``term`` and ``share`` of terms that occur, and for every source a row
    without a term that has the share of those that don't.
    """
    sources, of = np.unique(block["source"].to_numpy(zero_copy_only=False), return_inverse=True)
    term = block["term"].combine_chunks().dictionary_encode()
    share, default = block["share"].to_numpy(), np.asarray(block["term"].is_null())
    rest = np.zeros(len(sources), np.int64)
    rest[of[default]] = share[default]
    shares = np.repeat(rest[:, None], len(term.dictionary), axis=1)
    shares[of[~default], np.asarray(term.indices.filter(pa.array(~default)))] = share[~default]
    total = np.zeros((len(sources), len(sources)), np.int64)
    width = max(1, MATRIX_CELLS // len(sources))
    for at in range(0, shares.shape[1], width):
        part = shares[:, at : at + width]
        for i in range(len(sources) - 1):
            total[i, i + 1 :] += ((part[i] - part[i + 1 :]) ** 2 // (part[i] + part[i + 1 :])).sum(axis=1)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = pa.array([block["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": pa.array(sources[a], pa.string()), "item": pa.array(sources[b], pa.string()), "value": (total + total.T)[a, b]})


def ranked(found: DataFrame, part: str) -> DataFrame:
    place = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(place).alias("rank"))


def source_divergence(spark: SparkSession, docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How far the sources of each language are apart, and what each one says more than the language.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty, and other columns are ignored.
    Terms are runs of letters, lower-cased for A to Z; a language keeps those in ``min_docs`` of its rows.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: for part ``pair`` every other
    source with their summed difference (0 in a language that keeps no terms), for part ``term``
    up to ``top_terms`` terms that the source has more of. Higher values are further apart; equal ones
    rank by item. A language with one source has no pairs, and a source without terms still has them.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = staged(term_counts(docs), "term_counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_docs)
    kept = staged(kept.drop("docs"), "kept_terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    used = counts.drop("docs").join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = staged(groups.na.fill(0, ["total", "n_terms", "lang_total"]), "term_groups")
    shares = used.join(groups, ["lang", "source"]).withColumn("share", F.expr(SHARE.format(n="n", total="total")))

    lang_share = F.expr(SHARE.format(n="lang_n", total="lang_total"))
    above = shares.withColumn("lang_share", lang_share).where("share > lang_share")
    value = F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)")
    terms = ranked(above.select("lang", "source", F.col("term").alias("item"), value.alias("value")), "term").where(F.col("rank") <= top_terms)

    blocks = F.expr(f"greatest(1, ceil(n_terms / {BLOCK_TERMS}))")
    absent = F.when(F.col("n_terms") > 0, F.expr(SHARE.format(n="0", total="total"))).otherwise(1)
    every = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), absent.alias("share"), F.explode(F.sequence(F.lit(1), blocks)).alias("block"))
    some = shares.select("lang", "source", "term", "share", (1 + F.pmod(F.xxhash64("term"), blocks)).alias("block"))
    dealt = every.unionByName(some).groupBy("lang", "block")
    ship_package(spark)
    apart = dealt.applyInArrow(block_differences, "lang STRING, source STRING, item STRING, value BIGINT")
    pairs = ranked(apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")
    return pairs.unionByName(terms)
