"""Estimates over the word files: distinct words and the most frequent words.

Distinct counts use HyperLogLog++ sketches, which merge map-side, so a day or the whole
input is one small sketch per task before the shuffle. The most frequent words come from a
sketch of frequent items, which tracks a fixed number of words in one pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.words import WORD_TOKENS_SQL, word_file_lines, words

# Relative standard deviation of the HyperLogLog++ sketches: 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01
# Words whose counts a sketch of frequent words tracks; the error of an estimate is below 3.5 / TRACKED_WORDS.
TRACKED_WORDS = 10_000


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words in the landed word files."""
    w = words(word_file_lines(spark, tables_dir))
    return w.agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("long").alias("distinct_words"))


def approx_distinct_words_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words per landing day."""
    w = words(word_file_lines(spark, tables_dir), keep=("landed_at",))
    return w.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("long").alias("distinct_words")
    )


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Rank, word and estimated count of the k most frequent words, ties by word.

    An estimate is never below the true count, and above it by less than 0.04% of all words.
    """
    w = words(word_file_lines(spark, tables_dir))
    top = w.agg(F.expr(f"approx_top_k(word, {k}, {TRACKED_WORDS})").alias("top")).select(F.inline("top").alias("word", "est_cnt"))
    # One sketch gives k rows at most, so one task can rank them.
    rank = F.row_number().over(Window.orderBy(F.col("est_cnt").desc(), F.col("word")))
    return top.select(rank.alias("rank"), "word", "est_cnt")


DISTINCT_WORDS_SQL = f"SELECT count(DISTINCT word)::BIGINT AS distinct_words FROM ({WORD_TOKENS_SQL})"
DISTINCT_WORDS_PER_DAY_SQL = (
    f"SELECT landed_at::DATE AS day, count(DISTINCT word)::BIGINT AS distinct_words FROM ({WORD_TOKENS_SQL}) GROUP BY 1"
)
