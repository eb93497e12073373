"""Exports by key ranges that are chosen once, saved, and used again by later exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.ordering import with_position
from millrace.sinks.exports import write_shards


def choose_ranges(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """shard, first_key: ``ranges`` ranges (fewer if there are fewer keys) with equally many of the distinct keys.

    A range goes from its first key to the next one's; the first range has none (NULL) and the last
    no end, so together they cover every possible key.
    """
    numbered = with_position(df.select(F.col(key).alias("first_key")).where(F.col(key).isNotNull()).distinct(), ["first_key"], "at")
    total = numbered.count()
    starts = sorted({i * total // ranges + 1 for i in range(1, ranges) if i * total // ranges > 0})
    spark = df.sparkSession
    cuts = spark.createDataFrame([(n + 1, at) for n, at in enumerate(starts)], "shard INT, at BIGINT")
    first = spark.createDataFrame([(0, None)], "shard INT, first_key STRING")
    return first.unionByName(numbered.join(F.broadcast(cuts), "at").select("shard", "first_key"))


def save_ranges(ranges: DataFrame, path: str) -> None:
    """Saves chosen ranges for later exports; fails if there are some at ``path`` already."""
    ranges.coalesce(1).write.parquet(path)


def range_of(spark: SparkSession, path: str, key: Column | str) -> tuple[Column, int]:
    """The number of the saved range that a key falls into (0 for NULL), and how many ranges there are."""
    firsts = [r.first_key for r in spark.read.schema("shard INT, first_key STRING").parquet(path).orderBy("shard").collect()]
    k = F.col(key) if isinstance(key, str) else key
    reached = F.filter(F.array(*map(F.lit, firsts[1:])).cast("array<string>"), lambda first: first <= k)
    return F.size(reached).cast("int"), len(firsts)


def export_by_range(df: DataFrame, key: str, value: str, path: str, ranges: str) -> None:
    """'key<TAB>value' text, one sorted file for each of the ranges saved at ``ranges`` that has keys."""
    shard, count = range_of(df.sparkSession, ranges, key)
    write_shards(df, key, value, path, count, shard=shard)
