"""Running totals of all counting runs, kept in tables clustered by key.

Both sides of an update have equally many buckets, so they are combined bucket by bucket without a
shuffle, and looking up one key opens one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.keyvalue import KV_TEXT_SCAN_SQL, split_key_value, with_valid_values
from millrace.operators.words import WORD_COUNT_SQL, word_count
from millrace.session import scratch_path, staged, unique_name
from millrace.sinks.text import write_kv_text
from millrace.sources.tables import read_current_lines
from millrace.tables.catalog import create_table, write_bucketed

BUCKETS = 16


def store_by_key(df: DataFrame, key: str, buckets: int = BUCKETS) -> str:
    """Stores ``df`` in a new table clustered by ``key``; returns the table's name."""
    spark, table = df.sparkSession, unique_name("by_key")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    create_table(spark, table, schema, scratch_path(spark, table), clustered_by=(key, buckets))
    write_bucketed(df, table, key, buckets)
    return table


def rows_of_key(spark: SparkSession, table: str, key: str, value) -> DataFrame:
    """The rows of one key in a table clustered by it; only the key's bucket is read."""
    return spark.table(table).where(F.col(key) == F.lit(value))


def add_counts(spark: SparkSession, totals: str, counts: str) -> DataFrame:
    """key, old_total, new_count, total: two tables clustered by ``key`` combined where they lie.

    A side that lacks a key has NULL and adds nothing.
    """
    both = spark.table(totals).join(spark.table(counts), "key", "full_outer")
    total = F.coalesce("old_total", F.lit(0)) + F.coalesce("new_count", F.lit(0))
    return both.select("key", "old_total", "new_count", total.cast("decimal(38,0)").alias("total"))


def running_totals_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals of all earlier runs with the current word count added, also written as text for the
    next run to read."""
    earlier = with_valid_values(split_key_value(read_current_lines(spark, tables_dir, "kv_lines"))).where("number IS NOT NULL")
    exact = F.sum(F.col("number").cast("decimal(38,0)")).cast("decimal(38,0)")
    totals = store_by_key(earlier.groupBy("key").agg(exact.alias("old_total")), "key")
    counts = store_by_key(word_count(spark, tables_dir).select(F.col("word").alias("key"), F.col("cnt").alias("new_count")), "key")
    updated = staged(add_counts(spark, totals, counts), "running_totals")
    write_kv_text(updated, "key", "total", scratch_path(spark, "running_totals_text"))
    return updated


RUNNING_TOTALS_UPDATE_SQL = f"""
WITH o AS (SELECT key, sum(TRY_CAST(value AS BIGINT))::DECIMAL(38, 0) AS old_total FROM ({KV_TEXT_SCAN_SQL})
           WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL GROUP BY key),
n AS (SELECT word AS key, cnt AS new_count FROM ({WORD_COUNT_SQL}))
SELECT key, old_total, new_count, (coalesce(old_total, 0) + coalesce(new_count, 0))::DECIMAL(38, 0) AS total FROM o FULL JOIN n USING (key)
"""
