"""A table of word counts for each landing-folder date, kept current as files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import folder_date
from millrace.operators.words import WORD_TOKENS_SQL, words
from millrace.session import scratch_path, staged, unique_name
from millrace.sources.tables import current_lines, read_table, visible_lines
from millrace.streaming.ingest import landed_months
from millrace.tables.catalog import clear_partition, create_table, insert_partitions
from millrace.tables.statistics import partition_sizes, record_statistics, recorded_statistics

WORD_TABLE_SCHEMA = "word STRING, cnt BIGINT, folder_date DATE"


def create_word_table(spark: SparkSession, table: str, location: str) -> None:
    create_table(spark, table, WORD_TABLE_SCHEMA, location, "Word counts by landing date", partitioned_by=("folder_date",))


def refresh_word_table(table: str, location: str, new: DataFrame, landed: DataFrame, refresh: str) -> None:
    """Rewrites the dates that the ``new`` lines belong to from all that has ``landed`` so far.

    Other dates keep their files. The rows of a date are swapped when all new ones are written, so a
    refresh that fails leaves the old ones readable; doing it again changes nothing.
    """
    spark = new.sparkSession
    date = folder_date("file_path")
    # Landing dates of one batch: bounded by the calendar.
    touched = [r[0] for r in visible_lines(new).select(date).distinct().collect()]
    if not touched:
        return
    chosen = date.isin([d for d in touched if d is not None]) | (date.isNull() & F.lit(None in touched))
    current = current_lines(visible_lines(landed).where(chosen)).withColumn("folder_date", date)
    counts = words(current, keep=("folder_date",)).groupBy("word", "folder_date").agg(F.count(F.lit(1)).alias("cnt"))
    rows = staged(counts.select("word", "cnt", "folder_date"), "refreshed_words")
    sizes = partition_sizes(rows, "folder_date", ["word", "cnt"]).cache()
    try:
        insert_partitions(spark, rows.hint("rebalance", "folder_date"), table, ("folder_date",), strict=False, location=location)
        filled = {r.folder_date for r in sizes.collect()}
        emptied = [d for d in touched if d not in filled]
        for day in emptied:
            clear_partition(spark, table, {"folder_date": day})
        gone = spark.createDataFrame([(d, 0, 0) for d in emptied], "folder_date DATE, num_rows BIGINT, raw_bytes BIGINT")
        record_statistics(sizes.unionByName(gone), location, refresh)
    finally:
        sizes.unpersist()


def word_table_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded statistics of the word table after a refresh for every month of landings."""
    lines = read_table(spark, tables_dir, "text_lines")
    table = unique_name("words_by_date")
    location = scratch_path(spark, table)
    create_word_table(spark, table, location)
    landed = None
    for month, batch in landed_months(lines):
        landed = batch if landed is None else landed.unionByName(batch)
        refresh_word_table(table, location, batch, landed, f"{month // 100}-{month % 100:02}-01")
    figures = recorded_statistics(spark, location, "folder_date", "DATE").where("num_rows > 0")
    return figures.select(
        "folder_date", "num_rows", "raw_bytes", F.col("writes").alias("refreshes"), F.col("last_write").cast("date").alias("last_refresh")
    )


WORD_TABLE_REFRESH_SQL = f"""
WITH d AS (SELECT *, TRY_CAST(nullif(regexp_extract(file_path, '/dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE) AS folder_date
           FROM text_lines WHERE NOT regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[_.]')),
m AS (SELECT folder_date, count(DISTINCT date_trunc('month', landed_at))::BIGINT AS refreshes, date_trunc('month', max(landed_at))::DATE AS last_refresh
      FROM d GROUP BY folder_date),
t AS (SELECT word, TRY_CAST(nullif(regexp_extract(file_path, '/dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE) AS folder_date FROM ({WORD_TOKENS_SQL})),
c AS (SELECT folder_date, word, count(*) AS cnt FROM t GROUP BY ALL),
s AS (SELECT folder_date, count(*)::BIGINT AS num_rows, sum(octet_length(encode(word)) + 1 + length(cnt::VARCHAR))::BIGINT AS raw_bytes FROM c GROUP BY ALL)
SELECT s.folder_date, num_rows, raw_bytes, refreshes, last_refresh FROM s JOIN m ON s.folder_date IS NOT DISTINCT FROM m.folder_date
"""
