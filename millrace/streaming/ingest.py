"""Appending newly landed lines to a raw line table, once per line, safe to rerun.

The table is partitioned by landing-folder date. A batch adds only lines whose identity
(file_path, line_offset) is not in the table yet; the check reads only the date partitions the
batch touches. A batch log beside the data records what each batch added. A rerun, or a
restart after a failure at any point, finds the lines already present and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import folder_date, is_visible_path
from millrace.session import path_exists, scratch_path
from millrace.sources.tables import read_table

LINE_TABLE_SCHEMA = "file_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP_NTZ, folder_date DATE"


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Visible lines, each identity once with its earliest landing."""
    visible = lines.where(is_visible_path("file_path"))
    first = visible.groupBy("file_path", "line_offset").agg(
        F.min_by("line", "landed_at").alias("line"), F.min("landed_at").alias("landed_at")
    )
    return first.withColumn("folder_date", folder_date("file_path"))


def ingest_batch(spark: SparkSession, lines: DataFrame, table_path: str, batch_id: int) -> int:
    """Append the lines of one batch that the table does not hold yet; returns how many."""
    batch = first_arrivals(lines).persist()
    try:
        if path_exists(spark, table_path):
            # Landing dates of one batch: bounded by the calendar, so a short list on the driver.
            dates = [r[0] for r in batch.select("folder_date").distinct().collect()]
            present = [d for d in dates if d is not None]
            touched = F.col("folder_date").isin(present) if present else F.lit(False)
            if None in dates:
                touched = touched | F.col("folder_date").isNull()
            held = spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_path).where(touched)
            new = batch.join(held.select("file_path", "line_offset"), ["file_path", "line_offset"], "left_anti")
        else:
            new = batch
        counted = Observation("added")
        # Rebalance by date before writing: each date's rows go to few tasks (a date too big
        # for one task is split, small dates are packed together), so a batch adds about one
        # file per date instead of one per task and date.
        laid_out = new.hint("rebalance", "folder_date").observe(counted, F.count(F.lit(1)).alias("n"))
        laid_out.write.mode("append").partitionBy("folder_date").parquet(table_path)
        added = int(counted.get["n"])
        log = spark.createDataFrame([(batch_id, added)], "batch_id BIGINT, added BIGINT")
        log.write.mode("overwrite").parquet(f"{table_path}/_ingest_log/batch={batch_id}")
        return int(added)
    finally:
        batch.unpersist()


def landed_months(lines: DataFrame) -> list[tuple[int, DataFrame]]:
    """The lines of each month of landing time with its number (yyyymm), oldest first.

    The months are read off the first and the last landing, and each one is a range of landing times,
    so that reading it skips the Parquet row groups of the others.
    """
    first, last = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    months = []
    if first is not None:
        for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month):
            start, end = (F.lit(f"{m // 12:04}-{m % 12 + 1:02}-01").cast("timestamp_ntz") for m in (n, n + 1))
            within = (F.col("landed_at") >= start) & (F.col("landed_at") < end)
            months.append((n // 12 * 100 + n % 12 + 1, lines.where(within)))
    return months


def ingest_by_month(spark: SparkSession, lines: DataFrame, table_path: str) -> dict[int, int]:
    """Catch up a line table month by month of landing time, oldest first."""
    added = {}
    for month, batch in landed_months(lines):
        added[month] = ingest_batch(spark, batch, table_path, month)
    return added


def read_line_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_path)


def incremental_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw line table after ingesting the landed word lines month by month, then once more
    over everything (which must add nothing)."""
    lines = read_table(spark, tables_dir, "text_lines")
    table = scratch_path(spark, "raw_lines")
    ingest_by_month(spark, lines, table)
    if ingest_batch(spark, lines, table, 999999) != 0:
        raise RuntimeError("re-ingesting already ingested lines added rows")
    return read_line_table(spark, table)


INCREMENTAL_LINE_INGEST_SQL = """
SELECT file_path, line_offset, arg_min(line, landed_at) AS line, min(landed_at) AS landed_at,
       TRY_CAST(nullif(regexp_extract(file_path, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS folder_date
FROM text_lines WHERE NOT regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[_.]')
GROUP BY file_path, line_offset
"""
