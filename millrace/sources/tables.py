"""Landed line tables and the rules that make them usable: current copies and visible files.

A landed line table has one row per line delivered: ``file_path``, ``line_offset`` (byte
offset of the line in its file), ``line`` and ``landed_at``. Deliveries repeat: the same row
can arrive twice, and a whole file can land again later. The *current* line of a
(file_path, line_offset) is the copy with the latest ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import is_visible_path

LINE_TABLES = ("text_lines", "district_lines", "staff_lines", "weather_lines", "kv_lines")
LINE_SCHEMA = "file_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP_NTZ"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def visible_lines(lines: DataFrame) -> DataFrame:
    """Only lines of visible files: base names starting with '_' or '.' are in progress or hidden."""
    return lines.where(is_visible_path("file_path"))


def current_lines(lines: DataFrame, *derived: str) -> DataFrame:
    """One row per (file_path, line_offset): the copy with the latest ``landed_at``. Columns that
    follow from these two (``derived``) are kept.

    The grouping key includes the offset, so a hot file spreads over all reducers, and repeated
    deliveries collapse map-side before the shuffle.
    """
    return lines.groupBy("file_path", "line_offset", *derived).agg(
        F.max_by("line", "landed_at").alias("line"),
        F.max("landed_at").alias("landed_at"),
    )


def read_current_lines(spark: SparkSession, tables_dir: str, name: str, visible_only: bool = False) -> DataFrame:
    """Current lines of a landed line table, optionally restricted to visible files."""
    lines = read_table(spark, tables_dir, name)
    if visible_only:
        lines = visible_lines(lines)
    return current_lines(lines)


# DuckDB views shared by the reference SQL of the queries: current lines of each landed
# table, and the visible subset. Prepend them to a query with ``with_line_views``.
def current_lines_sql(table: str, visible_only: bool = False) -> str:
    where = "WHERE NOT regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[_.]')" if visible_only else ""
    return (
        f"SELECT file_path, line_offset, arg_max(line, landed_at) AS line, max(landed_at) AS landed_at "
        f"FROM {table} {where} GROUP BY file_path, line_offset"
    )
