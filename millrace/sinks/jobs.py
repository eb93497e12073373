"""Export jobs over the landed tables; each writes to a fresh scratch folder and reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import is_weather_reading, weather_year
from millrace.operators.keyvalue import split_key_value, sum_by_key
from millrace.operators.words import word_count, word_file_lines
from millrace.session import scratch_path, staged
from millrace.sinks.exports import compact_lines, read_compacted, read_shards, write_dataset, write_routed, write_shards
from millrace.sinks.ranges import choose_ranges, export_by_range, save_ranges
from millrace.sinks.text import read_text_lines, write_kv_text
from millrace.sources.tables import read_current_lines


def kv_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count written as 'word<TAB>cnt' text, read back as lines."""
    out = scratch_path(spark, "kv_text")
    write_kv_text(word_count(spark, tables_dir), "word", "cnt", out)
    return read_text_lines(spark, out)


def save_modes(spark: SparkSession, tables_dir: str, split: str = "2026-02-01") -> DataFrame:
    """Lines landed before ``split`` written first, a refused second write, then the rest appended."""
    current = read_current_lines(spark, tables_dir, "kv_lines")
    early = current.where(F.col("landed_at") < F.lit(split).cast("timestamp_ntz"))
    late = current.where(F.col("landed_at") >= F.lit(split).cast("timestamp_ntz"))
    cols = ["file_path", "line_offset", "line"]
    out = scratch_path(spark, "save_modes")
    write_dataset(early.select(*cols), out)
    if write_dataset(early.select(*cols), out):
        raise RuntimeError("the default save mode wrote into an existing folder")
    write_dataset(late.select(*cols), out, mode="append")
    return spark.read.schema("file_path STRING, line_offset BIGINT, line STRING").parquet(out)


def sharded_export(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """The word count exported as key-sorted shards, read back with each word's shard."""
    out = scratch_path(spark, "shards")
    write_shards(word_count(spark, tables_dir), "word", "cnt", out, shards)
    return read_shards(spark, out, "word", "cnt")


def range_export(spark: SparkSession, tables_dir: str, ranges: int = 8) -> DataFrame:
    """The word count exported by key ranges of equal size, then the totals of earlier runs by the same ranges."""
    base = scratch_path(spark, "ranges")
    counts = staged(word_count(spark, tables_dir).select(F.col("word").alias("key"), F.col("cnt").alias("total")), "words_to_export")
    totals = sum_by_key(split_key_value(read_current_lines(spark, tables_dir, "kv_lines"))).select("key", "total")
    save_ranges(choose_ranges(counts, "key", ranges), f"{base}/ranges")
    exports = []
    for name, rows in (("words", counts), ("runs", totals)):
        export_by_range(rows, "key", "total", f"{base}/{name}", f"{base}/ranges")
        exports.append(read_shards(spark, f"{base}/{name}", "key", "total").select(F.lit(name).alias("export"), "shard", "key", "total"))
    return exports[0].unionByName(exports[1])


def decade_route():
    """Route of a weather line: 'decade=D' for a valid layout (missing readings included), else 'bad'."""
    decade = (F.floor(weather_year("line") / 10) * 10).cast("int").cast("string")
    return F.when(is_weather_reading("line"), F.concat(F.lit("decade="), decade)).otherwise(F.lit("bad"))


def routed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather lines written unchanged into one folder per decade, malformed ones into 'bad'."""
    out = scratch_path(spark, "routes")
    lines = read_current_lines(spark, tables_dir, "weather_lines").select("file_path", "line_offset", "line")
    write_routed(lines, decade_route(), out)
    back = spark.read.schema("file_path STRING, line_offset BIGINT, line STRING, route STRING").parquet(out)
    return back.select("file_path", "line_offset", "route")


def compact_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible word-file lines rewritten into few files per landing date, verified, read back."""
    target = compact_lines(spark, word_file_lines(spark, tables_dir), scratch_path(spark, "compacted"))
    return read_compacted(spark, target)
