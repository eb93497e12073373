"""Streaming versions of the counting jobs: word count, max temperature, merged totals, volume.

Each takes a streaming DataFrame of landed lines (``file_path, line_offset, line, landed_at``),
from any source, and returns the running aggregate. A line delivered again, as an exact repeat
or in a re-landed copy, is dropped by a deduplication on its identity; there is no watermark,
because no row may be dropped for lateness, so that state keeps every line identity seen.
Use the RocksDB state store provider for large inputs so that state lives on local disk and in
the checkpoint rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.text import is_visible_path, utf8_length
from millrace.session import session_conf
from millrace.operators.keyvalue import split_key_value, sum_by_key
from millrace.operators.weather import max_by_key, year_temperatures
from millrace.operators.words import count_words, words
from millrace.sources.tables import LINE_SCHEMA
from millrace.streaming.results import publish_updates, read_latest


def landed_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed line rows arriving as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def once_per_line(lines: DataFrame) -> DataFrame:
    """Each (file_path, line_offset) once, however often and however late it is delivered."""
    return lines.dropDuplicates(["file_path", "line_offset"])


def word_count_stream(lines: DataFrame) -> DataFrame:
    return count_words(words(once_per_line(lines.where(is_visible_path("file_path")))))


def max_temperature_stream(lines: DataFrame) -> DataFrame:
    return max_by_key(year_temperatures(once_per_line(lines)), "year", "temperature", "max_temperature")


def job_output_merge_stream(lines: DataFrame) -> DataFrame:
    return sum_by_key(split_key_value(once_per_line(lines)))


def lines_per_hour_stream(lines: DataFrame) -> DataFrame:
    """Lines and bytes per landing hour; exact repeats count once, each re-landed copy again."""
    distinct = lines.dropDuplicates(["file_path", "line_offset", "landed_at"])
    return distinct.groupBy(F.date_trunc("hour", "landed_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(utf8_length("line")).cast("long").alias("bytes")
    )


# Result tables of the streaming jobs: key columns and schema of the published rows.
RESULTS = {
    "word_count": (["word"], "word STRING, cnt BIGINT", word_count_stream),
    "max_temperature": (["year"], "year INT, max_temperature INT, readings BIGINT", max_temperature_stream),
    "job_output_merge": (["key"], "key STRING, total BIGINT, lines BIGINT", job_output_merge_stream),
    "lines_per_hour": (["hour"], "hour TIMESTAMP_NTZ, lines BIGINT, bytes BIGINT", lines_per_hour_stream),
}


def start_aggregate(
    name: str,
    lines: DataFrame,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start one of the streaming jobs in ``RESULTS``, publishing its updates to ``result_path``.

    Progress is saved in ``checkpoint``; starting again with the same checkpoint resumes after
    the last committed batch without losing or double-counting lines. The state is split into
    ``state_partitions`` parts (default: one per core of the cluster), fixed by the first start
    and kept in the checkpoint; every batch touches every part, so the count should follow the
    cluster, not the session's shuffle setting.
    """
    spark = lines.sparkSession
    keys, _, build = RESULTS[name]
    writer = (
        build(lines)
        .writeStream.outputMode("update")
        .foreachBatch(publish_updates(result_path, keys))
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}_{abs(hash(result_path)) % 10**8}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    parts = state_partitions or max(1, spark.sparkContext.defaultParallelism)
    with session_conf(spark, **{**state_settings(spark), "spark.sql.shuffle.partitions": str(parts)}):
        return writer.start()


# State store that keeps state in RocksDB on local disk (and in the checkpoint), not on the heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def state_settings(spark: SparkSession) -> dict[str, str]:
    """The RocksDB state store, unless the session names a provider other than the default.

    A restarted query keeps the provider recorded in its checkpoint.
    """
    current = spark.conf.get(_STATE_PROVIDER, None)
    if current and "HDFSBackedStateStoreProvider" not in current:
        return {}
    return {_STATE_PROVIDER: ROCKSDB_PROVIDER}


def read_aggregate(spark: SparkSession, name: str, result_path: str) -> DataFrame:
    keys, schema, _ = RESULTS[name]
    return read_latest(spark, result_path, keys, schema)
