"""Row counts and sizes of a table's partitions, recorded when they are written.

They lie in a hidden folder inside the table's own, one subfolder for each write, so reading them never
touches the data, and a write replaces the figures of its own partitions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import path_exists, session_conf
from millrace.tables.catalog import listing_settings, raw_row_bytes

FOLDER = "_statistics"
FIGURES = ("num_rows", "raw_bytes", "num_files", "stored_bytes")


def partition_sizes(rows: DataFrame, partition: str, data_columns: list[str]) -> DataFrame:
    """The partition column, num_rows and raw_bytes (see ``raw_row_bytes``) of the rows of a write."""
    sized = rows.select(partition, raw_row_bytes(data_columns).alias("raw"))
    return sized.groupBy(partition).agg(F.count(F.lit(1)).alias("num_rows"), F.sum("raw").alias("raw_bytes"))


def written_files(spark: SparkSession, location: str, partition: str) -> DataFrame:
    """The partition column (as text), num_files and stored_bytes of the table at ``location``.

    They come from the listing of its files, none of which is opened.
    """
    as_text = {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    with session_conf(spark, **listing_settings(spark), **as_text):
        files = spark.read.format("binaryFile").load(location)
    if partition not in files.columns:  # no partition has been written yet
        files = files.withColumn(partition, F.lit(None).cast("string"))
    return files.groupBy(partition).agg(F.count(F.lit(1)).alias("num_files"), F.sum("length").alias("stored_bytes"))


def record_statistics(figures: DataFrame, location: str, write: str) -> None:
    """Stores the figures of the partitions that a write has just replaced in the table at ``location``.

    ``write`` names the write; recording it again replaces its figures.
    """
    order = F.unix_micros(F.current_timestamp())
    figures.withColumn("recorded", order).coalesce(1).write.mode("overwrite").parquet(f"{location}/{FOLDER}/write={write}")


def recorded_statistics(spark: SparkSession, location: str, partition: str, kind: str) -> DataFrame:
    """The latest figures of every partition, the number of writes that it was part of (``writes``) and the
    greatest of their names (``last_write``). ``kind`` is the partition column's type."""
    schema = f"{partition} {kind}, {', '.join(f'{c} BIGINT' for c in FIGURES)}, recorded BIGINT, write STRING"
    path = f"{location}/{FOLDER}"
    found = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    latest = found.groupBy(partition).agg(
        F.max_by(F.struct(*FIGURES), F.struct("recorded", "write")).alias("latest"),
        F.count(F.lit(1)).alias("writes"),
        F.max("write").alias("last_write"),
    )
    return latest.select(partition, "latest.*", "writes", "last_write")
