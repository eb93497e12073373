"""Committed snapshot folders: ``<table>/snapshot=<id>/`` plus a commit marker written last.

Snapshots are numbered in the order in which batches arrive. A merge reads the latest committed one and
writes the next; merging a batch again changes nothing, so one that is replayed after a failure does
no harm. Readers only see snapshots whose marker exists.

A table's rows are split into parts by a hash of their keys. A snapshot holds only the parts that its
batch touches; every other part is read from the last snapshot that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import path_exists

COMMIT_MARKER = "_COMMITTED"
#: Parts of a table; tables that exist already keep to it.
PARTS = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, which may be missing."""
    p, fs = _fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def committed_snapshots(spark: SparkSession, table_path: str) -> list[int]:
    """Ids of the snapshots of a table whose commit marker exists, ascending."""
    ids = [int(name.split("=", 1)[1]) for name in folder_names(spark, table_path) if name.startswith("snapshot=")]
    return sorted(i for i in ids if path_exists(spark, f"{snapshot_path(table_path, i)}/{COMMIT_MARKER}"))


def latest_snapshot(spark: SparkSession, table_path: str) -> int:
    """The latest committed snapshot's number, 0 if there is none."""
    return max(committed_snapshots(spark, table_path), default=0)


def snapshot_path(table_path: str, snapshot_id: int) -> str:
    return f"{table_path.rstrip('/')}/snapshot={snapshot_id}"


def commit(spark: SparkSession, table_path: str, snapshot_id: int) -> None:
    """Mark a fully written snapshot as readable."""
    p, fs = _fs(spark, f"{snapshot_path(table_path, snapshot_id)}/{COMMIT_MARKER}")
    fs.create(p, True).close()


def with_part(rows: DataFrame, *keys: str) -> DataFrame:
    """Adds the number of the part that rows with these keys belong to."""
    return rows.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int"))


def touched_parts(batch: DataFrame, *keys: str) -> set[int]:
    """The parts that rows of a batch belong to."""
    return {r.part for r in with_part(batch.select(*keys), *keys).select("part").distinct().collect()}


def read_parts(spark: SparkSession, table_path: str, name: str, schema: str, parts: set[int] | None = None) -> DataFrame:
    """Rows ``name`` of a table as of its latest snapshot, of the given parts only if there are any given."""
    wanted = set(range(PARTS)) if parts is None else set(parts)
    folders = []
    for number in reversed(committed_snapshots(spark, table_path)):
        if not wanted:
            break
        base = f"{snapshot_path(table_path, number)}/{name}"
        held = wanted & {int(f.removeprefix("part=")) for f in folder_names(spark, base) if f.startswith("part=")}
        folders += [f"{base}/part={part}" for part in sorted(held)]
        wanted -= held
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_parts(rows: DataFrame, table_path: str, number: int, name: str, *keys: str) -> None:
    """Writes whole parts of rows ``name`` into a snapshot that isn't committed yet."""
    writer = with_part(rows, *keys).hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("part").parquet(f"{snapshot_path(table_path, number)}/{name}")
