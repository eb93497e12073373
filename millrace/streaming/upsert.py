"""The current-employee table, kept by merging batches of landed staff lines.

The table holds, per eid, the winning version (latest landing, then greatest path, then
greatest offset) and the number of distinct lines seen for that eid; beside it, the identities
of the lines already counted. Merging a batch unions identities and takes the maximum version,
both idempotent and order-independent: batches applied in any order, or twice, give the same
table, and an older batch never overwrites a newer row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.staff import staff_versions
from millrace.session import staged
from millrace.streaming.snapshots import commit, latest_snapshot, read_parts, snapshot_path, touched_parts, write_parts

CURRENT_SCHEMA = (
    "eid INT, name STRING, salary STRING, destignation STRING, updated_at TIMESTAMP_NTZ, versions BIGINT, "
    "src_file STRING, src_offset BIGINT"
)
SEEN_SCHEMA = "eid INT, file_path STRING, line_offset BIGINT"
VERSION_COLUMNS = ["eid", "landed_at", "file_path", "line_offset", "name", "salary", "destignation"]


def merge_staff_batch(spark: SparkSession, table_path: str, lines: DataFrame) -> None:
    """Merge one batch of landed staff lines into the table as its next snapshot.

    Only the parts of the table that hold the batch's employees are read and written again.
    """
    batch = staged(staff_versions(lines).select(*VERSION_COLUMNS), "staff_batch")
    parts = touched_parts(batch, "eid")
    if not parts:
        return
    current = read_parts(spark, table_path, "current", CURRENT_SCHEMA, parts)
    seen = read_parts(spark, table_path, "seen", SEEN_SCHEMA, parts)
    number = latest_snapshot(spark, table_path) + 1
    all_seen = seen.unionByName(batch.select("eid", "file_path", "line_offset")).distinct()
    write_parts(all_seen, table_path, number, "seen", "eid")
    written = spark.read.schema(SEEN_SCHEMA).parquet(f"{snapshot_path(table_path, number)}/seen")
    versions = written.groupBy("eid").agg(F.count(F.lit(1)).alias("versions"))
    held = current.select(
        "eid",
        F.col("updated_at").alias("landed_at"),
        F.col("src_file").alias("file_path"),
        F.col("src_offset").alias("line_offset"),
        "name",
        "salary",
        "destignation",
    )
    order = F.struct("landed_at", "file_path", "line_offset")
    payload = F.struct("name", "salary", "destignation", "landed_at", "file_path", "line_offset")
    winners = held.unionByName(batch).groupBy("eid").agg(F.max_by(payload, order).alias("w"))
    merged = winners.join(versions, "eid").select(
        "eid",
        "w.name",
        "w.salary",
        "w.destignation",
        F.col("w.landed_at").alias("updated_at"),
        "versions",
        F.col("w.file_path").alias("src_file"),
        F.col("w.line_offset").alias("src_offset"),
    )
    write_parts(merged, table_path, number, "current", "eid")
    commit(spark, table_path, number)


def read_staff_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-employee table as of its latest committed snapshot."""
    return read_parts(spark, table_path, "current", CURRENT_SCHEMA).drop("src_file", "src_offset")


def start_staff_upsert(
    spark: SparkSession, lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge every micro-batch of a stream of landed staff lines into the table.

    A batch replayed after a restart is merged again, which changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_staff_batch(spark, table_path, batch)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
