"""Dataset writers with documented effects: save modes, shards, routes and compaction.

Each writer is a Spark write whose layout comes from the plan, never from a driver loop over
rows: shards and routes are partition columns, compaction sizes come from an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from millrace.functions.text import folder_date, utf8_length
from millrace.session import broadcast_if_small, staged
from millrace.sinks.text import kv_line

# Target size of one compacted file.
COMPACT_TARGET_BYTES = 128 * 1024 * 1024


def write_dataset(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> bool:
    """Write ``df`` with a save mode; returns False instead of raising when the default mode
    finds the target existing (nothing is changed then).

    errorifexists: refuse an existing target; append: add new files beside the existing ones;
    overwrite: replace every row.
    """
    try:
        df.write.mode(mode).format(fmt).save(path)
        return True
    except AnalysisException as exc:
        if mode == "errorifexists" and "PATH_ALREADY_EXISTS" in str(exc):
            return False
        raise


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard (0..n-1) of a key: a hash of the key modulo the shard count."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(k), F.lit(shards)).cast("int")


def write_shards(
    df: DataFrame, key: str, value: str, path: str, shards: int, mode: str = "errorifexists", shard: Column | None = None
) -> None:
    """'key<TAB>value' text in one folder per non-empty shard, each key in exactly one shard and
    ascending inside it. An empty shard gets no folder and no file. ``shard`` chooses a row's shard
    (0..n-1); without it a hash of the key does."""
    tagged = df.withColumn("shard", shard_of(key, shards) if shard is None else shard)
    laid_out = tagged.repartitionById(shards, "shard").sortWithinPartitions("shard", key)
    laid_out.select(kv_line(key, value).alias("value"), "shard").write.mode(mode).partitionBy("shard").option(
        "lineSep", "\n"
    ).text(path)


def read_shards(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """key, value and shard of a sharded text export."""
    raw = spark.read.schema("value STRING, shard INT").option("lineSep", "\n").text(path)
    pattern = r"(?s)^(.*)\t([^\t]*)$"
    return raw.select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).try_cast("bigint").alias(value),
        "shard",
    )


def write_routed(df: DataFrame, route: Column, path: str, mode: str = "errorifexists") -> None:
    """Write every row once into the folder of its route, chosen by a user rule (a Column).

    Rows are rebalanced by route first, so each route gets few files (a large route is split
    over several tasks, small ones are packed together) instead of one file per task and route.
    """
    routed = df.withColumn("route", route).hint("rebalance", "route")
    routed.write.mode(mode).partitionBy("route").parquet(path)


def compaction_plan(lines: DataFrame, partition: str, target_bytes: int = COMPACT_TARGET_BYTES) -> DataFrame:
    """Per partition value: the number of files to write, ceil(bytes / target), at least one."""
    sizes = lines.groupBy(partition).agg(F.sum(utf8_length("line")).alias("bytes"))
    return sizes.select(
        partition, F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int").alias("n_files")
    )


def content_fingerprint(df: DataFrame, columns: list[str]) -> tuple[int, int]:
    """Row count and an order-independent checksum of the rows."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"] or 0)


class CompactionMismatch(RuntimeError):
    """The compacted copy does not hold exactly the rows of its input."""


def compact_lines(spark: SparkSession, lines: DataFrame, target: str, target_bytes: int = COMPACT_TARGET_BYTES) -> str:
    """Rewrite landed lines into few large files per landing-date folder, then verify.

    Rows are hashed into ceil(bytes / target) buckets per date; every (date, bucket) goes to one
    writer task, so a date folder never gets more files than planned. The copy is read back
    and compared by row count and checksum before its path is returned for readers to switch
    to; the input is never touched.
    """
    dated = staged(lines.select("file_path", "line_offset", "line", folder_date("file_path").alias("folder_date")), "to_compact")
    plan = compaction_plan(dated, "folder_date", target_bytes).withColumnRenamed("folder_date", "plan_date")
    total_files = plan.agg(F.sum("n_files")).first()[0] or 1
    # One row per landing date: bounded by the calendar, and checked before it is broadcast.
    joined = dated.join(broadcast_if_small(plan, 100_000), F.col("folder_date").eqNullSafe(F.col("plan_date")), "left")
    bucketed = joined.select(
        "file_path", "line_offset", "line", "folder_date",
        F.pmod(F.xxhash64("file_path", "line_offset"), F.col("n_files")).alias("bucket"),
    )
    laid_out = bucketed.repartition(int(total_files), "folder_date", "bucket").drop("bucket")
    laid_out.write.mode("errorifexists").partitionBy("folder_date").parquet(target)
    columns = ["file_path", "line_offset", "line"]
    copy = read_compacted(spark, target)
    if content_fingerprint(copy, columns) != content_fingerprint(dated, columns):
        raise CompactionMismatch(f"compacted copy at {target} differs from its input")
    return target


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("file_path STRING, line_offset BIGINT, line STRING, folder_date DATE").parquet(path)
