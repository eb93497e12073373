"""Watching landed feeds as a stream: rows delivered, new lines, repeats and rejected lines.

One aggregation keeps two kinds of groups in its state: a feed's landing day, which counts all rows, and
a single line, which remembers when it landed first and whether it could be read then. A line is new in
the batch in which its first and its last row were seen at the same batch time. Every micro-batch
writes its counters into the folder of its batch id, so one that runs again replaces its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.parse import MINUS_DIGITS, is_weather_reading, key_value, strict_long, weather_obs_time
from millrace.operators.districts import DISTRICT_HEADER, quoted_districts
from millrace.operators.staff import parse_staff
from millrace.session import session_conf
from millrace.streaming.aggregates import state_settings
from millrace.streaming.results import publish_updates

IDENTITY = ("file_path", "line_offset", "landed_at")
COUNTERS = "source STRING, day DATE, delivered BIGINT, new_lines BIGINT, rejected BIGINT, batch_id BIGINT"


def rejected_lines(source: str, lines: DataFrame) -> DataFrame:
    """file_path, line_offset, landed_at, rejected: whether the feed's own job would set the line aside."""

    def flagged(rows: DataFrame, bad: Column) -> DataFrame:
        return rows.select(*IDENTITY, F.coalesce(bad, F.lit(False)).alias("rejected"))

    if source == "weather_lines":
        return flagged(lines, ~(is_weather_reading("line") & weather_obs_time("line").isNotNull()))
    if source == "kv_lines":
        return flagged(lines, strict_long(key_value("line")[1], MINUS_DIGITS).isNull())
    if source == "district_lines":
        parsed = quoted_districts(lines, keep=IDENTITY)
        return flagged(parsed, ~F.col("parse_ok") & (F.col("line_offset") != 0) & (F.col("line") != DISTRICT_HEADER))
    if source == "staff_lines":
        return flagged(parse_staff(lines, keep=IDENTITY), F.col("eid").isNull())
    return flagged(lines, F.lit(False))


def audit_state(feeds: dict[str, DataFrame]) -> DataFrame:
    """The running groups of all feeds: landing days (without a file) and lines, see above."""
    rows = reduce(DataFrame.unionByName, [rejected_lines(name, lines).withColumn("source", F.lit(name)) for name, lines in feeds.items()])
    day = F.to_date("landed_at")
    nothing = F.struct(day.alias("day"), F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("bigint").alias("line_offset"))
    line = F.struct(F.lit(None).cast("date").alias("day"), "file_path", "line_offset")
    both = rows.withColumn("seen", F.current_timestamp()).withColumn("key", F.explode(F.array(nothing, line)))
    return both.groupBy("source", "key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed"),
        F.min_by("rejected", "landed_at").alias("rejected"),
        (F.min("seen") == F.max("seen")).alias("new"),
    )


def batch_counters(changed: DataFrame) -> DataFrame:
    """source, day, delivered (so far), new_lines and rejected (in this batch) from the groups that changed."""
    of_line = F.col("key.day").isNull()
    new = of_line & F.col("new")
    return changed.groupBy("source", F.coalesce("key.day", F.to_date("first_landed")).alias("day")).agg(
        F.max(F.when(~of_line, F.col("rows"))).alias("delivered"),
        F.count_if(new).alias("new_lines"),
        F.count_if(new & F.col("rejected")).alias("rejected"),
    )


def start_load_audit(feeds: dict[str, DataFrame], result_path: str, checkpoint: str) -> StreamingQuery:
    """Audits what has landed in the ``feeds`` (streams of line tables by name) since the last run.

    Copies of a line must arrive in the order in which they landed, or in one batch. Started again with
    the same ``checkpoint``, it goes on after the last finished batch.
    """
    spark = next(iter(feeds.values())).sparkSession
    publish = publish_updates(result_path)
    writer = (
        audit_state(feeds)
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: publish(batch_counters(changed), batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    parts = str(max(1, spark.sparkContext.defaultParallelism))
    with session_conf(spark, **{**state_settings(spark), "spark.sql.shuffle.partitions": parts}):
        return writer.start()


def read_load_audit(spark: SparkSession, result_path: str) -> DataFrame:
    """source, day, delivered, new_lines, repeats, rejected over all batches so far."""
    counters = spark.read.schema(COUNTERS).parquet(result_path)
    totals = counters.groupBy("source", "day").agg(
        F.max("delivered").alias("delivered"), F.sum("new_lines").alias("new_lines"), F.sum("rejected").alias("rejected")
    )
    return totals.select("source", "day", "delivered", "new_lines", (F.col("delivered") - F.col("new_lines")).alias("repeats"), "rejected")
