"""Publishing a streaming aggregate's updates as a table that readers can query at any time.

``foreachBatch`` hands every micro-batch's changed rows to ``publish_updates``, which writes
them into the folder of that batch id. A batch replayed after a failure overwrites its own
folder with the same rows, so the table is exactly-once without a transactional sink.
``read_latest`` returns, per key, the row of the highest batch id.

Every so many batches the latest row of each key is written to a folder of its own, so that a reader
opens that folder and the batches since, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import path_exists
from millrace.streaming.snapshots import folder_names

#: Spark's readers skip names that begin with an underscore.
MERGED = "_merged"


def publish_updates(path: str, keys: list[str] | None = None, merge_every: int = 20) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stores each micro-batch's rows under ``path/batch_id=N``.

    With ``keys``, every ``merge_every`` batches the rows so far are merged to the latest of each key.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if keys and (batch_id + 1) % merge_every == 0:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
            latest = _latest(_updates(batch.sparkSession, path, columns, before=batch_id), keys)
            latest.write.mode("overwrite").parquet(f"{path}/{MERGED}/batch_id={batch_id}")

    return write


def _batches(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name.removeprefix("batch_id=")) for name in folder_names(spark, path) if name.startswith("batch_id="))


def _updates(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The last merged rows and those of all batches since, with their ``batch_id``.

    ``before`` leaves out what was merged at that batch or later, which a replayed batch is about to replace.
    """
    merged = [n for n in _batches(spark, f"{path}/{MERGED}") if before is None or n < before]
    merged = [n for n in merged if path_exists(spark, f"{path}/{MERGED}/batch_id={n}/_SUCCESS")]
    last = max(merged, default=-1)
    folders = [f"{path}/batch_id={n}" for n in _batches(spark, path) if n > last]
    full = f"{schema}, batch_id BIGINT"
    rows = spark.read.schema(full).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], full)
    return rows.unionByName(spark.read.schema(full).parquet(f"{path}/{MERGED}/batch_id={last}")) if merged else rows


def _latest(updates: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in updates.columns if c not in keys]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The current table: per key, the row published by the latest batch."""
    return _latest(_updates(spark, path, schema), keys).drop("batch_id")
