"""Session helpers shared by the jobs: scratch folders, temporary settings and guarded broadcasts."""

from __future__ import annotations

import contextlib
import re
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once for each application.

    Python functions that run there import it, and only the driver has it on its path. The archive
    lies in a folder of the driver's own, from which Spark hands it out.
    """
    application = spark.sparkContext.applicationId
    if application in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="millrace-")) / "millrace.zip"
    with zipfile.ZipFile(archive, "w") as packed:
        for file in sorted(package.rglob("*.py")):
            packed.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
    _SHIPPED.add(application)


def arrow_udf(return_type: str) -> Callable:
    """``pyspark.sql.functions.arrow_udf`` for functions that need this package on the executors."""
    ship_package(SparkSession.active())
    return F.arrow_udf(return_type)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Jobs that write intermediate tables put them here, never in a machine-local temporary folder,
    so that a lost executor or a restarted driver still finds them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError(
                "No shared scratch folder: set spark.checkpoint.dir to a folder that every "
                "executor can reach."
            )
        # A single-machine session with nothing configured: every task runs on this machine,
        # so a fresh local folder is shared by all of them.
        root = tempfile.mkdtemp(prefix="millrace-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/millrace/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """The rows written once to the shared scratch folder and read from there, for jobs that use them
    several times."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(label: str) -> str:
    """A catalog-safe table name that no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set SQL settings for the duration of a block and restore the previous values afterwards.

    Setting names contain dots, so pass them by ``dict`` unpacking, e.g.
    ``session_conf(spark, **{"spark.sql.sources.partitionOverwriteMode": "dynamic"})``.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def remove_new_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller made itself in this run and gave up; it may be missing."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    The row count is measured (one cheap aggregate job); above ``max_rows`` the DataFrame is
    returned unmarked and the join falls back to a shuffle join chosen by Spark.
    """
    rows = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return F.broadcast(df) if rows <= max_rows else df


def spread_hot_keys(df: DataFrame, keys: list[str], rows_per_task: int, salt: str = "_salt") -> DataFrame:
    """Adds a ``salt`` column that splits keys with more than ``rows_per_task`` rows.

    Row counts per key come from a combinable aggregate; only keys above the limit are kept,
    and there can be at most (total rows / rows_per_task) of them, so the list is small and
    its size is checked before it is broadcast. A hot key's rows get salts
    0..ceil(count / rows_per_task) - 1 from a hash of the row; every other key gets salt 0, so
    a repartition on (keys, salt) keeps small keys together and spreads hot ones over tasks.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > rows_per_task).select(
        *[F.col(k).alias(f"_hot_{k}") for k in keys],
        F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_pieces"),
    )
    match = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_hot_{k}"))
        match = cond if match is None else match & cond
    joined = df.join(broadcast_if_small(hot, 1_000_000), match, "left")
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    salted = joined.withColumn(
        salt, F.when(F.col("_pieces").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_pieces"))).cast("int")
    )
    return salted.select(*df.columns, salt)
