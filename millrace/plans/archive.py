"""Packing the small files of a folder tree into few large archives, and reading them back by path.

An archive holds the bytes of its files one after the other. The index beside the archives, a Parquet
table, says for each entry in which archive it lies, from which byte on and how long it is, so one file
is read by its path with a single seek.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.sync import content_checksums
from millrace.session import ship_package
from millrace.sources.files import filesystem_for, list_tree

#: Bytes that an archive holds on average.
ARCHIVE_BYTES = 128 * 1024 * 1024
#: Bytes copied at once.
BLOCK_BYTES = 4 * 1024 * 1024

INDEX_SCHEMA = "rel_path STRING, is_dir BOOLEAN, length BIGINT, archive INT, file STRING, start BIGINT"
PACKED = pa.schema([("rel_path", pa.string()), ("is_dir", pa.bool_()), ("length", pa.int64()), ("archive", pa.int32()), ("file", pa.string()), ("start", pa.int64())])


class ArchiveMismatch(RuntimeError):
    """The archives do not hold exactly the bytes of the folder."""


def _pack(root: str, target: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes files, which come archive by archive, and yields their places.

    The archive's name ends in a random part that only the index knows, so a task that runs twice
    can't disturb what the index refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out, name, start = None, None, "", 0
        try:
            for batch in batches:
                places = []
                for rel, archive in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if archive != current:
                        if out:
                            out.close()
                        current, name, start = archive, f"archive-{archive:06}-{uuid.uuid4().hex[:12]}.bin", 0
                        fs, place = filesystem_for(f"{target}/{name}")
                        out = fs.open_output_stream(place)
                    source, path = filesystem_for(root + rel)
                    length = 0
                    with source.open_input_stream(path) as data:
                        while block := data.read(BLOCK_BYTES):
                            out.write(block)
                            length += len(block)
                    places.append((rel, False, length, archive, name, start))
                    start += length
                yield pa.RecordBatch.from_pylist([dict(zip(PACKED.names, p, strict=True)) for p in places], PACKED)
        finally:
            if out:
                out.close()

    return run


def archive_tree(spark: SparkSession, root: str, target: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Packs all entries under ``root`` into archives in the new folder ``target``; returns the index.

    There are ceil(total bytes / ``archive_bytes``) archives at most, and one at least. Files are dealt to them by a
    hash of their path, and each archive is written by one task. The archived bytes are compared with
    the folder before the index is returned. The folder itself is only read.
    """
    ship_package(spark)
    root, target = root.rstrip("/"), target.rstrip("/")
    fs, place = filesystem_for(target)
    if fs.get_file_info(place).type.name != "NotFound":
        raise FileExistsError(f"archive folder {target} already exists")
    fs.create_dir(place, recursive=True)
    entries = list_tree(spark, [root]).withColumn("rel_path", F.expr(f"substr(path, {len(root) + 1})"))
    total = entries.agg(F.sum("length")).first()[0] or 0
    archives = max(1, -(-total // archive_bytes))
    files = entries.where(~F.col("is_dir")).select("rel_path", F.pmod(F.xxhash64("rel_path"), F.lit(archives)).cast("int").alias("archive"))
    tasks = min(archives, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = files.repartition(tasks, "archive").sortWithinPartitions("archive", "rel_path")
    dealt.mapInArrow(_pack(root, target), INDEX_SCHEMA).write.parquet(f"{target}/index/kind=files")
    folders = entries.where("is_dir").selectExpr("rel_path", "is_dir", "0L AS length", "CAST(NULL AS INT) AS archive", "CAST(NULL AS STRING) AS file", "CAST(NULL AS BIGINT) AS start")
    folders.write.parquet(f"{target}/index/kind=folders")
    verify_archives(spark, root, target)
    return read_index(spark, target)


def read_index(spark: SparkSession, target: str) -> DataFrame:
    """rel_path, is_dir, length, archive, file and start of every archived entry."""
    return spark.read.schema(f"{INDEX_SCHEMA}, kind STRING").parquet(f"{target.rstrip('/')}/index").drop("kind")


def _read_ranges(target: str, whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Yields the bytes of each file, or their checksum, from its place in an archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rel, name, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                fs, place = filesystem_for(f"{target}/{name}")
                with fs.open_input_file(place) as data:
                    data.seek(start)
                    if whole:
                        found = pa.array([data.read(length)], pa.binary())
                    else:
                        checksum = hashlib.md5()
                        while length and (block := data.read(min(length, BLOCK_BYTES))):
                            checksum.update(block)
                            length -= len(block)
                        found = pa.array([checksum.hexdigest()], pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([rel], pa.string()), found], ["rel_path", "found"])

    return run


def _from_archives(files: DataFrame, target: str, whole: bool) -> DataFrame:
    places = files.select("rel_path", "file", "start", "length").repartition(F.xxhash64("rel_path"))
    return places.mapInArrow(_read_ranges(target.rstrip("/"), whole), f"rel_path STRING, found {'BINARY' if whole else 'STRING'}")


def verify_archives(spark: SparkSession, root: str, target: str) -> None:
    """Compares the checksum of every file under ``root`` with that of its bytes in the archives."""
    index = read_index(spark, target).where("NOT is_dir")
    packed = _from_archives(index, target, whole=False)
    stored = content_checksums(list_tree(spark, [root]).where("NOT is_dir"))
    stored = stored.select(F.expr(f"substr(path, {len(root) + 1})").alias("rel_path"), "checksum")
    differing = packed.join(stored, "rel_path", "full_outer").where(~F.col("found").eqNullSafe(F.col("checksum")))
    first = differing.first()
    if first is not None:
        raise ArchiveMismatch(f"{first.rel_path} differs between {root} and the archives in {target}")


def read_archived(spark: SparkSession, target: str, rel_paths: list[str] | None = None) -> DataFrame:
    """rel_path, is_dir, length, archive and content (bytes; NULL for folders) of archived entries, all
    of them or only those named."""
    ship_package(spark)
    index = read_index(spark, target)
    if rel_paths is not None:
        index = index.where(F.col("rel_path").isin(rel_paths))
    contents = _from_archives(index.where("NOT is_dir"), target, whole=True).withColumnRenamed("found", "content")
    return index.join(contents, "rel_path", "left").select("rel_path", "is_dir", "length", "archive", "content")
