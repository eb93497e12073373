"""Reading files and folders directly: lines, byte offsets, whole files and listings.

``read_lines`` is Spark's own text reader. ``read_line_offsets`` adds each line's byte offset,
which the DataFrame text reader does not expose: files are cut into fixed byte ranges that are
read in parallel, each range emitting the lines that start inside it, the way a Hadoop line
reader splits a file. ``list_tree`` lists folders level by level, every level spread over the
executors. Both use ``pyarrow.fs``, so any file system pyarrow can open (local, HDFS, S3, GCS)
works when the executors are set up for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import base_name, is_hidden_name
from millrace.session import ship_package

# Byte range read by one task of the offset reader.
CHUNK_BYTES = 64 * 1024 * 1024
# Bytes in which it looks for line breaks at once.
BLOCK_BYTES = 8 * 1024 * 1024

LISTING_SCHEMA = "path STRING, is_dir BOOLEAN, length BIGINT, modified TIMESTAMP_NTZ"


def filesystem_for(path: str):
    """A pyarrow file system and the path inside it for a URI or a local path."""
    import pyarrow.fs as pafs

    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def read_lines(
    spark: SparkSession, paths: str | list[str], name_glob: str | None = None, recursive: bool = False
) -> DataFrame:
    """One row per line of the given files, folders and globs: file_path and line.

    Hidden and in-progress files (names starting with '_' or '.') are always skipped;
    ``name_glob`` further keeps only base names it matches. Lines end at LF only, a last line
    without a newline is still a line, and Spark's reader drops a byte-order mark at the start
    of a file (use ``read_line_offsets`` to keep it).
    """
    reader = spark.read.option("lineSep", "\n")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(paths if isinstance(paths, list) else [paths])
    tagged = df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    return tagged.where(~is_hidden_name(base_name("file_path")))


def read_lines_with_provenance(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines with where they came from: file path and name, and the byte range (split) read."""
    df = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, list) else [paths])
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
        F.col("value").alias("line"),
    )


def read_whole_files(spark: SparkSession, paths: str | list[str], limit: int = 64 * 1024 * 1024) -> DataFrame:
    """One unsplit row per file: file_path, content (NULL above ``limit`` bytes) and bytes.

    Sizes come from the file listing, so a file above the limit is never loaded into a task.
    """
    listing = spark.read.format("binaryFile").load(paths).select("path", "length")
    small = listing.where(F.col("length") <= limit).select("path")
    content = spark.read.text(paths if isinstance(paths, list) else [paths], wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )
    wanted = content.join(small, "path", "left_semi")
    return listing.join(wanted, "path", "left").select(
        F.col("path").alias("file_path"), "content", F.col("length").alias("bytes")
    )


def read_listed_files(files: DataFrame) -> DataFrame:
    """path and content (bytes) of the files listed in ``files`` (path), one row each.

    Names are taken exactly: hidden files are read too, and ``*``, ``?`` and brackets mean themselves,
    unlike in the paths of Spark's own readers. A file must fit into a row, which is at most 2 GB.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, place = filesystem_for(path)
                with fs.open_input_stream(place) as data:
                    content = data.read()
                yield pa.RecordBatch.from_arrays([pa.array([path], pa.string()), pa.array([content], pa.binary())], ["path", "content"])

    ship_package(files.sparkSession)
    return files.select("path").repartition(F.xxhash64("path")).mapInArrow(read, "path STRING, content BINARY")


def _line_batches(path: str, start: int, end: int, strip_cr: bool) -> Iterator[pa.RecordBatch]:
    """Lines that start in [start, end) of a file, with their byte offsets, a block at a time."""
    fs, p = filesystem_for(path)
    with fs.open_input_file(p) as f:
        # The line starting at ``start`` belongs here only if the byte before it ends a line.
        at, inside = max(0, start - 1), start > 0
        f.seek(at)
        kept = b""
        while at < end:
            block = f.read(BLOCK_BYTES)
            data = kept + block
            if inside:
                first = data.find(b"\n") + 1
                inside = not first
                data, at = data[first or len(data) :], at + (first or len(data))
            whole = data.rfind(b"\n") + 1 if block else len(data)
            if whole and at < end:
                yield _lines(path, np.frombuffer(data, np.uint8)[:whole], at, end, strip_cr)
            kept, at = data[whole:], at + whole
            if not block:
                return


def _lines(path: str, data: np.ndarray, at: int, end: int, strip_cr: bool) -> pa.RecordBatch:
    """The lines of a block of whole lines that start before ``end``."""
    breaks = np.flatnonzero(data == 10)
    if data[-1] != 10:
        breaks = np.append(breaks, len(data))
    starts = np.concatenate([[0], breaks[:-1] + 1])
    n = int(np.searchsorted(starts, end - at))
    starts, breaks = starts[:n], breaks[:n]
    text = data != 10
    if strip_cr:
        text[:-1] &= (data[:-1] != 13) | (data[1:] != 10)
    ends = np.cumsum(text)[breaks - 1] if n else breaks
    ends = np.where(breaks > 0, ends, 0)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    values = pa.py_buffer(data[text].tobytes())
    lines = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets.tobytes()), values])
    try:
        decoded = lines.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:  # not UTF-8 throughout
        decoded = pa.array([line.decode("utf-8", errors="replace") for line in lines.to_pylist()], pa.string())
    return pa.RecordBatch.from_arrays([pa.array([path] * n, pa.string()), pa.array(starts + at), decoded], ["file_path", "offset", "line"])


def read_line_offsets(
    spark: SparkSession, files: DataFrame, chunk_bytes: int = CHUNK_BYTES, strip_cr: bool = True
) -> DataFrame:
    """file_path, offset, line for every line of the files listed in ``files`` (path, length).

    The byte-order mark, if any, stays in the first line and counts in the offsets. Each task
    reads one byte range, so a very large file is read by many tasks at once.
    """
    ranges = files.select(
        F.col("path").alias("file_path"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0).cast("long")), F.lit(chunk_bytes).cast("long"))).alias("start"),
    ).withColumn("end", F.col("start") + F.lit(chunk_bytes))
    ranges = ranges.repartition(F.xxhash64("file_path", "start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield from _line_batches(path, start, end, strip_cr)

    ship_package(spark)
    return ranges.mapInArrow(read, "file_path STRING, offset BIGINT, line STRING")


def _list_children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs

    for pdf in batches:
        out = []
        for folder in pdf["path"]:
            fs, p = filesystem_for(folder)
            prefix = folder[: len(folder) - len(p)] if folder.endswith(p) else ""
            for info in fs.get_file_info(pafs.FileSelector(p, allow_not_found=True)):
                modified = info.mtime.replace(tzinfo=None) if info.mtime is not None else None
                is_dir = info.type == pafs.FileType.Directory
                out.append((prefix + info.path, is_dir, 0 if is_dir else int(info.size or 0), modified))
        if out:
            yield pd.DataFrame(out, columns=["path", "is_dir", "length", "modified"])


def list_tree(spark: SparkSession, roots: list[str], recursive: bool = True, scratch: str | None = None) -> DataFrame:
    """Entries under ``roots``: path, is_dir, length, modified, directories included.

    Each level's folders are listed in parallel; with ``recursive`` the next level lists the
    folders just found. Every level is written to ``scratch`` (a shared folder) before the next
    one starts, so a listing is taken once even if a task is retried later.
    """
    ship_package(spark)
    from millrace.session import scratch_path

    base = scratch or scratch_path(spark, "listing")
    frontier = spark.createDataFrame([(r.rstrip("/"),) for r in roots], "path STRING")
    level = 0
    while True:
        listed = frontier.repartition(F.xxhash64("path")).mapInPandas(_list_children, LISTING_SCHEMA)
        out = f"{base}/level={level}"
        listed.write.mode("errorifexists").parquet(out)
        found = spark.read.schema(LISTING_SCHEMA).parquet(out)
        if not recursive or found.where("is_dir").limit(1).count() == 0:
            break
        frontier = found.where("is_dir").select("path")
        level += 1
    return spark.read.schema(f"{LISTING_SCHEMA}, level INT").parquet(base).drop("level")
