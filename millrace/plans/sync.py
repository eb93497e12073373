"""Copying one folder tree onto another in parallel: plan, then apply.

The plan is computed by ``operators.listing.sync_plan`` from listings of both trees and is
written out before anything changes, so applying it never depends on a listing that the copy
itself alters. Copies and updates run spread over the executors; each file is written under a
temporary name beside its destination and renamed into place, so a retried or failed task
never leaves a partial file under the real name. Clearing away extra entries is opt-in and happens
only after every copy has succeeded. Nothing is destroyed: extra entries and old versions of changed
files are moved to a folder beside the target.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.listing import deal_by_size, sync_plan
from millrace.session import scratch_path, ship_package
from millrace.sources.files import filesystem_for, list_tree

RESULT_SCHEMA = "rel_path STRING, action STRING, done BOOLEAN, error STRING"


class OverlappingRoots(ValueError):
    """The source and target trees overlap, so a copy could read its own output."""


def _check_roots(source_root: str, target_root: str) -> tuple[str, str]:
    s, t = source_root.rstrip("/"), target_root.rstrip("/")
    if s == t or t.startswith(s + "/") or s.startswith(t + "/"):
        raise OverlappingRoots(f"{source_root} and {target_root} overlap")
    return s, t


def _md5_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sums = []
        for path in pdf["path"]:
            fs, p = filesystem_for(path)
            h = hashlib.md5()
            with fs.open_input_stream(p) as f:
                while True:
                    block = f.read(1 << 20)
                    if not block:
                        break
                    h.update(block)
            sums.append(h.hexdigest())
        yield pd.DataFrame({"path": pdf["path"], "checksum": sums})


def content_checksums(files: DataFrame) -> DataFrame:
    """path and checksum of the content of the files listed in ``files`` (path)."""
    return files.select("path").repartition(F.xxhash64("path")).mapInPandas(_md5_rows, "path STRING, checksum STRING")


def tree_entries(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Listings of both trees as (root, path, is_dir, length, modified, checksum).

    Content checksums are computed, in parallel, only for files present in both trees with the
    same length: those are the only ones whose comparison needs them.
    """
    s, t = _check_roots(source_root, target_root)
    listed = list_tree(spark, [s, t])
    root = F.when(F.col("path").startswith(s + "/"), F.lit(s)).otherwise(F.lit(t))
    entries = listed.withColumn("root", root)
    rel = F.expr("substr(path, length(root) + 1)")
    files = entries.where(~F.col("is_dir")).select("root", "path", "length", rel.alias("rel"))
    src = files.where(F.col("root") == s).alias("a")
    dst = files.where(F.col("root") == t).alias("b")
    pairs = src.join(dst, (F.col("a.rel") == F.col("b.rel")) & (F.col("a.length") == F.col("b.length")))
    to_hash = pairs.select(F.col("a.path").alias("path")).unionByName(pairs.select(F.col("b.path").alias("path")))
    return entries.join(content_checksums(to_hash), "path", "left").select("root", "path", "is_dir", "length", "modified", "checksum")


def plan_tree_sync(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """The sync plan for two real trees, materialised in the shared scratch folder."""
    s, t = _check_roots(source_root, target_root)
    plan = sync_plan(tree_entries(spark, s, t), s, t)
    out = scratch_path(spark, "sync_plan")
    plan.write.parquet(out)
    return spark.read.parquet(out)


def _set_aside(root: str, kept: str, rel: str) -> None:
    """Moves an entry of ``root`` to the same place under ``kept``.

    An entry that is gone is left alone, and so is one whose place is taken: a first try of the same task
    has moved the old version there, and what lies in ``root`` now is the new one.
    """
    fs, path = filesystem_for(root + rel)
    _, place = filesystem_for(kept + rel)
    found, taken = (i.type != FileType.NotFound for i in fs.get_file_info([path, place]))
    if found and not taken:
        fs.create_dir(place.rsplit("/", 1)[0], recursive=True)
        fs.move(path, place)


def _copy_file(source: str, target: str, replace: Callable[[], None]) -> None:
    """Copies a file under a temporary name, calls ``replace`` to clear its place, and moves it there.

    The temporary file is removed if any of this fails.
    """
    src_fs, src = filesystem_for(source)
    dst_fs, dst = filesystem_for(target)
    parent = dst.rsplit("/", 1)[0]
    dst_fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.sync-{uuid.uuid4().hex}.tmp"
    try:
        with src_fs.open_input_stream(src) as fin, dst_fs.open_output_stream(tmp) as fout:
            while block := fin.read(1 << 22):
                fout.write(block)
        replace()
        dst_fs.move(tmp, dst)
    except Exception:
        if dst_fs.get_file_info(tmp).type != FileType.NotFound:
            dst_fs.delete_file(tmp)
        raise


def _apply_rows(source_root: str, target_root: str, kept: str):
    def apply(rel: str, action: str) -> None:
        fs, path = filesystem_for(target_root + rel)
        if action == "make way":
            if fs.get_file_info(path).type == FileType.File:
                _set_aside(target_root, kept, rel)
        elif action == "mkdir":
            fs.create_dir(path, recursive=True)
        elif action == "copy":
            _copy_file(source_root + rel, target_root + rel, lambda: None)
        elif action == "update":
            _copy_file(source_root + rel, target_root + rel, lambda: _set_aside(target_root, kept, rel))
        elif action == "delete":
            _set_aside(target_root, kept, rel)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rel, action in zip(pdf["rel_path"], pdf["action"], strict=True):
                try:
                    apply(rel, action)
                    out.append((rel, action, True, None))
                except Exception as exc:  # reported per file; the rest of the plan still runs
                    out.append((rel, action, False, f"{type(exc).__name__}: {exc}"))
            if out:
                yield pd.DataFrame(out, columns=["rel_path", "action", "done", "error"])

    return run


def apply_sync_plan(
    spark: SparkSession,
    plan: DataFrame,
    source_root: str,
    target_root: str,
    delete: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Apply a materialised plan: directories, then copies and updates in parallel, then (if
    enabled, and if all of these succeeded) clear away the target's extra entries.

    Files are dealt to ``tasks`` (as many as shuffle partitions unless given) by their size, so that each
    task copies about the same amount.

    What is replaced or cleared away is moved to a new folder beside the target, named after it with
    ``.replaced-`` and a random ending. Returns one result row per applied entry, already written out.
    """
    s, t = _check_roots(source_root, target_root)
    kept = f"{t}.replaced-{uuid.uuid4().hex[:12]}"
    ship_package(spark)
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    results = scratch_path(spark, "sync_result")

    def run(rows: DataFrame, step: str, task: Column | None = None) -> None:
        spread = rows.repartitionById(n, F.pmod(F.xxhash64("rel_path"), F.lit(n)).cast("int") if task is None else task)
        spread.select("rel_path", "action").mapInPandas(_apply_rows(s, t, kept), RESULT_SCHEMA).write.parquet(f"{results}/step={step}")

    folders = plan.where(F.col("action") == "mkdir")
    run(folders.withColumn("action", F.lit("make way")), "0_way")
    run(folders, "1_mkdir")
    files = plan.where(F.col("action").isin("copy", "update"))
    run(deal_by_size(files, "rel_path", "bytes", n), "2_copy", F.col("task") - 1)
    done = spark.read.schema(f"{RESULT_SCHEMA}, step STRING").parquet(results)
    if delete and done.where(~F.col("done")).isEmpty():
        extra = plan.where(F.col("action") == "delete").select("rel_path", "action")
        pieces = F.split("rel_path", "/")
        above = F.transform(F.sequence(F.lit(1), F.size(pieces) - 1), lambda i: F.array_join(F.slice(pieces, 1, i), "/"))
        inner = extra.select("rel_path", F.explode(above).alias("above")).join(
            extra.select(F.col("rel_path").alias("above")), "above", "left_semi"
        )
        # The topmost entries take what is below them along, so these go first and by themselves.
        run(extra.join(inner, "rel_path", "left_anti"), "3_clear")
        run(extra.join(inner, "rel_path", "left_semi"), "4_below")
    return spark.read.schema(f"{RESULT_SCHEMA}, step STRING").parquet(results)
