"""File-system listings of a source tree and its backup: inventory, usage, walks and sync plans.

A listing row is one entry of a tree (``root``, absolute ``path``, ``is_dir``, ``length``, ...).
The same (root, path) may be listed twice with the same attributes; every query counts it once.
Ancestor directories are generated per entry with array functions and aggregated, so even the
root, which is an ancestor of everything, is combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.ordering import with_running_total
from millrace.functions.text import base_name, is_hidden_name, parent_path
from millrace.session import staged
from millrace.sources.tables import read_table

# Target size of a compacted file: one HDFS block.
BLOCK_BYTES = 134217728
#: Directories of a tree that are sent to every task at most.
BROADCAST_ROWS = 100_000


def distinct_entries(listing: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """One row per (root, path) with the given attributes (all when None).

    Repeated listing rows collapse to the one with the lowest entry_id, so the choice is
    repeatable even if their attributes disagree. Naming the attributes a query needs keeps the
    scan to those columns.
    """
    attrs = attributes or [c for c in listing.columns if c not in ("root", "path", "entry_id")]
    picked = listing.groupBy("root", "path").agg(F.min_by(F.struct(*attrs), "entry_id").alias("e"))
    return picked.select("root", "path", *[F.col(f"e.{c}").alias(c) for c in attrs])


def listing_entries(spark: SparkSession, tables_dir: str, attributes: list[str] | None = None) -> DataFrame:
    return distinct_entries(read_table(spark, tables_dir, "fs_listing"), attributes)


def relative_path(path: str = "path", root: str = "root") -> Column:
    """The path with its root removed, starting with '/'."""
    return F.expr(f"substr({path}, length({root}) + 1)")


def depth(path: str = "path", root: str = "root") -> Column:
    """Number of '/' in the path after its root: 1 for a root's direct children."""
    rel = relative_path(path, root)
    return (F.length(rel) - F.length(F.regexp_replace(rel, "/", ""))).cast("int")


def ancestors(path: str = "path", root: str = "root") -> Column:
    """Array of the proper ancestor directories of a path, from the root down, root included."""
    rel = relative_path(path, root)
    pieces = F.split(rel, "/")
    parts = F.slice(pieces, 2, F.size(pieces))  # drop the empty piece before the first '/'
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.when(i == 0, F.col(root)).otherwise(
            F.concat(F.col(root), F.lit("/"), F.array_join(F.slice(parts, 1, i), "/"))
        ),
    )


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed entry with its parent, name and depth, directories included."""
    e = listing_entries(spark, tables_dir, ["is_dir", "length", "modified"])
    return e.select(
        "root",
        "path",
        parent_path("path").alias("parent"),
        base_name("path").alias("name"),
        depth().alias("depth"),
        "is_dir",
        "length",
        "modified",
    )


def directory_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes at any depth below every directory of both trees, the roots included."""
    files = listing_entries(spark, tables_dir, ["is_dir", "length"]).where(~F.col("is_dir"))
    per_dir = files.select("root", F.explode(ancestors()).alias("dir"), "length")
    return per_dir.groupBy("root", "dir").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")
    )


def owner_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tree and owner: directories, files, bytes and zero-byte files held."""
    e = listing_entries(spark, tables_dir, ["is_dir", "length", "owner"])
    is_file = ~F.col("is_dir")
    return e.groupBy("root", "owner").agg(
        F.count_if(F.col("is_dir")).alias("dirs"),
        F.count_if(is_file).alias("files"),
        F.coalesce(F.sum(F.when(is_file, F.col("length"))), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(is_file & (F.col("length") == 0)).alias("zero_byte_files"),
    )


def walk_tree(entries: DataFrame) -> DataFrame:
    """root, path, depth, is_dir of the entries that a walk from their root down finds.

    ``entries`` needs root, path and is_dir, one row per entry. An entry whose parent isn't a listed
    directory is not found, nor is anything below it. Each level of directories is joined to the one
    above, so the work follows the number of directories, not how much lies below the top ones.
    """
    listed = entries.select("root", "path", parent_path("path").alias("parent"), depth().alias("depth"), "is_dir")
    listed = staged(listed.where("depth > 0"), "tree_entries")
    dirs = listed.where("is_dir").select("root", "path", "parent", "depth")
    found = dirs.where("depth = 1 AND parent = root")
    levels, reached = [], 0
    while (count := (level := staged(found, "tree_level")).count()) > 0:
        levels.append(level)
        reached += count
        found = _below(level, count, dirs.where(F.col("depth") == len(levels) + 1))
    top = listed.where("parent = root")
    deeper = _below(reduce(DataFrame.unionByName, [level, *levels]), reached, listed.where("parent != root"))
    return top.unionByName(deeper).select("root", "path", "depth", "is_dir")


def _below(parents: DataFrame, count: int, entries: DataFrame) -> DataFrame:
    """The entries that lie directly in one of ``count`` directories, which are broadcast if they are few."""
    parents = parents.select("root", F.col("path").alias("parent"))
    return entries.join(F.broadcast(parents) if count <= BROADCAST_ROWS else parents, ["root", "parent"], "left_semi").select(*entries.columns)


def recursive_tree_walk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries reachable from their root through listed directories, with their depth."""
    return walk_tree(listing_entries(spark, tables_dir, ["is_dir"]))


def small_file_report(spark: SparkSession, tables_dir: str, root: str = "/warehouse", target: int = BLOCK_BYTES) -> DataFrame:
    """Directories of ``root`` whose visible files would fit in fewer block-sized files."""
    listing = read_table(spark, tables_dir, "fs_listing").where(F.col("root") == root)
    files = distinct_entries(listing, ["is_dir", "length"]).where(~F.col("is_dir"))
    visible = files.where(~is_hidden_name(base_name("path")))
    per_dir = visible.groupBy(parent_path("path").alias("dir")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("total_bytes")
    )
    planned = per_dir.withColumn(
        "target_files", F.greatest(F.lit(1), F.ceil(F.col("total_bytes") / F.lit(target))).cast("long")
    )
    return planned.where(F.col("target_files") < F.col("files"))


# Attributes the sync plan compares.
SYNC_ATTRIBUTES = ["is_dir", "length", "checksum", "modified"]


def tree_pair(entries: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Full outer join of the two trees on the path relative to each root."""

    def side(root: str, prefix: str) -> DataFrame:
        t = entries.where(F.col("root") == root)
        return t.select(
            relative_path().alias("rel_path"),
            *[F.col(c).alias(f"{prefix}_{c}") for c in ("is_dir", "length", "checksum", "modified")],
        )

    return side(source_root, "s").join(side(target_root, "t"), "rel_path", "full_outer")


def sync_plan(entries: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """rel_path, is_dir, action, bytes: what a copy of ``source_root`` onto ``target_root`` must do.

    copy (new file), mkdir (new directory, or one where the target has a file), delete (only in the
    target), update (file whose length or checksum differs, or one where the target has a
    directory), skip (same, or a directory in both).
    """
    p = tree_pair(entries, source_root, target_root)
    in_s, in_t = F.col("s_is_dir").isNotNull(), F.col("t_is_dir").isNotNull()
    same_file = (F.col("s_length") == F.col("t_length")) & (
        F.col("s_checksum").isNull() | F.col("t_checksum").isNull() | (F.col("s_checksum") == F.col("t_checksum"))
    )
    action = (
        F.when(~in_s, "delete")
        .when(F.col("s_is_dir"), F.when(in_t & F.col("t_is_dir"), "skip").otherwise("mkdir"))
        .when(~in_t, "copy")
        .when(~F.col("t_is_dir") & same_file, "skip")
        .otherwise("update")
    )
    planned = p.select(
        "rel_path", F.coalesce("s_is_dir", "t_is_dir").alias("is_dir"), action.alias("action"), "s_length", "t_length"
    )
    size = (
        F.when(F.col("action").isin("copy", "update"), F.col("s_length"))
        .when(F.col("action") == "delete", F.col("t_length"))
        .otherwise(F.lit(0))
    )
    return planned.select("rel_path", "is_dir", "action", size.cast("long").alias("bytes"))


def dataset_sync_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan that copies /warehouse onto /backup/warehouse."""
    return sync_plan(listing_entries(spark, tables_dir, SYNC_ATTRIBUTES), "/warehouse", "/backup/warehouse")


def deal_by_size(files: DataFrame, path: str, size: str, tasks: int, task: str = "task") -> DataFrame:
    """Adds ``task``, a number from 1 to ``tasks``, so that every task gets about the same number of bytes.

    Files are lined up in an order that mixes large with small ones, and the line is cut into
    equal lengths; a file belongs to the piece in which it starts. So no task has more than an
    equal share plus its last file. The order depends on the paths only, and so does the result.
    """
    lined = with_running_total(files, [F.xxhash64(path), path], size, "_before")
    total = files.agg(F.coalesce(F.sum(F.col(size).cast("decimal(38,0)")), F.lit(0))).first()[0]
    share = F.lit(max(1, -(-int(total) // tasks))).cast("decimal(38,0)")
    # Empty files at the very end of the line start where the last piece ends.
    piece = F.least(F.floor(F.col("_before") / share), F.lit(tasks - 1)) + 1
    if not total:
        piece = F.pmod(F.xxhash64(path), F.lit(tasks)) + 1
    return lined.withColumn(task, piece.cast("int")).drop("_before")


def copy_task_plan(spark: SparkSession, tables_dir: str, tasks: int = 20) -> DataFrame:
    """The files that the sync of /warehouse to its backup has to move, dealt to copy tasks by size."""
    moved = dataset_sync_job(spark, tables_dir).where(F.col("action").isin("copy", "update") & ~F.col("is_dir"))
    return deal_by_size(staged(moved.select("rel_path", "bytes"), "files_to_copy"), "rel_path", "bytes", tasks)


def verify_sync(entries: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """status, entries, bytes: how the target tree compares with the source after a sync."""
    p = tree_pair(entries, source_root, target_root)
    in_s, in_t = F.col("s_is_dir").isNotNull(), F.col("t_is_dir").isNotNull()
    both_files = ~F.col("s_is_dir") & ~F.col("t_is_dir")
    differs = both_files & (
        (F.col("s_length") != F.col("t_length"))
        | (F.col("s_checksum").isNotNull() & F.col("t_checksum").isNotNull() & (F.col("s_checksum") != F.col("t_checksum")))
    )
    status = F.when(~in_t, "missing").when(~in_s, "extra").when(differs, "differs").otherwise("same")
    size = F.when(F.col("status") == "extra", F.col("t_length")).otherwise(F.col("s_length"))
    return (
        p.withColumn("status", status)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum(size).cast("long").alias("bytes"))
    )


def sync_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries missing from, differing in, extra in or the same in /backup/warehouse."""
    return verify_sync(listing_entries(spark, tables_dir, SYNC_ATTRIBUTES), "/warehouse", "/backup/warehouse")


_E = "SELECT DISTINCT ON (root, path) * FROM fs_listing ORDER BY root, path, entry_id"
_DEPTH = "(length(substr(path, length(root) + 1)) - length(replace(substr(path, length(root) + 1), '/', '')))::INT"

FILE_INVENTORY_SQL = f"""
WITH e AS ({_E})
SELECT root, path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent, regexp_extract(path, '[^/]*$') AS name,
       {_DEPTH} AS depth, is_dir, length, modified FROM e
"""

DIRECTORY_USAGE_SQL = f"""
WITH e AS ({_E}),
f AS (SELECT root, path, length, string_split(substr(path, length(root) + 2), '/') AS parts FROM e WHERE NOT is_dir),
a AS (SELECT root, length, CASE WHEN i = 0 THEN root ELSE root || '/' || array_to_string(parts[1:i], '/') END AS dir
      FROM f, range(0, len(parts)) t(i))
SELECT root, dir, count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes FROM a GROUP BY root, dir
"""

OWNER_USAGE_SQL = f"""
WITH e AS ({_E})
SELECT root, owner, count(*) FILTER (WHERE is_dir)::BIGINT AS dirs, count(*) FILTER (WHERE NOT is_dir)::BIGINT AS files,
       coalesce(sum(length) FILTER (WHERE NOT is_dir), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE NOT is_dir AND length = 0)::BIGINT AS zero_byte_files
FROM e GROUP BY root, owner
"""

RECURSIVE_TREE_WALK_SQL = f"""
WITH RECURSIVE e AS ({_E}),
walk(root, path, depth, is_dir) AS (
  SELECT root, path, 1, is_dir FROM e WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) = root
  UNION ALL
  SELECT c.root, c.path, w.depth + 1, c.is_dir FROM walk w JOIN e c
    ON c.root = w.root AND regexp_extract(c.path, '^(.*)/[^/]*$', 1) = w.path WHERE w.is_dir)
SELECT root, path, depth, is_dir FROM walk
"""

SMALL_FILE_REPORT_SQL = f"""
WITH e AS ({_E}),
f AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, length FROM e
      WHERE root = '/warehouse' AND NOT is_dir AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')),
g AS (SELECT dir, count(*)::BIGINT AS files, sum(length)::BIGINT AS total_bytes FROM f GROUP BY dir)
SELECT dir, files, total_bytes, greatest(1, ceil(total_bytes / {BLOCK_BYTES}))::BIGINT AS target_files
FROM g WHERE greatest(1, ceil(total_bytes / {BLOCK_BYTES})) < files
"""

_PAIR = f"""
WITH e AS ({_E}),
s AS (SELECT substr(path, length(root) + 1) AS rel_path, is_dir, length, checksum FROM e WHERE root = '/warehouse'),
t AS (SELECT substr(path, length(root) + 1) AS rel_path, is_dir, length, checksum FROM e WHERE root = '/backup/warehouse'),
p AS (SELECT coalesce(s.rel_path, t.rel_path) AS rel_path, s.is_dir AS s_dir, t.is_dir AS t_dir,
             s.length AS s_len, t.length AS t_len, s.checksum AS s_ck, t.checksum AS t_ck
      FROM s FULL OUTER JOIN t ON s.rel_path = t.rel_path)
"""

DATASET_SYNC_JOB_SQL = (
    _PAIR
    + """, a AS (SELECT rel_path, coalesce(s_dir, t_dir) AS is_dir, s_len, t_len,
       CASE WHEN s_dir IS NULL THEN 'delete' WHEN s_dir AND t_dir THEN 'skip' WHEN s_dir THEN 'mkdir' WHEN t_dir IS NULL THEN 'copy'
            WHEN NOT t_dir AND s_len = t_len AND (s_ck IS NULL OR t_ck IS NULL OR s_ck = t_ck) THEN 'skip' ELSE 'update' END AS action FROM p)
SELECT rel_path, is_dir, action,
       (CASE WHEN action IN ('copy', 'update') THEN s_len WHEN action = 'delete' THEN t_len ELSE 0 END)::BIGINT AS bytes
FROM a
"""
)

SYNC_VERIFICATION_SQL = (
    _PAIR
    + """, st AS (SELECT *, CASE WHEN t_dir IS NULL THEN 'missing' WHEN s_dir IS NULL THEN 'extra'
       WHEN NOT s_dir AND NOT t_dir AND (s_len <> t_len OR (s_ck IS NOT NULL AND t_ck IS NOT NULL AND s_ck <> t_ck)) THEN 'differs'
       ELSE 'same' END AS status FROM p)
SELECT status, count(*)::BIGINT AS entries,
       sum(CASE WHEN status = 'extra' THEN t_len ELSE s_len END)::BIGINT AS bytes FROM st GROUP BY status
"""
)
