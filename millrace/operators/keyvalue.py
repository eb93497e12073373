"""Outputs of earlier counting runs: 'key<TAB>value' lines under run folders.

Merging them is the classic sum-by-key reduce; the other queries check their layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.ordering import with_position
from millrace.functions.parse import MINUS_DIGITS, key_value, strict_long
from millrace.functions.text import base_name, parent_path
from millrace.session import scratch_path
from millrace.sinks.text import write_kv_text
from millrace.sources.tables import current_lines_sql, read_current_lines


def split_key_value(lines: DataFrame, separator: str = "\t") -> DataFrame:
    """file_path, line_offset, key, value: each line split at its first separator."""
    k, v = key_value("line", separator)
    return lines.select("file_path", "line_offset", k.alias("key"), v.alias("value"))


def kv_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current key-value lines split into key and value at the first TAB."""
    return split_key_value(read_current_lines(spark, tables_dir, "kv_lines"))


def with_valid_values(kv: DataFrame) -> DataFrame:
    """Adds ``number``: the value as BIGINT when it is exactly an optional '-' and digits in range."""
    return kv.withColumn("number", strict_long("value", MINUS_DIGITS))


def exact_total(number: str = "number") -> Column:
    """The sum of a BIGINT column, NULL if it doesn't fit in BIGINT. It is exact on the way, so values that
    cancel each other out do no harm, and one huge key doesn't fail the others."""
    return F.sum(F.col(number).cast("decimal(38,0)")).try_cast("bigint")


def sum_by_key(kv: DataFrame) -> DataFrame:
    """key, total, lines: the sum and count of valid values per key (keys with none are left out)."""
    valid = with_valid_values(kv).where(F.col("number").isNotNull())
    return valid.groupBy("key").agg(exact_total().alias("total"), F.count(F.lit(1)).alias("lines"))


def group_values(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Each key with the ascending list of all its values, repeats kept, and the list's length.

    Equal values are counted first, so each crosses the shuffle once however often it occurs; the list,
    which is the result, is written out at the very end.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    lists = counted.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), "n"))).alias("p"), F.sum("n").alias("n_values"))
    repeated = F.flatten(F.transform("p", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return lists.select(key, repeated.alias(name), "n_values")


def job_output_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per key over all earlier runs' outputs, run as a job that also writes them as text;
    malformed values are set aside."""
    totals = stage_totals(read_current_lines(spark, tables_dir, "kv_lines"))
    write_totals(totals, scratch_path(spark, "merged_outputs"))
    return totals.where("lines > 0").select("key", "total", "lines")


def stage_totals(lines: DataFrame) -> DataFrame:
    """key, total and lines of valid values, and the key's invalid lines, written to the shared scratch
    folder so that text, counters and result come from one pass over the input."""
    spark = lines.sparkSession
    path = scratch_path(spark, "key_totals")
    with_valid_values(split_key_value(lines)).groupBy("key").agg(
        exact_total().alias("total"),
        F.count("number").alias("lines"),
        F.count_if(F.col("number").isNull()).alias("invalid"),
    ).write.parquet(path)
    return spark.read.parquet(path)


def write_totals(totals: DataFrame, output_dir: str) -> dict[str, int]:
    """Write 'key<TAB>total' text sorted by key and return the run's counters.

    Keys whose total is beyond BIGINT are counted, not written."""
    write_kv_text(totals.where("total IS NOT NULL"), "key", "total", output_dir)
    invalid, beyond = totals.agg(F.sum("invalid"), F.count_if(F.expr("lines > 0 AND total IS NULL"))).first()
    return {"invalid_lines": int(invalid or 0), "keys_beyond_bigint": int(beyond)}


def run_job_output_merge(lines: DataFrame, output_dir: str, rejects_dir: str | None = None) -> dict[str, int]:
    """Merge key-value lines and write 'key<TAB>total' text sorted by key.

    Lines whose value is not a valid integer are counted and, if ``rejects_dir`` is given,
    written there with their file and offset. Returns the counters of the run.
    """
    if rejects_dir is not None:
        bad = with_valid_values(split_key_value(lines)).where(F.col("number").isNull())
        bad.select("file_path", "line_offset", "key", "value").write.mode("errorifexists").parquet(rejects_dir)
    return write_totals(stage_totals(lines), output_dir)


def run_changes(lines: DataFrame) -> DataFrame:
    """run, key, old_total, new_total: keys whose total differs from the one in the run before.

    A run is the folder that holds its files, and runs follow each other by their earliest landing. A
    key that only one of two successive runs has is a change too, with NULL for the other's total.
    """
    spark = lines.sparkSession
    key, value = key_value("line")
    kv = lines.select(base_name(parent_path("file_path")).alias("run"), "landed_at", key.alias("key"), value.alias("value"))
    path = scratch_path(spark, "run_totals")
    with_valid_values(kv).groupBy("run", "key").agg(
        exact_total().alias("total"), F.min("landed_at").alias("first_landed")
    ).write.parquet(path)
    totals = spark.read.parquet(path)
    runs = with_position(totals.groupBy("run").agg(F.min("first_landed").alias("first_landed")), ["first_landed", "run"])
    runs = runs.select("pos", "run")
    counted = totals.where(F.col("total").isNotNull()).join(runs, "run").select("pos", "key", F.col("total").alias("new_total"))
    before = counted.select((F.col("pos") + 1).alias("pos"), "key", F.col("new_total").alias("old_total"))
    changed = counted.join(before, ["pos", "key"], "full_outer").where(~F.col("old_total").eqNullSafe(F.col("new_total")))
    return changed.join(runs, "pos").select("run", "key", "old_total", "new_total")


def run_output_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that each counting run added, lost or counted differently from the run before it."""
    return run_changes(read_current_lines(spark, tables_dir, "kv_lines"))


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged totals ordered by key (UTF-8 byte order), with a 1-based position."""
    merged = sum_by_key(kv_text_scan(spark, tables_dir)).select("key", "total")
    return with_position(merged, ["key"]).select("pos", "key", "total")


def sorted_output_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output file: lines, lines whose key is less than the previous line's key, and sorted.

    The previous line is found by an equi-join on the byte offset where it ends (offset plus
    UTF-8 length plus a one- or two-byte terminator), not by a per-file window, so a very large
    file is compared in parallel like any other.
    """
    lines = read_current_lines(spark, tables_dir, "kv_lines")
    keyed = lines.select(
        "file_path",
        "line_offset",
        F.split("line", "\t", 2).getItem(0).alias("key"),
        (F.col("line_offset") + F.octet_length("line")).alias("end"),
    )
    ends = keyed.select(
        "file_path",
        F.explode(F.array(F.col("end") + 1, F.col("end") + 2)).alias("line_offset"),
        F.col("key").alias("prev_key"),
        F.col("line_offset").alias("prev_offset"),
    )
    # After an empty line two lines can seem to end here; the later one is the line before.
    paired = keyed.join(ends, ["file_path", "line_offset"], "left").groupBy("file_path", "line_offset").agg(
        F.max("key").alias("key"), F.max_by("prev_key", "prev_offset").alias("prev_key")
    )
    return paired.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("key") < F.col("prev_key")).alias("out_of_order"),
    ).withColumn("sorted", F.col("out_of_order") == 0)


_KV = f"""
WITH cur AS ({current_lines_sql('kv_lines')}),
kv AS (SELECT file_path, line_offset,
              CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
              CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
       FROM cur)
"""

KV_TEXT_SCAN_SQL = _KV + "SELECT * FROM kv"

JOB_OUTPUT_MERGE_SQL = (
    _KV
    + """, v AS (SELECT key, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS n FROM kv)
SELECT key, sum(n)::BIGINT AS total, count(*)::BIGINT AS lines FROM v WHERE n IS NOT NULL GROUP BY key
"""
)

SORT_BY_KEY_SQL = f"""
WITH m AS ({JOB_OUTPUT_MERGE_SQL})
SELECT row_number() OVER (ORDER BY key COLLATE "binary")::BIGINT AS pos, key, total FROM m
"""

RUN_OUTPUT_CHANGES_SQL = f"""
WITH cur AS (SELECT *, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS run FROM ({current_lines_sql('kv_lines')})),
r AS (SELECT run, row_number() OVER (ORDER BY min(landed_at), run COLLATE "binary") AS pos FROM cur GROUP BY run),
v AS (SELECT run, split_part(line, chr(9), 1) AS key,
             CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value FROM cur),
t AS (SELECT pos, key, sum(TRY_CAST(value AS BIGINT))::BIGINT AS total FROM v JOIN r USING (run)
      WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL GROUP BY pos, key),
c AS (SELECT coalesce(n.pos, o.pos + 1) AS pos, coalesce(n.key, o.key) AS key, o.total AS old_total, n.total AS new_total
      FROM t n FULL JOIN t o ON n.pos = o.pos + 1 AND n.key = o.key)
SELECT run, key, old_total, new_total FROM c JOIN r USING (pos) WHERE old_total IS DISTINCT FROM new_total
"""

SORTED_OUTPUT_CHECK_SQL = f"""
WITH cur AS ({current_lines_sql('kv_lines')}),
k AS (SELECT file_path, line_offset, split_part(line, chr(9), 1) AS key FROM cur),
p AS (SELECT file_path, key, lag(key) OVER (PARTITION BY file_path ORDER BY line_offset) AS prev FROM k)
SELECT file_path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE key < prev)::BIGINT AS out_of_order,
       count(*) FILTER (WHERE key < prev) = 0 AS sorted
FROM p GROUP BY file_path
"""

SAVE_MODES_SQL = f"SELECT file_path, line_offset, line FROM ({current_lines_sql('kv_lines')})"
