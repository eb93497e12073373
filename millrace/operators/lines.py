"""Queries about the landed lines themselves: deliveries, provenance, layout and samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.ordering import with_previous
from millrace.functions.parse import MINUS_DIGITS, WEATHER_MISSING, key_value, strict_long
from millrace.functions.text import (
    base_name,
    edge_host,
    folder_date,
    glob_to_regex,
    is_hidden_name,
    is_visible_path,
    utf8_length,
)
from millrace.session import broadcast_if_small, staged
from millrace.sources.tables import (
    LINE_TABLES,
    current_lines,
    current_lines_sql,
    read_current_lines,
    read_table,
)

# Files larger than this are not returned whole: their content is left NULL.
WHOLE_FILE_LIMIT = 64 * 1024 * 1024


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once: copies, distinct landings, first and last landing time."""
    lines = read_table(spark, tables_dir, "text_lines")
    # Per landing first, then per line: both steps combine map-side, so even a line delivered
    # millions of times reaches its reducer as one row per map task.
    per_landing = lines.groupBy("file_path", "line_offset", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    g = per_landing.groupBy("file_path", "line_offset").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return g.where(F.col("copies") > 1)


def line_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, empty lines, bytes, longest line and whether the first line has a BOM."""
    lines = read_current_lines(spark, tables_dir, "text_lines")
    n = utf8_length("line")
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.sum(n).cast("long").alias("bytes"),
        F.max(n).cast("long").alias("max_line_bytes"),
        F.min_by(F.col("line").startswith("\ufeff"), "line_offset").alias("has_bom"),
    )


def file_completeness(lines: DataFrame) -> DataFrame:
    """Whether the lines of each ``source`` and ``file_path`` follow each other without lost or doubled bytes.

    A line ends after its bytes; one or two more are its line break. A larger distance to the next
    line is a gap, a smaller one an overlap. Lines are compared across the whole sorted table, so a
    file may be larger than a task.
    """
    length = F.octet_length("line").cast("bigint")
    current = lines.groupBy("source", "file_path", "line_offset").agg(F.max_by(length, "landed_at").alias("bytes"))
    ends = current.select("source", "file_path", "line_offset", (F.col("line_offset") + F.col("bytes")).alias("end"))
    distance = F.col("line_offset") - F.col("prev_end")
    return with_previous(ends, ["source", "file_path"], ["line_offset"], ["end"]).groupBy("source", "file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_offset").alias("first_offset"),
        F.max_by("end", "line_offset").alias("end_offset"),
        F.count_if(distance > 2).alias("gaps"),
        F.coalesce(F.sum(F.when(distance > 2, distance)), F.lit(0)).alias("gap_bytes"),
        F.count_if(distance < 1).alias("overlaps"),
    )


def landed_file_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps and overlaps in every landed file of all feeds."""
    feeds = [read_table(spark, tables_dir, t).withColumn("source", F.lit(t)) for t in LINE_TABLES]
    return file_completeness(reduce(DataFrame.unionByName, feeds))


def scan_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current line tagged with its file name, landing folder date, edge host and hidden flag."""
    lines = read_current_lines(spark, tables_dir, "text_lines")
    name = base_name("file_path")
    return lines.select(
        "file_path",
        "line_offset",
        name.alias("file_name"),
        folder_date("file_path").alias("folder_date"),
        edge_host("file_path").alias("host"),
        is_hidden_name(name).alias("hidden"),
    )


def lines_matching(lines: DataFrame, globs: list[str]) -> DataFrame:
    """Lines of visible files whose path matches at least one glob; each file counts once."""
    matched = None
    for g in globs:
        cond = F.col("file_path").rlike(glob_to_regex(g))
        matched = cond if matched is None else matched | cond
    return lines.where(matched & is_visible_path("file_path"))


# Two inputs of the word job read as one: the first ten landing days and the firehose.
MULTI_PATH_GLOBS = ["/landing/words/dt=2026-01-0?/*/*", "/landing/words/firehose/*"]


def multi_path_scan(spark: SparkSession, tables_dir: str, globs: list[str] | None = None) -> DataFrame:
    """Current lines of every visible word file matched by any of several folder and file globs."""
    text = read_table(spark, tables_dir, "text_lines")
    chosen = lines_matching(text, globs or MULTI_PATH_GLOBS)
    return current_lines(chosen).select("file_path", "line_offset", "line")


def name_filtered(lines: DataFrame, name_glob: str) -> DataFrame:
    """Lines of visible files whose base name matches a user glob (case-sensitive)."""
    name = base_name("file_path")
    return lines.where(~is_hidden_name(name) & name.rlike(glob_to_regex(name_glob)))


def hidden_file_filter(spark: SparkSession, tables_dir: str, name_glob: str = "*.txt") -> DataFrame:
    """Current lines of visible word files whose base name matches '*.txt'."""
    text = read_table(spark, tables_dir, "text_lines")
    return current_lines(name_filtered(text, name_glob)).select("file_path", "line_offset", "line")


def whole_files(lines: DataFrame, limit: int = WHOLE_FILE_LIMIT) -> DataFrame:
    """One row per file: content (lines in offset order joined by LF), lines and bytes.

    Sizes are summed first with a combinable aggregate; only files within ``limit`` bytes are
    gathered into one row, so a very large file never has to fit in one task's memory. The few larger
    ones are known by then and dropped before their lines are shuffled.
    """
    sizes = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum(utf8_length("line")) + F.count(F.lit(1)) - 1).cast("long").alias("bytes"),
    )
    sizes = staged(sizes, "file_sizes")
    large = broadcast_if_small(sizes.where(F.col("bytes") > limit).select("file_path"))
    gathered = (
        lines.join(large, "file_path", "left_anti")
        .groupBy("file_path")
        .agg(F.array_sort(F.collect_list(F.struct("line_offset", "line"))).alias("parts"))
        .select("file_path", F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("content"))
    )
    return sizes.join(gathered, "file_path", "left").select("file_path", "content", "lines", "bytes")


def whole_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visible word file as one row with its whole content."""
    return whole_files(read_current_lines(spark, tables_dir, "text_lines", visible_only=True))


def tagged_line_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines of all five landed feeds in one dataset, each tagged with its feed."""
    parts = [
        read_current_lines(spark, tables_dir, t).select(
            F.lit(t).alias("source"), "file_path", "line_offset", "line"
        )
        for t in LINE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weather_reason():
    """The first malformation of a weather line, or 'ok'."""
    line = F.col("line")
    return (
        F.when(F.length(line) < 24, "short")
        .when(~F.substring(line, 19, 1).isin("+", "-"), "bad_sign")
        .when(~F.substring(line, 1, 24).rlike(r"^[0-9]{18}.[0-9]{5}\z"), "bad_digit")
        .when(F.substring(line, 19, 5) == WEATHER_MISSING, "missing")
        .otherwise("ok")
    )


def kv_reason():
    """The first malformation of a key-value line, or 'ok'."""
    _, value = key_value("line")
    return (
        F.when(~F.col("line").contains("\t"), "no_tab")
        .when(strict_long(value, MINUS_DIGITS).isNull(), "bad_value")
        .otherwise("ok")
    )


def classified_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current weather and key-value line with its source and reason."""
    weather = read_current_lines(spark, tables_dir, "weather_lines").select(
        F.lit("weather").alias("source"), "file_path", "line_offset", weather_reason().alias("reason")
    )
    kv = read_current_lines(spark, tables_dir, "kv_lines").select(
        F.lit("kv").alias("source"), "file_path", "line_offset", kv_reason().alias("reason")
    )
    return weather.unionByName(kv)


def malformed_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per source and reason; bad records are counted, never fatal."""
    return classified_records(spark, tables_dir).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("lines"))


def sample_lines(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each line independently with probability ``fraction``.

    The decision is a hash of the seed and the line's identity, not of its position in a
    partition, so the sample is the same however the input is split or ordered.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), "file_path", "line_offset"), F.lit(buckets))
    return lines.where(h < F.lit(int(round(fraction * buckets))))


def sampled_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable one-percent sample of the current lines of visible word files."""
    lines = read_current_lines(spark, tables_dir, "text_lines", visible_only=True)
    return sample_lines(lines, fraction, seed).select("file_path", "line_offset", "line")


_TEXT = current_lines_sql("text_lines")
_VIS = "NOT regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[_.]')"

DUPLICATE_LINE_REPORT_SQL = """
SELECT file_path, line_offset, count(*)::BIGINT AS copies, count(DISTINCT landed_at)::BIGINT AS landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM text_lines GROUP BY file_path, line_offset HAVING count(*) > 1
"""

LINE_LENGTH_PROFILE_SQL = f"""
WITH cur AS ({_TEXT})
SELECT file_path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines,
       sum(octet_length(encode(line)))::BIGINT AS bytes, max(octet_length(encode(line)))::BIGINT AS max_line_bytes,
       arg_min(starts_with(line, chr(65279)), line_offset) AS has_bom
FROM cur GROUP BY file_path
"""

LANDED_FILE_COMPLETENESS_SQL = f"""
WITH c AS ({" UNION ALL ".join(f"SELECT '{t}' AS source, * FROM ({current_lines_sql(t)})" for t in LINE_TABLES)}),
e AS (SELECT source, file_path, line_offset, line_offset + octet_length(encode(line)) AS line_end FROM c),
d AS (SELECT *, line_offset - lag(line_end) OVER (PARTITION BY source, file_path ORDER BY line_offset) AS distance FROM e)
SELECT source, file_path, count(*)::BIGINT AS lines, min(line_offset) AS first_offset, arg_max(line_end, line_offset)::BIGINT AS end_offset,
       count(*) FILTER (WHERE distance > 2)::BIGINT AS gaps, coalesce(sum(distance) FILTER (WHERE distance > 2), 0)::BIGINT AS gap_bytes,
       count(*) FILTER (WHERE distance < 1)::BIGINT AS overlaps
FROM d GROUP BY source, file_path
"""

SCAN_PROVENANCE_SQL = f"""
WITH cur AS ({_TEXT})
SELECT file_path, line_offset, regexp_extract(file_path, '[^/]*$') AS file_name,
       TRY_CAST(nullif(regexp_extract(file_path, '/dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE) AS folder_date,
       nullif(regexp_extract(file_path, '/(edge-[0-9]+)/', 1), '') AS host,
       regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[_.]') AS hidden
FROM cur
"""

MULTI_PATH_SCAN_SQL = f"""
WITH cur AS ({_TEXT})
SELECT file_path, line_offset, line FROM cur
WHERE {_VIS} AND (regexp_full_match(file_path, '/landing/words/dt=2026-01-0[^/]/[^/]*/[^/]*')
                  OR regexp_full_match(file_path, '/landing/words/firehose/[^/]*'))
"""

HIDDEN_FILE_FILTER_SQL = f"""
WITH cur AS ({_TEXT})
SELECT file_path, line_offset, line FROM cur WHERE {_VIS} AND regexp_extract(file_path, '[^/]*$') LIKE '%.txt'
"""

WHOLE_FILE_SCAN_SQL = f"""
WITH cur AS ({current_lines_sql('text_lines', visible_only=True)})
SELECT file_path, CASE WHEN sum(octet_length(encode(line))) + count(*) - 1 <= {WHOLE_FILE_LIMIT}
                       THEN string_agg(line, chr(10) ORDER BY line_offset) END AS content,
       count(*)::BIGINT AS lines, (sum(octet_length(encode(line))) + count(*) - 1)::BIGINT AS bytes
FROM cur GROUP BY file_path
"""

TAGGED_LINE_UNION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, file_path, line_offset, line FROM ({current_lines_sql(t)})" for t in LINE_TABLES
)

MALFORMED_RECORD_COUNTS_SQL = f"""
WITH w AS ({current_lines_sql('weather_lines')}), k AS ({current_lines_sql('kv_lines')}),
r AS (
  SELECT 'weather' AS source,
         CASE WHEN length(line) < 24 THEN 'short'
              WHEN substr(line, 19, 1) NOT IN ('+', '-') THEN 'bad_sign'
              WHEN NOT regexp_full_match(substr(line, 1, 24), '[0-9]{{18}}.[0-9]{{5}}') THEN 'bad_digit'
              WHEN substr(line, 19, 5) = '+9999' THEN 'missing' ELSE 'ok' END AS reason FROM w
  UNION ALL
  SELECT 'kv', CASE WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
                    WHEN NOT regexp_full_match(substr(line, strpos(line, chr(9)) + 1), '-?[0-9]+')
                      OR TRY_CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) IS NULL THEN 'bad_value'
                    ELSE 'ok' END FROM k)
SELECT source, reason, count(*)::BIGINT AS lines FROM r GROUP BY source, reason
"""

COMPACT_FILES_SQL = f"""
SELECT file_path, line_offset, line,
       TRY_CAST(nullif(regexp_extract(file_path, '/dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE) AS folder_date
FROM ({current_lines_sql('text_lines', visible_only=True)})
"""
