"""District files: quoted CSV with an unquoted header and 17 declared columns.

Two readings of the same lines exist. The plain table declaration splits at every comma and
knows nothing of quotes (``delimited_districts``); the recorded loads honour quotes and the
header (``quoted_districts``). Both are Column expressions, so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import csv_fields, field, split_fields, strict_long, unmark_null
from millrace.sources.tables import current_lines_sql, read_current_lines

# The 17 declared columns of the district table, in order.
DISTRICT_COLUMNS = (
    "id", "name", "abbreviation", "country", "type", "sort", "status", "occupied", "notes",
    "fips_state", "assoc_press", "standard_federal_region", "census_region", "census_region_name",
    "census_division", "census_division_name", "circuit_court",
)
DISTRICT_SCHEMA = ", ".join(["id BIGINT"] + [f"{c} STRING" for c in DISTRICT_COLUMNS[1:]])
# The header line that starts every district file.
DISTRICT_HEADER = ",".join(DISTRICT_COLUMNS)


def district_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_current_lines(spark, tables_dir, "district_lines")


def delimited_districts(lines: DataFrame) -> DataFrame:
    """Split at every comma, quotes kept, fields typed by position; one row per line."""
    parts = split_fields("line", ",")
    cols: list[Column] = [strict_long(unmark_null(field(parts, 0))).alias("id")]
    cols += [unmark_null(field(parts, i)).alias(c) for i, c in enumerate(DISTRICT_COLUMNS) if i > 0]
    return lines.select("file_path", "line_offset", *cols)


def delimited_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District lines read as the plain comma-delimited table declaration reads them."""
    return delimited_districts(district_lines(spark, tables_dir))


def without_headers(lines: DataFrame, header: str = DISTRICT_HEADER) -> DataFrame:
    """Drop each file's first line (offset 0) and any line equal to the header."""
    return lines.where((F.col("line_offset") != 0) & (F.col("line") != header))


def quoted_districts(lines: DataFrame, keep: tuple[str, ...] = ("file_path", "line_offset")) -> DataFrame:
    """Parse quoted CSV lines: ``parse_ok`` plus all 17 typed columns (NULL when not ok)."""
    fields = csv_fields("line")
    parsed = lines.select(*keep, "line", fields.alias("f"))
    ident = strict_long(F.get("f", 0))
    ok = F.coalesce(F.size("f") == len(DISTRICT_COLUMNS), F.lit(False)) & ident.isNotNull()
    cols = [F.when(F.col("parse_ok"), ident).alias("id")]
    cols += [F.when(F.col("parse_ok"), F.get("f", i)).alias(c) for i, c in enumerate(DISTRICT_COLUMNS) if i > 0]
    return parsed.withColumn("parse_ok", ok).select(*keep, "line", "parse_ok", *cols)


def quoted_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-less district lines parsed with quoting, each flagged by whether it parsed."""
    parsed = quoted_districts(without_headers(district_lines(spark, tables_dir)))
    return parsed.select("file_path", "line_offset", "parse_ok", "id", "name", "country", "status", "notes")


def loaded_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good district rows with their line identity (file_path, line_offset, landed_at)."""
    lines = without_headers(district_lines(spark, tables_dir))
    parsed = quoted_districts(lines, keep=("file_path", "line_offset", "landed_at"))
    return parsed.where("parse_ok").drop("parse_ok", "line")


def latest_districts(rows: DataFrame) -> DataFrame:
    """One row per id: the record of the latest landing, then greatest path, then greatest offset."""
    order = F.struct("landed_at", "file_path", "line_offset")
    payload = F.struct(*DISTRICT_COLUMNS[1:])
    winners = rows.groupBy("id").agg(F.max_by(payload, order).alias("w"))
    return winners.select("id", "w.*")


def district_counts_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of districts per country and status, each district counted once by its latest record."""
    latest = latest_districts(loaded_districts(spark, tables_dir))
    return latest.groupBy("country", "status").agg(F.count(F.lit(1)).alias("districts"))


_CUR = current_lines_sql("district_lines")
_Q = '"(?:[^"]|"")*"'
_U = '(?:[^",][^,]*)?'
_FIELD = f"(?:{_Q}|{_U})"
_UNQ = "CASE WHEN starts_with(x, '\"') THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END"

QUOTED_ROWS_SQL = f"""
WITH cur AS ({_CUR}),
h AS (SELECT * FROM cur WHERE line_offset <> 0 AND line <> '{DISTRICT_HEADER}'),
f AS (SELECT file_path, line_offset, landed_at,
             CASE WHEN regexp_full_match(line, '{_FIELD}(?:,{_FIELD})*')
                  THEN list_transform(regexp_extract_all(',' || line, ',({_Q}|[^,]*)', 1), lambda x: {_UNQ}) END AS f
      FROM h),
p AS (SELECT *, coalesce(len(f) = 17 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false) AS parse_ok FROM f)
SELECT file_path, line_offset, landed_at, parse_ok,
       CASE WHEN parse_ok THEN TRY_CAST(f[1] AS BIGINT) END AS id,
       {", ".join(f"CASE WHEN parse_ok THEN f[{i + 1}] END AS {c}" for i, c in enumerate(DISTRICT_COLUMNS) if i > 0)}
FROM p
"""

QUOTED_CSV_SCAN_SQL = f"SELECT file_path, line_offset, parse_ok, id, name, country, status, notes FROM ({QUOTED_ROWS_SQL})"

DISTRICT_TABLE_LOAD_SQL = f"SELECT {', '.join(DISTRICT_COLUMNS)} FROM ({QUOTED_ROWS_SQL}) WHERE parse_ok"

DELIMITED_SCAN_SQL = f"""
WITH cur AS ({_CUR}),
s AS (SELECT file_path, line_offset, string_split(line, ',') AS f FROM cur)
SELECT file_path, line_offset,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
       {", ".join(f"CASE WHEN f[{i + 1}] = '\\N' THEN NULL ELSE f[{i + 1}] END AS {c}" for i, c in enumerate(DISTRICT_COLUMNS) if i > 0)}
FROM s
"""

DISTRICT_COUNTS_BY_REGION_SQL = f"""
WITH r AS (SELECT * FROM ({QUOTED_ROWS_SQL}) WHERE parse_ok),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_path DESC, line_offset DESC) AS rn FROM r)
SELECT country, status, count(*)::BIGINT AS districts FROM w WHERE rn = 1 GROUP BY country, status
"""

DISTRICT_INSERT_OVERWRITE_SQL = f"SELECT id, name FROM ({DISTRICT_TABLE_LOAD_SQL}) WHERE status = 'current'"

DISTRICT_PARTITIONED_INSERT_SQL = (
    f"SELECT country, status, id, nullif(name, '') AS name FROM ({DISTRICT_TABLE_LOAD_SQL})"
)

STRICT_PARTITION_INSERT_SQL = (
    f"SELECT id, name, country, nullif(status, '') AS status FROM ({DISTRICT_TABLE_LOAD_SQL}) WHERE country = 'Aldoria'"
)
