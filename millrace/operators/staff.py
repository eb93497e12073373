"""Employee files: tab-separated 'eid, name, salary, destignation' lines, typed by position.

A Hive-style text table has no quoting: a line is split at every TAB, the two characters \\N
stand for NULL, missing fields are NULL and extra fields are ignored. An employee appears in
several files over time; the latest landing wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.ordering import with_previous
from millrace.functions.parse import field, split_fields, strict_int, unmark_null
from millrace.sources.tables import current_lines_sql, read_table

# Column names of the employee table; the last one is spelled as in the original declaration.
STAFF_COLUMNS = ("eid", "name", "salary", "destignation")
STAFF_SCHEMA = "eid INT, name STRING, salary STRING, destignation STRING"
# What an employee's versions can differ in.
STAFF_VALUES = ("name", "salary", "destignation")
# Ordering of versions of one employee: later landing, then greater path, then greater offset.
VERSION_ORDER = ("landed_at", "file_path", "line_offset")


def parse_staff(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed employee rows of ``lines`` with ``keep`` columns first; every line gives a row."""
    parts = split_fields("line", "\t")
    return lines.select(
        *keep,
        strict_int(unmark_null(field(parts, 0))).alias("eid"),
        unmark_null(field(parts, 1)).alias("name"),
        unmark_null(field(parts, 2)).alias("salary"),
        unmark_null(field(parts, 3)).alias("destignation"),
    )


def staff_versions(lines: DataFrame) -> DataFrame:
    """Every current line as an employee version with its line identity; NULL ids are skipped."""
    current = lines.groupBy("file_path", "line_offset").agg(
        F.max_by("line", "landed_at").alias("line"), F.max("landed_at").alias("landed_at")
    )
    rows = parse_staff(current, keep=VERSION_ORDER)
    return rows.where(F.col("eid").isNotNull())


def latest_staff(versions: DataFrame) -> DataFrame:
    """One row per eid: the winning version's fields, its landing time and the version count.

    Versions must be one row per (file_path, line_offset). Grouping by eid keeps a small
    struct per key, combined map-side, so no employee's history is gathered in one place.
    """
    order = F.struct(*VERSION_ORDER)
    payload = F.struct("name", "salary", "destignation", "landed_at")
    agg = versions.groupBy("eid").agg(
        F.max_by(payload, order).alias("w"), F.count(F.lit(1)).alias("versions")
    )
    return agg.select(
        "eid",
        "w.name",
        "w.salary",
        "w.destignation",
        F.col("w.landed_at").alias("updated_at"),
        "versions",
    )


def staff_periods(versions: DataFrame) -> DataFrame:
    """eid, name, salary, destignation, valid_from, valid_to: the periods in which these stayed the same.

    Of versions that landed together the last one counts. A period ends where the employee's next one
    begins; the last one has no end. Rows without an eid are skipped.
    """
    last = versions.where(F.col("eid").isNotNull()).groupBy("eid", "landed_at").agg(
        F.max_by(F.struct(*STAFF_VALUES), F.struct("file_path", "line_offset")).alias("v")
    )
    flagged = with_previous(last.select("eid", "landed_at", "v.*"), ["eid"], ["landed_at"], list(STAFF_VALUES))
    same = F.col("has_prev")
    for c in STAFF_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = flagged.where(~same).select("eid", *STAFF_VALUES, F.col("landed_at").alias("valid_from"))
    # Backwards in time, the previous row is the next period.
    ended = with_previous(starts, ["eid"], [F.col("valid_from").desc()], ["valid_from"])
    return ended.select("eid", *STAFF_VALUES, "valid_from", F.col("prev_valid_from").alias("valid_to"))


def current_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee's latest version, in one pass over all landed staff files."""
    return latest_staff(staff_versions(read_table(spark, tables_dir, "staff_lines")))


def clean_title(title: str = "destignation"):
    """Title text trimmed of spaces, inner runs of spaces made one, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(F.col(title)), " +", " "))


def clean_salary(salary: str = "salary"):
    """Salary as a number after trimming spaces and removing commas, NULL if it isn't a plain number.
    DOUBLE holds numbers of any length, if not all of their digits."""
    s = F.regexp_replace(F.trim(F.col(salary)), ",", "")
    return F.when(s.rlike(r"^[0-9]+(\.[0-9]+)?\z"), s.try_cast("double"))


def salary_by_designation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and salary totals per cleaned job title over current employees."""
    current = current_staff(spark, tables_dir)
    cleaned = current.select(clean_title().alias("title"), clean_salary().alias("pay"))
    return cleaned.groupBy("title").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("pay").alias("with_salary"),
        F.sum("pay").alias("total_salary"),
        F.avg("pay").alias("avg_salary"),
    )


def staff_salary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee: versions landed, salary text changes between consecutive versions, first and last landing."""
    versions = staff_versions(read_table(spark, tables_dir, "staff_lines"))
    flagged = with_previous(versions.select("eid", *VERSION_ORDER, "salary"), ["eid"], list(VERSION_ORDER), ["salary"])
    changed = F.col("has_prev") & ~F.col("salary").eqNullSafe(F.col("prev_salary"))
    return flagged.groupBy("eid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(changed).alias("salary_changes"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )


_CUR = current_lines_sql("staff_lines")
_F = "CASE WHEN list_extract(string_split(line, chr(9)), {0}) = '\\N' THEN NULL ELSE list_extract(string_split(line, chr(9)), {0}) END"
STAFF_ROWS_SQL = f"""
WITH cur AS ({_CUR}),
f AS (SELECT file_path, line_offset, landed_at, {_F.format(1)} AS e, {_F.format(2)} AS name,
             {_F.format(3)} AS salary, {_F.format(4)} AS destignation FROM cur)
SELECT file_path, line_offset, landed_at,
       CASE WHEN regexp_full_match(e, '[+-]?[0-9]+') THEN TRY_CAST(e AS INT) END AS eid, name, salary, destignation
FROM f
"""

STAFF_TABLE_LOAD_SQL = f"SELECT eid, name, salary, destignation FROM ({STAFF_ROWS_SQL})"

STAFF_UPSERT_SQL = f"""
WITH r AS ({STAFF_ROWS_SQL}),
v AS (SELECT *, row_number() OVER (PARTITION BY eid ORDER BY landed_at DESC, file_path DESC, line_offset DESC) AS rn,
             count(*) OVER (PARTITION BY eid) AS versions FROM r WHERE eid IS NOT NULL)
SELECT eid, name, salary, destignation, landed_at AS updated_at, versions::BIGINT AS versions FROM v WHERE rn = 1
"""

SALARY_BY_DESIGNATION_SQL = f"""
WITH u AS ({STAFF_UPSERT_SQL}),
c AS (SELECT lower(regexp_replace(trim(destignation), ' +', ' ', 'g')) AS title,
             replace(trim(salary), ',', '') AS s FROM u),
n AS (SELECT title, CASE WHEN regexp_full_match(s, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(s AS DECIMAL(38, 10)) END AS pay FROM c)
SELECT title, count(*)::BIGINT AS employees, count(pay)::BIGINT AS with_salary,
       sum(pay)::DOUBLE AS total_salary, sum(pay)::DOUBLE / count(pay) AS avg_salary
FROM n GROUP BY title
"""

STAFF_SALARY_CHANGES_SQL = f"""
WITH r AS ({STAFF_ROWS_SQL}),
v AS (SELECT eid, landed_at, salary,
             row_number() OVER w AS n, lag(salary) OVER w AS prev
      FROM r WHERE eid IS NOT NULL
      WINDOW w AS (PARTITION BY eid ORDER BY landed_at, file_path, line_offset))
SELECT eid, count(*)::BIGINT AS versions,
       count(*) FILTER (WHERE n > 1 AND salary IS DISTINCT FROM prev)::BIGINT AS salary_changes,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM v GROUP BY eid
"""
