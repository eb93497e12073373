"""The employee tables that landed staff files are merged into, month by month of landing.

The history keeps every employee's versions, one for each line, since a batch that arrives late can
split a period that had closed; its periods are derived from them. Merging a batch keeps the latest
landing of each line, so batches may come in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.staff import (
    STAFF_ROWS_SQL,
    STAFF_VALUES,
    VERSION_ORDER,
    clean_salary,
    clean_title,
    parse_staff,
    staff_periods,
    staff_versions,
)
from millrace.session import scratch_path, staged
from millrace.sources.tables import current_lines, read_table
from millrace.streaming.ingest import landed_months
from millrace.streaming.snapshots import commit, latest_snapshot, read_parts, touched_parts, write_parts
from millrace.streaming.upsert import merge_staff_batch, read_staff_table

HISTORY_SCHEMA = (
    "landed_at TIMESTAMP_NTZ, file_path STRING, line_offset BIGINT, eid INT, name STRING, salary STRING, destignation STRING"
)


def staff_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-employee table after every month's staff files are merged into it."""
    table = scratch_path(spark, "current_staff")
    for _, batch in landed_months(read_table(spark, tables_dir, "staff_lines")):
        merge_staff_batch(spark, table, batch)
    return read_staff_table(spark, table)


def merge_history_batch(spark: SparkSession, table_path: str, lines: DataFrame) -> None:
    """Merges landed staff lines into the history as its next snapshot.

    Only the parts of the history that hold the batch's files are read and written again.
    """
    batch = staged(parse_staff(current_lines(lines), keep=VERSION_ORDER), "history_batch")
    parts = touched_parts(batch, "file_path")
    if not parts:
        return
    both = batch.unionByName(read_parts(spark, table_path, "versions", HISTORY_SCHEMA, parts))
    latest = both.groupBy("file_path", "line_offset").agg(
        F.max_by(F.struct("eid", *STAFF_VALUES), "landed_at").alias("v"), F.max("landed_at").alias("landed_at")
    )
    number = latest_snapshot(spark, table_path) + 1
    write_parts(latest.select(*VERSION_ORDER, "v.*"), table_path, number, "versions", "file_path")
    commit(spark, table_path, number)


def read_staff_history(spark: SparkSession, table_path: str) -> DataFrame:
    """eid, name, salary, destignation, valid_from and valid_to of every period, as of the last merge."""
    return staff_periods(read_parts(spark, table_path, "versions", HISTORY_SCHEMA))


def staff_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of every employee after every month's staff files are merged into it."""
    table = scratch_path(spark, "staff_history")
    for _, batch in landed_months(read_table(spark, tables_dir, "staff_lines")):
        merge_history_batch(spark, table, batch)
    return read_staff_history(spark, table)


def payroll_by_month(periods: DataFrame) -> DataFrame:
    """month, title, employees, with_salary, total_salary at the end of every month from the first to the
    last change of any employee. A month without changes repeats the one before it."""
    begins = F.trunc("valid_from", "month")
    # The last month of the whole history; a current employee is still there.
    last = F.lit(periods.agg(F.max(begins)).first()[0]).cast("date")
    ends = F.coalesce(F.add_months(F.trunc("valid_to", "month"), -1), last)
    held = periods.select(begins.alias("begins"), ends.alias("ends"), clean_title().alias("title"), clean_salary().alias("pay"))
    months = held.where("begins <= ends").withColumn("month", F.explode(F.expr("sequence(begins, ends, INTERVAL 1 MONTH)")))
    return months.groupBy("month", "title").agg(
        F.count(F.lit(1)).alias("employees"), F.count("pay").alias("with_salary"), F.sum("pay").alias("total_salary")
    )


def monthly_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and salary bill for each month end and job title."""
    periods = staff_periods(staff_versions(read_table(spark, tables_dir, "staff_lines")))
    return payroll_by_month(staged(periods, "staff_periods"))


STAFF_HISTORY_TABLE_SQL = f"""
WITH r AS ({STAFF_ROWS_SQL}),
v AS (SELECT * FROM r WHERE eid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY eid, landed_at ORDER BY file_path COLLATE "binary" DESC, line_offset DESC) = 1),
p AS (SELECT *, row_number() OVER w AS n, lag(name) OVER w AS pn, lag(salary) OVER w AS ps, lag(destignation) OVER w AS pd
      FROM v WINDOW w AS (PARTITION BY eid ORDER BY landed_at)),
s AS (SELECT * FROM p WHERE n = 1 OR name IS DISTINCT FROM pn OR salary IS DISTINCT FROM ps OR destignation IS DISTINCT FROM pd)
SELECT eid, name, salary, destignation, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY eid ORDER BY landed_at) AS valid_to
FROM s
"""

MONTHLY_PAYROLL_SQL = f"""
WITH h AS ({STAFF_HISTORY_TABLE_SQL}),
m AS (SELECT unnest(generate_series(date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH))::DATE AS month FROM h),
p AS (SELECT m.month, lower(regexp_replace(trim(destignation), ' +', ' ', 'g')) AS title, replace(trim(salary), ',', '') AS s
      FROM m JOIN h ON valid_from < m.month + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= m.month + INTERVAL 1 MONTH)),
n AS (SELECT month, title, CASE WHEN regexp_full_match(s, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(s AS DOUBLE) END AS pay FROM p)
SELECT month, title, count(*)::BIGINT AS employees, count(pay)::BIGINT AS with_salary, sum(pay) AS total_salary FROM n GROUP BY month, title
"""
