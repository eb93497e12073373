"""Employee and district files: position typing, quoted CSV, latest-record rules."""

from __future__ import annotations

import pytest

from millrace.operators import districts as D
from millrace.operators import staff as S
from tests.conftest import ODD, SMALL, assert_same

QUERIES = [
    (S.current_staff, S.STAFF_UPSERT_SQL),
    (S.salary_by_designation, S.SALARY_BY_DESIGNATION_SQL),
    (S.staff_salary_changes, S.STAFF_SALARY_CHANGES_SQL),
    (D.delimited_scan, D.DELIMITED_SCAN_SQL),
    (D.quoted_csv_scan, D.QUOTED_CSV_SCAN_SQL),
    (D.district_counts_by_region, D.DISTRICT_COUNTS_BY_REGION_SQL),
]


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, query, sql, tables_dir):
    assert_same(query(spark, tables_dir), sql, tables_dir)


def test_delimited_rows_on_built_lines(spark):
    # Made-up dirty delimited rows, read with a three-column declaration (id BIGINT, a, b).
    from millrace.functions.parse import field, split_fields, strict_long, unmark_null

    lines = ["id,a,b", '"1","x,y"', "2,\\N,", "3", "4,x,y,z"]
    df = spark.createDataFrame([(l,) for l in lines], "line STRING")
    parts = split_fields("line", ",")
    got = df.select(
        strict_long(unmark_null(field(parts, 0))).alias("id"),
        unmark_null(field(parts, 1)).alias("a"),
        unmark_null(field(parts, 2)).alias("b"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (None, "a", "b"), (None, '"x', 'y"'), (2, None, ""), (3, None, None), (4, "x", "y"),
    ]


def test_csv_fields_on_built_lines(spark):
    from millrace.functions.parse import csv_fields

    # Made-up CSV lines, some deliberately malformed.
    cases = [
        ('"a","b,c",""', ["a", "b,c", ""]),
        (',a', ["", "a"]),
        ('a,', ["a", ""]),
        ('"say ""hi""",x', ['say "hi"', "x"]),
        ('"open,x', None),
        ('"a"b,c', None),
        ('plain text,ab"c', ["plain text", 'ab"c']),
        ("", [""]),
        ('"' + "n" * 20000 + '"', ["n" * 20000]),
    ]
    df = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(cases)], "i INT, line STRING")
    got = {r.i: r.f for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i][0][:40]


def test_staff_fields_on_built_lines(spark):
    # Made-up employee lines, with a header, padding, \N markers and broken ids.
    lines = ["eid\tname\tsalary\tdestignation", "7\t Ann \t52,000\tdev ", "\\N\tBo\t\t", "x7\tC", "+8\tD\t1\t2\t3", "99999999999\tE"]
    df = spark.createDataFrame([(l,) for l in lines], "line STRING")
    got = [tuple(r) for r in S.parse_staff(df).collect()]
    assert got == [
        (None, "name", "salary", "destignation"),
        (7, " Ann ", "52,000", "dev "),
        (None, "Bo", "", ""),
        (None, "C", None, None),
        (8, "D", "1", "2"),
        (None, "E", None, None),
    ]


def test_previous_row_spans_a_hot_group(spark):
    from millrace.functions.ordering import with_previous

    df = spark.range(0, 3000, numPartitions=6).selectExpr("CASE WHEN id % 10 = 0 THEN id ELSE 1 END AS g", "id AS t", "id % 3 AS v")
    got = {r.t: (r.has_prev, r.prev_v) for r in with_previous(df, ["g"], ["t"], ["v"]).collect()}
    rows = sorted((r.g, r.t, r.v) for r in df.collect())
    for i, (g, t, v) in enumerate(rows):
        if i > 0 and rows[i - 1][0] == g:
            assert got[t] == (True, rows[i - 1][2])
        else:
            assert got[t] == (False, None)
