"""Landed lines: deliveries, provenance, globs, whole files, unions, samples and estimates."""

from __future__ import annotations

import math

import pytest

from millrace.operators import approx as A
from millrace.operators import lines as LN
from millrace.operators.words import WORD_COUNT_SQL
from tests.conftest import ODD, SMALL, assert_same, duck_rows

QUERIES = [
    (LN.duplicate_line_report, LN.DUPLICATE_LINE_REPORT_SQL),
    (LN.line_length_profile, LN.LINE_LENGTH_PROFILE_SQL),
    (LN.scan_provenance, LN.SCAN_PROVENANCE_SQL),
    (LN.multi_path_scan, LN.MULTI_PATH_SCAN_SQL),
    (LN.hidden_file_filter, LN.HIDDEN_FILE_FILTER_SQL),
    (LN.whole_file_scan, LN.WHOLE_FILE_SCAN_SQL),
    (LN.tagged_line_union, LN.TAGGED_LINE_UNION_SQL),
    (LN.malformed_record_counts, LN.MALFORMED_RECORD_COUNTS_SQL),
]


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, query, sql, tables_dir):
    assert_same(query(spark, tables_dir), sql, tables_dir)


def test_whole_file_limit_leaves_content_null(spark):
    # Made-up lines of one large and one small file.
    rows = [("/a/big.txt", 0, "x" * 50), ("/a/big.txt", 51, "y" * 50), ("/a/small.txt", 0, "z")]
    lines = spark.createDataFrame(rows, "file_path STRING, line_offset BIGINT, line STRING")
    got = {r.file_path: (r.content, r.lines, r.bytes) for r in LN.whole_files(lines, limit=60).collect()}
    assert got == {"/a/big.txt": (None, 2, 101), "/a/small.txt": ("z", 1, 1)}


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_sample_is_repeatable_and_sized(spark, tables_dir):
    first = LN.sampled_lines(spark, tables_dir)
    rows = {(r.file_path, r.line_offset, r.line) for r in first.collect()}
    again = {(r.file_path, r.line_offset, r.line) for r in LN.sampled_lines(spark, tables_dir).repartition(3).collect()}
    assert rows == again
    current = LN.read_current_lines(spark, tables_dir, "text_lines", visible_only=True)
    m = current.count()
    assert abs(len(rows) - 0.01 * m) <= 5 * math.sqrt(0.01 * m) + 5
    assert len({(f, o) for f, o, _ in rows}) == len(rows)
    assert rows <= {(r.file_path, r.line_offset, r.line) for r in current.collect()}


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_distinct_estimates_within_five_percent(spark, tables_dir):
    exact = duck_rows(A.DISTINCT_WORDS_SQL, tables_dir)[0][0]
    est = A.approx_distinct_words(spark, tables_dir).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    exact_days = dict(duck_rows(A.DISTINCT_WORDS_PER_DAY_SQL, tables_dir))
    got_days = {r.day: r.distinct_words for r in A.approx_distinct_words_per_day(spark, tables_dir).collect()}
    assert set(got_days) == set(exact_days)
    for day, n in exact_days.items():
        assert abs(got_days[day] - n) <= 0.05 * n


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_top_words_within_bounds(spark, tables_dir):
    exact = dict(duck_rows(WORD_COUNT_SQL, tables_dir))
    n = sum(exact.values())
    got = A.approx_top_words(spark, tables_dir).collect()
    assert len(got) == min(100, len(exact))
    for r in got:
        assert exact[r.word] <= r.est_cnt <= exact[r.word] + 0.001 * n
    kth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    returned = {r.word for r in got}
    assert all(w in returned for w, c in exact.items() if c > kth + 0.001 * n)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
