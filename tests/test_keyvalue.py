"""Key-value outputs of earlier runs: scan, merge, order and layout checks."""

from __future__ import annotations

from datetime import datetime

import pytest

from millrace.operators import keyvalue as K
from tests.conftest import ODD, SMALL, assert_same

QUERIES = [
    (K.kv_text_scan, K.KV_TEXT_SCAN_SQL),
    (K.job_output_merge, K.JOB_OUTPUT_MERGE_SQL),
    (K.run_output_changes, K.RUN_OUTPUT_CHANGES_SQL),
    (K.sort_by_key, K.SORT_BY_KEY_SQL),
    (K.sorted_output_check, K.SORTED_OUTPUT_CHECK_SQL),
]


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, query, sql, tables_dir):
    assert_same(query(spark, tables_dir), sql, tables_dir)


def test_changes_between_built_runs(spark):
    # Made-up outputs: the second run has no valid value at all.
    rows = [
        ("/o/r1/p", 0, "a\t1", 1), ("/o/r1/p", 4, "b\t2", 1), ("/o/r2/p", 0, "a\tx", 2),
        ("/o/r3/p", 0, "b\t2", 3), ("/o/r3/q", 0, "b\t1", 3), ("/o/r4/p", 0, "b\t3", 4),
    ]
    lines = spark.createDataFrame(rows, "file_path STRING, line_offset BIGINT, line STRING, landed_at INT")
    assert {tuple(r) for r in K.run_changes(lines).collect()} == {
        ("r1", "a", None, 1), ("r1", "b", None, 2), ("r2", "a", 1, None), ("r2", "b", 2, None), ("r3", "b", None, 3),
    }


def test_value_rule_on_built_lines(spark):
    # Made-up key-value lines with malformed values.
    rows = [
        ("f", 0, "a\t12"), ("f", 5, "a\t12.0"), ("f", 12, "a\t"), ("f", 15, "a\tNaN"), ("f", 21, "a\t 7"),
        ("f", 26, "a\t1e3"), ("f", 32, "a\t-4"), ("f", 37, "a\t99999999999999999999"), ("f", 60, "b"),
        ("f", 62, "\t5"), ("f", 65, "c\t1\t2"), ("f", 71, "a\t3000000000"),
    ]
    lines = spark.createDataFrame(rows, "file_path STRING, line_offset BIGINT, line STRING")
    got = {r.key: (r.total, r.lines) for r in K.sum_by_key(K.split_key_value(lines)).collect()}
    assert got == {"a": (12 - 4 + 3000000000, 3), "": (5, 1)}


def test_total_beyond_bigint_is_reported_for_its_key_only(spark, tmp_path):
    most = 2**63 - 1
    rows = [f"big\t{most}", "big\t1", f"back\t{most}", "back\t5", "back\t-5", "small\t2"]
    day = datetime(2026, 1, 1)
    lines = spark.createDataFrame([("f", i, r, day) for i, r in enumerate(rows)], "file_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP_NTZ")
    assert {r.key: r.total for r in K.sum_by_key(K.split_key_value(lines)).collect()} == {"big": None, "back": most, "small": 2}
    assert K.run_job_output_merge(lines, str(tmp_path / "out")) == {"invalid_lines": 0, "keys_beyond_bigint": 1}
