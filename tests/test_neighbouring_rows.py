"""Global orders and what builds on them: previous rows, running totals, copy tasks, completeness."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from millrace.functions.ordering import with_previous, with_running_total
from millrace.operators import lines as L
from millrace.operators import listing as T
from millrace.operators import words as W
from millrace.tables import readings as R
from millrace.tables import staff as S
from tests.conftest import ODD, SMALL, assert_same, duck_rows

QUERIES = [
    (L.landed_file_completeness, L.LANDED_FILE_COMPLETENESS_SQL),
    (W.characteristic_words, W.CHARACTERISTIC_WORDS_SQL),
    (R.temperature_anomalies, R.TEMPERATURE_ANOMALIES_SQL),
    (S.monthly_payroll, S.MONTHLY_PAYROLL_SQL),
]
DAY = datetime(2026, 1, 1)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, query, sql, tables_dir):
    assert_same(query(spark, tables_dir), sql, tables_dir)


def test_previous_row_across_partitions(spark):
    # One group fills most partitions; others have one row, and rows without a group have no neighbour.
    rows = [("a", i, f"v{i}" if i % 7 else None) for i in range(500)] + [(f"g{i}", 0, "x") for i in range(9)] + [(None, i, "n") for i in range(5)]
    df = spark.createDataFrame(rows, "g STRING, t BIGINT, v STRING").repartition(7)
    found = with_previous(df, ["g"], ["t"], ["v", "t"])
    for r in found.collect():
        has = r.g == "a" and r.t > 0
        assert (r.has_prev, r.prev_t) == (has, r.t - 1 if has else None)
        assert r.prev_v == (f"v{r.t - 1}" if has and (r.t - 1) % 7 else None)
    assert found.count() == len(rows)
    assert with_previous(df.limit(0), ["g"], ["t"], ["v"]).count() == 0


def test_running_totals_are_exact(spark):
    df = spark.createDataFrame([(i, 2**62) for i in range(100)], "i BIGINT, n BIGINT").repartition(5)
    found = {r.i: r.before for r in with_running_total(df, ["i"], "n").collect()}
    assert found == {i: Decimal(i * 2**62) for i in range(100)}


def test_copy_tasks_move_about_the_same(spark):
    for tables_dir in (SMALL, ODD):
        plan = T.copy_task_plan(spark, tables_dir).collect()
        want = duck_rows(f"SELECT rel_path, bytes FROM ({T.DATASET_SYNC_JOB_SQL}) WHERE action IN ('copy', 'update') AND NOT is_dir", tables_dir)
        assert sorted((r.rel_path, r.bytes) for r in plan) == sorted(want)
        sums = [sum(r.bytes for r in plan if r.task == k) for k in range(1, 21)]
        assert sum(sums) == sum(b for _, b in want)
        assert max(sums) <= sum(sums) / 20 + max(b for _, b in want)


def test_copy_tasks_do_not_depend_on_row_order(spark):
    for sizes in ([0] * 50, [10**9] + [1] * 49, list(range(50))):
        files = spark.createDataFrame([(f"/f{i}", n) for i, n in enumerate(sizes)], "rel_path STRING, bytes BIGINT")
        first, second = (sorted(map(tuple, T.deal_by_size(f, "rel_path", "bytes", 4).collect())) for f in (files, files.orderBy("bytes")))
        assert first == second and {task for *_, task in first} <= {1, 2, 3, 4}
        if not any(sizes):
            assert len({task for *_, task in first}) == 4


def test_lost_and_doubled_bytes(spark):
    # Made-up files: one whole with both kinds of line break, one with a lost line, one written over itself.
    rows = [("whole", 0, "ab"), ("whole", 3, "é"), ("whole", 7, ""), ("lost", 0, "ab"), ("lost", 30, "c"), ("double", 0, "abcd"), ("double", 2, "cd")]
    lines = spark.createDataFrame([("f", f, o, t, DAY) for f, o, t in rows] * 2, "source STRING, file_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP_NTZ")
    found = {r.file_path: tuple(r)[2:] for r in L.file_completeness(lines).collect()}
    assert found == {"whole": (3, 0, 7, 0, 0, 0), "lost": (2, 0, 31, 1, 28, 0), "double": (2, 0, 4, 0, 0, 1)}


def test_months_without_landings_repeat_the_one_before(spark):
    # Made-up employees: one promoted in March, one who came in January.
    periods = [(1, "A", "1,000", "Clerk ", datetime(2026, 1, 5), datetime(2026, 3, 2)), (1, "A", "2000", "head", datetime(2026, 3, 2), None)]
    periods.append((2, "B", "n/a", None, datetime(2026, 1, 31, 23), None))
    schema = "eid INT, name STRING, salary STRING, destignation STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    found = {(r.month.month, r.title): tuple(r)[2:] for r in S.payroll_by_month(spark.createDataFrame(periods, schema)).collect()}
    clerk, nobody = (1, 1, 1000.0), (1, 0, None)
    assert found == {(1, "clerk"): clerk, (2, "clerk"): clerk, (3, "head"): (1, 1, 2000.0), **{(m, None): nobody for m in (1, 2, 3)}}
