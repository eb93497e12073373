"""Tables that landed files are merged into: readings by year and the history of employees."""

from __future__ import annotations

from datetime import datetime

import pytest

from millrace.operators.staff import STAFF_UPSERT_SQL
from millrace.session import scratch_path
from millrace.sources.tables import read_table
from millrace.streaming.ingest import landed_months
from millrace.streaming.snapshots import PARTS, folder_names, latest_snapshot
from millrace.streaming.upsert import merge_staff_batch, read_staff_table
from millrace.tables import readings as R
from millrace.tables import staff as S
from tests.conftest import ODD, SMALL, assert_same

QUERIES = [
    (S.staff_upsert, STAFF_UPSERT_SQL),
    (S.staff_history_table, S.STAFF_HISTORY_TABLE_SQL),
    (R.weather_readings_table, R.WEATHER_READINGS_TABLE_SQL),
]
LINES = "file_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP_NTZ"


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, query, sql, tables_dir):
    assert_same(query(spark, tables_dir), sql, tables_dir)


def day(n):
    return datetime(2026, 1, n)


def test_late_batch_splits_a_period(spark):
    # Made-up employee: clerk on days 1 and 5, and a promotion of day 3 that arrives last.
    early = spark.createDataFrame([("f1", 0, "7\tAda\t10\tclerk", day(1)), ("f5", 0, "7\tAda\t10\tclerk", day(5))], LINES)
    late = spark.createDataFrame([("f3", 0, "7\tAda\t12\thead", day(3)), ("f3", 20, "\\N\tx\t1\ty", day(3))], LINES)
    table = scratch_path(spark, "history")
    S.merge_history_batch(spark, table, early)
    assert [tuple(r) for r in S.read_staff_history(spark, table).collect()] == [(7, "Ada", "10", "clerk", day(1), None)]
    for _ in range(2):
        S.merge_history_batch(spark, table, late)
        assert sorted(tuple(r) for r in S.read_staff_history(spark, table).collect()) == [
            (7, "Ada", "10", "clerk", day(1), day(3)),
            (7, "Ada", "10", "clerk", day(5), None),
            (7, "Ada", "12", "head", day(3), day(5)),
        ]


def test_months_merge_in_any_order(spark):
    lines = read_table(spark, SMALL, "staff_lines")
    months = [batch for _, batch in landed_months(lines)]
    current, history = scratch_path(spark, "current"), scratch_path(spark, "history")
    for batch in [*reversed(months), months[0]]:
        merge_staff_batch(spark, current, batch)
        S.merge_history_batch(spark, history, batch)
    assert_same(read_staff_table(spark, current), STAFF_UPSERT_SQL, SMALL)
    assert_same(S.read_staff_history(spark, history), S.STAFF_HISTORY_TABLE_SQL, SMALL)


def test_merge_writes_only_touched_parts(spark):
    # Made-up employees, one line each.
    lines = [("f1", 10 * n, f"{n}\tx\t1\ty", day(1)) for n in range(100)]
    table = scratch_path(spark, "current")
    merge_staff_batch(spark, table, spark.createDataFrame(lines, LINES))
    merge_staff_batch(spark, table, spark.createDataFrame([("f2", 0, "7\tx\t2\ty", day(2))], LINES))
    merge_staff_batch(spark, table, spark.createDataFrame([], LINES))
    assert latest_snapshot(spark, table) == 2
    written = [[f for f in folder_names(spark, f"{table}/snapshot={n}/current") if f != "_temporary"] for n in (1, 2)]
    assert len(written[0]) == PARTS and len(written[1]) == 1
    rows = {r.eid: (r.salary, r.versions) for r in read_staff_table(spark, table).collect()}
    assert rows == {n: ("1", 1) for n in range(100)} | {7: ("2", 2)}


def test_later_landing_replaces_only_its_years(spark, tmp_path):
    # Made-up readings of two years, and one broken line.
    first = [("a", 0, "000001195001010000+00101", day(1)), ("b", 0, "000001195101010000+00201", day(1)), ("b", 30, "0000", day(1))]
    landed = spark.createDataFrame([*first, ("c", 0, "000001195101010000-00302x", day(2))], LINES)
    folder = str(tmp_path / "readings")
    assert R.load_readings(landed.where("landed_at < '2026-01-02'"), folder) == {"lines": 3, "set_aside": 1, "superseded": 0}
    kept = sorted(p.name for p in (tmp_path / "readings/readings/year=1950").glob("*.parquet"))
    for _ in range(2):
        assert R.load_readings(landed, folder, since=day(1)) == {"lines": 4, "set_aside": 1, "superseded": 1}
        found = {r.year: (r.temperature, r.quality, r.readings) for r in R.read_readings(spark, folder).collect()}
        assert found == {1950: (10, 1, 1), 1951: (-30, 2, 2)}
    assert kept == sorted(p.name for p in (tmp_path / "readings/readings/year=1950").glob("*.parquet"))
