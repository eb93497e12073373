"""Tables and exports whose layout later jobs rely on: statistics, replacement, buckets, key ranges,
and aggregates of users that SQL calls."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.functions.parse import csv_fields
from millrace.operators import user as U
from millrace.operators import user_jobs as J
from millrace.operators.keyvalue import JOB_OUTPUT_MERGE_SQL
from millrace.operators.words import WORD_COUNT_SQL
from millrace.session import scratch_path, session_conf, unique_name
from millrace.sinks import jobs as E
from millrace.tables import catalog as C
from millrace.tables import statistics as S
from millrace.tables import totals as T
from millrace.tables import word_counts as W
from tests.conftest import ODD, SMALL, assert_same, duck_rows

QUERIES = [
    (J.user_sql_aggregate, J.USER_SQL_AGGREGATE_SQL),
    (T.running_totals_update, T.RUNNING_TOTALS_UPDATE_SQL),
    (W.word_table_refresh, W.WORD_TABLE_REFRESH_SQL),
]
LINES = "file_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP_NTZ"


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, query, sql, tables_dir):
    assert_same(query(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_exports_share_their_key_ranges(spark, tables_dir):
    found = E.range_export(spark, tables_dir).collect()
    want = [("words", *r) for r in duck_rows(WORD_COUNT_SQL, tables_dir)] + [("runs", k, t) for k, t, _ in duck_rows(JOB_OUTPUT_MERGE_SQL, tables_dir)]
    assert Counter((r.export, r.key, r.total) for r in found) == Counter(want)
    keys, sizes = defaultdict(list), Counter(r.shard for r in found if r.export == "words")
    for r in found:
        keys[r.shard].append(r.key.encode())
    shards = sorted(keys)
    assert set(shards) <= set(range(8))
    assert all(max(keys[a]) < min(keys[b]) for a, b in zip(shards, shards[1:], strict=False))
    assert max(sizes.values()) <= 2 * sum(sizes.values()) / 8 + 1


def test_aggregate_in_sql_equals_any_split(spark):
    rows = [("a", float(i % 17)) for i in range(1000)] + [("same", 0.1)] * 300 + [("none", None), ("one", 5.0), (None, 1.0), (None, 3.0)]
    view = unique_name("values")
    spark.createDataFrame(rows, "k STRING, v DOUBLE").repartition(6).createOrReplaceTempView(view)
    U.register_aggregate(spark, "made_up_spread", U.SPREAD)
    whole = {r.k: r.s for r in spark.sql(f"SELECT k, made_up_spread(v) AS s FROM {view} GROUP BY k").collect()}
    pieces = {r.k: (r.n, r.result) for r in spark.sql(U.group_in_pieces("made_up_spread", "v", "k", view, piece_rows=7)).collect()}
    assert (pieces["same"], pieces["one"], pieces["none"]) == ((300, 0.0), (1, 0.0), (0, None))
    assert whole["same"] == 0.0 and whole["none"] is None and pieces[None] == (2, 1.0)
    exact = np.std([i % 17 for i in range(1000)])
    assert abs(pieces["a"][1] - exact) < 1e-12 and abs(whole["a"] - exact) < 1e-12


def test_failed_replacement_leaves_the_old_rows(spark):
    table = unique_name("replaced")
    C.create_text_table(spark, table, "id BIGINT, name STRING", "\t", scratch_path(spark, table))
    C.insert_rows(spark.createDataFrame([(1, "old")], "id BIGINT, name STRING"), table)
    before = {p.name for p in Path(scratch_path(spark, "x")).parent.glob("replacement*")}
    broken = spark.range(50).select("id", F.when(F.col("id") == 49, F.raise_error(F.lit("made up"))).otherwise("new").alias("name"))
    with pytest.raises(PySparkException):
        C.replace_table(broken.coalesce(1), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "old")]
    assert {p.name for p in Path(scratch_path(spark, "x")).parent.glob("replacement*")} == before
    # Columns go by position, and the table may be read for its own replacement.
    C.replace_table(spark.table(table).select((F.col("id") + 1).alias("name"), F.concat("name", F.lit("\ter")).alias("id")), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(2, "old\ter")]


def test_tables_by_key_are_joined_and_read_by_bucket(spark):
    def stored(name, keys):
        return T.store_by_key(spark.createDataFrame([(k, 1) for k in keys], f"key STRING, {name} BIGINT"), "key", 8)

    old, new = stored("old_total", ["", "a", "Oak", *map(str, range(500))]), stored("new_count", ["oak", "a", *map(str, range(250, 900))])
    joined = T.add_counts(spark, old, new)
    with session_conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        totals = {r.key: int(r.total) for r in joined.collect()}
    assert totals == Counter(["", "a", "Oak", *map(str, range(500)), "oak", "a", *map(str, range(250, 900))])
    # Plans name the buckets read only if Spark is told to keep bucketed scans that no join needs.
    with session_conf(spark, **{"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}):
        one = T.rows_of_key(spark, old, "key", "Oak")
        assert "SelectedBucketsCount: 1 out of 8" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == 1


def test_refresh_rewrites_only_its_dates(spark):
    # Made-up landings: the second refresh changes one date and empties another.
    def at(day, n, line, month):
        return (f"/w/dt=2026-01-0{day}/f", n, line, datetime(2026, month, 9))

    first = spark.createDataFrame([at(1, 0, "oak,Elm", 1), at(2, 0, "ash", 1), at(3, 0, "fir", 1), ("/w/f", 0, "yew", datetime(2026, 1, 1))], LINES)
    second = spark.createDataFrame([at(1, 8, "oak", 2), at(2, 0, "1", 2)], LINES)
    table = unique_name("words")
    location = scratch_path(spark, table)
    W.create_word_table(spark, table, location)
    W.refresh_word_table(table, location, first, first, "2026-01-01")
    kept = sorted(p.name for p in Path(location, "folder_date=2026-01-03").iterdir())
    for _ in range(2):
        W.refresh_word_table(table, location, second, first.union(second), "2026-02-01")
        days = {d: date(2026, 1, d) for d in (1, 2, 3)}
        assert Counter(map(tuple, spark.table(table).collect())) == Counter(
            [("oak", 2, days[1]), ("elm", 1, days[1]), ("fir", 1, days[3]), ("yew", 1, None)]
        )
        figures = {r.folder_date: (r.num_rows, r.raw_bytes, r.writes) for r in S.recorded_statistics(spark, location, "folder_date", "DATE").collect()}
        assert figures == {days[1]: (2, 10, 2), days[2]: (0, 0, 2), days[3]: (1, 5, 1), None: (1, 5, 1)}
    assert kept == sorted(p.name for p in Path(location, "folder_date=2026-01-03").iterdir())


def test_carriage_return_after_a_closing_quote_is_no_field(spark):
    rows = [('"x"\r', None), ('"x" ', None), ('"x","y"', ["x", "y"]), ('x\r,"y"', ["x\r", "y"])]
    found = spark.createDataFrame(rows, "line STRING, want ARRAY<STRING>").select(csv_fields("line").alias("got"), "want").collect()
    assert [r.got for r in found] == [r.want for r in found]
