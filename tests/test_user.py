"""User functions: record functions, grouped reducers over iterators, combiners and map-only jobs."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.operators import user as U
from millrace.operators import user_jobs as UJ
from millrace.operators.weather import weather_lines, year_temperatures
from millrace.operators.words import WORD_COUNT_SQL, WORD_TOKENS_SQL
from tests.conftest import ODD, SMALL, assert_same



@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_user_flat_map_matches_column_parse(spark, tables_dir):
    # The Python record function and the Column-based parse give the same pairs.
    got = UJ.user_flat_map(spark, tables_dir)
    assert sorted((r.year, r.temperature) for r in got.collect()) == sorted(
        (r.year, r.temperature) for r in year_temperatures(weather_lines(spark, tables_dir)).collect()
    )
    assert got.columns == ["file_path", "line_offset", "year", "temperature"]
    assert_same(got, UJ.USER_FLAT_MAP_SQL, tables_dir)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_user_reduce(spark, tables_dir):
    assert_same(UJ.user_reduce(spark, tables_dir), UJ.USER_REDUCE_SQL, tables_dir)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_user_combine_equals_word_count(spark, tables_dir):
    assert_same(UJ.user_combine(spark, tables_dir), WORD_COUNT_SQL, tables_dir)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_user_map_reduce_is_map_only(spark, tables_dir):
    got = UJ.user_map_reduce(spark, tables_dir)
    assert_same(got, f"SELECT word, 1 AS one FROM ({WORD_TOKENS_SQL})", tables_dir)


def test_map_only_job_adds_no_shuffle(spark):
    df = spark.createDataFrame([("a,b",), ("c",)], "line STRING")
    job = U.map_reduce(df, mapper=lambda d: UJ.word_ones(d, "one", "int"))
    assert "Exchange" not in job._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.word for r in job.collect()) == ["a", "b", "c"]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", "hot"]), st.integers(0, 5)), min_size=0, max_size=60),
    st.integers(1, 6),
)
def test_combine_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows or [("a", 0)], "k STRING, v BIGINT").repartition(parts)
    got = {r.k: r.v for r in U.combine(df, ["k"], U.sum_fold(["k"], "v")).collect()}
    want: dict[str, int] = {}
    for k, v in rows or [("a", 0)]:
        want[k] = want.get(k, 0) + v
    assert got == want


def test_reducer_streams_batches_of_a_hot_key(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        df = spark.range(0, 5000).selectExpr("'hot' AS k", "id AS v")

        def reduce(key, batches):
            total, n = 0, 0
            for b in batches:
                n += 1
                total += int(b["v"].sum())
            yield pd.DataFrame({"k": [key[0]], "batches": [n], "total": [total]})

        row = U.reduce_groups(df, ["k"], reduce, "k STRING, batches LONG, total LONG").first()
        assert row.total == sum(range(5000)) and row.batches > 1
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_record_function_from_sql(spark):
    # Made-up readings: one valid, one missing, one malformed.
    lines = ["011990194905150700+01111", "011990195005150700+99999", "bad"]
    spark.createDataFrame([(l,) for l in lines], "line STRING").createOrReplaceTempView("readings_for_udtf")
    U.register_record_function(spark, "year_temperature", UJ.year_and_temperature, "year INT, temperature INT")
    got = spark.sql("SELECT t.* FROM readings_for_udtf, LATERAL year_temperature(line) t").collect()
    assert [tuple(r) for r in got] == [(1949, 111)]


def test_fold_holds_one_batch_and_one_key(spark):
    # 10,007 keys in batches of 1,000 rows: every fold sees a batch and what is left of its first key.
    from millrace.session import session_conf

    def fold(pdf):
        assert len(pdf) <= 1001
        return U.sum_fold(["k"], "n")(pdf)

    with session_conf(spark, **{"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        rows = spark.range(50_000).selectExpr("nullif(id % 10007, 5) AS k", "1L AS n")
        found = {r.k: r.n for r in U.combine(rows, ["k"], fold).collect()}
    assert len(found) == 10007 and sum(found.values()) == 50_000 and found[None] == 5
