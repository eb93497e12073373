"""Streaming and incremental jobs: restart safety, idempotent merges and once-only ingest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.operators.staff import STAFF_UPSERT_SQL
from millrace.operators.words import WORD_COUNT_SQL
from millrace.session import scratch_path
from millrace.sources.tables import read_table
from millrace.streaming import aggregates as SA
from millrace.streaming import ingest as IN
from millrace.streaming import upsert as UP
from tests.conftest import ODD, SMALL, assert_same


def halves(spark, tables_dir, table):
    lines = read_table(spark, tables_dir, table)
    mid = lines.select(F.percentile_approx(F.unix_micros(F.col("landed_at").cast("timestamp")), 0.5)).first()[0]
    t = F.unix_micros(F.col("landed_at").cast("timestamp"))
    return lines.where(t <= mid), lines.where(t > mid)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_word_count_stream_survives_restart(spark, tables_dir):
    first, second = halves(spark, tables_dir, "text_lines")
    root = scratch_path(spark, "wcstream")
    first.coalesce(2).write.parquet(f"{root}/landing")
    q = SA.start_aggregate("word_count", SA.landed_line_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/ck")
    q.awaitTermination()
    second.coalesce(2).write.mode("append").parquet(f"{root}/landing")
    q = SA.start_aggregate("word_count", SA.landed_line_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/ck")
    q.awaitTermination()
    assert_same(SA.read_aggregate(spark, "word_count", f"{root}/out"), WORD_COUNT_SQL, tables_dir)


def test_replayed_batch_is_published_once(spark):
    root = scratch_path(spark, "replay")
    publish = SA.publish_updates(f"{root}/out")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "word STRING, cnt BIGINT")
    publish(rows, 0)
    publish(spark.createDataFrame([("a", 5)], "word STRING, cnt BIGINT"), 1)
    publish(spark.createDataFrame([("a", 5)], "word STRING, cnt BIGINT"), 1)
    got = sorted(map(tuple, SA.read_aggregate(spark, "word_count", f"{root}/out").collect()))
    assert got == [("a", 5), ("b", 2)]


def test_old_batches_are_merged(spark):
    root = scratch_path(spark, "merging")
    publish = SA.publish_updates(f"{root}/out", ["word"], merge_every=2)
    counts = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 1)], [("a", 4)], [("a", 4)], [("b", 5)]]
    for batch_id, rows in zip([0, 1, 2, 3, 3, 4], counts, strict=True):  # batch 3 runs twice
        publish(spark.createDataFrame(rows, "word STRING, cnt BIGINT"), batch_id)
    table = SA.read_aggregate(spark, "word_count", f"{root}/out")
    assert sorted(map(tuple, table.collect())) == [("a", 4), ("b", 5), ("c", 1)]
    opened = {f.rsplit("/", 2)[1] for f in table.inputFiles()}
    assert opened == {"batch_id=3", "batch_id=4"}


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_staff_batches_in_any_order_or_twice(spark, tables_dir):
    first, second = halves(spark, tables_dir, "staff_lines")
    in_order = scratch_path(spark, "staff_a")
    UP.merge_staff_batch(spark, in_order, first)
    UP.merge_staff_batch(spark, in_order, second)
    UP.merge_staff_batch(spark, in_order, second)
    assert_same(UP.read_staff_table(spark, in_order), STAFF_UPSERT_SQL, tables_dir)
    reversed_order = scratch_path(spark, "staff_b")
    UP.merge_staff_batch(spark, reversed_order, second)
    UP.merge_staff_batch(spark, reversed_order, first)
    assert_same(UP.read_staff_table(spark, reversed_order), STAFF_UPSERT_SQL, tables_dir)


def test_replayed_staff_batch_rebuilds_the_same_snapshot(spark):
    # Made-up employee lines: one employee landing twice, the later copy carrying a raise.
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows1 = [("/s/a.tsv", 0, "1\tAnn\t100\tdev", t1)]
    rows2 = [("/s/b.tsv", 0, "1\tAnn\t120\tdev", t2), ("/s/a.tsv", 0, "1\tAnn\t100\tdev", t2)]
    schema = "file_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP_NTZ"
    path = scratch_path(spark, "staff_replay")
    UP.merge_staff_batch(spark, path, spark.createDataFrame(rows1, schema))
    UP.merge_staff_batch(spark, path, spark.createDataFrame(rows2, schema))
    UP.merge_staff_batch(spark, path, spark.createDataFrame(rows2, schema))
    row = UP.read_staff_table(spark, path).first()
    assert (row.salary, row.versions, row.updated_at) == ("120", 2, t2)
    UP.merge_staff_batch(spark, path, spark.createDataFrame(rows1, schema))
    row = UP.read_staff_table(spark, path).first()
    assert (row.salary, row.versions) == ("120", 2)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_incremental_ingest_is_once_per_line(spark, tables_dir):
    assert_same(IN.incremental_line_ingest(spark, tables_dir), IN.INCREMENTAL_LINE_INGEST_SQL, tables_dir)


def test_ingest_reads_only_touched_partitions(spark):
    rows = [("/w/dt=2026-01-01/e/a.txt", 0, "x", dt.datetime(2026, 1, 1)), ("/w/firehose.log", 0, "y", dt.datetime(2026, 1, 2))]
    schema = "file_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP_NTZ"
    path = scratch_path(spark, "ingest")
    assert IN.ingest_batch(spark, spark.createDataFrame(rows, schema), path, 1) == 2
    later = [("/w/dt=2026-01-05/e/b.txt", 0, "z", dt.datetime(2026, 1, 5)), rows[0][:3] + (dt.datetime(2026, 1, 9),)]
    assert IN.ingest_batch(spark, spark.createDataFrame(later, schema), path, 2) == 1
    got = {(r.file_path, r.landed_at) for r in IN.read_line_table(spark, path).collect()}
    assert ("/w/dt=2026-01-01/e/a.txt", dt.datetime(2026, 1, 1)) in got and len(got) == 3
