"""Writers: key-value text, save modes, shards, routes and compaction, checked on the files."""

from __future__ import annotations

import glob
import math
import os

import pytest

from millrace.operators.keyvalue import SAVE_MODES_SQL
from millrace.operators.lines import COMPACT_FILES_SQL
from millrace.operators.weather import ROUTED_EXPORT_SQL
from millrace.operators.words import KV_TEXT_SINK_SQL, WORD_COUNT_SQL
from millrace.session import scratch_path
from millrace.sinks import exports as X
from millrace.sinks import jobs as J
from millrace.sinks.text import write_kv_text
from tests.conftest import ODD, SMALL, assert_same


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_kv_text_sink_lines(spark, tables_dir):
    assert_same(J.kv_text_sink(spark, tables_dir), KV_TEXT_SINK_SQL, tables_dir)


def test_kv_text_has_no_empty_part_files(spark):
    df = spark.createDataFrame([("b", 1), ("a", None), (None, 3)], "k STRING, v BIGINT").repartition(6)
    out = scratch_path(spark, "kvtest")
    write_kv_text(df, "k", "v", out)
    parts = sorted(glob.glob(out + "/part-*"))
    assert parts and all(os.path.getsize(p) > 0 for p in parts)
    assert "".join(open(p).read() for p in parts) == "\\N\t3\na\t\\N\nb\t1\n"
    single = scratch_path(spark, "kvsingle")
    write_kv_text(df, "k", "v", single, single_file=True)
    assert len(glob.glob(single + "/part-*")) == 1


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_save_modes_sequence(spark, tables_dir):
    assert_same(J.save_modes(spark, tables_dir), SAVE_MODES_SQL, tables_dir)


def test_overwrite_replaces_and_default_refuses(spark):
    out = scratch_path(spark, "modes")
    a = spark.createDataFrame([(1,), (2,)], "x INT")
    b = spark.createDataFrame([(3,)], "x INT")
    assert X.write_dataset(a, out)
    before = sorted(os.listdir(out))
    assert not X.write_dataset(b, out)
    assert sorted(os.listdir(out)) == before
    X.write_dataset(b, out, mode="append")
    assert sorted(r.x for r in spark.read.parquet(out).collect()) == [1, 2, 3]
    X.write_dataset(b, out, mode="overwrite")
    assert [r.x for r in spark.read.parquet(out).collect()] == [3]


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_sharded_export(spark, tables_dir):
    got = J.sharded_export(spark, tables_dir)
    assert_same(got.select("word", "cnt"), WORD_COUNT_SQL, tables_dir)
    shard_of = {r.word: r.shard for r in got.collect()}
    again = {r.word: r.shard for r in J.sharded_export(spark, tables_dir).collect()}
    assert shard_of == again and set(shard_of.values()) <= set(range(8))


def test_shard_files_sorted_and_only_for_nonempty_shards(spark):
    df = spark.createDataFrame([(w, 1) for w in ["delta", "alpha", "charlie", "bravo", "echo"]], "word STRING, cnt BIGINT")
    out = scratch_path(spark, "shardfiles")
    X.write_shards(df, "word", "cnt", out, 16)
    folders = [d for d in os.listdir(out) if d.startswith("shard=")]
    assert 1 <= len(folders) <= 5
    for d in folders:
        files = [f for f in glob.glob(f"{out}/{d}/part-*")]
        assert len(files) == 1
        keys = [l.split("\t")[0] for l in open(files[0]).read().splitlines()]
        assert keys == sorted(keys) and keys


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_routed_export(spark, tables_dir):
    assert_same(J.routed_export(spark, tables_dir), ROUTED_EXPORT_SQL, tables_dir)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_compaction_keeps_every_line(spark, tables_dir):
    assert_same(J.compact_files(spark, tables_dir), COMPACT_FILES_SQL, tables_dir)


def test_compaction_file_counts(spark):
    rows = [(f"/l/dt=2026-01-0{d}/e/f{i % 3}.txt", i * 10, "x" * (i % 50)) for d in (1, 2) for i in range(300)]
    rows += [("/l/firehose.log", i, "") for i in range(20)]
    lines = spark.createDataFrame(rows, "file_path STRING, line_offset BIGINT, line STRING").repartition(9)
    out = scratch_path(spark, "compact")
    X.compact_lines(spark, lines, out, target_bytes=4000)
    for d in ("2026-01-01", "2026-01-02"):
        size = sum(len("x" * (i % 50)) for i in range(300))
        files = glob.glob(f"{out}/folder_date={d}/*.parquet")
        assert 1 <= len(files) <= math.ceil(size / 4000)
    assert len(glob.glob(f"{out}/folder_date=__HIVE_DEFAULT_PARTITION__/*.parquet")) == 1
    assert X.read_compacted(spark, out).count() == 620


def test_kv_text_round_trip_with_awkward_keys(spark):
    from millrace.sinks.text import read_kv_text

    # Made-up keys: a TAB inside, a carriage return, spaces, non-ASCII and an empty key.
    rows = [("a\tb", 1), ("cr\rkey", 2), (" pad ", 3), ("中文", 4), ("", 5)]
    df = spark.createDataFrame(rows, "k STRING, v BIGINT")
    out = scratch_path(spark, "kv_awkward")
    write_kv_text(df, "k", "v", out)
    back = sorted(tuple(r) for r in read_kv_text(spark, out, "k", "v").collect())
    assert back == sorted(rows)
