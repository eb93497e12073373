"""Values that must come through unchanged, on small rows with results worked out by hand."""

from __future__ import annotations

import os
from datetime import datetime

import pandas as pd
import pytest

from millrace.functions.parse import strict_long
from millrace.functions.text import normalize_word, parent_path
from millrace.operators import user
from millrace.operators.keyvalue import run_job_output_merge, sorted_output_check
from millrace.operators.staff import clean_salary
from millrace.plans import sync
from millrace.sources.files import read_line_offsets
from millrace.tables.catalog import create_text_table, insert_rows
from millrace.session import unique_name


def test_flat_map_keeps_large_integers_beside_nulls(spark):
    rows = spark.createDataFrame([(2**53 + 1, "a b"), (None, "c")], "n BIGINT, line STRING").coalesce(1)
    found = user.flat_map(rows, lambda line: ((w,) for w in line.split()), "word STRING", carry=("n",))
    assert sorted((r.word, r.n) for r in found.collect()) == [("a", 2**53 + 1), ("b", 2**53 + 1), ("c", None)]


def test_fold_keeps_null_keys(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "k STRING, n BIGINT")
    found = user.combine(rows, ["k"], user.sum_fold(["k"], "n"))
    assert {(r.k, r.n) for r in found.collect()} == {("a", 1), (None, 5)}
    top = user.top_rows_fold(["k"], [("n", False)], 1)(pd.DataFrame({"k": ["a", None, None], "n": [1, 2, 3]}))
    assert sorted(top["n"]) == [1, 3]


def test_salary_of_any_length_counts(spark):
    rows = spark.createDataFrame([("9" * 29,), (" 52,000 ",), ("1.5",), ("12\r",), ("n/a",)], "salary STRING")
    assert [r[0] for r in rows.select(clean_salary()).collect()] == [1e29, 52000.0, 1.5, None, None]


def test_numbers_names_and_words_are_taken_exactly(spark):
    rows = spark.createDataFrame([("12", "/a/b c", "IÉX"), ("12\n", "/a/b\n", "ABC")], "n STRING, path STRING, word STRING")
    found = rows.select(strict_long("n"), parent_path("path"), normalize_word("word")).collect()
    assert [tuple(r) for r in found] == [(12, "/a", "iéx"), (None, "/a", "abc")]


@pytest.mark.parametrize("end", [1, 2], ids=["lf", "crlf"])
def test_empty_line_between_two_others_is_one_line(spark, tmp_path, end):
    now, rows, at = datetime(2026, 1, 1), [], 0
    for line in ("b", "", "a"):
        rows.append(("/f", at, line, now))
        at += len(line) + end
    spark.createDataFrame(rows, "file_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP_NTZ").write.parquet(f"{tmp_path}/kv_lines.parquet")
    assert [tuple(r) for r in sorted_output_check(spark, str(tmp_path)).collect()] == [("/f", 3, 1, False)]


def test_text_table_keeps_carriage_returns(spark):
    table = unique_name("cr")
    create_text_table(spark, table, "a STRING, b STRING", "\t")
    insert_rows(spark.createDataFrame([("x\ry", "z")], "a STRING, b STRING"), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("x\ry", "z")]


@pytest.mark.parametrize("chunk", [1, 3, 7, 1000])
def test_every_line_is_read_once_with_its_offset(spark, tmp_path, chunk):
    data = "one\r\n\n﻿two é\n\nlast\r".encode()
    (tmp_path / "f").write_bytes(data)
    files = spark.createDataFrame([(f"{tmp_path}/f", len(data))], "path STRING, length BIGINT")
    expected, at = [], 0
    for line in data.split(b"\n"):
        expected.append((at, line.decode()))
        at += len(line) + 1
    found = read_line_offsets(spark, files, chunk_bytes=chunk, strip_cr=False)
    assert sorted((r.offset, r.line) for r in found.collect()) == expected
    stripped = read_line_offsets(spark, files, chunk_bytes=chunk).orderBy("offset").collect()
    assert [r.line for r in stripped] == ["one", "", "﻿two é", "", "last\r"]


def test_failed_copy_leaves_extra_entries_in_place(spark, tmp_path):
    source, target = tmp_path / "source", tmp_path / "target"
    source.mkdir(), target.mkdir()
    (source / "new").write_text("1")
    (target / "extra").write_text("2")
    plan = sync.plan_tree_sync(spark, str(source), str(target))
    os.rename(source / "new", source / "moved")  # so that its copy fails
    results = sync.apply_sync_plan(spark, plan, str(source), str(target), delete=True).collect()
    assert [r.done for r in results] == [False]
    assert (target / "extra").read_text() == "2"


def test_sync_keeps_what_it_replaces_beside_the_target(spark, tmp_path):
    source, target = tmp_path / "source", tmp_path / "target"
    source.mkdir(), (target / "old" / "deep").mkdir(parents=True)
    (source / "same").write_text("new")
    (target / "same").write_text("older")
    (target / "old" / "deep" / "file").write_text("x")
    plan = sync.plan_tree_sync(spark, str(source), str(target))
    assert all(r.done for r in sync.apply_sync_plan(spark, plan, str(source), str(target), delete=True).collect())
    assert [p.name for p in target.rglob("*")] == ["same"]
    (kept,) = tmp_path.glob("target.replaced-*")
    assert (kept / "same").read_text() == "older" and (kept / "old" / "deep" / "file").read_text() == "x"


def test_merge_writes_sorted_text_and_counts_invalid_lines(spark, tmp_path):
    rows = [("/r", i, line) for i, line in enumerate(["b\t2", "a\t1", "b\t-5", "a\t1.0", "none", "\t7"])]
    lines = spark.createDataFrame(rows, "file_path STRING, line_offset BIGINT, line STRING")
    counters = run_job_output_merge(lines, f"{tmp_path}/out", f"{tmp_path}/rejects")
    assert counters == {"invalid_lines": 2, "keys_beyond_bigint": 0} and spark.read.parquet(f"{tmp_path}/rejects").count() == 2
    written = "".join(p.read_text() for p in sorted((tmp_path / "out").glob("part-*")))
    assert written == "\t7\na\t1\nb\t-3\n"
