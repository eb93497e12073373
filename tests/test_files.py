"""Reading real files: lines, byte offsets, listings and a copy of a tree."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.session import scratch_path
from millrace.sources import files as FS


@pytest.fixture()
def tree(tmp_path_factory):
    root = tmp_path_factory.mktemp("tree")
    (root / "x.txt").write_bytes("﻿ab\r\ncd\n\ngh".encode("utf-8"))
    (root / "empty").write_bytes(b"")
    (root / "_h").write_text("hidden\n")
    (root / ".h").write_text("hidden\n")
    (root / "sub").mkdir()
    (root / "sub" / "y").write_text("deep\n")
    return str(root)


def test_read_lines_skips_hidden_files(spark, tree):
    rows = sorted((os.path.basename(r.file_path), r.line) for r in FS.read_lines(spark, tree).collect())
    # Spark's line reader drops a byte-order mark at the start of a file; split at LF only.
    assert rows == sorted([("x.txt", "ab\r"), ("x.txt", ""), ("x.txt", "cd"), ("x.txt", "gh")])
    only_txt = FS.read_lines(spark, tree, name_glob="*.txt").select("line").count()
    assert only_txt == 4


def test_line_offsets_keep_bom_and_count_bytes(spark, tree):
    listing = FS.list_tree(spark, [tree], recursive=False).where("not is_dir")
    got = sorted((os.path.basename(r.file_path), r.offset, r.line) for r in FS.read_line_offsets(spark, listing).collect())
    assert ("x.txt", 0, "﻿ab") in got
    assert [g for g in got if g[0] == "x.txt"] == [("x.txt", 0, "﻿ab"), ("x.txt", 7, "cd"), ("x.txt", 10, ""), ("x.txt", 11, "gh")]
    assert not [g for g in got if g[0] == "empty"]


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.text(alphabet=st.sampled_from(list("ab\r é中")), max_size=12), min_size=0, max_size=30),
    st.integers(1, 9),
    st.booleans(),
)
def test_small_ranges_give_the_same_lines(spark, tmp_path_factory, lines, chunk, final_newline):
    # Made-up lines, read back with byte ranges far smaller than a line.
    root = tmp_path_factory.mktemp("ranges")
    data = "\n".join(lines) + ("\n" if final_newline and lines else "")
    (root / "f.txt").write_bytes(data.encode("utf-8"))
    listing = spark.createDataFrame([(str(root / "f.txt"), len(data.encode("utf-8")))], "path STRING, length BIGINT")
    got = sorted((r.offset, r.line) for r in FS.read_line_offsets(spark, listing, chunk_bytes=chunk, strip_cr=False).collect())
    want, pos = [], 0
    pieces = data.split("\n")
    if data.endswith("\n"):
        pieces = pieces[:-1]
    if data == "":
        pieces = []
    for piece in pieces:
        want.append((pos, piece))
        pos += len(piece.encode("utf-8")) + 1
    assert got == want


def test_list_tree_includes_directories_and_hidden(spark, tree):
    got = {os.path.relpath(r.path, tree): (r.is_dir, r.length) for r in FS.list_tree(spark, [tree]).collect()}
    assert got == {
        "x.txt": (False, 13), "empty": (False, 0), "_h": (False, 7), ".h": (False, 7), "sub": (True, 0), "sub/y": (False, 5),
    }
    top = {os.path.relpath(r.path, tree) for r in FS.list_tree(spark, [tree], recursive=False, scratch=scratch_path(spark, "l")).collect()}
    assert top == {"x.txt", "empty", "_h", ".h", "sub"}


def test_provenance_and_whole_files(spark, tree):
    rows = FS.read_lines_with_provenance(spark, os.path.join(tree, "x.txt")).collect()
    assert {r.file_name for r in rows} == {"x.txt"} and all(r.split_start == 0 for r in rows)
    whole = {os.path.basename(r.file_path): (r.content, r.bytes) for r in FS.read_whole_files(spark, os.path.join(tree, "x.txt")).collect()}
    assert whole == {"x.txt": ("﻿ab\r\ncd\n\ngh", 13)}
    capped = FS.read_whole_files(spark, os.path.join(tree, "x.txt"), limit=5).first()
    assert capped.content is None and capped.bytes == 13


def test_fixed_width_layout(spark):
    from millrace.functions.parse import fixed_width_fields

    df = spark.createDataFrame([("1950-0011",), ("1949+0111 x",), ("19x9+0078",), ("195",)], "line STRING")
    layout = [("year", 1, 4, "int"), ("temperature", 5, 5, "int")]
    got = [tuple(r) for r in df.select(*fixed_width_fields("line", layout)).collect()]
    assert got == [(1950, -11), (1949, 111), (None, 78), (None, None)]


def test_group_values_and_secondary_sort(spark):
    from millrace.functions.ordering import secondary_sort
    from millrace.operators.keyvalue import group_values

    df = spark.createDataFrame([(1949, 111), (1949, 78), (1950, 0), (1950, 22), (1950, -11), (1950, 22)], "year INT, t INT")
    got = {r.year: (r["values"], r.n_values) for r in group_values(df, "year", "t").collect()}
    assert got == {1949: ([78, 111], 2), 1950: ([-11, 0, 22, 22], 4)}
    top = secondary_sort(df, ["year"], [df.t.desc()]).where("rank = 1").collect()
    assert sorted((r.year, r.t) for r in top) == [(1949, 111), (1950, 22)]
