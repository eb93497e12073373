"""Applying a sync plan to folders built by the test: copy, update, delete, idempotence."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from millrace.plans import sync as S


def build(root, files):
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)


def snapshot(root):
    out = {}
    for base, dirs, names in os.walk(root):
        for d in dirs:
            out[os.path.relpath(os.path.join(base, d), root) + "/"] = None
        for n in names:
            with open(os.path.join(base, n), "rb") as fh:
                out[os.path.relpath(os.path.join(base, n), root)] = fh.read()
    return out


def test_sync_copies_updates_deletes_and_is_idempotent(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    build(src, {"a/new.txt": b"new", "a/same.txt": b"same", "a/changed.txt": b"v2v2", "b/c/deep.bin": b"\x00\x01", "_hidden": b"h"})
    os.makedirs(os.path.join(src, "empty_dir"))
    build(dst, {"a/same.txt": b"same", "a/changed.txt": b"v1v1", "a/extra.old": b"x", "gone/z.txt": b"z"})
    plan = S.plan_tree_sync(spark, src, dst)
    actions = {r.rel_path: r.action for r in plan.collect()}
    assert actions["/a/new.txt"] == "copy" and actions["/a/changed.txt"] == "update"
    assert actions["/a/same.txt"] == "skip" and actions["/a/extra.old"] == "delete"
    assert actions["/empty_dir"] == "mkdir" and actions["/_hidden"] == "copy"
    results = S.apply_sync_plan(spark, plan, src, dst, delete=True).collect()
    assert all(r.done for r in results), [r.error for r in results if not r.done]
    assert snapshot(src) == snapshot(dst)
    again = S.plan_tree_sync(spark, src, dst)
    assert {r.action for r in again.collect()} == {"skip"}


def test_files_and_folders_take_each_others_place(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    build(src, {"a/b/c.txt": b"below", "x": b"", "y": b"file"})
    build(dst, {"a": b"a file", "x/old.txt": b"old", "y/deep/old.txt": b"old"})
    plan = S.plan_tree_sync(spark, src, dst)
    assert {r.rel_path: r.action for r in plan.where("rel_path IN ('/a', '/x', '/y')").collect()} == {"/a": "mkdir", "/x": "update", "/y": "update"}
    results = S.apply_sync_plan(spark, plan, src, dst, delete=True).collect()
    assert all(r.done for r in results), [r.error for r in results if not r.done]
    assert snapshot(src) == snapshot(dst)
    (kept,) = tmp_path.glob("dst.replaced-*")
    assert {k: v for k, v in snapshot(kept).items() if v} == {"a": b"a file", "x/old.txt": b"old", "y/deep/old.txt": b"old"}


def test_second_try_keeps_the_first_version(tmp_path):
    src, dst, kept = (str(tmp_path / name) for name in ("src", "dst", "kept"))
    build(src, {"f": b"new"})
    build(dst, {"f": b"old"})
    for _ in range(2):
        done = pd.concat(S._apply_rows(src, dst, kept)(iter([pd.DataFrame({"rel_path": ["/f"], "action": ["update"]})])))
        assert done["done"].all()
    assert (snapshot(dst), snapshot(kept)) == ({"f": b"new"}, {"f": b"old"})


def test_failed_copy_leaves_no_temporary_file(tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    build(src, {"f": b"new"})
    build(dst, {"other": b"x"})

    def fail():
        raise OSError("no room")

    with pytest.raises(OSError):
        S._copy_file(f"{src}/f", f"{dst}/f", fail)
    assert snapshot(dst) == {"other": b"x"}


def test_sync_keeps_extras_unless_deletion_is_enabled(spark, tmp_path):
    src, dst = str(tmp_path / "s"), str(tmp_path / "d")
    build(src, {"x.txt": b"1"})
    build(dst, {"y.txt": b"2"})
    S.apply_sync_plan(spark, S.plan_tree_sync(spark, src, dst), src, dst)
    assert sorted(os.listdir(dst)) == ["x.txt", "y.txt"]


def test_sync_refuses_overlapping_roots(spark, tmp_path):
    with pytest.raises(S.OverlappingRoots):
        S.plan_tree_sync(spark, str(tmp_path), str(tmp_path / "inner"))
