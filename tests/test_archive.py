"""Packing a folder built by the test into archives and reading it back."""

from __future__ import annotations

import os

import pytest

from millrace.plans import archive

FILES = {"a/one.txt": b"first\r\n", "a/.hidden": b"", "b/w*[x]?.bin": bytes(range(256)) * 9, "b/c/deep": "é".encode()}


def build(root):
    for rel, data in FILES.items():
        os.makedirs((root / rel).parent, exist_ok=True)
        (root / rel).write_bytes(data)
    os.makedirs(root / "empty")


def test_archived_files_read_back_by_path(spark, tmp_path):
    root, target = tmp_path / "tree", str(tmp_path / "packed")
    build(root)
    archive.archive_tree(spark, str(root), target, archive_bytes=1000)
    found = {r.rel_path: r for r in archive.read_archived(spark, target).collect()}
    assert {p: bytes(r.content) for p, r in found.items() if not r.is_dir} == {f"/{p}": data for p, data in FILES.items()}
    assert {p for p, r in found.items() if r.is_dir} == {"/a", "/b", "/b/c", "/empty"}
    assert len([n for n in os.listdir(target) if n.endswith(".bin")]) <= 3
    one = archive.read_archived(spark, target, ["/a/one.txt"]).collect()
    assert [bytes(r.content) for r in one] == [b"first\r\n"]
    with pytest.raises(FileExistsError):
        archive.archive_tree(spark, str(root), target)


def test_changed_file_is_noticed(spark, tmp_path):
    root, target = tmp_path / "tree", str(tmp_path / "packed")
    build(root)
    archive.archive_tree(spark, str(root), target)
    (root / "a/one.txt").write_bytes(b"FIRST\r\n")
    with pytest.raises(archive.ArchiveMismatch, match="/a/one.txt"):
        archive.verify_archives(spark, str(root), target)
