"""File-system listings: inventory, usage, tree walk, small files and sync plans."""

from __future__ import annotations

import pytest

from millrace.operators import listing as L
from tests.conftest import ODD, SMALL, assert_same

QUERIES = [
    (L.file_inventory, L.FILE_INVENTORY_SQL),
    (L.directory_usage, L.DIRECTORY_USAGE_SQL),
    (L.owner_usage, L.OWNER_USAGE_SQL),
    (L.recursive_tree_walk, L.RECURSIVE_TREE_WALK_SQL),
    (L.small_file_report, L.SMALL_FILE_REPORT_SQL),
    (L.dataset_sync_job, L.DATASET_SYNC_JOB_SQL),
    (L.sync_verification, L.SYNC_VERIFICATION_SQL),
]


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, query, sql, tables_dir):
    assert_same(query(spark, tables_dir), sql, tables_dir)


def test_walk_stops_at_unlisted_folders(spark):
    # /r/gone isn't listed, /r/file is no directory, and /s has a folder of the same name as /r.
    paths = {"/r/a": True, "/r/a/b": True, "/r/a/b/f": False, "/r/gone/g": True, "/r/gone/g/f": False, "/r/file": False, "/r/file/x": False}
    rows = [("/r", path, is_dir) for path, is_dir in paths.items()] + [("/s", "/s/gone", True), ("/s", "/s/gone/g", False), ("/r", "/r", True)]
    found = L.walk_tree(spark.createDataFrame(rows, "root STRING, path STRING, is_dir BOOLEAN"))
    assert {(r.path, r.depth) for r in found.collect()} == {
        ("/r/a", 1), ("/r/a/b", 2), ("/r/a/b/f", 3), ("/r/file", 1), ("/s/gone", 1), ("/s/gone/g", 2)
    }


def test_walk_of_nothing(spark):
    assert L.walk_tree(spark.createDataFrame([], "root STRING, path STRING, is_dir BOOLEAN")).count() == 0
