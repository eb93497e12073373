"""Catalog tables: declaration, loads, overwrites, partitions, buckets and statistics."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace.operators import districts as D
from millrace.operators.districts import DISTRICT_TABLE_LOAD_SQL
from millrace.operators.staff import STAFF_TABLE_LOAD_SQL
from millrace.session import scratch_path, unique_name
from millrace.tables import catalog as C
from millrace.tables import loads as T
from millrace.tables.statistics import recorded_statistics, written_files
from tests.conftest import ODD, SMALL, assert_same, duck_rows


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_staff_table_round_trips_every_value(spark, tables_dir):
    assert_same(T.staff_table_load(spark, tables_dir), STAFF_TABLE_LOAD_SQL, tables_dir)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_district_table_load(spark, tables_dir):
    assert_same(T.district_table_load(spark, tables_dir), DISTRICT_TABLE_LOAD_SQL, tables_dir)


def test_staff_table_declared_once(spark):
    table = unique_name("staff")
    T.create_staff_table(spark, table, scratch_path(spark, table))
    T.create_staff_table(spark, table, scratch_path(spark, table))
    assert spark.table(table).count() == 0
    assert table in [t.name for t in spark.catalog.listTables()]
    described = [r.col_name for r in spark.sql(f"DESCRIBE TABLE {table}").collect()][:4]
    assert described == ["eid", "name", "salary", "destignation"]
    detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    assert detail.get("Comment") == T.STAFF_COMMENT


def test_text_table_keeps_tricky_values(spark):
    table = unique_name("tricky")
    C.create_text_table(spark, table, "a STRING, b STRING", "\t", scratch_path(spark, table))
    values = [("", None), (" pad ", '"quoted"'), ('"open', "back\\slash"), ("\\N", "x")]
    spark.createDataFrame(values[:3], "a STRING, b STRING").write.insertInto(table)
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted(values[:3], key=str)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_insert_overwrite_matches_by_position(spark, tables_dir):
    assert_same(T.district_insert_overwrite(spark, tables_dir), D.DISTRICT_INSERT_OVERWRITE_SQL, tables_dir)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_partitioned_insert_round_trip(spark, tables_dir):
    assert_same(T.district_partitioned_insert(spark, tables_dir), D.DISTRICT_PARTITIONED_INSERT_SQL, tables_dir)


def test_partition_stats_rule(spark):
    stats = T.district_partition_stats(spark, SMALL)
    want = duck_rows(
        f"""SELECT nullif(name, '') AS name, count(*)::BIGINT,
               sum(octet_length(encode(coalesce(country, '\\N') || 'x' || coalesce(status, '\\N') || 'x' || coalesce(id::VARCHAR, '\\N'))))::BIGINT
            FROM ({DISTRICT_TABLE_LOAD_SQL}) GROUP BY 1""",
        SMALL,
    )
    got = {r.name: (r.num_rows, r.raw_bytes) for r in stats.collect()}
    assert got == {n: (c, b) for n, c, b in want}
    assert all(r.num_files >= 1 and r.stored_bytes > 0 for r in stats.collect())


def test_file_sizes_are_known_without_opening_files(spark, scratch):
    root = f"{scratch}/sized"
    named = spark.createDataFrame([("01",), ("a.b =/x",), (None,)], "name STRING").withColumn("v", F.lit(1))
    named.repartition(1).write.partitionBy("name").parquet(root)
    for folder in os.listdir(root):
        if folder.startswith("name="):
            # Made up for the test: bytes that are no Parquet file, so that opening one would fail.
            with open(f"{root}/{folder}/more.parquet", "wb") as fh:
                fh.write(b"x" * 5000)
    sizes = {r.name: (r.num_files, r.stored_bytes) for r in written_files(spark, root, "name").collect()}
    assert set(sizes) == {"01", "a.b =/x", None}
    assert all(files == 2 and 5000 < stored < 10000 for files, stored in sizes.values())


def test_partitioned_insert_of_no_rows(spark):
    none = spark.createDataFrame([], T.NAME_PARTITIONED_SCHEMA)
    _, location = T.name_partitioned_table(spark, none)
    assert C.read_table_files(spark, location, T.NAME_PARTITIONED_SCHEMA).count() == 0
    assert recorded_statistics(spark, location, "name", "STRING").count() == 0


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_strict_insert_keeps_other_countries(spark, tables_dir):
    assert_same(T.strict_partition_insert(spark, tables_dir), D.STRICT_PARTITION_INSERT_SQL, tables_dir)


def test_strict_mode_refuses_all_dynamic_insert(spark):
    table = unique_name("strict")
    location = scratch_path(spark, table)
    C.create_table(spark, table, "id BIGINT, c STRING, s STRING", location, partitioned_by=("c", "s"))
    df = spark.createDataFrame([(1, "a", "x")], "id BIGINT, c STRING, s STRING")
    with pytest.raises(C.StrictModeError):
        C.insert_partitions(spark, df, table, ("c", "s"))
    with pytest.raises(C.StrictModeError):
        C.insert_partitions(spark, df, table, ("c", "s"), location=location)
    assert spark.table(table).count() == 0
    # With one value fixed the insert goes ahead, by statement and by folder alike.
    C.insert_partitions(spark, df.select("id", "s"), table, ("c", "s"), static={"c": "fixed"}, location=location)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "fixed", "x")]


@pytest.mark.parametrize("by_location", [False, True], ids=["sql", "folder"])
def test_dynamic_overwrite_replaces_only_written_partitions(spark, by_location):
    table = unique_name("dyn")
    location = scratch_path(spark, table)
    C.create_table(spark, table, "v BIGINT, p STRING", location, partitioned_by=("p",))
    where = location if by_location else None
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a.b =x")], "v BIGINT, p STRING")
    C.insert_partitions(spark, first, table, ("p",), strict=False, location=where)
    C.insert_partitions(spark, spark.createDataFrame([(9, "a")], "v BIGINT, p STRING"), table, ("p",), strict=False, location=where)
    assert sorted(map(tuple, spark.table(table).collect())) == [(2, "b"), (3, "a.b =x"), (9, "a")]
    filtered = spark.table(table).where(F.col("p") == "b")
    assert "PartitionFilters: [isnotnull(p" in filtered._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_bucketed_insert_one_file_per_bucket(spark, tables_dir):
    got = T.district_bucketed_insert(spark, tables_dir)
    rows = got.collect()
    want = duck_rows(f"SELECT id, name FROM ({DISTRICT_TABLE_LOAD_SQL})", tables_dir)
    assert sorted((r.id, r.name) for r in rows) == sorted(want)
    by_id = {}
    for r in rows:
        assert r.bucket in (0, 1)
        by_id.setdefault(r.id, set()).add(r.bucket)
    assert all(len(b) == 1 for b in by_id.values())
    files = got.select(F.col("_metadata.file_name").alias("f"), "bucket").distinct().collect()
    assert len(files) == len({r.bucket for r in files})


def test_layout_audit(spark):
    audit = {r.bucket: r for r in T.district_layout_audit(spark, SMALL).collect()}
    total = duck_rows(f"SELECT count(*) FROM ({DISTRICT_TABLE_LOAD_SQL})", SMALL)[0][0]
    assert sorted(audit) == [0, 1]
    assert sum(r.rows for r in audit.values()) == total
    assert all(r.misplaced == 0 and r.files <= 1 for r in audit.values())


def test_external_table_keeps_files_and_sees_new_folders(spark, scratch):
    root = f"{scratch}/landing_weather"
    for year, text in (("1998", "a\n\nb\n"), ("1999", "c\n")):
        os.makedirs(f"{root}/{year}")
        with open(f"{root}/{year}/000001-{year}.txt", "w") as fh:
            fh.write(text)
    table = unique_name("weather_ext")
    C.declare_external_line_table(spark, table, root)
    assert spark.table(table).count() == 0
    C.add_folder_partitions(spark, table, root, "year")
    assert sorted(map(tuple, spark.table(table).collect())) == [("", 1998), ("a", 1998), ("b", 1998), ("c", 1999)]
    os.makedirs(f"{root}/2000")
    with open(f"{root}/2000/000001-2000.txt", "w") as fh:
        fh.write("d\n")
    C.add_folder_partitions(spark, table, root, "year")
    assert spark.table(table).where("year = 2000").count() == 1
    spark.sql(f"DROP TABLE {table}")
    assert os.path.exists(f"{root}/1998/000001-1998.txt")


def test_hot_partition_value_is_written_by_several_tasks(spark):
    from millrace.session import spread_hot_keys

    df = spark.range(0, 1000).selectExpr("CASE WHEN id < 700 THEN 'hot' ELSE CAST(id AS STRING) END AS name", "id")
    salted = spread_hot_keys(df, ["name"], rows_per_task=100)
    pieces = {r.name: r.n for r in salted.groupBy("name").agg(F.count_distinct("_salt").alias("n")).collect()}
    assert pieces["hot"] == 7 and all(n == 1 for k, n in pieces.items() if k != "hot")
    assert salted.count() == 1000
    nulls = spark.createDataFrame([(None, i) for i in range(50)], "name STRING, id BIGINT")
    assert spread_hot_keys(nulls, ["name"], rows_per_task=10).select("_salt").distinct().count() == 5
