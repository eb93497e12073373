"""Employee and district tables: declared once, loaded from landed lines, then laid out.

Each query declares its tables under fresh names in a fresh folder of the shared scratch
root, runs the load or insert, and returns the table read back, so what it reports is what
a later reader of the table would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.districts import (
    DISTRICT_COLUMNS,
    DISTRICT_SCHEMA,
    district_lines,
    quoted_districts,
    without_headers,
)
from millrace.operators.staff import STAFF_SCHEMA, parse_staff
from millrace.session import scratch_path, spread_hot_keys, staged, unique_name
from millrace.sources.tables import read_current_lines
from millrace.tables.catalog import (
    bucket_layout_audit,
    bucket_of_file,
    create_table,
    create_text_table,
    insert_partitions,
    insert_rows,
    read_table_files,
    replace_table,
    write_bucketed,
)
from millrace.tables.statistics import partition_sizes, record_statistics, recorded_statistics, written_files

STAFF_COMMENT = "Employee details"
# Rows one writer task takes for a single partition value before the value is split over tasks.
ROWS_PER_WRITER = 2_000_000
DISTRICT_COMMENT = "Districts loaded from landed quoted CSV files"


def create_staff_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """The tab-delimited employee table; declaring it again changes nothing."""
    create_text_table(spark, table, STAFF_SCHEMA, "\t", location, STAFF_COMMENT)


def load_staff_table(spark: SparkSession, lines: DataFrame, table: str) -> dict[str, int]:
    """Append every line as a typed employee row; returns rows loaded and rows with NULL eid."""
    rows = parse_staff(lines)
    counted = rows.groupBy().agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("eid").isNull()).alias("null_eid"))
    insert_rows(rows, table)
    c = counted.first()
    return {"rows": int(c["rows"]), "null_eid": int(c["null_eid"])}


def staff_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee table after it is declared and every landed staff file is loaded."""
    table = unique_name("staff")
    create_staff_table(spark, table, scratch_path(spark, table))
    load_staff_table(spark, read_current_lines(spark, tables_dir, "staff_lines"), table)
    return spark.table(table)


def create_district_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    create_table(spark, table, DISTRICT_SCHEMA, location, DISTRICT_COMMENT)


def load_district_table(spark: SparkSession, lines: DataFrame, table: str, rejects: str) -> None:
    """Load quoted CSV lines (headers skipped); lines that do not parse go to ``rejects``
    with their file and offset instead of failing the load."""
    parsed = quoted_districts(without_headers(lines)).cache()
    try:
        parsed.where(~F.col("parse_ok")).select("file_path", "line_offset", "line").write.mode(
            "errorifexists"
        ).parquet(rejects)
        insert_rows(parsed.where("parse_ok").select(*DISTRICT_COLUMNS), table)
    finally:
        parsed.unpersist()


def loaded_district_table(spark: SparkSession, tables_dir: str) -> str:
    """Declare the district table in a fresh folder, load all landed files; returns its name."""
    table = unique_name("districts")
    base = scratch_path(spark, table)
    create_district_table(spark, table, f"{base}/table")
    load_district_table(spark, district_lines(spark, tables_dir), table, f"{base}/rejects")
    return table


def district_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The district table after every landed district file is loaded."""
    return spark.table(loaded_district_table(spark, tables_dir))


def district_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the district table load stores (good lines, headers skipped), as a DataFrame.

    The layout jobs below insert these rows directly rather than first writing and re-reading
    the loaded table; the content is the same.
    """
    parsed = quoted_districts(without_headers(district_lines(spark, tables_dir)))
    return parsed.where("parse_ok").select(*DISTRICT_COLUMNS)


def district_insert_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An (id, name) table filled with all districts, then overwritten with the current ones."""
    source = district_rows(spark, tables_dir)
    table = unique_name("district_names")
    create_table(spark, table, "id BIGINT, name STRING", scratch_path(spark, table))
    insert_rows(source.select("id", "name"), table)
    # Position, not name, decides the target column: the aliases below are deliberately unrelated.
    current = source.where(F.col("status") == "current").select(F.col("id").alias("a"), F.col("name").alias("b"))
    replace_table(current, table)
    return spark.table(table)


NAME_PARTITIONED_SCHEMA = "country STRING, status STRING, id BIGINT, name STRING"


def name_partitioned_table(spark: SparkSession, source: DataFrame) -> tuple[str, str]:
    """Districts in a table partitioned by name, one folder per name; returns its name and folder."""
    table = unique_name("districts_by_name")
    location = scratch_path(spark, table)
    create_table(spark, table, NAME_PARTITIONED_SCHEMA, location, partitioned_by=("name",))
    insert_named_districts(spark, source, table, location, "load")
    return table, location


def insert_named_districts(spark: SparkSession, source: DataFrame, table: str, location: str, write: str) -> None:
    """Replaces the partitions of the names in ``source`` and records their rows, sizes and files."""
    named = source.select("country", "status", "id", F.nullif("name", F.lit("")).alias("name"))  # an empty name is no folder name
    named = staged(named, "named_districts")
    rows = spread_hot_keys(named, ["name"], ROWS_PER_WRITER)
    rows = rows.repartition(writer_tasks(spark), "name", "_salt").drop("_salt")
    insert_partitions(spark, rows, table, ("name",), strict=False, location=location)
    sizes = partition_sizes(named, "name", ["country", "status", "id"])
    files = written_files(spark, location, "name").withColumnRenamed("name", "folder")
    figures = sizes.join(files, F.col("name").eqNullSafe(F.col("folder"))).drop("folder")
    record_statistics(figures, location, write)


def writer_tasks(spark: SparkSession) -> int:
    """Tasks for a write that opens one file per partition value.

    The count is explicit because adaptive execution would otherwise merge a small shuffle into
    a single task, which then opens every partition's file one after another.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def district_partitioned_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name-partitioned district table read back after the insert."""
    _, location = name_partitioned_table(spark, district_rows(spark, tables_dir))
    return read_table_files(spark, location, NAME_PARTITIONED_SCHEMA).select("country", "status", "id", "name")


def district_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows, raw and stored bytes per partition of the name-partitioned district table."""
    _, location = name_partitioned_table(spark, district_rows(spark, tables_dir))
    return recorded_statistics(spark, location, "name", "STRING").select("name", "num_files", "num_rows", "raw_bytes", "stored_bytes")


def strict_partition_insert(spark: SparkSession, tables_dir: str, country: str = "Aldoria") -> DataFrame:
    """Districts of one country inserted with the country fixed and the status dynamic.

    The table first holds the other countries' districts; their partitions survive the insert.
    """
    source = staged(district_rows(spark, tables_dir).select("id", "name", "country", "status"), "district_regions")
    table = unique_name("districts_by_region")
    create_table(
        spark,
        table,
        "id BIGINT, name STRING, country STRING, status STRING",
        scratch_path(spark, table),
        partitioned_by=("country", "status"),
    )
    n = writer_tasks(spark)
    others = source.where(~F.col("country").eqNullSafe(F.lit(country))).select("id", "name", "country", "status")
    others = spread_hot_keys(others, ["country", "status"], ROWS_PER_WRITER)
    others = others.repartition(n, "country", "status", "_salt").drop("_salt")
    insert_partitions(spark, others, table, ("country", "status"), strict=False)
    chosen = source.where(F.col("country") == country).select("id", "name", "status")
    chosen = spread_hot_keys(chosen, ["status"], ROWS_PER_WRITER).repartition(n, "status", "_salt").drop("_salt")
    insert_partitions(spark, chosen, table, ("country", "status"), static={"country": country})
    return spark.table(table).where(F.col("country") == country).select("id", "name", "country", "status")


def bucketed_district_table(spark: SparkSession, source: DataFrame, buckets: int) -> str:
    table = unique_name("district_buckets")
    create_table(
        spark,
        table,
        "id BIGINT, name STRING",
        scratch_path(spark, table),
        clustered_by=("id", buckets),
    )
    write_bucketed(source.select("id", "name"), table, "id", buckets)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    return table


def district_bucketed_insert(spark: SparkSession, tables_dir: str, buckets: int = 2) -> DataFrame:
    """District ids and names clustered by id into buckets, each row with the bucket it is stored in."""
    source = district_rows(spark, tables_dir)
    table = bucketed_district_table(spark, source, buckets)
    return spark.table(table).select("id", "name", bucket_of_file(F.col("_metadata.file_name")).alias("bucket"))


def district_layout_audit(spark: SparkSession, tables_dir: str, buckets: int = 2) -> DataFrame:
    """Per declared bucket of the bucketed district table: files, rows and misplaced rows."""
    source = district_rows(spark, tables_dir)
    return bucket_layout_audit(spark, bucketed_district_table(spark, source, buckets), "id", buckets)
