"""Tables in the session catalog, declared once and filled by inserts.

Partitioned overwrites follow Hive's dynamic-partition rules: only the partitions present in
the inserted rows are replaced, and in strict mode at least one partition value must be fixed
by the statement. Spark's session setting for that mode is set and restored around each insert,
because a writer option would be ignored by ``insertInto``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import remove_new_folder, scratch_path, session_conf, unique_name

# Options of a Hive-style text table that round-trips every string exactly: no trimming,
# \N for NULL, RFC quoting only when a value needs it.
TEXT_TABLE_OPTIONS = {
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
    "lineSep": "\n",
}


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Partition discovery sized to the cluster: one listing task per core, not one per folder.

    Spark's default launches up to 10,000 listing tasks, one per partition folder; for a table
    with thousands of small partitions the task overhead then dominates the whole read.
    """
    cores = max(8, spark.sparkContext.defaultParallelism)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}


class StrictModeError(ValueError):
    """An insert into a partitioned table that fixes no partition value, refused in strict mode."""


def sql_literal(value) -> str:
    """A SQL literal for a partition value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def create_table(
    spark: SparkSession,
    name: str,
    schema: str,
    location: str | None = None,
    comment: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partitioned_by: tuple[str, ...] = (),
    clustered_by: tuple[str, int] | None = None,
) -> None:
    """CREATE TABLE IF NOT EXISTS: declaring the same table again changes nothing.

    With ``location`` the table is external: dropping it leaves the files in place.
    """
    parts = [f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt}"]
    if options:
        opts = ", ".join(f"{k} {sql_literal(v)}" for k, v in options.items())
        parts.append(f"OPTIONS ({opts})")
    if partitioned_by:
        parts.append(f"PARTITIONED BY ({', '.join(partitioned_by)})")
    if clustered_by:
        column, buckets = clustered_by
        parts.append(f"CLUSTERED BY ({column}) INTO {int(buckets)} BUCKETS")
    if location:
        parts.append(f"LOCATION {sql_literal(location)}")
    if comment:
        parts.append(f"COMMENT {sql_literal(comment)}")
    spark.sql(" ".join(parts))


def create_text_table(
    spark: SparkSession, name: str, schema: str, separator: str, location: str | None = None, comment: str | None = None
) -> None:
    """A delimited text table that stores every value exactly."""
    create_table(
        spark, name, schema, location, comment, fmt="csv", options={"sep": separator, **TEXT_TABLE_OPTIONS}
    )


def insert_rows(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into ``table``, columns matched by position (names are ignored)."""
    df.write.insertInto(table, overwrite=overwrite)


def insert_partitions(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    partition_columns: tuple[str, ...],
    static: dict | None = None,
    strict: bool = True,
    location: str | None = None,
) -> None:
    """INSERT OVERWRITE into a partitioned table, replacing only the partitions written.

    ``df`` supplies, by position, the table's data columns followed by the partition columns
    not fixed in ``static``. In strict mode an insert that fixes no partition value is refused
    before anything is written.

    Given the table's folder (``location``, a Parquet table), the rows are written there
    directly in dynamic-overwrite mode and the catalog then recovers the partitions in one
    statement, which avoids registering thousands of new partitions one by one. For a table
    with few partitions the plain statement is as fast or faster.
    """
    static = dict(static or {})
    unknown = set(static) - set(partition_columns)
    if unknown:
        raise ValueError(f"not partition columns: {sorted(unknown)}")
    if strict and not static:
        raise StrictModeError(
            "strict mode: an insert into a partitioned table must fix at least one partition value"
        )
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic", **listing_settings(spark)}
    if location is not None:
        names = [f.name for f in spark.table(table).schema.fields]
        data_columns = [c for c in names if c not in partition_columns]
        dynamic = [c for c in partition_columns if c not in static]
        positional = df.toDF(*(data_columns + dynamic))
        for c, v in static.items():
            positional = positional.withColumn(c, F.lit(v))
        with session_conf(spark, **settings):
            positional.select(*names).write.mode("overwrite").partitionBy(*partition_columns).parquet(location)
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        spark.catalog.refreshTable(table)
        return
    spec = ", ".join(f"{c} = {sql_literal(static[c])}" if c in static else c for c in partition_columns)
    view = unique_name("insert_src")
    df.createOrReplaceTempView(view)
    try:
        with session_conf(spark, **settings):
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def clear_partition(spark: SparkSession, table: str, values: dict) -> None:
    """Removes the rows of one partition, given by all of its values, from a table."""
    spec = ", ".join(f"{c} = {sql_literal(v if v is None else str(v))}" for c, v in values.items())
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name not in values)
    with session_conf(spark, **{"spark.sql.sources.partitionOverwriteMode": "static"}):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {nothing} WHERE false")


def replace_table(df: DataFrame, table: str) -> None:
    """Replaces the whole content of ``table`` by ``df``, columns matched by position, in one switch.

    The new rows go to a folder of their own, and the table is pointed there once all are written. If
    writing fails, that folder is removed and readers still find the old rows. The folder of the old
    rows is left to those who are still reading it. Partitioned tables are not supported.
    """
    spark = df.sparkSession
    spark.table(table)  # fails here if there is none
    new = unique_name("replacement")
    folder = scratch_path(spark, new)
    spark.sql(f"CREATE TABLE {new} LIKE {table} LOCATION {sql_literal(folder)}")
    try:
        insert_rows(df, new)
    except Exception:
        remove_new_folder(spark, folder)
        raise
    finally:
        spark.sql(f"DROP TABLE {new}")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_literal(folder)}")
    spark.catalog.refreshTable(table)


def write_bucketed(df: DataFrame, table: str, column: str, buckets: int) -> None:
    """Insert into a table clustered by ``column`` so that each bucket gets at most one file.

    Rows are first hash-partitioned on the bucket column into exactly ``buckets`` partitions,
    with the same hash the table uses, so each writer task holds one bucket.
    """
    df.repartition(buckets, column).write.insertInto(table)


# Bucket files end with '_<bucket id>' before their extensions.
BUCKET_FILE_PATTERN = r"^.*_(\d+)(?:\..*)?$"


def bucket_of_file(file_name) -> F.Column:
    return F.regexp_extract(file_name, BUCKET_FILE_PATTERN, 1).try_cast("int")


def bucket_rule(column: str, buckets: int) -> F.Column:
    """The bucket a value belongs to under Spark's bucketing: pmod(murmur3 hash, n)."""
    return F.pmod(F.hash(F.col(column)), F.lit(buckets)).cast("int")


def read_table_files(spark: SparkSession, location: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """A partitioned table read straight from its folder with its declared schema.

    Same rows as ``spark.table``, but the partition folders are discovered by one parallel
    listing instead of being fetched from the catalog one by one (and describing a table with
    thousands of partitions is itself slow), which matters for tables with many partitions.
    """
    with session_conf(spark, **listing_settings(spark)):
        return spark.read.schema(schema).format(fmt).load(location)


def bucket_layout_audit(spark: SparkSession, table: str, column: str, buckets: int) -> DataFrame:
    """Per declared bucket 0..n-1: data files, rows stored and rows whose key belongs elsewhere."""
    stored = spark.table(table).select(
        bucket_of_file(F.col("_metadata.file_name")).alias("bucket"),
        F.col("_metadata.file_path").alias("file"),
        (bucket_rule(column, buckets) != bucket_of_file(F.col("_metadata.file_name"))).alias("wrong"),
    )
    per_bucket = stored.groupBy("bucket").agg(
        F.count_distinct("file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("wrong").alias("misplaced"),
    )
    declared = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return declared.join(per_bucket, "bucket", "left").select(
        "bucket",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("misplaced", F.lit(0)).cast("long").alias("misplaced"),
    )


def raw_row_bytes(columns: list[str]) -> F.Column:
    """Bytes of a row as Hive text: fields joined by a one-byte separator, NULL as \\N."""
    return F.octet_length(
        F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in columns])
    ).cast("long")


def partition_stats(table: DataFrame, partition_column: str, data_columns: list[str]) -> DataFrame:
    """Per partition value: data files, rows, raw text bytes and stored bytes.

    ``table`` is the table as read from its files (``spark.table`` or ``read_table_files``);
    statistics come from the files themselves (their ``_metadata``), first per file and then
    per partition, so each step is a combinable aggregate.
    """
    t = table.select(
        partition_column,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        raw_row_bytes(data_columns).alias("raw"),
    )
    per_file = t.groupBy(partition_column, "file").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("raw").alias("raw"), F.max("size").alias("size")
    )
    return per_file.groupBy(partition_column).agg(
        F.count(F.lit(1)).alias("num_files"),
        F.sum("rows").cast("long").alias("num_rows"),
        F.sum("raw").cast("long").alias("raw_bytes"),
        F.sum("size").cast("long").alias("stored_bytes"),
    )


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Names of the folders directly under ``location`` on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]


def add_folder_partitions(
    spark: SparkSession, table: str, location: str, column: str, folder_pattern: str = r"^(?:year=)?([0-9]{4})$"
) -> int:
    """Register every folder under ``location`` whose name matches ``folder_pattern`` as a
    partition with that folder as its location; returns how many folders matched.

    Works for 'name=value' folders and for bare value folders such as a year, which partition
    discovery alone would not recognise. Existing partitions are kept; run it again after new
    folders land, then the table sees them.
    """
    import re

    rx = re.compile(folder_pattern)
    specs = []
    for name in sorted(list_subfolders(spark, location)):
        m = rx.match(name)
        if m:
            specs.append(
                f"PARTITION ({column} = {sql_literal(m.group(1))}) LOCATION {sql_literal(location.rstrip('/') + '/' + name)}"
            )
    if specs:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")
        spark.catalog.refreshTable(table)
    return len(specs)


def declare_external_line_table(
    spark: SparkSession, table: str, location: str, column: str = "year", comment: str | None = None
) -> None:
    """An external text table of landed lines (one STRING column ``line``), partitioned by the
    folders under ``location``. It reads as empty until its partitions are added, and dropping
    it leaves every file in place."""
    create_table(
        spark,
        table,
        f"line STRING, {column} INT",
        location=location,
        comment=comment,
        fmt="text",
        options={"lineSep": "\n"},
        partitioned_by=(column,),
    )
