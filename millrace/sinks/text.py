"""Key-value text output: one 'key<TAB>value' line per row, and the reader for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import NULL_MARKER


def kv_line(key: Column | str, value: Column | str, separator: str = "\t") -> Column:
    """key, separator and value as text; a NULL field is written as \\N so fields never shift."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(
        F.coalesce(k.cast("string"), F.lit(NULL_MARKER)),
        F.lit(separator),
        F.coalesce(v.cast("string"), F.lit(NULL_MARKER)),
    )


def write_kv_text(
    df: DataFrame,
    key: str,
    value: str,
    path: str,
    separator: str = "\t",
    mode: str = "errorifexists",
    sort: bool = True,
    single_file: bool = False,
) -> None:
    """Write ``df`` as 'key<sep>value' lines.

    ``sort`` orders the whole output by key (UTF-8 byte order for strings) across part files,
    in parallel through range partitioning; ``single_file`` instead funnels everything into one
    sorted file, as a one-reducer job would, and is meant for small results only. The default
    mode refuses to write into an existing folder.
    """
    if single_file:
        out = df.repartition(1).sortWithinPartitions(key)
    elif sort:
        out = df.orderBy(key)
    else:
        out = df
    out.select(kv_line(key, value, separator).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files, split at LF only (a CR inside a value stays in the value)."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_kv_text(
    spark: SparkSession,
    path: str,
    key: str = "key",
    value: str = "value",
    value_type: str = "bigint",
    separator: str = "\t",
) -> DataFrame:
    """Read 'key<sep>value' lines back, splitting at the last separator (keys may contain it)."""
    sep = "\\t" if separator == "\t" else "\\" + separator
    pattern = f"(?s)^(.*){sep}([^{sep}]*)$"
    lines = read_text_lines(spark, path)
    return lines.select(
        F.regexp_extract("line", pattern, 1).alias(key),
        F.regexp_extract("line", pattern, 2).try_cast(value_type).alias(value),
    )
