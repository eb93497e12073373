"""The user-function jobs over the landed tables: each wires a user's functions into a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.user import (
    SPREAD,
    flat_map,
    group_in_pieces,
    map_reduce,
    register_aggregate,
    sum_fold,
    top_rows_fold,
    top_rows_reducer,
)
from millrace.operators.weather import FIXED_WIDTH_SCAN_SQL, fixed_width_scan, weather_lines
from millrace.operators.words import WORD_COUNT_SQL, WORD_TOKENS_SQL, word_file_lines, words
from millrace.session import unique_name
from millrace.sources.tables import current_lines_sql

# The record function of the classic temperature job: a fixed-width line in, (year, temperature)
# out when the layout is valid and the reading present.
_DIGITS = set("0123456789")


def year_and_temperature(line: str):
    """Yield (year, temperature) for a valid, present reading; nothing otherwise."""
    if line is None or len(line) < 24:
        return
    head = line[:24]
    if head[18] not in "+-" or any(ch not in _DIGITS for ch in head[:18] + head[19:24]):
        return
    if head[18:23] == "+9999":
        return
    yield int(head[6:10]), int(head[18:23])


def user_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current weather line through the user's record function, with its file and offset."""
    lines = weather_lines(spark, tables_dir)
    return flat_map(
        lines, year_and_temperature, "year INT, temperature INT", inputs=("line",), carry=("file_path", "line_offset")
    )


# Ranking of a year's readings for the two-highest reducer.
TOP_READING_ORDER = [
    ("temperature", False),
    ("station", True),
    ("obs_time", True),
    ("file_path", True),
    ("line_offset", True),
]


def user_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two highest readings of each year, by a user's grouped function over an iterator.

    The same ranking runs as a combiner on each partition first, so each year ships at most
    two rows per partition into the shuffle.
    """
    readings = fixed_width_scan(spark, tables_dir).where(F.col("temperature").isNotNull())
    readings = readings.select("year", "station", "obs_time", "temperature", "file_path", "line_offset")
    return map_reduce(
        readings,
        keys=["year"],
        combiner=top_rows_fold(["year"], TOP_READING_ORDER, 2),
        reducer=top_rows_reducer(TOP_READING_ORDER, 2, ["year", "rank", "station", "obs_time", "temperature"]),
        output="year INT, rank INT, station STRING, obs_time TIMESTAMP_NTZ, temperature INT",
    )


def word_ones(lines: DataFrame, name: str = "cnt", kind: str = "long") -> DataFrame:
    """The word tokenizer as a mapper: (word, 1) per kept token, built from Column functions."""
    return words(lines).select("word", F.lit(1).cast(kind).alias(name))


def user_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count whose addition runs as a user's combiner before the shuffle and reducer after it."""
    add = sum_fold(["word"], "cnt")
    return map_reduce(word_file_lines(spark, tables_dir), mapper=word_ones, keys=["word"], combiner=add, reducer=add)


def user_map_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A map-only job: the tokenizer mapper's (word, 1) rows, no combiner, no reducer."""
    return map_reduce(word_file_lines(spark, tables_dir), mapper=lambda df: word_ones(df, "one", "int"))


def user_sql_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and the spread of their temperatures for each station, by a user's aggregate in SQL."""
    view = unique_name("readings")
    fixed_width_scan(spark, tables_dir).select("station", "temperature").createOrReplaceTempView(view)
    register_aggregate(spark, "spread", SPREAD)
    found = spark.sql(group_in_pieces("spread", "temperature", "station", view))
    return found.select("station", F.col("n").alias("readings"), F.col("result").alias("spread"))


USER_SQL_AGGREGATE_SQL = f"""
SELECT station, count(temperature)::BIGINT AS readings, stddev_pop(temperature) AS spread FROM ({FIXED_WIDTH_SCAN_SQL}) GROUP BY station
"""

USER_FLAT_MAP_SQL = f"""
SELECT file_path, line_offset, TRY_CAST(substr(line, 7, 4) AS INT) AS year, TRY_CAST(substr(line, 19, 5) AS INT) AS temperature
FROM ({current_lines_sql('weather_lines')})
WHERE regexp_matches(line, '^[0-9]{{18}}[+-][0-9]{{5}}') AND substr(line, 19, 5) <> '+9999'
"""

USER_REDUCE_SQL = f"""
WITH s AS ({FIXED_WIDTH_SCAN_SQL}),
r AS (SELECT year, station, obs_time, temperature,
             row_number() OVER (PARTITION BY year ORDER BY temperature DESC, station, obs_time, file_path, line_offset) AS rank
      FROM s WHERE temperature IS NOT NULL)
SELECT year, rank::INT AS rank, station, obs_time, temperature FROM r WHERE rank <= 2
"""

USER_COMBINE_SQL = WORD_COUNT_SQL

USER_MAP_REDUCE_SQL = f"SELECT word, 1 AS one FROM ({WORD_TOKENS_SQL})"
