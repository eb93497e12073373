"""A clean table of weather readings: one for each station and time, partitioned by year.

Beside the readings lie the lines that could not be read, with their file, offset and text.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import weather_year
from millrace.operators.weather import FIXED_WIDTH_SCAN_SQL, parse_readings
from millrace.session import path_exists, scratch_path
from millrace.sources.tables import current_lines, current_lines_sql, read_current_lines, read_table

READINGS_SCHEMA = "station STRING, obs_time TIMESTAMP_NTZ, temperature INT, quality INT, readings BIGINT, year INT"
SET_ASIDE_SCHEMA = "file_path STRING, line_offset BIGINT, line STRING"


def winning_readings(readings: DataFrame) -> DataFrame:
    """One row for each station and time: the reading that landed last (then the greatest path and
    offset), and how many there were."""
    order = F.struct("landed_at", "file_path", "line_offset")
    found = readings.groupBy("station", "obs_time", "year").agg(
        F.max_by(F.struct("temperature", "quality"), order).alias("w"), F.count(F.lit(1)).alias("readings")
    )
    return found.select("station", "obs_time", "w.temperature", "w.quality", "readings", "year")


def load_readings(landed: DataFrame, folder: str, since: datetime | None = None) -> dict[str, int]:
    """Loads landed weather lines into the table in ``folder``; returns the table's counters.

    With ``since``, only the years with readings that landed after it are replaced, each by all that
    ``landed`` has for it; ``landed`` therefore holds the earlier landings too. A file that lands again
    has the same lines. Loading the same lines again changes nothing.
    """
    spark = landed.sparkSession
    new = landed if since is None else landed.where(F.col("landed_at") > F.lit(str(since)).cast("timestamp_ntz"))
    lines = current_lines(new).persist()
    try:
        readings = parse_readings(lines, keep=("landed_at",))
        bad = lines.join(readings.select("file_path", "line_offset"), ["file_path", "line_offset"], "left_anti")
        if path_exists(spark, f"{folder}/set_aside"):
            bad = bad.join(read_set_aside(spark, folder).select("file_path", "line_offset"), ["file_path", "line_offset"], "left_anti")
        bad.select("file_path", "line_offset", "line").write.mode("append").parquet(f"{folder}/set_aside")
        if since is not None:
            # Years have four digits, so the list is short.
            years = [r.year for r in readings.select("year").distinct().collect()]
            readings = parse_readings(current_lines(landed.where(weather_year("line").isin(years))), keep=("landed_at",))
        writer = winning_readings(readings).hint("rebalance", "year").write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(f"{folder}/readings")
    finally:
        lines.unpersist()
    return readings_counters(spark, folder)


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(READINGS_SCHEMA).parquet(f"{folder}/readings")


def read_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SET_ASIDE_SCHEMA).parquet(f"{folder}/set_aside")


def readings_counters(spark: SparkSession, folder: str) -> dict[str, int]:
    """Lines that the table was loaded from, lines set aside, and readings superseded by a later one."""
    total, kept = read_readings(spark, folder).agg(F.sum("readings"), F.count(F.lit(1))).first()
    total, bad = int(total or 0), read_set_aside(spark, folder).count()
    return {"lines": total + bad, "set_aside": bad, "superseded": total - int(kept)}


def weather_readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table after all landed weather files are loaded."""
    folder = scratch_path(spark, "weather_readings")
    load_readings(read_table(spark, tables_dir, "weather_lines"), folder)
    return read_readings(spark, folder).select("station", "obs_time", "year", "temperature", "quality", "readings")


def yearly_anomalies(readings: DataFrame, first: int = 1961, last: int = 1990) -> DataFrame:
    """year, anomaly, station_months, stations: how far each year was from the stations' own normals.

    A station's normal for a calendar month is the mean of its temperatures there in the years ``first`` to
    ``last``. Every station-month with a normal counts once in its year's mean, however many readings
    it has, so a station that reports often weighs no more than others.
    """
    present = readings.where(F.col("temperature").isNotNull())
    months = present.groupBy("station", "year", F.month("obs_time").alias("month")).agg(
        F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("n")
    )
    normals = months.where(F.col("year").between(first, last)).groupBy("station", "month").agg(
        (F.sum("total") / F.sum("n")).alias("normal")
    )
    away = F.col("total") / F.col("n") - F.col("normal")
    by_station = months.join(normals, ["station", "month"]).groupBy("year", "station").agg(
        F.sum(away).alias("away"), F.count(F.lit(1)).alias("station_months")
    )
    return by_station.groupBy("year").agg(
        (F.sum("away") / F.sum("station_months")).alias("anomaly"),
        F.sum("station_months").alias("station_months"),
        F.count(F.lit(1)).alias("stations"),
    )


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's distance from the normals of 1961 to 1990, over all landed readings."""
    lines = read_current_lines(spark, tables_dir, "weather_lines")
    return yearly_anomalies(winning_readings(parse_readings(lines, keep=("landed_at",))))


WEATHER_READINGS_TABLE_SQL = f"""
WITH r AS (SELECT s.*, c.landed_at FROM ({FIXED_WIDTH_SCAN_SQL}) s
           JOIN ({current_lines_sql('weather_lines')}) c USING (file_path, line_offset)),
n AS (SELECT *, count(*) OVER (PARTITION BY station, obs_time) AS readings,
             row_number() OVER (PARTITION BY station, obs_time
                                ORDER BY landed_at DESC, file_path COLLATE "binary" DESC, line_offset DESC) AS place FROM r)
SELECT station, obs_time, year, temperature, quality, readings::BIGINT AS readings FROM n WHERE place = 1
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH r AS (SELECT *, month(obs_time) AS month FROM ({WEATHER_READINGS_TABLE_SQL}) WHERE temperature IS NOT NULL),
n AS (SELECT station, month, avg(temperature) AS normal FROM r WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL),
m AS (SELECT station, year, month, avg(temperature) AS mean FROM r GROUP BY ALL)
SELECT year, avg(mean - normal) AS anomaly, count(*)::BIGINT AS station_months, count(DISTINCT station)::BIGINT AS stations
FROM m JOIN n USING (station, month) GROUP BY year
"""
