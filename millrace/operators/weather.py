"""Fixed-width weather readings: the classic year/temperature example and station statistics.

Layout of a reading: station id in characters 1-6, date YYYYMMDD in 7-14, time HHMM in 15-18,
sign in 19, air temperature in tenths of a degree in 20-23, a quality digit in 24, then free
remarks. '+9999' marks a missing temperature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import (
    WEATHER_MISSING,
    is_weather_reading,
    weather_obs_time,
    weather_quality,
    weather_station,
    weather_temperature,
    weather_year,
)
from millrace.functions.text import base_name
from millrace.operators.keyvalue import group_values
from millrace.session import path_exists, scratch_path
from millrace.sinks.text import write_kv_text
from millrace.sources.tables import current_lines_sql, read_current_lines

# Percentile accuracy for approx_percentile: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 1000


def weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_current_lines(spark, tables_dir, "weather_lines")


def parse_readings(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields of every line with a valid layout and a real observation time.

    The ``keep`` columns, file_path, line_offset, station, obs_time, year, temperature (NULL when missing), quality.
    """
    typed = lines.where(is_weather_reading("line")).select(
        *keep,
        "file_path",
        "line_offset",
        weather_station("line").alias("station"),
        weather_obs_time("line").alias("obs_time"),
        weather_year("line").alias("year"),
        weather_temperature("line").alias("temperature"),
        weather_quality("line").alias("quality"),
    )
    return typed.where(F.col("obs_time").isNotNull())


def fixed_width_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every valid fixed-width weather reading."""
    return parse_readings(weather_lines(spark, tables_dir))


def year_temperatures(lines: DataFrame) -> DataFrame:
    """year, temperature of every line with a valid layout and a present temperature.

    This is the map step of the classic example: only the layout is checked, not the date.
    """
    valid = lines.where(is_weather_reading("line"))
    return valid.select(
        weather_year("line").alias("year"), weather_temperature("line").alias("temperature")
    ).where(F.col("temperature").isNotNull())


def max_by_key(pairs: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """key, the largest value and the number of values per key."""
    return pairs.groupBy(key).agg(F.max(value).alias(name), F.count(F.lit(1)).alias("readings"))


def max_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature per year, with the number of readings it was taken over, run as a job that
    also writes them as text."""
    totals = stage_max_temperatures(weather_lines(spark, tables_dir))
    write_max_temperatures(totals, scratch_path(spark, "max_temperature"))
    return totals.where("year IS NOT NULL").select("year", "max_temperature", "readings")


def run_max_temperature_job(lines: DataFrame, output_dir: str) -> dict[str, int]:
    """Write 'year<TAB>max' text sorted by year and return the run's counters: lines read, invalid
    lines, missing readings, readings mapped, groups, rows written."""
    if path_exists(lines.sparkSession, output_dir):
        raise FileExistsError(f"output folder {output_dir} already exists")
    return write_max_temperatures(stage_max_temperatures(lines), output_dir)


def stage_max_temperatures(lines: DataFrame) -> DataFrame:
    """Maxima and readings per year, and the run's other counters in a row without a year.

    Counters are summed with the data in the same aggregation (each line adds its flags to the row
    keyed NULL), and the small aggregate is staged once in the shared scratch folder, so no re-run
    task or stage can count a line twice.
    """
    spark = lines.sparkSession
    valid = is_weather_reading("line")
    missing = valid & (F.substring("line", 19, 5) == WEATHER_MISSING)
    readings = year_temperatures(lines).select(
        "year", "temperature", *[F.lit(0).cast("long").alias(c) for c in ("n_lines", "n_invalid", "n_missing")]
    )
    flags = lines.select(
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("temperature"),
        F.lit(1).cast("long").alias("n_lines"),
        F.when(valid, 0).otherwise(1).cast("long").alias("n_invalid"),
        F.when(missing, 1).otherwise(0).cast("long").alias("n_missing"),
    )
    totals = readings.unionByName(flags).groupBy("year").agg(
        F.max("temperature").alias("max_temperature"),
        F.count("temperature").alias("readings"),
        *[F.sum(c).alias(c) for c in ("n_lines", "n_invalid", "n_missing")],
    )
    staged_path = scratch_path(spark, "max_temperature_stage")
    totals.write.parquet(staged_path)
    return spark.read.parquet(staged_path)


def write_max_temperatures(staged: DataFrame, output_dir: str) -> dict[str, int]:
    """Write the staged maxima as 'year<TAB>max' text sorted by year and return the run's counters."""
    result = staged.where(F.col("year").isNotNull()).select("year", "max_temperature")
    write_kv_text(result, "year", "max_temperature", output_dir)
    meta = staged.agg(
        F.sum(F.when(F.col("year").isNull(), F.col("n_lines"))).alias("input_lines"),
        F.sum(F.when(F.col("year").isNull(), F.col("n_invalid"))).alias("invalid_lines"),
        F.sum(F.when(F.col("year").isNull(), F.col("n_missing"))).alias("missing_readings"),
        F.sum(F.when(F.col("year").isNotNull(), F.col("readings"))).alias("readings"),
        F.count(F.col("year")).alias("groups"),
    ).first()
    written = staged.sparkSession.read.option("lineSep", "\n").text(output_dir).count()
    counters = {k: int(meta[k] or 0) for k in ("input_lines", "invalid_lines", "missing_readings", "readings", "groups")}
    counters["output_rows"] = int(written)
    return counters


def max_temperature_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counters for a run of the max-temperature job over the current weather lines."""
    c = run_max_temperature_job(weather_lines(spark, tables_dir), scratch_path(spark, "max_temperature"))
    names = ["input_lines", "invalid_lines", "missing_readings", "readings", "groups", "output_rows"]
    return spark.createDataFrame([tuple(c[n] for n in names)], ", ".join(f"{n} BIGINT" for n in names))


def temperature_stats_by_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum, mean and count of present temperatures per station and year."""
    r = fixed_width_scan(spark, tables_dir).where(F.col("temperature").isNotNull())
    return r.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        (F.sum("temperature").cast("double") / F.count(F.lit(1))).alias("mean_temperature"),
    )


def reading_quality_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station (file name up to its first '-'): lines, valid, missing and malformed lines."""
    lines = weather_lines(spark, tables_dir)
    valid_layout = is_weather_reading("line") & weather_obs_time("line").isNotNull()
    present = weather_temperature("line").isNotNull()
    tagged = lines.select(
        F.substring_index(base_name("file_path"), "-", 1).alias("station"),
        valid_layout.alias("ok"),
        present.alias("present"),
    )
    return tagged.groupBy("station").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("ok") & F.col("present")).alias("valid"),
        F.count_if(F.col("ok") & ~F.col("present")).alias("missing"),
        F.count_if(~F.col("ok")).alias("malformed"),
    )


def temperature_readings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year with the ascending list of all its present temperatures, repeats kept.

    The list is the result, so it holds every reading of its year; partial lists are built
    per partition before the shuffle.
    """
    r = fixed_width_scan(spark, tables_dir).where(F.col("temperature").isNotNull())
    return group_values(r, "year", "temperature", "temperatures").withColumnRenamed("n_values", "readings")


def approx_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile temperature per year from mergeable quantile sketches.

    Each returned value is an actual reading; its rank error is at most n / PERCENTILE_ACCURACY.
    """
    r = fixed_width_scan(spark, tables_dir).where(F.col("temperature").isNotNull())
    q = r.groupBy("year").agg(
        F.percentile_approx("temperature", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("q")
    )
    return q.select(
        "year",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


_CUR = current_lines_sql("weather_lines")
_LAYOUT = "regexp_matches(line, '^[0-9]{18}[+-][0-9]{5}')"
_TS = (
    "try_strptime(substr(line, 7, 4) || '-' || substr(line, 11, 2) || '-' || substr(line, 13, 2) || ' ' "
    "|| substr(line, 15, 2) || ':' || substr(line, 17, 2), '%Y-%m-%d %H:%M')"
)
_TEMP = "CASE WHEN substr(line, 19, 5) = '+9999' THEN NULL ELSE TRY_CAST(substr(line, 19, 5) AS INT) END"

FIXED_WIDTH_SCAN_SQL = f"""
WITH cur AS ({_CUR}),
p AS (SELECT file_path, line_offset, line, CASE WHEN {_LAYOUT} THEN {_TS} END AS ts FROM cur)
SELECT file_path, line_offset, substr(line, 1, 6) AS station, ts AS obs_time, TRY_CAST(substr(line, 7, 4) AS INT) AS year,
       {_TEMP} AS temperature, TRY_CAST(substr(line, 24, 1) AS INT) AS quality
FROM p WHERE ts IS NOT NULL
"""

MAX_TEMPERATURE_JOB_SQL = f"""
WITH cur AS ({_CUR}),
v AS (SELECT TRY_CAST(substr(line, 7, 4) AS INT) AS year, {_TEMP} AS t FROM cur WHERE {_LAYOUT})
SELECT year, max(t) AS max_temperature, count(*)::BIGINT AS readings FROM v WHERE t IS NOT NULL GROUP BY year
"""

TEMPERATURE_STATS_BY_STATION_YEAR_SQL = f"""
WITH s AS ({FIXED_WIDTH_SCAN_SQL})
SELECT station, year, count(*)::BIGINT AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, sum(temperature)::DOUBLE / count(*) AS mean_temperature
FROM s WHERE temperature IS NOT NULL GROUP BY station, year
"""

READING_QUALITY_BY_STATION_SQL = f"""
WITH cur AS ({_CUR}),
p AS (SELECT split_part(regexp_extract(file_path, '[^/]*$'), '-', 1) AS station,
             CASE WHEN {_LAYOUT} THEN {_TS} END IS NOT NULL AS ok,
             substr(line, 19, 5) <> '+9999' AS present FROM cur)
SELECT station, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE ok AND present)::BIGINT AS valid,
       count(*) FILTER (WHERE ok AND NOT present)::BIGINT AS missing,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS malformed
FROM p GROUP BY station
"""

TEMPERATURE_READINGS_BY_YEAR_SQL = f"""
WITH s AS ({FIXED_WIDTH_SCAN_SQL})
SELECT year, list_sort(list(temperature)) AS temperatures, count(*)::BIGINT AS readings
FROM s WHERE temperature IS NOT NULL GROUP BY year
"""

ROUTED_EXPORT_SQL = f"""
SELECT file_path, line_offset,
       CASE WHEN {_LAYOUT} THEN 'decade=' || (floor(substr(line, 7, 4)::INT / 10) * 10)::INT::VARCHAR ELSE 'bad' END AS route
FROM ({_CUR})
"""

MAX_TEMPERATURE_COUNTERS_SQL = f"""
WITH cur AS ({_CUR}),
c AS (SELECT {_LAYOUT} AS ok, substr(line, 19, 5) = '+9999' AS missing, TRY_CAST(substr(line, 7, 4) AS INT) AS year FROM cur)
SELECT count(*)::BIGINT AS input_lines,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS invalid_lines,
       count(*) FILTER (WHERE ok AND missing)::BIGINT AS missing_readings,
       count(*) FILTER (WHERE ok AND NOT missing)::BIGINT AS readings,
       count(DISTINCT year) FILTER (WHERE ok AND NOT missing)::BIGINT AS groups,
       count(DISTINCT year) FILTER (WHERE ok AND NOT missing)::BIGINT AS output_rows
FROM c
"""
