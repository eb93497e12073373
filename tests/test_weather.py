"""Weather readings: parsing rules, the max-temperature job and per-station statistics."""

from __future__ import annotations

import glob

import pytest

from millrace.operators import weather as WX
from tests.conftest import ODD, SMALL, assert_same, duck_rows

QUERIES = [
    (WX.fixed_width_scan, WX.FIXED_WIDTH_SCAN_SQL),
    (WX.max_temperature_job, WX.MAX_TEMPERATURE_JOB_SQL),
    (WX.temperature_stats_by_station_year, WX.TEMPERATURE_STATS_BY_STATION_YEAR_SQL),
    (WX.reading_quality_by_station, WX.READING_QUALITY_BY_STATION_SQL),
    (WX.temperature_readings_by_year, WX.TEMPERATURE_READINGS_BY_YEAR_SQL),
    (WX.max_temperature_counters, WX.MAX_TEMPERATURE_COUNTERS_SQL),
]


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, query, sql, tables_dir):
    assert_same(query(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_percentiles_within_rank_error(spark, tables_dir):
    readings: dict[int, list[int]] = {}
    for year, t in duck_rows(f"SELECT year, temperature FROM ({WX.FIXED_WIDTH_SCAN_SQL}) WHERE temperature IS NOT NULL", tables_dir):
        readings.setdefault(year, []).append(t)
    got = {r.year: r for r in WX.approx_temperature_percentiles(spark, tables_dir).collect()}
    assert set(got) == set(readings)
    for year, values in readings.items():
        n = len(values)
        for q, v in ((0.5, got[year].p50), (0.9, got[year].p90), (0.99, got[year].p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


# Made-up readings in the classic worked example's shape: two years, one reading below zero,
# a missing reading and two malformed lines.
EXAMPLE = [
    "011990194905150700+00001 remark",
    "011990194905151200+00221",
    "011990194905151800-00111",
    "012650194903241200+01111",
    "012650194903241800+00781",
    "012650195003241800+99999",
    "short",
    "012650195003241800 00781",
]


def test_max_temperature_job_on_built_lines(spark, scratch):
    rows = [("/w/a.txt", i * 40, line) for i, line in enumerate(EXAMPLE)]
    lines = spark.createDataFrame(rows, "file_path STRING, line_offset BIGINT, line STRING")
    out = f"{scratch}/maxtemp"
    counters = WX.run_max_temperature_job(lines, out)
    text = "".join(open(p).read() for p in sorted(glob.glob(out + "/part-*")))
    assert text == "1949\t111\n"
    assert counters == {
        "input_lines": 8, "invalid_lines": 2, "missing_readings": 1, "readings": 5, "groups": 1, "output_rows": 1,
    }
    year_2 = [r for r in WX.year_temperatures(lines).collect()]
    assert sorted((r.year, r.temperature) for r in year_2) == [(1949, -11), (1949, 0), (1949, 22), (1949, 78), (1949, 111)]
