"""Best-effort field typing for landed text: bad input becomes NULL or a reason, never a failure.

ANSI mode makes a plain cast raise on bad text, so every numeric field is checked with a regex
and converted with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a final line break.
# Hive text writes this two-character marker for NULL.
NULL_MARKER = "\\N"

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
MINUS_DIGITS = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: Column | str, pattern: str = SIGNED_DIGITS) -> Column:
    """BIGINT when the text is an optional sign and decimal digits within range, else NULL."""
    t = _col(text)
    return F.when(t.rlike(pattern), t.try_cast("bigint"))


def strict_int(text: Column | str, pattern: str = SIGNED_DIGITS) -> Column:
    """INT when the text is an optional sign and decimal digits within range, else NULL."""
    t = _col(text)
    return F.when(t.rlike(pattern), t.try_cast("int"))


def unmark_null(text: Column | str) -> Column:
    """NULL for the two characters \\N, the text otherwise."""
    t = _col(text)
    return F.when(t != F.lit(NULL_MARKER), t)


def split_fields(line: Column | str, separator: str) -> Column:
    """Array of every field between separators, empty ones included; no quoting."""
    pattern = separator if separator not in ".$|()[]{}^?*+\\" else "\\" + separator
    return F.split(_col(line), pattern, -1)


def field(parts: Column, index: int) -> Column:
    """The 0-based field of a split line, NULL when the line is too short."""
    return F.get(parts, index)


def key_value(line: Column | str, separator: str = "\t") -> tuple[Column, Column]:
    """Key before the first separator and the rest after it ('' when the separator is absent)."""
    parts = F.split(_col(line), separator, 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


# Quoted CSV: a field is either a double-quoted run where "" stands for one quote, or an
# unquoted run that does not start with a quote. Possessive quantifiers keep the regex linear
# on very long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'(?:[^",][^,]*+)?'
_CSV_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
CSV_LINE = rf"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
# Each field starts at the line start or right after a comma; the comma is looked behind, not
# consumed, so an empty field is never skipped.
CSV_FIELD_EXTRACT = f'(?:^|(?<=,))({_QUOTED}|[^,]*+)'


def csv_fields(line: Column | str) -> Column:
    """Fields of a well-formed quoted CSV line with quotes removed and "" unescaped.

    NULL when the line is not well-formed (an unclosed quote or text after a closing quote, a carriage
    return included).
    A quoted empty field gives an empty string.
    """
    l = _col(line)
    raw = F.regexp_extract_all(l, F.lit(CSV_FIELD_EXTRACT), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(l.rlike(CSV_LINE), unquoted)


# Fixed-width weather readings: station in characters 1-6, date 7-14, time 15-18, sign 19,
# temperature in tenths of a degree 20-23, quality digit 24, then free remarks.
WEATHER_READING = r"^[0-9]{18}[+-][0-9]{5}"
WEATHER_MISSING = "+9999"


def weather_station(line: Column | str) -> Column:
    return F.substring(_col(line), 1, 6)


def weather_year(line: Column | str) -> Column:
    return F.substring(_col(line), 7, 4).try_cast("int")


def weather_temperature(line: Column | str) -> Column:
    """Signed temperature in tenths of a degree; NULL for the missing marker +9999."""
    raw = F.substring(_col(line), 19, 5)
    return F.when(raw != WEATHER_MISSING, raw.try_cast("int"))


def weather_quality(line: Column | str) -> Column:
    return F.substring(_col(line), 24, 1).try_cast("int")


def weather_obs_time(line: Column | str) -> Column:
    """Observation time from characters 7-18, NULL unless it is a real date and time."""
    l = _col(line)

    def part(pos: int, n: int) -> Column:
        return F.substring(l, pos, n).try_cast("int")

    return F.try_make_timestamp_ntz(part(7, 4), part(11, 2), part(13, 2), part(15, 2), part(17, 2), F.lit(0))


def is_weather_reading(line: Column | str) -> Column:
    """Layout check: 24 leading characters, all digits except a '+' or '-' sign at 19."""
    return _col(line).rlike(WEATHER_READING)


def fixed_width_fields(line: Column | str, layout: list[tuple[str, int, int, str]]) -> list[Column]:
    """Typed columns cut from fixed character positions of a line.

    ``layout`` lists (name, first character (1-based), length, Spark type). A field that does
    not convert, or lies beyond the end of the line, is NULL.
    """
    l = _col(line)
    cols = []
    for name, start, length, kind in layout:
        raw = F.when(F.length(l) >= start + length - 1, F.substring(l, start, length))
        cols.append((raw if kind == "string" else raw.try_cast(kind)).alias(name))
    return cols
