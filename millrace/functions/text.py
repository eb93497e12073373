"""Column expressions for landed text: path parts, tokens and the word rule.

All of these are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is kept when its first UTF-16 unit is a Unicode alphabetic character: code points
# above U+FFFF start with a surrogate, which is not alphabetic.
ALPHA_FIRST = r"^[\p{IsAlphabetic}&&[\x{0}-\x{FFFF}]]"

# Characters that split prose into words: comma, space, tab, carriage return, line feed, form feed.
PROSE_DELIMITERS = ", \t\r\n\f"

_REGEX_META = set(".$|()[]{}^?*+\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delimiter_pattern(delimiters: str) -> str:
    """A Java regex that matches any single character of ``delimiters``.

    A single ordinary character is returned as is, which lets Spark use its fast literal split.
    """
    if not delimiters:
        raise ValueError("at least one delimiter character is needed")
    if len(delimiters) == 1 and delimiters not in _REGEX_META:
        return delimiters
    return "[" + "".join(f"\\x{{{ord(ch):X}}}" for ch in delimiters) + "]"


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def parent_path(path: Column | str) -> Column:
    """The path up to, not including, its last '/'."""
    return F.regexp_extract(_col(path), r"(?s)^(.*)/[^/]*\z", 1)


def is_hidden_name(name: Column | str) -> Column:
    """True for hidden or in-progress files: base names starting with '_' or '.'."""
    return _col(name).startswith("_") | _col(name).startswith(".")


def is_visible_path(path: Column | str) -> Column:
    """True when the file's base name does not start with '_' or '.'."""
    return ~is_hidden_name(base_name(path))


def folder_date(path: Column | str) -> Column:
    """The DATE of a 'dt=YYYY-MM-DD' folder in the path, NULL when there is none."""
    text = F.regexp_extract(_col(path), r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def edge_host(path: Column | str) -> Column:
    """The 'edge-NN' folder name in the path, NULL when there is none."""
    text = F.regexp_extract(_col(path), r"/(edge-[0-9]+)/", 1)
    return F.when(text != "", text)


def utf8_length(text: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(text)).cast("long")


def glob_to_regex(glob: str) -> str:
    """Translate a path glob into an anchored Java regex: '?' is one character other than '/',
    '*' any run of them; every other character matches itself."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(f"\\x{{{ord(ch):X}}}")
    return "^" + "".join(out) + "\\z"


def tokens(text: Column | str, delimiters: str = ",") -> Column:
    """Array of the non-empty pieces of ``text`` between delimiter characters, untrimmed."""
    parts = F.split(_col(text), delimiter_pattern(delimiters), -1)
    return F.filter(parts, lambda t: t != "")


def normalize_word(token: Column | str) -> Column:
    """Lower-case a token by Unicode's mapping, whatever the JVM's locale.

    Plain ``lower`` follows the locale for text with non-ASCII characters, so only ASCII text uses it.
    """
    text = _col(token)
    by_unicode = F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(by_unicode)


def is_word(word: Column | str) -> Column:
    """The word rule: the first UTF-16 unit is alphabetic."""
    return _col(word).rlike(ALPHA_FIRST)
