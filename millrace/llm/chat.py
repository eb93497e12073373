"""Formats conversations as training text that can be read back exactly.

Turns are rendered between marker strings and the result is parsed again. A text that holds a
marker of any role, or that would not come back identical, is escaped. Escaping puts a backslash
behind every character that could begin a marker, so that no escaped text holds one, and it can
always be undone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import ship_package

#: What stands around the text of each role; any other role is written into its own marker.
MARKERS = {
    "system": ("<<SYS>> ", " <</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s> ", " </s>"),
}
OTHER_OPEN, OTHER_CLOSE = "[ROLE ", " [/ROLE]"
#: What no text may hold unescaped: every marker, also without the space inside it.
CONTROL = tuple(m.strip() for m in (*(m for pair in MARKERS.values() for m in pair), OTHER_OPEN, OTHER_CLOSE))
_ESCAPED = r"([\[\]<])\\|\\(\\)"
_SPECIAL = re.compile(r"[\\\[\]<]")
FORMATTED = (
    "conv_id BIGINT, text STRING, roles ARRAY<STRING>, starts ARRAY<BIGINT>, ends ARRAY<BIGINT>"
)


class Turn(NamedTuple):
    """One turn found in formatted text: its role and where its escaped text lies."""

    role: str
    start: int
    end: int


def escape(text: str) -> str:
    """Puts a backslash behind backslashes, brackets and ``<``."""
    return _SPECIAL.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return re.sub(_ESCAPED, r"\1\2", text)


def render_turn(role: str, text: str) -> str:
    """One turn between its markers, with the text as it is given."""
    if role in MARKERS:
        before, after = MARKERS[role]
        return f"{before}{text}{after}"
    return f"{OTHER_OPEN}{escape(role)}] {text}{OTHER_CLOSE}"


def parse(formatted: str) -> list[Turn]:
    """The turns of formatted text. A turn ends at the first closing marker after its opening one.

    Raises ValueError where no turn begins, or where one doesn't end.
    """
    turns, at = [], 0
    while at < len(formatted):
        for role, (before, after) in MARKERS.items():
            if formatted.startswith(before, at):
                start = at + len(before)
                break
        else:
            named = re.compile(r"\[ROLE ((?:[^\]]|\]\\)*)\] ", re.DOTALL).match(formatted, at)
            if not named:
                raise ValueError(f"no turn begins at character {at}")
            role, after, start = unescape(named[1]), OTHER_CLOSE, named.end()
        end = formatted.find(after, start)
        if end < 0:
            raise ValueError(f"the turn at character {at} doesn't end")
        turns.append(Turn(role, start, end))
        at = end + len(after)
    return turns


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[Turn]]:
    """Formatted text of (role, text) pairs, and its turns as parsing it finds them.

    Every turn is read back by itself, and its text escaped if it holds a marker or doesn't come back
    identical. The turns can then be joined, since each ends where its own closing marker does.
    """
    parts, found, length = [], [], 0
    for role, text in turns:
        part = render_turn(role, text)
        if any(marker in text for marker in CONTROL) or not _reads_back(part, role, text):
            part = render_turn(role, escape(text))
        (turn,) = parse(part)
        parts.append(part)
        found.append(Turn(role, turn.start + length, turn.end + length))
        length += len(part)
    return "".join(parts), found


def _reads_back(part: str, role: str, text: str) -> bool:
    try:
        turns = parse(part)
    except ValueError:
        return False
    return len(turns) == 1 and turns[0].role == role and unescape(part[turns[0].start : turns[0].end]) == text


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: the formatted ``text`` and its turns, read back from it.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, nulls first, and ties by role and text. Repeated rows
    are turns of their own, null texts and roles are empty, and rows without a conv_id form one
    conversation. ``starts`` and ``ends`` are the character spans of the turns' escaped texts; those
    of assistant turns are the loss mask.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                source = [(t["role"], t["text"]) for t in turns]
                text, _ = format_turns(source)
                found = parse(text)
                if [(t.role, unescape(text[t.start : t.end])) for t in found] != source:
                    raise ValueError(f"conversation {conv} doesn't read back")
                rows.append({"conv_id": conv, "text": text, "roles": [t.role for t in found], "starts": [t.start for t in found], "ends": [t.end for t in found]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    spans = pa.list_(pa.int64())
    schema = pa.schema([("conv_id", pa.int64()), ("text", pa.string()), ("roles", pa.list_(pa.string())), ("starts", spans), ("ends", spans)])
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ship_package(conversations.sparkSession)
    return whole.mapInArrow(render, FORMATTED)


def unescaped(text: F.Column) -> F.Column:
    """``unescape`` for a column."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")
