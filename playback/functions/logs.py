"""Column expressions that read the fields of a playback log line.

A play line looks like ``[INFO] 2026-02-03 07:45:10|User:88|Play:Movie_517|Dur:95``.
Parsing is positional: labels are not checked and extra fields are ignored.
Every expression is total (never raises, whatever the session's ANSI setting),
because the optimizer may evaluate it on lines a filter would later discard.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only level whose lines are plays; matched case-sensitively, untrimmed.
PLAY_LEVEL = "[INFO]"

# A whole number: optional sign and ASCII digits, optionally followed by a fraction
# that is truncated, with ASCII white space (space, tab, CR, LF) around it.
# ``\z`` is the very end of the text (``$`` would also match before a final CR or LF).
WHOLE_NUMBER_PATTERN = r"^[ \t\r\n]*([+-]?[0-9]+)(?:\.[0-9]+)?[ \t\r\n]*\z"


def is_play_level(value: Column) -> Column:
    """True when the line starts with exactly ``[INFO]``."""
    return F.coalesce(value.startswith(PLAY_LEVEL), F.lit(False))


def log_timestamp(value: Column) -> Column:
    """Characters 8 to 26 of the line (fewer when it is shorter), unchecked."""
    return F.substring(value, 8, 19)


def log_fields(value: Column) -> Column:
    """The line split on ``|``."""
    return F.split(value, r"\|")


def field_token(field: Column, separator: str) -> Column:
    """Second token of ``field`` split on a literal one-character ``separator``; NULL if absent."""
    return F.get(F.split(field, re.escape(separator)), 1)


def whole_number(token: Column) -> Column:
    """Lenient 64-bit integer: see ``WHOLE_NUMBER_PATTERN``; NULL otherwise or on overflow."""
    return F.regexp_extract(token, WHOLE_NUMBER_PATTERN, 1).try_cast("long")


def field_number_pattern(field: int, separator: str) -> str:
    """Regex whose group 1 is the whole number in token 2 of pipe field ``field`` (1-based).

    Equivalent to ``whole_number(field_token(get(log_fields(line), field - 1), separator))``
    in one anchored pass over the start of the line: skip ``field - 1`` pipe fields,
    skip the field's first token, then read the second token, which must end at
    the separator, the next pipe or the end of the line. Possessive quantifiers
    keep the match linear on lines of any length.
    """
    sep = re.escape(separator)
    skip_fields = r"[^|]*+\|" * (field - 1)
    number = r"[ \t\r\n]*+([+-]?[0-9]++)(?:\.[0-9]++)?[ \t\r\n]*+"
    return rf"^{skip_fields}[^|{sep}]*+{sep}{number}(?:{sep}|\||\z)"


def field_number(value: Column, field: int, separator: str) -> Column:
    """The whole number in token 2 of pipe field ``field`` of the line; NULL when absent or invalid."""
    return F.regexp_extract(value, field_number_pattern(field, separator), 1).try_cast("long")


def play_columns(value: Column) -> dict[str, Column]:
    """The four play columns of a raw line, each NULL when it cannot be read."""
    return {
        "timestamp": log_timestamp(value),
        "userId": field_number(value, 2, ":"),
        "movieId": field_number(value, 3, "_"),
        "durationWatched": field_number(value, 4, ":"),
    }


def log_level(value: Column) -> Column:
    """Text from the first character through the first ``]`` of a line starting with ``[``."""
    has_level = value.startswith("[") & (F.instr(value, "]") > 0)
    return F.when(has_level, F.concat(F.substring_index(value, "]", 1), F.lit("]")))


def rejection_reason(value: Column, cols: dict[str, Column] | None = None) -> Column:
    """First failing check of a line: level, user, movie, duration; NULL for a play."""
    cols = cols or play_columns(value)
    return (
        F.when(~is_play_level(value), F.lit("level"))
        .when(cols["userId"].isNull(), F.lit("user"))
        .when(cols["movieId"].isNull(), F.lit("movie"))
        .when(cols["durationWatched"].isNull(), F.lit("duration"))
    )
