"""Column expressions that read the movie catalog's CSV text and type its fields.

The catalog arrives as CSV text lines. A field may be wrapped in double quotes,
which protect its commas; no field holds a quote character or a line break.
All expressions are total: bad text becomes NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six catalog fields, in file order.
CATALOG_FIELDS = ("id", "title", "genres", "subscription_price", "release_date", "country")

# A comma that separates fields: an even number of quote characters follows it.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'

# A catalog id: an optionally signed run of ASCII digits, nothing else.
CATALOG_ID_PATTERN = r"^[+-]?[0-9]+\z"

# A price after removing ``$``: optional sign, digits, optional fraction, spaces around.
PRICE_PATTERN = r"^ *([+-]?[0-9]+(?:\.[0-9]+)?) *\z"

GENRE_LIST_SEPARATOR = "|"
GENRE_SEPARATOR = ","
UNKNOWN_GENRE = "Unknown"
INVALID_DATE_TEXT = "invalid-date"
INVALID_DATE_MARK = "ERROR"


def csv_fields(line: Column) -> Column:
    """All CSV fields of a non-empty line: unquoted, empty ones NULL."""
    raw = F.split(line, FIELD_SEPARATOR, -1)
    return F.transform(raw, lambda f: F.nullif(F.regexp_replace(f, r'(?s)^"(.*)"\z', "$1"), F.lit("")))


def csv_field_count(line: Column) -> Column:
    """Number of CSV fields of a line; 0 for an empty line."""
    return F.when(line == "", F.lit(0)).otherwise(F.size(F.split(line, FIELD_SEPARATOR, -1)))


def is_valid_catalog_id(id_text: Column) -> Column:
    """True for a NULL id or a signed ASCII integer fitting 64 bits."""
    valid_number = id_text.rlike(CATALOG_ID_PATTERN) & id_text.try_cast("long").isNotNull()
    return id_text.isNull() | F.coalesce(valid_number, F.lit(False))


def catalog_price(price_text: Column) -> Column:
    """Monthly price as a double: every ``$`` removed, then a plain decimal number, else NULL."""
    number = F.regexp_extract(F.replace(price_text, F.lit("$"), F.lit("")), PRICE_PATTERN, 1)
    return F.nullif(number, F.lit("")).try_cast("double")


def genre_list(genres_text: Column) -> Column:
    """Genres joined by commas instead of pipes; NULL becomes ``Unknown``."""
    return F.coalesce(
        F.replace(genres_text, F.lit(GENRE_LIST_SEPARATOR), F.lit(GENRE_SEPARATOR)),
        F.lit(UNKNOWN_GENRE),
    )


def marked_release_date(date_text: Column) -> Column:
    """Release date with every ``invalid-date`` replaced by ``ERROR``."""
    return F.replace(date_text, F.lit(INVALID_DATE_TEXT), F.lit(INVALID_DATE_MARK))


def release_year(marked_date: Column) -> Column:
    """Text before the first ``-`` (all of it when there is none)."""
    return F.substring_index(marked_date, "-", 1)


def genre_tokens(genres: Column) -> Column:
    """The genres of a row: split on commas, untrimmed; an empty token is the genre ``""``."""
    return F.split(genres, GENRE_SEPARATOR, -1)
