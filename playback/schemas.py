"""Schemas of the raw inputs and of every table the jobs produce.

Column names are what downstream readers rely on, so they are
kept exactly as published (camelCase play columns, snake_case catalog columns).
Every field is nullable: file sources never enforce non-null constraints.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One log line per row: where it came from and its raw text.
LOG_LINE_SCHEMA = _schema(("line_id", LongType()), ("log_file", StringType()), ("value", StringType()))

# One catalog CSV text line per row.
CATALOG_LINE_SCHEMA = _schema(
    ("record_id", LongType()), ("catalog_file", StringType()), ("value", StringType())
)

# One arrival of a log file.
DELIVERY_SCHEMA = _schema(
    ("delivery_id", LongType()),
    ("log_file", StringType()),
    ("host", StringType()),
    ("delivered_at", TimestampNTZType()),
)

# The six catalog CSV fields, all read as text and typed afterwards.
RAW_CATALOG_SCHEMA = _schema(
    ("id", StringType()),
    ("title", StringType()),
    ("genres", StringType()),
    ("subscription_price", StringType()),
    ("release_date", StringType()),
    ("country", StringType()),
)

PLAYS_SCHEMA = _schema(
    ("timestamp", StringType()),
    ("userId", LongType()),
    ("movieId", LongType()),
    ("durationWatched", LongType()),
)

CATALOG_SCHEMA = _schema(
    ("id", LongType()),
    ("title", StringType()),
    ("genres", StringType()),
    ("subscription_price", DoubleType()),
    ("release_date", StringType()),
    ("country", StringType()),
    ("year", StringType()),
)

ENRICHED_SCHEMA = _schema(
    ("userId", LongType()),
    ("movieId", LongType()),
    ("durationWatched", LongType()),
    ("timestamp", StringType()),
    ("title", StringType()),
    ("genres", StringType()),
    ("year", StringType()),
    ("country", StringType()),
)

ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# The warehouse is partitioned by the movie's release year, then its country.
PARTITION_COLUMNS = ("year", "country")
