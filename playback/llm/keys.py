"""Telling rows apart that share an id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = "_id_and_text"


def id_and_text(id_col: str, text_col: str) -> Column:
    """The id with a hash of the text, so that each text of a repeated id is judged by itself; null for rows without an id."""
    return F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
