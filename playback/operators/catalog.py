"""From catalog CSV text to typed movie rows, plus catalog quality reports.

The catalog is parsed from its text lines with built-in expressions instead of
a CSV reader's DROPMALFORMED mode, whose verdict depends on the columns a query
happens to read. Here a record is kept or dropped on its id text alone (and, in
strict mode, its field count), so every downstream query sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playback.functions.catalog import (
    CATALOG_FIELDS,
    INVALID_DATE_MARK,
    UNKNOWN_GENRE,
    catalog_price,
    csv_field_count,
    csv_fields,
    genre_list,
    is_valid_catalog_id,
    marked_release_date,
    release_year,
)

CATALOG_COLUMNS = ["id", "title", "genres", "subscription_price", "release_date", "country", "year"]


def catalog_body_lines(lines: DataFrame) -> DataFrame:
    """Catalog lines without the header of each file (its lowest ``record_id``).

    The per-file minimum is a partial aggregate of one row per file; the anti join
    against it is broadcast at run time by adaptive execution when it is small and
    stays a shuffle join otherwise, so no file's lines are ever funnelled into one task.
    """
    headers = lines.groupBy("catalog_file").agg(F.min("record_id").alias("record_id"))
    return lines.join(headers, ["catalog_file", "record_id"], "left_anti")


def catalog_records(lines: DataFrame) -> DataFrame:
    """Non-header, non-empty lines with their six fields as text and their field count."""
    body = catalog_body_lines(lines).where(F.col("value") != "")
    fields = csv_fields(F.col("value"))
    return body.select(
        "record_id",
        "catalog_file",
        "value",
        *[F.get(fields, i).alias(name) for i, name in enumerate(CATALOG_FIELDS)],
        F.size(fields).alias("fields"),
    )


def clean_catalog_fields(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the six text fields of catalog records, dropping records with a malformed id.

    The id must be NULL or an optionally signed ASCII integer fitting 64 bits.
    Genres get commas for pipes (NULL becomes ``Unknown``), the price loses its
    ``$`` signs, ``invalid-date`` becomes ``ERROR`` and ``year`` is the release
    date's text before its first ``-``. Repeated ids and records are kept.
    ``keep`` names further columns to carry after these.
    """
    marked_date = marked_release_date(F.col("release_date"))
    return raw.where(is_valid_catalog_id(F.col("id"))).select(
        F.col("id").try_cast("long").alias("id"),
        F.col("title"),
        genre_list(F.col("genres")).alias("genres"),
        catalog_price(F.col("subscription_price")).alias("subscription_price"),
        marked_date.alias("release_date"),
        F.col("country"),
        release_year(marked_date).alias("year"),
        *keep,
    )


def _one_record_per_id(lines: DataFrame, pick) -> DataFrame:
    rows = clean_catalog_fields(catalog_records(lines), keep=("record_id",)).where(F.col("id").isNotNull())
    fields = [c for c in rows.columns if c not in ("id", "record_id")]
    return rows.groupBy("id").agg(pick(F.struct(*fields), "record_id").alias("picked")).select("id", "picked.*")


def newest_catalog(lines: DataFrame) -> DataFrame:
    """Clean catalog rows with an id, only the one with the greatest ``record_id`` for each."""
    return _one_record_per_id(lines, F.max_by)


def oldest_catalog(lines: DataFrame) -> DataFrame:
    """Clean catalog rows with an id, only the one with the smallest ``record_id`` for each."""
    return _one_record_per_id(lines, F.min_by)


def clean_catalog(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed catalog rows from CSV text lines; ``strict`` also drops records without exactly six fields."""
    records = catalog_records(lines)
    if strict:
        records = records.where(F.col("fields") == len(CATALOG_FIELDS))
    return clean_catalog_fields(records)


def rejected_catalog_records(lines: DataFrame) -> DataFrame:
    """Non-header lines that give no catalog row: ``empty`` lines and ``bad_id`` records."""
    body = catalog_body_lines(lines)
    id_text = F.get(csv_fields(F.col("value")), 0)
    reason = F.when(F.col("value") == "", F.lit("empty")).when(~is_valid_catalog_id(id_text), F.lit("bad_id"))
    return body.select(
        "record_id",
        "catalog_file",
        "value",
        reason.alias("reason"),
        csv_field_count(F.col("value")).cast("int").alias("fields"),
    ).where(F.col("reason").isNotNull())


def catalog_field_quality(lines: DataFrame) -> DataFrame:
    """One row: records read, rows kept, and counts of kept rows with missing or odd fields."""
    records = catalog_records(lines)
    kept = is_valid_catalog_id(F.col("id"))
    marked_date = marked_release_date(F.col("release_date"))
    year = release_year(marked_date)
    genres = genre_list(F.col("genres"))
    price = catalog_price(F.col("subscription_price"))

    def kept_with(condition):
        return F.count_if(kept & F.coalesce(condition, F.lit(False)))

    return records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(kept).alias("kept"),
        kept_with(F.col("id").isNull()).alias("null_id"),
        kept_with(genres == UNKNOWN_GENRE).alias("unknown_genres"),
        kept_with(price.isNull()).alias("null_price"),
        kept_with(year == INVALID_DATE_MARK).alias("error_year"),
        kept_with(year.isNull()).alias("null_year"),
        kept_with(year.isNotNull() & (year != INVALID_DATE_MARK) & ~year.rlike(r"^[0-9]{4}\z")).alias("other_year"),
        kept_with(F.col("country").isNull()).alias("null_country"),
    )


def duplicate_catalog_ids(catalog: DataFrame) -> DataFrame:
    """Non-NULL ids held by two or more catalog rows, with copies and distinct titles."""
    return (
        catalog.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("title").alias("distinct_titles"))
        .where(F.col("copies") >= 2)
    )


# Reference SQL (DuckDB, over the table ``movie_catalog``) stating what the queries above return.
# Commas inside quotes are masked before splitting: text between the 2nd and 3rd, 4th and
# 5th... quote character is inside a quoted field.

CATALOG_RECORDS_SQL = r"""
WITH body AS (
  SELECT c.* FROM movie_catalog c
  WHERE c.record_id <> (SELECT min(h.record_id) FROM movie_catalog h WHERE h.catalog_file = c.catalog_file)
), masked AS (
  SELECT record_id, catalog_file, value,
    string_split(array_to_string(list_transform(string_split(value, '"'),
        lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), '"'), ',') AS raw
  FROM body WHERE value <> ''
), fields AS (
  SELECT record_id, catalog_file, value, len(raw) AS n,
    list_transform(raw, lambda f: NULLIF(replace(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                             THEN substr(f, 2, length(f) - 2) ELSE f END, chr(1), ','), '')) AS fl
  FROM masked
)
SELECT record_id, catalog_file, value, n AS fields, fl[1] AS id, fl[2] AS title, fl[3] AS genres,
  fl[4] AS subscription_price, fl[5] AS release_date, fl[6] AS country,
  fl[1] IS NULL OR (regexp_full_match(fl[1], '[+-]?[0-9]+') AND TRY_CAST(fl[1] AS BIGINT) IS NOT NULL) AS valid_id
FROM fields
"""


def _clean_catalog_sql(strict: bool, keep: str = "") -> str:
    field_rule = " AND fields = 6" if strict else ""
    return f"""
WITH r AS ({CATALOG_RECORDS_SQL}), kept AS (SELECT * FROM r WHERE valid_id{field_rule})
SELECT TRY_CAST(id AS BIGINT) AS id, title,
  coalesce(replace(genres, '|', ','), 'Unknown') AS genres,
  TRY_CAST(NULLIF(regexp_extract(replace(subscription_price, '$', ''), '^ *([+-]?[0-9]+(\\.[0-9]+)?) *$', 1), '') AS DOUBLE) AS subscription_price,
  replace(release_date, 'invalid-date', 'ERROR') AS release_date,
  country,
  split_part(replace(release_date, 'invalid-date', 'ERROR'), '-', 1) AS year{keep}
FROM kept
"""


CLEAN_CATALOG_SQL = _clean_catalog_sql(strict=False)
CLEAN_CATALOG_STRICT_SQL = _clean_catalog_sql(strict=True)
NEWEST_CATALOG_SQL = f"""SELECT * EXCLUDE record_id FROM ({_clean_catalog_sql(strict=False, keep=", record_id")})
WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1"""

REJECTED_CATALOG_RECORDS_SQL = f"""
WITH r AS ({CATALOG_RECORDS_SQL})
SELECT record_id, catalog_file, value, 'bad_id' AS reason, CAST(fields AS INTEGER) AS fields FROM r WHERE NOT valid_id
UNION ALL
SELECT c.record_id, c.catalog_file, c.value, 'empty', 0 FROM movie_catalog c
WHERE c.value = '' AND c.record_id <> (SELECT min(h.record_id) FROM movie_catalog h WHERE h.catalog_file = c.catalog_file)
"""

CATALOG_FIELD_QUALITY_SQL = f"""
WITH r AS ({CATALOG_RECORDS_SQL}), c AS ({CLEAN_CATALOG_SQL})
SELECT (SELECT count(*) FROM r) AS records, count(*) AS kept,
  count(*) FILTER (WHERE id IS NULL) AS null_id,
  count(*) FILTER (WHERE genres = 'Unknown') AS unknown_genres,
  count(*) FILTER (WHERE subscription_price IS NULL) AS null_price,
  count(*) FILTER (WHERE year = 'ERROR') AS error_year,
  count(*) FILTER (WHERE year IS NULL) AS null_year,
  count(*) FILTER (WHERE year IS NOT NULL AND year <> 'ERROR' AND NOT regexp_full_match(year, '[0-9]{{4}}')) AS other_year,
  count(*) FILTER (WHERE country IS NULL) AS null_country
FROM c
"""

DUPLICATE_CATALOG_IDS_SQL = f"""
WITH c AS ({CLEAN_CATALOG_SQL})
SELECT id, count(*) AS copies, count(DISTINCT title) AS distinct_titles
FROM c WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""
