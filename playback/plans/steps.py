"""Single steps of the batch run, each runnable on its own over a folder of input tables.

Every function applies one named building block of the library to the input
tables (or to the rows the preceding steps derive from them), so each step can
be inspected, tested and timed in isolation with exactly the code the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playback.functions import catalog as catalog_fn
from playback.functions import logs as log_fn
from playback.functions import times
from playback.operators import binge, catalog, enrich, genres, plays
from playback.operators.ranking import top_k
from playback.plans import jobs
from playback.plans.warehouse import read_warehouse, require_partition_columns, write_partitioned_parquet
from playback.plans.workspace import new_work_dir

# Sources and sinks.


def scan_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log text, one row per line."""
    return jobs.input_log_lines(spark, tables_dir).select("value")


def scan_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog records read with the fixed six-column schema, every field still text."""
    return catalog.catalog_records(jobs.input_catalog_lines(spark, tables_dir)).select(*catalog_fn.CATALOG_FIELDS)


def drop_malformed_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog records whose id is empty or a 64-bit integer; the same rows whatever columns are read."""
    records = catalog.catalog_records(jobs.input_catalog_lines(spark, tables_dir))
    return records.where(catalog_fn.is_valid_catalog_id(F.col("id"))).select(*catalog_fn.CATALOG_FIELDS)


def require_partition_columns_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched rows after the check that both partition columns exist."""
    return require_partition_columns(jobs.enriched_rows(spark, tables_dir))


def write_partitioned_parquet_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the enriched rows as the partitioned warehouse into a fresh folder and reads them back."""
    path = new_work_dir(spark, "warehouse")
    write_partitioned_parquet(jobs.enriched_rows(spark, tables_dir), path)
    return read_warehouse(spark, path)


# Projections and filters.


def filter_log_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that start with exactly ``[INFO]``."""
    return jobs.input_log_lines(spark, tables_dir).where(log_fn.is_play_level(F.col("value"))).select("value")


def drop_incomplete_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[INFO]`` lines parsed, then every row with a NULL number dropped: the clean plays."""
    return plays.clean_plays(jobs.input_log_lines(spark, tables_dir))


def fill_unknown_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog id and genres with pipes turned to commas and NULL genres filled as ``Unknown``."""
    records = catalog.catalog_records(jobs.input_catalog_lines(spark, tables_dir))
    kept = records.where(catalog_fn.is_valid_catalog_id(F.col("id")))
    return kept.select(F.col("id").try_cast("long").alias("id"), catalog_fn.genre_list(F.col("genres")).alias("genres"))


def project_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight enriched columns, without catalog id, price or release date."""
    return jobs.enriched_rows(spark, tables_dir)


def filter_play_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows whose start time begins with 2026 (the play's year, not the release year)."""
    return genres.plays_started_in(jobs.enriched_rows(spark, tables_dir), "2026")


def flag_binge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched row with its gap and binge flag."""
    return binge.play_gaps(jobs.enriched_rows(spark, tables_dir)).select(
        "userId", "movieId", "timestamp", "durationWatched", "gap_minutes", "is_binge"
    )


def filter_binge_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows flagged as binges."""
    return binge.binge_plays(jobs.enriched_rows(spark, tables_dir))


# Join.


def join_catalog_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays joined to the catalog, which Spark broadcasts while its bytes stay under the threshold."""
    return enrich.enrich_plays(jobs.clean_play_rows(spark, tables_dir), jobs.clean_catalog_rows(spark, tables_dir))


# Aggregations, windows and ordering.


def sum_minutes_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total minutes per genre of 2026 plays, unordered."""
    return genres.sum_minutes_by_genre(genres.plays_started_in(jobs.enriched_rows(spark, tables_dir)))


def count_binges_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binge rows per user, unordered."""
    return binge.count_binges_by_user(binge.play_gaps(jobs.enriched_rows(spark, tables_dir)))


def lag_previous_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched row with the end of the user's previous row (NULL for the first)."""
    return binge.play_gaps(jobs.enriched_rows(spark, tables_dir)).select(
        "userId", "movieId", "timestamp", "durationWatched", "end_seconds", "prev_end_seconds"
    )


def sort_genres_by_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre totals of 2026, most minutes first."""
    return genres.top_genres(jobs.enriched_rows(spark, tables_dir))


def sort_users_by_binges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binge counts per user, most binges first."""
    return binge.top_binge_watchers(jobs.enriched_rows(spark, tables_dir))


def top_k_binge_watchers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the binge ranking."""
    return top_k(binge.top_binge_watchers(jobs.enriched_rows(spark, tables_dir)), k)


# Scalar functions, each shown on the rows it applies to.


def extract_log_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``[INFO]`` line with characters 8 to 26, its start-time text."""
    lines = jobs.input_log_lines(spark, tables_dir).where(log_fn.is_play_level(F.col("value")))
    return lines.select("line_id", log_fn.log_timestamp(F.col("value")).alias("timestamp"))


def split_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``[INFO]`` line's 2nd, 3rd and 4th pipe fields, NULL when missing."""
    lines = jobs.input_log_lines(spark, tables_dir).where(log_fn.is_play_level(F.col("value")))
    fields = log_fn.log_fields(F.col("value"))
    return lines.select(
        "line_id",
        F.get(fields, 1).alias("user_field"),
        F.get(fields, 2).alias("movie_field"),
        F.get(fields, 3).alias("duration_field"),
    )


def extract_field_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``[INFO]`` line's user, movie and duration tokens (2nd token of each field)."""
    fields = split_log_fields(spark, tables_dir)
    return fields.select(
        "line_id",
        log_fn.field_token(F.col("user_field"), ":").alias("user_token"),
        log_fn.field_token(F.col("movie_field"), "_").alias("movie_token"),
        log_fn.field_token(F.col("duration_field"), ":").alias("duration_token"),
    )


def cast_play_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``[INFO]`` line's tokens as lenient 64-bit integers (NULL when unreadable)."""
    tokens = extract_field_values(spark, tables_dir)
    return tokens.select(
        "line_id",
        log_fn.whole_number(F.col("user_token")).alias("userId"),
        log_fn.whole_number(F.col("movie_token")).alias("movieId"),
        log_fn.whole_number(F.col("duration_token")).alias("durationWatched"),
    )


def _kept_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = catalog.catalog_records(jobs.input_catalog_lines(spark, tables_dir))
    return records.where(catalog_fn.is_valid_catalog_id(F.col("id")))


def cast_catalog_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept catalog records with their id text and its 64-bit value."""
    return _kept_records(spark, tables_dir).select(
        "record_id", F.col("id").alias("id_text"), F.col("id").try_cast("long").alias("id")
    )


def parse_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept catalog records with their price text and parsed monthly price."""
    return _kept_records(spark, tables_dir).select(
        "record_id", F.col("subscription_price").alias("price_text"),
        catalog_fn.catalog_price(F.col("subscription_price")).alias("subscription_price"),
    )


def normalize_genre_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept catalog records with their genres text and its comma-joined form."""
    return _kept_records(spark, tables_dir).select(
        "record_id", F.col("genres").alias("genres_text"), catalog_fn.genre_list(F.col("genres")).alias("genres")
    )


def mark_invalid_release_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept catalog records with their release date, ``invalid-date`` marked as ``ERROR``."""
    return _kept_records(spark, tables_dir).select(
        "record_id", F.col("release_date").alias("date_text"),
        catalog_fn.marked_release_date(F.col("release_date")).alias("release_date"),
    )


def extract_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept catalog records with the release year text (before the first ``-``)."""
    marked = catalog_fn.marked_release_date(F.col("release_date"))
    return _kept_records(spark, tables_dir).select(
        "record_id", marked.alias("release_date"), catalog_fn.release_year(marked).alias("year")
    )


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per enriched row and genre token."""
    return genres.genre_plays(jobs.enriched_rows(spark, tables_dir), "userId", "movieId", "timestamp")


def timestamp_to_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct start-time text of the plays with its UTC epoch seconds (NULL if not a real time)."""
    stamps = jobs.clean_play_rows(spark, tables_dir).select("timestamp").distinct()
    return stamps.select("timestamp", times.play_start_seconds(F.col("timestamp")).alias("start_seconds"))


def play_end_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enriched row's start and end in epoch seconds."""
    start = times.play_start_seconds(F.col("timestamp"))
    return jobs.enriched_rows(spark, tables_dir).select(
        "userId", "movieId", "timestamp", "durationWatched", start.alias("start_seconds"),
        times.play_end_seconds(start, F.col("durationWatched")).alias("end_seconds"),
    )


def gap_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enriched row's gap to the previous row of its user, in fractional minutes."""
    return binge.play_gaps(jobs.enriched_rows(spark, tables_dir)).select(
        "userId", "movieId", "timestamp", "durationWatched", "start_seconds", "prev_end_seconds", "gap_minutes"
    )


def run_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch run into a fresh folder; returns the warehouse it wrote."""
    return jobs.playback_warehouse_run(spark, tables_dir)


# Reference SQL (DuckDB, over the input tables) stating what the steps above return.


def _gaps_select(columns: str) -> str:
    return binge._over_gaps(f"SELECT {columns} FROM gaps")


_RECORDS = f"({catalog.CATALOG_RECORDS_SQL})"

SCAN_LOG_LINES_SQL = "SELECT value FROM server_logs"
SCAN_CATALOG_CSV_SQL = f"SELECT id, title, genres, subscription_price, release_date, country FROM {_RECORDS}"
DROP_MALFORMED_CATALOG_ROWS_SQL = SCAN_CATALOG_CSV_SQL + " WHERE valid_id"
FILTER_LOG_LEVEL_SQL = "SELECT value FROM server_logs WHERE starts_with(value, '[INFO]')"
FILL_UNKNOWN_GENRES_SQL = f"SELECT id, genres FROM ({catalog.CLEAN_CATALOG_SQL})"
FILTER_PLAY_YEAR_SQL = f"SELECT * FROM ({enrich.ENRICH_PLAYS_SQL}) WHERE starts_with(timestamp, '2026')"
FLAG_BINGE_SQL = _gaps_select("userId, movieId, timestamp, durationWatched, gap_minutes, is_binge")
LAG_PREVIOUS_END_SQL = _gaps_select("userId, movieId, timestamp, durationWatched, end_seconds, prev_end_seconds")
GAP_MINUTES_SQL = _gaps_select(
    "userId, movieId, timestamp, durationWatched, start_seconds, prev_end_seconds, gap_minutes"
)
SUM_MINUTES_BY_GENRE_SQL = genres.TOP_GENRES_SQL
COUNT_BINGES_BY_USER_SQL = binge.TOP_BINGE_WATCHERS_SQL
EXTRACT_LOG_TIMESTAMP_SQL = (
    "SELECT line_id, substr(value, 8, 19) AS timestamp FROM server_logs WHERE starts_with(value, '[INFO]')"
)
SPLIT_LOG_FIELDS_SQL = """SELECT line_id, string_split(value, '|')[2] AS user_field,
  string_split(value, '|')[3] AS movie_field, string_split(value, '|')[4] AS duration_field
FROM server_logs WHERE starts_with(value, '[INFO]')"""
EXTRACT_FIELD_VALUES_SQL = f"""SELECT line_id, string_split(user_field, ':')[2] AS user_token,
  string_split(movie_field, '_')[2] AS movie_token, string_split(duration_field, ':')[2] AS duration_token
FROM ({SPLIT_LOG_FIELDS_SQL})"""
CAST_PLAY_NUMBERS_SQL = f"""SELECT line_id,
  TRY_CAST(NULLIF(regexp_extract(user_token, '^[ \\t\\r\\n]*([+-]?[0-9]+)(\\.[0-9]+)?[ \\t\\r\\n]*$', 1), '') AS BIGINT) AS userId,
  TRY_CAST(NULLIF(regexp_extract(movie_token, '^[ \\t\\r\\n]*([+-]?[0-9]+)(\\.[0-9]+)?[ \\t\\r\\n]*$', 1), '') AS BIGINT) AS movieId,
  TRY_CAST(NULLIF(regexp_extract(duration_token, '^[ \\t\\r\\n]*([+-]?[0-9]+)(\\.[0-9]+)?[ \\t\\r\\n]*$', 1), '') AS BIGINT) AS durationWatched
FROM ({EXTRACT_FIELD_VALUES_SQL})"""
CAST_CATALOG_ID_SQL = f"SELECT record_id, id AS id_text, TRY_CAST(id AS BIGINT) AS id FROM {_RECORDS} WHERE valid_id"
PARSE_PRICE_SQL = f"""SELECT record_id, subscription_price AS price_text,
  TRY_CAST(NULLIF(regexp_extract(replace(subscription_price, '$', ''), '^ *([+-]?[0-9]+(\\.[0-9]+)?) *$', 1), '') AS DOUBLE) AS subscription_price
FROM {_RECORDS} WHERE valid_id"""
NORMALIZE_GENRE_LIST_SQL = f"""SELECT record_id, genres AS genres_text, coalesce(replace(genres, '|', ','), 'Unknown') AS genres
FROM {_RECORDS} WHERE valid_id"""
MARK_INVALID_RELEASE_DATE_SQL = f"""SELECT record_id, release_date AS date_text,
  replace(release_date, 'invalid-date', 'ERROR') AS release_date FROM {_RECORDS} WHERE valid_id"""
EXTRACT_RELEASE_YEAR_SQL = f"""SELECT record_id, replace(release_date, 'invalid-date', 'ERROR') AS release_date,
  split_part(replace(release_date, 'invalid-date', 'ERROR'), '-', 1) AS year FROM {_RECORDS} WHERE valid_id"""
EXPLODE_GENRES_SQL = f"""SELECT userId, movieId, timestamp, durationWatched, unnest(string_split(genres, ',')) AS genre
FROM ({enrich.ENRICH_PLAYS_SQL})"""
TIMESTAMP_TO_EPOCH_SQL = f"""SELECT timestamp,
  CASE WHEN regexp_full_match(timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN CAST(epoch(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS start_seconds
FROM (SELECT DISTINCT timestamp FROM ({plays.CLEAN_PLAYS_SQL}))"""
PLAY_END_TIME_SQL = _gaps_select("userId, movieId, timestamp, durationWatched, start_seconds, end_seconds")
