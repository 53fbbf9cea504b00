"""Watch time and audience per genre.

A row's genres are split on commas into tokens that are used as they are: no
trimming, case folding or Unicode normalisation, an empty token is the genre
``""`` and a token repeated in one row counts each time. Every token receives
the row's full minutes, so totals over genres may exceed the minutes watched.

Aggregations run as partial (map-side) plus final hash aggregates, so a hot
genre is pre-summed on every executor before the shuffle; distinct viewers are
counted by Spark's two-level distinct aggregation, keyed on (genre, user).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playback.functions.catalog import genre_tokens
from playback.operators.enrich import ENRICH_PLAYS_SQL

DEFAULT_PLAY_YEAR = "2026"


def plays_started_in(enriched: DataFrame, year: str | int | None = DEFAULT_PLAY_YEAR) -> DataFrame:
    """Rows whose start-time text begins with ``year`` (the play's year, not the release year); all if None."""
    if year is None:
        return enriched
    return enriched.where(F.col("timestamp").startswith(str(year)))


def genre_plays(enriched: DataFrame, *keep: str) -> DataFrame:
    """One row per (row, genre token): ``genre``, ``durationWatched`` and the ``keep`` columns."""
    return enriched.select(*keep, "durationWatched", F.explode(genre_tokens(F.col("genres"))).alias("genre"))


def sort_genres_by_minutes(genre_totals: DataFrame) -> DataFrame:
    """Genres by total minutes descending, ties by genre ascending (code point order)."""
    return genre_totals.orderBy(F.desc("total_minutes"), F.asc("genre"))


def sum_minutes_by_genre(enriched: DataFrame, *keys: str) -> DataFrame:
    """Total minutes per genre (and per ``keys``), every genre token getting the row's full minutes."""
    return genre_plays(enriched, *keys).groupBy(*keys, "genre").agg(F.sum("durationWatched").alias("total_minutes"))


def top_genres(enriched: DataFrame, year: str | int | None = DEFAULT_PLAY_YEAR) -> DataFrame:
    """Every genre ranked by minutes watched in plays started in ``year`` (None: all years)."""
    return sort_genres_by_minutes(sum_minutes_by_genre(plays_started_in(enriched, year)))


def genre_minutes_by_play_year(enriched: DataFrame) -> DataFrame:
    """Minutes per (play year, genre); play year is the first four characters of the start time."""
    with_year = enriched.withColumn("play_year", F.substring("timestamp", 1, 4))
    return sum_minutes_by_genre(with_year, "play_year")


def monthly_genre_minutes(enriched: DataFrame) -> DataFrame:
    """Row-token pairs and minutes per (play month, genre); play month is the first seven characters."""
    with_month = enriched.withColumn("play_month", F.substring("timestamp", 1, 7))
    return (
        genre_plays(with_month, "play_month")
        .groupBy("play_month", "genre")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("durationWatched").alias("total_minutes"))
    )


def genre_minutes_by_release_country(enriched: DataFrame, year: str | int | None = DEFAULT_PLAY_YEAR) -> DataFrame:
    """Minutes per (movie country, genre) in plays started in ``year``; a NULL country is its own group."""
    return sum_minutes_by_genre(plays_started_in(enriched, year), "country").select(
        "country", "genre", "total_minutes"
    )


def top_genre_per_country(enriched: DataFrame, year: str | int | None = DEFAULT_PLAY_YEAR) -> DataFrame:
    """Per movie country, the genre with most minutes in ``year``; ties go to the smallest genre.

    ``min_by`` over the key (minus minutes, genre) picks the winner inside a partial
    aggregate, so no ranking window has to hold a whole country in one task.
    """
    totals = genre_minutes_by_release_country(enriched, year)
    winner = F.min_by(F.struct("genre", "total_minutes"), F.struct(-F.col("total_minutes"), F.col("genre")))
    return totals.groupBy("country").agg(winner.alias("w")).select("country", "w.genre", "w.total_minutes")


def genre_viewers(enriched: DataFrame, year: str | int | None = DEFAULT_PLAY_YEAR) -> DataFrame:
    """Distinct users per genre in plays started in ``year``."""
    return (
        genre_plays(plays_started_in(enriched, year), "userId")
        .groupBy("genre")
        .agg(F.count_distinct("userId").alias("viewers"))
    )


def user_genre_minutes(enriched: DataFrame) -> DataFrame:
    """Each viewer's genre profile: row-token pairs and minutes per (user, genre), all years."""
    return (
        genre_plays(enriched, "userId")
        .groupBy("userId", "genre")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("durationWatched").alias("total_minutes"))
    )


def approx_distinct(column: str, lg_config_k: int = 14):
    """Estimated distinct values of ``column`` with a mergeable HyperLogLog sketch.

    The DataSketches sketch keeps at most 2^``lg_config_k`` small registers per group
    (about 0.8% standard error at 14) and counts small sets exactly, so every estimate
    stays within a few percent whether a group has ten or a billion distinct values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k))


def approx_genre_viewers(
    enriched: DataFrame, year: str | int | None = DEFAULT_PLAY_YEAR, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct users per genre, one fixed-size sketch per genre."""
    return (
        genre_plays(plays_started_in(enriched, year), "userId")
        .groupBy("genre")
        .agg(approx_distinct("userId", lg_config_k).alias("viewers_estimate"))
    )


def approx_duration_quantiles_by_genre(
    enriched: DataFrame, year: str | int | None = DEFAULT_PLAY_YEAR, accuracy: int = 1000
) -> DataFrame:
    """Per genre: row-token pairs and approximate median and 90th percentile of minutes per play.

    ``percentile_approx`` keeps a bounded quantile summary per genre; with
    ``accuracy`` a the returned values lie within n / a ranks of the exact ones.
    """
    quantiles = F.percentile_approx("durationWatched", [0.5, 0.9], accuracy)
    return (
        genre_plays(plays_started_in(enriched, year))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("q"))
        .select("genre", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


# Reference SQL (DuckDB, over ``server_logs`` and ``movie_catalog``) stating what the queries above return.


def _over_genre_rows(body: str, where: str = "", more: str = "") -> str:
    """``body`` over ``genre_rows`` (one row per enriched row and genre token), after CTEs ``more``."""
    return f"""WITH enriched AS ({ENRICH_PLAYS_SQL}),
genre_rows AS (SELECT *, unnest(string_split(genres, ',')) AS genre FROM enriched {where}){more}
{body}"""


_YEAR_2026 = "WHERE starts_with(timestamp, '2026')"

TOP_GENRES_SQL = _over_genre_rows(
    "SELECT genre, CAST(sum(durationWatched) AS BIGINT) AS total_minutes FROM genre_rows GROUP BY genre "
    "ORDER BY total_minutes DESC, genre",
    _YEAR_2026,
)

TOP_GENRES_ALL_YEARS_SQL = _over_genre_rows(
    "SELECT genre, CAST(sum(durationWatched) AS BIGINT) AS total_minutes FROM genre_rows GROUP BY genre "
    "ORDER BY total_minutes DESC, genre"
)

TOP10_GENRES_SQL = TOP_GENRES_SQL + " LIMIT 10"

GENRE_MINUTES_BY_PLAY_YEAR_SQL = _over_genre_rows(
    "SELECT substr(timestamp, 1, 4) AS play_year, genre, CAST(sum(durationWatched) AS BIGINT) AS total_minutes "
    "FROM genre_rows GROUP BY 1, 2"
)

MONTHLY_GENRE_MINUTES_SQL = _over_genre_rows(
    "SELECT substr(timestamp, 1, 7) AS play_month, genre, count(*) AS plays, "
    "CAST(sum(durationWatched) AS BIGINT) AS total_minutes FROM genre_rows GROUP BY 1, 2"
)

GENRE_MINUTES_BY_RELEASE_COUNTRY_SQL = _over_genre_rows(
    "SELECT country, genre, CAST(sum(durationWatched) AS BIGINT) AS total_minutes FROM genre_rows GROUP BY 1, 2",
    _YEAR_2026,
)

TOP_GENRE_PER_COUNTRY_SQL = _over_genre_rows(
    "SELECT country, genre, total_minutes FROM ranked WHERE r = 1",
    _YEAR_2026,
    """,
totals AS (SELECT country, genre, CAST(sum(durationWatched) AS BIGINT) AS total_minutes FROM genre_rows GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_minutes DESC, genre) AS r FROM totals)""",
)

GENRE_VIEWERS_SQL = _over_genre_rows(
    "SELECT genre, count(DISTINCT userId) AS viewers FROM genre_rows GROUP BY genre", _YEAR_2026
)

USER_GENRE_MINUTES_SQL = _over_genre_rows(
    "SELECT userId, genre, count(*) AS plays, CAST(sum(durationWatched) AS BIGINT) AS total_minutes "
    "FROM genre_rows GROUP BY 1, 2"
)
