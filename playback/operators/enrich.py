"""Joining plays to the catalog.

The join is an inner equi-join on ``movieId = id``. Left to itself, Spark
broadcasts the catalog when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks the
real size at run time); a larger catalog is joined by shuffle, where adaptive
skew handling splits the partitions of very popular movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playback.operators.catalog import CLEAN_CATALOG_SQL, NEWEST_CATALOG_SQL
from playback.operators.plays import CLEAN_PLAYS_SQL
from playback.schemas import ENRICHED_COLUMNS


def enrich_plays(plays: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Plays with the title, genres, release year and country of their movie.

    One row per (play, catalog row) pair with ``movieId = id``: plays of unknown
    movies vanish, a NULL id matches nothing and an id held k times yields k rows.
    ``keep`` names further play columns to carry after the enriched ones.
    """
    movies = catalog.where(F.col("id").isNotNull()).select(
        F.col("id").alias("movieId"), "title", "genres", "year", "country"
    )
    return plays.join(movies, "movieId", "inner").select(*ENRICHED_COLUMNS, *keep)


def unmatched_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per movie id absent from the catalog: its plays and minutes, which the join drops."""
    known = catalog.where(F.col("id").isNotNull()).select(F.col("id").alias("movieId"))
    return (
        plays.join(known, "movieId", "left_anti")
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("durationWatched").alias("total_minutes"))
    )


def warehouse_partition_counts(enriched: DataFrame) -> DataFrame:
    """Enriched rows per (release year, country) pair: the warehouse's partitions and their sizes."""
    return enriched.groupBy("year", "country").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB, over ``server_logs`` and ``movie_catalog``) stating what the queries above return.


def _with_inputs(body: str) -> str:
    return f"WITH plays AS ({CLEAN_PLAYS_SQL}), catalog AS ({CLEAN_CATALOG_SQL}) {body}"


ENRICH_PLAYS_SQL = _with_inputs(
    """SELECT p.userId, p.movieId, p.durationWatched, p.timestamp, c.title, c.genres, c.year, c.country
FROM plays p JOIN catalog c ON p.movieId = c.id"""
)

UNMATCHED_PLAYS_SQL = _with_inputs(
    """SELECT movieId, count(*) AS plays, CAST(sum(durationWatched) AS BIGINT) AS total_minutes
FROM plays p WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.id = p.movieId) GROUP BY movieId"""
)

WAREHOUSE_PARTITION_COUNTS_SQL = f"""
WITH enriched AS ({ENRICH_PLAYS_SQL})
SELECT year, country, count(*) AS rows FROM enriched GROUP BY year, country
"""

# The enriched rows as the warehouse returns them: NULL and empty partition values both read back as NULL.
WAREHOUSE_ROWS_SQL = f"""WITH enriched AS ({ENRICH_PLAYS_SQL})
SELECT userId, movieId, durationWatched, timestamp, title, genres, NULLIF(year, '') AS year, NULLIF(country, '') AS country
FROM enriched"""

# Every play, repeats kept, with the newest catalog record of its movie, as the warehouse returns it.
NEWEST_ROWS_SQL = f"""SELECT p.userId, p.movieId, p.durationWatched, p.timestamp, c.title, c.genres,
  NULLIF(c.year, '') AS year, NULLIF(c.country, '') AS country
FROM ({CLEAN_PLAYS_SQL}) p JOIN ({NEWEST_CATALOG_SQL}) c ON p.movieId = c.id"""

# Each distinct play once, with the newest catalog record of its movie, as the warehouse returns it.
DEDUPLICATED_ROWS_SQL = f"""SELECT p.userId, p.movieId, p.durationWatched, p.timestamp, c.title, c.genres,
  NULLIF(c.year, '') AS year, NULLIF(c.country, '') AS country
FROM (SELECT DISTINCT * FROM ({CLEAN_PLAYS_SQL})) p JOIN ({NEWEST_CATALOG_SQL}) c ON p.movieId = c.id"""

# The warehouse rows of release year 2024 and country US.
WAREHOUSE_2024_US_SQL = f"""WITH enriched AS ({ENRICH_PLAYS_SQL})
SELECT * FROM enriched WHERE year = '2024' AND country = 'US'"""
