"""Minutes and viewers by genre, country and year, with every subtotal.

The enriched rows are read once and shrink to one cell per combination, each with the minutes and a mergeable sketch of its
viewers. All subtotals are merged from these cells. A movie has several genres, so the totals over all genres come from
cells of their own, in which every row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playback.functions.catalog import genre_tokens
from playback.operators.enrich import ENRICH_PLAYS_SQL

DIMENSIONS = ("genre", "country", "play_year")
#: Sketches of 2**14 registers: a standard error below 0.7 %, so no cell of millions is likely to be 5 % off.
SKETCH_K = 14


def audience_cube(enriched: DataFrame) -> DataFrame:
    """``total_minutes`` and ``viewers`` of every combination of genre, country and play year, and of all subtotals.

    A dimension that is summed over is null and flagged by ``all_genres``, ``all_countries`` or ``all_years``; a null
    country that is not flagged is that of movies without one. Where genres are kept, each token gets a row's full
    minutes, and repeated tokens get them each time. Minutes are exact, viewers estimated.
    """
    tokens = genre_tokens(F.col("genres"))
    once = F.struct(F.lit(True).alias("all_genres"), F.lit(None).cast("string").alias("genre"))
    per_genre = F.transform(F.coalesce(tokens, F.array().cast("array<string>")), lambda g: F.struct(F.lit(False).alias("all_genres"), g.alias("genre")))
    rows = enriched.select(
        F.inline(F.concat(F.array(once), per_genre)), "country", F.substring("timestamp", 1, 4).alias("play_year"), "userId", "durationWatched"
    )
    cells = rows.groupBy("all_genres", *DIMENSIONS).agg(
        F.sum("durationWatched").alias("minutes"), F.hll_sketch_agg("userId", F.lit(SKETCH_K)).alias("sketch")
    )
    genre, country, year = (F.col(c) for c in DIMENSIONS)
    kept = [[F.col("all_genres"), genre, *rest] for rest in ([country, year], [country], [year], [])]
    return (
        cells.groupingSets(kept, F.col("all_genres"), genre, country, year)
        .agg(
            F.grouping("country").cast("boolean").alias("all_countries"),
            F.grouping("play_year").cast("boolean").alias("all_years"),
            F.sum("minutes").alias("total_minutes"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers"),
        )
        .select(*DIMENSIONS, "all_genres", "all_countries", "all_years", "total_minutes", "viewers")
    )


# Reference SQL (DuckDB, over ``server_logs`` and ``movie_catalog``) with exact numbers of viewers.
AUDIENCE_CUBE_SQL = f"""WITH enriched AS (SELECT *, substr(timestamp, 1, 4) AS play_year FROM ({ENRICH_PLAYS_SQL})),
totals AS (
  SELECT genre, country, play_year, false AS all_genres, grouping(country) = 1 AS all_countries, grouping(play_year) = 1 AS all_years,
    sum(durationWatched) AS minutes, count(DISTINCT userId) AS viewers
  FROM (SELECT *, unnest(string_split(genres, ',')) AS genre FROM enriched)
  GROUP BY GROUPING SETS ((genre, country, play_year), (genre, country), (genre, play_year), (genre))
  UNION ALL
  SELECT NULL, country, play_year, true, grouping(country) = 1, grouping(play_year) = 1, sum(durationWatched), count(DISTINCT userId)
  FROM enriched GROUP BY GROUPING SETS ((country, play_year), (country), (play_year), ())
)
SELECT genre, country, play_year, all_genres, all_countries, all_years, CAST(minutes AS BIGINT) AS total_minutes, viewers FROM totals
WHERE minutes IS NOT NULL"""
