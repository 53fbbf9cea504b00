"""Watch time per user, movie and day, exact and approximate."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playback.operators.enrich import ENRICH_PLAYS_SQL
from playback.operators.genres import approx_distinct
from playback.operators.plays import CLEAN_PLAYS_SQL
from playback.plans.workspace import staged


def user_watch_minutes(plays: DataFrame) -> DataFrame:
    """Per user: plays, summed minutes and the smallest and greatest start-time text."""
    return plays.groupBy("userId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("durationWatched").alias("total_minutes"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def movie_watch_minutes(enriched: DataFrame) -> DataFrame:
    """Per movie: enriched plays, distinct viewers and summed minutes."""
    return enriched.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("userId").alias("viewers"),
        F.sum("durationWatched").alias("total_minutes"),
    )


def _play_date(plays: DataFrame) -> DataFrame:
    return plays.withColumn("play_date", F.substring("timestamp", 1, 10))


def daily_watch_minutes(plays: DataFrame) -> DataFrame:
    """Per play date (first ten characters of the start time): plays, distinct viewers, minutes."""
    return (
        _play_date(plays)
        .groupBy("play_date")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("userId").alias("viewers"),
            F.sum("durationWatched").alias("total_minutes"),
        )
    )


def approx_daily_viewers(plays: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct viewers per play date, one fixed-size HyperLogLog sketch per date."""
    return (
        _play_date(plays)
        .groupBy("play_date")
        .agg(approx_distinct("userId", lg_config_k).alias("viewers_estimate"))
    )


# The per-partition summary below runs in Python workers; shipping this module's code by
# value lets executors run it without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Heavy hitters: a Misra-Gries summary with ``counters`` counters underestimates
# every count by at most n / (counters + 1), and summaries of partitions add up.


def _misra_gries(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    summary, rows = pd.Series(dtype="int64"), 0
    for batch in batches:
        rows += len(batch)
        counts = batch["movieId"].value_counts()
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > counters:
            # Subtract the (counters + 1)-th largest count from all and drop what is left at zero.
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame({"movieId": summary.index.astype("int64"), "count": summary.values.astype("int64")})
    # The row without a movie says how many rows the partition has.
    yield pd.DataFrame({"movieId": pd.array([None], dtype="Int64"), "count": [rows]})


def approx_top_movies(
    enriched: DataFrame, report_share: float = 0.0075, counters: int = 2000
) -> DataFrame:
    """Movies with an estimated share of plays of at least ``report_share``, with estimated counts.

    Each partition keeps a Misra-Gries summary of at most ``counters`` movies
    (bounded memory whatever the number of movies), the summaries are summed per
    movie, and a movie is reported when its estimate reaches ``report_share`` of
    all rows. With n rows an estimate is at most n / (counters + 1) below the true
    count: with the defaults every movie holding 1% of plays is reported, none
    under 0.5% is, and every estimate is within 0.05% of n. The summed summaries are staged, so the
    plays are read once for the estimates and n.
    """
    movies = enriched.select(F.col("movieId").cast("long")).where(F.col("movieId").isNotNull())
    summaries = movies.mapInPandas(lambda it: _misra_gries(it, counters), "movieId long, count long")
    estimates = staged(summaries.groupBy("movieId").agg(F.sum("count").alias("plays_estimate")), "movie-estimates")
    total_rows = estimates.where(F.col("movieId").isNull()).select("plays_estimate").scalar()
    return estimates.where(F.col("movieId").isNotNull() & (F.col("plays_estimate") >= total_rows * F.lit(report_share)))


# Reference SQL (DuckDB, over ``server_logs`` and ``movie_catalog``) stating what the exact queries return.

USER_WATCH_MINUTES_SQL = f"""WITH plays AS ({CLEAN_PLAYS_SQL})
SELECT userId, count(*) AS plays, CAST(sum(durationWatched) AS BIGINT) AS total_minutes,
  min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM plays GROUP BY userId"""

MOVIE_WATCH_MINUTES_SQL = f"""WITH enriched AS ({ENRICH_PLAYS_SQL})
SELECT movieId, count(*) AS plays, count(DISTINCT userId) AS viewers, CAST(sum(durationWatched) AS BIGINT) AS total_minutes
FROM enriched GROUP BY movieId"""

DAILY_WATCH_MINUTES_SQL = f"""WITH plays AS ({CLEAN_PLAYS_SQL})
SELECT substr(timestamp, 1, 10) AS play_date, count(*) AS plays, count(DISTINCT userId) AS viewers,
  CAST(sum(durationWatched) AS BIGINT) AS total_minutes
FROM plays GROUP BY 1"""
