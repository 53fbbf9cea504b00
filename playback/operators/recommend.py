"""Movies a viewer has not watched yet, ranked by how popular they are among viewers of similar taste.

A movie's score depends on the viewer's favourite genre only: how many viewers with the same favourite watched it. So
the movies that they watched are ranked once for each favourite genre. All others follow the general popularity, of which one list
serves everybody. A viewer who knows m movies needs at most the first m + n places of a list to be left with n new
ones, so the work grows with the plays, and not with viewers or genres times movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playback.functions.catalog import genre_tokens
from playback.plans.workspace import staged


def watched_movies(enriched: DataFrame) -> DataFrame:
    """One row per (user, movie) with the movie's genres, staged because several steps read it."""
    return staged(enriched.groupBy("userId", "movieId").agg(F.max("genres").alias("genres")), "watched-movies")


def favourite_genres(watched: DataFrame) -> DataFrame:
    """Per viewer, the genre of most movies they watched, the first by name if tied."""
    counts = watched.select("userId", F.explode(genre_tokens(F.col("genres"))).alias("genre")).groupBy("userId", "genre").count()
    first = F.min_by("genre", F.struct(-F.col("count"), F.col("genre")))
    return counts.groupBy("userId").agg(first.alias("favourite"))


def first_new_movies(viewers: DataFrame, watched: DataFrame, ranked: DataFrame, wanted: int, lists: list[str]) -> DataFrame:
    """Per viewer, the first ``wanted`` movies of ``ranked`` that are new to them, with their ``place`` from 1 on.

    ``ranked`` has each movie's ``position``; the columns ``lists`` of it and of ``viewers`` tell which list is whose.
    """
    reach = watched.groupBy("userId").agg((F.count(F.lit(1)) + wanted).cast("int").alias("reach"))
    positions = viewers.join(reach, "userId").select("userId", *lists, F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("position"))
    unseen = positions.join(ranked, [*lists, "position"]).join(watched.select("userId", "movieId"), ["userId", "movieId"], "left_anti")
    place = F.row_number().over(Window.partitionBy("userId").orderBy("position"))
    return unseen.withColumn("place", place).where(F.col("place") <= wanted)


def movie_viewers(watched: DataFrame) -> DataFrame:
    """``movieId, viewers`` of every watched movie."""
    return watched.groupBy("movieId").agg(F.count(F.lit(1)).alias("viewers"))


def new_popular_movies(watched: DataFrame, considered: int) -> DataFrame:
    """Per viewer, the ``considered`` movies with most viewers that are new to them: ``userId, movieId, viewers, place``.

    ``place`` is 1 for the most popular one. Only the list of movies, one row for each, is ordered as a whole.
    """
    popular = movie_viewers(watched).withColumn("position", F.row_number().over(Window.orderBy(F.desc("viewers"), "movieId")))
    return first_new_movies(watched.select("userId").distinct(), watched, popular, considered, []).select("userId", "movieId", "viewers", "place")


def recommend_movies(watched: DataFrame, per_viewer: int = 10, prior: int = 20) -> DataFrame:
    """``userId, rank, movieId, score`` with ``per_viewer`` new movies for every viewer, fewer if no more exist.

    The score is the share of viewers with the same favourite genre who watched the movie, drawn towards its
    share among all viewers as if ``prior`` more viewers had that taste. Ties go to the smaller movie id.
    """
    favourites = favourite_genres(watched)
    group_sizes = favourites.groupBy("favourite").agg(F.count(F.lit(1)).alias("group_size"))
    everyone = favourites.agg(F.count(F.lit(1))).scalar()

    def score(like_minded: F.Column) -> F.Column:
        return ((like_minded + prior * F.col("viewers") / everyone) / (F.col("group_size") + prior)).alias("score")

    like_minded = watched.join(favourites, "userId").groupBy("favourite", "movieId").agg(F.count(F.lit(1)).alias("like_minded"))
    ranked = (
        like_minded.join(movie_viewers(watched), "movieId")
        .join(group_sizes, "favourite")
        .select("favourite", "movieId", score(F.col("like_minded")))
        .withColumn("position", F.row_number().over(Window.partitionBy("favourite").orderBy(F.desc("score"), "movieId")))
    )
    by_taste = first_new_movies(favourites, watched, ranked, per_viewer, ["favourite"]).select("userId", "movieId", "score")
    # Here a movie counts as if no like-minded viewer had watched it. Where some have, its score above is higher and holds; if it
    # isn't among the first ones there, that many better movies push it off the list here as well.
    popular = new_popular_movies(watched, per_viewer).join(favourites, "userId").join(group_sizes, "favourite")
    found = by_taste.unionByName(popular.select("userId", "movieId", score(F.lit(0))))
    best = found.groupBy("userId", "movieId").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("userId").orderBy(F.desc("score"), "movieId"))
    return best.withColumn("rank", rank).where(F.col("rank") <= per_viewer).select("userId", "rank", "movieId", "score")


def recommendation_hits(lists: DataFrame, later: DataFrame) -> int:
    """How many recommended (user, movie) pairs occur among the ``later`` plays."""
    return lists.select("userId", "movieId").join(later.select("userId", "movieId"), ["userId", "movieId"], "left_semi").count()
