"""Bringing the warehouse and its genre ranking up to date when catalog records are corrected.

Beside its partitions, the warehouse keeps the movies that its rows were joined to and the minutes of each genre, both
in numbered versions. A correction compares the stored movies with the new catalog, reads the plays of changed movies only, and
rewrites only partitions that hold such plays or receive them. The ranking is not counted again: the minutes of changed movies
are taken from their former genres and given to the new ones.

The new version of the movies is written last and so commits the correction. One that was stopped earlier is repeated
from the same stored version, which gives the same rows and the same ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playback.functions.catalog import genre_tokens
from playback.operators.genres import DEFAULT_PLAY_YEAR, plays_started_in, sort_genres_by_minutes
from playback.plans.rewrites import beside_partitions, finish_interrupted_rewrites, of_partitions, replace_partitions
from playback.plans.warehouse import read_warehouse
from playback.plans.workspace import folders_in, path_exists, staged
from playback.schemas import ENRICHED_COLUMNS, PARTITION_COLUMNS

MOVIES_DIR = "_movies"
GENRES_DIR = "_genre_minutes"
_ATTRIBUTES = ("title", "genres", "year", "country")
_MOVIES = "id long, title string, genres string, year string, country string"
_GENRES = "genre string, total_minutes long, plays long"


def _version(warehouse_path: str, table: str, number: int) -> str:
    return beside_partitions(warehouse_path, f"{table}/version={number}")


def current_version(spark: SparkSession, warehouse_path: str) -> int:
    """Number of the newest complete version of the stored movies; -1 without any."""
    folders = folders_in(spark, beside_partitions(warehouse_path, MOVIES_DIR))
    return max([int(f.rsplit("=", 1)[1]) for f in folders if path_exists(spark, f"{f}/_SUCCESS")], default=-1)


def _genre_minutes(plays: DataFrame, genres: str = "genres", sign: int = 1) -> DataFrame:
    """``genre, total_minutes, plays`` for rows of ``minutes``, ``plays`` and comma-joined genres; negative to take away."""
    tokens = plays.select(F.explode(genre_tokens(F.col(genres))).alias("genre"), "minutes", "plays")
    return tokens.groupBy("genre").agg(*[(sign * F.sum(c)).alias(name) for c, name in (("minutes", "total_minutes"), ("plays", "plays"))])


def store_catalog(spark: SparkSession, warehouse_path: str, catalog: DataFrame, play_year: str = DEFAULT_PLAY_YEAR) -> None:
    """Store the movies (one record per id) that a freshly written warehouse was joined to, and its minutes per genre."""
    number = current_version(spark, warehouse_path) + 1
    counted = plays_started_in(read_warehouse(spark, warehouse_path), play_year).groupBy("genres").agg(
        F.sum("durationWatched").alias("minutes"), F.count(F.lit(1)).alias("plays")
    )
    _genre_minutes(counted).write.mode("overwrite").parquet(_version(warehouse_path, GENRES_DIR, number))
    catalog.select("id", *_ATTRIBUTES).write.mode("overwrite").parquet(_version(warehouse_path, MOVIES_DIR, number))


def stored_genre_ranking(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Genres by minutes watched, as the stored totals have them."""
    totals = spark.read.schema(_GENRES).parquet(_version(warehouse_path, GENRES_DIR, current_version(spark, warehouse_path)))
    return sort_genres_by_minutes(totals.select("genre", "total_minutes"))


def changed_movies(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored movies whose record differs in the new catalog: ``id``, the new attributes, and the former as ``old_...``."""
    former = stored.select(F.col("id").alias("old_id"), *[F.col(c).alias(f"old_{c}") for c in _ATTRIBUTES])
    same = F.lit(True)
    for c in _ATTRIBUTES:
        # The warehouse has no empty year or country, only null ones.
        stored_as = (lambda v: F.nullif(v, F.lit(""))) if c in PARTITION_COLUMNS else (lambda v: v)
        same &= stored_as(F.col(c)).eqNullSafe(stored_as(F.col(f"old_{c}")))
    return catalog.select("id", *_ATTRIBUTES).join(former, F.col("id") == F.col("old_id")).where(~same).drop("old_id")


def apply_catalog(spark: SparkSession, warehouse_path: str, catalog: DataFrame, play_year: str = DEFAULT_PLAY_YEAR) -> None:
    """Give the plays of changed movies their new title, genres, year and country, and move their minutes between genres.

    ``catalog`` has one record per id. Movies that it lacks keep their record, and new movies have no plays in the warehouse yet. With
    nothing changed, nothing is written.
    """
    finish_interrupted_rewrites(spark, warehouse_path)
    number = current_version(spark, warehouse_path)
    stored = spark.read.schema(_MOVIES).parquet(_version(warehouse_path, MOVIES_DIR, number))
    changed = staged(changed_movies(stored, catalog), "changed-movies")
    if changed.isEmpty():
        return
    # A repeated correction finds some plays where they belong already.
    places = changed.select("year", "country").unionByName(changed.select(F.col("old_year").alias("year"), F.col("old_country").alias("country")))
    rows = of_partitions(read_warehouse(spark, warehouse_path), places)
    in_year = F.col("timestamp").startswith(play_year)
    plays = staged(
        rows.groupBy("movieId", *PARTITION_COLUMNS)
        .agg(F.sum(F.when(in_year, F.col("durationWatched"))).alias("minutes"), F.count_if(in_year).alias("plays"))
        .withColumnRenamed("year", "now_year").withColumnRenamed("country", "now_country")
        .join(changed, F.col("movieId") == F.col("id")),
        "plays-of-changed-movies",
    )

    ranked = plays.where("plays > 0")
    totals = (
        spark.read.schema(_GENRES).parquet(_version(warehouse_path, GENRES_DIR, number))
        .unionByName(_genre_minutes(ranked, "old_genres", -1)).unionByName(_genre_minutes(ranked))
    )
    totals = totals.groupBy("genre").agg(F.sum("total_minutes").alias("total_minutes"), F.sum("plays").alias("plays")).where("plays > 0")
    totals.write.mode("overwrite").parquet(_version(warehouse_path, GENRES_DIR, number + 1))

    touched = plays.select("year", "country").unionByName(plays.select(F.col("now_year").alias("year"), F.col("now_country").alias("country"))).distinct()
    if not plays.isEmpty():
        new = changed.select("id", *[F.col(c).alias(f"new_{c}") for c in _ATTRIBUTES])
        corrected = of_partitions(read_warehouse(spark, warehouse_path), touched).join(new, F.col("movieId") == F.col("id"), "left")
        for c in _ATTRIBUTES:
            corrected = corrected.withColumn(c, F.when(F.col("id").isNotNull(), F.col(f"new_{c}")).otherwise(F.col(c)))
        replace_partitions(spark, corrected.select(*ENRICHED_COLUMNS), touched, warehouse_path)

    kept = stored.join(changed.select("id"), "id", "left_anti")
    movies = kept.unionByName(changed.select("id", *_ATTRIBUTES))
    movies.write.mode("overwrite").parquet(_version(warehouse_path, MOVIES_DIR, number + 1))
