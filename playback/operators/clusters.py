"""Audience segments: viewers grouped by the share of their minutes each genre gets.

Each viewer becomes a vector of genre shares, with every genre in one of a fixed number of hashed
slots, so the vectors keep their size however many genres there are. Spark ML's k-means groups them.
The profiles are checkpointed, since k-means reads them many times.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playback.operators.genres import user_genre_minutes
from playback.plans.workspace import shared_dir

GENRE_SLOTS = 64


def genre_share_profiles(enriched: DataFrame, slots: int = GENRE_SLOTS) -> DataFrame:
    """Per viewer with positive minutes: total minutes, the genre with most minutes (the first by name
    if tied), its share, and ``share_0`` ... with the shares of each slot's genres."""
    watched = user_genre_minutes(enriched).where(F.col("total_minutes") > 0)
    watched = watched.withColumn("slot", F.pmod(F.xxhash64("genre"), F.lit(slots)))
    in_slot = [F.sum(F.when(F.col("slot") == i, F.col("total_minutes")).otherwise(0)).alias(f"minutes_{i}") for i in range(slots)]
    first = F.min_by("genre", F.struct(-F.col("total_minutes"), F.col("genre"))).alias("top_genre")
    totals = watched.groupBy("userId").agg(F.sum("total_minutes").alias("total"), F.max("total_minutes").alias("most"), first, *in_slot)
    return totals.select(
        "userId",
        F.col("total").alias("total_minutes"),
        "top_genre",
        (F.col("most") / F.col("total")).alias("top_genre_share"),
        *[(F.col(f"minutes_{i}") / F.col("total")).alias(f"share_{i}") for i in range(slots)],
    )


def viewer_taste_clusters(enriched: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """``userId, cluster, total_minutes, top_genre, top_genre_share`` for every viewer with positive minutes."""
    shared_dir(enriched.sparkSession)
    profiles = genre_share_profiles(enriched)
    shares = [c for c in profiles.columns if c.startswith("share_")]
    features = VectorAssembler(inputCols=shares, outputCol="features").transform(profiles).drop(*shares).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select(
        "userId", F.col("cluster").cast("int").alias("cluster"), "total_minutes", "top_genre", "top_genre_share"
    )
