"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the ``server_logs``,
``movie_catalog`` and ``log_deliveries`` Parquet tables, wires the sources to
the operators with default parameters and returns the result lazily. Only the
jobs that write a warehouse run actions themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playback.operators import (
    arrivals,
    audience,
    binge,
    catalog,
    clusters,
    cube,
    duplicates,
    enrich,
    genres,
    movie_graph,
    overlaps,
    plays,
    quality,
    recommend,
    sequences,
    watch,
)
from playback.operators.ranking import top_k
from playback.plans import incremental, pipeline
from playback.plans.warehouse import read_warehouse, rewrite_release_year, write_partitioned_parquet
from playback.plans.workspace import new_work_dir, staged
from playback.sources.tables import (
    CATALOG_TABLE,
    DELIVERY_TABLE,
    LOG_TABLE,
    read_catalog_lines,
    read_deliveries,
    read_log_lines,
    table_path,
)


def input_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_lines(spark, table_path(tables_dir, LOG_TABLE))


def input_catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog_lines(spark, table_path(tables_dir, CATALOG_TABLE))


def input_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_deliveries(spark, table_path(tables_dir, DELIVERY_TABLE))


def clean_play_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays.clean_plays(input_log_lines(spark, tables_dir))


def clean_catalog_rows(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return catalog.clean_catalog(input_catalog_lines(spark, tables_dir), strict=strict)


def enriched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_plays(clean_play_rows(spark, tables_dir), clean_catalog_rows(spark, tables_dir))


# Parsing and joining.


def clean_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed plays of the log lines."""
    return clean_play_rows(spark, tables_dir)


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog rows of the catalog CSV text."""
    return clean_catalog_rows(spark, tables_dir)


def clean_catalog_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog rows, records without exactly six fields dropped too."""
    return clean_catalog_rows(spark, tables_dir, strict=True)


def enrich_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays with their movie's title, genres, release year and country."""
    return enriched_rows(spark, tables_dir)


# Rankings.


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres ranked by minutes watched in plays started in 2026."""
    return genres.top_genres(enriched_rows(spark, tables_dir))


def top_genres_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres ranked by minutes watched over all play years."""
    return genres.top_genres(enriched_rows(spark, tables_dir), year=None)


def top10_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten genres with most minutes watched in 2026."""
    return top_k(genres.top_genres(enriched_rows(spark, tables_dir)), 10)


def top_binge_watchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users ranked by binge plays over all years."""
    return binge.top_binge_watchers(enriched_rows(spark, tables_dir))


def top10_binge_watchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with most binge plays."""
    return top_k(binge.top_binge_watchers(enriched_rows(spark, tables_dir)), 10)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every stage of the batch run."""
    return pipeline.pipeline_stage_counts(spark, tables_dir)


# Genre breakdowns.


def genre_minutes_by_play_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per genre for each play year."""
    return genres.genre_minutes_by_play_year(enriched_rows(spark, tables_dir))


def monthly_genre_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and minutes per genre and play month."""
    return genres.monthly_genre_minutes(enriched_rows(spark, tables_dir))


def genre_minutes_by_release_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per genre and movie country in 2026."""
    return genres.genre_minutes_by_release_country(enriched_rows(spark, tables_dir))


def top_genre_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading genre of each movie country in 2026."""
    return genres.top_genre_per_country(enriched_rows(spark, tables_dir))


def genre_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewers per genre in 2026."""
    return genres.genre_viewers(enriched_rows(spark, tables_dir))


def user_genre_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and minutes per user and genre over all years."""
    return genres.user_genre_minutes(enriched_rows(spark, tables_dir))


def approx_genre_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers per genre in 2026."""
    return genres.approx_genre_viewers(enriched_rows(spark, tables_dir))


def approx_duration_quantiles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of minutes per play, per genre in 2026."""
    return genres.approx_duration_quantiles_by_genre(enriched_rows(spark, tables_dir))


# Binge watching.


def play_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched play with its gap to the user's previous play."""
    return binge.play_gaps(enriched_rows(spark, tables_dir))


def binge_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched play that counts as a binge."""
    return binge.binge_plays(enriched_rows(spark, tables_dir))


def monthly_binge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binge plays per user and play month."""
    return binge.monthly_binge_counts(enriched_rows(spark, tables_dir))


def longest_binge_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the number of binge runs and the longest one."""
    return binge.longest_binge_streak(enriched_rows(spark, tables_dir))


def binge_movie_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of binge transitions from one movie to the next."""
    return binge.binge_movie_pairs(enriched_rows(spark, tables_dir))


def genre_binge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binge plays and binge users per genre."""
    return binge.genre_binge_counts(enriched_rows(spark, tables_dir))


def binge_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binge plays and users for gap bounds of 10, 20, 30 and 60 minutes."""
    return binge.binge_threshold_sweep(enriched_rows(spark, tables_dir))


# Watch time.


def user_watch_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: plays, minutes and first and last start over all clean plays."""
    return watch.user_watch_minutes(clean_play_rows(spark, tables_dir))


def movie_watch_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog movie: plays, viewers and minutes."""
    return watch.movie_watch_minutes(enriched_rows(spark, tables_dir))


def daily_watch_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per play date: plays, viewers and minutes."""
    return watch.daily_watch_minutes(clean_play_rows(spark, tables_dir))


def approx_daily_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers per play date."""
    return watch.approx_daily_viewers(clean_play_rows(spark, tables_dir))


def approx_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most played movies with approximate play counts."""
    return watch.approx_top_movies(enriched_rows(spark, tables_dir))


# Audience.


def viewing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each viewer's sessions, separated by pauses of 20 minutes or more."""
    return audience.viewing_sessions(clean_play_rows(spark, tables_dir))


def peak_concurrent_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most plays running at once on each date, and when."""
    return audience.peak_concurrent_streams(clean_play_rows(spark, tables_dir))


def viewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many viewers of each starting month still watch in later months."""
    return audience.viewer_retention(clean_play_rows(spark, tables_dir))


# Data quality.


def duplicate_catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ids held by more than one catalog row."""
    return catalog.duplicate_catalog_ids(clean_catalog_rows(spark, tables_dir))


def unmatched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids watched but absent from the catalog."""
    return enrich.unmatched_plays(clean_play_rows(spark, tables_dir), clean_catalog_rows(spark, tables_dir))


def warehouse_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows per release-year and country partition."""
    return enrich.warehouse_partition_counts(enriched_rows(spark, tables_dir))


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that yield no play, with the reason."""
    return plays.rejected_log_lines(input_log_lines(spark, tables_dir))


def rejected_catalog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines that yield no catalog row, with the reason and field count."""
    return catalog.rejected_catalog_records(input_catalog_lines(spark, tables_dir))


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per log level and how many became plays."""
    return plays.log_level_counts(input_log_lines(spark, tables_dir))


def catalog_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of catalog quality."""
    return catalog.catalog_field_quality(input_catalog_lines(spark, tables_dir))


def unparsable_play_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-time texts of clean plays that are not valid times."""
    return quality.unparsable_play_times(clean_play_rows(spark, tables_dir))


def repeated_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log line texts that occur more than once."""
    return quality.repeated_log_lines(input_log_lines(spark, tables_dir))


def host_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per streaming server: lines, plays, rejected lines and files."""
    return quality.host_log_quality(input_log_lines(spark, tables_dir), input_deliveries(spark, tables_dir))


def late_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays whose log file first arrived more than a day after the play started."""
    return quality.late_plays(input_log_lines(spark, tables_dir), input_deliveries(spark, tables_dir))


def redelivered_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files that arrived more than once."""
    return quality.redelivered_log_files(input_deliveries(spark, tables_dir))


def play_load_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from each play to the next log file that its server delivered."""
    return arrivals.play_load_delay(input_log_lines(spark, tables_dir), input_deliveries(spark, tables_dir))


# Audience.


def shared_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts on which different movies play at the same time."""
    return overlaps.shared_accounts(clean_play_rows(spark, tables_dir))


def audience_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and viewers by genre, country and play year, with every subtotal."""
    return cube.audience_cube(enriched_rows(spark, tables_dir))


def viewer_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of viewers still active a number of days after their first play."""
    return audience.viewer_survival(clean_play_rows(spark, tables_dir))


def frequent_watch_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres that are commonly watched in a certain order within one session."""
    return sequences.frequent_watch_sequences(clean_play_rows(spark, tables_dir), clean_catalog_rows(spark, tables_dir))


def catalog_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies listed under several ids with slightly different titles."""
    return duplicates.catalog_duplicates(clean_catalog_rows(spark, tables_dir))


# Warehouse.


def playback_warehouse_run(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The whole batch run; returns the warehouse it wrote, read back."""
    output_path = output_path or new_work_dir(spark, "warehouse")
    pipeline.run_pipeline(spark, enriched_rows(spark, tables_dir), output_path)
    return read_warehouse(spark, output_path)


def deduplicated_warehouse_run(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Replaces the warehouse with each distinct play once, joined to its movie's newest record; returns it read back."""
    output_path = output_path or new_work_dir(spark, "warehouse")
    movies = catalog.newest_catalog(input_catalog_lines(spark, tables_dir))
    write_partitioned_parquet(enrich.enrich_plays(clean_play_rows(spark, tables_dir).distinct(), movies), output_path)
    return read_warehouse(spark, output_path)


def read_warehouse_pruned(
    spark: SparkSession, tables_dir: str, year: str | None = "2024", country: str | None = "US"
) -> DataFrame:
    """Writes a fresh warehouse, then reads one release year and country back."""
    output_path = new_work_dir(spark, "warehouse")
    write_partitioned_parquet(enriched_rows(spark, tables_dir), output_path)
    return read_warehouse(spark, output_path, year=year, country=country)


def incremental_warehouse_load(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Loads every delivered log file that the warehouse lacks, each once; returns the warehouse read back."""
    output_path = output_path or new_work_dir(spark, "incremental-warehouse")
    incremental.load_arrived_files(
        spark, input_log_lines(spark, tables_dir), input_deliveries(spark, tables_dir), clean_catalog_rows(spark, tables_dir),
        output_path,
    )
    return read_warehouse(spark, output_path)


def rewrite_warehouse_partitions(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    year: str = "2025",
    first_arrival_before: str = "2026-01-01 00:00:00",
) -> DataFrame:
    """Writes the warehouse of files that arrived before a cut-off, then reprocesses one release year."""
    output_path = output_path or new_work_dir(spark, "warehouse")
    arrived = quality.first_deliveries(input_deliveries(spark, tables_dir)).where(
        F.col("first_delivered_at") < F.lit(first_arrival_before).cast("timestamp_ntz")
    )
    early_lines = input_log_lines(spark, tables_dir).join(arrived.select("log_file"), "log_file", "left_semi")
    start = enrich.enrich_plays(plays.clean_plays(early_lines), clean_catalog_rows(spark, tables_dir))
    write_partitioned_parquet(start, output_path)
    return rewrite_release_year(spark, output_path, enriched_rows(spark, tables_dir), year=year)


# Graphs and segments.


def co_watch_movie_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of movies linked by binge transitions."""
    return binge.co_watch_movie_components(enriched_rows(spark, tables_dir))


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every movie, the ten movies whose viewers are most like its own."""
    return movie_graph.similar_movies(enriched_rows(spark, tables_dir))


def movie_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly binge viewing leads to each movie."""
    return movie_graph.movie_rank(binge.binge_movie_pairs(enriched_rows(spark, tables_dir)))


def viewer_taste_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers grouped by the share of minutes they give each genre."""
    return clusters.viewer_taste_clusters(enriched_rows(spark, tables_dir))


def movie_recommendations(spark: SparkSession, tables_dir: str, learn_before: str = "2026-03-01") -> DataFrame:
    """Ten new movies for every viewer, learned from plays before a date.

    Shows how many of them the viewers watched afterwards, next to the same number for the most popular new movies.
    """
    enriched = enriched_rows(spark, tables_dir)
    watched = recommend.watched_movies(enriched.where(F.col("timestamp") < learn_before))
    lists = staged(recommend.recommend_movies(watched), "recommendations")
    later = staged(enriched.where(F.col("timestamp") >= learn_before).select("userId", "movieId").distinct(), "later-plays")
    hits = recommend.recommendation_hits(lists, later)
    popular = recommend.recommendation_hits(recommend.new_popular_movies(watched, considered=10), later)
    print(f"recommended movies watched later: {hits}; most popular movies watched later: {popular}")
    return lists
