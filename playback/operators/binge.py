"""Binge watching: plays begun soon after the same user's previous play ended.

Per user, rows are ordered by start-time text, then movie id, then minutes. A
row's gap is (its start - end of the user's previous row) / 60 minutes and it
is a binge when ``min_gap < gap < max_gap`` (0 and 20 by default, both strict).
Only the previous row matters, even if an earlier play is still running.

Scale: one account can hold a large share of all plays, and a window
partitioned by user alone would put its whole history in one task. The gap is
therefore computed in two levels. Rows are windowed per (user, time bucket),
where the bucket is a prefix of the start-time text (the hour by default), so a
hot user is spread over thousands of tasks; every row but the first of its
bucket is then final. Only bucket edges (the first and last row of each bucket,
at most two rows per user-hour whatever the play volume) are windowed per user,
which gives each bucket's first row the last row of the user's previous bucket.
Because buckets are text prefixes, bucket order agrees with the row order for
any text, valid time or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playback.functions.catalog import genre_tokens
from playback.functions.times import gap_minutes, play_end_seconds, play_start_seconds
from playback.operators.enrich import ENRICH_PLAYS_SQL
from playback.operators.graph import connected_components

# Order of a user's rows; rows tied on all three have equal start and end.
PLAY_ORDER = ("timestamp", "movieId", "durationWatched")

# Start-time prefix that bounds one window partition: "yyyy-MM-dd HH" is one hour.
DEFAULT_BUCKET_CHARS = 13

DEFAULT_MIN_GAP_MINUTES = 0
DEFAULT_MAX_GAP_MINUTES = 20

GAP_COLUMNS = [
    "userId",
    "movieId",
    "timestamp",
    "durationWatched",
    "start_seconds",
    "end_seconds",
    "prev_end_seconds",
    "gap_minutes",
    "is_binge",
]


def flag_binge(gap: F.Column, min_gap: float = DEFAULT_MIN_GAP_MINUTES, max_gap: float = DEFAULT_MAX_GAP_MINUTES):
    """True when ``min_gap < gap < max_gap``; a NULL gap is not a binge."""
    return F.coalesce((gap > F.lit(min_gap)) & (gap < F.lit(max_gap)), F.lit(False))


def _within_buckets(
    enriched: DataFrame, tz: str, bucket_chars: int, keep: tuple[str, ...] = (), tiebreak: tuple[str, ...] = ()
) -> DataFrame:
    """Rows with start, end, bucket, position in the bucket (``seq``) and the row before them in it (``prev``)."""
    start = play_start_seconds(F.col("timestamp"), tz)
    plays = (
        enriched.select("userId", "movieId", "timestamp", "durationWatched", *keep)
        .withColumn("start_seconds", start)
        .withColumn("end_seconds", play_end_seconds(F.col("start_seconds"), F.col("durationWatched")))
        .withColumn("bucket", F.substring("timestamp", 1, bucket_chars))
        # What the next row needs to know about this one.
        .withColumn("ending", F.struct(F.col("end_seconds").alias("end_seconds"), F.col("movieId").alias("movieId")))
    )
    in_bucket = Window.partitionBy("userId", "bucket").orderBy(*PLAY_ORDER, *tiebreak)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        plays.withColumn("prev", F.lag("ending").over(in_bucket))
        .withColumn("seq", F.row_number().over(in_bucket))
        .withColumn("rows_in_bucket", F.count(F.lit(1)).over(whole_bucket))
    )


def play_gaps(
    enriched: DataFrame,
    tz: str = "UTC",
    min_gap_minutes: float = DEFAULT_MIN_GAP_MINUTES,
    max_gap_minutes: float = DEFAULT_MAX_GAP_MINUTES,
    bucket_chars: int = DEFAULT_BUCKET_CHARS,
    keep: tuple[str, ...] = (),
    internal: bool = False,
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """Every enriched row with its start, end, the previous row's end, the gap and the binge flag.

    ``keep`` carries extra input columns through. ``internal`` also returns the
    bucket, the row's position in it (``seq``) and ``prev_movie_id`` for the
    operators built on top of this one. ``tiebreak`` orders rows tied on the play
    order (copies of one play joined to repeated catalog ids) by further columns.
    """
    local = _within_buckets(enriched, tz, bucket_chars, keep, tiebreak)

    def finish(rows, prev_end, prev_movie):
        gap = gap_minutes(F.col("start_seconds"), prev_end)
        extra = [F.col("bucket"), F.col("seq"), prev_movie.alias("prev_movie_id")] if internal else []
        return rows.select(
            "userId", "movieId", "timestamp", "durationWatched", "start_seconds", "end_seconds",
            prev_end.alias("prev_end_seconds"),
            gap.alias("gap_minutes"),
            flag_binge(gap, min_gap_minutes, max_gap_minutes).alias("is_binge"),
            *keep,
            *extra,
        )

    # Rows after the first of their bucket already know their predecessor.
    inner = finish(local.where(F.col("seq") > 1), F.col("prev.end_seconds"), F.col("prev.movieId"))

    # The first row of a bucket follows the last row of the user's previous bucket. Only
    # bucket edges (first and last rows, at most two per bucket) are ordered per user.
    edges = local.where((F.col("seq") == 1) | (F.col("seq") == F.col("rows_in_bucket")))
    by_user = Window.partitionBy("userId").orderBy("bucket", "seq")
    edges = edges.withColumn("edge_prev", F.lag("ending").over(by_user)).where(F.col("seq") == 1)
    # ``prev`` is NULL on first rows; naming it keeps both branches on the same columns,
    # so Spark reuses one shuffle for both instead of recomputing the input.
    firsts = finish(
        edges,
        F.coalesce(F.col("prev.end_seconds"), F.col("edge_prev.end_seconds")),
        F.coalesce(F.col("prev.movieId"), F.col("edge_prev.movieId")),
    )
    return inner.unionByName(firsts)


def binge_plays(enriched: DataFrame, **gap_options) -> DataFrame:
    """Rows that count as binges, with the gap before them."""
    gaps = play_gaps(enriched, **gap_options)
    return gaps.where("is_binge").select("userId", "movieId", "timestamp", "durationWatched", "gap_minutes")


def count_binges_by_user(flagged: DataFrame) -> DataFrame:
    """Binge rows per user; users without any are absent."""
    return flagged.where("is_binge").groupBy("userId").agg(F.count(F.lit(1)).alias("binge_count"))


def sort_users_by_binges(binge_counts: DataFrame) -> DataFrame:
    """Users by binge count descending, ties by user id ascending."""
    return binge_counts.orderBy(F.desc("binge_count"), F.asc("userId"))


def _flagged_within_buckets(enriched: DataFrame, tz: str, min_gap: float, max_gap: float, bucket_chars: int) -> DataFrame:
    """Rows with ``inner_binge``: 1 for a binge after another row of its bucket, 0 for any other row."""
    gap = gap_minutes(F.col("start_seconds"), F.col("prev.end_seconds"))
    flag = flag_binge(gap, min_gap, max_gap).cast("long")
    return _within_buckets(enriched, tz, bucket_chars).select(
        "userId", "bucket", "seq", "start_seconds", "end_seconds", flag.alias("inner_binge")
    )


def _edges() -> list[F.Column]:
    """Start of a group's first row and end of its last one: all that its neighbours need to know."""
    return [F.min_by("start_seconds", "seq").alias("first_start"), F.max_by("end_seconds", "seq").alias("last_end")]


def _first_row_binge(min_gap: float, max_gap: float) -> F.Column:
    """Over one summary row per (user, bucket): 1 if the bucket's first row is a binge after the bucket before."""
    previous_end = F.lag("last_end").over(Window.partitionBy("userId").orderBy("bucket"))
    return flag_binge(gap_minutes(F.col("first_start"), previous_end), min_gap, max_gap).cast("long")


def top_binge_watchers(
    enriched: DataFrame,
    tz: str = "UTC",
    min_gap_minutes: float = DEFAULT_MIN_GAP_MINUTES,
    max_gap_minutes: float = DEFAULT_MAX_GAP_MINUTES,
    bucket_chars: int = DEFAULT_BUCKET_CHARS,
) -> DataFrame:
    """Users ranked by how many plays they began within the gap bounds after their previous play.

    Each (user, bucket) is reduced to one row where its plays lie, so a second shuffle only
    carries these summaries.
    """
    rows = _flagged_within_buckets(enriched, tz, min_gap_minutes, max_gap_minutes, bucket_chars)
    buckets = rows.groupBy("userId", "bucket").agg(F.sum("inner_binge").alias("inner_binges"), *_edges())
    counted = buckets.select("userId", (F.col("inner_binges") + _first_row_binge(min_gap_minutes, max_gap_minutes)).alias("binges"))
    return sort_users_by_binges(
        counted.groupBy("userId").agg(F.sum("binges").alias("binge_count")).where(F.col("binge_count") > 0)
    )


def monthly_binge_counts(enriched: DataFrame, **gap_options) -> DataFrame:
    """Binge rows per (user, play month); gaps span the whole history, not one month."""
    return (
        binge_plays(enriched, **gap_options)
        .groupBy("userId", F.substring("timestamp", 1, 7).alias("play_month"))
        .agg(F.count(F.lit(1)).alias("binge_count"))
    )


def longest_binge_streak(
    enriched: DataFrame,
    tz: str = "UTC",
    min_gap_minutes: float = DEFAULT_MIN_GAP_MINUTES,
    max_gap_minutes: float = DEFAULT_MAX_GAP_MINUTES,
    bucket_chars: int = DEFAULT_BUCKET_CHARS,
) -> DataFrame:
    """Per user with a binge: the number of maximal runs of consecutive binge rows and the longest run.

    Every (user, bucket) becomes one row: the binges that may continue the run of the bucket before
    (``head``), those that the next bucket may continue (``tail``), and the runs in between. Runs are
    then joined along these summaries, so no user's history is ever ordered in a single task.
    """
    rows = _flagged_within_buckets(enriched, tz, min_gap_minutes, max_gap_minutes, bucket_chars)
    so_far = Window.partitionBy("userId", "bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    # The first row of a bucket breaks nothing here: the bucket before decides about it.
    breaks = ((F.col("seq") > 1) & (F.col("inner_binge") == 0)).cast("long")
    runs = (
        rows.withColumn("run", F.sum(breaks).over(so_far))
        .groupBy("userId", "bucket", "run")
        .agg(F.sum("inner_binge").alias("length"), F.min("seq").alias("seq"), *_edges())
    )
    later = (F.col("run") > 0) & (F.col("length") > 0)
    buckets = runs.groupBy("userId", "bucket").agg(
        F.max("run").alias("breaks"),
        F.min_by("length", "run").alias("head"),
        F.max_by("length", "run").alias("tail"),
        F.count_if(later).alias("later_runs"),
        F.coalesce(F.max(F.when(later, F.col("length"))), F.lit(0)).alias("longest_later"),
        F.min_by("first_start", "run").alias("first_start"),
        F.max_by("last_end", "run").alias("last_end"),
    )
    upto = Window.partitionBy("userId").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    split = (F.col("breaks") > 0).cast("long")
    chained = (
        buckets.withColumn("first", _first_row_binge(min_gap_minutes, max_gap_minutes))
        .withColumn("chain", F.sum(F.lit(1) - F.col("first") + split).over(upto))
        # A tail run is counted where its chain is; the other later runs end inside the bucket.
        .withColumn("closed_runs", F.col("later_runs") - (split * (F.col("tail") > 0).cast("long")))
    )
    head = F.struct(
        (F.col("chain") - split).alias("chain"), (F.col("first") + F.col("head")).alias("length"),
        F.col("closed_runs").alias("closed_runs"), F.col("longest_later").alias("longest_closed"),
    )
    tail = F.struct(
        F.col("chain").alias("chain"), F.col("tail").alias("length"),
        F.lit(0).cast("long").alias("closed_runs"), F.lit(0).cast("long").alias("longest_closed"),
    )
    pieces = chained.select("userId", F.inline(F.when(split > 0, F.array(head, tail)).otherwise(F.array(head))))
    streaks = pieces.groupBy("userId", "chain").agg(
        F.sum("length").alias("length"), F.sum("closed_runs").alias("closed_runs"), F.max("longest_closed").alias("longest_closed")
    )
    return (
        streaks.groupBy("userId")
        .agg(
            (F.count_if(F.col("length") > 0) + F.sum("closed_runs")).alias("streaks"),
            F.greatest(F.max("length"), F.max("longest_closed")).alias("longest_streak"),
        )
        .where(F.col("longest_streak") > 0)
    )


def binge_movie_pairs(enriched: DataFrame, **gap_options) -> DataFrame:
    """Binge transitions from the previous row's movie to the row's movie, with distinct viewers."""
    gaps = play_gaps(enriched, internal=True, **gap_options)
    return (
        gaps.where("is_binge")
        .groupBy(F.col("prev_movie_id"), F.col("movieId").alias("movie_id"))
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("userId").alias("viewers"))
    )


def genre_binge_counts(enriched: DataFrame, **gap_options) -> DataFrame:
    """Per genre of the binged movie: binge row-token pairs and distinct binge users."""
    # Copies of one play differ only in catalog fields; ordering them by genres decides
    # deterministically which copy follows the previous play.
    gaps = play_gaps(enriched, keep=("genres",), tiebreak=("genres",), **gap_options)
    return (
        gaps.where("is_binge")
        .select("userId", F.explode(genre_tokens(F.col("genres"))).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("binge_plays"), F.count_distinct("userId").alias("binge_users"))
    )


def binge_threshold_sweep(
    enriched: DataFrame, max_gaps: tuple[int, ...] = (10, 20, 30, 60), tz: str = "UTC", bucket_chars: int = DEFAULT_BUCKET_CHARS
) -> DataFrame:
    """Binge rows and binge users for several upper gap bounds, from gaps computed once."""
    gaps = play_gaps(enriched, tz=tz, bucket_chars=bucket_chars)
    bounds = F.array(*[F.lit(int(b)) for b in max_gaps])
    candidates = gaps.where(F.col("gap_minutes") > 0).select(
        "userId", "gap_minutes", F.explode(bounds).alias("max_gap_minutes")
    )
    counts = (
        candidates.where(F.col("gap_minutes") < F.col("max_gap_minutes"))
        .groupBy("max_gap_minutes")
        .agg(F.count(F.lit(1)).alias("binge_plays"), F.count_distinct("userId").alias("binge_users"))
    )
    # Every bound gets a row, also one that no gap falls under.
    all_bounds = enriched.sparkSession.createDataFrame([(int(b),) for b in max_gaps], "max_gap_minutes int")
    return all_bounds.join(counts, "max_gap_minutes", "left").select(
        F.col("max_gap_minutes").cast("int"),
        F.coalesce("binge_plays", F.lit(0)).alias("binge_plays"),
        F.coalesce("binge_users", F.lit(0)).alias("binge_users"),
    )


# Reference SQL (DuckDB, over ``server_logs`` and ``movie_catalog``) stating what the queries above return.
# It orders each user's whole history in one window, which is fine for checking small tables.

_PLAY_GAPS_ROWS_SQL = r"""
timed AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN CAST(epoch(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS start_seconds
  FROM enriched
), ended AS (
  SELECT *, CASE WHEN start_seconds::HUGEINT + 60::HUGEINT * durationWatched::HUGEINT
                      BETWEEN -9223372036854775808 AND 9223372036854775807
                 THEN CAST(start_seconds::HUGEINT + 60::HUGEINT * durationWatched::HUGEINT AS BIGINT) END AS end_seconds
  FROM timed
), lagged AS (
  SELECT *, lag(end_seconds) OVER w AS prev_end_seconds, lag(movieId) OVER w AS prev_movie_id,
         row_number() OVER w AS seq
  FROM ended WINDOW w AS (PARTITION BY userId ORDER BY timestamp, movieId, durationWatched{tiebreak})
), gaps AS (
  SELECT *, coalesce(gap_minutes > 0 AND gap_minutes < 20, false) AS is_binge FROM (
    SELECT *, CASE WHEN start_seconds::HUGEINT - prev_end_seconds::HUGEINT BETWEEN -9223372036854775808 AND 9223372036854775807
                   THEN CAST(start_seconds - prev_end_seconds::HUGEINT AS DOUBLE) / 60.0::DOUBLE END AS gap_minutes
    FROM lagged)
)
"""


PLAY_GAPS_ROWS_SQL = _PLAY_GAPS_ROWS_SQL.replace("{tiebreak}", "")


def _over_gaps(body: str, tiebreak: str = "") -> str:
    rows = _PLAY_GAPS_ROWS_SQL.replace("{tiebreak}", tiebreak)
    return f"WITH enriched AS ({ENRICH_PLAYS_SQL}), {rows} {body}"


PLAY_GAPS_SQL = _over_gaps(
    "SELECT userId, movieId, timestamp, durationWatched, start_seconds, end_seconds, prev_end_seconds, "
    "gap_minutes, is_binge FROM gaps"
)

BINGE_PLAYS_SQL = _over_gaps(
    "SELECT userId, movieId, timestamp, durationWatched, gap_minutes FROM gaps WHERE is_binge"
)

TOP_BINGE_WATCHERS_SQL = _over_gaps(
    "SELECT userId, count(*) AS binge_count FROM gaps WHERE is_binge GROUP BY userId "
    "ORDER BY binge_count DESC, userId"
)

TOP10_BINGE_WATCHERS_SQL = TOP_BINGE_WATCHERS_SQL + " LIMIT 10"

MONTHLY_BINGE_COUNTS_SQL = _over_gaps(
    "SELECT userId, substr(timestamp, 1, 7) AS play_month, count(*) AS binge_count FROM gaps WHERE is_binge "
    "GROUP BY 1, 2"
)

LONGEST_BINGE_STREAK_SQL = f"""WITH enriched AS ({ENRICH_PLAYS_SQL}), {PLAY_GAPS_ROWS_SQL},
runs AS (
  SELECT userId, is_binge,
         sum(CASE WHEN is_binge THEN 0 ELSE 1 END) OVER (PARTITION BY userId ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run
  FROM gaps
), lengths AS (SELECT userId, run, count(*) AS length FROM runs WHERE is_binge GROUP BY 1, 2)
SELECT userId, count(*) AS streaks, max(length) AS longest_streak FROM lengths GROUP BY userId"""

BINGE_MOVIE_PAIRS_SQL = _over_gaps(
    "SELECT prev_movie_id, movieId AS movie_id, count(*) AS transitions, count(DISTINCT userId) AS viewers "
    "FROM gaps WHERE is_binge GROUP BY 1, 2"
)

GENRE_BINGE_COUNTS_SQL = _over_gaps(
    "SELECT genre, count(*) AS binge_plays, count(DISTINCT userId) AS binge_users FROM "
    "(SELECT userId, unnest(string_split(genres, ',')) AS genre FROM gaps WHERE is_binge) GROUP BY genre",
    tiebreak=", genres",
)

BINGE_THRESHOLD_SWEEP_SQL = _over_gaps(
    "SELECT CAST(b.max_gap_minutes AS INTEGER) AS max_gap_minutes, count(g.userId) AS binge_plays, "
    "count(DISTINCT g.userId) AS binge_users "
    "FROM (VALUES (10), (20), (30), (60)) b(max_gap_minutes) "
    "LEFT JOIN gaps g ON g.gap_minutes > 0 AND g.gap_minutes < b.max_gap_minutes GROUP BY 1"
)


def co_watch_movie_components(enriched: DataFrame, **gap_options) -> DataFrame:
    """Movies linked by binge transitions: ``movieId, component_id, component_size``."""
    pairs = binge_movie_pairs(enriched, **gap_options)
    components = connected_components(pairs, "prev_movie_id", "movie_id")
    return components.select(F.col("node").alias("movieId"), "component_id", "component_size")
