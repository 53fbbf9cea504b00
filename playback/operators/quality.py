"""Data-quality reports over the raw logs, the plays and the file arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playback.functions.times import is_valid_play_time, play_start_seconds
from playback.operators.plays import CLEAN_PLAYS_SQL, PARSED_LINES_SQL, parse_log_lines

# A text literal: casting text to a zone-less timestamp never involves the session zone.
_EPOCH = "1970-01-01 00:00:00"


def epoch_seconds_of_wall_clock(ts_ntz: Column) -> Column:
    """Fractional seconds since 1970-01-01 of a zone-less timestamp read as UTC."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts_ntz)
    return micros / F.lit(1_000_000.0)


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """The first arrival of every log file: smallest ``delivered_at``, then smallest ``delivery_id``.

    ``min_by`` runs as a partial aggregate, so a file delivered many times costs
    one row per map task before the shuffle.
    """
    first = F.min_by(
        F.struct("delivery_id", "host", "delivered_at"), F.struct("delivered_at", "delivery_id")
    )
    return (
        deliveries.where(F.col("log_file").isNotNull())
        .groupBy("log_file")
        .agg(first.alias("f"))
        .select("log_file", "f.delivery_id", "f.host", F.col("f.delivered_at").alias("first_delivered_at"))
    )


def unparsable_play_times(plays: DataFrame) -> DataFrame:
    """Start-time texts of plays that are not a real ``yyyy-MM-dd HH:mm:ss`` time, with their play counts."""
    return (
        plays.where(~is_valid_play_time(F.col("timestamp")))
        .groupBy("timestamp")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def repeated_log_lines(lines: DataFrame) -> DataFrame:
    """Line texts present more than once, with copies, first line id and number of files."""
    return (
        lines.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.count_distinct("log_file").alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def host_log_quality(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per streaming server (the host of each file's first arrival): lines, plays, rejects, files.

    Lines are first reduced to one row per log file, so the join with the
    arrivals is between two per-file tables, never the full log.
    """
    parsed = parse_log_lines(lines, keep=("log_file",))
    per_file = parsed.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_play")).alias("play_lines")
    )
    hosts = first_deliveries(deliveries).select("log_file", "host")
    with_host = per_file.join(hosts, per_file["log_file"].eqNullSafe(hosts["log_file"]), "left").select(
        per_file["log_file"], "host", "lines", "play_lines"
    )
    return with_host.groupBy("host").agg(
        F.sum("lines").alias("lines"),
        F.sum("play_lines").alias("play_lines"),
        (F.sum("lines") - F.sum("play_lines")).alias("rejected_lines"),
        F.count("log_file").alias("files"),
    )


def late_plays(lines: DataFrame, deliveries: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Plays whose file first arrived more than ``min_hours`` after the play started."""
    parsed = parse_log_lines(lines, keep=("line_id", "log_file")).where(F.col("is_play"))
    starts = parsed.select(
        "line_id", "log_file", "timestamp", play_start_seconds(F.col("timestamp")).alias("start_seconds")
    ).where(F.col("start_seconds").isNotNull())
    first = first_deliveries(deliveries).select("log_file", "first_delivered_at")
    lateness = (epoch_seconds_of_wall_clock(F.col("first_delivered_at")) - F.col("start_seconds")) / F.lit(3600.0)
    return (
        starts.join(first, "log_file", "inner")
        .select("line_id", "log_file", "timestamp", "first_delivered_at", lateness.alias("lateness_hours"))
        .where(F.col("lateness_hours") > F.lit(min_hours))
    )


def redelivered_log_files(deliveries: DataFrame) -> DataFrame:
    """Files with two or more arrivals: how many, and the first and last arrival times."""
    return (
        deliveries.groupBy("log_file")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


# Reference SQL (DuckDB, over ``server_logs`` and ``log_deliveries``) stating what the queries above return.

_VALID_TIME = (
    "regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
)

_FIRST_DELIVERIES_SQL = """SELECT log_file, host, delivered_at AS first_delivered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY log_file ORDER BY delivered_at, delivery_id) AS r FROM log_deliveries
) WHERE r = 1"""

UNPARSABLE_PLAY_TIMES_SQL = f"""WITH plays AS ({CLEAN_PLAYS_SQL})
SELECT timestamp, count(*) AS plays FROM plays WHERE NOT coalesce({_VALID_TIME}, false) GROUP BY timestamp"""

REPEATED_LOG_LINES_SQL = """SELECT value, count(*) AS copies, min(line_id) AS first_line_id,
  count(DISTINCT log_file) AS files
FROM server_logs GROUP BY value HAVING count(*) >= 2"""

HOST_LOG_QUALITY_SQL = f"""WITH p AS ({PARSED_LINES_SQL}), f AS ({_FIRST_DELIVERIES_SQL}),
flagged AS (SELECT p.log_file, coalesce(info AND userId IS NOT NULL AND movieId IS NOT NULL
                                        AND durationWatched IS NOT NULL, false) AS is_play, f.host
            FROM p LEFT JOIN f ON p.log_file = f.log_file)
SELECT host, count(*) AS lines, count(*) FILTER (WHERE is_play) AS play_lines,
  count(*) FILTER (WHERE NOT is_play) AS rejected_lines, count(DISTINCT log_file) AS files
FROM flagged GROUP BY host"""

LATE_PLAYS_SQL = f"""WITH p AS ({PARSED_LINES_SQL}), f AS ({_FIRST_DELIVERIES_SQL}),
plays AS (SELECT line_id, log_file, timestamp,
                 CAST(epoch(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS start_seconds
          FROM p WHERE info AND userId IS NOT NULL AND movieId IS NOT NULL AND durationWatched IS NOT NULL
            AND {_VALID_TIME})
SELECT line_id, plays.log_file, timestamp, first_delivered_at,
  (epoch(first_delivered_at) - start_seconds) / 3600.0 AS lateness_hours
FROM plays JOIN f ON plays.log_file = f.log_file
WHERE (epoch(first_delivered_at) - start_seconds) / 3600.0 > 24"""

REDELIVERED_LOG_FILES_SQL = """SELECT log_file, count(*) AS deliveries, min(delivered_at) AS first_delivered_at,
  max(delivered_at) AS last_delivered_at
FROM log_deliveries GROUP BY log_file HAVING count(*) >= 2"""
