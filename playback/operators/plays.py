"""From raw log lines to typed plays, and the quarantine of lines that are not plays.

All of it is one narrow pass over the lines: a pushed-down level filter and one
projection of built-in expressions, so the scan reads only the ``value`` column
(plus ids where a job reports them) and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playback.functions.logs import is_play_level, log_level, play_columns, rejection_reason

PLAY_COLUMNS = ["timestamp", "userId", "movieId", "durationWatched"]


def parse_log_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "log_file", "value")) -> DataFrame:
    """Every line with its play columns (NULL where unreadable) and ``is_play``.

    ``is_play`` is true exactly for the lines ``clean_plays`` keeps.
    """
    value = F.col("value")
    cols = play_columns(value)
    numbers_present = (
        cols["userId"].isNotNull() & cols["movieId"].isNotNull() & cols["durationWatched"].isNotNull()
    )
    return lines.select(
        *keep,
        *[c.alias(name) for name, c in cols.items()],
        (is_play_level(value) & numbers_present).alias("is_play"),
    )


def parsed_plays(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The play columns of every ``[INFO]`` line, NULL where a number is unreadable.

    The parse is wrapped in a one-row generator so that Spark evaluates it once per
    line: a filter on plain projected columns would be pushed below the projection
    and re-run every regular expression. ``keep`` carries line columns along.
    """
    cols = play_columns(F.col("value"))
    parsed = F.struct(*[F.col(k) for k in keep], *[c.alias(name) for name, c in cols.items()])
    return lines.where(is_play_level(F.col("value"))).select(F.inline(F.array(parsed)))


def clean_plays(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed plays ``timestamp, userId, movieId, durationWatched`` of ``[INFO]`` lines.

    A line is kept when it starts with exactly ``[INFO]`` and its user, movie and
    duration all read as whole numbers; anything else is dropped, never raised.
    Repeated lines and negative numbers are kept. ``keep`` names line columns
    (such as ``log_file``) to carry in front of the play columns.
    """
    return parsed_plays(lines, keep).where(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("durationWatched").isNotNull()
    )


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no play, with the first failed check as ``reason``.

    Checks run in order: ``level`` (not exactly ``[INFO]``), ``user``, ``movie``,
    ``duration``. Every line is either a play or here, never both.
    """
    reason = rejection_reason(F.col("value"))
    return lines.select("line_id", "log_file", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Lines per log level (``[INFO]``, ``[WARN]``, ``[info]``…, NULL for none) and how many became plays."""
    parsed = parse_log_lines(lines, keep=("value",))
    return parsed.groupBy(log_level(F.col("value")).alias("level")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_play")).alias("play_lines"),
    )


# Reference SQL (DuckDB, over the table ``server_logs``) stating what the queries above return.

CLEAN_PLAYS_SQL = r"""
WITH info AS (
  SELECT value, string_split(value, '|') AS f FROM server_logs WHERE starts_with(value, '[INFO]')
), tokens AS (
  SELECT substr(value, 8, 19) AS timestamp,
         string_split(f[2], ':')[2] AS u, string_split(f[3], '_')[2] AS m, string_split(f[4], ':')[2] AS d
  FROM info
), typed AS (
  SELECT timestamp,
    TRY_CAST(NULLIF(regexp_extract(u, '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\r\n]*$', 1), '') AS BIGINT) AS userId,
    TRY_CAST(NULLIF(regexp_extract(m, '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\r\n]*$', 1), '') AS BIGINT) AS movieId,
    TRY_CAST(NULLIF(regexp_extract(d, '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\r\n]*$', 1), '') AS BIGINT) AS durationWatched
  FROM tokens
)
SELECT timestamp, userId, movieId, durationWatched FROM typed
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND durationWatched IS NOT NULL
"""

# Every line with its play columns and whether it is a play.
PARSED_LINES_SQL = r"""
SELECT line_id, log_file, value,
  starts_with(value, '[INFO]') AS info,
  TRY_CAST(NULLIF(regexp_extract(string_split(string_split(value, '|')[2], ':')[2], '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\r\n]*$', 1), '') AS BIGINT) AS userId,
  TRY_CAST(NULLIF(regexp_extract(string_split(string_split(value, '|')[3], '_')[2], '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\r\n]*$', 1), '') AS BIGINT) AS movieId,
  TRY_CAST(NULLIF(regexp_extract(string_split(string_split(value, '|')[4], ':')[2], '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\r\n]*$', 1), '') AS BIGINT) AS durationWatched,
  substr(value, 8, 19) AS timestamp
FROM server_logs
"""

REJECTED_LOG_LINES_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT line_id, log_file, value,
  CASE WHEN NOT coalesce(info, false) THEN 'level' WHEN userId IS NULL THEN 'user'
       WHEN movieId IS NULL THEN 'movie' WHEN durationWatched IS NULL THEN 'duration' END AS reason
FROM p
WHERE NOT coalesce(info, false) OR userId IS NULL OR movieId IS NULL OR durationWatched IS NULL
"""

LOG_LEVEL_COUNTS_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT CASE WHEN starts_with(value, '[') AND strpos(value, ']') > 0 THEN substr(value, 1, strpos(value, ']')) END AS level,
  count(*) AS lines,
  count(*) FILTER (WHERE info AND userId IS NOT NULL AND movieId IS NOT NULL AND durationWatched IS NOT NULL) AS play_lines
FROM p GROUP BY 1
"""
