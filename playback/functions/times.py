"""Reading play start times and doing overflow-safe time arithmetic.

Start times are kept as the logged text everywhere; they are only parsed where
a duration between plays is needed. Parsing never depends on the session time
zone: the text is read as a wall-clock time in ``tz`` (UTC by default).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly ``yyyy-MM-dd HH:mm:ss`` with ASCII digits; ``\z`` is the very end of the text.
PLAY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_valid_play_time(ts: Column) -> Column:
    """True when ``ts`` has exactly the form yyyy-MM-dd HH:mm:ss and names a real time."""
    return F.coalesce(ts.rlike(PLAY_TIME_PATTERN) & play_start_seconds(ts).isNotNull(), F.lit(False))


def play_start_seconds(ts: Column, tz: str = "UTC") -> Column:
    """Seconds since 1970-01-01 UTC of a start time read in zone ``tz``; NULL unless valid.

    The ``Z`` suffix pins the parse to UTC whatever the session zone is; another
    zone is applied afterwards, so the result never depends on the session.
    """
    well_formed = F.when(ts.rlike(PLAY_TIME_PATTERN), F.concat(ts, F.lit("Z")))
    instant = F.try_to_timestamp(well_formed, F.lit("yyyy-MM-dd HH:mm:ssX"))
    if tz.upper() != "UTC":
        instant = F.to_utc_timestamp(instant, tz)
    return F.unix_seconds(instant)


def play_end_seconds(start_seconds: Column, minutes: Column) -> Column:
    """Start plus ``minutes`` × 60 seconds; NULL when either is NULL or on 64-bit overflow."""
    return F.try_add(start_seconds, F.try_multiply(minutes, F.lit(60).cast("long")))


def gap_minutes(start_seconds: Column, previous_end_seconds: Column) -> Column:
    """Fractional minutes from the previous play's end to this start; negative on overlap."""
    return F.try_subtract(start_seconds, previous_end_seconds) / F.lit(60.0)


def wall_clock(seconds: Column) -> Column:
    """The UTC time, without a zone, of whole seconds since 1970-01-01."""
    days = F.floor(seconds / 86400).cast("int")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(days=days, secs=F.pmod(seconds, F.lit(86400)).cast("decimal(18,6)"))
