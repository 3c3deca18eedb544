"""Event-time helpers that do not depend on the session time zone.

Calendar units (hours, days) are computed with integer arithmetic on epoch
seconds, which is exact in UTC and immune to daylight-saving folds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Event times count from year 1 to year 9999; others are taken as missing.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_seconds(seconds: Column | str) -> Column:
    """Epoch seconds, NULL when no calendar date has them."""
    s = _c(seconds)
    return F.when(s.between(FIRST_SECOND, LAST_SECOND), s)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp (an instant; no string round trip); NULL when out of range."""
    return F.timestamp_seconds(valid_seconds(seconds))


def epoch_floor(seconds: Column | str, unit: int) -> Column:
    """Start of the epoch-aligned ``unit``-second bucket holding ``seconds``."""
    s = _c(seconds)
    return s - F.pmod(s, F.lit(unit))


def epoch_day(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds; NULL when out of range."""
    return F.date_from_unix_date(F.floor(valid_seconds(seconds) / SECONDS_PER_DAY).cast("int"))


def micros_floor(ts: Column | str, unit_seconds: int) -> Column:
    """A timestamp floored to an epoch-aligned ``unit_seconds`` bucket, exactly."""
    us = F.unix_micros(_c(ts))
    step = unit_seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def epoch_seconds_of_ntz(ts_ntz: Column | str) -> Column:
    """Whole seconds of a zone-less timestamp since 1970-01-01 00:00:00."""
    return F.timestamp_diff("SECOND", _ntz_epoch(), _c(ts_ntz))


def alert_time_text(ts: Column | str) -> Column:
    """Render a timestamp in UTC as ``yyyy-MM-dd'T'HH:mm:ss``: no fraction, no zone."""
    wall_clock = F.timestamp_add("SECOND", F.unix_seconds(_c(ts)), _ntz_epoch())
    return F.date_format(wall_clock, "yyyy-MM-dd'T'HH:mm:ss")
