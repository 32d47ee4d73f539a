"""Time helpers that do not depend on the session time zone.

Spark's ``TimestampType`` is an instant.  Functions such as ``hour`` or
``to_date`` read it in the session zone, so every wall-clock value here is
derived explicitly: the instant is converted into a ``timestamp_ntz`` holding
the site's wall-clock time, and date, hour and weekday are read from that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SITE_TZ = "US/Central"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall(ts, tz: str = SITE_TZ) -> Column:
    """Wall-clock ``timestamp_ntz`` of an instant in zone ``tz``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant (no ambiguity), and the shifted count of microseconds is laid on
    the NTZ epoch, so the session time zone never enters.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(col_(ts), F.lit(tz)))
    return F.timestamp_add("MICROSECOND", shifted, F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")))


ZONED_TEXT = r"\d:\d{1,2}(:\d{1,2}(\.\d*)?)?\s*[A-Za-z+-]"


def instant_of_wall(wall, tz: str = SITE_TZ) -> Column:
    """The instant at which clocks in zone ``tz`` show the ``timestamp_ntz`` ``wall``.

    An hour that occurs twice in autumn counts as its first pass; a time that is
    skipped in spring becomes the instant of the change.
    """
    w = col_(wall)
    minute = (F.unix_date(F.to_date(w)) * 24 + F.hour(w)).cast("long") * 60 + F.minute(w)
    shown = minute * F.lit(MICROS_PER_MINUTE) + (F.extract(F.lit("SECOND"), w) * 1_000_000).cast("long")

    def clock(instant: Column) -> Column:
        return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(instant), F.lit(tz)))

    after = F.unix_micros(F.to_utc_timestamp(F.timestamp_micros(shown), F.lit(tz)))  # a skipped time moves on by the gap's length
    before = after - (clock(after) - shown)
    minutes = F.sequence(before - F.pmod(before, F.lit(MICROS_PER_MINUTE)), after, F.lit(MICROS_PER_MINUTE))
    change = F.array_min(F.filter(minutes, lambda t: clock(t) > shown))
    return F.timestamp_micros(F.when(clock(after) == shown, after).otherwise(change))


def instant_of_text(text, tz: str = SITE_TZ) -> Column:
    """The instant that a text names: one with a zone keeps its instant, any other is wall
    time in zone ``tz``, whatever the session's zone.  Text that is no time gives null."""
    t = F.trim(col_(text))
    return F.when(t.rlike(ZONED_TEXT), t.try_cast("timestamp")).otherwise(instant_of_wall(t.try_cast("timestamp_ntz"), tz))


def local_date(ts, tz: str = SITE_TZ) -> Column:
    return F.to_date(local_wall(ts, tz))


def local_hour(ts, tz: str = SITE_TZ) -> Column:
    return F.hour(local_wall(ts, tz))


def hour_key(ts, tz: str = SITE_TZ) -> list[Column]:
    """``recorded_date`` and ``recorded_hour`` of an instant in the site zone."""
    wall = local_wall(ts, tz)
    return [F.to_date(wall).alias("recorded_date"), F.hour(wall).alias("recorded_hour")]


def wall_of_key(date_col="recorded_date", hour_col="recorded_hour") -> Column:
    """Wall-clock ``timestamp_ntz`` of a (local date, local hour) key."""
    d = col_(date_col)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), col_(hour_col), F.lit(0), F.lit(0))


def is_weekday(date_col) -> Column:
    """Monday to Friday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(col_(date_col)).between(2, 6)


def utc_hour_floor(ts) -> Column:
    """The instant truncated to its whole UTC hour."""
    us = F.unix_micros(col_(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def add_hours(ts, hours) -> Column:
    """Instant plus a (possibly fractional or column) number of hours."""
    return F.timestamp_micros(F.unix_micros(col_(ts)) + (col_(hours) * F.lit(MICROS_PER_HOUR)).cast("long"))


def hours_between(start, stop) -> Column:
    """``stop - start`` in fractional hours (negative when stop is earlier)."""
    return (F.unix_micros(col_(stop)) - F.unix_micros(col_(start))) / F.lit(float(MICROS_PER_HOUR))


def micros_between(start, stop) -> Column:
    return F.unix_micros(col_(stop)) - F.unix_micros(col_(start))
