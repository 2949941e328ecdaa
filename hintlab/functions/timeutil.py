"""Timestamp and duration helpers.

Durations are signed whole seconds.  ``format_duration`` renders them the way
Python's ``str(timedelta)`` does, which is the text layout of the exported
result tables: ``0:05:00``, ``2 days, 0:00:05``, ``-1 day, 23:59:50``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DURATION_PATTERN = r"^(?:(-?[0-9]+) days?, )?([0-9]+):([0-9]{2}):([0-9]{2})\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; NULL when it does not parse."""
    return F.when(_col(text).rlike(TIMESTAMP_TEXT), _col(text).try_cast("timestamp_ntz"))


def format_timestamp(ts: str | Column) -> Column:
    """TIMESTAMP_NTZ to ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def add_seconds(ts: str | Column, seconds: str | Column) -> Column:
    """``ts`` shifted by a signed number of seconds."""
    return F.timestamp_add("SECOND", _col(seconds), _col(ts))


def format_duration(seconds: str | Column) -> Column:
    """Signed seconds as Python ``timedelta`` text; negatives borrow whole days."""
    s = _col(seconds).cast("long")
    days = F.floor(s / F.lit(86400)).cast("long")
    rest = F.pmod(s, F.lit(86400))
    clock = F.format_string(
        "%d:%02d:%02d",
        (rest / 3600).cast("long"),
        ((rest % 3600) / 60).cast("long"),
        rest % 60,
    )
    day_text = F.concat(
        days.cast("string"),
        F.when(F.abs(days) == 1, F.lit(" day, ")).otherwise(F.lit(" days, ")),
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(days != 0, day_text).otherwise(F.lit("")), clock)
    )


def parse_duration(text: str | Column) -> Column:
    """``[N day[s], ]H:MM:SS`` text back to signed seconds; NULL otherwise."""
    t = _col(text)
    ok = t.rlike(DURATION_PATTERN)
    days = F.coalesce(
        F.nullif(F.regexp_extract(t, DURATION_PATTERN, 1), F.lit("")).cast("long"), F.lit(0)
    )
    hours = F.regexp_extract(t, DURATION_PATTERN, 2).cast("long")
    minutes = F.regexp_extract(t, DURATION_PATTERN, 3).cast("long")
    secs = F.regexp_extract(t, DURATION_PATTERN, 4).cast("long")
    return F.when(ok, days * 86400 + hours * 3600 + minutes * 60 + secs)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """True division as a double; NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
