"""Calendar expressions over zone-less timestamps.

All of them use field extraction (year, month, day, hour, weekday), which
applies no session time zone to a TIMESTAMP_NTZ value. Formatting functions
such as ``date_format`` would convert through the session zone, so they are
avoided here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first, as used by the time dimension.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Night spans midnight: 22:00 to 05:59. Hour 6 is day.
NIGHT_FIRST_DAY_HOUR = 6
NIGHT_FIRST_NIGHT_HOUR = 22


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_key(ts: Column | str) -> Column:
    """yyyyMMddHH as a long, by calendar arithmetic (no zone shift)."""
    ts = _col(ts)
    return (
        F.year(ts).cast("long") * 1000000
        + F.month(ts).cast("long") * 10000
        + F.dayofmonth(ts).cast("long") * 100
        + F.hour(ts).cast("long")
    )


def day_name(ts: Column | str) -> Column:
    """Full English day name; ``weekday`` counts Monday as 0."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.weekday(_col(ts)) + 1)


def is_weekend(ts: Column | str) -> Column:
    """1 for Saturday or Sunday, else 0."""
    return (F.weekday(_col(ts)) >= 5).cast("int")


def night_by_hour(hour: Column | str) -> Column:
    """1 for hours 22, 23 and 0-5, else 0."""
    h = _col(hour)
    return (~h.between(NIGHT_FIRST_DAY_HOUR, NIGHT_FIRST_NIGHT_HOUR - 1)).cast("int")


def period_label(year: Column | str, month: Column | str) -> Column:
    """``2024-03``: the year, a hyphen and the zero-padded month."""
    return F.format_string("%d-%02d", _col(year), _col(month))


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, still zone-less."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def calendar_day(ts: Column | str) -> Column:
    """The calendar date of a zone-less timestamp."""
    ts = _col(ts)
    return F.make_date(F.year(ts), F.month(ts), F.dayofmonth(ts))
