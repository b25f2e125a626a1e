"""Date and clock-time expressions.

Clock times are held as INT seconds since midnight, so gaps and the afternoon
test are plain integer arithmetic and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first extract format and ISO dates, the two layouts the site extracts use.
DEFAULT_DATETIME_FORMATS = ("d/M/yyyy H:mm", "yyyy-MM-dd")

# Unaccented Spanish weekday names, Monday to Sunday.
WEEKDAY_NAMES = ("Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo")

LOOKBACK_DAYS = 365
NOON_SECONDS = 12 * 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def target_date_of(as_of: dt.date) -> dt.date:
    """Next working day after ``as_of``: Saturday skips Sunday, no holidays."""
    return as_of + dt.timedelta(days=2 if as_of.isoweekday() == 6 else 1)


def window_start_of(as_of: dt.date, days: int = LOOKBACK_DAYS) -> dt.date:
    """First slot date of the look-back window."""
    return as_of - dt.timedelta(days=days)


def target_date(as_of: Column | str) -> Column:
    """Column form of :func:`target_date_of` (``dayofweek`` 7 is Saturday)."""
    a = _col(as_of)
    return F.when(F.dayofweek(a) == 7, F.date_add(a, 2)).otherwise(F.date_add(a, 1))


def window_start(as_of: Column | str, days: int = LOOKBACK_DAYS) -> Column:
    return F.date_sub(_col(as_of), days)


def parse_datetime(text: Column | str, formats: Sequence[str] = DEFAULT_DATETIME_FORMATS) -> Column:
    """Lenient parse to a timestamp: the first declared format that reads the
    text wins; impossible dates, junk and null give null, never an error."""
    t = _col(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in formats])


def parse_date(text: Column | str, formats: Sequence[str] = DEFAULT_DATETIME_FORMATS) -> Column:
    """Calendar date of a date text."""
    return F.to_date(parse_datetime(text, formats))


def parse_clock_seconds(text: Column | str, formats: Sequence[str] = DEFAULT_DATETIME_FORMATS) -> Column:
    """Seconds since midnight of the clock part of a text; its date is ignored."""
    ts = parse_datetime(text, formats)
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def day_gap(a: Column | str, b: Column | str) -> Column:
    """Absolute number of whole days between two dates."""
    return F.abs(F.datediff(_col(a), _col(b)))


def clock_gap(a: Column | str, b: Column | str) -> tuple[Column, Column, Column]:
    """Absolute gap of two clock times, dates ignored: (hours, minutes, seconds)."""
    seconds = F.abs(_col(a) - _col(b)).cast("int")
    return seconds / F.lit(3600.0), seconds / F.lit(60.0), seconds


def date_parts(d: Column | str) -> tuple[Column, Column, Column]:
    """(year, month, day of month)."""
    c = _col(d)
    return F.year(c), F.month(c), F.dayofmonth(c)


def weekday_name(d: Column | str) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    c = _col(d)
    return F.when(c.isNotNull(), F.element_at(names, F.weekday(c) + 1))


def afternoon_flag(seconds: Column | str) -> Column:
    """1 strictly after 12:00:00, else 0 (noon and null give 0)."""
    return F.when(_col(seconds) > NOON_SECONDS, 1).otherwise(0).cast("int")


def clock_text(seconds: Column | str) -> Column:
    """``HH:mm:ss`` text of seconds since midnight; null stays null."""
    s = _col(seconds)
    return F.when(
        s.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(s / 3600).cast("int"),
            F.floor((s % 3600) / 60).cast("int"),
            (s % 60).cast("int"),
        ),
    )


def combine_date_time(d: Column | str, seconds: Column | str) -> Column:
    """Local timestamp (no time zone) of a date plus seconds since midnight."""
    return F.timestamp_add("SECOND", _col(seconds), _col(d).cast("timestamp_ntz"))
