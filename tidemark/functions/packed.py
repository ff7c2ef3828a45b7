"""Decoders for the packed integers that SQL Agent style catalogs store.

Dates are ``yyyyMMdd`` integers where 0 means "never", times of day are
``HHmmss`` integers and durations are ``HHMMSS`` integers whose hour part
may exceed 24.  Everything here is a plain ``Column`` expression, so the
decoding stays inside whole-stage code generation and is pushed wherever
Catalyst wants it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(packed: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day of a packed ``yyyyMMdd`` integer."""
    p = _col(packed)
    return (
        F.floor(p / 10000).cast("int"),
        (F.floor(p / 100) % 100).cast("int"),
        (p % 100).cast("int"),
    )


def time_parts(packed: Column | str) -> tuple[Column, Column, Column]:
    """Hour, minute and second of a packed ``HHmmss`` integer."""
    p = _col(packed)
    return (
        F.floor(p / 10000).cast("int"),
        (F.floor(p / 100) % 100).cast("int"),
        (p % 100).cast("int"),
    )


def packed_date(packed: Column | str) -> Column:
    """Date of a packed ``yyyyMMdd`` integer; NULL for 0, NULL or an impossible date."""
    p = _col(packed)
    y, m, d = date_parts(p)
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(p.isNull() | (p == 0), F.lit(None).cast("date")).otherwise(ts.cast("date"))


def seconds_of_day(packed_time: Column | str) -> Column:
    """Seconds since midnight of a packed ``HHmmss`` time."""
    h, m, s = time_parts(packed_time)
    return h * 3600 + m * 60 + s


def duration_seconds(packed_duration: Column | str) -> Column:
    """Seconds of a packed ``HHMMSS`` duration; the hour part is unbounded (253000 is 91,800)."""
    h, m, s = time_parts(packed_duration)
    return (h.cast("long") * 3600 + m * 60 + s).cast("long")


def packed_timestamp(packed_date_col: Column | str, packed_time_col: Column | str) -> Column:
    """Local wall-clock timestamp of a packed date and time.

    NULL when the date is 0 or NULL; a time of 0 is a real midnight.
    """
    p = _col(packed_date_col)
    y, mo, d = date_parts(p)
    h, mi, s = time_parts(packed_time_col)
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, F.when(s < 60, s))  # second 60 would count as the next minute
    return F.when(p.isNull() | (p == 0), F.lit(None).cast("timestamp_ntz")).otherwise(ts)


def clock_text(seconds: Column | str) -> Column:
    """``HH:mm:ss`` text of a number of seconds below one day."""
    s = _col(seconds)
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60)


def packed_time_text(packed_time: Column | str) -> Column:
    """``HH:mm:ss`` text of a packed ``HHmmss`` time."""
    h, m, s = time_parts(packed_time)
    return F.format_string("%02d:%02d:%02d", h, m, s)


def is_valid_packed_date(packed: Column | str) -> Column:
    """True when a packed ``yyyyMMdd`` integer names a real calendar day."""
    p = _col(packed)
    y, m, d = date_parts(p)
    return (p >= 10000101) & F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).isNotNull()


def is_valid_packed_time(packed: Column | str) -> Column:
    """True when a packed ``HHmmss`` integer is a time of day."""
    p = _col(packed)
    h, m, s = time_parts(p)
    return (p >= 0) & (h < 24) & (m < 60) & (s < 60)


def is_valid_packed_duration(packed: Column | str) -> Column:
    """True when a packed ``HHMMSS`` duration has minutes and seconds below 60."""
    p = _col(packed)
    _, m, s = time_parts(p)
    return (p >= 0) & (m < 60) & (s < 60)
