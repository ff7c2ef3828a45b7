"""Calendar arithmetic as Column expressions.

Three different meanings of "n months back" appear in time intelligence:

* :func:`months_back` maps a month end to the month end n months earlier and
  clamps other days to the target month's length (used for to-date and
  trailing windows and closing balances);
* :func:`same_day_months_back` keeps the day number and is NULL when that
  day does not exist (30 March has no day in February);
* whole-period comparisons simply step back one month, quarter or year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_back(d: Column | str, n: int) -> Column:
    """Date ``n`` months before ``d``: month end to month end, other days clamped."""
    d = _col(d)
    moved = F.add_months(d, -n)
    return F.when(d == F.last_day(d), F.last_day(moved)).otherwise(moved)


def same_day_months_back(d: Column | str, n: int) -> Column:
    """The day with the same day number ``n`` months earlier, NULL when it does not exist."""
    d = _col(d)
    moved = F.add_months(d, -n)
    return F.when(F.dayofmonth(moved) == F.dayofmonth(d), moved)


def epoch_day(d: Column | str) -> Column:
    """Days since 1970-01-01, an integer ordering key for RANGE frames."""
    return F.unix_date(_col(d))


def sunday_week_number(d: Column | str, unit: str = "year") -> Column:
    """Sunday-start week number in the year (or month) where week 1 holds day 1.

    Not ISO: week 1 runs from the first day to the first Saturday, and the
    count goes up at every Sunday.
    """
    d = _col(d)
    first = F.trunc(d, unit)
    pos = F.dayofyear(d) if unit == "year" else F.dayofmonth(d)
    return (F.floor((pos + F.dayofweek(first) - 2) / 7) + 1).cast("int")


def week_start(d: Column | str) -> Column:
    """The Sunday on or before ``d``."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end(d: Column | str) -> Column:
    """The Saturday on or after ``d``."""
    d = _col(d)
    return F.date_add(d, 7 - F.dayofweek(d))


def nth_sunday(year: Column, month: int, n: int) -> Column:
    """The ``n``-th Sunday of ``month`` in ``year``."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    first_sunday = F.date_add(first, (8 - F.dayofweek(first)) % 7)
    return F.date_add(first_sunday, 7 * (n - 1))


def dst_start(year: Column) -> Column:
    """Second Sunday of March (North American daylight-saving start)."""
    return nth_sunday(year, 3, 2)


def dst_end(year: Column) -> Column:
    """First Sunday of November (North American daylight-saving end)."""
    return nth_sunday(year, 11, 1)


def is_dst(d: Column | str) -> Column:
    """True when ``d`` lies between the DST start and end of its year, both inclusive."""
    d = _col(d)
    y = F.year(d)
    return (d >= dst_start(y)) & (d <= dst_end(y))


def offset_text(hours: Column) -> Column:
    """``+HH:00`` or ``-HH:00`` text of a whole-hour UTC offset."""
    sign = F.when(hours < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, F.lpad(F.abs(hours).cast("string"), 2, "0"), F.lit(":00"))
