"""Day-and-clock text for durations, as reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_text(seconds: Column | str) -> Column:
    """``[n day(s) ]hh:mm:ss`` text of a number of seconds.

    The value is rounded up to a whole second *before* it is split, so a
    mean of 59.5 prints ``00:01:00`` rather than ``00:00:60``.  NULL when the
    duration is NULL or 0.  90,061 seconds print ``1 day 01:01:01``.
    """
    raw = F.col(seconds) if isinstance(seconds, str) else seconds
    s = F.ceil(raw.cast("double")).cast("long")
    days = F.floor(s / 86400)
    rest = s % 86400
    prefix = (
        F.when(days == 1, F.lit("1 day "))
        .when(days > 1, F.concat(days.cast("string"), F.lit(" days ")))
        .otherwise(F.lit(""))
    )
    clock = F.format_string("%02d:%02d:%02d", F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60)
    return F.when(s.isNull() | (s == 0), F.lit(None).cast("string")).otherwise(F.concat(prefix, clock))
