"""Arithmetic with report-style blanks.

A blank (NULL) measure is "no data", which is not the same as zero:

* ``a - b`` treats one NULL as 0, and two NULLs give NULL;
* a ratio is NULL when the denominator is NULL or 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_minus(a: Column | str, b: Column | str, cast: str | None = "decimal(28,2)") -> Column:
    """``a - b`` where one NULL side counts as 0 and two NULLs stay NULL."""
    a, b = _col(a), _col(b)
    diff = F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    out = F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(diff)
    return out.cast(cast) if cast else out


def blank_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when ``den`` is NULL or 0."""
    num, den = _col(num), _col(den)
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )
