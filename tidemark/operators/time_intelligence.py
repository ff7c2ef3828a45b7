"""Time intelligence: to-date, moving, prior-period and semi-additive measures.

Every measure follows the same plan:

1. aggregate the fact once to one row per (group, day) - a partial
   aggregation on the map side and one shuffle of small partial sums;
2. lay those totals on a dense spine (every group x every calendar day),
   so an empty period still has a row and a to-date value;
3. evaluate the measure with window frames over the dense days, or with
   lookups of running sums at shifted dates for windows whose length
   varies (a trailing year holds 365 or 366 days).

After step 1 the data is groups x days, bounded by the calendar and not by
the fact, so the windows partitioned by group are small however large the
fact grows.

Blank rules: an empty sum is NULL (``S(a, b)`` is NULL when no line falls
in ``[a, b]``), see :mod:`tidemark.functions.blanks` for differences and
ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import dates as D

MONEY = "decimal(28,2)"
MEAN = "decimal(38,6)"


def daily_totals(
    fact: DataFrame,
    date_col: str,
    value: Column | str,
    by: Sequence[str] = (),
    where: Column | None = None,
    name: str = "amount",
) -> DataFrame:
    """One row per (by..., date) with the day's sum and its number of fact rows."""
    f = fact.where(where) if where is not None else fact
    v = F.col(value) if isinstance(value, str) else value
    return f.groupBy(*by, F.col(date_col).alias("date")).agg(F.sum(v).alias(name), F.count(F.lit(1)).alias("lines"))


def span(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """The first and last date of ``df`` as literal Columns (NULL for an empty frame).

    One two-value aggregate runs once, up front.  Used as literals, the bounds
    do not repeat a scalar subquery (and its scan) in every branch of a plan
    that references the spine several times.
    """
    lo, hi = df.agg(F.min(date_col), F.max(date_col)).first()
    return F.lit(lo).cast("date"), F.lit(hi).cast("date")


def dense_days(daily: DataFrame, by: Sequence[str], first: Column, last: Column, name: str = "amount") -> DataFrame:
    """Every group of ``daily`` on every day from ``first`` to ``last`` (scalar columns).

    Days without facts get a NULL value and 0 lines.  Each group generates
    its own days, so the spine is built without a cross join.
    """
    spine = (
        daily.select(*by)
        .distinct()
        .select(*by, F.explode(F.sequence(first, last)).alias("date"))
    )
    out = spine.join(daily, [*by, "date"], "left")
    return out.withColumn("lines", F.coalesce("lines", F.lit(0)).cast("long")).withColumn(
        "range_start", first
    )


def _by_window(by: Sequence[str], *extra: Column) -> Window:
    return Window.partitionBy(*by, *extra)


def to_date(dense: DataFrame, by: Sequence[str], unit: str, name: str, value: str = "amount") -> DataFrame:
    """Running sum from the start of the day's year, quarter or month (YTD, QTD, MTD)."""
    w = _by_window(by, F.trunc("date", unit)).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return dense.withColumn(name, F.sum(value).over(w).cast(MONEY))


def moving(
    dense: DataFrame,
    by: Sequence[str],
    lower: int,
    upper: int,
    name: str,
    value: str = "amount",
    how: str = "sum",
) -> DataFrame:
    """Aggregate of daily values over ``[date + lower, date + upper]`` days (a RANGE frame)."""
    w = _by_window(by).orderBy(D.epoch_day("date")).rangeBetween(lower, upper)
    agg = {"sum": F.sum, "avg": F.avg, "count": F.count}[how]
    col = agg(value).over(w)
    return dense.withColumn(name, col.cast(MONEY) if how == "sum" else col)


def with_running(dense: DataFrame, by: Sequence[str], value: str = "amount") -> DataFrame:
    """Add running sums of value and line count from the first day (``cum_value``, ``cum_lines``)."""
    w = _by_window(by).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return dense.withColumn("cum_value", F.sum(F.coalesce(F.col(value), F.lit(0))).over(w)).withColumn(
        "cum_lines", F.sum("lines").over(w)
    )


def _attach(out: DataFrame, running: DataFrame, by: Sequence[str], at: Column, tag: str, cols: Sequence[str]) -> DataFrame:
    """Add the running values of each row's group at date ``at`` as ``<col>_<tag>`` (0 before the range).

    The lookup joins straight onto ``out``; its build side is the small
    running table (groups x days), which adaptive execution broadcasts.
    """
    key = f"_at_{tag}"
    right = running.select(*by, F.col("date").alias(key), *[F.col(c).alias(f"{c}_{tag}") for c in cols])
    joined = out.withColumn(key, at).join(right, [*by, key], "left").drop(key)
    return joined.withColumns({f"{c}_{tag}": F.coalesce(F.col(f"{c}_{tag}"), F.lit(0)) for c in cols})


def range_sums(
    dense: DataFrame,
    by: Sequence[str],
    windows: dict[str, tuple[Column | None, Column | None]],
    value: str = "amount",
) -> DataFrame:
    """Sums over per-row windows ``[start, end]`` whose length varies from row to row.

    ``windows`` maps an output name to ``(start, end)`` date expressions;
    ``start=None`` means "from the first day" and ``end=None`` "the row's date".  Each sum is the difference
    of running sums at ``end`` and at ``start - 1 day``, NULL when no fact
    row falls in the window.  A window starting before the first day simply
    starts there.
    """
    running = with_running(dense, by, value)
    out = running
    cols = ["cum_value", "cum_lines"]
    for name, (start, end) in windows.items():
        if end is None:
            out = out.withColumns({f"{c}_{name}_e": F.col(c) for c in cols})
        else:
            out = _attach(out, running, by, end, f"{name}_e", cols)
        if start is not None:
            out = _attach(out, running, by, F.date_sub(start, 1), f"{name}_s", cols)
            val = F.col(f"cum_value_{name}_e") - F.col(f"cum_value_{name}_s")
            n = F.col(f"cum_lines_{name}_e") - F.col(f"cum_lines_{name}_s")
        else:
            val, n = F.col(f"cum_value_{name}_e"), F.col(f"cum_lines_{name}_e")
        out = out.withColumn(name, F.when(n > 0, val).cast(MONEY))
    keep = [c for c in dense.columns] + list(windows)
    return out.select(*keep)


def active_months(dense: DataFrame, by: Sequence[str], start: Column, name: str = "active_months") -> DataFrame:
    """Distinct month numbers (1-12) having fact rows among the days ``[start, date]``.

    Twelve running counts of fact days, one per month number, are looked up
    at ``start - 1 day``; a month number counts when its count grew inside
    the window.
    """
    w = _by_window(by).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    has = (F.col("lines") > 0).cast("int")
    cols = [f"_m{m}" for m in range(1, 13)]
    running = dense.withColumns(
        {c: F.sum(F.when(F.month("date") == m, has).otherwise(0)).over(w) for m, c in zip(range(1, 13), cols)}
    )
    out = _attach(running, running, by, F.date_sub(start, 1), "s", cols)
    count = sum(((F.col(c) - F.col(f"{c}_s")) > 0).cast("int") for c in cols)
    return out.withColumn(name, count.cast("int")).select(*dense.columns, name)


def monthly(dense: DataFrame, by: Sequence[str], value: str = "amount") -> DataFrame:
    """Dense months from dense days: one row per (by..., month) with the month's sum."""
    return dense.groupBy(*by, F.trunc("date", "month").alias("month")).agg(
        F.sum(value).cast(MONEY).alias(value), F.sum("lines").alias("lines")
    )


def period_totals(dense: DataFrame, by: Sequence[str], unit: str, value: str = "amount") -> DataFrame:
    """Dense periods (``month``, ``quarter`` or ``year``) keyed by ``period_start``."""
    return dense.groupBy(*by, F.trunc("date", unit).alias("period_start")).agg(
        F.sum(value).cast(MONEY).alias(value)
    )


def prior_periods(periods: DataFrame, by: Sequence[str], order: str, lags: dict[str, int], value: str = "amount") -> DataFrame:
    """The value ``k`` periods earlier on a dense period spine, NULL before the first period."""
    w = _by_window(by).orderBy(order)
    return periods.withColumns({name: F.lag(value, k).over(w) for name, k in lags.items()})


def moving_periods(
    periods: DataFrame, by: Sequence[str], order: str, n: int, name: str, value: str = "amount", how: str = "sum_over_rows"
) -> DataFrame:
    """Mean over this period and the ``n - 1`` before it on a dense spine.

    ``sum_over_rows`` divides by the number of periods in the window (empty
    periods count); ``avg`` averages only non-empty periods.
    """
    w = _by_window(by).orderBy(order).rowsBetween(-(n - 1), 0)
    if how == "avg":
        col = F.avg(value).over(w)
    else:
        col = F.sum(value).over(w) / F.count(F.lit(1)).over(w)
    return periods.withColumn(name, col.cast(MEAN))


def closing_values(snapshots: DataFrame, key: Sequence[str], date_col: str, value: str, at: dict[str, Column], rows: DataFrame) -> DataFrame:
    """Semi-additive lookups: the snapshot value of each row's key on given days, no carry-forward.

    ``rows`` holds the key columns plus the columns used by the ``at``
    expressions; each output column is the value on exactly that day, NULL
    when there is no snapshot then.
    """
    out = rows
    for name, day in at.items():
        probe = snapshots.select(*key, F.col(date_col).alias(f"_d_{name}"), F.col(value).alias(name))
        out = out.withColumn(f"_d_{name}", day).join(probe, [*key, f"_d_{name}"], "left").drop(f"_d_{name}")
    return out


def prior_period_days(selected: DataFrame, key: str, months: Sequence[int]) -> DataFrame:
    """Link any selection of days to the matching days of earlier periods.

    ``selected`` holds (``key``, ``date``), a selection of days for each key.
    Returns (``key``, ``months_back``, ``date``) for each number in ``months``,
    found month by month: a month selected in full stands for the whole
    earlier month, of whatever length; one selected in part for the days with
    the same day numbers, where the earlier month has them.
    """
    first = F.trunc("date", "month")
    in_month = selected.groupBy(key, first.alias("_month")).agg(F.collect_set(F.dayofmonth("date")).alias("_days"))
    full = F.size("_days") == F.dayofmonth(F.last_day("_month"))
    links = []
    for n in months:
        earlier = F.add_months("_month", -n)
        last = F.dayofmonth(F.last_day(earlier))
        days = F.when(full, F.sequence(F.lit(1), last)).otherwise(F.filter("_days", lambda d: d <= last))
        links.append(F.struct(F.lit(n).alias("months_back"), F.transform(days, lambda d: F.date_add(earlier, d - 1)).alias("_dates")))
    return in_month.select(key, F.inline(F.array(*links))).select(key, "months_back", F.explode("_dates").alias("date"))


def active_keys_daily(facts: DataFrame, date_col: str, key_col: str, by: Sequence[str], days: int, name: str) -> DataFrame:
    """Exact number of distinct keys with a fact in the last ``days`` days, for every group and day.

    Each day of a key keeps it active for ``days`` days.  Overlapping stretches
    merge, and only their starts and ends are counted, so the work grows with
    the days on which keys have facts, not with keys times days of the window.
    """
    seen = facts.select(*by, key_col, F.col(date_col).alias("date")).distinct()
    first, last = span(seen, "date")
    in_order = Window.partitionBy(*by, key_col).orderBy("date")
    before, after = F.lag("date").over(in_order), F.lead("date").over(in_order)
    starts = F.when(before.isNull() | (F.datediff("date", before) > days), 1).otherwise(0)
    ends = F.when(after.isNull() | (F.datediff(after, "date") > days), -1).otherwise(0)
    seen = seen.select(*by, "date", starts.alias("_starts"), ends.alias("_ends"))
    steps = seen.select(*by, F.inline(F.array(
        F.struct("date", F.col("_starts").alias("_step")), F.struct(F.date_add("date", days).alias("date"), F.col("_ends").alias("_step"))
    )))
    changes = steps.where("_step <> 0").groupBy(*by, "date").agg(F.sum("_step").alias("_change"))
    spine = changes.select(*by).distinct().select(*by, F.explode(F.sequence(first, last)).alias("date"))
    running = Window.partitionBy(*by).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return spine.join(changes, [*by, "date"], "left").select(
        *by, "date", F.coalesce(F.sum("_change").over(running), F.lit(0)).cast("long").alias(name)
    )
