"""Calendar and time-of-day dimensions.

A calendar is generated, never stored: one row per day from a bounds row
(``range_start`` inclusive, ``range_end`` exclusive), so its size is fixed by
the date span and not by the facts.  The bounds come from literals or from
an aggregate over a fact (one partial aggregation, no shuffle of facts).
Every attribute is a built-in expression on the ``date`` column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions.names import culture_table
from tidemark.functions.packed import clock_text, seconds_of_day


def bounds(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """A one-row bounds frame from literal dates; ``end`` is exclusive."""
    return spark.range(1).select(
        F.lit(start).cast("date").alias("range_start"), F.lit(end).cast("date").alias("range_end")
    )


def fact_bounds(fact: DataFrame, date_col: str, where: Column | None = None, whole_years: bool = False) -> DataFrame:
    """Bounds spanning a fact's dates: ``[min, max + 1 day)``, or whole years of them.

    An empty fact yields NULL bounds and therefore an empty calendar.
    """
    f = fact.where(where) if where is not None else fact
    b = f.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    if whole_years:
        return b.select(
            F.trunc("lo", "year").alias("range_start"),
            F.add_months(F.trunc("hi", "year"), 12).alias("range_end"),
        )
    return b.select(F.col("lo").alias("range_start"), F.date_add("hi", 1).alias("range_end"))


def days(bounds_df: DataFrame) -> DataFrame:
    """One row per day of the bounds: ``date``, ``day_index`` from 1, plus the bounds."""
    out = bounds_df.select(
        "range_start",
        "range_end",
        F.explode(
            F.when(F.col("range_start") < F.col("range_end"), F.sequence("range_start", F.date_sub("range_end", 1)))
        ).alias("date"),
    )
    return out.withColumn("day_index", (F.datediff("date", "range_start") + 1).cast("int"))


def calendar(bounds_df: DataFrame) -> DataFrame:
    """Gap-free daily calendar with year, quarter, month and weekday attributes and keys."""
    d = F.col("date")
    y, q, m = F.year(d), F.quarter(d), F.month(d)
    return days(bounds_df).select(
        "day_index",
        "date",
        y.alias("year"),
        F.make_date(y, F.lit(12), F.lit(31)).alias("year_end"),
        q.alias("quarter"),
        F.concat(F.lit("Q"), q.cast("string")).alias("quarter_label"),
        F.concat(y.cast("string"), F.lit(" Q"), q.cast("string")).alias("year_quarter"),
        F.format_string("%04d%02d", y, q).alias("quarter_sort"),
        m.alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        (y * 100 + m).alias("year_month_key"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofmonth(F.last_day(d)).alias("days_in_month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.dayofweek(d).alias("weekday_number"),
        (y * 10000 + m * 100 + F.dayofmonth(d)).alias("date_key"),
        d.cast("timestamp_ntz").alias("midnight"),
    )


def calendar_from_facts(fact: DataFrame, date_col: str, where: Column | None = None) -> DataFrame:
    """Daily calendar over ``[min, max + 1 day)`` of a fact's dates."""
    d = F.col("date")
    return days(fact_bounds(fact, date_col, where)).select(
        "day_index",
        "date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_key"),
    )


def calendar_weeks(day_df: DataFrame) -> DataFrame:
    """Sunday-start weeks where week 1 holds 1 January (not ISO), bounds, keys, week of month."""
    d = F.col("date")
    wk = D.sunday_week_number(d, "year")
    return day_df.select(
        "date",
        wk.alias("week_of_year"),
        D.week_start(d).alias("week_start"),
        D.week_end(d).alias("week_end"),
        (F.year(d) * 100 + wk).alias("week_key"),
        D.sunday_week_number(d, "month").alias("week_of_month"),
    )


def calendar_relative_flags(day_df: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Today, this year, this month and future flags against an explicit as-of date (a date or a scalar Column)."""
    d = F.col("date")
    a = (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("date")
    return day_df.select(
        "date",
        (d == a).alias("is_today"),
        (F.year(d) == F.year(a)).alias("is_current_year"),
        ((F.year(d) == F.year(a)) & (F.month(d) == F.month(a))).alias("is_current_month"),
        (d > a).alias("is_future"),
    )


def calendar_localized(day_df: DataFrame, cultures: list[str]) -> DataFrame:
    """Month and weekday names, full and short, per day and requested culture.

    Each day fans out to the requested culture codes (a literal list), and an
    equi-join with the fixed culture table fills the names; unknown codes
    find no match and give no rows.
    """
    names = F.broadcast(culture_table(day_df.sparkSession))
    fan = day_df.select("date", F.explode(F.array(*[F.lit(c) for c in cultures])).alias("culture"))
    m, w = F.month("date") - 1, F.dayofweek("date") - 1
    return fan.join(names, "culture").select(
        "date",
        "culture",
        F.col("month_names")[m].alias("month_name"),
        F.col("month_shorts")[m].alias("month_short"),
        F.col("weekday_names")[w].alias("weekday_name"),
        F.col("weekday_shorts")[w].alias("weekday_short"),
    )


def calendar_sequence_numbers(day_df: DataFrame) -> DataFrame:
    """Day of year and of quarter counted over calendar rows; quarter and month indexes.

    Counting calendar rows means a partial first year starts at 1 on the
    calendar's first day.  Because the calendar is gap-free this is plain
    date arithmetic against the range start, with no window or shuffle.
    """
    d, start = F.col("date"), F.col("range_start")
    y0 = F.year(start)
    return day_df.select(
        "date",
        (F.datediff(d, F.greatest(F.trunc(d, "year"), start)) + 1).cast("int").alias("day_of_year_seq"),
        (F.datediff(d, F.greatest(F.trunc(d, "quarter"), start)) + 1).cast("int").alias("day_of_quarter_seq"),
        ((F.year(d) - y0) * 4 + F.quarter(d)).cast("int").alias("quarter_index"),
        ((F.year(d) - y0) * 12 + F.month(d)).cast("int").alias("month_index"),
        F.dayofmonth(d).alias("day_of_month"),
    )


def calendar_prior_dates(day_df: DataFrame, months: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Dates n months back (month end to month end, else clamped), NULL before the range."""
    d, start = F.col("date"), F.col("range_start")
    cols = []
    for n in months:
        back = D.months_back(d, n)
        cols.append(F.when(back >= start, back).alias(f"month_back_{n}"))
    return day_df.select("date", *cols)


def calendar_warehouse(day_df: DataFrame, std_offset: int) -> DataFrame:
    """Warehouse date dimension: keys, labels, month-end stamps and daylight-saving columns."""
    d = F.col("date")
    y, m, q = F.year(d), F.month(d), F.quarter(d)

    def end_stamp(day: Column) -> Column:
        return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(23), F.lit(59), F.lit(59))

    def yn(flag: Column) -> Column:
        return F.when(flag, F.lit("Y")).otherwise(F.lit("N"))

    dst = D.is_dst(d)
    std = F.lit(std_offset)
    return day_df.select(
        "date",
        (y * 10000 + m * 100 + F.dayofmonth(d)).alias("date_key"),
        (y * 100 + m).alias("month_key"),
        (y * 10 + q).alias("quarter_key"),
        F.date_sub(d, 364).alias("same_weekday_last_year"),
        F.date_format(d, "MM-dd-yyyy").alias("date_text"),
        F.concat(y.cast("string"), F.lit(" "), F.date_format(d, "MMM")).alias("month_label"),
        F.trunc(d, "month").alias("first_of_month"),
        end_stamp(F.make_date(y, F.lit(12), F.lit(31))).alias("year_end_ts"),
        end_stamp(F.last_day(d)).alias("month_end_ts"),
        end_stamp(F.date_sub(F.trunc(d, "month"), 1)).alias("prior_month_end_ts"),
        yn(F.dayofmonth(d) == 1).alias("is_first_of_month"),
        yn(d == F.last_day(d)).alias("is_last_of_month"),
        yn(F.dayofweek(d).between(2, 6)).alias("is_weekday"),
        D.dst_start(y).alias("dst_start"),
        D.dst_end(y).alias("dst_end"),
        dst.alias("is_dst"),
        D.offset_text(std).alias("std_offset_text"),
        D.offset_text(std + F.when(dst, 1).otherwise(0)).alias("effective_offset_text"),
    )


def _utc_offset_seconds(day: Column, std_offset: int) -> Column:
    return (F.lit(std_offset) + F.when(D.is_dst(day), 1).otherwise(0)) * 3600


def _utc_day_start_seconds(day: Column, std_offset: int) -> Column:
    return F.unix_date(day).cast("long") * 86400 - _utc_offset_seconds(day, std_offset)


def assign_business_day(fact: DataFrame, ts_col: str, std_offset: int) -> DataFrame:
    """Place a UTC instant into its home-zone business day with DST-aware day bounds.

    Day d covers ``[d 00:00 - offset(d), (d+1) 00:00 - offset(d+1))`` in UTC.
    The offset is the standard one or one hour more, so the day is either
    the standard-time date or the date one hour later; one comparison picks
    it.  Pure projection: no calendar join and no shuffle.
    """
    t = F.unix_seconds(F.col(ts_col))
    later = F.date_from_unix_date(F.floor((t + (std_offset + 1) * 3600) / 86400).cast("int"))
    business = F.when(_utc_day_start_seconds(later, std_offset) <= t, later).otherwise(F.date_sub(later, 1))
    return (
        fact.withColumn("business_date", business)
        .withColumn("utc_day_start", F.timestamp_seconds(_utc_day_start_seconds(F.col("business_date"), std_offset)))
        .withColumn(
            "utc_day_end",
            F.timestamp_seconds(_utc_day_start_seconds(F.date_add("business_date", 1), std_offset)),
        )
    )


def time_of_day(spark: SparkSession) -> DataFrame:
    """86,400 rows, one per second of a day, with keys, parts and 12/24-hour labels."""
    s = F.col("id").cast("int")
    h, mi, se = F.floor(s / 3600).cast("int"), (F.floor(s / 60) % 60).cast("int"), (s % 60).cast("int")
    h12 = F.when(h % 12 == 0, 12).otherwise(h % 12)
    ampm = F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return spark.range(86400).select(
        (h * 10000 + mi * 100 + se).alias("time_key"),
        h.alias("hour"),
        mi.alias("minute"),
        se.alias("second"),
        h.alias("hour_key"),
        (h * 60 + mi).alias("minute_key"),
        (s + 1).alias("second_key"),
        F.concat(h12.cast("string"), F.lit(" "), ampm).alias("hour_12_label"),
        ampm.alias("am_pm"),
        F.format_string("%02d:00:00", h).alias("hour_text"),
        F.format_string("%02d:%02d:00", h, mi).alias("minute_text"),
        clock_text(s).alias("time_text"),
    )


def shift_of(seconds: Column, first_start: int = 7 * 3600, second_start: int = 15 * 3600 + 30 * 60) -> Column:
    """Shift 3 before 07:00, shift 1 before 15:30, else shift 2 (cut-offs are arguments)."""
    return F.when(seconds < first_start, 3).when(seconds < second_start, 1).otherwise(2)


def assign_shift(fact: DataFrame, packed_time_col: str) -> DataFrame:
    """Add ``shift`` and ``shift_name`` from a packed ``HHmmss`` start time."""
    shift = shift_of(seconds_of_day(packed_time_col))
    return fact.withColumn("shift", shift).withColumn("shift_name", F.concat(F.lit("Shift "), F.col("shift").cast("string")))
