"""Calendar dimensions sized by the facts they serve.

The span always comes from an aggregate over the fact (min and max of a
date column, a partial aggregation with no shuffle of the fact itself), and
the days are generated from it, so the calendar never depends on the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import calendar as C
from tidemark.sources import collapse_copies, materialize, output_path, read_table, read_written


def _order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines").select("order_date")


def _order_span_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the earliest to the latest order date, with the range bounds."""
    return C.days(C.fact_bounds(_order_dates(spark, tables_dir), "order_date"))


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily calendar covering whole years of the sales orders."""
    return C.calendar(C.fact_bounds(_order_dates(spark, tables_dir), "order_date", whole_years=True))


def calendar_from_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily calendar over [earliest, latest + 1 day) of the order dates."""
    return C.calendar_from_facts(_order_dates(spark, tables_dir), "order_date")


def calendar_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sunday-start week numbers, bounds, keys and week of month for the order span."""
    return C.calendar_weeks(_order_span_days(spark, tables_dir))


def calendar_relative_flags(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Today / this year / this month / future flags for the order span against ``as_of``.

    ``as_of`` defaults to the latest order date, so the run never reads the clock.
    """
    when = F.lit(as_of) if as_of is not None else _order_dates(spark, tables_dir).agg(F.max("order_date")).scalar()
    return C.calendar_relative_flags(_order_span_days(spark, tables_dir), when)


DEFAULT_CULTURES = ["en-US", "de-DE", "fr-FR", "es-ES"]


def calendar_localized(spark: SparkSession, tables_dir: str, cultures: list[str] | None = None) -> DataFrame:
    """Month and weekday names, full and short, per day of the order span and culture."""
    return C.calendar_localized(_order_span_days(spark, tables_dir), cultures or DEFAULT_CULTURES)


def calendar_sequence_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-of-year and day-of-quarter sequence numbers and quarter/month indexes."""
    return C.calendar_sequence_numbers(_order_span_days(spark, tables_dir))


def calendar_prior_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates one, three and twelve months back for each day of the order span."""
    return C.calendar_prior_dates(_order_span_days(spark, tables_dir))


def business_day_assignment(spark: SparkSession, tables_dir: str, std_offset: int = -6) -> DataFrame:
    """Each sales line's load instant placed in its home-zone business day."""
    lines = collapse_copies(read_table(spark, tables_dir, "invoice_lines").select("line_id", "loaded_at"))
    return C.assign_business_day(lines, "loaded_at", std_offset).select(
        "line_id", "loaded_at", "business_date", "utc_day_start", "utc_day_end"
    )


WAREHOUSE_CALENDAR_START = dt.date(2007, 1, 1)


def calendar_table_frame(spark: SparkSession, tables_dir: str, std_offset: int = -6) -> DataFrame:
    """The warehouse date dimension from 2007-01-01 to 31 December of the latest order year + 9."""
    last = _order_dates(spark, tables_dir).agg(F.max("order_date").alias("hi"))
    b = last.select(
        F.lit(WAREHOUSE_CALENDAR_START).alias("range_start"),
        F.make_date(F.year("hi") + 10, F.lit(1), F.lit(1)).alias("range_end"),
    )
    return C.calendar_warehouse(C.days(b), std_offset)


def calendar_table_build(spark: SparkSession, tables_dir: str, std_offset: int = -6) -> DataFrame:
    """Write the stored warehouse date dimension, replacing any earlier version, and return it."""
    target = output_path(spark, "dim_calendar")
    table = calendar_table_frame(spark, tables_dir, std_offset)
    materialize(table, target, "overwrite")
    return read_written(spark, target, table.schema)
