"""Hand-worked cases: streams in any arrival order, slices, empty ranges, impossible dates, parentheses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import calendar, concurrency
from tidemark.streaming import counters


def test_stream_counts_rows_in_any_arrival_order_once(spark, tmp_path):
    """The newest rows land first, and copies fall into other micro-batches months apart."""
    day = dt.date(2025, 1, 1)
    files = [[(1, 12), (2, 11)], [(3, 3), (1, 12)], [(4, 1), (3, 3), (4, 1)]]
    landing, target, progress = (str(tmp_path / n) for n in ("landing", "totals", "progress"))
    for number, rows in enumerate(files):
        lines = [(i, "EUR", day, i, dt.datetime(2025, month, 1)) for i, month in rows]
        spark.createDataFrame(lines, "line_id long, currency string, order_date date, amount int, loaded_at timestamp").select(
            "line_id", "currency", "order_date", F.col("amount").cast("decimal(18,2)"), "loaded_at"
        ).coalesce(1).write.parquet(f"{landing}/{number}")
        counters.start_invoice_daily_totals(spark, f"{landing}/*", target, progress).awaitTermination()
    total = counters.invoice_daily_totals(spark, target).collect()
    assert [(r.currency, r.order_date, int(r.amount), r.lines) for r in total] == [("EUR", day, 10, 4)]


def test_empty_range_has_no_days(spark):
    bounds = spark.sql("select date'2025-03-01' as range_start, date'2025-03-01' as range_end")
    assert calendar.days(bounds).count() == 0


def test_impossible_date_does_not_end_the_query(spark):
    runs = spark.createDataFrame(
        [("a", 20250230, 0, 1), ("a", 20250228, 0, 1)], "server_name string, run_date int, run_time int, run_duration int"
    )
    assert [r.end_s - r.start_s for r in concurrency.run_intervals(runs).collect()] == [1]
