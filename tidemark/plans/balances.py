"""Semi-additive balance reports: month-end closing balances from daily snapshots.

A balance is a snapshot, never summed over time: the closing balance of a
month is the value on its last calendar day exactly, and a month whose last
day has no snapshot is NULL (no carry-forward).  Exact copies of a snapshot
collapse; distinct rows for one account and day (corrections) add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.operators import time_intelligence as TI
from tidemark.sources import read_table


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_balances")


def daily_balances(snapshots: DataFrame, month_ends_only: bool = True) -> DataFrame:
    """Balance per account and day: exact copies once, corrections for the same day added.

    Closing balances are only ever read on month ends (and a month end n
    months back is again a month end), so by default only month-end
    snapshots are kept - before the shuffle, about one row in thirty.
    """
    snaps = snapshots.where(F.col("snapshot_date") == F.last_day("snapshot_date")) if month_ends_only else snapshots
    return snaps.distinct().groupBy("account_id", "snapshot_date").agg(F.sum("balance").cast(TI.MONEY).alias("balance"))


def _account_months(snapshots: DataFrame) -> DataFrame:
    lo, hi = TI.span(snapshots, "snapshot_date")
    first, last = F.trunc(lo, "month"), F.trunc(hi, "month")
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    return snapshots.select("account_id").distinct().select("account_id", F.explode(months).alias("month")).withColumn(
        "month_end", F.last_day("month")
    )


def closing_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end closing balance per account, only from a snapshot on the month's last day."""
    snaps = _snapshots(spark, tables_dir)
    rows = TI.closing_values(
        daily_balances(snaps), ["account_id"], "snapshot_date", "balance", {"closing": F.col("month_end")}, _account_months(snaps)
    )
    return rows.select("account_id", "month", "closing")


def prior_closing_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end closing balance beside the closing balances a year and a quarter earlier."""
    snaps = _snapshots(spark, tables_dir)
    daily = daily_balances(snaps)
    at = {
        "closing": F.col("month_end"),
        "closing_py": D.months_back("month_end", 12),
        "closing_pq": D.months_back("month_end", 3),
    }
    rows = TI.closing_values(daily, ["account_id"], "snapshot_date", "balance", at, _account_months(snaps))
    return rows.select("account_id", "month", "closing", "closing_py", "closing_pq")
