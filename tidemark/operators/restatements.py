"""Keeping stored daily totals current load by load.

Two tables grow with every batch of loads: the versions of the lines that it
brought, and the changes that these make to the totals.  A line that comes
again with other values takes back its old values and adds the new ones, so
totals never need the lines again.  Both tables are partitioned by batch, and a
repeated batch replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.time_intelligence import MONEY
from tidemark.sources import exists, read_written, replace_partitions

TOTAL = ["currency", "order_date"]
VERSIONS = "line_id bigint, load_date date, currency string, order_date date, amount decimal(18,2), batch string"
CHANGES = f"load_date date, currency string, order_date date, change {MONEY}, lines bigint, lines_added bigint, batch string"


def load_date(loaded_at: Column) -> Column:
    """UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(loaded_at) / 86400).cast("int"))


def apply_loads(lines: DataFrame, target: str, batch: str) -> None:
    """Add the loads in ``lines`` to the totals at ``target``.

    A load is all lines loaded on one date.  Batches must come in the order of
    their loads; a batch that is repeated under its name changes nothing.
    """
    spark = lines.sparkSession
    dated = lines.select("line_id", load_date(F.col("loaded_at")).alias("load_date"), *TOTAL, "amount", "loaded_at")
    values = F.struct(*TOTAL, "amount")
    new = dated.groupBy("line_id", "load_date").agg(F.max_by(values, F.struct("loaded_at", values)).alias("now"), F.lit(True).alias("is_new"))
    versions = target.rstrip("/") + "__lines"
    if exists(spark, versions):
        stored = read_written(spark, versions, VERSIONS).where(F.col("batch") != batch).join(new.select("line_id").distinct(), "line_id", "left_semi")
        new = new.unionByName(stored.select("line_id", "load_date", values.alias("now"), F.lit(False).alias("is_new")))
    before = F.lag("now").over(Window.partitionBy("line_id").orderBy("load_date"))
    changed = new.withColumn("before", before).where("is_new AND NOT now <=> before")
    replace_partitions(changed.select("line_id", "load_date", "now.*", F.lit(batch).alias("batch")), versions, ["batch"])
    step = lambda side, sign, added: F.struct(
        *[F.col(f"{side}.{c}") for c in TOTAL], (F.col(f"{side}.amount") * sign).cast(MONEY).alias("amount"),
        F.lit(sign).alias("lines"), F.lit(added).alias("lines_added"),
    )
    steps = changed.select("load_date", F.inline(F.array(step("now", 1, 1), step("before", -1, 0)))).where("currency IS NOT NULL")
    changes = steps.groupBy("load_date", *TOTAL).agg(
        F.sum("amount").cast(MONEY).alias("change"), F.sum("lines").alias("lines"), F.sum("lines_added").alias("lines_added")
    )
    replace_partitions(changes.withColumn("batch", F.lit(batch)), target, ["batch"])


def stored_totals(spark: SparkSession, target: str) -> DataFrame:
    """The totals after all loads so far, with their number of lines."""
    totals = read_written(spark, target, CHANGES).groupBy(*TOTAL)
    return totals.agg(F.sum("change").cast(MONEY).alias("amount"), F.sum("lines").alias("lines")).where("lines > 0")


def restatements(spark: SparkSession, target: str) -> DataFrame:
    """Each later load that touched a total already stored, with the total before and after it."""
    in_order = Window.partitionBy(*TOTAL).orderBy("load_date")
    after = F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY)
    totals = read_written(spark, target, CHANGES).withColumn("amount_after", after)
    totals = totals.withColumn("amount_before", F.lag("amount_after").over(in_order)).where("amount_before IS NOT NULL")
    return totals.select("load_date", *TOTAL, "amount_before", "amount_after", "lines_added")
