"""Invariants that hold whatever the data: totals reconcile and results do not depend on partitioning."""

import pytest
from compare import tables_dir
from pyspark.sql import functions as F

from tidemark.plans import monitoring, sales


def test_december_ytd_equals_the_year(spark):
    folder = tables_dir("sf0.01")
    report = sales.sales_monthly_report_frame(spark, folder)
    years = report.groupBy("currency", F.year("month").alias("y")).agg(F.sum("amount").alias("total"))
    dec = report.where(F.month("month") == 12).select("currency", F.year("month").alias("y"), "ytd")
    bad = dec.join(years, ["currency", "y"]).where(~F.col("ytd").eqNullSafe(F.col("total")))
    assert dec.count() > 0 and bad.count() == 0


def test_concurrency_sums_to_run_seconds(spark):
    folder = tables_dir("sf0.01")
    busy = monitoring.run_concurrency(spark, folder).agg(F.sum("running")).first()[0]
    runs = monitoring.job_runs(spark, folder).agg(F.sum(F.col("seconds") + 1)).first()[0]
    assert busy == runs


@pytest.mark.parametrize("report, step", [("step_concurrency", 1), ("run_concurrency", 0)])
def test_busy_seconds_take_less_than_a_byte_each(spark, tmp_path, report, step):
    runs = spark.range(60).selectExpr(
        "concat('s', id) AS server_name", "id AS instance_id", f"{step} AS step_id",
        "20250701 AS run_date", "int(id) AS run_time", "60000 AS run_duration",
    )
    runs.write.parquet(str(tmp_path / "job_history.parquet"))
    getattr(monitoring, report)(spark, str(tmp_path)).write.parquet(str(tmp_path / "busy"))
    assert spark.read.parquet(str(tmp_path / "busy")).count() == 60 * (6 * 3600 + 1)
    assert sum(f.stat().st_size for f in (tmp_path / "busy").glob("*.parquet")) < 60 * 6 * 3600
