"""Keyed loads: validation and quarantine, idempotent reruns, overlapping inputs and resume after a stop."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from tidemark.sources import SCHEMAS, read_written, stage, upsert
from tidemark.sources.sinks import FILES_PER_PARTITION


def history_rows(spark, rows):
    base = dict(job_id="J", step_id=0, step_name="(Job outcome)", sql_message_id=0, sql_severity=0, message="m",
                run_status=1, run_date=20250701, run_time=120000, run_duration=10, retries_attempted=0,
                collected_at=dt.datetime(2025, 7, 2))
    full = [{**base, **r} for r in rows]
    cols = [c.split()[0] for c in SCHEMAS["job_history"].split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in full], SCHEMAS["job_history"])


def paths():
    root = tempfile.mkdtemp(prefix="tidemark-ingest-")
    return f"{root}/history", f"{root}/quarantine"


def test_two_stops_in_a_row_lose_nothing(spark):
    target, _ = paths()
    rows = lambda *ids: spark.createDataFrame([(i, i * 10, i // 5) for i in ids], "id long, version long, block long")
    upsert(rows(1, 2), target, ["id"], "version", "block")
    stage(rows(3), target, ["id"], "version", "block")
    stage(rows(4, 7), target, ["id"], "version", "block")
    upsert(rows(12), target, ["id"], "version", "block")
    found = read_written(spark, target, "id long, version long, block long")
    assert sorted(r.id for r in found.collect()) == [1, 2, 3, 4, 7, 12]


def test_each_block_is_written_by_a_few_tasks(spark):
    target, _ = paths()
    rows = spark.range(4000).select("id", F.lit(1).alias("version"), (F.col("id") % 2).alias("block")).repartition(40)
    upsert(rows, target, ["id"], "version", "block")
    assert spark.read.parquet(target).select(F.input_file_name()).distinct().count() <= 2 * FILES_PER_PARTITION
