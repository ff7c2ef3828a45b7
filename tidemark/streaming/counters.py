"""Streaming counters over arriving extracts: exactly-once, restartable, late rows included.

Both jobs follow one pattern:

* read the landing folder as a file stream with the declared schema, files
  in arrival order (``maxFilesPerTrigger`` bounds a micro-batch);
* leave out rows whose key was counted before: the keys of each micro-batch are
  kept in a table beside the result, so a repeated row is known however late
  or out of order it arrives, and no row is ever too late to count.  The table
  is partitioned by a block of the numeric key, and a batch reads only the
  blocks that its own rows fall into;
* aggregate the rest to partial counts and write them as the batch's own
  partition of a delta table.  A batch replayed after a failure ignores the
  keys it wrote itself and replaces both of its partitions.

The result is the sum of the deltas per key; :func:`compact` folds committed
deltas into a base snapshot so that reads stay cheap as the stream ages.  Rows collected days
after their run simply add to their (old) key in a later batch, so no
aggregation state is kept and the age of a run never drops a row; progress
lives in the checkpoint folder, so a restarted query resumes after the last
committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.functions.packed import packed_date
from tidemark.operators import jobs as J
from tidemark.operators.time_intelligence import MONEY
from tidemark.sources import SCHEMAS, cut_lineage, exists, materialize, read_written, replace_partitions


BLOCK_KEYS = 1_000_000


def _write_batch(rows: DataFrame, batch_id: int, target: str, also_by: Sequence[str] = ()) -> None:
    replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), target, ["batch_id", *also_by])


def _delta_writer(
    target: str, key: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch's new rows; the last column of ``key`` is a number."""
    counted_dir = target.rstrip("/") + "__counted"
    block = F.floor(F.col(key[-1]) / BLOCK_KEYS).cast("long")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(list(key))
        if exists(batch.sparkSession, counted_dir):
            schema = StructType(fresh.select(*key).schema.fields).add("batch_id", "long").add("key_block", "long")
            counted = read_written(batch.sparkSession, counted_dir, schema)
            blocks = [r[0] for r in batch.select(block).distinct().collect()]  # a few for each million keys
            counted = counted.where((F.col("batch_id") < batch_id) & F.col("key_block").isin(blocks))
            fresh = fresh.join(counted.select(*key), list(key), "left_anti")
        fresh = cut_lineage(fresh)
        _write_batch(fresh.select(*key, block.alias("key_block")), batch_id, counted_dir, ["key_block"])
        _write_batch(aggregate(fresh), batch_id, target)

    return write


def _start(
    spark: SparkSession,
    table: str,
    source_dir: str,
    target: str,
    checkpoint: str,
    key: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
    files_per_batch: int,
    available_now: bool,
) -> StreamingQuery:
    stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = prepare(stream).writeStream.foreachBatch(_delta_writer(target, key, aggregate)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _current(spark: SparkSession, target: str, schema: str, key: Sequence[str], sums: dict[str, str]) -> DataFrame:
    """Sum of the newest base snapshot (if any) and every delta committed after it."""
    deltas = read_written(spark, target, schema)
    base_dir = target.rstrip("/") + "__base"
    parts = [deltas]
    if exists(spark, base_dir):
        base = read_written(spark, base_dir, schema.replace("batch_id bigint", "upto bigint"))
        upto = base.agg(F.max("upto")).first()[0]
        if upto is not None:
            parts = [deltas.where(F.col("batch_id") > upto).drop("batch_id"), base.where(F.col("upto") == upto).drop("upto")]
    rows = parts[0].drop("batch_id") if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(*key).agg(*[F.sum(c).cast(t).alias(c) for c, t in sums.items()])


def compact(spark: SparkSession, target: str, schema: str, key: Sequence[str], sums: dict[str, str]) -> None:
    """Fold every committed delta into a new base snapshot stamped with the last batch it holds.

    Readers then read one base plus the deltas committed after it, so the
    cost of reading the counts stops growing with the age of the stream.
    Run it between micro-batches or from a separate job; a rerun only
    rewrites the same snapshot.
    """
    upto = read_written(spark, target, schema).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return
    current = _current(spark, target, schema, key, sums).withColumn("upto", F.lit(upto).cast("long"))
    (
        cut_lineage(current)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upto")
        .parquet(target.rstrip("/") + "__base")
    )


RUN_COUNT_KEY = ["server_name", "job_id", "run_day", "hour"]
RUN_COUNT_SCHEMA = "server_name string, job_id string, run_day date, hour int, runs bigint, failures bigint, batch_id bigint"
RUN_COUNT_SUMS = {"runs": "long", "failures": "long"}


def _run_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*RUN_COUNT_KEY).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("run_status") == 0).alias("failures")
    )


def start_history_failures(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream job outcomes into hourly run and failure counts per job (deltas at ``target``)."""

    def prepare(s: DataFrame) -> DataFrame:
        return s.where(F.col("step_id") == 0).select(
            "server_name", "instance_id", "job_id", "run_status",
            packed_date("run_date").alias("run_day"), F.floor(F.col("run_time") / 10000).cast("int").alias("hour"),
        )

    return _start(
        spark, "job_history", source_dir, target, checkpoint, ["server_name", "instance_id"],
        prepare, _run_counts, files_per_batch, available_now,
    )


def history_failure_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current hourly run and failure counts: the sum of all committed deltas."""
    return _current(spark, target, RUN_COUNT_SCHEMA, RUN_COUNT_KEY, RUN_COUNT_SUMS)


def compact_history_failures(spark: SparkSession, target: str) -> None:
    """Fold the committed hourly deltas into a base snapshot."""
    compact(spark, target, RUN_COUNT_SCHEMA, RUN_COUNT_KEY, RUN_COUNT_SUMS)


DAILY_KEY = ["currency", "order_date"]
DAILY_SCHEMA = "currency string, order_date date, amount decimal(28,2), lines bigint, batch_id bigint"
DAILY_SUMS = {"amount": MONEY, "lines": "long"}


def _daily_totals(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*DAILY_KEY).agg(F.sum("amount").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("lines"))


def start_invoice_daily_totals(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream sales lines into daily totals per currency (deltas at ``target``)."""

    def prepare(s: DataFrame) -> DataFrame:
        return s.select("line_id", "currency", "order_date", "amount")

    return _start(
        spark, "invoice_lines", source_dir, target, checkpoint, ["line_id"],
        prepare, _daily_totals, files_per_batch, available_now,
    )


def invoice_daily_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current daily totals per currency: the sum of all committed deltas."""
    return _current(spark, target, DAILY_SCHEMA, DAILY_KEY, DAILY_SUMS)


def compact_invoice_daily_totals(spark: SparkSession, target: str) -> None:
    """Fold the committed daily deltas into a base snapshot."""
    compact(spark, target, DAILY_SCHEMA, DAILY_KEY, DAILY_SUMS)


FAILURE_SCHEMA = "server_name string, instance_id bigint, job_id string, moment timestamp_ntz, batch_id bigint"
BURST_SCHEMA = "server_name string, burst_start timestamp_ntz, burst_end timestamp_ntz, failures bigint, jobs bigint"


def start_failure_bursts(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream failed job outcomes into a table at ``target``, each once, however late it arrives."""
    return _start(
        spark, "job_history", source_dir, target, checkpoint, J.RUN_KEY, J.failures, lambda fresh: fresh, files_per_batch, available_now
    )


def refresh_failure_bursts(spark: SparkSession, target: str) -> DataFrame:
    """Write the bursts of all failures collected at ``target`` to a table beside it, and return that table.

    A late failure can join two bursts, so bursts are formed from the failures and not from earlier bursts.
    """
    bursts = target.rstrip("/") + "__bursts"
    materialize(J.failure_bursts(read_written(spark, target, FAILURE_SCHEMA).drop("batch_id")), bursts)
    return read_written(spark, bursts, BURST_SCHEMA)
