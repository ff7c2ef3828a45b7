"""Where results are written, and how.

Locations come from the session: result tables live under
``tidemark.output.dir`` when set, else under ``spark.sql.warehouse.dir``;
lineage cuts and stream progress live under ``spark.checkpoint.dir``.  On a
cluster both settings name shared storage, so every executor can read what
another one wrote, and a lost executor never loses a committed table.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("tidemark.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, table: str) -> str:
    return f"{output_root(spark)}/{table}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set under the output root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = f"{output_root(spark)}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and forget its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table written earlier (possibly with no rows)."""
    try:
        spark.read.schema("_probe int").parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back a table this library wrote, with its known schema (so an empty table reads as empty)."""
    return spark.read.schema(schema).parquet(path)


def materialize(df: DataFrame, target: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Replace or append to a Parquet table at ``target``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def materialize_all(tables: dict[str, DataFrame], mode: str = "overwrite", parallel: int = 4) -> None:
    """Write several independent tables (target -> frame), submitting the jobs concurrently.

    Spark schedules jobs from different threads side by side, so small
    writes overlap instead of queueing behind each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        for f in [pool.submit(materialize, df, target, mode) for target, df in tables.items()]:
            f.result()


def replace_partitions(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions that ``df`` holds rows for; keep the others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(target)
    )


def latest_per_key(df: DataFrame, keys: list[str], latest: str, within: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``latest`` (exact copies collapse).

    ``within`` names columns that follow from the key and by which the rows are dealt out already.
    """
    w = Window.partitionBy(*(within or []), *keys).orderBy(F.col(latest).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


FILES_PER_PARTITION = 8
LOADS = "load string, committed boolean"


def upsert(
    updates: DataFrame,
    target: str,
    keys: list[str],
    latest: str,
    partition_col: str,
) -> None:
    """Merge ``updates`` into the partitioned table at ``target`` by key, latest row winning.

    ``partition_col`` must follow from the key.  Only partitions that receive
    rows are rewritten.  The merged partitions are first written to a staging
    folder of this load and then swapped in with a dynamic partition
    overwrite.  A log beside the target says which loads are staged and which
    are committed.  If a load stops between the two, the next one folds its
    staged rows in again, however many loads stopped before.
    """
    spark = updates.sparkSession
    load, pending = stage(updates, target, keys, latest, partition_col)
    replace_partitions(read_written(spark, f"{staging_path(target)}/{load}", updates.schema).select(*updates.columns), target, [partition_col])
    _log_loads(spark, target, [load, *pending], committed=True)
    # The staged rows of this load are in the target now; its folder is emptied.
    materialize(spark.createDataFrame([], updates.schema), f"{staging_path(target)}/{load}", "overwrite")


def staging_path(target: str) -> str:
    return target.rstrip("/") + "__staging"


def _log_path(target: str) -> str:
    return target.rstrip("/") + "__loads"


def _log_loads(spark: SparkSession, target: str, loads: list[str], committed: bool) -> None:
    materialize(spark.createDataFrame([(load, committed) for load in loads], LOADS).coalesce(1), _log_path(target), "append")


def _pending_loads(spark: SparkSession, target: str) -> list[str]:
    """Loads that were staged and never committed."""
    if not exists(spark, _log_path(target)):
        return []
    loads = read_written(spark, _log_path(target), LOADS).groupBy("load").agg(F.max("committed").alias("committed"))
    return sorted(r["load"] for r in loads.where("NOT committed").collect())


def stage(updates: DataFrame, target: str, keys: list[str], latest: str, partition_col: str) -> tuple[str, list[str]]:
    """First half of :func:`upsert`: write the merged partitions to a staging folder of their own.

    Returns the name of this load and those of earlier loads whose rows it took over.
    """
    spark = updates.sparkSession
    read = lambda path: read_written(spark, path, updates.schema).select(*updates.columns)
    pending = _pending_loads(spark, target)
    rows = updates
    for load in pending:
        rows = rows.unionByName(read(f"{staging_path(target)}/{load}"))
    if exists(spark, target):
        affected = rows.select(partition_col).distinct()
        rows = rows.unionByName(read(target).join(affected, partition_col, "left_semi").select(*updates.columns))
    # Each partition is written by a few tasks, not by all of them.
    dealt = rows.withColumn("_file", F.pmod(F.xxhash64(*keys), F.lit(FILES_PER_PARTITION))).repartition(partition_col, "_file")
    merged = latest_per_key(dealt, keys, latest, [partition_col, "_file"]).drop("_file")
    load = uuid.uuid4().hex
    materialize(merged, f"{staging_path(target)}/{load}", "overwrite", [partition_col])
    _log_loads(spark, target, [load], committed=False)
    return load, pending
