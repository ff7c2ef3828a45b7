"""Loads and checks of the reporting models: objects from a named source, and keys without a partner."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import collapse_copies, read_source, read_table, table_path

PARENT_OBJECTS = """
    SELECT object_id, concat('object:', object_id) AS node, schema_name, name, type_desc
    FROM {source} WHERE type IN ('U', 'V')
"""
PARENT_NAMES = {
    "object_id": "parent_object_id",
    "node": "parent_node_id",
    "schema_name": "parent_object_schema",
    "name": "parent_object_name",
    "type_desc": "object_type",
}
PARENT_TYPES = {"parent_object_id": "bigint"} | dict.fromkeys(list(PARENT_NAMES.values())[1:], "string")


def load_objects(spark: SparkSession, location: str, query: str, names: dict[str, str], types: dict[str, str]) -> DataFrame:
    """The renamed and cast columns of a query on the source at ``location``."""
    return read_source(spark, location, query=query, rename=names, types=types).select(*names.values())


def parent_objects_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and views as the parent side of the table relations report."""
    return load_objects(spark, table_path(tables_dir, "catalog_objects"), PARENT_OBJECTS, PARENT_NAMES, PARENT_TYPES)


def unmatched_keys(relationship: str, rows: DataFrame, keys: list[str], others: DataFrame, other_keys: list[str]) -> DataFrame:
    """One row: how many ``rows`` there are, how many find no partner in ``others``, and how many keys these have.

    Rows are counted per key before the join, so a frequent key is one row in it.
    """
    named = [f"_k{i}" for i in range(len(keys))]
    counts = rows.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, named)]).agg(F.count(F.lit(1)).alias("_rows"))
    known = others.select(*[F.col(k).alias(n) for k, n in zip(other_keys, named)]).distinct().withColumn("_known", F.lit(True))
    lost = F.col("_known").isNull()
    return counts.join(known, named, "left").agg(
        F.lit(relationship).alias("relationship"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(lost, F.col("_rows"))), F.lit(0)).cast("long").alias("unmatched_rows"),
        F.count_if(lost).alias("unmatched_keys"),
    )


def model_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of the monitoring, sales and graph models refer to something that is not there."""
    history, jobs, steps, schedules, lines, products, key_columns, objects = (
        read_table(spark, tables_dir, name)
        for name in (
            "job_history", "agent_jobs", "job_steps", "job_schedules",
            "invoice_lines", "products", "foreign_key_columns", "catalog_objects",
        )
    )
    job, step = ["server_name", "job_id"], ["server_name", "job_id", "step_id"]
    runs = collapse_copies(history.select("instance_id", *step))
    lines = collapse_copies(lines.select("line_id", "product_key"))
    audits = [
        unmatched_keys("runs to jobs", runs.where("step_id = 0"), job, jobs, job),
        unmatched_keys("step runs to steps", runs.where("step_id > 0"), step, steps, step),
        unmatched_keys("steps to jobs", steps, job, jobs, job),
        unmatched_keys("schedules to jobs", schedules, job, jobs, job),
        unmatched_keys("lines to products", lines, ["product_key"], products, ["product_key"]),
        unmatched_keys("key columns to objects", key_columns, ["referenced_object_id"], objects, ["object_id"]),
    ]
    return reduce(DataFrame.unionByName, audits)
