"""Dependency-graph and catalog reports over catalog extracts from many databases."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import catalog as CT
from tidemark.operators import graph as G
from tidemark.sources import materialize_all, output_path, read_table, read_written, replace_partitions

log = logging.getLogger(__name__)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    nodes = G.graph_nodes(_t(spark, tables_dir, "catalog_objects"))
    return nodes, G.graph_edges(nodes, _t(spark, tables_dir, "foreign_key_columns"))


def match_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dependency edge with schema and name of both end tables."""
    return G.match_edges(*_graph(spark, tables_dir))


def _busiest(edges: DataFrame, end: str) -> Column:
    """The node at ``end`` of the most edges (smallest id on ties), as a scalar."""
    g = edges.groupBy(end).agg(F.count(F.lit(1)).alias("n"))
    return g.agg(F.min_by(end, F.struct(-F.col("n"), F.col(end)))).scalar()


def upstream_neighbors(spark: SparkSession, tables_dir: str, object_id: int | None = None) -> DataFrame:
    """Tables referenced by ``object_id`` (by default the table with the most foreign keys)."""
    nodes, edges = _graph(spark, tables_dir)
    target = F.lit(object_id) if object_id is not None else _busiest(edges, "dst")
    return G.upstream_neighbors(nodes, edges, target)


def downstream_neighbors(spark: SparkSession, tables_dir: str, object_id: int | None = None) -> DataFrame:
    """Tables depending on ``object_id`` (by default the most referenced table)."""
    nodes, edges = _graph(spark, tables_dir)
    target = F.lit(object_id) if object_id is not None else _busiest(edges, "src")
    return G.downstream_neighbors(nodes, edges, target)


def reference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each table is referenced by foreign keys, for tables referenced at least once."""
    return G.reference_counts(*_graph(spark, tables_dir))


def two_hop_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two-edge dependency path a -> b -> c with both constraint names."""
    return G.two_hop_paths(*_graph(spark, tables_dir))


def table_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every direct or transitive dependency of every table with its fewest steps."""
    _, edges = _graph(spark, tables_dir)
    return G.ancestors(edges)


def _user_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    nodes = G.graph_nodes(_t(spark, tables_dir, "catalog_objects"), ["U"])
    return nodes, G.graph_edges(nodes, _t(spark, tables_dir, "foreign_key_columns"))


def table_load_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which tables can be loaded without breaking foreign keys; tables in a circle stay together."""
    found = G.load_order(*_user_tables(spark, tables_dir))
    return found.select("object_id", "database_name", "schema_name", "name", "group_id", "group_size", "level")


def join_paths(spark: SparkSession, tables_dir: str, object_id: int | None = None) -> DataFrame:
    """How to join ``object_id`` (by default the most referenced table) to every table it is connected with."""
    nodes, edges = _user_tables(spark, tables_dir)
    links = edges.where("src <> dst").join(join_conditions(spark, tables_dir), "constraint_object_id")
    links = links.select("src", "dst", "constraint_object_id", "condition")
    start = F.lit(object_id) if object_id is not None else _busiest(links, "src")
    found = G.join_paths(links, start).join(nodes.select("object_id", "name"), "object_id")
    return found.select("object_id", "name", "joins", "previous_id", "constraint_object_id", "join_path")


LINEAGE_SCHEMA = "seed_id bigint, id bigint, name string, previous_name string, depth int"


def table_lineage(spark: SparkSession, tables_dir: str, max_depth: int = 500) -> DataFrame:
    """Walks back from every table; a warning and no rows when some walk would exceed ``max_depth`` edges."""
    nodes, edges = _graph(spark, tables_dir)
    try:
        return G.lineage(nodes, edges, max_depth)
    except G.WalkTooLong as cause:
        log.warning("no table lineage: %s", cause)
        return spark.createDataFrame([], LINEAGE_SCHEMA)


def _uses(spark: SparkSession, tables_dir: str, nodes: DataFrame) -> DataFrame:
    return G.resolve_uses(nodes, _t(spark, tables_dir, "report_usage"))


def report_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a parent table and a report that touch the same child table."""
    nodes, edges = _graph(spark, tables_dir)
    return G.report_impact(edges, _uses(spark, tables_dir, nodes))


def broken_report_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report uses of objects that the catalog lacks, with the object most similar in name, to repair reports after renames."""
    objects = G.graph_nodes(_t(spark, tables_dir, "catalog_objects"), G.REPORT_SOURCE_KINDS)
    return G.broken_links(objects, _t(spark, tables_dir, "report_usage"))


def referenced_column_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referenced column names per pair of referencing and referenced tables."""
    return CT.referenced_column_lists(_t(spark, tables_dir, "foreign_key_columns"), _t(spark, tables_dir, "catalog_columns"))


def join_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join condition text of every foreign key whose columns all resolve."""
    return CT.join_conditions(
        _t(spark, tables_dir, "foreign_key_columns"), _t(spark, tables_dir, "catalog_objects"), _t(spark, tables_dir, "catalog_columns")
    )


def table_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User tables with dates, description, name suffix, bracketed name and row count."""
    return CT.table_inventory(_t(spark, tables_dir, "catalog_objects"))


def column_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of user tables with formatted type, DDL fragment, flags, default and comment."""
    return CT.column_dictionary(_t(spark, tables_dir, "catalog_objects"), _t(spark, tables_dir, "catalog_columns"))


def dependency_graph_frames(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Node, edge, report and usage tables of the dependency graph, plus flat exports."""
    nodes, edges = _graph(spark, tables_dir)
    usage = _t(spark, tables_dir, "report_usage")
    node_id = F.concat(F.lit("object:"), F.col("object_id").cast("string"))
    object_nodes = nodes.select(node_id.alias("id"), F.lit("object").alias("kind"), "type", "database_name", "schema_name", "name")
    reports = usage.groupBy("report_name").agg(
        F.min("report_path").alias("report_path"),
        F.coalesce(F.min("report_type"), F.lit("SSRS")).alias("type"),
    )
    report_id = F.concat(F.lit("report:"), F.col("report_name"))
    report_nodes = reports.select(
        report_id.alias("id"), F.lit("report").alias("kind"), "type",
        F.lit(None).cast("string").alias("database_name"), F.lit(None).cast("string").alias("schema_name"),
        F.col("report_name").alias("name"),
    )
    detail = CT.referenced_columns_text(_t(spark, tables_dir, "foreign_key_columns"), _t(spark, tables_dir, "catalog_columns"))
    ref_edges = edges.join(detail, "constraint_object_id", "left").select(
        F.concat(F.lit("object:"), F.col("src").cast("string")).alias("src"),
        F.concat(F.lit("object:"), F.col("dst").cast("string")).alias("dst"),
        F.lit("references").alias("edge_type"),
        F.col("constraint_name").alias("label"),
        "detail",
    )
    uses = G.resolve_uses(nodes, usage)
    use_edges = uses.select(
        F.concat(F.lit("report:"), F.col("report_name")).alias("src"),
        F.concat(F.lit("object:"), F.col("object_id").cast("string")).alias("dst"),
        F.lit("uses").alias("edge_type"),
        F.lit(None).cast("string").alias("label"),
        F.col("used_for").alias("detail"),
    )
    all_nodes = object_nodes.unionByName(report_nodes)
    return {
        "graph_nodes": all_nodes,
        "graph_edges": ref_edges.unionByName(use_edges),
        "graph_export_nodes": object_nodes.select("id", "type", "schema_name", "name"),
        "graph_export_parent_nodes": object_nodes.select(
            F.col("id").alias("parent_id"), F.col("type").alias("parent_type"),
            F.col("schema_name").alias("parent_schema"), F.col("name").alias("parent_name"),
        ),
        "graph_export_edges": ref_edges,
        "graph_export_reports": report_nodes.select("id", "name", "type"),
        "graph_export_usage": use_edges,
    }


def dependency_graph_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the graph's node and edge tables and flat exports; return the edge table."""
    frames = dependency_graph_frames(spark, tables_dir)
    materialize_all({output_path(spark, name): df for name, df in frames.items()})
    return read_written(spark, output_path(spark, "graph_edges"), frames["graph_edges"].schema)


def relationship_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each foreign key between user tables with both tables' names and sizes and its join condition."""
    return CT.relationship_report(
        _t(spark, tables_dir, "catalog_objects"), _t(spark, tables_dir, "foreign_key_columns"), _t(spark, tables_dir, "catalog_columns")
    )


def schema_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table inventory, column dictionary and relationship report; return the last."""
    target = output_path(spark, "schema_relationships")
    report = relationship_report(spark, tables_dir)
    materialize_all({
        output_path(spark, "schema_tables"): table_inventory(spark, tables_dir),
        output_path(spark, "schema_columns"): column_dictionary(spark, tables_dir),
        target: report,
    })
    return read_written(spark, target, report.schema)


def catalog_size_frame(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    return CT.size_snapshot(_t(spark, tables_dir, "catalog_objects"), F.lit(as_of).cast("timestamp_ntz"))


def catalog_size_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Append a dated size snapshot to the size history (a rerun replaces that snapshot); return it.

    ``as_of`` defaults to the latest modification time in the catalog, so the
    run never reads the clock.
    """
    if as_of is None:
        stamp = _t(spark, tables_dir, "catalog_objects").agg(F.max("modify_date")).scalar()
        snap = CT.size_snapshot(_t(spark, tables_dir, "catalog_objects"), stamp)
    else:
        snap = catalog_size_frame(spark, tables_dir, as_of)
    snap = snap.withColumn("snapshot_key", F.col("snapshot_date_key").cast("long") * 1000000 + F.col("snapshot_time_key"))
    target = output_path(spark, "catalog_size_history")
    replace_partitions(snap, target, ["snapshot_key"])
    history = read_written(spark, target, snap.schema)
    latest = snap.select("snapshot_key").distinct()
    return history.join(latest, "snapshot_key", "left_semi").drop("snapshot_key")
