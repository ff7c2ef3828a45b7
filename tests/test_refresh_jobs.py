"""The refresh jobs write all of their tables, and a second run replaces them."""

import pytest
from pyspark.sql import functions as F

from compare import duck, rows, tables_dir
from tidemark.plans import graphs, monitoring, reference_sql

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Reads a table that the jobs wrote; each job ran twice."""
    target = str(tmp_path_factory.mktemp("refreshed"))
    before = spark.conf.get("tidemark.output.dir", None)
    spark.conf.set("tidemark.output.dir", target)
    for job in (monitoring.monitoring_refresh, graphs.schema_report_refresh, graphs.dependency_graph_build):
        for _ in range(2):
            job(spark, tables_dir(FOLDER))
    yield lambda name: spark.read.parquet(f"{target}/{name}")
    if before is None:
        spark.conf.unset("tidemark.output.dir")
    else:
        spark.conf.set("tidemark.output.dir", before)


def same(found, sql):
    want = duck(sql, tables_dir(FOLDER))
    assert len(want)
    got = found.select(*want.columns).toPandas()
    assert sorted(map(repr, rows(got))) == sorted(map(repr, rows(want)))


def test_time_of_day_has_every_second(written):
    same(written("monitoring_time_of_day"), f"SELECT * EXCLUDE (runs_started) FROM ({reference_sql('time_of_day').rstrip().rstrip(';')})")


def test_every_run_has_its_day_in_the_calendar(written):
    runs = written("monitoring_runs").select(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day"))
    first, last = runs.agg(F.min("day"), F.max("day")).first()
    days = written("monitoring_calendar")
    found = days.agg(F.min("date"), F.max("date"), F.count("*"), F.count_distinct("date")).first()
    assert tuple(found) == (first, last, (last - first).days + 1, (last - first).days + 1)


def test_graph_nodes_and_exports(written):
    same(written("graph_nodes"), """
        SELECT 'object:' || object_id AS id, 'object' AS kind, type, database_name, schema_name, name
        FROM catalog_objects WHERE type IN ('U', 'V')
        UNION ALL
        SELECT 'report:' || report_name, 'report', coalesce(min(report_type), 'SSRS'), NULL, NULL, report_name
        FROM report_usage GROUP BY report_name""")
    nodes, edges = written("graph_nodes"), written("graph_edges")
    ids = lambda df, column="id": sorted(r[0] for r in df.select(column).collect())
    objects = nodes.where("kind = 'object'")
    assert ids(written("graph_export_nodes")) == ids(written("graph_export_parent_nodes"), "parent_id") == ids(objects)
    assert ids(written("graph_export_reports")) == ids(nodes.where("kind = 'report'"))
    for table, kind in (("graph_export_edges", "references"), ("graph_export_usage", "uses")):
        part = edges.where(F.col("edge_type") == kind)
        assert sorted(map(repr, written(table).collect())) == sorted(map(repr, part.collect())) != []
    for end in ("src", "dst"):
        assert edges.join(nodes, edges[end] == nodes["id"], "left_anti").isEmpty()
