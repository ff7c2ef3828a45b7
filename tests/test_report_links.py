"""Broken report links: hand-worked cases, and every pair compared on whole extracts."""

import contextlib
import io
import os

import pytest

from tidemark.operators import graph as G
from tidemark.plans import graphs

OBJECTS = "object_id long, database_name string, schema_name string, name string, type string"
USES = "report_path string, report_name string, database_name string, object_name string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text):
    return None if text is None else text.replace("[", "").replace("]", "").strip(" ").lower()


def test_suggestions(spark):
    objects = spark.createDataFrame([
        (5, "Sales", "dbo", "Customer", "U"),
        (5, "Sales", "dbo", "Customer", "U"),
        (4, "Sales", "dbo", "Customers", "V"),
        (3, "Other", "hr", "Kunde", "P"),
        (2, None, None, "Größe", "U"),
        (1, "Sales", "dbo", None, "U"),
    ], OBJECTS)
    uses = spark.createDataFrame([
        ("/a", "known", "[SALES]", " [dbo].[customer] "),
        ("/a", "known anywhere", None, "kunde"),
        ("/a", "renamed", "Sales", "Custome"),
        ("/a", "renamed", "Sales", "Custome"),
        ("/a", "tie", "Sales", "Customerx"),
        ("/a", "other database", "Other", "dbo.Customer"),
        ("/a", "accent", None, "Grösse"),
        ("/a", "far", "Sales", "x" * 40),
        ("/a", "empty", "Other", "[]"),
        ("/a", "no name", "Sales", None),
        ("/a", "no such database", "Gone", "Customer"),
        (None, None, None, "Custommer"),
    ], USES)
    found = G.broken_links(objects, uses).collect()
    assert {(r.report_name, r.suggested_id, r.edits) for r in found} == {
        ("renamed", 5, 1),
        ("tie", 4, 1),  # one letter from both, and the smaller id wins
        ("other database", 3, edits("dbo.customer", "hr.kunde")),
        ("accent", 2, 2),
        ("far", 4, 40),
        ("empty", 3, 5),
        ("no name", None, None),
        ("no such database", None, None),
        (None, 5, 1),
    }
    assert len(found) == 9


def test_compared_names_are_not_held(spark):
    names = spark.createDataFrame([("s", "customer", 2), ("s", "customs", 1)], "scope string, known string, object_id long")
    found = G.closest_names(spark.createDataFrame([("s", "custome")], "scope string, name string"), names)
    assert [tuple(r) for r in found.collect()] == [("s", "custome", 1, 1)]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    steps = plan.getvalue().split("levenshtein")[0].splitlines()  # from the result back to the comparison
    assert "HashAggregate" in next(step for step in reversed(steps) if "Aggregate" in step or "Sort [" in step)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_against_every_pair(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    known = set()
    for r in read("catalog_objects").where("type IN ('U', 'V', 'P', 'FN', 'IF')").collect():
        keys = [r.name] if r.schema_name is None else [r.name, f"{r.schema_name}.{r.name}"]
        known |= {(plain(r.database_name), plain(k), r.object_id) for k in keys}
    want = set()
    for use in read("report_usage").select("report_path", "report_name", "database_name", "object_name").distinct().collect():
        name, database = plain(use.object_name), plain(use.database_name)
        near = [(edits(name, k), i) for d, k, i in known if database in (None, d)]
        best = min(near, default=(None, None))
        if best[0] != 0:
            want.add((*use, best[1], best[0]))
    found = [tuple(r) for r in graphs.broken_report_links(spark, tables).collect()]
    assert len(found) == len(want) > 0 and set(found) == want
