"""Table dependency graphs built from catalog foreign keys, with pattern and path queries.

Nodes are tables and views; an edge runs **from the referenced table to the
referencing table**, one per foreign key, parallel edges kept.  Fixed
patterns (an edge, a two-edge path, an edge meeting a report use) are
equi-joins on node ids.  Variable-length walks are a frontier loop: one
join per level, with the frontier kept as (seed, node, walk count) so that
walks sharing a prefix are carried once, and each level materialised in the
checkpoint folder so no level is computed twice and the plan stays small
however deep the walk goes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources import cut_lineage

NODE_KINDS = ("U", "V")
REPORT_SOURCE_KINDS = (*NODE_KINDS, "P", "FN", "IF")  # procedures and functions feed reports too
WALKS_PER_LOT = 10_000
NAME_PARTS = 16
PIECE_EDGES = 100_000  # edges that one task orders by itself


class WalkTooLong(RuntimeError):
    """A walk would exceed the allowed number of edges (the graph has a cycle or is too deep)."""


def graph_nodes(objects: DataFrame, kinds: Sequence[str] = NODE_KINDS) -> DataFrame:
    """Tables and views as nodes: object_id, database, schema, name and type."""
    return objects.where(F.col("type").isin(*kinds)).select(
        "object_id", "database_name", "schema_name", "name", "type"
    )


def constraints(fk_columns: DataFrame) -> DataFrame:
    """One row per foreign key with its name and both tables (repeated on each of its column rows)."""
    return fk_columns.select(
        "constraint_object_id", "constraint_name",
        F.col("referenced_object_id").alias("src"), F.col("parent_object_id").alias("dst"),
    ).distinct()


def graph_edges(nodes: DataFrame, fk_columns: DataFrame) -> DataFrame:
    """One edge per foreign key whose two tables are both nodes: referenced -> referencing."""
    ids = nodes.select("object_id")
    c = constraints(fk_columns)
    c = c.join(ids.withColumnRenamed("object_id", "src"), "src", "left_semi")
    return c.join(ids.withColumnRenamed("object_id", "dst"), "dst", "left_semi").select(
        "constraint_object_id", "constraint_name", "src", "dst"
    )


def _ends(nodes: DataFrame, prefix: str) -> DataFrame:
    return nodes.select(
        F.col("object_id").alias(f"{prefix}_id"),
        F.col("schema_name").alias(f"{prefix}_schema"),
        F.col("name").alias(f"{prefix}_name"),
    )


def match_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every ``(src)-[edge]->(dst)`` with both end tables' schema and name."""
    e = edges.withColumnsRenamed({"src": "src_id", "dst": "dst_id"})
    return (
        e.join(_ends(nodes, "src"), "src_id")
        .join(_ends(nodes, "dst"), "dst_id")
        .select("constraint_object_id", "src_id", "src_schema", "src_name", "dst_id", "dst_schema", "dst_name", "constraint_name")
    )


def upstream_neighbors(nodes: DataFrame, edges: DataFrame, object_id: int) -> DataFrame:
    """The tables a given table references: edges ending at it, named by their source."""
    e = edges.where(F.col("dst") == object_id)
    return e.join(nodes, e["src"] == nodes["object_id"]).select(
        "constraint_object_id", "object_id", "schema_name", "name", "constraint_name"
    )


def downstream_neighbors(nodes: DataFrame, edges: DataFrame, object_id: int) -> DataFrame:
    """The tables depending on a given table: edges leaving it, named by their target."""
    e = edges.where(F.col("src") == object_id)
    return e.join(nodes, e["dst"] == nodes["object_id"]).select(
        "constraint_object_id", "object_id", "schema_name", "name", "constraint_name"
    )


def reference_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Out-degree of every node referenced at least once (parallel edges and self-references count)."""
    deg = edges.groupBy(F.col("src").alias("object_id")).agg(F.count(F.lit(1)).alias("refs"))
    return deg.join(nodes, "object_id").select("object_id", "schema_name", "name", "refs").orderBy(F.desc("refs"), "object_id")


def two_hop_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every ordered pair of edges ``a -> b -> c`` with names and both constraint names."""
    e1 = edges.select(F.col("src").alias("a_id"), F.col("dst").alias("b_id"), F.col("constraint_name").alias("first_constraint"))
    e2 = edges.select(F.col("src").alias("b_id"), F.col("dst").alias("c_id"), F.col("constraint_name").alias("second_constraint"))
    names = nodes.select("object_id", "name")
    p = e1.join(e2, "b_id")
    for end in ("a", "b", "c"):
        p = p.join(names.withColumnsRenamed({"object_id": f"{end}_id", "name": f"{end}_name"}), f"{end}_id")
    return p.select("a_id", "a_name", "b_id", "b_name", "c_id", "c_name", "first_constraint", "second_constraint")


def ancestors(edges: DataFrame) -> DataFrame:
    """Transitive dependencies with the fewest steps: (object_id, ancestor_id, min_depth).

    x depends on y at depth 1 when an edge runs from y to x (self-references
    dropped).  Semi-naive iteration: each level extends only the pairs found
    at the previous level and keeps the ones not seen before, so a cycle
    ends when it closes.  Each level is written once to the checkpoint
    folder; the known pairs are the union of the level tables.
    """
    e = cut_lineage(
        edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("mid"), F.col("src").alias("ancestor_id")).distinct()
    )
    frontier = cut_lineage(e.select(F.col("mid").alias("object_id"), "ancestor_id"))
    levels = [frontier.withColumn("min_depth", F.lit(1))]
    depth = 1
    while True:
        known = levels[0]
        for lv in levels[1:]:
            known = known.unionByName(lv)
        step = frontier.withColumnRenamed("ancestor_id", "mid").join(e, "mid").select("object_id", "ancestor_id").distinct()
        new = cut_lineage(step.join(known.select("object_id", "ancestor_id"), ["object_id", "ancestor_id"], "left_anti"))
        if new.isEmpty():
            break
        depth += 1
        levels.append(new.withColumn("min_depth", F.lit(depth)))
        frontier = new
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("object_id", "ancestor_id", F.col("min_depth").cast("int"))


def has_cycle(edges: DataFrame, max_rounds: int) -> bool:
    """True when the edges (self-references excluded) hold a cycle or a path longer than ``max_rounds``.

    Kahn-style peeling on edges only: each round drops the edges leaving
    nodes that no remaining edge enters.  A DAG empties after as many rounds
    as its longest path; a cycle never empties, so the remaining edge set
    stops shrinking.  Each round is one semi-join, with the lineage cut.
    """
    e = cut_lineage(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    left = e.count()
    for _ in range(max_rounds + 1):
        if left == 0:
            return False
        entered = e.select(F.col("dst").alias("src")).distinct()
        e = cut_lineage(e.join(entered, "src", "left_semi"))
        remaining = e.count()
        if remaining == left:
            return True
        left = remaining
    return left > 0


def connected_groups(edges: DataFrame) -> DataFrame:
    """Strongly connected components: (``object_id``, ``group_id``), the smallest id that it reaches and that reaches it.

    Each round spreads two labels until they rest: the smallest id that
    reaches a node and the smallest id that it reaches.  Where both are the
    same id, the node is in that id's component.  Nodes of one component
    always agree in both labels, so edges between nodes that do not are
    dropped, and the next round goes on with the rest.  Nodes left without
    edges are components of their own and have no row.
    """
    e = cut_lineage(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    groups = edges.select(F.col("src").alias("object_id"), F.col("src").alias("group_id")).limit(0)
    while not e.isEmpty():
        both_ways = cut_lineage(
            e.select(F.col("src").alias("from"), F.col("dst").alias("object_id"), F.lit(True).alias("forward"))
            .unionByName(e.select(F.col("dst").alias("from"), F.col("src").alias("object_id"), F.lit(False).alias("forward")))
        )
        labels = both_ways.select("object_id", F.col("object_id").alias("reached_by"), F.col("object_id").alias("reaches")).distinct()
        changed = True
        while changed:
            sent = both_ways.join(labels.withColumnRenamed("object_id", "from"), "from").select(
                "object_id",
                F.when(F.col("forward"), F.col("reached_by")).alias("reached_by"),
                F.when(~F.col("forward"), F.col("reaches")).alias("reaches"),
                F.lit(None).cast("struct<a:bigint,b:bigint>").alias("before"),
            )
            kept = labels.select("*", F.struct(F.col("reached_by").alias("a"), F.col("reaches").alias("b")).alias("before"))
            labels = cut_lineage(sent.unionByName(kept).groupBy("object_id").agg(
                F.min("reached_by").alias("reached_by"), F.min("reaches").alias("reaches"), F.max("before").alias("before")
            ))
            changed = not labels.where("reached_by <> before.a OR reaches <> before.b").isEmpty()
            labels = labels.drop("before")
        found = labels.where("reached_by = reaches")
        groups = groups.unionByName(found.select("object_id", F.col("reaches").alias("group_id")))
        open_ = labels.where("reached_by <> reaches").select("object_id", F.struct("reached_by", "reaches").alias("labels"))
        e = cut_lineage(
            e.join(open_.withColumnsRenamed({"object_id": "src", "labels": "_l"}), "src")
            .join(open_.withColumnsRenamed({"object_id": "dst", "labels": "_r"}), "dst")
            .where("_l = _r").select("src", "dst")
        )
    return groups


def levels(edges: DataFrame) -> DataFrame:
    """(``object_id``, ``level``) for every node that an edge enters in a graph without cycles: the longest path to it.

    Each round drops the edges that leave nodes no remaining edge enters; a
    node's level is the number of rounds in which an edge still enters it.
    """
    e = cut_lineage(edges.select("src", "dst").distinct())
    rounds = [e.select(F.col("dst").alias("object_id"), F.lit(0).alias("level")).limit(0)]
    while not e.isEmpty():
        entered = e.select("dst").distinct()
        rounds.append(entered.select(F.col("dst").alias("object_id"), F.lit(len(rounds)).alias("level")))
        e = cut_lineage(e.join(entered.withColumnRenamed("dst", "src"), "src", "left_semi"))
    every = reduce(DataFrame.unionByName, rounds)
    return every.groupBy("object_id").agg(F.max("level").alias("level"))


def components(edges: DataFrame) -> DataFrame:
    """Each linked ``node`` with ``root``, the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    graph turns into stars in a number of rounds that grows with the
    logarithm of its size, and never holds more links than at the start.
    """

    def hand_over(links: DataFrame, larger: bool) -> DataFrame:
        both = links.union(links.select("b", "a")) if larger else links
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        handed = both.join(least, "a")
        if larger:
            handed = handed.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            handed = handed.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b"))
            )
        return handed.where("a > b").distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())

    stars = cut_lineage(edges)
    before, now = None, state(stars)
    while now != before:
        stars = cut_lineage(hand_over(hand_over(stars, larger=True), larger=False))
        before, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _order_of_piece(src: Sequence[int], dst: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """(node, group, level) of the nodes of a few edges, by Tarjan's algorithm, which ends every group after those it depends on."""
    needs: dict[int, list[int]] = {node: [] for node in {*src, *dst}}
    for a, b in zip(src, dst):
        needs[b].append(a)
    found: dict[int, int] = {}
    lowest: dict[int, int] = {}
    level: dict[int, int] = {}
    open_: list[int] = []
    for start in needs:
        path = [] if start in found else [(start, iter(needs[start]))]
        while path:
            node, rest = path[-1]
            if node not in found:
                found[node] = lowest[node] = len(found)
                open_.append(node)
            for other in rest:
                if other not in found:
                    path.append((other, iter(needs[other])))
                    break
                if other not in level:
                    lowest[node] = min(lowest[node], found[other])
            else:
                path.pop()
                if path:
                    lowest[path[-1][0]] = min(lowest[path[-1][0]], lowest[node])
                if lowest[node] == found[node]:
                    group: set[int] = set()
                    while node not in group:
                        group.add(open_.pop())
                    height = max((level[other] + 1 for member in group for other in needs[member] if other not in group), default=0)
                    for member in group:
                        level[member] = height
                        yield member, min(group), height


def _order_of_pieces(edges: DataFrame) -> DataFrame:
    """(``object_id``, ``group_id``, ``level``) where every ``piece`` of the graph is small enough for one task."""

    def order(piece: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_order_of_piece(piece["src"].tolist(), piece["dst"].tolist()), columns=["object_id", "group_id", "level"])

    return edges.groupBy("piece").applyInPandas(order, "object_id long, group_id long, level int")


def _order_by_rounds(edges: DataFrame) -> DataFrame:
    """The same for a graph of any size, in as many rounds of joins as its paths are long."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("object_id")).distinct()
    members = ends.join(connected_groups(edges), "object_id", "left")
    members = cut_lineage(members.select("object_id", F.coalesce("group_id", "object_id").alias("group_id")))
    group_of = lambda end: members.select(F.col("object_id").alias(end), F.col("group_id").alias(f"{end}_group"))
    between = edges.join(group_of("src"), "src").join(group_of("dst"), "dst").where("src_group <> dst_group")
    above = levels(between.select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")))
    found = members.join(above.withColumnRenamed("object_id", "group_id"), "group_id", "left")
    return found.select("object_id", "group_id", F.coalesce("level", F.lit(0)).cast("int").alias("level"))


def load_order(nodes: DataFrame, edges: DataFrame, piece_edges: int = PIECE_EDGES) -> DataFrame:
    """Groups of tables that depend on each other in a circle, and the level on which each group can be loaded.

    Level 0 depends on no other group; every other group stands one level
    above the highest group that it depends on.

    Catalogs of many databases fall into pieces that no foreign key connects.
    Each piece of up to ``piece_edges`` edges is ordered in one step, all of
    them side by side; larger ones are ordered by rounds of joins.
    """
    e = cut_lineage(edges.where("src <> dst").select("src", "dst").distinct())
    links = e.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()
    pieces = components(links).withColumnsRenamed({"node": "src", "root": "piece"})
    e = e.join(pieces, "src", "left").withColumn("piece", F.coalesce("piece", "src"))
    large = e.groupBy("piece").count().where(F.col("count") > piece_edges)
    e = cut_lineage(e.join(large, "piece", "left").select("src", "dst", "piece", F.col("count").isNotNull().alias("is_large")))
    order = _order_of_pieces(e.where("NOT is_large"))
    rest = e.where("is_large").select("src", "dst")
    if not rest.isEmpty():
        order = order.unionByName(_order_by_rounds(rest))
    members = nodes.join(cut_lineage(order), "object_id", "left").withColumns(
        {"group_id": F.coalesce("group_id", "object_id"), "level": F.coalesce("level", F.lit(0))}
    )
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id")


def join_paths(links: DataFrame, start: Column) -> DataFrame:
    """The shortest chain of joins from ``start`` to every node that links reach.

    ``links`` holds (``src``, ``dst``, ``constraint_object_id``, ``condition``)
    and can be followed both ways.  The search goes out from the start one
    join at a time and remembers through which node it came: of several, the
    smallest, then the smallest constraint.
    """
    way = lambda a, b: links.where("src <> dst").select(F.col(a).alias("previous_id"), F.col(b).alias("object_id"), "constraint_object_id", "condition")
    ways = cut_lineage(way("src", "dst").unionByName(way("dst", "src")))
    frontier = cut_lineage(ways.select("object_id").distinct().where(F.col("object_id") == start).select(
        "object_id", F.lit(None).cast("string").alias("join_path")
    ))
    seen, found = frontier.select("object_id"), []
    while not frontier.isEmpty():
        came_from = frontier.withColumnsRenamed({"object_id": "previous_id", "join_path": "_path"})
        steps = ways.join(came_from, "previous_id").join(seen, "object_id", "left_anti")
        path = F.concat_ws("; ", "_path", "condition")
        best = F.min(F.struct("previous_id", "constraint_object_id", path.alias("join_path"))).alias("_best")
        new = cut_lineage(steps.groupBy("object_id").agg(best).select("object_id", F.lit(len(found) + 1).alias("joins"), "_best.*"))
        found.append(new)
        seen = seen.unionByName(new.select("object_id"))
        frontier = new.select("object_id", "join_path")
    if not found:  # nothing is linked
        return ways.select("object_id", F.lit(0).alias("joins"), "previous_id", "constraint_object_id", F.col("condition").alias("join_path")).limit(0)
    return reduce(DataFrame.unionByName, found)


def lineage(nodes: DataFrame, edges: DataFrame, max_depth: int = 500, seeds: DataFrame | None = None) -> DataFrame:
    """Walk the graph backwards from each seed: one row per seed, one per walk step.

    Rows are ``(seed_id, id, name, previous_name, depth)``: the seed itself
    at depth 0 with no previous name, then for every walk of k >= 1 steps
    the node reached, the name of the node before it and k.  A walk moves
    from a node to a node it references, once per parallel edge;
    self-references are skipped.  Raises :class:`WalkTooLong` if a walk could
    exceed ``max_depth`` edges, which a cycle always does (checked up front
    with :func:`has_cycle`, so a cyclic graph fails fast).
    """
    names = nodes.select(F.col("object_id").alias("id"), "name")
    e = edges.where(F.col("src") != F.col("dst"))
    if has_cycle(e, max_depth):
        raise WalkTooLong(f"the dependency graph has a cycle or a path longer than {max_depth} edges")
    back = e.groupBy(F.col("dst").alias("id"), F.col("src").alias("next_id")).agg(F.count(F.lit(1)).alias("edges"))
    seed_ids = (seeds if seeds is not None else nodes).select(F.col("object_id").alias("seed_id"))
    frontier = cut_lineage(seed_ids.select("seed_id", F.col("seed_id").alias("id"), F.lit(1).cast("long").alias("walks")))
    levels = [
        seed_ids.select("seed_id", F.col("seed_id").alias("id"), F.lit(None).cast("long").alias("prev_id"),
                        F.lit(0).alias("depth"), F.lit(1).cast("long").alias("walks"))
    ]
    depth = 0
    while True:
        steps = frontier.join(back, "id").select(
            "seed_id", F.col("next_id").alias("id"), F.col("id").alias("prev_id"), (F.col("walks") * F.col("edges")).alias("walks")
        )
        steps = cut_lineage(steps)
        if steps.isEmpty():
            break
        depth += 1
        if depth > max_depth:
            raise WalkTooLong(f"a walk exceeds {max_depth} edges")
        levels.append(steps.withColumn("depth", F.lit(depth)))
        frontier = steps.groupBy("seed_id", "id").agg(F.sum("walks").alias("walks"))
    rows = levels[0]
    for lv in levels[1:]:
        rows = rows.unionByName(lv)
    rows = rows.join(names, "id").join(
        names.withColumnsRenamed({"id": "prev_id", "name": "previous_name"}), "prev_id", "left"
    )
    # One row for each walk, made in lots so that no array grows with their number.
    lots = rows.withColumn("_lot", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("walks") - 1) / WALKS_PER_LOT))))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(WALKS_PER_LOT), F.col("walks") - F.col("_lot") * WALKS_PER_LOT)))
    return lots.select("seed_id", "id", "name", "previous_name", F.col("depth").cast("int"), copies.alias("_copy")).drop("_copy")


def normalized_object_name(name: Column) -> Column:
    """Report object names compare without square brackets, outer blanks and case."""
    return F.lower(F.trim(F.regexp_replace(name, r"[\[\]]", "")))


def resolve_uses(nodes: DataFrame, uses: DataFrame) -> DataFrame:
    """Match each report use to every node it names, as ``schema.name`` or bare ``name``.

    Each node offers two lookup keys and each use one, so the match is an
    equi-join; uses that give a database match only nodes in it.
    """
    keys = nodes.select(
        "object_id", F.lower("database_name").alias("_db"),
        F.explode(F.array_distinct(F.array(F.lower(F.concat_ws(".", "schema_name", "name")), F.lower("name")))).alias("_k"),
    )
    u = uses.withColumn("_k", normalized_object_name(F.col("object_name"))).withColumn("_db", F.lower("database_name"))
    with_db = u.where(F.col("_db").isNotNull()).join(keys, ["_k", "_db"])
    any_db = u.where(F.col("_db").isNull()).drop("_db").join(keys.drop("_db"), "_k")
    return with_db.drop("_db", "_k").unionByName(any_db.drop("_k"))


def report_impact(edges: DataFrame, uses: DataFrame) -> DataFrame:
    """``(parent)->(child)<-(report)``: a foreign key and a report use meeting at the same child."""
    e = edges.select(F.col("src").alias("parent_id"), F.col("dst").alias("child_id"), "constraint_name")
    u = uses.select(F.col("object_id").alias("child_id"), "report_name", "used_for")
    return e.join(u, "child_id").select("parent_id", "child_id", "constraint_name", "report_name", "used_for")


def closest_names(wanted: DataFrame, names: DataFrame) -> DataFrame:
    """For each wanted (``scope``, ``name``) the closest known name of its scope.

    ``names`` holds (``scope``, ``known``, ``object_id``).  Returns the wanted
    rows with ``edits``, the fewest characters to insert, delete or replace,
    and the ``suggested_id`` that needs them, the smallest on ties.

    Names whose lengths differ by n are at least n edits apart.  So a first
    join with names of about the same length gives a bound, and a second one
    with all lengths within that bound the answer: no name is compared with
    the whole catalog unless nothing resembles it.
    """
    known = names.groupBy("scope", "known").agg(F.min("object_id").alias("suggested_id"))
    part = F.pmod(F.hash("known"), F.lit(NAME_PARTS))  # many names share a length, so several tasks take them
    known = cut_lineage(known.withColumns({"length": F.length("known"), "part": part}))
    longest = known.agg(F.coalesce(F.max("length"), F.lit(0))).scalar()
    wanted = wanted.select("scope", "name").distinct()

    def compare(rows: DataFrame, reach: Column, most: Column) -> DataFrame:
        size = F.length("name")
        lengths = F.sequence(F.greatest(size - reach, F.lit(0)), size + reach)
        dealt = rows.select("scope", "name", most.alias("most"), F.explode(lengths).alias("length"))
        dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(NAME_PARTS - 1))))
        pairs = dealt.join(known, ["scope", "length", "part"])
        edits = F.call_function("levenshtein", F.col("name"), F.col("known"), F.col("most"))  # -1 beyond the most
        # Plain minimums need no sorting, so the pairs are never held.
        each = pairs.select("scope", "name", edits.alias("edits"), "suggested_id").where("edits >= 0")
        each = each.groupBy("scope", "name", "edits").agg(F.min("suggested_id").alias("suggested_id"))
        best = F.min(F.struct("edits", "suggested_id")).alias("_best")
        return each.groupBy("scope", "name").agg(best).select("scope", "name", "_best.*")

    any_number = F.greatest(F.length("name"), longest)
    near = compare(wanted, F.lit(1), any_number).select("scope", "name", F.col("edits").alias("_bound"))
    bounded = cut_lineage(wanted.join(near, ["scope", "name"], "left"))
    bound = F.coalesce("_bound", any_number)
    return compare(bounded, bound, bound)


def broken_links(objects: DataFrame, uses: DataFrame) -> DataFrame:
    """Report uses that name none of the ``objects``, each with the object most similar in name.

    A use may give ``schema.name`` or the bare name; with a database it means
    objects of that database only.  Brackets, outer blanks and case do not
    count.  ``suggested_id`` and ``edits`` are null where the database has no
    object at all, and where the use gives no name.
    """
    plain = normalized_object_name
    database = plain(F.col("database_name"))
    # The scope is a database, or an empty array for all of them.
    keys = objects.select(
        "object_id",
        F.explode(F.array(F.array(database), F.array().cast("array<string>"))).alias("scope"),
        F.array(plain(F.concat("schema_name", F.lit("."), "name")), plain(F.col("name"))).alias("keys"),
    ).select("scope", F.explode("keys").alias("known"), "object_id").where("known IS NOT NULL")
    links = uses.select("report_path", "report_name", "database_name", "object_name").distinct()
    links = links.withColumns({
        "scope": F.when(F.col("database_name").isNull(), F.array().cast("array<string>")).otherwise(F.array(database)),
        "name": plain(F.col("object_name")),
    })
    broken = links.join(keys.select("scope", F.col("known").alias("name")), ["scope", "name"], "left_anti")
    return broken.join(closest_names(broken.where("name IS NOT NULL"), keys), ["scope", "name"], "left").select(
        "report_path", "report_name", "database_name", "object_name", "suggested_id", "edits"
    )
