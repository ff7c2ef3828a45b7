"""Hand-worked cases of totals, states, bursts, load order and join paths that build on earlier rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators import concurrency
from tidemark.operators import graph as G
from tidemark.operators import jobs as J
from tidemark.operators import restatements as R
from tidemark.operators import time_intelligence as TI
from tidemark.operators.ordering import latest_so_far
from tidemark.sources import SCHEMAS


def days(first, last):
    first, last = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [first + dt.timedelta(i) for i in range((last - first).days + 1)]


def test_prior_periods_month_by_month(spark):
    selections = {"a": days("2025-01-10", "2025-03-31"), "b": days("2024-02-01", "2024-02-29"), "c": days("2025-03-28", "2025-03-30"),
                  "d": [dt.date(2024, 2, 29)]}
    table = spark.createDataFrame([(k, d) for k, v in selections.items() for d in v], "key string, date date")
    found = {}
    for r in TI.prior_period_days(table, "key", [12, 1]).collect():
        found.setdefault((r.key, r.months_back), []).append(r.date)
    found = {k: sorted(v) for k, v in found.items()}
    assert found[("a", 12)] == days("2024-01-10", "2024-01-31") + days("2024-02-01", "2024-03-31")  # with 29 February
    assert found[("a", 1)] == days("2024-12-10", "2024-12-31") + days("2025-01-01", "2025-02-28")
    assert found[("b", 12)] == days("2023-02-01", "2023-02-28")
    assert found[("c", 1)] == [dt.date(2025, 2, 28)]
    assert ("d", 12) not in found and found[("d", 1)] == [dt.date(2024, 1, 29)]


def test_latest_so_far_across_blocks(spark):
    rng = random.Random(4)
    rows = [("k", i, i // 7, rng.choice([None, i * 10])) for i in range(60)]
    table = spark.createDataFrame(rows, "key string, at int, block int, value int")
    for before in (False, True):
        found = latest_so_far(table, ["key"], "block", ["at"], {"latest": table.value}, before).orderBy("at").collect()
        seen, want = None, []
        for *_, value in rows:
            want.append(seen)
            seen = value if value is not None else seen
            want[-1] = want[-1] if before else seen
        assert [r.latest for r in found] == want


def test_active_keys_merge_overlapping_stretches(spark):
    at = lambda n: dt.date(2025, 1, n)
    facts = [("EUR", 1, at(1)), ("EUR", 1, at(2)), ("EUR", 1, at(8)), ("EUR", 2, at(3)), ("EUR", 2, at(6)), ("USD", 1, at(10))]
    table = spark.createDataFrame(facts, "currency string, customer int, date date")
    found = TI.active_keys_daily(table, "date", "customer", ["currency"], 3, "n").orderBy("currency", "date").collect()
    assert [r.n for r in found] == [1, 1, 2, 2, 1, 1, 1, 2, 1, 1] + [0] * 9 + [1]


def test_bursts(spark):
    at = lambda h, m, s=0, day=1: dt.datetime(2025, 1, day, h, m, s)
    rows = [("s", 1, "a", at(23, 40)), ("s", 2, "b", at(23, 54, 59)), ("s", 2, "b", at(23, 54, 59)), ("s", 3, "a", at(0, 9, 58, 2)),
            ("s", 4, "a", at(0, 24, 58, 2)), ("t", 1, "a", at(23, 50)), ("t", 2, "a", None)]
    failed = spark.createDataFrame(rows, "server_name string, instance_id long, job_id string, moment timestamp_ntz")
    found = {tuple(r) for r in J.failure_bursts(failed).collect()}
    assert found == {("s", at(23, 40), at(0, 9, 58, 2), 3, 2), ("s", at(0, 24, 58, 2), at(0, 24, 58, 2), 1, 1), ("t", at(23, 50), at(23, 50), 1, 1)}


def test_alert_history_ends_periods_at_gaps(spark):
    pull = lambda i, alert, day, count: (i, alert, "s", "n", count, 20250101, 0, 0, 0, dt.datetime(2025, 1, day))
    rows = [pull(1, 1, 1, 5), pull(2, 2, 1, 1), pull(3, 1, 2, 5), pull(4, 2, 3, 1), pull(5, 1, 3, 6), pull(6, 1, 4, 5), pull(7, 1, 4, 6), pull(5, 1, 3, 6)]
    found = J.alert_history(spark.createDataFrame(rows, SCHEMAS["alert_pulls"])).collect()
    day = lambda t: t and t.day
    assert {(r.alert_key, day(r.valid_from), day(r.valid_to), r.occurrence_count) for r in found} == {
        (1, 1, 3, 5), (1, 3, None, 6), (2, 1, 2, 1), (2, 3, 4, 1)
    }


def sales(spark, *lines):
    """Made-up sales lines from (line_id, day loaded, day ordered, amount)."""
    rows = [(i, "EUR", dt.date(2025, 1, o), Decimal(a), dt.datetime(2025, 1, at, 23, 59)) for i, at, o, a in lines]
    return spark.createDataFrame(rows, "line_id long, currency string, order_date date, amount decimal(18,2), loaded_at timestamp")


def test_totals_load_by_load(spark, tmp_path):
    target = str(tmp_path / "changes")
    first = sales(spark, (1, 5, 1, 10), (2, 5, 1, 5), (1, 5, 1, 10), (3, 6, 1, -15), (4, 6, 2, 7))
    second = sales(spark, (2, 7, 1, 8), (4, 7, 3, 7), (1, 7, 1, 10))  # a new amount, a new day, and a line as it was
    totals = lambda: {(r.order_date.day, int(r.amount), r.lines) for r in R.stored_totals(spark, target).collect()}
    R.apply_loads(first, target, "1")
    assert totals() == {(1, 0, 3), (2, 7, 1)}
    for _ in range(2):
        R.apply_loads(second, target, "2")
        R.apply_loads(first, target, "1")
        assert totals() == {(1, 3, 3), (3, 7, 1)}
    found = {(r.load_date.day, r.order_date.day, int(r.amount_before), int(r.amount_after), r.lines_added) for r in R.restatements(spark, target).collect()}
    assert found == {(6, 1, 15, 0, 1), (7, 1, 0, 3, 1), (7, 2, 7, 0, 0)}


def tables(spark, ids):
    return spark.createDataFrame([(i, "db", "dbo", f"t{i}", "U") for i in ids], "object_id long, database_name string, schema_name string, name string, type string")


def test_load_order_with_nested_and_touching_circles(spark):
    # 2-3-4 hold a smaller circle 3-4; 4-5-6 touches them in 4; 8 depends on the circle, the circle on 1; 7 refers to itself
    edges = [(1, 2), (2, 3), (3, 4), (4, 2), (4, 3), (4, 5), (5, 6), (6, 4), (6, 8), (1, 8), (7, 7), (8, 10), (9, 10), (10, 11), (11, 9)]
    edges = spark.createDataFrame(edges, "src long, dst long")
    circle, late = (2, 5, 1), (9, 3, 3)
    want = {1: (1, 1, 0), **dict.fromkeys(range(2, 7), circle), 7: (7, 1, 0), 8: (8, 1, 2), **dict.fromkeys(range(9, 12), late), 12: (12, 1, 0)}
    for piece_edges in (G.PIECE_EDGES, 0):
        found = G.load_order(tables(spark, range(1, 13)), edges, piece_edges).collect()
        assert {r.object_id: (r.group_id, r.group_size, r.level) for r in found} == want


def test_load_order_takes_no_more_steps_for_long_chains(spark):
    chain = [(i, i + 1) for i in range(1, 3000)] + [(3000, 2999)]
    nodes, edges = tables(spark, range(1, 3001)), spark.createDataFrame(chain, "src long, dst long")
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup("load order"))
    spark.sparkContext.setJobGroup("load order", "")
    try:
        found = {r.object_id: (r.group_id, r.group_size, r.level) for r in G.load_order(nodes, edges).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == {i: (i, 1, i - 1) for i in range(1, 2999)} | {2999: (2999, 2, 2998), 3000: (2999, 2, 2998)}
    assert jobs() < 200


def test_join_paths_take_the_smallest_of_equal_ways(spark):
    links = [(1, 2, 90, "a"), (1, 3, 80, "b"), (4, 2, 70, "c"), (4, 3, 60, "d"), (4, 2, 65, "e"), (4, 1, 99, "f"), (5, 4, 50, "g"), (6, 7, 1, "h"), (5, 5, 2, "i")]
    table = spark.createDataFrame(links, "src long, dst long, constraint_object_id long, condition string")
    start = spark.sql("SELECT 2L AS s").select("s").scalar()
    found = {r.object_id: (r.joins, r.previous_id, r.join_path) for r in G.join_paths(table, start).collect()}
    assert found == {1: (1, 2, "a"), 4: (1, 2, "e"), 3: (2, 1, "a; b"), 5: (2, 4, "e; g")}


def history(spark, *runs):
    """Made-up job outcomes from (instance_id, run_status, run_date, run_time)."""
    columns = "server_name string, job_id string, step_id int, run_duration int, instance_id long, run_status int, run_date int, run_time int"
    return spark.createDataFrame([("s", "j", 0, 1, *run) for run in runs], columns)


def test_status_counts_in_a_zone_with_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # this hour is skipped in New York
        rows = J.run_status_counts(history(spark, (1, 1, 20200308, 23000))).select("grain", F.col("period_start").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert dict(map(tuple, rows)) == {
        "year": "2020-01-01 00:00:00", "quarter": "2020-01-01 00:00:00", "month": "2020-03-01 00:00:00",
        "day": "2020-03-08 00:00:00", "hour": "2020-03-08 02:00:00",
    }


def test_streaks_cross_midnight(spark):
    runs = [(1, 0, 20250101, 10000), (2, 1, 20250101, 20000), (3, 0, 20250101, 230000), (4, 0, 20250102, 0), (5, 2, 20250103, 0), (6, 0, 20250103, 0)]
    found = J.failure_streaks(history(spark, *runs)).first()
    assert (found.runs, found.failed_runs, found.longest_streak, found.streak_start) == (6, 4, 2, dt.datetime(2025, 1, 1, 23))


def test_clashes_count_each_second_once(spark):
    runs = [("j", 0, 2), ("k", 2, 1), ("k", 2, 0), ("j", 5958, 12), ("k", 10000, 0), ("l", 10005, 0)]  # the last three meet past the hour
    columns = "server_name string, job_id string, run_date int, run_time int, run_duration int"
    found = concurrency.job_clashes(spark.createDataFrame([("s", job, 20250101, *t) for job, *t in runs], columns)).collect()
    assert {tuple(r) for r in found} == {("s", "j", "k", 2, 3), ("s", "j", "l", 1, 1)}
