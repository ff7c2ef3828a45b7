"""Hand-worked cases: leap days, month ends, ties, midnight, self-loops, cycles and zero dates."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions.blanks import blank_minus, blank_ratio
from tidemark.functions.durations import duration_text
from tidemark.functions.packed import duration_seconds, packed_timestamp
from tidemark.operators import calendar as C
from tidemark.operators import concurrency as K
from tidemark.operators import graph as G
from tidemark.operators import jobs as J
from tidemark.operators import statistics as ST


def one(spark, col, value, typ):
    return spark.createDataFrame([(value,)], f"v {typ}").select(col.alias("r")).first()["r"]


def test_calendar_leap_year_has_366_days(spark):
    cal = C.calendar(C.bounds(spark, dt.date(2020, 1, 1), dt.date(2021, 1, 1)))
    assert cal.count() == 366
    first = cal.orderBy("date").first()
    assert first["day_index"] == 1 and first["weekday_number"] == 4 and first["quarter_sort"] == "202001"
    assert first["midnight"] == dt.datetime(2020, 1, 1)


def test_sunday_weeks_are_not_iso(spark):
    days = C.days(C.bounds(spark, dt.date(2022, 1, 1), dt.date(2022, 1, 3)))
    wk = {r["date"]: r for r in C.calendar_weeks(days).collect()}
    assert wk[dt.date(2022, 1, 1)]["week_of_year"] == 1
    assert wk[dt.date(2022, 1, 2)]["week_of_year"] == 2
    assert wk[dt.date(2022, 1, 1)]["week_start"] == dt.date(2021, 12, 26)
    assert wk[dt.date(2022, 1, 2)]["week_end"] == dt.date(2022, 1, 8)


@pytest.mark.parametrize(
    "day,n,want",
    [
        (dt.date(2019, 2, 28), 1, dt.date(2019, 1, 31)),
        (dt.date(2019, 3, 30), 1, dt.date(2019, 2, 28)),
        (dt.date(2024, 2, 29), 12, dt.date(2023, 2, 28)),
        (dt.date(2019, 3, 31), 1, dt.date(2019, 2, 28)),
        (dt.date(2019, 5, 15), 3, dt.date(2019, 2, 15)),
    ],
)
def test_months_back_maps_month_ends_and_clamps(spark, day, n, want):
    assert one(spark, D.months_back(F.col("v"), n), day, "date") == want


def test_same_day_previous_month_does_not_exist_for_30_march(spark):
    assert one(spark, D.same_day_months_back(F.col("v"), 1), dt.date(2019, 3, 30), "date") is None
    assert one(spark, D.same_day_months_back(F.col("v"), 1), dt.date(2019, 3, 28), "date") == dt.date(2019, 2, 28)


def test_dst_bounds_2019(spark):
    y = F.lit(2019)
    r = spark.range(1).select(D.dst_start(y).alias("s"), D.dst_end(y).alias("e")).first()
    assert (r["s"], r["e"]) == (dt.date(2019, 3, 10), dt.date(2019, 11, 3))


def test_business_day_across_daylight_saving_start(spark):
    # 2019-03-10 is a DST day (offset -5), so it begins at 05:00 UTC; 2019-03-09 (offset -6) began at 06:00 UTC.
    rows = [(1, dt.datetime(2019, 3, 10, 4, 59, 59)), (2, dt.datetime(2019, 3, 10, 5, 0, 0)), (3, dt.datetime(2019, 3, 11, 4, 59, 59)),
            (4, dt.datetime(2019, 3, 11, 5, 0, 0)), (5, dt.datetime(2019, 3, 9, 6, 0, 0))]
    df = spark.createDataFrame(rows, "line_id bigint, loaded_at timestamp")
    got = {r["line_id"]: r for r in C.assign_business_day(df, "loaded_at", -6).collect()}
    assert got[1]["business_date"] == dt.date(2019, 3, 9)
    assert got[2]["business_date"] == dt.date(2019, 3, 10)
    assert got[3]["business_date"] == dt.date(2019, 3, 10)
    assert got[4]["business_date"] == dt.date(2019, 3, 11)
    assert got[5]["business_date"] == dt.date(2019, 3, 9)
    assert got[1]["utc_day_start"] == dt.datetime(2019, 3, 9, 6, 0) and got[1]["utc_day_end"] == dt.datetime(2019, 3, 10, 5, 0)


@pytest.mark.parametrize("t,shift", [(65959, 3), (70000, 1), (152959, 1), (153000, 2), (0, 3), (235959, 2)])
def test_shift_cut_offs(spark, t, shift):
    df = spark.createDataFrame([(t,)], "run_time int")
    assert C.assign_shift(df, "run_time").first()["shift"] == shift


def test_time_of_day_has_every_second(spark):
    tod = C.time_of_day(spark)
    assert tod.count() == 86400
    r = tod.where("time_key = 153000").first()
    assert (r["hour_12_label"], r["minute_key"], r["second_key"], r["time_text"]) == ("3 PM", 930, 55801, "15:30:00")
    assert tod.where("time_key = 0").first()["hour_12_label"] == "12 AM"


def test_blank_arithmetic(spark):
    df = spark.createDataFrame([(Decimal("5.00"), None), (None, None), (Decimal("5.00"), Decimal("0.00"))], "a decimal(28,2), b decimal(28,2)")
    rows = df.select(blank_minus("a", "b").alias("d"), blank_ratio(blank_minus("a", "b"), "b").alias("p")).collect()
    assert [(r["d"], r["p"]) for r in rows] == [(Decimal("5.00"), None), (None, None), (Decimal("5.00"), None)]


@pytest.mark.parametrize("secs,text", [(90061.0, "1 day 01:01:01"), (59.5, "00:01:00"), (0.0, None), (172800.0, "2 days 00:00:00"), (None, None)])
def test_duration_text(spark, secs, text):
    assert one(spark, duration_text(F.col("v")), secs, "double") == text


def test_packed_duration_hours_pass_24(spark):
    assert one(spark, duration_seconds(F.col("v")), 253000, "int") == 91800


def test_packed_zero_date_is_null_but_midnight_is_real(spark):
    df = spark.createDataFrame([(0, 0), (20250701, 0)], "d int, t int")
    got = [r["ts"] for r in df.select(packed_timestamp("d", "t").alias("ts")).collect()]
    assert got == [None, dt.datetime(2025, 7, 1, 0, 0, 0)]


def test_median_and_mode(spark):
    df = spark.createDataFrame([("k", 1), ("k", 1), ("k", 2), ("k", 2), ("j", 5)], "g string, v int")
    med = {r["g"]: r["m"] for r in ST.exact_median(df, "v", ["g"], "m").collect()}
    assert med == {"k": 1.5, "j": 5.0}
    mode = {r["g"]: (r["mode"], r["mode_count"]) for r in ST.mode(df, "v", ["g"]).collect()}
    assert mode == {"k": (1, 2), "j": (5, 1)}
    neg = spark.createDataFrame([("k", -2), ("k", 1)], "g string, v int")
    assert ST.mode(neg, "v", ["g"]).first()["mode"] == -2


def _graph(spark, edges):
    nodes = spark.createDataFrame([(1, "db", "dbo", "a", "U"), (2, "db", "dbo", "b", "U"), (3, "db", "dbo", "c", "U")],
                                  "object_id bigint, database_name string, schema_name string, name string, type string")
    e = spark.createDataFrame([(i, f"fk{i}", s, d) for i, (s, d) in enumerate(edges)],
                              "constraint_object_id bigint, constraint_name string, src bigint, dst bigint")
    return nodes, e


def test_lineage_skips_self_references(spark):
    nodes, edges = _graph(spark, [(1, 2), (2, 2)])
    rows = G.lineage(nodes.where("object_id <= 2"), edges).collect()
    seeds = sorted((r["seed_id"], r["id"]) for r in rows if r["depth"] == 0)
    walks = [(r["seed_id"], r["id"], r["previous_name"], r["depth"]) for r in rows if r["depth"] > 0]
    assert seeds == [(1, 1), (2, 2)]
    assert walks == [(2, 1, "b", 1)]


def test_lineage_counts_every_walk_through_parallel_edges(spark):
    nodes, edges = _graph(spark, [(1, 2), (1, 2), (2, 3)])
    rows = G.lineage(nodes, edges).where("seed_id = 3").collect()
    got = sorted((r["id"], r["previous_name"], r["depth"]) for r in rows)
    assert got == [(1, "b", 2), (1, "b", 2), (2, "c", 1), (3, None, 0)]


def test_lineage_fails_on_a_cycle_and_ancestors_end(spark):
    nodes, edges = _graph(spark, [(1, 2), (2, 3), (3, 1)])
    with pytest.raises(G.WalkTooLong):
        G.lineage(nodes, edges)
    anc = {(r["object_id"], r["ancestor_id"]): r["min_depth"] for r in G.ancestors(edges).collect()}
    assert len(anc) == 9 and anc[(1, 1)] == 3 and anc[(2, 1)] == 1 and anc[(3, 1)] == 2


def test_lineage_depth_limit(spark):
    nodes, edges = _graph(spark, [(1, 2), (2, 3)])
    with pytest.raises(G.WalkTooLong):
        G.lineage(nodes, edges, max_depth=1)


def test_report_uses_resolve_brackets_case_and_bare_names(spark):
    nodes = spark.createDataFrame([(1, "SalesDB", "Reporting Layer", "Orders", "U"), (2, "SalesDB", "dbo", "Orders", "U")],
                                  "object_id bigint, database_name string, schema_name string, name string, type string")
    # Report names below are made up for the test.
    uses = spark.createDataFrame(
        [("r1", " [reporting layer].[ORDERS] ", "SalesDB", "Dataset"), ("r2", "orders", None, "Lookup"), ("r3", "dbo.Orders", "OtherDB", "Lookup")],
        "report_name string, object_name string, database_name string, used_for string",
    )
    got = sorted((r["report_name"], r["object_id"]) for r in G.resolve_uses(nodes, uses).collect())
    assert got == [("r1", 1), ("r2", 1), ("r2", 2)]


def _runs(spark, rows):
    return spark.createDataFrame(rows, "server_name string, run_date int, run_time int, run_duration int")


def test_concurrency_both_ends_inclusive(spark):
    runs = _runs(spark, [("s", 20250701, 0, 2), ("s", 20250701, 2, 1)])
    got = [(r["second_of_day"], r["running"]) for r in K.concurrency(runs).orderBy("second_of_day").collect()]
    assert got == [(0, 1), (1, 1), (2, 2), (3, 1)]


def test_concurrency_crosses_midnight_and_sums_to_run_seconds(spark):
    runs = _runs(spark, [("s", 20250701, 235958, 3), ("s", 20250702, 0, 0), ("t", 20250701, 120000, 10000)])
    c = K.concurrency(runs)
    total = c.agg(F.sum("running")).first()[0]
    assert total == (3 + 1) + (0 + 1) + (3600 + 1)
    day2 = {r["second_of_day"]: r["running"] for r in c.where("server_name = 's' AND date = '2025-07-02'").collect()}
    assert day2 == {0: 2, 1: 1}
    summ = {(r["server_name"], r["hour"]): r for r in K.concurrency_summary(runs).collect()}
    assert summ[("t", 12)]["total"] == 3600 and summ[("t", 13)]["busy_seconds"] == 1
    assert summ[("s", 0)]["peak"] == 2


def test_weekly_recurrence_text(spark):
    df = spark.createDataFrame([(8, 42, 0, 1), (8, 42, 0, 0), (8, 1, 0, 2), (4, 1, 0, 0), (4, 3, 0, 0), (16, 22, 0, 5), (32, 10, 4, 1),
                                (32, 2, 16, 3), (64, 0, 0, 0)], "t int, i int, rel int, r int")
    got = [r["x"] for r in df.select(J.recurrence_text(F.col("t"), F.col("i"), F.col("rel"), F.col("r")).alias("x")).collect()]
    assert got == ["Monday, Wednesday, Friday; weekly", None, "Sunday; every 2 weeks", "Daily", "Every 3 days",
                   "On day 22 of every 5th month", "Third Weekend; monthly", "Last Monday; every 3 months", "StartUp"]


def test_job_families(spark):
    df = spark.createDataFrame([("ETL-LoadSales_Daily", "ETL"), ("  Sales Close ", "ETL"), ("_x", "ETL"), ("A1B2", "Report Server")],
                               "name string, category_name string")
    got = [r["f"] for r in df.select(J.job_family(F.col("name"), F.col("category_name")).alias("f")).collect()]
    assert got == ["ETL", "  Sales Close ", "", "Report Server"]


def test_step_packages_both_forms(spark):
    rows = [
        ("s", "j", 1, "SSIS", '/ISSERVER "\\"\\SSISDB\\Sales\\Load.dtsx\\"" /SERVER "\\"sqln01\\"" /Par x'),
        ("s", "j", 2, "SSIS", '/SQL "\\Pkg\\Maint\\Nightly" /SERVER sqln02 /CHECKPOINTING OFF'),
        ("s", "j", 3, "SSIS", '/FILE "\\"D:\\P\\a.dtsx\\"" /CHECKPOINTING OFF'),
        ("s", "j", 4, "TSQL", "SELECT 1"),
    ]
    steps = spark.createDataFrame(rows, "server_name string, job_id string, step_id int, subsystem string, command string")
    got = {r["step_id"]: r for r in J.step_packages(steps).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["package"], got[1]["folder"], got[1]["package_name"], got[1]["server"]) == (
        "\\SSISDB\\Sales\\Load.dtsx", "\\SSISDB\\Sales", "Load.dtsx", '"\\"SQLN01\\""')
    assert (got[2]["package"], got[2]["folder"], got[2]["package_name"], got[2]["server"]) == (
        "\\Pkg\\Maint\\Nightly", "\\Pkg\\Maint", "Nightly", "SQLN02")
    assert got[3]["package"] is None and got[3]["server"] is None


def test_localized_names_follow_cldr_and_skip_unknown_cultures(spark):
    days = C.days(C.bounds(spark, dt.date(2024, 3, 6), dt.date(2024, 3, 7)))
    got = {r["culture"]: r for r in C.calendar_localized(days, ["de-DE", "fr-FR", "es-ES", "xx-XX"]).collect()}
    assert set(got) == {"de-DE", "fr-FR", "es-ES"}
    assert (got["de-DE"]["month_name"], got["de-DE"]["month_short"], got["de-DE"]["weekday_name"]) == ("März", "Mär", "Mittwoch")
    assert (got["fr-FR"]["month_name"], got["fr-FR"]["weekday_short"]) == ("mars", "mer.")
    assert (got["es-ES"]["weekday_name"], got["es-ES"]["month_short"]) == ("miércoles", "mar")


def test_read_source_renames_and_casts(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "20250701")], "Id int, RunDate string").write.parquet(path)
    from tidemark.sources import read_source

    df = read_source(spark, path, rename={"Id": "job_id", "RunDate": "run_date"}, types={"job_id": "string", "run_date": "int"})
    assert df.dtypes == [("job_id", "string"), ("run_date", "int")]
    assert df.first()["run_date"] == 20250701


def test_failure_streaks_break_on_retries_and_prefer_the_earliest_tie(spark):
    statuses = [1, 0, 0, 1, 0, 0, 0, 2, 0, 0, 0]
    rows = [("s", i + 1, "J", 0, st, 20250701, 10000 + i * 100, 10) for i, st in enumerate(statuses)]
    rows += [("s", 100, "K", 0, 1, 20250701, 0, 5)]
    hist = spark.createDataFrame(rows, "server_name string, instance_id bigint, job_id string, step_id int, run_status int, "
                                       "run_date int, run_time int, run_duration int")
    got = {r["job_id"]: r for r in J.failure_streaks(hist).collect()}
    assert (got["J"]["runs"], got["J"]["failed_runs"], got["J"]["longest_streak"]) == (11, 8, 3)
    assert got["J"]["streak_start"] == dt.datetime(2025, 7, 1, 1, 4, 0)
    assert (got["K"]["longest_streak"], got["K"]["streak_start"]) == (0, None)


def test_read_source_refuses_to_rename_missing_columns(spark, tmp_path):
    from tidemark.sources import read_source

    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    assert read_source(spark, path, query="SELECT id FROM {source} WHERE id > 0", rename={"id": "n"}).count() == 2
    with pytest.raises(ValueError, match="absent"):
        read_source(spark, path, rename={"absent": "n"})


def test_failed_step_belongs_to_the_next_outcome_across_blocks(spark):
    # made-up runs: steps 3 and 4 and their outcome 27 lie in different blocks of ten ids; 28 has no steps
    rows = [(1, 1, 0), (2, 0, 1), (3, 1, 2), (4, 1, 0), (27, 0, 0), (28, 0, 0), (29, 1, 0)]
    history = spark.createDataFrame(
        [("s", i, "j", step, f"step {i}", f"text {i}", status, 20240229, 235960 if i == 28 else 1) for i, step, status in rows],
        "server_name string, instance_id bigint, job_id string, step_id int, step_name string, message string, "
        "run_status int, run_date int, run_time int",
    )
    jobs = spark.createDataFrame([], "server_name string, job_id string, name string")
    found = {r.instance_id: r for r in J.failed_run_diagnosis(history.union(history), jobs, block=10).collect()}
    assert found.keys() == {27, 28}
    assert (found[27].message, found[27].retries, found[27].start_time) == ("text 4", 1, dt.datetime(2024, 2, 29, 0, 0, 1))
    assert (found[28].message, found[28].retries, found[28].start_time, found[28].job_name) == (None, 0, None, None)
