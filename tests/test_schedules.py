"""Hand-worked recurrence rules, planned starts and missed runs."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import schedules as S
from tidemark.sources import SCHEMAS

JOBS = "server_name string, job_id string, enabled int"


def schedule(spark, **fields):
    """A daily schedule whose next run is Wednesday, 15 January 2025, 06:00, with other fields as given."""
    row = dict(
        server_name="s", job_id="j", schedule_id=1, schedule_name="n", enabled=1, freq_type=4, freq_interval=1, freq_subday_type=1,
        freq_subday_interval=0, freq_relative_interval=0, freq_recurrence_factor=1, active_start_time=60000, active_end_time=235959,
        next_run_date=20250115, next_run_time=60000,
    )
    return spark.createDataFrame([{**row, **fields}], SCHEMAS["job_schedules"])


@pytest.fixture(scope="module")
def jobs(spark):
    return spark.createDataFrame([("s", "j", 1), ("s", "off", 0)], JOBS)


def january(*days):
    return [dt.date(2025, 1, d) for d in days]


@pytest.mark.parametrize(
    "rule,days",
    [
        (dict(freq_type=1), january(15)),
        (dict(freq_type=4, freq_interval=7), january(15, 22, 29) + [dt.date(2025, 2, 5), dt.date(2025, 2, 12)]),
        # Sunday and Wednesday of every second week; the 15th lies in the week of the 12th
        (dict(freq_type=8, freq_interval=1 + 8, freq_recurrence_factor=2), january(15, 26, 29) + [dt.date(2025, 2, 9), dt.date(2025, 2, 12)]),
        (dict(freq_type=16, freq_interval=31), january(31)),
        (dict(freq_type=16, freq_interval=1, freq_recurrence_factor=2), []),
        (dict(freq_type=32, freq_interval=9, freq_relative_interval=16), january(31)),  # last weekday
        (dict(freq_type=32, freq_interval=10, freq_relative_interval=1), [dt.date(2025, 2, 1)]),  # first weekend day
        (dict(freq_type=32, freq_interval=4, freq_relative_interval=4), january(15)),  # third Wednesday
        (dict(freq_type=64), []),
        (dict(freq_type=128), []),
        (dict(freq_type=4, freq_interval=0), []),
        (dict(freq_type=8, freq_interval=8, freq_recurrence_factor=0), []),
        (dict(enabled=0), []),
        (dict(job_id="off"), []),
        (dict(next_run_date=0), []),
    ],
)
def test_planned_days(spark, jobs, rule, days):
    found = S.planned_load(schedule(spark, **rule), jobs).orderBy("date").collect()
    assert [r.date for r in found] == days
    assert all((r.hour, r.starts, r.jobs) == (6, 1, 1) for r in found)


def test_starts_within_a_day(spark, jobs):
    every_20_minutes = dict(freq_type=1, freq_subday_type=4, freq_subday_interval=20, active_end_time=72000)
    hours = lambda **f: [(r.hour, r.starts) for r in S.planned_load(schedule(spark, **every_20_minutes, **f), jobs).orderBy("hour").collect()]
    assert hours() == [(6, 3), (7, 2)]  # 7:20 counts
    assert hours(next_run_time=62001) == [(6, 1), (7, 2)]  # nothing before the next run
    assert hours(active_start_time=80000) == [(8, 1)]  # the end lies before the start


def test_missed_starts(spark, jobs):
    twice_a_day = schedule(spark, freq_subday_type=8, freq_subday_interval=12)
    at = lambda *t: dt.datetime(2025, 1, *t)
    runs = [at(12, 0), at(12, 6, 0, 5), at(12, 7), at(13, 17, 59), at(13, 18), at(14, 23), at(16, 1)]
    runs = spark.createDataFrame([("s", "j", t) for t in runs], "server_name string, job_id string, time timestamp_ntz")
    found = {r.date.day: (r.planned, r.missed, r.max_delay_seconds) for r in S.missed_starts(twice_a_day, jobs, runs).collect()}
    # the run of 13 January, 17:59, belongs to the start at 6:00; that of the 14th, 6:00, never came
    assert found == {12: (2, 1, 5), 13: (2, 0, 43140), 14: (2, 1, 18000)}


def test_starts_of_several_rules_count_once_and_are_not_listed(spark, jobs):
    every_second = dict(freq_subday_type=2, freq_subday_interval=1, active_start_time=0)
    rules = [every_second, dict(schedule_id=2, freq_subday_type=4, freq_subday_interval=7), dict(schedule_id=3, freq_interval=2, active_start_time=5)]
    several = reduce(DataFrame.unionByName, [schedule(spark, **rule) for rule in rules])
    at = lambda *t: dt.datetime(2025, 1, *t)
    runs = spark.createDataFrame([("s", "j", t) for t in (at(13, 0, 0, 4), at(14, 12))], "server_name string, job_id string, time timestamp_ntz")
    found = {r.date.day: (r.planned, r.missed, r.max_delay_seconds) for r in S.missed_starts(several, jobs, runs).collect()}
    assert found == {13: (86400, 86399, 0), 14: (86400, 86399, 0)}
    # a quarter of a century of starts in every second
    far = spark.createDataFrame([("s", "j", dt.datetime(2000, 1, 1)), ("s", "j", at(14, 12))], "server_name string, job_id string, time timestamp_ntz")
    total = S.missed_starts(schedule(spark, **every_second), jobs, far).agg(F.sum("planned"), F.sum("missed")).first()
    days = (dt.date(2025, 1, 15) - dt.date(2000, 1, 1)).days
    assert tuple(total) == (days * 86400, days * 86400 - 2)


def test_days_count_backwards_too(spark, jobs):
    days = spark.sql("SELECT explode(sequence(DATE'2024-12-01', DATE'2025-01-14')) AS day")
    rows = S.active_schedules(schedule(spark, freq_type=8, freq_interval=8, freq_recurrence_factor=3), jobs).crossJoin(days)
    assert [r.day.isoformat() for r in rows.where(S.runs_on(F.col("day"))).select("day").collect()] == ["2024-12-04", "2024-12-25"]
