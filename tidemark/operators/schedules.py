"""Turning the recurrence rules of job schedules into days and times.

A schedule counts its days, weeks or months from its next run, forwards and
backwards.  Whether it runs on a day is one expression over the schedule and
the day, so plans list the days they need and filter them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions.packed import packed_date, packed_timestamp, seconds_of_day
from tidemark.operators.ordering import latest_so_far
from tidemark.sources import cut_lineage

ONCE, DAILY, WEEKLY, MONTHLY, MONTHLY_RELATIVE = 1, 4, 8, 16, 32
SUBDAY_SECONDS = {2: 1, 4: 60, 8: 3600}
DAY = 86400


def active_schedules(job_schedules: DataFrame, jobs: DataFrame) -> DataFrame:
    """Enabled schedules of enabled jobs that have a next run, with its ``next_run`` and ``next_date``."""
    enabled = jobs.where("enabled = 1").select("server_name", "job_id")
    rows = job_schedules.where("enabled = 1").join(enabled, ["server_name", "job_id"], "left_semi")
    rows = rows.withColumn("next_run", packed_timestamp("next_run_date", "next_run_time"))
    return rows.withColumn("next_date", packed_date("next_run_date")).where("next_date IS NOT NULL")


def _is_of_kind(day: Column, kind: Column) -> Column:
    """Whether a day is of a kind: 1-7 Sunday to Saturday, 8 any day, 9 Monday to Friday, 10 weekend."""
    weekday = F.dayofweek(day)
    return (weekday == kind) | (kind == 8) | ((kind == 9) & weekday.between(2, 6)) | ((kind == 10) & weekday.isin(1, 7))


def runs_on(day: Column) -> Column:
    """Whether a schedule with ``next_date`` runs on ``day``."""
    kind, every = F.col("freq_interval"), F.col("freq_recurrence_factor")
    start = F.col("next_date")
    months = F.months_between(F.trunc(day, "month"), F.trunc(start, "month")).cast("int")
    weeks = (F.datediff(D.week_start(day), D.week_start(start)) / 7).cast("int")
    # A factor of 0 makes these NULL, and the day is left out.
    in_month, in_week = F.try_mod(months, every) == 0, F.try_mod(weeks, every) == 0
    of_kind = F.filter(F.sequence(F.trunc(day, "month"), F.last_day(day)), lambda d: _is_of_kind(d, kind))
    place = F.try_element_at(F.create_map(*[F.lit(x) for x in (1, 1, 2, 2, 4, 3, 8, 4, 16, -1)]), F.col("freq_relative_interval"))
    freq = F.col("freq_type")
    rule = (
        F.when(freq == ONCE, day == start)
        .when(freq == DAILY, F.try_mod(F.datediff(day, start), kind) == 0)
        .when(freq == WEEKLY, in_week & (F.call_function("shiftright", kind, F.dayofweek(day) - 1) % 2 == 1))
        .when(freq == MONTHLY, in_month & (F.dayofmonth(day) == kind))
        .when(freq == MONTHLY_RELATIVE, in_month & (F.try_element_at(of_kind, place) == day))
    )
    return F.coalesce(rule, F.lit(False))


def times_of_day() -> tuple[Column, Column, Column]:
    """First start, last possible start and the step between starts on a day, in seconds; a step of a day means once."""
    first = seconds_of_day("active_start_time")
    unit = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in SUBDAY_SECONDS.items() for x in kv]), F.col("freq_subday_type")), F.lit(0))
    step = unit * F.col("freq_subday_interval")
    return first, F.greatest(first, seconds_of_day("active_end_time")), F.when(step > 0, step).otherwise(DAY)


def planned_load(job_schedules: DataFrame, jobs: DataFrame, days: int = 31) -> DataFrame:
    """Planned starts per server, date and hour over ``days`` days from the earliest next run.

    The starts of an hour are counted from the schedule's step, so a job that
    starts every second costs as much as one that starts once.
    """
    rows = active_schedules(job_schedules, jobs)
    first_day = rows.agg(F.min("next_date")).scalar()
    span = F.sequence(F.col("next_date"), F.date_add(first_day, days - 1))
    planned = rows.where(F.col("next_date") < F.date_add(first_day, days)).withColumn("date", F.explode(span)).where(runs_on(F.col("date")))
    first, last, step = times_of_day()
    up_to = lambda second: F.when(second >= first, F.floor((F.least(second, last) - first) / step) + 1).otherwise(0)
    not_before = F.when(F.col("date") == F.col("next_date"), seconds_of_day("next_run_time")).otherwise(0)
    hourly = planned.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn(
        "starts", up_to(F.col("hour") * 3600 + 3599) - up_to(F.greatest(F.col("hour") * 3600, not_before) - 1)
    )
    return hourly.where("starts > 0").groupBy("server_name", "date", "hour").agg(
        F.sum("starts").cast("long").alias("starts"), F.countDistinct("job_id").alias("jobs")
    )


def _rules_of_day(planned: DataFrame) -> DataFrame:
    """Per job and ``date``: its ``rules``, each with first and last start and step in seconds, and ``planned``, their distinct starts.

    A day has up to 86,400 starts, so they are counted and not listed.  Only
    where several rules meet, and may share starts, are these compared, once
    for each combination of rules and not on every day.
    """
    first, last, step = times_of_day()
    last = last - (last - first) % step
    rule = F.struct(first.alias("first"), last.alias("last"), F.when(last > first, step).otherwise(DAY).alias("step"))
    days = planned.groupBy("server_name", "job_id", "date").agg(F.sort_array(F.collect_set(rule)).alias("rules"))
    every = F.flatten(F.transform("rules", lambda r: F.sequence(r["first"], r["last"], r["step"])))
    only = F.col("rules")[0]
    alone = F.floor((only["last"] - only["first"]) / only["step"]) + 1
    counts = days.select("rules").distinct().withColumn("planned", F.when(F.size("rules") == 1, alone).otherwise(F.size(F.array_distinct(every))))
    return days.join(counts, "rules")


def missed_starts(job_schedules: DataFrame, jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Planned starts per job and day, how many of them had no run, and the longest delay of a run in seconds.

    ``runs`` holds (``server_name``, ``job_id``, ``time``).  A run belongs to
    the latest start planned before it, and a start's run is the first that
    belongs to it.  Days run back from each schedule's next run over the dates
    on which its server has runs.  The start of a run is worked out from the
    rules of its day, so the work grows with runs and days, not with starts.
    """
    by = ["server_name", "job_id"]
    runs = runs.where("time IS NOT NULL").select(*by, F.to_date("time").alias("date"), "time", F.lit(1).alias("is_run"))
    known = runs.groupBy("server_name").agg(F.min("date").alias("_from"), F.max("date").alias("_to"))
    until = F.least("_to", F.date_sub("next_date", 1))
    rows = active_schedules(job_schedules, jobs).join(known, "server_name").where(F.col("_from") <= until)
    planned = rows.withColumn("date", F.explode(F.sequence("_from", until))).where(runs_on(F.col("date")))
    days = cut_lineage(_rules_of_day(planned))  # three branches read it

    midnight = F.col("date").cast("timestamp_ntz")
    last_start = F.timestamp_add("SECOND", F.array_max(F.transform("rules", lambda r: r["last"])), midnight)
    before = F.lag(last_start).over(Window.partitionBy(*by).orderBy("date"))
    plans = days.select(*by, "date", midnight.alias("time"), F.lit(0).alias("is_run"), F.struct(midnight.alias("midnight"), "rules", before.alias("before")).alias("plan"))
    matched = latest_so_far(
        plans.unionByName(runs, allowMissingColumns=True), by, "date", ["time", "is_run"], {"plan": F.col("plan")}
    ).where("is_run = 1 AND plan IS NOT NULL")
    second = F.timestamp_diff("SECOND", F.col("plan.midnight"), F.col("time"))
    begun = F.filter("plan.rules", lambda r: r["first"] <= second)
    latest = F.array_max(F.transform(begun, lambda r: F.least(second, r["last"]) - (F.least(second, r["last"]) - r["first"]) % r["step"]))
    start = F.coalesce(F.timestamp_add("SECOND", latest, F.col("plan.midnight")), F.col("plan.before"))
    each = matched.select(*by, "time", start.alias("start")).where("start IS NOT NULL").groupBy(*by, "start").agg(F.min("time").alias("run"))
    met = each.groupBy(*by, F.to_date("start").alias("date")).agg(
        F.count(F.lit(1)).alias("met"), F.max(F.timestamp_diff("SECOND", F.col("start"), F.col("run"))).alias("max_delay_seconds")
    )
    return days.join(met, [*by, "date"], "left").select(
        *by, "date", F.col("planned").cast("long"), (F.col("planned") - F.coalesce("met", F.lit(0))).cast("long").alias("missed"), "max_delay_seconds"
    )
