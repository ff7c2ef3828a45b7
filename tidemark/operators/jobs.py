"""Job-run analytics over SQL-Agent style history, job, step, schedule and alert extracts.

History rows are pulled from many servers and pulls overlap, so a run is
identified by ``(server_name, instance_id)`` and exact copies collapse
first.  All decoding of packed dates, times and durations is done with
Column expressions (see :mod:`tidemark.functions.packed`), and every
statistic is a grouped aggregation with map-side partial aggregation, so a
hot job (one multiserver job may hold a tenth of all rows) is combined
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import duration_text
from tidemark.functions.packed import (
    duration_seconds,
    packed_date,
    packed_time_text,
    packed_timestamp,
    seconds_of_day,
)
from tidemark.operators.calendar import shift_of
from tidemark.operators.ordering import latest_so_far
from tidemark.sources import collapse_copies

STATUS_NAMES = {0: "Failed", 1: "Succeeded", 2: "Retry", 3: "Canceled", 4: "Running"}
NO_JOB_GUID = "00000000-0000-0000-0000-000000000000"
RUN_KEY = ["server_name", "instance_id"]
JOB_KEY = ["server_name", "job_id"]


def _decoded(history: DataFrame) -> DataFrame:
    start = packed_timestamp("run_date", "run_time")
    secs = duration_seconds("run_duration")
    return history.withColumn("start_time", start).withColumn("seconds", secs).withColumn(
        "end_time", F.timestamp_add("SECOND", F.col("seconds"), F.col("start_time"))
    )


def distinct_runs(history: DataFrame, columns: list[str], steps: str = "job") -> DataFrame:
    """History rows of job outcomes (``steps="job"``, step 0) or step attempts (``"step"``), once per run key.

    Rows sharing a run key are copies from overlapping pulls, so a distinct
    over the selected columns collapses them with a hash aggregation whose
    keys no branch can prune (one shared shuffle per plan).
    """
    cond = F.col("step_id") == 0 if steps == "job" else F.col("step_id") > 0
    cols = list(dict.fromkeys([*RUN_KEY, *columns]))
    return collapse_copies(history.where(cond).select(*cols))


def job_runs(history: DataFrame) -> DataFrame:
    """Job runs (step 0) with decoded start, end and duration in seconds."""
    runs = distinct_runs(history, ["job_id", "run_status", "run_date", "run_time", "run_duration"])
    return _decoded(runs).select(*RUN_KEY, "job_id", "run_status", "start_time", "end_time", "seconds")


def step_runs(history: DataFrame, steps: DataFrame) -> DataFrame:
    """Step executions joined to their step definitions on (server, job, step)."""
    rows = distinct_runs(history, ["job_id", "step_id", "run_status", "run_date", "run_time", "run_duration"], "step")
    defs = steps.select("server_name", "job_id", "step_id", "step_uid")
    return (
        _decoded(rows)
        .join(defs, ["server_name", "job_id", "step_id"])
        .select(*RUN_KEY, "job_id", "step_id", "step_uid", "run_status", "start_time", "end_time", "seconds")
    )


def job_rank(jobs: DataFrame) -> Column:
    """Position of a job on its server by name ignoring case, then job_id, from 1."""
    w = Window.partitionBy("server_name").orderBy(F.lower("name"), "job_id")
    return F.row_number().over(w)


def job_overview(jobs: DataFrame) -> DataFrame:
    """One row per job and server: category, owner, rank by name and the decoded last run."""
    return jobs.select(
        "server_name", "job_id", "name", "category_name",
        job_rank(jobs).alias("job_rank"),
        "enabled",
        F.coalesce("owner_name", F.lit("Unknown")).alias("owner"),
        packed_timestamp("last_run_date", "last_run_time").alias("last_run"),
        F.coalesce("last_run_outcome", F.lit(0)).alias("last_outcome"),
        duration_seconds("last_run_duration").alias("last_seconds"),
    )


def job_family(name: Column, category: Column) -> Column:
    """``Report Server`` for report-server jobs, else the name cut at the first ``_`` then ``-``."""
    return F.when(category == "Report Server", F.lit("Report Server")).otherwise(
        F.substring_index(F.substring_index(name, "_", 1), "-", 1)
    )


def job_families(jobs: DataFrame) -> DataFrame:
    return jobs.select("server_name", "job_id", "name", job_family(F.col("name"), F.col("category_name")).alias("family"))


def classify_categories(jobs: DataFrame) -> DataFrame:
    """Class and type names of each job category in use."""
    cats = jobs.select("category_id", "category_name", "category_class", "category_type").distinct()
    name = F.col("category_name")
    cls = (
        F.when(F.col("category_class") == 1,
               F.when(F.lower(name).startswith("repl"), "Replication")
               .when(name == "Report Server", "Reports").otherwise("Job"))
        .when(F.col("category_class") == 2, "Alert")
        .when(F.col("category_class") == 3, "Operator")
    )
    typ = F.when(F.col("category_type") == 1, "Local").when(F.col("category_type") == 2, "Multiserver").when(
        F.col("category_type") == 3, "None"
    )
    return cats.select("category_id", "category_name", cls.alias("class_name"), typ.alias("type_name"))


def step_overview(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Steps with a unique ``step (job rank)`` label, durations, retries and the last successful run."""
    ranks = jobs.select(*JOB_KEY, job_rank(jobs).alias("job_rank"))
    secs = duration_seconds("last_run_duration")
    ok = (F.col("last_run_outcome") == 1) & (F.col("last_run_date") != 0)
    return (
        steps.join(ranks, JOB_KEY)
        .select(
            "server_name", "job_id", "step_id", "job_rank",
            F.concat(F.col("step_name"), F.lit(" ("), F.col("job_rank").cast("string"), F.lit(")")).alias("label"),
            "subsystem",
            secs.alias("seconds"),
            F.floor((secs + 31) / 60).cast("long").alias("minutes"),
            "retry_attempts", "retry_interval",
            F.when(ok, packed_timestamp("last_run_date", "last_run_time")).alias("last_run"),
        )
        .orderBy("job_rank", "step_id", "server_name")
    )


_QUOTED_PACKAGE = r'^/(?:ISSERVER|SQL)\s+"\\"(.*?)\\""'
_PLAIN_PACKAGE = r'^/(?:ISSERVER|SQL)\s+"([^"]*)"'


def step_packages(steps: DataFrame) -> DataFrame:
    """Package path, folder, name and target server of SSIS step commands."""
    cmd = F.col("command")
    is_pkg = cmd.startswith("/ISSERVER") | cmd.startswith("/SQL")
    quoted = F.regexp_extract(cmd, _QUOTED_PACKAGE, 1)
    plain = F.regexp_extract(cmd, _PLAIN_PACKAGE, 1)
    has_quoted = cmd.rlike(_QUOTED_PACKAGE)
    package = F.when(is_pkg, F.when(has_quoted, quoted).otherwise(F.when(cmd.rlike(_PLAIN_PACKAGE), plain)))
    has_server = F.locate("/SERVER ", cmd) > 0
    server = F.when(has_server, F.upper(F.regexp_extract(cmd, r"/SERVER (\S*)", 1)))
    out = steps.where(F.col("subsystem") == "SSIS").select("server_name", "job_id", "step_id", package.alias("package"), server.alias("server"))
    folder = F.regexp_extract("package", r"^(.*)\\", 1)
    name = F.substring_index("package", "\\", -1)
    return out.select(
        "server_name", "job_id", "step_id", "package",
        F.when(F.col("package").isNotNull(), folder).alias("folder"),
        F.when(F.col("package").isNotNull(), name).alias("package_name"),
        "server",
    )


def next_runs(job_schedules: DataFrame) -> DataFrame:
    """Next run of each job-schedule link as date key, date, time text and timestamp; NULL for 0."""
    none = F.col("next_run_date") == 0
    return job_schedules.select(
        "server_name", "job_id", "schedule_id",
        F.when(~none, F.col("next_run_date")).alias("next_date_key"),
        packed_date("next_run_date").alias("next_date"),
        F.when(~none, packed_time_text("next_run_time")).alias("next_time"),
        packed_timestamp("next_run_date", "next_run_time").alias("next_run"),
    )


# Weekday names by SQL Agent bit (1 Sunday ... 64 Saturday) and relative positions.
WEEKDAY_BITS = [(1, "Sunday"), (2, "Monday"), (4, "Tuesday"), (8, "Wednesday"), (16, "Thursday"), (32, "Friday"), (64, "Saturday")]
RELATIVE_NAMES = [(1, "First"), (2, "Second"), (4, "Third"), (8, "Fourth"), (16, "Last")]
RELATIVE_DAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Day", "Weekday", "Weekend"]


def recurrence_text(freq_type: Column, i: Column, relative: Column, r: Column) -> Column:
    """Words for a schedule's recurrence (see the SQL Agent ``freq_*`` columns)."""
    r_text = r.cast("string")
    weekly_days = F.concat_ws(", ", *[F.when(i.bitwiseAND(bit) != 0, F.lit(n)) for bit, n in WEEKDAY_BITS])
    weekly = F.when(r == 0, F.lit(None)).otherwise(
        F.concat(weekly_days, F.when(r == 1, F.lit("; weekly")).otherwise(F.concat(F.lit("; every "), r_text, F.lit(" weeks"))))
    )
    nth_month = (
        F.when(r == 1, F.lit("month")).when(r == 2, F.lit("second month")).when(r == 3, F.lit("third month"))
        .otherwise(F.concat(r_text, F.lit("th month")))
    )
    monthly = F.concat(F.lit("On day "), i.cast("string"), F.lit(" of every "), nth_month)
    rel = F.lit(None).cast("string")
    for bit, n in reversed(RELATIVE_NAMES):
        rel = F.when(relative == bit, F.lit(n)).otherwise(rel)
    day = F.element_at(F.array(*[F.lit(n) for n in RELATIVE_DAYS]), F.when(i.between(1, 10), i))
    monthly_rel = F.when(r == 0, F.lit(None)).otherwise(
        F.concat(rel, F.lit(" "), day, F.when(r == 1, F.lit("; monthly")).otherwise(F.concat(F.lit("; every "), r_text, F.lit(" months"))))
    )
    return (
        F.when(freq_type == 1, F.lit("Once"))
        .when(freq_type == 64, F.lit("StartUp"))
        .when(freq_type == 128, F.lit("Idle"))
        .when(freq_type == 4, F.when(i == 1, F.lit("Daily")).otherwise(F.concat(F.lit("Every "), i.cast("string"), F.lit(" days"))))
        .when(freq_type == 8, weekly)
        .when(freq_type == 16, monthly)
        .when(freq_type == 32, monthly_rel)
    )


def distinct_schedules(job_schedules: DataFrame) -> DataFrame:
    """One row per (server, schedule); a schedule's attributes repeat on each job link."""
    return job_schedules.dropDuplicates(["server_name", "schedule_id"])


def describe_schedules(job_schedules: DataFrame) -> DataFrame:
    s = distinct_schedules(job_schedules)
    text = recurrence_text(F.col("freq_type"), F.col("freq_interval"), F.col("freq_relative_interval"), F.col("freq_recurrence_factor"))
    return s.select("server_name", "schedule_id", text.alias("recurrence"))


def schedule_times(job_schedules: DataFrame) -> DataFrame:
    """Daily frequency text, start and end times and a ``name (id)`` label per schedule."""
    s = distinct_schedules(job_schedules)
    n = F.col("freq_subday_interval").cast("string")
    t = F.col("freq_subday_type")
    subday = (
        F.when(t == 2, F.concat(F.lit("Every "), n, F.lit(" seconds")))
        .when(t == 4, F.concat(F.lit("Every "), n, F.lit(" minutes")))
        .when(t == 8, F.concat(F.lit("Every "), n, F.lit(" hours")))
        .otherwise(F.lit("Once"))
    )
    start_s = seconds_of_day("active_start_time")
    once_end = (start_s + 60) % 86400
    end_text = F.when(subday == "Once", F.format_string("%02d:%02d:%02d", F.floor(once_end / 3600), F.floor(once_end / 60) % 60, once_end % 60)).otherwise(
        packed_time_text("active_end_time")
    )
    return s.select(
        "server_name", "schedule_id",
        F.concat(F.col("schedule_name"), F.lit(" ("), F.col("schedule_id").cast("string"), F.lit(")")).alias("label"),
        subday.alias("subday"),
        F.col("active_start_time").alias("start_key"),
        packed_time_text("active_start_time").alias("start_time"),
        end_text.alias("end_time"),
    )


def schedule_load(job_schedules: DataFrame) -> DataFrame:
    """Jobs depending on each schedule, and distinct scheduled jobs per server."""
    per_schedule = job_schedules.groupBy("server_name", "schedule_id").agg(F.countDistinct("job_id").alias("dependent_jobs"))
    per_server = job_schedules.groupBy("server_name").agg(F.countDistinct("job_id").alias("scheduled_jobs"))
    return per_schedule.join(per_server, "server_name").select("server_name", "schedule_id", "dependent_jobs", "scheduled_jobs")


def alert_overview(alerts: DataFrame) -> DataFrame:
    """Alerts with last occurrence, last response and count reset decoded; the empty job GUID is NULL."""
    cols = []
    for p in ("last_occurrence", "last_response", "count_reset"):
        d, t = f"{p}_date", f"{p}_time"
        cols += [
            packed_timestamp(d, t).alias(p),
            packed_date(d).alias(f"{p}_date"),
            F.when(F.col(d) != 0, packed_time_text(t)).alias(f"{p}_time"),
        ]
    return alerts.select(
        "server_name", "id", "name", "severity", "message_id", "enabled", "occurrence_count",
        F.when(F.col("job_id") != NO_JOB_GUID, F.col("job_id")).alias("job_id"),
        *cols,
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Alerts and occurrences for every server and every alert category, 0 when there are none.

    The server x category grid is built by fanning each server out over the
    (small, bounded) set of alert categories, then the counts join onto it.
    """
    cats = alerts.select(F.collect_set(F.struct("category_id", "category_name"))).scalar()
    grid = alerts.select("server_name").distinct().select("server_name", F.explode(cats).alias("c")).select(
        "server_name", "c.category_id", "c.category_name"
    )
    counts = alerts.groupBy("server_name", "category_id", "category_name").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("occurrence_count").cast("long").alias("occurrences")
    )
    out = grid.join(counts, ["server_name", "category_id", "category_name"], "left")
    return out.select(
        "server_name", "category_id", "category_name",
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
    )


def job_summary(jobs: DataFrame) -> DataFrame:
    """Jobs per server and category with their summed last-run duration, raw and as text."""
    g = jobs.groupBy("server_name", "category_name").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum(duration_seconds("last_run_duration")).alias("last_run_seconds")
    )
    return g.withColumn("last_run_text", duration_text("last_run_seconds"))


def _run_seconds(history: DataFrame, steps: str = "job") -> DataFrame:
    runs = distinct_runs(history, ["job_id", "step_id", "run_status", "run_date", "run_time", "run_duration"], steps)
    return _decoded(runs)


def run_duration_stats(history: DataFrame) -> DataFrame:
    """Run count and total, mean, shortest and longest duration per job, also as text."""
    g = _run_seconds(history).groupBy(*JOB_KEY).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("seconds").alias("total"),
        F.avg("seconds").alias("mean"),
        F.min("seconds").alias("min"),
        F.max("seconds").alias("max"),
    )
    return g.withColumns({f"{c}_text": duration_text(c) for c in ("total", "mean", "min", "max")})


def run_failures(jobs: DataFrame, history: DataFrame) -> DataFrame:
    """Runs and not-succeeded runs per job (retries and cancels count); NULL for jobs without runs."""
    g = _run_seconds(history).groupBy(*JOB_KEY).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("run_status") != 1).alias("failures")
    )
    return jobs.select(*JOB_KEY).join(g, JOB_KEY, "left")


def _first_last(df: DataFrame, by: list[str], at: str, value: str) -> DataFrame:
    """Summed ``value`` at the earliest and the latest ``at`` per group (ties summed)."""
    per = df.groupBy(*by, at).agg(F.sum(value).alias("_v"))
    return per.groupBy(*by).agg(
        F.min_by("_v", at).alias("first_seconds"), F.max_by("_v", at).alias("last_seconds")
    )


def run_duration_trend(history: DataFrame) -> DataFrame:
    """Duration at the earliest and latest end time per job, and the relative change."""
    fl = _first_last(_run_seconds(history), JOB_KEY, "end_time", "seconds")
    trend = F.when(F.col("first_seconds") == 0, F.lit(0.0)).otherwise(
        (F.col("last_seconds") - F.col("first_seconds")) / F.col("first_seconds")
    )
    return fl.select(*JOB_KEY, F.col("first_seconds").cast("long"), F.col("last_seconds").cast("long"), trend.alias("trend"))


def step_stats(history: DataFrame) -> DataFrame:
    """Per job: first, last and total step duration, distinct steps, executions and failures."""
    s = _run_seconds(history, "step")
    fl = _first_last(s, JOB_KEY, "end_time", "seconds")
    g = s.groupBy(*JOB_KEY).agg(
        F.sum("seconds").alias("total_seconds"),
        F.countDistinct("step_id").alias("distinct_steps"),
        F.count(F.lit(1)).alias("executions"),
        F.count_if(F.col("run_status") != 1).alias("failures"),
    )
    return fl.join(g, JOB_KEY).select(
        *JOB_KEY, F.col("first_seconds").cast("long"), F.col("last_seconds").cast("long"),
        "total_seconds", duration_text("total_seconds").alias("total_text"),
        "distinct_steps", "executions", "failures",
    )


def job_monthly_scorecard(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Runs, failures, failure rate, mean and longest duration and total time per job and month."""
    s = _run_seconds(history).withColumn("month", F.trunc(packed_date("run_date"), "month"))
    g = s.groupBy(*JOB_KEY, "month").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("run_status") != 1).alias("failures"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.sum("seconds").alias("_total"),
    )
    names = jobs.select(*JOB_KEY, F.col("name").alias("job_name"))
    return g.join(names, JOB_KEY, "left").select(
        *JOB_KEY, "month", "job_name", "runs", "failures",
        (F.col("failures") / F.col("runs")).alias("failure_rate"),
        "mean_seconds", "max_seconds", duration_text("_total").alias("total_text"),
    )


def run_percentiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile run seconds per job (rank error 1 / accuracy)."""
    g = _run_seconds(history).groupBy(*JOB_KEY).agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return g.select(*JOB_KEY, "runs", *[F.col("_p")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def runs_started_by_second(history: DataFrame, time_df: DataFrame) -> DataFrame:
    """The time-of-day dimension with the number of distinct job runs started in each second."""
    starts = distinct_runs(history, ["run_time"]).groupBy(F.col("run_time").alias("time_key")).agg(
        F.count(F.lit(1)).alias("runs_started")
    )
    return time_df.join(starts, "time_key", "left").withColumn(
        "runs_started", F.coalesce("runs_started", F.lit(0)).cast("long")
    )


def shift_assignment(history: DataFrame) -> DataFrame:
    """Each job run's work shift by its start time of day."""
    runs = distinct_runs(history, ["run_time"])
    shift = shift_of(seconds_of_day("run_time"))
    return runs.select(*RUN_KEY, "run_time", shift.alias("shift"), F.concat(F.lit("Shift "), shift.cast("string")).alias("shift_name"))


def status_name(code: str) -> Column:
    """Name of a run status; NULL for an unknown code."""
    return F.element_at(F.create_map(*[x for k, v in STATUS_NAMES.items() for x in (F.lit(k), F.lit(v))]), F.col(code))


def run_facts(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Job outcomes as the monitoring model's run fact: job, category, status, date and time keys, shift."""
    runs = _run_seconds(history)
    names = jobs.select(*JOB_KEY, F.col("name").alias("job_name"), "category_name")
    return runs.join(names, JOB_KEY, "left").select(
        *RUN_KEY, "job_id", "job_name", "category_name", "run_status",
        status_name("run_status").alias("status_name"),
        "start_time", "end_time", F.col("seconds").alias("duration_seconds"),
        F.col("run_date").alias("date_key"), F.col("run_time").alias("time_key"),
        shift_of(seconds_of_day("run_time")).alias("shift"),
    )


def failure_streaks(history: DataFrame) -> DataFrame:
    """Per job and server: runs, failed runs, the longest run of consecutive failures and when it began.

    Failures belong to one streak when the same run was the last before them
    that did not fail.
    """
    runs = _run_seconds(history).withColumn("_failed", F.col("run_status") == 0).withColumn("_day", F.to_date("start_time"))
    no_failure = F.when(~F.col("_failed"), F.struct("start_time", "instance_id"))
    ranked = latest_so_far(runs, JOB_KEY, "_day", ["start_time", "instance_id"], {"_since": no_failure})
    islands = ranked.where("_failed").groupBy(*JOB_KEY, "_since").agg(
        F.count(F.lit(1)).alias("_len"), F.min("start_time").alias("_began")
    )
    best = islands.groupBy(*JOB_KEY).agg(
        F.max("_len").alias("longest_streak"),
        F.min_by("_began", F.struct(-F.col("_len"), F.col("_began"))).alias("streak_start"),
    )
    totals = runs.groupBy(*JOB_KEY).agg(F.count(F.lit(1)).alias("runs"), F.count_if("_failed").alias("failed_runs"))
    return totals.join(best, JOB_KEY, "left").select(
        *JOB_KEY, "runs", "failed_runs",
        F.coalesce("longest_streak", F.lit(0)).cast("long").alias("longest_streak"), "streak_start",
    )


def run_status_counts(history: DataFrame) -> DataFrame:
    """Job runs per server and status in each year, quarter, month, day and hour in which they start.

    The runs are counted by hour first; the wider periods add up these counts.
    Periods are built from the packed local times, which have no time zone.
    """
    runs = distinct_runs(history, ["run_status", "run_date", "run_time"])
    hour = packed_timestamp("run_date", F.floor(F.col("run_time") / 10000).cast("int") * 10000)
    hourly = runs.groupBy("server_name", "run_status", hour.alias("_hour")).agg(F.count(F.lit(1)).alias("_runs"))
    day = F.to_date("_hour")
    starts = {**{g: F.trunc(day, g).cast("timestamp_ntz") for g in ("year", "quarter", "month")}, "day": day.cast("timestamp_ntz"), "hour": F.col("_hour")}
    periods = [F.struct(F.lit(g).alias("grain"), start.alias("period_start")) for g, start in starts.items()]
    return (
        hourly.select("server_name", "run_status", "_runs", F.inline(F.array(*periods)))
        .groupBy("server_name", "run_status", "grain", "period_start")
        .agg(F.sum("_runs").alias("runs"))
        .select("server_name", "run_status", status_name("run_status").alias("status_name"), "grain", "period_start", "runs")
    )


def failed_run_diagnosis(history: DataFrame, jobs: DataFrame, block: int = 100_000) -> DataFrame:
    """Each failed run with the last step that failed in it, that step's message, and the retries before.

    Steps are logged before the outcome of their run, so a step belongs to the
    next outcome of its job.  That outcome is looked up inside blocks of
    instance ids, and across blocks from one row per block, so no task sorts
    the whole history of a busy job.  Messages are read for failed steps only.
    """
    cols = [*RUN_KEY, "job_id", "step_id", "run_status", "run_date", "run_time"]
    rows = collapse_copies(history.select(*cols)).withColumn("_block", F.floor(F.col("instance_id") / block))
    outcome = F.when(F.col("step_id") == 0, F.col("instance_id"))
    up_to_here = Window.partitionBy(*JOB_KEY, "_block").orderBy(F.desc("instance_id")).rowsBetween(Window.unboundedPreceding, 0)
    later_blocks = Window.partitionBy(*JOB_KEY).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*JOB_KEY, "_block").agg(F.min(outcome).alias("_first")).select(
        *JOB_KEY, "_block", F.last("_first", ignorenulls=True).over(later_blocks).alias("_later")
    )
    run = F.coalesce(F.last(outcome, ignorenulls=True).over(up_to_here), F.col("_later"))
    is_step = F.col("step_id") > 0
    runs = (
        rows.join(blocks, [*JOB_KEY, "_block"])
        .withColumn("_run", run)
        .groupBy("server_name", F.col("_run").alias("instance_id"), "job_id")
        .agg(
            F.max(F.when(~is_step, F.col("run_status"))).alias("_status"),
            F.max(F.when(~is_step, packed_timestamp("run_date", "run_time"))).alias("start_time"),
            F.max(F.when(is_step & (F.col("run_status") == 0), F.col("instance_id"))).alias("_failed"),
            F.count_if(is_step & (F.col("run_status") == 2)).alias("retries"),
        )
        .where("_status = 0")
    )
    failed_steps = collapse_copies(
        history.where(is_step & (F.col("run_status") == 0)).select(
            "server_name", F.col("instance_id").alias("_failed"),
            F.col("step_id").alias("failed_step_id"), F.col("step_name").alias("failed_step_name"), "message",
        )
    )
    names = jobs.select(*JOB_KEY, F.col("name").alias("job_name"))
    return runs.join(failed_steps, ["server_name", "_failed"], "left").join(names, JOB_KEY, "left").select(
        *RUN_KEY, "job_id", "job_name", "start_time", "failed_step_id", "failed_step_name", "message", "retries"
    )


def alert_response_lag(pulls: DataFrame) -> DataFrame:
    """Seconds from each alert's last occurrence to its last response, by its latest pull; alerts that never occurred have no row."""
    kept = ["server_name", "name", "last_occurrence_date", "last_occurrence_time", "last_response_date", "last_response_time"]
    latest = pulls.groupBy("alert_key").agg(F.max_by(F.struct(*kept), F.struct("collected_at", "pull_id")).alias("_p"))
    occurred = packed_timestamp("last_occurrence_date", "last_occurrence_time")
    answered = packed_timestamp("last_response_date", "last_response_time")
    return (
        latest.select("alert_key", "_p.*")
        .select("alert_key", "server_name", "name", occurred.alias("last_occurrence"), answered.alias("last_response"))
        .where("last_occurrence IS NOT NULL")
        .withColumn("lag_seconds", F.timestamp_diff("SECOND", "last_occurrence", "last_response"))
        .withColumn("never_answered", F.col("last_response").isNull())
    )


def failures(history: DataFrame) -> DataFrame:
    """Failed job outcomes with the moment at which the run ended (copies are kept)."""
    failed = history.where((F.col("step_id") == 0) & (F.col("run_status") == 0))
    return _decoded(failed).select(*RUN_KEY, "job_id", F.col("end_time").alias("moment"))


def failure_bursts(failed: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Failures of a server that follow each other within less than ``gap_minutes``, as one row per burst.

    ``failed`` is what :func:`failures` returns.  Failures without a moment are left out.
    """
    rows = collapse_copies(failed).where("moment IS NOT NULL").withColumn("_day", F.to_date("moment"))
    order = ["moment", "instance_id"]
    rows = latest_so_far(rows, ["server_name"], "_day", order, {"_last": F.col("moment")}, before=True)
    begins = F.col("_last").isNull() | (F.timestamp_diff("SECOND", "_last", "moment") >= 60 * gap_minutes)
    rows = latest_so_far(rows, ["server_name"], "_day", order, {"burst_start": F.when(begins, F.col("moment"))})
    return rows.groupBy("server_name", "burst_start").agg(
        F.max("moment").alias("burst_end"), F.count(F.lit(1)).alias("failures"), F.countDistinct("job_id").alias("jobs")
    )


def alert_history(pulls: DataFrame) -> DataFrame:
    """Every state of every alert, with the pull from which it held and the pull by which it no longer did.

    A period covers consecutive pulls of the server that show the alert in the
    same state.  A pull that misses the alert ends its period.
    """
    state = F.struct(
        "name",
        "occurrence_count",
        packed_timestamp("last_occurrence_date", "last_occurrence_time").alias("last_occurrence"),
        packed_timestamp("last_response_date", "last_response_time").alias("last_response"),
    )
    alert = ["server_name", "alert_key"]
    shown = pulls.groupBy(*alert, "collected_at").agg(F.max_by(state, "pull_id").alias("state"))
    in_order = Window.partitionBy("server_name").orderBy("collected_at")
    of_server = pulls.select("server_name", "collected_at").distinct().select(
        "server_name", "collected_at",
        F.lag("collected_at").over(in_order).alias("_pull_before"), F.lead("collected_at").over(in_order).alias("_next_pull"),
    )
    rows = shown.join(of_server, ["server_name", "collected_at"]).withColumn("_day", F.to_date("collected_at"))
    rows = latest_so_far(rows, alert, "_day", ["collected_at"], {"_last": F.struct("collected_at", "state")}, before=True)
    goes_on = F.col("_last.collected_at").eqNullSafe(F.col("_pull_before")) & F.col("_last.state").eqNullSafe(F.col("state"))
    rows = latest_so_far(rows, alert, "_day", ["collected_at"], {"valid_from": F.when(~goes_on, F.col("collected_at"))})
    periods = rows.groupBy(*alert, "valid_from").agg(
        F.max_by("_next_pull", "collected_at").alias("valid_to"), F.max_by("state", "collected_at").alias("state")
    )
    return periods.select(*alert, "valid_from", "valid_to", "state.*")
