"""Job-monitoring reports over agent extracts gathered from many servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.packed import packed_date, packed_timestamp
from tidemark.operators import calendar as C
from tidemark.operators import concurrency as K
from tidemark.operators import jobs as J
from tidemark.operators import schedules as S
from tidemark.operators import statistics as ST
from tidemark.sources import materialize_all, output_path, read_table, read_written


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job runs (outcome rows, once per run) with start, end and duration decoded from the packed values."""
    return J.job_runs(_t(spark, tables_dir, "job_history"))


def step_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step executions joined to their step definitions, with start, end and duration decoded."""
    return J.step_runs(_t(spark, tables_dir, "job_history"), _t(spark, tables_dir, "job_steps"))


def job_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per job and server: category, owner, rank by name and the decoded last run."""
    return J.job_overview(_t(spark, tables_dir, "agent_jobs"))


def job_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs grouped into families by name prefix, report-server jobs in one family."""
    return J.job_families(_t(spark, tables_dir, "agent_jobs"))


def classify_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and type names of every job category in use."""
    return J.classify_categories(_t(spark, tables_dir, "agent_jobs"))


def step_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job steps with a unique label, job rank, durations, retry settings and the last successful run."""
    return J.step_overview(_t(spark, tables_dir, "agent_jobs"), _t(spark, tables_dir, "job_steps"))


def step_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package path, folder, name and target server of SSIS job-step commands."""
    return J.step_packages(_t(spark, tables_dir, "job_steps"))


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.distinct_runs(_t(spark, tables_dir, "job_history"), ["run_date", "run_time", "run_duration"])


def run_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs active in each busy second of each day per server."""
    return K.concurrency(_outcomes(spark, tables_dir))


def concurrency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-seconds, mean concurrency over busy seconds and peak per server, day and hour."""
    return K.concurrency_summary(_outcomes(spark, tables_dir))


def step_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step executions active in each busy second of each day per server (retries count as executions)."""
    steps = J.distinct_runs(_t(spark, tables_dir, "job_history"), ["run_date", "run_time", "run_duration"], "step")
    return K.concurrency(steps)


def concurrency_by_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-seconds, mean concurrency over busy seconds and peak per server, day and work shift."""
    return K.concurrency_by_shift(_outcomes(spark, tables_dir))


def next_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job-schedule link's next run as date key, date, time text and timestamp."""
    return J.next_runs(_t(spark, tables_dir, "job_schedules"))


def describe_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each schedule's recurrence in words."""
    return J.describe_schedules(_t(spark, tables_dir, "job_schedules"))


def schedule_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each schedule's daily frequency text, start and end times and a unique label."""
    return J.schedule_times(_t(spark, tables_dir, "job_schedules"))


def schedule_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs depending on each schedule, and distinct scheduled jobs per server."""
    return J.schedule_load(_t(spark, tables_dir, "job_schedules"))


def alert_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with last occurrence, last response and count reset decoded."""
    return J.alert_overview(_t(spark, tables_dir, "agent_alerts"))


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and occurrences per server and alert category, zero when none."""
    return J.alert_summary(_t(spark, tables_dir, "agent_alerts"))


def job_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs per server and category with their summed last-run duration, raw and as text."""
    return J.job_summary(_t(spark, tables_dir, "agent_jobs"))


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run count and total, mean, shortest and longest duration per job, in seconds and as text."""
    return J.run_duration_stats(_t(spark, tables_dir, "job_history"))


def run_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and runs that did not succeed per job; NULL for jobs without runs."""
    return J.run_failures(_t(spark, tables_dir, "agent_jobs"), _t(spark, tables_dir, "job_history"))


def run_duration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run duration at the earliest and latest end time per job and the relative change."""
    return J.run_duration_trend(_t(spark, tables_dir, "job_history"))


def step_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: first, last and total step duration, distinct steps, executions and failed executions."""
    return J.step_stats(_t(spark, tables_dir, "job_history"))


def job_monthly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly runs, failures, failure rate, mean and longest duration and total time per job."""
    return J.job_monthly_scorecard(_t(spark, tables_dir, "job_history"), _t(spark, tables_dir, "agent_jobs"))


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and server, the longest run of consecutive failed outcomes and when it began."""
    return J.failure_streaks(_t(spark, tables_dir, "job_history"))


def approx_run_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 run seconds per job with a 0.01% rank error."""
    return J.run_percentiles(_t(spark, tables_dir, "job_history"))


def median_run_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median run seconds per job and server, from a value histogram."""
    runs = J.job_runs(_t(spark, tables_dir, "job_history"))
    return ST.exact_median(runs, "seconds", J.JOB_KEY, "median_seconds", count_name="runs").select(
        *J.JOB_KEY, "runs", F.col("median_seconds").cast("double")
    )


def time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 86,400-row time-of-day dimension with the job runs started in each second."""
    return J.runs_started_by_second(_t(spark, tables_dir, "job_history"), C.time_of_day(spark))


def shift_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job run's work shift by its start time of day."""
    return J.shift_assignment(_t(spark, tables_dir, "job_history"))


def monitoring_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the job-monitoring model and return its run fact.

    Writes the job, step, schedule and alert dimensions, a calendar from the
    first run date to the last one (included, so that every run has its day),
    the time-of-day table and the run fact, each replacing its earlier version.
    """
    history = _t(spark, tables_dir, "job_history")
    jobs = _t(spark, tables_dir, "agent_jobs")
    runs = J.run_facts(history, jobs)
    dims = {
        "monitoring_jobs": J.job_overview(jobs),
        "monitoring_steps": J.step_overview(jobs, _t(spark, tables_dir, "job_steps")),
        "monitoring_schedules": J.describe_schedules(_t(spark, tables_dir, "job_schedules")).join(
            J.schedule_times(_t(spark, tables_dir, "job_schedules")), ["server_name", "schedule_id"]
        ),
        "monitoring_alerts": J.alert_overview(_t(spark, tables_dir, "agent_alerts")),
        "monitoring_calendar": C.calendar(C.fact_bounds(runs.select(packed_date("date_key").alias("d")), "d")),
        "monitoring_time_of_day": C.time_of_day(spark),
    }
    target = output_path(spark, "monitoring_runs")
    materialize_all({**{output_path(spark, name): df for name, df in dims.items()}, target: runs})
    return read_written(spark, target, runs.schema)


def run_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of job runs per server and status in each year, quarter, month, day and hour."""
    return J.run_status_counts(_t(spark, tables_dir, "job_history"))


def failed_run_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every failed job run: the step that broke it, its message and the retries made before."""
    return J.failed_run_diagnosis(_t(spark, tables_dir, "job_history"), _t(spark, tables_dir, "agent_jobs"))


def alert_response_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert, the time from its last occurrence to its last response, and whether it was never answered."""
    return J.alert_response_lag(_t(spark, tables_dir, "alert_pulls"))


def planned_job_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned job starts per server and hour over the coming 31 days, worked out from the schedules."""
    return S.planned_load(_t(spark, tables_dir, "job_schedules"), _t(spark, tables_dir, "agent_jobs"))


def missed_job_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and day: planned starts, starts without a run, and the longest delay."""
    runs = J.distinct_runs(_t(spark, tables_dir, "job_history"), ["job_id", "run_date", "run_time"])
    runs = runs.withColumn("time", packed_timestamp("run_date", "run_time"))
    return S.missed_starts(_t(spark, tables_dir, "job_schedules"), _t(spark, tables_dir, "agent_jobs"), runs)


def alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state that each alert was in, with the time from which and until which it held."""
    return J.alert_history(_t(spark, tables_dir, "alert_pulls"))


def job_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which jobs run at the same time on a server, and for how many seconds."""
    runs = J.distinct_runs(_t(spark, tables_dir, "job_history"), ["job_id", "run_date", "run_time", "run_duration"])
    names = _t(spark, tables_dir, "agent_jobs").select("server_name", "job_id", "name")
    clashes = K.job_clashes(runs)
    for end in ("a", "b"):
        clashes = clashes.join(names.withColumnsRenamed({"job_id": f"job_{end}", "name": f"name_{end}"}), ["server_name", f"job_{end}"], "left")
    return clashes.select("server_name", "job_a", "job_b", "name_a", "name_b", "clash_seconds", "run_pairs")
