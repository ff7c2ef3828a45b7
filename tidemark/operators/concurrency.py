"""Run concurrency: how many runs are active in each second, without a seconds x runs join.

A run is active in every whole second from its start to its end, both
inclusive, across midnight.  Instead of joining 86,400 seconds to every run
(a nested loop), each run is cut at midnights into per-day segments, the
segments become +1/-1 events, and a running sum over the events of one
(server, day) gives the concurrency between consecutive event points.  Only
the busy seconds are ever materialised, and the hourly summary is computed
from the constant-concurrency intervals without materialising seconds at
all.  Windows are partitioned by (server, day), so a server that holds a
large share of the runs still spreads over one task per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.packed import date_parts, duration_seconds, seconds_of_day

DAY = 86400


def run_intervals(runs: DataFrame, *keep: str) -> DataFrame:
    """Runs as (server_name, start_s, end_s) in local epoch seconds, both ends inclusive, with the columns in ``keep``.

    ``runs`` holds packed ``run_date``, ``run_time`` and ``run_duration``.  A
    run whose date does not exist has no place in time and is left out.
    """
    y, m, d = date_parts("run_date")
    day = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    start = F.unix_date(day).cast("long") * DAY + seconds_of_day("run_time")
    found = runs.select("server_name", *keep, start.alias("start_s"), (start + duration_seconds("run_duration")).alias("end_s"))
    return found.where("start_s is not null")


def day_segments(intervals: DataFrame) -> DataFrame:
    """Cut intervals at midnight: one row per (server, day) piece with seconds of that day."""
    days = F.sequence(F.floor(F.col("start_s") / DAY), F.floor(F.col("end_s") / DAY))
    pieces = intervals.select("server_name", "start_s", "end_s", F.explode(days).alias("day"))
    base = F.col("day") * DAY
    return pieces.select(
        "server_name",
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        (F.greatest("start_s", base) - base).cast("int").alias("a"),
        (F.least("end_s", base + DAY - 1) - base).cast("int").alias("b"),
    )


def level_intervals(segments: DataFrame) -> DataFrame:
    """Maximal intervals ``[a, b]`` of constant concurrency ``running > 0`` per (server, date).

    Each segment emits its +1 and -1 events from one row, and a running sum
    over the events of a (server, day) in time order gives the concurrency
    from each event to the next.  Events at the same second need no
    pre-aggregation: all but the last of them open an empty interval, which
    is dropped, so the whole sweep costs one shuffle on (server, day).
    """
    ev = F.explode(F.array(
        F.struct(F.col("a").alias("t"), F.lit(1).alias("delta")),
        F.struct((F.col("b") + 1).alias("t"), F.lit(-1).alias("delta")),
    ))
    events = segments.select("server_name", "date", ev.alias("e")).select("server_name", "date", "e.t", "e.delta")
    w = Window.partitionBy("server_name", "date").orderBy("t")
    levels = events.withColumn("running", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "next_t", F.lead("t").over(w)
    )
    return levels.where((F.col("running") > 0) & (F.col("next_t") > F.col("t"))).select(
        "server_name", "date", F.col("t").alias("a"), (F.col("next_t") - 1).alias("b"), F.col("running").cast("long")
    )


def concurrency(runs: DataFrame, slot: int = 300) -> DataFrame:
    """Active runs in each busy second of each day per server; idle seconds are absent.

    Each partition is ordered by ``slot`` seconds of the day, then by server and
    date.  The same few seconds then follow each other for many servers and
    days, which a columnar file stores in a fraction of the space.  Only the
    intervals are sorted, before they become seconds.
    """
    lv = level_intervals(day_segments(run_intervals(runs)))
    slots = F.explode(F.sequence(F.floor(F.col("a") / slot), F.floor(F.col("b") / slot))).alias("slot")
    base = F.col("slot") * slot
    pieces = lv.select("*", slots).select(
        "server_name", "date", "running", "slot",
        F.greatest("a", base).cast("int").alias("a"), F.least("b", base + slot - 1).cast("int").alias("b"),
    ).sortWithinPartitions("slot", "server_name", "date", "a")
    s = F.explode(F.sequence("a", "b")).alias("second_of_day")
    out = pieces.select("server_name", "date", "running", s)
    sec = F.col("second_of_day")
    key = F.floor(sec / 3600) * 10000 + (F.floor(sec / 60) % 60) * 100 + sec % 60
    return out.select("server_name", "date", "second_of_day", key.cast("int").alias("time_key"), "running")


def concurrency_summary(runs: DataFrame) -> DataFrame:
    """Per server, day and hour: run-seconds, mean concurrency over busy seconds and the peak."""
    lv = level_intervals(day_segments(run_intervals(runs)))
    hours = lv.select("*", F.explode(F.sequence(F.floor(F.col("a") / 3600), F.floor(F.col("b") / 3600))).alias("hour"))
    lo = F.greatest("a", F.col("hour") * 3600)
    hi = F.least("b", F.col("hour") * 3600 + 3599)
    part = hours.select("server_name", "date", F.col("hour").cast("int").alias("hour"), "running", (hi - lo + 1).alias("len"))
    g = part.groupBy("server_name", "date", "hour").agg(
        F.sum(F.col("running") * F.col("len")).alias("total"),
        F.sum("len").alias("busy_seconds"),
        F.max("running").alias("peak"),
    )
    return g.select(
        "server_name", "date", "hour", F.col("total").cast("long"), F.col("busy_seconds").cast("long"),
        (F.col("total") / F.col("busy_seconds")).alias("mean_running"), F.col("peak").cast("long"),
    )


SHIFT_RANGES = [(3, 0, 7 * 3600), (1, 7 * 3600, 15 * 3600 + 30 * 60), (2, 15 * 3600 + 30 * 60, DAY)]


def concurrency_by_shift(runs: DataFrame, ranges: list[tuple[int, int, int]] = SHIFT_RANGES) -> DataFrame:
    """Per server, day and work shift: run-seconds, busy seconds, mean concurrency and peak.

    ``ranges`` are (shift, first second, end second exclusive) of the day;
    each constant-concurrency interval is clipped to every shift it touches.
    """
    lv = level_intervals(day_segments(run_intervals(runs)))
    shifts = F.explode(F.array(*[
        F.struct(F.lit(s).alias("shift"), F.lit(lo).alias("lo"), F.lit(hi - 1).alias("hi")) for s, lo, hi in ranges
    ]))
    parts = lv.select("*", shifts.alias("s")).select(
        "server_name", "date", "running", F.col("s.shift").alias("shift"),
        (F.least("b", "s.hi") - F.greatest("a", "s.lo") + 1).alias("len"),
    ).where(F.col("len") > 0)
    g = parts.groupBy("server_name", "date", "shift").agg(
        F.sum(F.col("running") * F.col("len")).alias("total"),
        F.sum("len").alias("busy_seconds"),
        F.max("running").alias("peak"),
    )
    return g.select(
        "server_name", "date", F.col("shift").cast("int"), F.col("total").cast("long"), F.col("busy_seconds").cast("long"),
        (F.col("total") / F.col("busy_seconds")).alias("mean_running"), F.col("peak").cast("long"),
    )


def job_clashes(runs: DataFrame, slot: int = 3600) -> DataFrame:
    """Pairs of different jobs with runs active on a server in the same second.

    ``runs`` holds ``job_id`` and the packed start and duration.  Runs are cut
    into slots of ``slot`` seconds, so that only runs of the same server and
    slot meet.  ``clash_seconds`` counts each second once, however many runs
    of a job are active; ``run_pairs`` counts each pair of runs in the slot in
    which the later one starts.
    """
    slots = F.explode(F.sequence(F.floor(F.col("start_s") / slot), F.floor(F.col("end_s") / slot)))
    pieces = run_intervals(runs, "job_id").withColumn("slot", slots)
    base = F.col("slot") * slot
    pieces = pieces.withColumn("a", F.greatest("start_s", base)).withColumn("b", F.least("end_s", base + slot - 1))

    key = ["server_name", "slot", "job_id"]
    in_order = Window.partitionBy(*key).orderBy("a", "b")
    apart = F.coalesce(F.col("a") > F.max("b").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    busy = pieces.select(*key, "a", "b", apart.cast("int").alias("apart"))
    busy = busy.withColumn("stretch", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    busy = busy.groupBy(*key, "stretch").agg(F.min("a").alias("a"), F.max("b").alias("b"))

    def meeting(rows: DataFrame, *columns: str) -> DataFrame:
        side = lambda end: rows.select("server_name", "slot", *[F.col(c).alias(f"{c}_{end}") for c in ("job_id", "a", "b", *columns)])
        return side("x").join(side("y"), ["server_name", "slot"]).where("job_id_x < job_id_y AND a_x <= b_y AND a_y <= b_x")

    pair = ["server_name", F.col("job_id_x").alias("job_a"), F.col("job_id_y").alias("job_b")]
    seconds = meeting(busy).groupBy(*pair).agg(F.sum(F.least("b_x", "b_y") - F.greatest("a_x", "a_y") + 1).alias("clash_seconds"))
    later = F.greatest("start_s_x", "start_s_y")
    pairs = meeting(pieces, "start_s").where(later >= F.col("slot") * slot).groupBy(*pair).agg(F.count(F.lit(1)).alias("run_pairs"))
    return seconds.join(pairs, ["server_name", "job_a", "job_b"])
