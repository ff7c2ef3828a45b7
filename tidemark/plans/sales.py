"""Sales reports over the invoice-line fact: period measures per currency.

Each report reads ``invoice_lines`` (one row per ``line_id``; exact copies
from overlapping loads collapse), totals it per (currency, day) once, lays
those totals on a dense currency x day spine and evaluates its measures
with window frames or running-sum lookups.  ``S(a, b)`` below is the sum of
amounts of a currency's lines with order dates in ``[a, b]``, NULL when
there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions.blanks import blank_minus, blank_ratio
from tidemark.operators import restatements as R
from tidemark.operators import time_intelligence as TI
from tidemark.sources import collapse_copies, materialize, output_path, read_table, read_written

BY = ["currency"]


def sales_lines(spark: SparkSession, tables_dir: str, date_col: str = "order_date") -> DataFrame:
    """Invoice lines, one row per line_id, with the columns period measures need.

    Rows sharing a line_id are exact copies, so a distinct over the selected
    columns collapses them.  Unlike a keyed dedup, its grouping columns
    cannot be pruned, so every branch of a plan (spine, bounds, totals)
    shares one scan and one shuffle of the fact.
    """
    lines = read_table(spark, tables_dir, "invoice_lines").select("line_id", "currency", date_col, "amount")
    return collapse_copies(lines)


def sales_days(spark: SparkSession, tables_dir: str, date_col: str = "order_date") -> DataFrame:
    """Dense (currency, date) totals over every day from the earliest to the latest date."""
    daily = TI.daily_totals(sales_lines(spark, tables_dir, date_col), date_col, "amount", BY)
    first, last = TI.span(daily, "date")
    return TI.dense_days(daily, BY, first, last)


def _amount(df: DataFrame) -> DataFrame:
    return df.withColumn("amount", F.col("amount").cast(TI.MONEY))


def _months(spark: SparkSession, tables_dir: str, date_col: str = "order_date") -> DataFrame:
    return TI.monthly(sales_days(spark, tables_dir, date_col), BY)


# --- period grain -------------------------------------------------------------------------


def measure_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per currency by month, quarter, year and the whole span, empty periods included."""
    months = _months(spark, tables_dir).select(
        "currency", F.year("month").alias("year"), F.quarter("month").alias("quarter"),
        F.month("month").alias("month"), "amount",
    )
    rolled = months.rollup("currency", "year", "quarter", "month").agg(
        F.sum("amount").cast(TI.MONEY).alias("amount"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
        .when(F.col("_g") == 3, "year").when(F.col("_g") == 7, "all")
    )
    return rolled.where(F.col("currency").isNotNull() & (F.col("_g") != 15)).select(
        "currency", level.alias("level"), "year", "quarter", "month", "amount"
    )


def measure_by_due_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per currency dated by due date (a role-playing date)."""
    return _months(spark, tables_dir, "due_date").select("currency", "month", "amount")


def prior_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly sales per currency beside the whole previous quarter."""
    q = TI.period_totals(sales_days(spark, tables_dir), BY, "quarter")
    q = TI.prior_periods(q, BY, "period_start", {"pq": 1})
    return q.select("currency", F.col("period_start").alias("quarter_start"), "amount", "pq")


def previous_full_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per currency beside the entire previous calendar year."""
    days = sales_days(spark, tables_dir)
    months = TI.monthly(days, BY)
    years = TI.period_totals(days, BY, "year").select(
        "currency", F.add_months("period_start", 12).alias("_next_year"), F.col("amount").alias("pfy")
    )
    return (
        months.withColumn("_next_year", F.trunc("month", "year"))
        .join(years, ["currency", "_next_year"], "left")
        .select("currency", "month", "amount", "pfy")
    )


def period_changes_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales with month-over-month and quarter-over-quarter (3 months back) changes."""
    m = TI.prior_periods(_months(spark, tables_dir), BY, "month", {"pm": 1, "pq": 3})
    return m.select(
        "currency", "month", "amount",
        blank_minus("amount", "pm").alias("mom"),
        blank_ratio(blank_minus("amount", "pm"), "pm").alias("mom_pct"),
        blank_minus("amount", "pq").alias("qoq"),
        blank_ratio(blank_minus("amount", "pq"), "pq").alias("qoq_pct"),
    )


def period_over_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales at day, month, quarter, year and 'all' grain beside the matching prior period."""
    days = sales_days(spark, tables_dir)
    day_rows = _prior_month_same_day(days).select(
        "currency", F.lit("day").alias("grain"), F.col("date").alias("period_start"), "amount",
        F.col("pm").alias("prior"),
    )
    parts = [day_rows]
    for unit in ("month", "quarter", "year"):
        p = TI.prior_periods(TI.period_totals(days, BY, unit), BY, "period_start", {"prior": 1})
        parts.append(p.select("currency", F.lit(unit).alias("grain"), "period_start", "amount", "prior"))
    everything = days.groupBy("currency").agg(
        F.min("date").alias("period_start"), F.sum("amount").cast(TI.MONEY).alias("amount")
    )
    parts.append(
        everything.select(
            "currency", F.lit("all").alias("grain"), "period_start", "amount",
            F.lit(None).cast(TI.MONEY).alias("prior"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "currency", "grain", "period_start", "amount", "prior",
        blank_minus("amount", "prior").alias("change"),
        blank_ratio(blank_minus("amount", "prior"), "prior").alias("pct"),
    )


def moving_average_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """12- and 3-month moving averages over whole calendar months, empty months counted."""
    m = _months(spark, tables_dir)
    for n in (12, 3):
        m = TI.moving_periods(m, BY, "month", n, f"avg_{n}")
    return m.select("currency", "month", "avg_12", "avg_3")


def moving_average_active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """12- and 3-month moving averages over the months that have sales only."""
    m = _months(spark, tables_dir)
    for n in (12, 3):
        m = TI.moving_periods(m, BY, "month", n, f"avg_{n}", how="avg")
    return m.select("currency", "month", "avg_12", "avg_3")


def sales_monthly_report_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales with year-to-date, the same month a year back, YOY change and YOY %."""
    m = _months(spark, tables_dir)
    ytd_w = Window.partitionBy("currency", F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    m = m.withColumn("ytd", F.sum("amount").over(ytd_w).cast(TI.MONEY))
    m = TI.prior_periods(m, BY, "month", {"py": 12})
    return m.select(
        "currency", "month", "amount", "ytd", "py",
        blank_minus("amount", "py").alias("yoy"),
        blank_ratio(blank_minus("amount", "py"), "py").alias("yoy_pct"),
    )


# --- day grain ----------------------------------------------------------------------------


def quarter_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quarter-to-date sales per currency."""
    return TI.to_date(sales_days(spark, tables_dir), BY, "quarter", "qtd").select("currency", "date", "qtd")


def month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily month-to-date sales per currency."""
    return TI.to_date(sales_days(spark, tables_dir), BY, "month", "mtd").select("currency", "date", "mtd")


def moving_annual_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily moving annual total over exactly 365 days ending each day."""
    return TI.moving(sales_days(spark, tables_dir), BY, -364, 0, "mat").select("currency", "date", "mat")


def prior_moving_annual_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily moving annual total for the 365 days ending one year before each day."""
    return TI.moving(sales_days(spark, tables_dir), BY, -729, -365, "pmat").select("currency", "date", "pmat")


def annual_over_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving annual total against the previous year's, as change and percentage."""
    d = TI.moving(sales_days(spark, tables_dir), BY, -364, 0, "mat")
    d = TI.moving(d, BY, -729, -365, "pmat")
    return d.select(
        "currency", "date", "mat", "pmat",
        blank_minus("mat", "pmat").alias("aoa"),
        blank_ratio(blank_minus("mat", "pmat"), "pmat").alias("aoa_pct"),
    )


def trailing_year_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily total from the day after the same date last year through each day."""
    d = TI.range_sums(sales_days(spark, tables_dir), BY, {"ty": (F.date_add(D.months_back("date", 12), 1), None)})
    return d.select("currency", "date", "ty")


def moving_month_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily total from the day after the same date last month through each day."""
    d = TI.range_sums(sales_days(spark, tables_dir), BY, {"mmt": (F.date_add(D.months_back("date", 1), 1), None)})
    return d.select("currency", "date", "mmt")


def _prior_to_date_windows() -> dict[str, tuple[Column, Column]]:
    return {
        "pytd": (F.add_months(F.trunc("date", "year"), -12), D.months_back("date", 12)),
        "pqtd": (F.add_months(F.trunc("date", "quarter"), -3), D.months_back("date", 3)),
        "pmtd": (F.add_months(F.trunc("date", "month"), -1), D.months_back("date", 1)),
    }


def prior_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily prior-year, prior-quarter and prior-month to-date sales."""
    d = TI.range_sums(sales_days(spark, tables_dir), BY, _prior_to_date_windows())
    return d.select("currency", "date", "pytd", "pqtd", "pmtd")


def to_date_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, quarter and month to-date sales against the prior period's to-date, change and %."""
    d = sales_days(spark, tables_dir)
    for unit, name in (("year", "ytd"), ("quarter", "qtd"), ("month", "mtd")):
        d = TI.to_date(d, BY, unit, name)
    d = TI.range_sums(d, BY, _prior_to_date_windows())
    cols = []
    for cur, prior, out in (("ytd", "pytd", "yoytd"), ("qtd", "pqtd", "qoqtd"), ("mtd", "pmtd", "momtd")):
        cols += [blank_minus(cur, prior).alias(out), blank_ratio(blank_minus(cur, prior), prior).alias(f"{out}_pct")]
    return d.select("currency", "date", *cols)


def _prior_same_day(days: DataFrame, months: int, name: str) -> DataFrame:
    prior = days.select("currency", F.col("date").alias("_p"), F.col("amount").alias(name))
    return days.withColumn("_p", D.same_day_months_back("date", months)).join(prior, ["currency", "_p"], "left")


def _prior_month_same_day(days: DataFrame) -> DataFrame:
    return _prior_same_day(days, 1, "pm")


def prior_year_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales beside the same day number twelve months earlier (none for 29 February)."""
    d = _prior_same_day(sales_days(spark, tables_dir), 12, "py")
    return _amount(d).select(
        "currency", "date", "amount", "py",
        blank_minus("amount", "py").alias("yoy"),
        blank_ratio(blank_minus("amount", "py"), "py").alias("yoy_pct"),
    )


def measure_by_ship_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per currency dated by ship date; unshipped lines form one row per currency with no month."""
    lines = collapse_copies(read_table(spark, tables_dir, "invoice_lines").select("line_id", "currency", "ship_date", "amount"))
    shipped = TI.monthly(
        TI.dense_days(
            TI.daily_totals(lines.where(F.col("ship_date").isNotNull()), "ship_date", "amount", BY),
            BY,
            *TI.span(lines, "ship_date"),
        ),
        BY,
    ).select("currency", "month", "amount")
    unshipped = lines.where(F.col("ship_date").isNull()).groupBy("currency").agg(
        F.lit(None).cast("date").alias("month"), F.sum("amount").cast(TI.MONEY).alias("amount")
    )
    return shipped.unionByName(unshipped)


def prior_month_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales beside the same day number of the previous month (NULL when it does not exist)."""
    d = _prior_month_same_day(sales_days(spark, tables_dir))
    return _amount(d).select("currency", "date", "amount", "pm")


def cumulative_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total since the calendar's first day (whole years), and a form checked against the last sale."""
    daily = TI.daily_totals(sales_lines(spark, tables_dir), "order_date", "amount", BY)
    first_sale, last_sale = TI.span(daily, "date")
    first = F.trunc(first_sale, "year")
    last = F.date_sub(F.add_months(F.trunc(last_sale, "year"), 12), 1)
    d = TI.dense_days(daily, BY, first, last)
    w = Window.partitionBy("currency").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("cum", F.sum("amount").over(w).cast(TI.MONEY))
    return d.select("currency", "date", "cum", F.when(F.col("date") <= last_sale, F.col("cum")).alias("cum_checked"))


def moving_average_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30- and 90-day moving averages of daily sales, averaging only days with sales."""
    d = sales_days(spark, tables_dir)
    for n in (30, 90):
        d = TI.moving(d, BY, -(n - 1), 0, f"avg_{n}", how="avg")
    return d.select("currency", "date", *[F.col(f"avg_{n}").cast(TI.MEAN).alias(f"avg_{n}") for n in (30, 90)])


def moving_average_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day moving average as the window's sales over its 30 calendar days, NULL until 30 exist."""
    d = TI.moving(sales_days(spark, tables_dir), BY, -29, 0, "_s30")
    k = F.least(F.datediff("date", "range_start") + 1, F.lit(30))
    return d.select("currency", "date", F.when(k >= 30, F.col("_s30") / k).cast(TI.MEAN).alias("avg_30"))


def _trailing_year_start() -> Column:
    return F.date_add(D.months_back("date", 12), 1)


def active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct month numbers with sales in the trailing-year window of each day."""
    d = TI.active_months(sales_days(spark, tables_dir), BY, _trailing_year_start())
    return d.select("currency", "date", "active_months")


def trailing_year_monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-year sales divided by the number of months with sales in that window."""
    d = sales_days(spark, tables_dir)
    d = TI.range_sums(d, BY, {"ty": (_trailing_year_start(), None)})
    d = TI.active_months(d, BY, _trailing_year_start(), "active")
    avg = F.when((F.col("active") > 0) & F.col("ty").isNotNull(), F.col("ty") / F.col("active"))
    return d.select("currency", "date", "ty", "active", avg.cast(TI.MEAN).alias("avg"))


def sales_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the monthly report over the order-date calendar, write it as a table and return it."""
    target = output_path(spark, "sales_monthly_report")
    report = sales_monthly_report_frame(spark, tables_dir)
    materialize(report, target, "overwrite")
    return read_written(spark, target, report.schema)


def prior_quarter_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales beside the same day number three months earlier (NULL when it does not exist)."""
    d = _prior_same_day(sales_days(spark, tables_dir), 3, "pq")
    return _amount(d).select("currency", "date", "amount", F.col("pq").cast(TI.MONEY).alias("pq"))


SALES_TOTALS_SCHEMA = "date_role string, date date, currency string, amount decimal(28,2), quantity bigint, lines bigint"


def sales_totals_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily totals per currency by order, due and ship date; each run replaces the table.

    Lines not shipped yet stand under the ship role without a date.
    """
    roles = {"order": "order_date", "due": "due_date", "ship": "ship_date"}
    lines = read_table(spark, tables_dir, "invoice_lines")
    lines = collapse_copies(lines.select("line_id", "currency", "amount", "order_qty", *roles.values()))
    dated = F.inline(F.array(*[F.struct(F.lit(r).alias("date_role"), F.col(c).alias("date")) for r, c in roles.items()]))
    totals = lines.select("currency", "amount", "order_qty", dated).groupBy("date_role", "date", "currency").agg(
        F.sum("amount").cast(TI.MONEY).alias("amount"),
        F.sum("order_qty").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )
    target = output_path(spark, "sales_totals")
    materialize(totals, target)
    return read_written(spark, target, SALES_TOTALS_SCHEMA)


def closing_windows(first: Column, last: Column, days: int = 90) -> Column:
    """For every month from ``first`` to ``last``, the ``days`` days that end on its last day."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    one = lambda m: F.transform(
        F.sequence(F.date_sub(F.last_day(m), days - 1), F.last_day(m)), lambda d: F.struct(F.last_day(m).alias("last_day"), d.alias("date"))
    )
    return F.flatten(F.transform(months, one))


def selection_prior_periods(spark: SparkSession, tables_dir: str, selections: DataFrame | None = None) -> DataFrame:
    """Sales of any selection of days beside the matching days one year, one quarter and one month earlier.

    ``selections`` holds (``last_day``, ``date``), each selection named by its
    last day; by default the 90 days up to the end of every month with sales.
    """
    daily = TI.daily_totals(sales_lines(spark, tables_dir), "order_date", "amount", BY)
    if selections is None:
        selections = spark.range(1).select(F.inline(closing_windows(*TI.span(daily, "date"))))
    prior = {"prior_year": 12, "prior_quarter": 3, "prior_month": 1}
    selected = selections.select("last_day", F.lit(0).alias("months_back"), "date").distinct()
    links = selected.unionByName(TI.prior_period_days(selections, "last_day", list(prior.values())))
    found = links.join(daily, "date").groupBy("currency", "last_day").agg(*[
        F.sum(F.when(F.col("months_back") == n, F.col("amount"))).cast(TI.MONEY).alias(name) for name, n in {"amount": 0, **prior}.items()
    ])
    currencies = daily.agg(F.array_sort(F.collect_set("currency"))).scalar()
    spine = selections.select("last_day").distinct().select(F.explode(currencies).alias("currency"), "last_day")
    return spine.join(found, ["currency", "last_day"], "left").select("currency", "last_day", "amount", *prior)


def active_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different customers who bought within the last 365 days, for every day and currency."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    return TI.active_keys_daily(lines, "order_date", "customer_key", BY, 365, "customers")


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored daily totals up to date and return every day whose stored total a later load changed."""
    target = output_path(spark, "sales_total_changes")
    R.apply_loads(read_table(spark, tables_dir, "invoice_lines"), target, "all")
    return R.restatements(spark, target)
