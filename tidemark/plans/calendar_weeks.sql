WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM invoice_lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date, lo FROM b)
SELECT date, CAST(floor((dayofyear(date) + dayofweek(CAST(date_trunc('year', date) AS DATE)) + 1 - 2) / 7) + 1 AS INTEGER) AS week_of_year,
  CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, CAST(date + CAST(6 - dayofweek(date) AS INTEGER) AS DATE) AS week_end,
  year(date) * 100 + CAST(floor((dayofyear(date) + dayofweek(CAST(date_trunc('year', date) AS DATE)) + 1 - 2) / 7) + 1 AS INTEGER) AS week_key,
  CAST(floor((day(date) + dayofweek(CAST(date_trunc('month', date) AS DATE)) + 1 - 2) / 7) + 1 AS INTEGER) AS week_of_month FROM days
