WITH b AS (SELECT CAST(date_trunc('year', min(order_date)) AS DATE) AS lo, CAST(date_trunc('year', max(order_date)) + INTERVAL 1 YEAR AS DATE) AS hi FROM invoice_lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi - 1, INTERVAL 1 DAY)) AS DATE) AS date, lo FROM b)
SELECT CAST(date - lo + 1 AS INTEGER) AS day_index, date, year(date) AS year, make_date(year(date), 12, 31) AS year_end, quarter(date) AS quarter,
  'Q' || CAST(quarter(date) AS VARCHAR) AS quarter_label, CAST(year(date) AS VARCHAR) || ' Q' || CAST(quarter(date) AS VARCHAR) AS year_quarter,
  printf('%04d%02d', year(date), quarter(date)) AS quarter_sort, month(date) AS month, monthname(date) AS month_name,
  year(date) * 100 + month(date) AS year_month_key, strftime(date, '%Y-%m') AS year_month, day(last_day(date)) AS days_in_month,
  day(date) AS day_of_month, dayname(date) AS weekday_name, dayofweek(date) + 1 AS weekday_number,
  year(date) * 10000 + month(date) * 100 + day(date) AS date_key, CAST(date AS TIMESTAMP) AS midnight FROM days
