WITH b AS (SELECT DATE '2007-01-01' AS lo, make_date(year(max(order_date)) + 9, 12, 31) AS hi FROM invoice_lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
x AS (SELECT *,
  make_date(year(date), 3, 1) + CAST((7 - dayofweek(make_date(year(date), 3, 1))) % 7 AS INTEGER) + 7 AS dst_start,
  make_date(year(date), 11, 1) + CAST((7 - dayofweek(make_date(year(date), 11, 1))) % 7 AS INTEGER) AS dst_end FROM days)
SELECT date, year(date) * 10000 + month(date) * 100 + day(date) AS date_key, year(date) * 100 + month(date) AS month_key,
  year(date) * 10 + quarter(date) AS quarter_key, CAST(date - 364 AS DATE) AS same_weekday_last_year, strftime(date, '%m-%d-%Y') AS date_text,
  CAST(year(date) AS VARCHAR) || ' ' || strftime(date, '%b') AS month_label, CAST(date_trunc('month', date) AS DATE) AS first_of_month,
  make_timestamp(year(date), 12, 31, 23, 59, 59) AS year_end_ts,
  CAST(last_day(date) AS TIMESTAMP) + INTERVAL 86399 SECOND AS month_end_ts,
  CAST(CAST(date_trunc('month', date) AS DATE) - 1 AS TIMESTAMP) + INTERVAL 86399 SECOND AS prior_month_end_ts,
  CASE WHEN day(date) = 1 THEN 'Y' ELSE 'N' END AS is_first_of_month, CASE WHEN date = last_day(date) THEN 'Y' ELSE 'N' END AS is_last_of_month,
  CASE WHEN dayofweek(date) BETWEEN 1 AND 5 THEN 'Y' ELSE 'N' END AS is_weekday,
  dst_start, dst_end, date BETWEEN dst_start AND dst_end AS is_dst, '-06:00' AS std_offset_text,
  CASE WHEN date BETWEEN dst_start AND dst_end THEN '-05:00' ELSE '-06:00' END AS effective_offset_text
FROM x
