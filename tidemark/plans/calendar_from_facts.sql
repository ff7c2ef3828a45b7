WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM invoice_lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date, lo FROM b)
SELECT CAST(date - lo + 1 AS INTEGER) AS day_index, date, year(date) AS year, month(date) AS month, day(date) AS day_of_month,
  year(date) * 10000 + month(date) * 100 + day(date) AS date_key FROM days
