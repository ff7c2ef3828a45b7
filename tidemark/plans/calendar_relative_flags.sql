WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM invoice_lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date, hi AS as_of FROM b)
SELECT date, date = as_of AS is_today, year(date) = year(as_of) AS is_current_year,
  year(date) = year(as_of) AND month(date) = month(as_of) AS is_current_month, date > as_of AS is_future FROM days
