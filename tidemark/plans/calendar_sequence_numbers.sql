WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM invoice_lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date, lo FROM b)
SELECT date, CAST(row_number() OVER (PARTITION BY year(date) ORDER BY date) AS INTEGER) AS day_of_year_seq,
  CAST(row_number() OVER (PARTITION BY year(date), quarter(date) ORDER BY date) AS INTEGER) AS day_of_quarter_seq,
  CAST((year(date) - year(lo)) * 4 + quarter(date) AS INTEGER) AS quarter_index, CAST((year(date) - year(lo)) * 12 + month(date) AS INTEGER) AS month_index,
  day(date) AS day_of_month FROM days
