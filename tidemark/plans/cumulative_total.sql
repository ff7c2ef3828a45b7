WITH lines AS (
  SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(amount) AS amount
  FROM invoice_lines GROUP BY line_id
), bounds AS (
  SELECT min(order_date) AS lo, max(order_date) AS hi FROM lines
), days AS (
  SELECT CAST(unnest(generate_series(CAST(date_trunc('year', lo) AS DATE), CAST(date_trunc('year', hi) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE), INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
), spine AS (
  SELECT c.currency, d.date FROM (SELECT DISTINCT currency FROM lines) c, days d
), v AS (
SELECT s.currency, s.date, (SELECT sum(l.amount) FROM lines l WHERE l.currency = s.currency AND l.order_date <= s.date) AS cum FROM spine s)
SELECT currency, date, cum, CASE WHEN date <= (SELECT hi FROM bounds) THEN cum END AS cum_checked FROM v
