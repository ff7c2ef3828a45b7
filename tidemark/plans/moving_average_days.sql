WITH lines AS (
  SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(amount) AS amount
  FROM invoice_lines GROUP BY line_id
), bounds AS (
  SELECT min(order_date) AS lo, max(order_date) AS hi FROM lines
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
), spine AS (
  SELECT c.currency, d.date FROM (SELECT DISTINCT currency FROM lines) c, days d
), daily AS (
SELECT currency, order_date AS date, sum(amount) AS amount FROM lines GROUP BY 1, 2)
SELECT s.currency, s.date,
  (SELECT avg(d.amount) FROM daily d WHERE d.currency = s.currency AND d.date > s.date - 30 AND d.date <= s.date) AS avg_30,
  (SELECT avg(d.amount) FROM daily d WHERE d.currency = s.currency AND d.date > s.date - 90 AND d.date <= s.date) AS avg_90
FROM spine s
