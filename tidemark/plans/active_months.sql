WITH lines AS (
  SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(amount) AS amount
  FROM invoice_lines GROUP BY line_id
), bounds AS (
  SELECT min(order_date) AS lo, max(order_date) AS hi FROM lines
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
), spine AS (
  SELECT c.currency, d.date FROM (SELECT DISTINCT currency FROM lines) c, days d
)
SELECT s.currency, s.date, CAST((SELECT count(DISTINCT month(l.order_date)) FROM lines l WHERE l.currency = s.currency AND l.order_date BETWEEN (CASE WHEN s.date = last_day(s.date) THEN last_day(CAST(s.date - INTERVAL 12 MONTH AS DATE)) ELSE CAST(s.date - INTERVAL 12 MONTH AS DATE) END) + 1 AND s.date) AS INTEGER) AS active_months FROM spine s
