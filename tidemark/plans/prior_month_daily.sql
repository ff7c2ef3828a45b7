WITH lines AS (
  SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(amount) AS amount
  FROM invoice_lines GROUP BY line_id
), bounds AS (
  SELECT min(order_date) AS lo, max(order_date) AS hi FROM lines
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
), spine AS (
  SELECT c.currency, d.date FROM (SELECT DISTINCT currency FROM lines) c, days d
), v AS (
SELECT s.currency, s.date, (SELECT sum(l.amount) FROM lines l WHERE l.currency = s.currency AND l.order_date BETWEEN s.date AND s.date) AS amount,
  CASE WHEN day(CAST(s.date - INTERVAL 1 MONTH AS DATE)) = day(s.date) THEN CAST(s.date - INTERVAL 1 MONTH AS DATE) END AS p
FROM spine s)
SELECT v.currency, v.date, v.amount,
  (SELECT sum(l.amount) FROM lines l WHERE l.currency = v.currency AND l.order_date = v.p) AS pm
FROM v
