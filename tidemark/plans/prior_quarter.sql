WITH lines AS (
  SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(amount) AS amount
  FROM invoice_lines GROUP BY line_id
), bounds AS (
  SELECT min(order_date) AS lo, max(order_date) AS hi FROM lines
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
), spine AS (
  SELECT c.currency, d.date FROM (SELECT DISTINCT currency FROM lines) c, days d
), quarters AS (
  SELECT DISTINCT CAST(date_trunc('quarter', date) AS DATE) AS quarter_start FROM days
), qs AS (
  SELECT c.currency, q.quarter_start,
    (SELECT sum(l.amount) FROM lines l WHERE l.currency = c.currency AND date_trunc('quarter', l.order_date) = q.quarter_start) AS amount
  FROM (SELECT DISTINCT currency FROM lines) c, quarters q
)
SELECT a.currency, a.quarter_start, a.amount,
  (SELECT b.amount FROM qs b WHERE b.currency = a.currency AND b.quarter_start = CAST(a.quarter_start - INTERVAL 3 MONTH AS DATE)) AS pq
FROM qs a
