WITH lines AS (
  SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(amount) AS amount
  FROM invoice_lines GROUP BY line_id
), bounds AS (
  SELECT min(order_date) AS lo, max(order_date) AS hi FROM lines
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
), spine AS (
  SELECT c.currency, d.date FROM (SELECT DISTINCT currency FROM lines) c, days d
), months AS (
  SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month FROM days
), mspine AS (
  SELECT c.currency, m.month FROM (SELECT DISTINCT currency FROM lines) c, months m
), ms AS (
  SELECT s.currency, s.month, (SELECT sum(l.amount) FROM lines l WHERE l.currency = s.currency AND date_trunc('month', l.order_date) = s.month) AS amount FROM mspine s
)
SELECT currency, 'month' AS level, year(month) AS year, quarter(month) AS quarter, month(month) AS month, amount FROM ms
UNION ALL
SELECT currency, 'quarter', year(month), quarter(month), NULL, sum(amount) FROM ms GROUP BY 1, 3, 4
UNION ALL
SELECT currency, 'year', year(month), NULL, NULL, sum(amount) FROM ms GROUP BY 1, 3
UNION ALL
SELECT currency, 'all', NULL, NULL, NULL, sum(amount) FROM ms GROUP BY 1
