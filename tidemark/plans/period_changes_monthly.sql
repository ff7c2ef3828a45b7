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
), v AS (
SELECT ms.currency, ms.month, ms.amount,
  (SELECT p.amount FROM ms p WHERE p.currency = ms.currency AND p.month = CAST(ms.month - INTERVAL 1 MONTH AS DATE)) AS pm,
  (SELECT p.amount FROM ms p WHERE p.currency = ms.currency AND p.month = CAST(ms.month - INTERVAL 3 MONTH AS DATE)) AS pq
FROM ms)
SELECT currency, month, amount, CASE WHEN amount IS NULL AND pm IS NULL THEN NULL ELSE coalesce(amount, 0) - coalesce(pm, 0) END AS mom, CASE WHEN pm IS NULL OR pm = 0 THEN NULL ELSE CAST((CASE WHEN amount IS NULL AND pm IS NULL THEN NULL ELSE coalesce(amount, 0) - coalesce(pm, 0) END) AS DOUBLE) / CAST(pm AS DOUBLE) END AS mom_pct,
  CASE WHEN amount IS NULL AND pq IS NULL THEN NULL ELSE coalesce(amount, 0) - coalesce(pq, 0) END AS qoq, CASE WHEN pq IS NULL OR pq = 0 THEN NULL ELSE CAST((CASE WHEN amount IS NULL AND pq IS NULL THEN NULL ELSE coalesce(amount, 0) - coalesce(pq, 0) END) AS DOUBLE) / CAST(pq AS DOUBLE) END AS qoq_pct FROM v
