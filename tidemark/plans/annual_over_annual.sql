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
SELECT s.currency, s.date, (SELECT sum(l.amount) FROM lines l WHERE l.currency = s.currency AND l.order_date BETWEEN s.date - 364 AND s.date) AS mat, (SELECT sum(l.amount) FROM lines l WHERE l.currency = s.currency AND l.order_date BETWEEN s.date - 729 AND s.date - 365) AS pmat FROM spine s)
SELECT currency, date, mat, pmat, CASE WHEN mat IS NULL AND pmat IS NULL THEN NULL ELSE coalesce(mat, 0) - coalesce(pmat, 0) END AS aoa, CASE WHEN pmat IS NULL OR pmat = 0 THEN NULL ELSE CAST((CASE WHEN mat IS NULL AND pmat IS NULL THEN NULL ELSE coalesce(mat, 0) - coalesce(pmat, 0) END) AS DOUBLE) / CAST(pmat AS DOUBLE) END AS aoa_pct FROM v
