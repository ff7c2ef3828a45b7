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
SELECT s.currency, s.date,
  (SELECT sum(l.amount) FROM lines l WHERE l.currency = s.currency AND l.order_date BETWEEN date_trunc('year', s.date) AND s.date) AS ytd,
  (SELECT sum(l.amount) FROM lines l WHERE l.currency = s.currency AND l.order_date BETWEEN date_trunc('quarter', s.date) AND s.date) AS qtd,
  (SELECT sum(l.amount) FROM lines l WHERE l.currency = s.currency AND l.order_date BETWEEN date_trunc('month', s.date) AND s.date) AS mtd,
  (SELECT sum(l.amount) FROM lines l WHERE l.currency = s.currency AND l.order_date BETWEEN CAST(date_trunc('year', s.date) - INTERVAL 12 MONTH AS DATE) AND (CASE WHEN s.date = last_day(s.date) THEN last_day(CAST(s.date - INTERVAL 12 MONTH AS DATE)) ELSE CAST(s.date - INTERVAL 12 MONTH AS DATE) END)) AS pytd,
  (SELECT sum(l.amount) FROM lines l WHERE l.currency = s.currency AND l.order_date BETWEEN CAST(date_trunc('quarter', s.date) - INTERVAL 3 MONTH AS DATE) AND (CASE WHEN s.date = last_day(s.date) THEN last_day(CAST(s.date - INTERVAL 3 MONTH AS DATE)) ELSE CAST(s.date - INTERVAL 3 MONTH AS DATE) END)) AS pqtd,
  (SELECT sum(l.amount) FROM lines l WHERE l.currency = s.currency AND l.order_date BETWEEN CAST(date_trunc('month', s.date) - INTERVAL 1 MONTH AS DATE) AND (CASE WHEN s.date = last_day(s.date) THEN last_day(CAST(s.date - INTERVAL 1 MONTH AS DATE)) ELSE CAST(s.date - INTERVAL 1 MONTH AS DATE) END)) AS pmtd
FROM spine s)
SELECT currency, date, CASE WHEN ytd IS NULL AND pytd IS NULL THEN NULL ELSE coalesce(ytd, 0) - coalesce(pytd, 0) END AS yoytd, CASE WHEN pytd IS NULL OR pytd = 0 THEN NULL ELSE CAST((CASE WHEN ytd IS NULL AND pytd IS NULL THEN NULL ELSE coalesce(ytd, 0) - coalesce(pytd, 0) END) AS DOUBLE) / CAST(pytd AS DOUBLE) END AS yoytd_pct,
  CASE WHEN qtd IS NULL AND pqtd IS NULL THEN NULL ELSE coalesce(qtd, 0) - coalesce(pqtd, 0) END AS qoqtd, CASE WHEN pqtd IS NULL OR pqtd = 0 THEN NULL ELSE CAST((CASE WHEN qtd IS NULL AND pqtd IS NULL THEN NULL ELSE coalesce(qtd, 0) - coalesce(pqtd, 0) END) AS DOUBLE) / CAST(pqtd AS DOUBLE) END AS qoqtd_pct,
  CASE WHEN mtd IS NULL AND pmtd IS NULL THEN NULL ELSE coalesce(mtd, 0) - coalesce(pmtd, 0) END AS momtd, CASE WHEN pmtd IS NULL OR pmtd = 0 THEN NULL ELSE CAST((CASE WHEN mtd IS NULL AND pmtd IS NULL THEN NULL ELSE coalesce(mtd, 0) - coalesce(pmtd, 0) END) AS DOUBLE) / CAST(pmtd AS DOUBLE) END AS momtd_pct FROM v
