WITH lines AS (
  SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(amount) AS amount
  FROM invoice_lines GROUP BY line_id
), bounds AS (
  SELECT min(order_date) AS lo, max(order_date) AS hi FROM lines
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
), cur AS (SELECT DISTINCT currency FROM lines),
periods AS (
  SELECT 'day' AS grain, date AS period_start, date AS period_end FROM days
  UNION ALL SELECT DISTINCT 'month', CAST(date_trunc('month', date) AS DATE), last_day(date) FROM days
  UNION ALL SELECT DISTINCT 'quarter', CAST(date_trunc('quarter', date) AS DATE), CAST(date_trunc('quarter', date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) FROM days
  UNION ALL SELECT DISTINCT 'year', CAST(date_trunc('year', date) AS DATE), CAST(date_trunc('year', date) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) FROM days
), cells AS (
  SELECT c.currency, p.grain, p.period_start, p.period_end,
    CASE p.grain
      WHEN 'day' THEN CASE WHEN day(CAST(p.period_start - INTERVAL 1 MONTH AS DATE)) = day(p.period_start) THEN CAST(p.period_start - INTERVAL 1 MONTH AS DATE) END
      WHEN 'month' THEN CAST(p.period_start - INTERVAL 1 MONTH AS DATE)
      WHEN 'quarter' THEN CAST(p.period_start - INTERVAL 3 MONTH AS DATE)
      ELSE CAST(p.period_start - INTERVAL 1 YEAR AS DATE) END AS prior_start,
    CASE p.grain
      WHEN 'day' THEN CASE WHEN day(CAST(p.period_start - INTERVAL 1 MONTH AS DATE)) = day(p.period_start) THEN CAST(p.period_start - INTERVAL 1 MONTH AS DATE) END
      ELSE CAST(p.period_start - INTERVAL 1 DAY AS DATE) END AS prior_end
  FROM cur c, periods p
), v AS (
  SELECT k.currency, k.grain, k.period_start,
    (SELECT sum(l.amount) FROM lines l WHERE l.currency = k.currency AND l.order_date BETWEEN k.period_start AND k.period_end) AS amount,
    CASE WHEN k.prior_end < (SELECT lo FROM bounds) THEN NULL ELSE
      (SELECT sum(l.amount) FROM lines l WHERE l.currency = k.currency AND l.order_date BETWEEN k.prior_start AND k.prior_end) END AS prior
  FROM cells k
  UNION ALL
  SELECT c.currency, 'all', (SELECT lo FROM bounds), (SELECT sum(l.amount) FROM lines l WHERE l.currency = c.currency), NULL FROM cur c
)
SELECT currency, grain, period_start, amount, prior,
  CASE WHEN amount IS NULL AND prior IS NULL THEN NULL ELSE coalesce(amount, 0) - coalesce(prior, 0) END AS change,
  CASE WHEN prior IS NULL OR prior = 0 THEN NULL ELSE CAST(coalesce(amount, 0) - coalesce(prior, 0) AS DOUBLE) / CAST(prior AS DOUBLE) END AS pct
FROM v
