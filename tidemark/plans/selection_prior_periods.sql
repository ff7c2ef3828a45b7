WITH lines AS (
  SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(amount) AS amount
  FROM invoice_lines GROUP BY line_id
), daily AS (
  SELECT currency, order_date AS date, sum(amount) AS amount FROM lines GROUP BY ALL
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS DATE) AS m FROM daily
), selected AS (
  SELECT last_day(m) AS last_day, last_day(m) - CAST(i AS INTEGER) AS date FROM months, generate_series(0, 89) t(i)
), part AS (
  SELECT last_day, date_trunc('month', date) AS m, count(*) = any_value(day(last_day(date))) AS is_full FROM selected GROUP BY ALL
), every_day AS (
  SELECT CAST(unnest(generate_series(min(m) - INTERVAL 24 MONTH, max(m) + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS DATE) AS date FROM months
), links AS (
  SELECT p.last_day, n.n, d.date
  FROM part p, (VALUES (12), (3), (1)) n(n), every_day d
  WHERE date_trunc('month', d.date) = p.m - to_months(n.n)
    AND (p.is_full OR EXISTS (SELECT 1 FROM selected s WHERE s.last_day = p.last_day AND date_trunc('month', s.date) = p.m AND day(s.date) = day(d.date)))
  UNION ALL SELECT last_day, 0, date FROM selected
), sums AS (
  SELECT d.currency, l.last_day, sum(d.amount) FILTER (l.n = 0) AS amount, sum(d.amount) FILTER (l.n = 12) AS prior_year,
    sum(d.amount) FILTER (l.n = 3) AS prior_quarter, sum(d.amount) FILTER (l.n = 1) AS prior_month
  FROM links l JOIN daily d USING (date) GROUP BY ALL
)
SELECT c.currency, last_day(m) AS last_day, s.amount, s.prior_year, s.prior_quarter, s.prior_month
FROM (SELECT DISTINCT currency FROM daily) c CROSS JOIN months LEFT JOIN sums s ON s.currency = c.currency AND s.last_day = last_day(m)
