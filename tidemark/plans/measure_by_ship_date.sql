WITH lines AS (
  SELECT line_id, any_value(currency) AS currency, any_value(ship_date) AS ship_date, any_value(amount) AS amount
  FROM invoice_lines GROUP BY line_id
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(ship_date)), date_trunc('month', max(ship_date)), INTERVAL 1 MONTH)) AS DATE) AS month FROM lines
), cur AS (SELECT DISTINCT currency FROM lines WHERE ship_date IS NOT NULL)
SELECT c.currency, m.month,
  (SELECT sum(l.amount) FROM lines l WHERE l.currency = c.currency AND date_trunc('month', l.ship_date) = m.month) AS amount
FROM cur c, months m
UNION ALL
SELECT currency, NULL, sum(amount) FROM lines WHERE ship_date IS NULL GROUP BY 1
