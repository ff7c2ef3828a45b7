WITH lines AS (
  SELECT line_id, any_value(currency) AS currency, any_value(due_date) AS due_date, any_value(amount) AS amount
  FROM invoice_lines GROUP BY line_id
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(due_date)), date_trunc('month', max(due_date)), INTERVAL 1 MONTH)) AS DATE) AS month FROM lines
)
SELECT c.currency, m.month,
  (SELECT sum(l.amount) FROM lines l WHERE l.currency = c.currency AND date_trunc('month', l.due_date) = m.month) AS amount
FROM (SELECT DISTINCT currency FROM lines) c, months m
