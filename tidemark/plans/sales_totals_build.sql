WITH l AS (SELECT DISTINCT ON (line_id) * FROM invoice_lines), d AS (
  SELECT 'order' AS date_role, order_date AS date, * FROM l
  UNION ALL SELECT 'due', due_date, * FROM l
  UNION ALL SELECT 'ship', ship_date, * FROM l
)
SELECT date_role, date, currency, sum(amount) AS amount, sum(order_qty) AS quantity, count(*) AS lines FROM d GROUP BY ALL
