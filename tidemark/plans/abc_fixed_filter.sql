WITH lines AS (SELECT line_id, any_value(currency) AS currency, any_value(order_date) AS order_date, any_value(product_key) AS product_key,
  any_value(amount) AS amount, any_value(order_qty) AS order_qty, any_value(customer_key) AS customer_key FROM invoice_lines GROUP BY line_id), items AS (SELECT currency, product_key, sum(amount) AS total FROM lines WHERE product_key IN (SELECT product_key FROM products WHERE list_price >= 100.00) GROUP BY 1, 2),
sh AS (SELECT a.*, (SELECT sum(b.total) FROM items b WHERE b.currency IS NOT DISTINCT FROM a.currency AND b.total >= a.total) AS cum,
  (SELECT sum(b.total) FROM items b WHERE b.currency IS NOT DISTINCT FROM a.currency) AS grand FROM items a)
SELECT currency, product_key, total, CASE WHEN grand = 0 THEN NULL ELSE CAST(cum AS DOUBLE) / CAST(grand AS DOUBLE) END AS share,
  CASE WHEN grand = 0 THEN NULL WHEN cum <= 0.7 * grand THEN 'A' WHEN cum <= 0.9 * grand THEN 'B' ELSE 'C' END AS class FROM sh
